"""Shared helpers for the corpus operators: text handling, word counts and joining results back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

from flightops.operators.groups import KeyDistribution, top_per_group

ID = "doc_id"
TEXT = "text"
SPACES = r"\x20\x09-\x0D"
WORD = rf"[^{SPACES}]+"

# Texts can be arbitrarily long, so even a few hundred rows can overload a task.
_HOT_KEY_COUNT_FLOOR = 200


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(TEXT), lit(""))


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD)).cast("bigint")


def is_held_out(num_folds: int) -> Column:
    """Check whether the CRC-32 of a document's id puts it in the first fold. Null ids are always held out."""
    return coalesce(crc32(col(ID).cast("string")) % num_folds == 0, lit(True))


def row_key(*extra_cols: Column) -> Column:
    """Build a compact, non-null row key that distinguishes different texts with a duplicate or null id."""
    return struct(col(ID), xxhash64(text_or_empty(), *extra_cols).alias("checksum"))


def find_hot_keys(
    df: DataFrame, key: str, row_count: int | None = None
) -> KeyDistribution:
    """Find values of ``key`` with too many documents for one task, such as heavily duplicated texts."""
    return KeyDistribution.measure(df, [key], row_count, _HOT_KEY_COUNT_FLOOR)


def join_documents(docs: DataFrame, join_key: Column, results: DataFrame) -> DataFrame:
    """Join ``results`` to their documents on ``key``, attaching each document as the ``row`` struct.

    Operators work on narrow rows, so the text is shuffled once, here. Documents are deduplicated by ``join_key`` first.
    """
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("row"))
    tiebreaker = col("row").dropFields(TEXT).cast("string")
    return (
        top_per_group(keyed_docs, ["key"], [tiebreaker], 1, "rank")
        .drop("rank")
        .join(results, "key")
    )
