"""Exact deduplication using a tree merge of sorted digest runs, in pure Spark SQL.

Each input partition sorts its digests into a run with one entry per text. Runs are then combined as in a binomial
tree: at each level, ``fan_in`` adjacent runs are merged into the first. A merged run is partitioned across all tasks
by digest, and a text has at most ``fan_in`` entries per merge, regardless of how many duplicates it has.

Entries are merged only if the digest, text length and an independent checksum all match. Once each group's canonical
row is selected, its duplicates are also compared with it byte for byte, so hash collisions cannot affect the result.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    isnull,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from flightops.llm.documents import (
    ID,
    TEXT,
    find_hot_keys,
    row_key,
    join_documents,
    text_or_empty,
)
from flightops.operators.groups import KeyDistribution, salted_join
from flightops.storage.scratch import checkpoint_to_parquet

KeepStrategy = Literal["smallest", "largest"]

FAN_IN = 8


def find_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", fan_in: int = FAN_IN
) -> DataFrame:
    """Group identical texts, returning ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and SHA-256 ``digest`` per row.

    Texts must match exactly regardless of length, except that null equals empty. ``keep`` selects each group's
    canonical id; a null id is selected only if the group has no other. All rows with the canonical id and text count
    toward the group size and are marked ``kept``. Empty input produces empty output.
    """
    return _select_canonical_rows(docs, keep, fan_in).select(
        ID, "keep_id", "group_size", "kept", "signature.digest"
    )


def drop_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", fan_in: int = FAN_IN
) -> DataFrame:
    """Return exactly one unmodified row per distinct text, as selected by ``find_duplicates``, even if rows repeat."""
    canonical_keys = (
        _select_canonical_rows(docs, keep, fan_in)
        .filter("kept")
        .select("key")
        .distinct()
    )
    return join_documents(docs, row_key(), canonical_keys).select("row.*")


def merge_runs(entries: DataFrame, runs: int, fan_in: int) -> DataFrame:
    """Merge runs 0 to ``runs - 1``, returning the minimum ``rank`` and the ``group_size`` for each signature.

    Taking the minimum of a struct forces sort-based aggregation, so each level sorts and merges adjacent equal keys.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    merged = entries.withColumn("group_size", lit(1))
    stride = 1
    while stride < max(runs, 2):
        stride *= fan_in
        target_run = (col("run") - col("run") % stride).alias("run")
        merged = merged.groupBy(target_run, "signature").agg(
            F.min("rank").alias("rank"), F.sum("group_size").alias("group_size")
        )
    return merged.drop("run")


def _signature(text: Column) -> Column:
    return struct(
        unhex(sha2(text, 256)).alias("digest"),
        octet_length(text).alias("length"),
        xxhash64(text).alias("checksum"),
    )


def _select_canonical_rows(
    docs: DataFrame, keep: KeepStrategy, fan_in: int
) -> DataFrame:
    # Bitwise NOT reverses the id order without overflow and is its own inverse.
    sort_key = {"smallest": col, "largest": bitwise_not}[keep]
    hashed_docs = docs.select(
        row_key().alias("key"),
        struct(isnull(ID).alias("missing"), sort_key(ID).alias("id")).alias("rank"),
        _signature(text_or_empty()).alias("signature"),
        text_or_empty().alias(TEXT),
    )
    entries = checkpoint_to_parquet(
        hashed_docs.drop(TEXT).withColumn("run", spark_partition_id())
    )
    row_count, last_run = entries.agg(count("*"), F.max("run")).first()
    groups = checkpoint_to_parquet(merge_runs(entries, (last_run or 0) + 1, fan_in))
    hot_keys = find_hot_keys(entries, "signature", row_count)
    assignments = _resolve_hash_collisions(
        salted_join(entries.select("key", "signature"), groups, hot_keys, "key"),
        hashed_docs,
        groups,
        hot_keys,
    )
    with_ids = assignments.select(
        "*", col("key")[ID].alias(ID), sort_key("rank.id").alias("keep_id")
    )
    return with_ids.withColumn("kept", col(ID).eqNullSafe(col("keep_id")))


def _resolve_hash_collisions(
    assignments: DataFrame,
    signed: DataFrame,
    groups: DataFrame,
    hot_keys: KeyDistribution,
) -> DataFrame:
    """Compare each duplicate with its canonical text, and regroup rows with colliding signatures by full text."""
    duplicate_groups = groups.filter(col("group_size") > 1).select(
        "signature", col("rank").alias("keeper")
    )
    duplicates = checkpoint_to_parquet(
        salted_join(signed, duplicate_groups, hot_keys, "key")
    )
    canonical_texts = (
        duplicates.filter(col("rank") == col("keeper"))
        .groupBy("signature")
        .agg(F.min(TEXT).alias("original"))
    )
    text_pairs = salted_join(
        duplicates, checkpoint_to_parquet(canonical_texts), hot_keys, "key"
    )
    collisions = checkpoint_to_parquet(
        text_pairs.filter(col(TEXT) != col("original")).select("signature").distinct()
    )
    if collisions.isEmpty():
        return assignments
    colliding_rows = duplicates.join(collisions, "signature", "left_semi")
    text_groups = colliding_rows.groupBy(TEXT).agg(
        F.min("rank").alias("rank"), count("*").alias("group_size")
    )
    regrouped = (
        colliding_rows.select("key", "signature", TEXT)
        .join(text_groups, TEXT)
        .drop(TEXT)
    )
    return assignments.join(collisions, "signature", "left_anti").unionByName(regrouped)
