"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flightops.sources.literals import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    key row rank size score held_out signature digest kept keep_id group_size fingerprint component_id shard slot pool
    taken target before piece start length offset sequence_id spans value kind anchors block node _salt _slice
""".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 400) -> str:
    """Generate text from alphabetic words whose frequencies follow a Zipf distribution."""
    words = [
        "".join(chr(ord("a") + int(digit)) for digit in str(7 * index))
        for index in range(vocabulary)
    ]
    return " ".join(
        Random(seed).choices(
            words, [1 / rank for rank in range(1, vocabulary + 1)], k=num_words
        )
    )


LONG_TEXT = generate_text(0, 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "one"),
    (5, "Ünï Ü nbsp  em \U0001f9f3 \x00 \x1c İ 漢字かな\n"),
    (6, generate_text(1, 40)),
    (6, generate_text(1, 40)),
    (6, generate_text(2, 40)),
    (7, generate_text(1, 40).upper()),
    (None, generate_text(1, 40)),
    (None, generate_text(3, 25)),
    (None, None),
    (-(2**63), "one"),
    (2**63 - 1, " one "),
    (8, LONG_TEXT),
    (9, f"{LONG_TEXT} end"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame of ID, text and ``extra_ddl`` columns, plus null conflicting columns and a dotted column."""
    df = create_local_df(
        spark, rows, ", ".join(filter(None, ["doc_id bigint, text string", extra_ddl]))
    )
    return df.select(
        "*",
        *(lit(None).cast("string").alias(name) for name in CONFLICTING_COLUMNS),
        lit(1).alias("a.b"),
    )


def sample_rows(data_dir: str, *extra_columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", *extra_columns]
    )
    return list(zip(*table.to_pydict().values()))


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)
