import re
import struct
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql.functions import col

from flightops.llm.syncmers import (
    CHARACTERS,
    Syncmers,
    fingerprint_documents,
    jaccard_similarity,
    matching_positions,
)
from flightops.sources.literals import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support.plans import get_physical_plan
from tests.support.tables import assert_same_rows, collect_tuples


def chained_hash(numbers):
    seed = 42
    for number in numbers:
        seed = xxhash.xxh64_intdigest(struct.pack("<Q", number % 2**64), seed)
    return seed - 2**64 * (seed >= 2**63)


def reference_syncmers(text, syncmers):
    symbol_hashes = [
        xxhash.xxh64_intdigest(symbol.encode(), 42)
        for symbol in re.findall(syncmers.symbols, text or "")
    ]
    smer_hashes = [
        chained_hash(symbol_hashes[start : start + syncmers.s])
        for start in range(len(symbol_hashes))
    ]
    window_size = syncmers.k - syncmers.s + 1
    windows = (
        (start, smer_hashes[start : start + window_size])
        for start in range(len(symbol_hashes) - syncmers.k + 1)
    )
    closed_syncmers = [
        (chained_hash(window), start)
        for start, window in windows
        if min(window) in (window[0], window[-1])
    ]
    return tuple(closed_syncmers or [(chained_hash(symbol_hashes), 0)])


def compare_texts(spark, left, right):
    anchor_cols = [Syncmers().anchors(col(name)) for name in "ab"]
    pair_df = create_local_df(spark, [(left, right)], "a string, b string")
    [(similarity, positions)] = collect_tuples(
        pair_df.select(
            jaccard_similarity(*anchor_cols).alias("alike"),
            matching_positions(*anchor_cols).alias("at"),
        )
    )
    return similarity, [(pair["left"], pair["right"]) for pair in positions]


@pytest.mark.parametrize(
    "syncmers", [Syncmers(), Syncmers(2, 1), Syncmers(16, 4, CHARACTERS)], ids=repr
)
def test_edge_case_anchors_match_reference(spark, syncmers, only_spark_sql):
    rows = [*EDGE_CASE_ROWS, (10, "la " * 20), (11, "a b c d e")]
    fingerprints_df = only_spark_sql(
        fingerprint_documents(documents(spark, rows), syncmers)
    )
    actual = [
        (n, tuple(tuple(anchor.values()) for anchor in anchors))
        for n, anchors in collect_tuples(fingerprints_df)
    ]
    assert_same_rows(
        actual, [(n, reference_syncmers(text, syncmers)) for n, text in rows]
    )
    assert (
        max(b[1] - a[1] for _, anchors in actual for a, b in pairwise(anchors))
        <= syncmers.k - syncmers.s
    )
    assert "Exchange" not in get_physical_plan(fingerprints_df)


def test_passage_anchors_are_independent_of_offset(spark):
    passage, other = (" ".join(f"{letter}{n}" for n in range(100)) for letter in "pq")
    similarity, positions = compare_texts(
        spark, f"{passage} {other}", f"{generate_text(1, 37)}\n{passage}"
    )
    assert positions == [
        (start, start + 37) for _, start in reference_syncmers(passage, Syncmers())
    ]
    assert similarity == pytest.approx(100 / 237, abs=0.1)


@pytest.mark.parametrize(
    "left, right, expected",
    [
        (generate_text(1, 90), generate_text(1, 90), 1),
        (None, "", 1),
        ("one", "two", 0),
        (generate_text(1, 90), generate_text(1, 90).upper(), 0),
    ],
    ids=["equal", "empty", "short", "unrelated"],
)
def test_jaccard_similarity_boundary_values(spark, left, right, expected):
    assert compare_texts(spark, left, right)[0] == expected


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(documents(spark, [])).isEmpty()
