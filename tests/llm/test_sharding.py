import math
import zlib
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, octet_length, struct

from flightops.llm import queries
from flightops.llm.sharding import BalanceTolerance, assign_shards
from flightops.sources.literals import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sample_rows
from tests.support.tables import assert_same_rows, collect_tuples

EXACT_BALANCE = BalanceTolerance(0, 0)


def place(spark, points, **options):
    points_df = create_local_df(
        spark,
        ((n, *point) for n, point in enumerate(points)),
        "n int, x double, y double, bytes int",
    )
    return collect_tuples(
        assign_shards(
            points_df, col("bytes"), [col("x"), col("y")], struct("x", "y"), **options
        )
    )


def assert_contiguous_positions(positions):
    positions = list(positions)
    assert_same_rows(
        positions,
        [
            (shard, n)
            for shard, row_count in Counter(s for s, _ in positions).items()
            for n in range(row_count)
        ],
    )


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, sample_dir):
    texts = {n: text.encode() for n, text in sample_rows(sample_dir)}
    assignments = collect_tuples(queries.document_shards(spark, sample_dir))
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for doc_id, size, crc, balance_rule, shard, _, grown in assignments:
        text = texts.pop(doc_id)
        assert (size, crc, balance_rule, grown) == (
            len(text) + 1,
            zlib.crc32(text),
            "bytes",
            None,
        )
        shard_sizes[shard] += size
        shards_by_text[text].add(shard)
    assert (
        not texts
        and sorted(shard_sizes) == list(range(8))
        and max(shard_sizes.values()) < 1.05 * min(shard_sizes.values())
    )
    assert max(map(len, shards_by_text.values())) == 1
    assert_contiguous_positions(row[4:6] for row in assignments)


@pytest.mark.usefixtures("spread_out")
def test_splits_at_weighted_median_of_widest_dimension(spark):
    points = [(n * 37 % 101, (n * 53 % 103) ** 2, 1 + n * n % 17) for n in range(100)]

    def axis_range(subset, axis):
        return max(point[axis] for point in subset) - min(
            point[axis] for point in subset
        )

    def partition_points(subset, num_shards):
        if num_shards == 1:
            return [set(subset)]
        axis = max(
            (0, 1), key=lambda axis: axis_range(subset, axis) / axis_range(points, axis)
        )
        subset, target_weight = (
            sorted(subset, key=lambda p: p[axis]),
            sum(p[2] for p in subset) * (num_shards // 2) / num_shards,
        )
        split_index = min(
            range(len(subset), -1, -1),
            key=lambda index: abs(sum(p[2] for p in subset[:index]) - target_weight),
        )
        return partition_points(
            subset[:split_index], num_shards // 2
        ) + partition_points(subset[split_index:], num_shards - num_shards // 2)

    assignments = place(
        spark,
        points,
        target_bytes=math.ceil(sum(point[2] for point in points) / 5),
        balance=EXACT_BALANCE,
    )
    assert [
        {row[1:4] for row in assignments if row[4] == shard} for shard in range(5)
    ] == partition_points(points, 5)


def test_splits_group_larger_than_a_shard(spark):
    assignments = place(
        spark, [(5, 5, 3)] * 800 + list(product(range(20), range(20), [3])), shards=4
    )
    assert sorted(Counter(row[4] for row in assignments).values()) == pytest.approx(
        [300] * 4, abs=12
    )
    assert_contiguous_positions(row[4:] for row in assignments)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:1], []], ids=["odd", "one", "none"]
)
def test_assigns_each_edge_case_row_exactly_once(spark, rows):
    docs_df = documents(spark, rows)
    dimensions = [col("text"), col("doc_id"), col("key"), lit(math.nan), lit(math.inf)]
    sharded_df = assign_shards(
        docs_df, octet_length("text"), dimensions, col("text"), shards=3
    )
    assert sharded_df.columns == [
        *(name for name in docs_df.columns if name not in ("shard", "slot")),
        "shard",
        "slot",
    ]
    assert_same_rows(collect_tuples(sharded_df, "doc_id", "text"), rows)
    assert_contiguous_positions(collect_tuples(sharded_df, "shard", "slot"))


def test_shards_and_target_bytes_are_mutually_exclusive(spark):
    with pytest.raises(ValueError):
        place(spark, [], shards=2, target_bytes=9)
