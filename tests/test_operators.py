"""Check order-dependent, per-group and graph operators against brute-force results on multi-partition input."""

from datetime import datetime, timedelta
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from flightops.operators.graph import (
    connected_components,
    shortest_path_lengths,
    page_rank,
)
from flightops.operators.groups import KeyDistribution, keep_first, with_group_minimum
from flightops.operators.ordered import (
    PrecedingAggregate,
    GroupAggregate,
    assign_ids,
    count_in_sliding_window,
    get_max_id,
    with_running_aggregates,
    with_next_event,
)
from flightops.sources.literals import create_local_df
from tests.support.tables import assert_same_rows, collect_tuples

pytestmark = pytest.mark.usefixtures("spread_out")

_random = Random(7)
ROWS = [
    (
        _random.choice(["hot"] * 6 + ["a", "z", None]),
        seq,
        _random.choice([None, *range(50)]),
    )
    for seq in _random.sample(range(-(2**62), 2**62, 2**40), 300)
]


@pytest.fixture
def rows(spark):
    return create_local_df(
        spark, ROWS, "key string, seq bigint, id bigint"
    ).repartition(4)


@pytest.fixture(
    params=[(300, 0), (100, 1), (1, 4)],
    ids=["no hot key", "one hot key", "only hot keys"],
)
def any_skew(request, rows, spread_out):
    hot_key_threshold, num_hot_keys = request.param
    with patch("flightops.operators.groups.fair_share", return_value=hot_key_threshold):
        yield
        assert len(KeyDistribution.measure(rows, ["key"]).hot) == num_hot_keys


def test_assigns_consecutive_ids_in_sequence_order(rows):
    seqs_missing_id = sorted(
        seq for key, seq, row_id in ROWS if row_id is None and key == "hot"
    )
    expected = [
        (
            key,
            seq,
            101 + seqs_missing_id.index(seq) if seq in seqs_missing_id else row_id,
        )
        for key, seq, row_id in ROWS
    ]
    assert_same_rows(
        collect_tuples(assign_ids(rows, "seq", after=100, where=col("key") == "hot")),
        expected,
    )


@pytest.mark.parametrize(
    "ids, also, largest",
    [([], None, 0), ([], -5, -5), ([-7], None, -7), ([3], 2**40, 2**40)],
)
def test_get_max_id_handles_negative_and_missing_ids(spark, ids, also, largest):
    assert (
        get_max_id(create_local_df(spark, ((n,) for n in ids), "id bigint"), also)
        == largest
    )


@pytest.mark.usefixtures("any_skew")
def test_running_aggregates_accumulate_across_partitions(rows):
    value_col = col("id")
    result_df = with_running_aggregates(
        rows,
        ["key"],
        [desc("seq")],
        a=PrecedingAggregate(F.sum, value_col),
        b=PrecedingAggregate(F.max, value_col),
        c=GroupAggregate(F.sum, value_col),
    )
    expected = []
    for key, seq, row_id in ROWS:
        group = [
            (other_seq, value)
            for other_key, other_seq, value in ROWS
            if other_key == key and value is not None
        ]
        preceding_values = [value for other_seq, value in group if other_seq > seq]
        expected.append(
            (
                key,
                seq,
                row_id,
                sum(preceding_values),
                max(preceding_values, default=None),
                sum(value for _, value in group),
            )
        )
    assert_same_rows(collect_tuples(result_df), expected)


@pytest.mark.usefixtures("any_skew")
def test_keep_first_and_group_minimum_treat_null_keys_as_one_group(rows):
    min_seq_by_key = {
        key: min(seq for other_key, seq, _ in ROWS if other_key == key)
        for key, _, _ in ROWS
    }
    assert_same_rows(
        collect_tuples(keep_first(rows, ["key"], "seq"), "key", "seq"),
        min_seq_by_key.items(),
    )
    result_df = with_group_minimum(
        rows, KeyDistribution.measure(rows, ["key"]), "seq", first=col("seq")
    )
    assert_same_rows(
        collect_tuples(result_df), [(*row, min_seq_by_key[row[0]]) for row in ROWS]
    )


@pytest.mark.usefixtures("any_skew")
def test_filtered_minimum_is_added_to_every_row_in_group(rows):
    min_seq_by_key = {
        key: min(
            (
                seq
                for other_key, seq, row_id in ROWS
                if other_key == key and row_id == 7
            ),
            default=None,
        )
        for key, _, _ in ROWS
    }
    result_df = with_group_minimum(
        rows,
        KeyDistribution.measure(rows, ["key"]),
        "seq",
        among=col("id") == 7,
        first=col("seq"),
    )
    assert_same_rows(
        collect_tuples(result_df), [(*row, min_seq_by_key[row[0]]) for row in ROWS]
    )


def test_with_next_event_performs_forward_asof_join(spark):
    probes = [(key, probe_time) for key in "ab" for probe_time in range(30)]
    events = [("a", 5), ("a", 5), ("a", 20), ("c", 7)]
    result_df = with_next_event(
        probes=create_local_df(spark, probes, "key string, at int"),
        events=create_local_df(spark, events, "key string, time int"),
        keys=["key"],
        since=col("at"),
        time="time",
    )
    expected = [
        (
            key,
            probe_time,
            min(
                (
                    time
                    for event_key, time in events
                    if event_key == key and time >= probe_time
                ),
                default=None,
            ),
        )
        for key, probe_time in probes
    ]
    assert_same_rows(collect_tuples(result_df), expected)


def test_sliding_window_counts_span_bucket_boundaries(spark):
    timestamps = [
        datetime(2024, 1, 1) + timedelta(minutes=Random(n).randrange(600))
        for n in range(400)
    ]
    lookback = timedelta(minutes=7)
    lookahead = timedelta(minutes=2)
    events_df = create_local_df(
        spark, ((1, ts) for ts in timestamps), "key int, time timestamp_ntz"
    )
    expected = {
        (
            ts,
            sum(ts - lookback <= other_ts <= ts + lookahead for other_ts in timestamps),
        )
        for ts in timestamps
    }
    assert_same_rows(
        collect_tuples(
            count_in_sliding_window(events_df, "key", "time", lookback, lookahead),
            "time",
            "nearby",
        ),
        expected,
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = Random(1).sample(range(10_000, 10**6), 50_000)
    edges = [
        *zip(chain, chain[1:]),
        *((-1, leaf) for leaf in range(2000, 2100)),
        (5000, 5000),
    ]
    nodes_by_component = {}
    for node, component in collect_tuples(
        connected_components(create_local_df(spark, edges, "src bigint, dst bigint"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-1, *range(2000, 2100)],
        sorted(chain),
    ]


def test_shortest_path_lengths_are_computed_per_network(spark):
    ring_size = 150
    edges = [("ring", node, (node + 1) % ring_size) for node in range(ring_size)] + [
        ("other", 0, 6),
        ("other", 6, 6),
    ]
    path_lengths_df = shortest_path_lengths(
        create_local_df(spark, edges, "net string, src bigint, dst bigint"), ["net"]
    )
    expected = [
        ("ring", src, dst, (dst - src) % ring_size)
        for src in range(ring_size)
        for dst in range(ring_size)
        if src != dst
    ]
    assert_same_rows(collect_tuples(path_lengths_df), [*expected, ("other", 0, 6, 1)])


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 5), (2, 0, 1), (2, 3, 1)]
    adjacency = np.zeros((5, 5))
    for src, dst, weight in edges:
        adjacency[src, dst] = weight
    adjacency[3:] = 1
    expected_scores = np.full(5, 0.2)
    for _ in range(6):
        expected_scores = 0.15 / 5 + 0.85 * expected_scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    ranks_df = page_rank(
        spark.range(5).toDF("node"),
        create_local_df(spark, edges, "src bigint, dst bigint, weight bigint"),
        6,
        0.85,
    )
    assert [score for _, score in sorted(collect_tuples(ranks_df))] == pytest.approx(
        expected_scores
    )
