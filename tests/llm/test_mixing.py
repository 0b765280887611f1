from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from flightops.llm import mixing, presets, queries
from flightops.llm.prefix_sums import with_prefix_sum
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    sample_rows,
    split_words,
)
from tests.support.fixtures import MULTI_PARTITION_CONF, settings
from tests.support.tables import assert_same_rows, collect_tuples

SOURCES = ["web", None, "Z", "￿", "\U0001f9f3", "", "web"]
TEXTS = [*EDGE_CASE_ROWS[:-2], *((n, generate_text(n, n)) for n in range(10, 99))]
ROWS = [(*row, source) for row, source in zip(TEXTS, cycle(SOURCES))]


def targets(rows):
    """Allocate 1.5x the corpus word count across sources, capping each at two epochs and redistributing the excess."""
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(word_counts, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    capped = {}
    while True:
        remaining_budget = Fraction(3, 2) * word_counts.total() - sum(capped.values())
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 2 * word_counts[source]
                for source in uncapped_weights
                if shares[source] > 2 * word_counts[source]
            }
        ):
            return {
                source: float(target) for source, target in (shares | capped).items()
            }
        capped |= newly_capped


def count_words_by_source(df):
    totals = Counter()
    for text, source in collect_tuples(df, "text", "source"):
        totals[source] += len(split_words(text))
    return totals


def test_sample_mix_meets_word_target_for_each_source(spark, sample_dir):
    rows_by_id = {row[0]: row for row in sample_rows(sample_dir, "source")}
    expected = targets(rows_by_id.values())
    sampled_words = Counter()
    truncated_docs = Counter()
    for doc_id, size, _, target, num_sampled in collect_tuples(
        queries.source_mix(spark, sample_dir)
    ):
        _, text, source = rows_by_id.pop(doc_id)
        assert (
            size == len(split_words(text))
            and target == pytest.approx(expected[source])
            and 0 <= num_sampled <= 2 * size
        )
        sampled_words[source] += num_sampled
        truncated_docs[source] += num_sampled % size > 0
    assert (
        not rows_by_id
        and sampled_words == pytest.approx(expected, abs=0.5)
        and max(truncated_docs.values()) == 1
    )


@pytest.mark.usefixtures("spread_out")
def test_edge_case_mix_meets_word_targets(spark):
    docs = documents(spark, ROWS, "source string").withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    mixed = mixing.mix_documents(docs, presets.MIX_CONFIG, length="n_chars")
    assert mixed.dtypes == docs.dtypes and count_words_by_source(
        mixed
    ) == pytest.approx(targets(ROWS), abs=0.5)
    for doc_id, text, length in collect_tuples(mixed, "doc_id", "text", "n_chars"):
        assert length == len(text) and any(
            n == doc_id and (original_text or "").startswith(text)
            for n, original_text, _ in ROWS
        )


def test_mix_plan_is_independent_of_partitioning(spark):
    plan = collect_tuples(
        mixing.plan_mix(documents(spark, ROWS, "source string"), presets.MIX_CONFIG)
    )
    with settings(spark, MULTI_PARTITION_CONF):
        repartitioned_plan = mixing.plan_mix(
            documents(spark, ROWS[::-1], "source string").repartition(7),
            presets.MIX_CONFIG,
        )
        assert len(plan) == len(ROWS)
        assert_same_rows(collect_tuples(repartitioned_plan), plan)


def test_named_weights_with_many_epochs_and_long_text_truncation(spark):
    rows = [
        (1, "a b c", None),
        (2, EDGE_CASE_ROWS[-2][1], "books"),
        (3, "a b c d e f g", "unnamed"),
        (4, None, "blank"),
    ]
    config = mixing.MixConfig(
        mixing.named_weights({None: 1, "books": 1, "blank": 9}),
        volume=0.9,
        max_epochs=10.5,
    )
    mixed = mixing.mix_documents(documents(spark, rows, "source string"), config)
    assert count_words_by_source(mixed) == pytest.approx(
        {None: 31.5, "books": 0.9 * 60_010 - 31.5}, abs=0.5
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "", "web")]], ids=["no rows", "no words"]
)
def test_empty_corpus_samples_no_words(spark, rows):
    docs = documents(spark, rows, "source string")
    assert sorted(collect_tuples(mixing.plan_mix(docs, presets.MIX_CONFIG))) == [
        (row[0], 0, 0, 0.0, 0) for row in rows
    ]


def test_prefix_sum_splits_skewed_key_across_partitions(spark):
    with settings(
        spark, {**MULTI_PARTITION_CONF, "spark.sql.shuffle.partitions": "24"}
    ):
        df = spark.range(6000).withColumn("k", when(col("id") % 2 == 1, col("id") % 20))
        actual = collect_tuples(
            with_prefix_sum(df, ["k"], ["id"], col("id"), "sum").select(
                "*", spark_partition_id()
            )
        )
    totals = Counter()
    for value, key, prefix_sum, _ in sorted(actual):
        assert prefix_sum == totals[key]
        totals[key] += value
    assert max(Counter(row[-1] for row in actual).values()) < 6000 / 4
