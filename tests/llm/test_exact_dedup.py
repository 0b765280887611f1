from collections import defaultdict
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import col, length, struct

from flightops.llm import exact_dedup, queries
from flightops.llm.duckdb_sql import EXACT_DUPLICATES
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support.plans import get_physical_plan
from tests.support.tables import assert_same_rows, collect_tuples

ROWS = [
    *EDGE_CASE_ROWS,
    *((n, "hot" if n % 3 else f"text {n % 45}") for n in range(100, 400)),
]


def reference_dedup(rows, choose):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = choose((n for n in ids if n is not None), default=None)
        yield from (
            (n, keep_id, len(ids), n == keep_id, sha256(text.encode()).digest())
            for n in ids
        )


def test_sample_matches_duckdb_query(spark, sample_dir, only_spark_sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(EXACT_DUPLICATES).to_arrow_table()
    actual = only_spark_sql(queries.exact_duplicates(spark, sample_dir))
    assert actual.columns == expected.column_names
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    "keep, choose, fan_in", [("smallest", min, 2), ("largest", max, 3)]
)
def test_multilevel_merge_handles_edge_cases_and_skew(spark, keep, choose, fan_in):
    actual = exact_dedup.find_duplicates(
        documents(spark, ROWS).repartition(11), keep, fan_in
    )
    assert_same_rows(collect_tuples(actual), reference_dedup(ROWS, choose))


def test_signature_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup,
        "_signature",
        lambda text: struct((length(text) % 4).alias("digest")),
    )
    actual = collect_tuples(exact_dedup.find_duplicates(documents(spark, ROWS)))
    assert_same_rows(
        (row[:4] for row in actual), (row[:4] for row in reference_dedup(ROWS, min))
    )


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    deduped = exact_dedup.drop_duplicates(documents(spark, EDGE_CASE_ROWS), "largest")
    expected = [
        EDGE_CASE_ROWS[index] for index in (1, 2, 3, 4, 5, 7, 8, 10, 13, 14, 15)
    ]
    assert_same_rows(
        collect_tuples(deduped), collect_tuples(documents(spark, expected))
    )


def test_each_merge_level_uses_partitioned_sort_aggregation(spark):
    entries = spark.range(99).select(
        col("id").alias("run"), (col("id") % 3).alias("signature"), struct("id")
    )
    plan = get_physical_plan(
        exact_dedup.merge_runs(
            entries.toDF("run", "signature", "rank"), runs=99, fan_in=5
        )
    )
    assert (
        plan.count("Exchange hashpartitioning") == 3
        and plan.count("SortAggregate") == 6
    )


def test_empty_input_returns_empty_output(spark):
    docs = documents(spark, [])
    assert (
        exact_dedup.find_duplicates(docs).isEmpty()
        and exact_dedup.drop_duplicates(docs).columns == docs.columns
    )
