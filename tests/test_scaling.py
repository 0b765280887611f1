"""Scalability tests covering scan pruning, broadcast size limits and data skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, row_number, spark_partition_id, when
from pyspark.sql.classic.dataframe import DataFrame

from flightops import Database, open_tables
from flightops.airport import SCHEMA, TICKET
from flightops.dictionary import profile
from flightops.operators import graph
from flightops.operators.batch import Batch
from flightops.operators.conform import cast_to_schema
from flightops.operators.groups import (
    KeyDistribution,
    join_summary,
    salted_join,
    with_group_minimum,
)
from flightops.operators.merge import SourceBatch, MergePlan
from flightops.operators.ordered import PrecedingAggregate, with_running_aggregates
from flightops.plans import phases
from flightops.plans.load import Load
from flightops.plans.migrate import copy_with_schema
from flightops.presets import CLOCK
from flightops.reports import (
    bookings,
    common,
    ground,
    listings,
    procedures,
    sql_api,
    views,
)
from flightops.sources.csv import write_partitioned_csv
from flightops.sources.delivery import read_landing_source
from flightops.sources.literals import create_local_df
from tests.support.fixtures import MULTI_PARTITION_CONF, settings
from tests.support.plans import assert_scalable, get_physical_plan
from tests.support.tables import (
    assert_same_rows,
    read_csv_files,
    row,
    collect_tuples,
    write_tables,
)

ROW_COUNT = 60_000
NO_SKEW_JOIN_CONF = {
    **MULTI_PARTITION_CONF,
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


@pytest.fixture
def one_hot_key(spark):
    with settings(
        spark, {**MULTI_PARTITION_CONF, "spark.sql.shuffle.partitions": "16"}
    ):
        yield spark.range(ROW_COUNT, numPartitions=8).withColumn(
            "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
        )


def max_partition_fraction(df):
    return (
        max(
            count
            for _, count in collect_tuples(
                df.groupBy(spark_partition_id()).agg(F.count("value"))
            )
        )
        / ROW_COUNT
    )


def test_running_aggregates_split_hot_key_across_partitions(one_hot_key):
    assert (
        max_partition_fraction(
            with_running_aggregates(
                one_hot_key, ["key"], ["id"], value=PrecedingAggregate(F.sum, lit(1))
            )
        )
        < 0.25
    )


@pytest.mark.parametrize(
    "by_key", [False, True], ids=["scattered", "already partitioned by key"]
)
def test_group_minimum_splits_hot_key_across_partitions(one_hot_key, by_key):
    df = one_hot_key.repartition("key") if by_key else one_hot_key
    key_distribution = KeyDistribution.measure(one_hot_key, ["key"])
    assert len(key_distribution.hot) == 1
    assert (
        max_partition_fraction(
            with_group_minimum(df, key_distribution, "id", value=col("id"))
        )
        < 0.25
    )


def test_group_minimum_shuffles_at_most_once_without_skew(one_hot_key):
    result_df = with_group_minimum(
        one_hot_key,
        KeyDistribution.measure(one_hot_key, ["id"]),
        "id",
        value=col("key"),
    )
    assert get_physical_plan(result_df).count("Exchange") <= 1


def test_join_summary_uses_aqe_skew_join_for_hot_key(spark, one_hot_key):
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, low_threshold_conf):
        joined_df = join_summary(
            one_hot_key, one_hot_key.groupBy("key").count(), ["key"]
        ).agg(F.max("id"), F.max("count"))
        assert joined_df.collect() == [(ROW_COUNT - 1, ROW_COUNT // 2)]
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("hot_key", [1, None], ids=["placeholder", "null"])
def test_batch_lookup_in_large_table_splits_hot_key_across_partitions(spark, hot_key):
    join_key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id"))
    lookup_df = spark.range(ROW_COUNT // 2).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    with settings(spark, NO_SKEW_JOIN_CONF):
        batch = Batch(
            spark.range(ROW_COUNT, numPartitions=8).select(
                col("id").alias("value"), join_key.alias("key")
            )
        )
        joined_df = batch.look_up(batch.rows, lookup_df, "key")
        assert max_partition_fraction(joined_df) < 1 / 8
        assert_same_rows(
            collect_tuples(joined_df),
            collect_tuples(batch.rows.join(lookup_df, "key", "left")),
        )


def test_connected_components_handles_hub_and_giant_component_without_aqe_skew_join(
    spark, monkeypatch
):
    joined_dfs = []
    monkeypatch.setattr(
        graph,
        "salted_join",
        lambda *args: joined_dfs.append(salted_join(*args)) or joined_dfs[-1],
    )
    linked_stars_df = spark.range(1, ROW_COUNT).select(
        "id", when(col("id") > 1, col("id") % 2).otherwise(0)
    )
    with settings(spark, NO_SKEW_JOIN_CONF):
        components_df = graph.connected_components(linked_stars_df.toDF("src", "dst"))
        assert [
            num_nodes
            for _, num_nodes in collect_tuples(
                components_df.groupBy("component").count()
            )
        ] == [ROW_COUNT]
        assert (
            max(
                max_partition_fraction(
                    joined_df.withColumn("value", lit(1)).checkpoint()
                )
                for joined_df in joined_dfs
            )
            < 1 / 4
        )


@pytest.fixture(scope="module")
def hot_passenger_dir(tmp_path_factory):
    """Write skewed data: one passenger holds a third of the tickets; each ticket has a boarding scan and a lost bag."""
    ticket_ids = range(1, 66_001)
    tables = {name: [row(name, 1)] for name in SCHEMA}
    tables["pasajero"] = [row("pasajero", n) for n in range(1, 1001)]
    tables["ticket_aereo"] = [
        row("ticket_aereo", n, pasajero_id=1 + n % 1000 if n % 3 else 1)
        for n in ticket_ids
    ]
    for name in ("embarque", "equipaje"):
        tables[name] = [
            row(name, n, ticket_aereo_id=n, estado="PERDIDO") for n in ticket_ids
        ]
    return write_tables(tmp_path_factory.mktemp("hot"), tables)


@pytest.mark.parametrize(
    "report",
    [
        lambda spark, data_dir: views.ticket_manifest(open_tables(spark, data_dir)),
        lambda spark, data_dir: views.boarding_detail(open_tables(spark, data_dir)),
        lambda spark, data_dir: procedures.flight_stats(open_tables(spark, data_dir)),
        lambda spark, data_dir: ground.flight_closeout(
            open_tables(spark, data_dir), CLOCK
        ),
        lambda spark, data_dir: ground.lost_baggage_claims(
            open_tables(spark, data_dir)
        ),
        listings.bag_owners,
    ],
    ids=["manifest", "boardings", "statistics", "close-out", "claims", "bag owners"],
)
def test_reports_salt_hot_passenger_key_without_aqe_skew_join(
    spark, hot_passenger_dir, monkeypatch, report
):
    joined_dfs = []
    monkeypatch.setattr(
        common,
        "salted_join",
        lambda *args: joined_dfs.append(salted_join(*args)) or joined_dfs[-1],
    )
    with settings(spark, NO_SKEW_JOIN_CONF):
        report(spark, hot_passenger_dir)
        [joined_df] = joined_dfs
        rows_per_partition = [
            count
            for _, count in collect_tuples(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(rows_per_partition) == 66_000 and max(rows_per_partition) < 66_000 / 8


def test_ticket_load_scans_all_target_columns_only_once(
    spark, sample_dir, tmp_path, monkeypatch
):
    plans = []
    original_checkpoint = DataFrame.checkpoint
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_physical_plan(writer._df))
        or original_write(writer, path),
    )
    load = Load(
        Database(spark, sample_dir).branch(str(tmp_path / "db")), str(tmp_path), CLOCK
    )
    with settings(
        spark, {**MULTI_PARTITION_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        delivery = phases.read_delivery(
            {TICKET.name: read_landing_source(spark, sample_dir, TICKET)}
        )
        assert (
            load.run_phase("tickets", phases.ticket_phase, delivery)
            .merges[TICKET.name]
            .count("actualizada")
        )
    read_schemas = re.findall(
        r"ticket_aereo\.parquet\].*ReadSchema: struct<(.*)>", "\n".join(plans)
    )
    assert sorted(len(schema.split(",")) for schema in read_schemas) == [
        2,
        len(TICKET.columns),
    ]


@pytest.mark.parametrize("lines, broadcast", [(100, True), (200, False)])
def test_batch_keys_are_broadcast_only_within_the_threshold(spark, lines, broadcast):
    batch = Batch(spark.range(-1, lines - 1))
    lookup_df = spark.range(ROW_COUNT).withColumn("value", -col("id"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert (
            "BroadcastHashJoin" in get_physical_plan(batch.narrow(lookup_df, "id"))
        ) == broadcast
        actual = collect_tuples(batch.look_up(batch.rows, lookup_df, "id"))
    assert_same_rows(actual, [(-1, None), *((n, -n) for n in range(lines - 1))])


def test_occupancy_prunes_ticket_columns_and_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(
        views.top_flights_by_occupancy(open_tables(spark, sample_dir))
    )
    assert "ReadSchema: struct<vuelo_id:bigint>" in plan
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("view", [views.ticket_manifest, views.flight_detail])
def test_views_broadcast_small_tables_to_avoid_shuffle(spark, sample_dir, view):
    plan = get_physical_plan(view(open_tables(spark, sample_dir)))
    assert "BuildLeft" not in plan and "hashpartitioning" not in plan


def test_argument_filters_are_pushed_down_to_scans(spark, sample_dir):
    tables = open_tables(spark, sample_dir)
    sql_api.register_functions(spark, tables)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        search_plan = get_physical_plan(
            procedures.search_flights(tables, 7, date(2024, 1, 1), date(2024, 2, 1))
        )
        stats_plan = get_physical_plan(spark.sql("SELECT * FROM flight_stats(42)"))
    assert (
        "EqualTo(aerolinea_id,7)" in search_plan
        and "GreaterThanOrEqual(fecha,2024-01-01)" in search_plan
    )
    assert len(re.findall(r"EqualTo\((vuelo_)?id,42\)", stats_plan)) == 3


def test_flight_stats_filters_to_requested_flights_before_aggregating(
    spark, sample_dir
):
    requested_flights_df = create_local_df(spark, [(42,)], "vuelo_id bigint")
    plan = get_physical_plan(
        procedures.flight_stats(open_tables(spark, sample_dir), requested_flights_df)
    )
    assert "LeftSemi" in plan.partition("partial_count")[2]


def test_cast_to_schema_codegen_stays_below_jit_method_size_limit(
    spark, sample_dir, capsys
):
    for spec in SCHEMA.values():
        cast_to_schema(read_landing_source(spark, sample_dir, spec), spec).explain(
            "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_tier_history_limits_rows_per_passenger_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .*, 20, Partial",
        get_physical_plan(bookings.tier_history(open_tables(spark, sample_dir))),
    )


def test_assert_scalable_rejects_unpartitioned_window(spark):
    with pytest.raises(AssertionError):
        assert_scalable(
            get_physical_plan(
                spark.range(9).select(row_number().over(Window.orderBy("id")))
            )
        )


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the physical plan of every Parquet, text and CSV write."""
    plans = []

    def wrap_with_plan_capture(original_write):
        return lambda writer, path: plans.append(
            get_physical_plan(writer._df)
        ) or original_write(writer, path)

    for file_format in ("parquet", "text", "csv"):
        monkeypatch.setattr(
            DataFrameWriter,
            file_format,
            wrap_with_plan_capture(getattr(DataFrameWriter, file_format)),
        )
    return plans


def test_csv_export_with_balanced_partitions_uses_one_shuffle_and_one_write(
    spark, tmp_path, write_plans
):
    num_keys = spark.sparkContext.defaultParallelism + 1
    df = spark.range(num_keys * 21_000).select(
        (col("id") % num_keys).alias("k"), (-col("id")).alias("n")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        write_partitioned_csv(df, "k", ["n"], str(tmp_path / "out"))
    assert [plan.count("Exchange") for plan in write_plans] == [1]
    assert read_csv_files(tmp_path / "out/k=0") == [
        [["n"], *([str(n)] for n in range(-20_999 * num_keys, 1, num_keys))]
    ]


def test_growth_profile_scales_partition_count_with_table_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(profile, "_IDS_PER_TASK", 2, raising=False)
    ids_by_version = {
        "before": range(150),
        "after": [*range(10, 156), 10, 155, 2**62, None],
    }
    before, after = (
        open_tables(
            spark,
            write_tables(
                tmp_path / version, {"terminal": [row("terminal", n) for n in ids]}
            ),
        )
        for version, ids in ids_by_version.items()
    )
    growth_df = profile.growth(before, after)
    partition_counts = re.findall(
        r"hashpartitioning\(.*id#\d+L, (\d+)\)", get_physical_plan(growth_df)
    )
    assert partition_counts == [str(max(150, spark.sparkContext.defaultParallelism))]
    assert {("terminal", 150, 148, 9, 2**62), ("vuelo", 0, 0, 0, None)} <= set(
        collect_tuples(growth_df)
    )


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_lookup_prefilters_table_when_batch_exceeds_broadcast_threshold(
    spark, monkeypatch, kind
):
    shuffled_row_counts = []

    def count_and_join(left_df, right_df, *args):
        shuffled_row_counts.append(right_df.count())
        return salted_join(left_df, right_df, *args)

    monkeypatch.setattr("flightops.operators.batch.salted_join", count_and_join)
    join_key = nullif(col("id") * 2**40, lit(0)).cast(kind).alias("key")
    batch = Batch(spark.range(-600, ROW_COUNT, 60).select(join_key))
    lookup_df = spark.range(ROW_COUNT).select(join_key, "id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert_same_rows(
            collect_tuples(batch.look_up(batch.rows, lookup_df, "key")),
            collect_tuples(batch.rows.join(lookup_df, "key", "left")),
        )
    assert 999 <= sum(shuffled_row_counts) < ROW_COUNT / 10


def test_merge_prefilters_target_when_updates_exceed_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    joined_row_counts = []
    original_applied = MergePlan._applied
    monkeypatch.setattr(
        MergePlan,
        "_applied",
        lambda merge, df: joined_row_counts.append(df.count())
        or original_applied(merge, df),
    )
    tables = {name: [row(name, 1)] for name in ("pasajero", "vuelo")}
    tables[TICKET.name] = [row(TICKET.name, n) for n in range(6000)]
    database = Database(spark, write_tables(tmp_path / "db", tables))
    column_exprs = (
        "string(id) AS pnr",
        "'1' AS pasajero_id",
        "'1' AS vuelo_id",
        "'7A' AS asiento",
        "'x' AS estado_ticket",
    )
    delivery = {
        TICKET.name: SourceBatch(
            spark.range(0, 6000, 20).selectExpr("id AS seq", *column_exprs), TICKET
        )
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        Load(database, str(tmp_path), CLOCK).run_phase(
            "tickets", phases.ticket_phase, delivery
        )
    seats = collect_tuples(database.snapshot()[TICKET.name], "id", "asiento")
    assert_same_rows(seats, ((n, None if n % 20 else "7A") for n in range(6000)))
    assert 300 <= sum(joined_row_counts) < 1000


def test_copied_table_compresses_better_than_default_codec(
    spark, hot_passenger_dir, tmp_path
):
    tables = open_tables(spark, hot_passenger_dir)
    copied_database = copy_with_schema(
        tables, str(tmp_path / "copy"), {TICKET.name: TICKET}, CLOCK
    )
    tables[TICKET.name].write.parquet(str(tmp_path / "plain"))
    copy_bytes, default_codec_bytes = (
        sum(
            part_file.stat().st_size
            for part_file in (tmp_path / subdir).rglob("part-*")
        )
        for subdir in ("copy", "plain")
    )
    assert copy_bytes < 0.7 * default_codec_bytes
    assert_same_rows(
        collect_tuples(copied_database.snapshot()[TICKET.name]),
        collect_tuples(tables[TICKET.name]),
    )
