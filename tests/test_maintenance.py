"""Tests for repair and archive jobs, using small hand-written inputs."""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from flightops import Database
from flightops.airport import SCHEMA
from flightops.cli import main
from flightops.plans import archive, repair
from tests.support.fixtures import settings
from tests.support.plans import get_physical_plan
from tests.support.tables import row, collect_tuples, write_tables


@pytest.fixture
def database_with(spark, tmp_path):
    """Return a database factory that seeds each table with a valid row (id 1) plus any extra rows, keyed by id."""

    def build_database(**extra_rows):
        overrides_by_table = {
            name: {1: {}, **extra_rows.get(name, {})} for name in SCHEMA
        }
        tables = {
            name: [
                row(name, row_id, **overrides)
                for row_id, overrides in overrides_by_table[name].items()
            ]
            for name in SCHEMA
        }
        return Database(spark, write_tables(tmp_path, tables))

    return build_database


def ids(df):
    return sorted(row_id for (row_id,) in collect_tuples(df, "id"))


def test_orphan_quarantine_cascades_to_children_but_nulls_gate_references(
    database_with,
):
    database = database_with(
        puerta={2: {"terminal_id": 0}},
        aeronave={2: {"aerolinea_id": 9}},
        vuelo={
            2: {"aeronave_id": 2, "puerta_id": 9},
            3: {"puerta_id": 2},
            4: {"aeronave_id": 2, "aerolinea_id": 8},
        },
        ticket_aereo={2: {"vuelo_id": 2}, 3: {"vuelo_id": 3}},
        equipaje={2: {"ticket_aereo_id": 2}},
    )
    assert sorted(collect_tuples(repair.quarantine_orphans(database))) == [
        ("aeronave", 2, "huerfana", "aerolinea_id", 9),
        ("equipaje", 2, "arrastrada", "ticket_aereo_id", 2),
        ("puerta", 2, "huerfana", "terminal_id", 0),
        ("ticket_aereo", 2, "arrastrada", "vuelo_id", 2),
        ("vuelo", 2, "arrastrada", "aeronave_id", 2),
        ("vuelo", 3, "desvinculada", "puerta_id", 2),
        ("vuelo", 4, "huerfana", "aerolinea_id", 8),
    ]
    tables = database.snapshot()
    assert sorted(collect_tuples(tables["vuelo"], "id", "puerta_id")) == [
        (1, None),
        (3, None),
    ]
    assert collect_tuples(tables["huerfanas_equipaje"], "tag", "accion", "valor") == [
        ("2", "arrastrada", 2)
    ]
    assert (
        ids(tables["huerfanas_vuelo"]) == [2, 4] and "huerfanas_embarque" not in tables
    )
    assert (
        repair.quarantine_orphans(database).isEmpty()
        and database.snapshot().version == 1
    )


def test_deduplicates_boardings_after_merging_duplicate_flights(database_with):
    database = database_with(
        vuelo={2: {"creado_en": datetime(2025, 1, 9)}, 3: {"numero_vuelo": "X"}},
        ticket_aereo={2: {"vuelo_id": 2}, 3: {"vuelo_id": 3}},
        embarque={
            2: {"vuelo_id": 2},
            3: {"vuelo_id": 2, "hora_embarque": datetime(2025, 1, 9)},
        },
    )
    assert sorted(collect_tuples(repair.remove_double_loads(database))) == [
        ("embarque", 2, "eliminada", 1, 1),
        ("embarque", 3, "redirigida", None, 1),
        ("ticket_aereo", 2, "redirigida", None, 1),
        ("vuelo", 2, "eliminada", 1, 1),
    ]
    tables = database.snapshot()
    assert ids(tables["vuelo"]) == [1, 3] and sorted(
        collect_tuples(tables["embarque"], "id", "vuelo_id")
    ) == [(1, 1), (3, 1)]
    assert sorted(collect_tuples(tables["ticket_aereo"], "id", "vuelo_id")) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]
    assert collect_tuples(tables["duplicados_vuelo"], "id", "conservado_id") == [(2, 1)]
    assert (
        main(["repair", database.root, "doubles"]) == 0
        and database.snapshot().version == 1
    )


def test_archiving_is_idempotent_and_later_cutoff_appends(database_with):
    database = database_with(
        vuelo={
            2: {"fecha": date(2024, 10, 31)},
            3: {"fecha": date(2024, 11, 30)},
            4: {"fecha": date(2024, 12, 1)},
        },
        ticket_aereo={2: {"vuelo_id": 2}, 4: {"vuelo_id": 4}},
        equipaje={
            2: {"ticket_aereo_id": 2},
            3: {"ticket_aereo_id": 2, "vuelo_id": 3},
            4: {"vuelo_id": 99},
        },
    )
    original_tables = database.snapshot()
    for _ in range(2):
        archive.archive_flights(database, date(2024, 12, 1))
    tables = database.snapshot()
    assert tables.version == 1 and ids(tables["vuelo"]) == ids(tables["equipaje"]) == [
        1,
        4,
    ]
    assert sorted(collect_tuples(tables["archivo_equipaje"], "id", "mes")) == [
        (2, "2024-10"),
        (3, "2024-11"),
    ]

    assert main(["archive", database.root, "2025-01-01"]) == 0
    tables = database.snapshot()
    all_tickets_df = tables["ticket_aereo"].union(
        tables["archivo_ticket_aereo"].drop("mes")
    )
    assert sorted(collect_tuples(all_tickets_df)) == sorted(
        collect_tuples(original_tables["ticket_aereo"])
    )
    assert ("ticket_aereo", "2024-12", 1, 4, 4, 1) in collect_tuples(
        archive.compute_archive_totals(tables)
    )


def test_archiving_few_flights_with_many_tickets_avoids_ticket_shuffle_join(
    spark, database_with, monkeypatch
):
    ticket_ids = range(2, 30_000)
    plans = {}
    original_write = DataFrameWriter.parquet
    bags = {
        n: {"ticket_aereo_id": n if n % 7 else None, "vuelo_id": (1, 3, None)[n % 3]}
        for n in range(2, 500)
    }
    database = database_with(
        vuelo={2: {"fecha": date(2024, 10, 31)}, 3: {"fecha": date(2024, 11, 30)}},
        ticket_aereo={
            n: {"vuelo_id": 1 + n % 2, "pnr": str(n**5 % 999_999_937)}
            for n in ticket_ids
        },
        equipaje=bags,
    )

    def capture_plan_and_write(writer, path):
        plans[path] = get_physical_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        archive.archive_flights(database, date(2024, 12, 1))

    [live_tickets_plan] = (
        plan for path, plan in plans.items() if "/ticket_aereo/" in path
    )
    assert "hashpartitioning" not in live_tickets_plan
    tables = database.snapshot()
    expected_months = {n: "2024-10" for n in bags if n % 7 and n % 2} | {
        n: "2024-11" for n in bags if n % 3 == 1
    }
    assert sorted(collect_tuples(tables["archivo_equipaje"], "id", "mes")) == sorted(
        expected_months.items()
    )
    assert ids(tables["equipaje"]) == [
        1,
        *(n for n in bags if n not in expected_months),
    ]
    assert ids(tables["ticket_aereo"]) == [1, *ticket_ids[::2]]
    assert ids(tables["archivo_ticket_aereo"]) == list(ticket_ids[1::2])
