"""Tests for load and request rules, using small hand-written inputs."""

from datetime import date, datetime

import pytest

from flightops import Database
from flightops.airport import (
    AIRCRAFT,
    BAG,
    FLIGHT,
    GATE,
    PASSENGER,
    SCHEMA,
    TERMINAL,
    TICKET,
)
from flightops.operators.conform import blank_to_null, conform
from flightops.operators.merge import (
    ACTION,
    REASON,
    SourceBatch,
    insert_or_quarantine,
    upsert_patch,
)
from flightops.plans import occupancy, phases
from flightops.plans.load import Load
from flightops.presets import CLOCK
from flightops.reports.views import flight_occupancy
from flightops.sources.literals import create_local_df
from tests.support.tables import (
    assert_same_rows,
    lines,
    row,
    collect_tuples,
    write_tables,
)

FOREIGN_KEYS = {"ticket_aereo_id": "1", "vuelo_id": "1"}
BOOKING = {
    "pasajero_id": "1",
    "vuelo_id": "1",
    "estado_ticket": "EMITIDO",
    "fecha_emision": "2025-01-10",
}


@pytest.fixture
def database(spark, tmp_path):
    tables = {name: [row(name, 1)] for name in SCHEMA}
    tables["vuelo"].append(row("vuelo", 2, numero_vuelo="ZÁ1"))
    tables["aeronave"] = [row("aeronave", 1, capacidad_pasajeros=180)]
    tables["ticket_aereo"] = [row("ticket_aereo", 1, pnr="ÁB1", asiento="1A")]
    return Database(spark, write_tables(tmp_path, tables))


def verdicts(merge):
    return [
        reason or action
        for _, action, reason in sorted(
            collect_tuples(merge.outcomes, "seq", ACTION, REASON)
        )
    ]


def test_alias_is_used_only_when_canonical_column_is_missing(spark):
    source_df = create_local_df(
        spark,
        [(1, "x", "90", None)],
        "seq bigint, modelo string, capacidad string, capacidad_pasajeros string",
    )
    assert collect_tuples(
        conform(source_df, AIRCRAFT, CLOCK), "capacidad_pasajeros"
    ) == [(None,)]
    assert collect_tuples(
        conform(source_df.drop("capacidad_pasajeros"), AIRCRAFT, CLOCK),
        "capacidad_pasajeros",
    ) == [(90,)]
    assert conform(
        source_df.withColumnRenamed("modelo", "Modelo"), AIRCRAFT, CLOCK
    ).isEmpty()


def test_only_empty_strings_and_nan_become_null(spark):
    df = create_local_df(
        spark, [("", float("nan")), (" ", 0.0)], "text string, number double"
    )
    assert collect_tuples(blank_to_null(df)) == [(None, None), (" ", 0.0)]


def test_foreign_keys_resolve_within_delivery_and_orphans_do_not_fail_phase(
    spark, database
):
    gates = [
        {"terminal_id": terminal_id, "identificador": "P"}
        for terminal_id in ("5", "6", "7")
    ]
    terminals_df = lines(
        spark,
        TERMINAL,
        {"id": "5", "nombre": "A"},
        {"id": "5.0", "nombre": "B"},
        {"nombre": "C"},
    )
    delivery = phases.read_delivery(
        {"terminal": terminals_df, "puerta": lines(spark, GATE, *gates)}
    )
    phase = phases.master_phase(database.snapshot(), delivery, CLOCK)
    assert phase.confirmed and verdicts(phase.merges["puerta"]) == [
        "insertada",
        "insertada",
        "huerfana",
    ]
    assert sorted(collect_tuples(phase.merges["terminal"].changes)) == [
        (5, "A", CLOCK),
        (6, "C", CLOCK),
    ]
    assert sorted(collect_tuples(phase.merges["puerta"].changes, "id", "estado")) == [
        (2, "LIBRE"),
        (3, "LIBRE"),
    ]


def test_flight_with_zero_foreign_key_is_not_an_orphan_and_fails_phase(spark, database):
    delivery = phases.read_delivery(
        {"vuelo": lines(spark, FLIGHT, {"aerolinea_id": "0"})}
    )
    assert not phases.master_phase(database.snapshot(), delivery, CLOCK).confirmed


def test_skips_source_when_parent_table_is_not_in_schema(spark, database, caplog):
    database_without_flights = Database(
        spark,
        database.root,
        {name: spec for name, spec in SCHEMA.items() if name != "vuelo"},
    )
    delivery = phases.read_delivery({"equipaje": lines(spark, BAG, FOREIGN_KEYS)})
    assert not phases.related_phase(
        database_without_flights.snapshot(), delivery, CLOCK
    ).merges
    assert "no table vuelo" in caplog.text


def test_quarantined_row_does_not_reserve_id_or_unique_key(spark, database):
    passenger = {"id": "8", "nombre": "Ana", "apellido": "Paz", "documento": "D"}
    passengers_df = lines(
        spark,
        PASSENGER,
        {**passenger, "check_in": "sí"},
        passenger,
        passenger,
        {**passenger, "id": "", "documento": "d "},
        {},
    )
    merge = insert_or_quarantine(
        database.snapshot(), SourceBatch(passengers_df, PASSENGER), CLOCK
    )
    assert verdicts(merge) == ["tipo", "insertada", "repetida", "unico", "vacia"]
    assert sorted(collect_tuples(merge.rejects, "seq", "documento", "check_in")) == [
        (1, "D", "sí"),
        (3, "D", None),
        (4, "d ", None),
    ]


def test_ticket_merge_upserts_by_pnr_and_deduplicates_before_validating(
    spark, database
):
    source_records = [
        {"pnr": "ab1 ", "vuelo_id": "2"},
        {"pnr": "N", "vuelo_id": "9"},
        {"pnr": "N"},
        {"pnr": "n", "id": "77"},
        {"pnr": "Ñ"},
    ]
    tickets_df = lines(
        spark, TICKET, *({**BOOKING, **record} for record in source_records)
    )
    merge = phases.merge_tickets(
        database.snapshot(), SourceBatch(tickets_df, TICKET), CLOCK
    )
    assert verdicts(merge) == [
        "actualizada",
        "referencia",
        "repetida",
        "insertada",
        "unico",
    ]
    assert sorted(
        collect_tuples(
            merge.changes, "id", "pnr", "vuelo_id", "asiento", "fecha_emision"
        )
    ) == [
        (1, "ÁB1", 2, None, datetime(2025, 1, 1)),
        (2, "n", 1, None, datetime(2025, 1, 10)),
    ]


def test_upsert_patch_ignores_nulls_and_does_not_reuse_released_tag(spark, database):
    patches = [
        {"id": "1", "estado": "PERDIDO"},
        {"id": "1", "tag": "B"},
        {"id": "5", "tag": "1"},
        {"id": "5"},
    ]
    patches += [{"id": "5", "tag": "C"}, {"id": "5"}]
    bags_df = lines(spark, BAG, *({**FOREIGN_KEYS, **patch} for patch in patches))
    merge = upsert_patch(database.snapshot(), SourceBatch(bags_df, BAG), CLOCK)
    assert verdicts(merge) == [
        "actualizada",
        "actualizada",
        "unico",
        "valor",
        "insertada",
        "actualizada",
    ]
    assert sorted(collect_tuples(merge.changes, "id", "tag", "estado")) == [
        (1, "B", "PERDIDO"),
        (5, "C", "REGISTRADO"),
    ]


def test_incremental_occupancy_refresh_matches_full_recompute_and_is_idempotent(
    spark, database, tmp_path
):
    occupancy.store_occupancy(database)
    delivery = phases.read_delivery(
        {TICKET.name: lines(spark, TICKET, {**BOOKING, "pnr": "AB1", "vuelo_id": "2"})}
    )
    phase = Load(database, str(tmp_path / "out"), CLOCK).run_phase(
        "tickets", phases.ticket_phase, delivery
    )
    affected_flights = occupancy.affected_flights(phase.merges[TICKET.name])

    assert sorted(
        collect_tuples(occupancy.refresh_occupancy(database, affected_flights))
    ) == [
        (1, 1, 0, "LLENO", "BAJA"),
        (2, 0, 1, "BAJA", "LLENO"),
    ]
    refreshed = database.snapshot()
    assert_same_rows(
        collect_tuples(refreshed[occupancy.OCCUPANCY_TABLE]),
        collect_tuples(flight_occupancy(refreshed)),
    )
    assert occupancy.refresh_occupancy(database, affected_flights).isEmpty()
    assert database.snapshot().version == refreshed.version
