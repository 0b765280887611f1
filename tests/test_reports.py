"""Tests for report behaviour not covered by row-set comparisons: worked examples, ordering, arguments and files."""

from datetime import date

import pytest

from flightops import open_tables
from flightops.presets import TODAY
from flightops.reports import procedures, queries, views
from flightops.reports.duckdb_sql import DEPARTURE_BOARD
from flightops.reports.procedures import CapacityMode
from flightops.sources.literals import create_local_df
from tests.support.tables import (
    row,
    collect_tuples,
    write_tables,
)

# (ticket count, seat capacity) for flights 1 to 7, each on a distinct route.
OCCUPANCY_CASES = [
    (100, 100),
    (90, 100),
    (49, 100),
    (23, 160),
    (3, 0),
    (0, 100),
    (1808, 2009),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    flights = [
        row(
            "vuelo",
            flight_id,
            capacidad_pasajeros=capacity,
            aeropuerto_destino_id=flight_id,
        )
        for flight_id, (_, capacity) in enumerate(OCCUPANCY_CASES, 1)
    ]
    ticket_flight_ids = [
        flight_id
        for flight_id, (num_tickets, _) in enumerate(OCCUPANCY_CASES, 1)
        for _ in range(num_tickets)
    ]
    tickets = [
        row("ticket_aereo", ticket_id, vuelo_id=flight_id)
        for ticket_id, flight_id in enumerate(ticket_flight_ids)
    ]
    rows_by_table = {
        "aerolinea": [row("aerolinea", 1)],
        "vuelo": flights,
        "ticket_aereo": tickets,
    }
    return open_tables(
        spark, write_tables(tmp_path_factory.mktemp("loads"), rows_by_table)
    )


def test_occupancy_category_uses_unrounded_ratio(tables):
    assert [
        record[-3:] for record in sorted(collect_tuples(views.flight_occupancy(tables)))
    ] == [
        (0, 100.0, "LLENO"),
        (10, 90.0, "LLENO"),
        (51, 49.0, "BAJA"),
        (137, 14.38, "BAJA"),
        (-3, None, "BAJA"),
        (100, 0.0, "BAJA"),
        (201, 90.0, "ALTA"),
    ]


def test_returns_row_for_each_requested_flight_including_unknown_ids(spark, tables):
    requested_flights_df = create_local_df(
        spark, [(2,), (5,), (99,)], "vuelo_id bigint"
    )
    assert sorted(
        collect_tuples(procedures.flight_stats(tables, requested_flights_df))
    ) == [
        (2, 90, 0, 0, 90.0),
        (5, 3, 0, 0, 0.0),
        (99, 0, 0, 0, 0.0),
    ]
    assert sorted(
        collect_tuples(procedures.classify_flights(tables, requested_flights_df))
    ) == [
        (2, "ALTA_DEMANDA", "Alta demanda. Ocupación: 90.00%"),
        (5, "SIN_RESERVAS", "No hay reservas para este vuelo"),
        (99, "SIN_RESERVAS", "No hay reservas para este vuelo"),
    ]


@pytest.mark.parametrize(
    "capacity, score, rating",
    [
        (CapacityMode.PER_TICKET, 1.0, "NO_RENTABLE"),
        (CapacityMode.PER_FLIGHT, 100.0, "ALTA"),
    ],
)
def test_route_profitability_of_full_flight_in_each_capacity_mode(
    spark, tables, capacity, score, rating
):
    routes_df = create_local_df(
        spark, [(1, 1), (8, 9)], "origen_id bigint, destino_id bigint"
    )
    profitability_df = procedures.route_profitability(
        tables, 14, TODAY, routes_df, capacity
    )
    assert sorted(collect_tuples(profitability_df)) == [
        (1, 1, 1, score, 100, rating),
        (8, 9, 0, 0.0, 0, "NO_RENTABLE"),
    ]


def test_baggage_preview_returns_ten_complete_rows(spark, sample_dir):
    preview = collect_tuples(queries.baggage_preview(spark, sample_dir))
    assert len(preview) == 10 and set(preview) <= {
        record
        for record in collect_tuples(queries.baggage_by_flight(spark, sample_dir))
        if record[2]
    }
