"""Report tests with small hand-written inputs and manually calculated results, mostly covering boundary conditions."""

from datetime import date, datetime, timedelta

import pytest

from flightops import open_tables
from flightops.airport import SCHEMA
from flightops.network import contacts
from flightops.presets import CLOCK
from flightops.reports import bookings, disruptions, ground, procedures, schedule, views
from tests.support.tables import row, collect_tuples, write_tables


def at(minutes, seconds=0):
    return datetime(2025, 1, 1) + timedelta(minutes=minutes, seconds=seconds)


def flight(departure, origin=1, destination=2, **fields):
    route = {"aeropuerto_origen_id": origin, "aeropuerto_destino_id": destination}
    return {
        "hora_salida_programada": departure,
        "llegada_programada": departure + timedelta(hours=1),
        **route,
        **fields,
    }


@pytest.fixture
def stored(spark, tmp_path):
    """Provide a helper that writes the given rows with sequential IDs starting at 1 and opens the tables."""

    def build(**tables):
        rows = {
            name: [row(name, n, **fields) for n, fields in enumerate(records, 1)]
            for name, records in tables.items()
        }
        return open_tables(spark, write_tables(tmp_path, rows))

    return build


def test_loyalty_tiers_start_at_five_ten_and_twenty_tickets(stored):
    tiers = {
        3: "BRONZE",
        4: "BRONZE",
        5: "SILVER",
        9: "SILVER",
        10: "GOLD",
        19: "GOLD",
        20: "PLATINUM",
    }
    tables = stored(
        pasajero=[{}] * 20,
        ticket_aereo=[{"pasajero_id": n} for n in (2, *tiers) for _ in range(n)],
    )
    assert collect_tuples(procedures.frequent_flyers(tables, 3)) == [
        (n, "x x", n, tier) for n, tier in reversed(tiers.items())
    ]


def test_flights_exactly_45_minutes_apart_have_no_gate_conflict(stored):
    times = [at(0), at(45), at(90, -1), at(200), at(200)]
    tables = stored(
        vuelo=[
            *(flight(time, puerta_id=1) for time in times),
            flight(at(0), puerta_id=2),
            flight(at(0)),
        ]
    )
    conflicts = collect_tuples(
        schedule.gate_conflicts(tables),
        "vuelo_id",
        "conflictos",
        "segundos_al_mas_cercano",
    )
    assert sorted(conflicts) == [(2, 1, 2699), (3, 1, 2699), (4, 1, 0), (5, 1, 0)]


def test_connections_include_layover_of_exactly_six_hours(stored):
    onward_flights = [
        flight(at(420), 2, 3),
        flight(at(420, 1), 2, 3),
        flight(at(60), 2, 3),
    ]
    tickets = [
        {"pasajero_id": n, "vuelo_id": flight_id}
        for n in (2, 3, 4)
        for flight_id in (1, n)
    ]
    tables = stored(vuelo=[flight(at(0)), *onward_flights], ticket_aereo=tickets)
    assert collect_tuples(
        bookings.passenger_connections(tables), "ticket_id", "pasajero_id"
    ) == [(1, 2)]


def test_flight_closeout_uses_lower_median_boarding_time(stored):
    boardings = [
        (flight_id, minute)
        for flight_id, count in enumerate((3, 4, 5), 1)
        for minute in range(1, count + 1)
    ]
    scans = [
        {
            "ticket_aereo_id": ticket_id,
            "vuelo_id": flight_id,
            "hora_embarque": at(minute),
            "estado": "OK",
        }
        for ticket_id, (flight_id, minute) in enumerate(boardings, 1)
    ]
    tables = stored(
        vuelo=[{}] * 3,
        pasajero=[{"check_in": 1}],
        ticket_aereo=[
            *({"vuelo_id": flight_id} for flight_id, _ in boardings),
            {},
            {"pasajero_id": 2},
        ],
        embarque=[*scans, scans[0] | {"hora_embarque": at(50)}],
    )
    assert sorted(collect_tuples(ground.flight_closeout(tables, CLOCK))) == [
        (1, 5, 3, 2, 1, at(1), at(2), at(3)),
        (2, 4, 4, 0, 0, at(1), at(2), at(4)),
        (3, 5, 5, 0, 0, at(1), at(3), at(5)),
    ]


def test_contact_shared_by_more_than_twenty_passengers_is_treated_as_placeholder(
    stored,
):
    # The email addresses and phone numbers are synthetic.
    household = [{"email": "casa@example.org"}] * 19 + [
        {"email": " CASA@example.org", "telefono": "600-1"}
    ]
    tables = stored(
        pasajero=[
            *household,
            {"telefono": "(600) 1"},
            *[{"email": "agencia@example.org"}] * 21,
        ]
    )
    groups = sorted(
        collect_tuples(
            contacts.find_contact_groups(tables), "pasajero_id", "grupo_id", "miembros"
        )
    )
    assert groups == [(n, 1, 21) if n <= 21 else (n, n, 1) for n in range(1, 43)]


def test_detail_views_join_each_foreign_key_to_its_referenced_table(stored):
    tables = stored(
        **dict.fromkeys(SCHEMA, [{}])
        | {
            "aerolinea": [{"nombre": "Alas"}],
            "aeropuerto": [{"codigo_iata": "AAA"}, {"codigo_iata": "BBB"}],
            "terminal": [{"nombre": "Norte"}],
            "puerta": [
                {"identificador": "P1"},
                {"identificador": "P2", "terminal_id": 9},
            ],
            "pasajero": [{"nombre": "Ana", "apellido": "Paz"}],
            "vuelo": [flight(at(5), puerta_id=2), flight(at(5), destination=9)],
            "ticket_aereo": [{"asiento": "1A"}, {"vuelo_id": 2}, {"pasajero_id": 9}],
            "equipaje": [
                {"estado": status}
                for status in ("PERDIDO", "PERDIDO", "ENTREGADO", "perdido")
            ],
        }
    )
    day = date(2025, 1, 1)
    assert sorted(collect_tuples(views.baggage_by_flight(tables))) == [
        ("x", day, 0, 0, 0, 0, 0),
        ("x", day, 4, 0, 0, 1, 2),
    ]
    assert collect_tuples(views.ticket_manifest(tables)) == [
        (
            1,
            "1",
            "1A",
            "x",
            at(0),
            "Ana Paz",
            "1",
            None,
            None,
            1,
            "x",
            day,
            at(5),
            "Alas",
            "AAA",
            "BBB",
        )
    ]
    assert collect_tuples(views.boarding_detail(tables)) == [
        (1, at(0), "x", "x", day, "Ana Paz", "1", "1A", "P1", "Norte", "Alas")
    ]
    assert collect_tuples(views.flight_detail(tables)) == [
        (1, "x", day, at(5), at(65), "Alas", "x", "AAA", "BBB", "P2", None, 1, None)
    ]


def test_rebooking_prioritizes_earlier_flights_and_requires_strictly_later_departure(
    stored,
):
    flights = [
        flight(at(0), resultado="CANCELADO"),
        flight(at(0), capacidad_pasajeros=9),
        flight(at(30, 59), capacidad_pasajeros=4),
        flight(at(60), resultado="CANCELADO"),
        flight(at(70), capacidad_pasajeros=0),
        flight(at(90), capacidad_pasajeros=1),
        flight(at(99), 2, 1, capacidad_pasajeros=9),
    ]
    tickets = [
        {"vuelo_id": 4, "fecha_emision": at(-1)},
        {"vuelo_id": 4, "fecha_emision": at(-2)},
        {},
        {},
    ]
    tickets += [{"estado_ticket": "CANCELADO"}, {"vuelo_id": 3}, {"vuelo_id": 5}]
    assert sorted(
        collect_tuples(
            disruptions.plan_rebooking(stored(vuelo=flights, ticket_aereo=tickets))
        )
    ) == [
        (1, 1, 4, None, None),
        (2, 1, 4, 6, 30),
        (3, 1, 1, 3, 30),
        (4, 1, 1, 3, 30),
    ]


def test_on_time_rate_excludes_unknown_outcomes_and_flights_not_yet_due(stored):
    outcomes = ("A_TIEMPO", "A_TIEMPO", "DEMORADO", None, "demorado")
    flights = [
        *(flight(at(61), resultado=outcome) for outcome in outcomes),
        flight(CLOCK, resultado="CANCELADO"),
    ]
    tables = stored(
        vuelo=flights,
        ticket_aereo=[{"vuelo_id": flight_id} for flight_id in (1, 3, 3, 6)],
    )
    assert sorted(collect_tuples(disruptions.on_time_performance(tables, CLOCK))) == [
        (level, 1, "2025-01", 5, 2, 1, 0, 0, 2, 2, 66.67)
        for level in ("aerolinea", "hora", "origen")
    ]
