"""Generators for a small edge-case database and a dirty input batch. All names, contacts and errors are synthetic.

Values are drawn from small pools so that ties, duplicate keys, boundary values and hot keys occur frequently.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from flightops.airport import FLIGHT, MASTER_TABLES, SCHEMA
from flightops.schema import ColumnSpec, TableSpec
from tests.support.tables import Rows

_ROW_COUNTS = {
    "aerolinea": 4,
    "aeropuerto": 9,
    "terminal": 3,
    "puerta": 5,
    "aeronave": 5,
    "vuelo": 90,
    "pasajero": 70,
    "ticket_aereo": 500,
    "pase_abordar": 0,
    "equipaje": 200,
    "embarque": 400,
    "log_cambios": 200,
}
_LARGE_ID = 2**53 + 1
_TEXTS = [
    "a",
    "A",
    " ",
    "NA",
    "null",
    'dijo "sí", y\\',
    "dos\nlíneas",
    "cr\r\nlf",
    "ñ\U0001f9f3",
    "<&>",
    "_x000A_",
    "a+b%20/=",
]
_CHOICES = {
    "numero_vuelo": ["ZQ1", "zq1", "ZQ1 ", "ZÁ2", "ZA2", "ZQ3"],
    "capacidad_pasajeros": [-3, 0, 1, 2, 3, 5, 8, 10, 160, 2**31 - 1],
    "resultado": ["A_TIEMPO", "A_TIEMPO", "CANCELADO", "cancelado"],
    "check_in": [0, 1, 1, 2],
    "asiento": ["1A", "1a", " 1A ", "2B", "", " ", "3C"],
    "estado_ticket": ["EMITIDO", "CANCELADO", "emitido"],
    "estado": [
        "OK",
        "OK",
        "OK",
        "ok",
        "PERDIDO",
        "PERDIDO ",
        "ENTREGADO",
        "REGISTRADO",
    ],
    "quien": ["SISTEMA", "SISTEMA", "sistema", "agente", "agente "],
    "que": [
        "ticket_aereo",
        "embarque",
        "vuelo",
        "VUELO",
        "puerta",
        "terminal",
        "a+b%20/= ",
    ],
    "accion": ["ALTA", "alta", "CERRAR"],
    "email": ["nadie@example.test"] * 25
    + [
        " ",
        *(f"{name}{n}@example.test" for name in ("p", " P") for n in range(14)),
    ],
    "telefono": [
        "sin número",
        "٣",
        *(
            template.format(n)
            for template in ("555-01{:02}", "(555) 01{:02}")
            for n in range(30)
        ),
    ],
}
_DAYS = [
    datetime(2024, 10, 6),
    datetime(2024, 11, 30, 20),
    datetime(2024, 12, 15, 18),
    datetime(2025, 1, 14, 20),
]
_BAD_NUMBERS = [
    "abc",
    "nan",
    "1d",
    "0x1F",
    "1_000",
    "1e30",
    "9223372036854775808",
    "٣",
    ".",
    "-",
]
_BAD_DATES = [
    "2024",
    "2024-02-30",
    "0999-01-01",
    "2024-01-01 24:00:00",
    " 2024-01-01",
    "2024-01-01\n",
    "2024-01-01T10:00:00",
]


def _random_timestamp(rng: Random) -> datetime:
    jitter_micros = rng.choice([0, 0, 0, 0, 0, 1, -1, 500_000, 1_000_000])
    return rng.choice(_DAYS) + timedelta(
        minutes=15 * rng.randrange(40), microseconds=jitter_micros
    )


def _random_id(rng: Random, table: str, beyond: int) -> int:
    """Return id 1 a third of the time, otherwise a random id from the table's id range extended by ``beyond``."""
    return (
        1
        if rng.random() < 1 / 3
        else rng.choice([_LARGE_ID, *range(_ROW_COUNTS[table] + beyond)])
    )


def _random_key_variant(rng: Random, number: int) -> str:
    return rng.choice(
        [
            "A{:x}",
            "A{:x}",
            "a{:x}",
            "Á{:x}",
            "a\N{COMBINING ACUTE ACCENT}{:x}",
            "A{:x} ",
        ]
    ).format(number)


def _random_value(rng: Random, column: ColumnSpec) -> object:
    if column.nullable and rng.random() < 0.2:
        return None
    if column.parent:
        return _random_id(rng, column.parent, beyond=1)
    if column.base_type == "datetime":
        return _random_timestamp(rng)
    if column.base_type == "date":
        return _random_timestamp(rng).date()
    return rng.choice(
        _CHOICES.get(column.name, _TEXTS if column.is_text else [1, 2, 7, 10**6])
    )


def _generate_stored_tables(rng: Random) -> dict[str, Rows]:
    tables: dict[str, Rows] = {}
    for name, spec in SCHEMA.items():
        tables[name] = []
        for row_number in range(1, _ROW_COUNTS[name] + 1):
            row = {
                c.name: (
                    _random_key_variant(rng, row_number)
                    if c.unique
                    else _random_value(rng, c)
                )
                for c in spec.columns
            }
            row["id"] = _LARGE_ID if row_number == _ROW_COUNTS[name] else row_number
            if spec is FLIGHT:
                row["llegada_programada"] = row["hora_salida_programada"] + timedelta(
                    minutes=15 * rng.randint(-3, 8)
                )
            tables[name].append(_maybe_assign_booked_flight(rng, row, tables))
    return tables


def _maybe_assign_booked_flight(
    rng: Random, row: dict, tables: dict[str, Rows]
) -> dict:
    if {"ticket_aereo_id", "vuelo_id"} <= row.keys() and rng.random() < 0.8:
        flight_by_ticket = {
            ticket["id"]: ticket["vuelo_id"] for ticket in tables["ticket_aereo"]
        }
        return {**row, "vuelo_id": flight_by_ticket.get(row["ticket_aereo_id"], 1)}
    return row


def _line(rng: Random, spec: TableSpec, tables: dict[str, Rows]) -> dict:
    if rng.random() < 0.04:
        return {"id": rng.choice(["", "abc", None]), "notas": rng.choice(_TEXTS)}
    row_count = _ROW_COUNTS[spec.name]
    values = {}
    for column in spec.cells:
        if column.name == "id":
            values["id"] = rng.choice(
                [None, None, None, 1, *range(row_count - 5, row_count + 15)]
            )
        elif column.unique:
            values[column.name] = _random_key_variant(
                rng, rng.randint(max(row_count - 8, 0), row_count + 40)
            )
        elif column.parent:
            values[column.name] = _random_id(
                rng, column.parent, beyond=3 if spec in MASTER_TABLES else 8
            )
        else:
            values[column.name] = _random_value(rng, column)
    values = _maybe_assign_booked_flight(rng, values, tables)
    return {
        **{
            name: _random_raw_value(rng, spec[name], value)
            for name, value in values.items()
        },
        "notas": rng.choice(_TEXTS),
    }


def _random_raw_value(rng: Random, column: ColumnSpec, value: object) -> str | None:
    """Format a value as raw input text that is usually valid but sometimes missing or malformed."""
    random_draw = rng.random()
    if value is None or random_draw < (0.02 if column.is_identifier else 0.1):
        return rng.choice([None, ""])
    inject_error = random_draw > 0.97
    if column.is_text:
        return (
            str(value).ljust(column.max_length + rng.randint(0, 1))
            if inject_error
            else str(value)
        )
    if column.base_type in ("date", "datetime"):
        return (
            rng.choice(_BAD_DATES)
            if inject_error
            else str(value)[: rng.choice([10, 19, 19])]
        )
    if column.yes_no:
        return rng.choice(
            [" SÍ ", "no", "T", "1", "2", "128", "quizá", "\N{NO-BREAK SPACE}y"]
        )
    templates = ["{}", "{}", " {}\t", "\N{EM SPACE}{}"] + (
        ["{}.0", "{}.9", "{}0e-1", "{}."] if column.is_identifier else []
    )
    return (
        rng.choice(_BAD_NUMBERS)
        if inject_error
        else rng.choice(templates).format(value)
    )
