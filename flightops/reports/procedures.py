"""Parameterized reports. Each covers all flights, passengers or routes, or a requested subset."""

from __future__ import annotations

from datetime import date
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    desc,
    greatest,
    lit,
    when,
)

from flightops.functions.measures import null_to_zero, percent
from flightops.functions.text import concat_strict, full_name
from flightops.functions.times import within_lookback
from flightops.operators.groups import union_all
from flightops.reports.common import (
    ROUTE,
    flight_loads,
    flights,
    prepare_lookup,
    count_tickets_by,
    with_airports,
    with_check_in,
)
from flightops.reports.scales import DEMAND, DEMAND_MESSAGES, LOYALTY, PROFITABILITY
from flightops.storage.database import Tables


class CapacityMode(Enum):
    """Whether a flight's seats count toward route capacity once per ticket or once per flight."""

    # Legacy metric, kept so that historical ratings stay comparable: a full 100-seat flight scores 1%.
    PER_TICKET = "per_ticket"
    # True pooled occupancy: the same flight scores 100%.
    PER_FLIGHT = "per_flight"


def search_flights(
    tables: Tables, airline_id: int, start: date, end: date
) -> DataFrame:
    """Return an airline's flights from ``start`` to ``end`` inclusive, with airport cities, sorted by departure."""
    matching_flights = flights(tables).filter(
        (col("aerolinea_id") == airline_id) & col("fecha").between(start, end)
    )
    return (
        with_airports(matching_flights, tables, "ciudad")
        .select(
            col("vuelo_id").alias("id"),
            "numero_vuelo",
            "fecha",
            "hora_salida_programada",
            "origen",
            "destino",
            "resultado",
            "capacidad_pasajeros",
        )
        .orderBy("fecha", "hora_salida_programada")
    )


def flight_stats(tables: Tables, flight_ids: DataFrame | None = None) -> DataFrame:
    """Compute ticket, bag and check-in counts and the occupancy percentage per flight.

    If ``flight_ids`` is given, return one row per distinct ``vuelo_id`` in it, with zeros for unknown flights.
    Otherwise, include every flight that is in the flight table or referenced by a ticket or bag.
    """
    tickets = with_check_in(tables["ticket_aereo"], tables, "id")
    facts = union_all(
        [
            flights(tables).select("vuelo_id", "capacidad_pasajeros"),
            tickets.select("vuelo_id", "checked_in", lit(True).alias("ticket")),
            tables["equipaje"].select("vuelo_id", lit(True).alias("bag")),
        ]
    )
    count_columns = {
        "total_pasajeros": "ticket",
        "total_equipaje": "bag",
        "check_in_completados": "checked_in",
    }
    totals = facts.groupBy("vuelo_id").agg(
        *(count(column).alias(name) for name, column in count_columns.items()),
        F.max("capacidad_pasajeros").alias("seats"),
    )
    occupancy = null_to_zero(percent(col("total_pasajeros"), col("seats"))).cast(
        "double"
    )
    return _get_results_for_keys(flight_ids, totals, "vuelo_id").select(
        "vuelo_id",
        *(null_to_zero(name).alias(name) for name in count_columns),
        occupancy.alias("porcentaje_ocupacion"),
    )


def classify_flights(tables: Tables, flight_ids: DataFrame | None = None) -> DataFrame:
    """Assign each flight a demand class and message. Unknown flights and those without seats count as unbooked."""
    occupancy = null_to_zero(percent(col("tickets"), col("capacidad_pasajeros")))
    flights_with_occupancy = _get_results_for_keys(
        flight_ids, flight_loads(tables), "vuelo_id"
    ).withColumn("occupancy", occupancy)
    classified = flights_with_occupancy.withColumn(
        "clasificacion", DEMAND.label(col("occupancy"))
    )
    base_message = create_map(
        *(lit(text) for pair in DEMAND_MESSAGES.items() for text in pair)
    )[col("clasificacion")]
    message = when(
        col("occupancy") > 0,
        concat_strict(base_message, ". Ocupación: ", col("occupancy"), "%"),
    )
    return classified.select(
        "vuelo_id", "clasificacion", message.otherwise(base_message).alias("mensaje")
    )


def passenger_tiers(tables: Tables) -> DataFrame:
    """Return the ticket count and loyalty tier for each passenger with at least one ticket."""
    passenger_names = prepare_lookup(
        tables["pasajero"], "pasajero_id", full_name().alias("nombre_completo")
    )
    ticket_count = col("tickets")
    return (
        count_tickets_by(tables, "pasajero_id")
        .join(passenger_names, "pasajero_id")
        .select(
            "pasajero_id",
            "nombre_completo",
            ticket_count.alias("total_vuelos"),
            LOYALTY.label(ticket_count).alias("categoria"),
        )
    )


def frequent_flyers(tables: Tables, min_tickets: int) -> DataFrame:
    """Return passengers with at least ``min_tickets`` tickets, sorted by ticket count descending."""
    return (
        passenger_tiers(tables)
        .filter(col("total_vuelos") >= min_tickets)
        .orderBy(desc("total_vuelos"))
    )


def counted_seats(capacity: CapacityMode) -> Column:
    """Return the number of seats that a ``flight_loads`` row contributes to its route's capacity."""
    multiplier = (
        greatest("tickets", lit(1)) if capacity is CapacityMode.PER_TICKET else lit(1)
    )
    return col("capacidad_pasajeros") * multiplier


def route_profitability(
    tables: Tables,
    lookback_days: int,
    as_of: date,
    routes: DataFrame | None = None,
    capacity: CapacityMode = CapacityMode.PER_TICKET,
) -> DataFrame:
    """Rate each directed route by the occupancy of its flights from ``lookback_days`` before ``as_of`` onward.

    Covers the ``origen_id, destino_id`` pairs in ``routes`` if given, otherwise every route ever scheduled.
    """
    is_recent = within_lookback(col("fecha"), lookback_days, as_of)
    totals = (
        flight_loads(tables)
        .groupBy(*ROUTE)
        .agg(
            count_if(is_recent).alias("flights"),
            F.sum(when(is_recent, col("tickets"))).alias("passengers"),
            F.sum(when(is_recent, counted_seats(capacity))).alias("seats"),
        )
    )
    route_metrics = _get_results_for_keys(routes, totals, *ROUTE).select(
        *ROUTE,
        null_to_zero("flights").alias("total_vuelos"),
        null_to_zero(percent(col("passengers"), col("seats")))
        .cast("double")
        .alias("promedio_ocupacion"),
        null_to_zero("passengers").alias("total_pasajeros"),
    )
    return route_metrics.withColumn(
        "rentabilidad", PROFITABILITY.label(col("promedio_ocupacion"))
    )


def _get_results_for_keys(
    requested_keys: DataFrame | None, results: DataFrame, *key_columns: str
) -> DataFrame:
    """Return one row per distinct requested key, or all results if ``requested_keys`` is None.

    Spark pushes the semi join below the aggregation when the key set is small.
    """
    if requested_keys is None:
        return results
    distinct_keys = requested_keys.select(*key_columns).distinct()
    return distinct_keys.join(
        results.join(distinct_keys, list(key_columns), "left_semi"),
        list(key_columns),
        "left",
    )
