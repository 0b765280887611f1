"""Flight disruption reports: on-time performance and passenger rebooking."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    hour,
    isnotnull,
    lit,
    struct,
    when,
)

from flightops.airport import FLIGHT_CANCELLED, TICKET_CANCELLED
from flightops.functions.measures import null_to_zero, percent
from flightops.functions.times import MINUTE, elapsed, timestamp_literal, month_label
from flightops.operators.batch import skew_aware_join
from flightops.operators.groups import union_all
from flightops.operators.ordered import PrecedingAggregate, with_running_aggregates
from flightops.reports.common import ROUTE, flight_loads, flights, prepare_lookup
from flightops.storage.database import Tables

# Flight outcomes that are counted separately, mapped to their output column names.
_ON_TIME = {"A_TIEMPO": "a_tiempo"}
_DISRUPTED = {
    "DEMORADO": "demorados",
    "DESVIADO": "desviados",
    FLIGHT_CANCELLED: "cancelados",
}

_LEAVES = "hora_salida_programada"


def on_time_performance(tables: Tables, as_of: datetime) -> DataFrame:
    """Summarize monthly outcomes of flights scheduled before ``as_of``: by airline, by origin and by departure hour.

    The on-time percentage excludes flights with an unknown outcome.
    """
    dimensions = {
        "aerolinea": col("aerolinea_id"),
        "origen": col("origen_id"),
        "hora": hour(_LEAVES).cast("bigint"),
    }
    exploded_dimensions = explode(
        create_map(
            *(expr for name, key in dimensions.items() for expr in (lit(name), key))
        )
    )
    outcome = col("resultado")
    outcome_columns = _ON_TIME | _DISRUPTED
    known_count = count_if(outcome.isin(*outcome_columns))
    return (
        flight_loads(tables)
        .filter(col(_LEAVES) < timestamp_literal(as_of))
        .select(
            exploded_dimensions.alias("nivel", "clave"),
            month_label(col("fecha")).alias("mes"),
            outcome,
            "tickets",
        )
        .groupBy("nivel", "clave", "mes")
        .agg(
            count("*").alias("vuelos"),
            *(
                count_if(outcome == value).alias(name)
                for value, name in outcome_columns.items()
            ),
            (count("*") - known_count).alias("sin_dato"),
            null_to_zero(F.sum(when(outcome.isin(*_DISRUPTED), col("tickets")))).alias(
                "tickets_afectados"
            ),
            percent(count_if(outcome.isin(*_ON_TIME)), known_count)
            .cast("double")
            .alias("porcentaje_puntual"),
        )
    )


def plan_rebooking(tables: Tables) -> DataFrame:
    """Assign each active ticket on a cancelled flight the first free seat, if any, on a later flight on the same route.

    Tickets are prioritized by original departure time, then by issue time. To avoid sequential allocation, each route's
    free seats and tickets are both indexed in order. A ticket's seat index is its own index plus the number of earlier
    seats left unused, which is a running maximum. As a result, no ticket is ever paired with more than one flight.
    """
    is_cancelled = col("resultado").eqNullSafe(FLIGHT_CANCELLED)
    free_seats = (col("capacidad_pasajeros") - col("tickets")).alias("free")
    candidate_flights = (
        flight_loads(tables)
        .filter(~is_cancelled)
        .select(*ROUTE, _LEAVES, col("vuelo_id").alias("offer"), free_seats)
    )
    active_tickets = tables["ticket_aereo"].filter(
        col("estado_ticket") != TICKET_CANCELLED
    )
    tickets_to_rebook = skew_aware_join(
        prepare_lookup(
            active_tickets, "ticket_id", "pasajero_id", "vuelo_id", "fecha_emision"
        ),
        flights(tables).filter(is_cancelled).select("vuelo_id", *ROUTE, _LEAVES),
        "vuelo_id",
        "ticket_id",
    )
    # Nulls sort first, so a flight precedes tickets with the same departure time, which cannot be rebooked onto it.
    sort_columns = [_LEAVES, "fecha_emision", "ticket_id", "offer"]
    is_ticket = isnotnull("ticket_id")
    running_totals = with_running_aggregates(
        union_all([candidate_flights.filter("free > 0"), tickets_to_rebook]),
        ROUTE,
        sort_columns,
        seats_before=PrecedingAggregate(F.sum, col("free")),
        tickets_before=PrecedingAggregate(F.sum, is_ticket.cast("int")),
    )
    seat_surplus = when(is_ticket, col("seats_before") - col("tickets_before"))
    seat_index = when(
        is_ticket, col("tickets_before") + greatest("unused", seat_surplus)
    ).otherwise(col("seats_before"))
    indexed_df = with_running_aggregates(
        running_totals,
        ROUTE,
        sort_columns,
        unused=PrecedingAggregate(F.max, seat_surplus),
    ).withColumn("seat", seat_index)

    seat_range = when(~is_ticket, struct("seat", "free", "offer", _LEAVES))
    matched_df = with_running_aggregates(
        indexed_df,
        ROUTE,
        ["seat", "ticket_id"],
        flight=PrecedingAggregate(F.max, seat_range),
    ).filter(is_ticket)
    assigned_flight = when(
        col("seat") < col("flight.seat") + col("flight.free"), col("flight")
    )
    delay = elapsed(col(_LEAVES), assigned_flight[_LEAVES], MINUTE).alias(
        "minutos_retraso"
    )
    return matched_df.select(
        "ticket_id",
        "pasajero_id",
        "vuelo_id",
        assigned_flight["offer"].alias("nuevo_vuelo_id"),
        delay,
    )
