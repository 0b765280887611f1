"""Flight schedule reports: gate conflicts, aircraft rotations and airport traffic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from flightops.functions.measures import null_to_zero, integer_divide
from flightops.functions.times import MICROSECOND, SECOND, elapsed
from flightops.operators.groups import join_summary
from flightops.operators.ordered import (
    PrecedingAggregate,
    count_in_sliding_window,
    with_running_aggregates,
)
from flightops.reports.common import ROUTE, flight_loads, flights, prepare_lookup
from flightops.storage.database import Tables

MIN_GATE_SEPARATION = timedelta(minutes=45)

_LEAVES = "hora_salida_programada"
_LANDS = "llegada_programada"


def gate_conflicts(
    tables: Tables, min_separation: timedelta = MIN_GATE_SEPARATION
) -> DataFrame:
    """Return flights departing less than ``min_separation`` from another flight at the same gate.

    Conflicts are counted without generating flight pairs.
    """
    departures_df = (
        flights(tables)
        .filter(isnotnull("puerta_id"))
        .select("vuelo_id", "puerta_id", _LEAVES)
    )
    max_gap = min_separation - MICROSECOND
    conflicts_df = count_in_sliding_window(
        departures_df, "puerta_id", _LEAVES, before=max_gap, after=max_gap
    ).filter(col("nearby") > 1)
    seconds_to_nearest = when(col("simultaneous") > 1, 0).otherwise(
        integer_divide(col("gap"), lit(SECOND))
    )
    return join_summary(
        departures_df, conflicts_df, ["puerta_id", _LEAVES], "inner"
    ).select(
        *departures_df.columns,
        (col("nearby") - 1).alias("conflictos"),
        seconds_to_nearest.alias("segundos_al_mas_cercano"),
    )


def aircraft_rotations(tables: Tables) -> DataFrame:
    """Compare each flight with earlier flights of the same aircraft.

    ``salto`` flags an origin that differs from the previous destination. ``solape`` flags a departure scheduled before
    all earlier flights have arrived.
    """
    aircraft_df = prepare_lookup(
        tables["aeronave"], "aeronave_id", seats="capacidad_pasajeros"
    )
    capacity_diff = (col("capacidad_pasajeros").cast("bigint") - col("seats")).alias(
        "diferencia_capacidad"
    )
    flights_df = flights(tables).join(aircraft_df, "aeronave_id")
    rotations_df = with_running_aggregates(
        flights_df.select(
            "vuelo_id", "aeronave_id", _LEAVES, _LANDS, *ROUTE, capacity_diff
        ),
        keys=["aeronave_id"],
        order=[_LEAVES, "vuelo_id"],
        previous=PrecedingAggregate(
            F.max, struct(_LEAVES, "vuelo_id", _LANDS, "destino_id")
        ),
        busy_until=PrecedingAggregate(F.max, col(_LANDS)),
    )
    return rotations_df.select(
        "vuelo_id",
        "aeronave_id",
        col("previous.vuelo_id").alias("vuelo_anterior_id"),
        elapsed(col(f"previous.{_LANDS}"), col(_LEAVES), SECOND).alias(
            "segundos_en_tierra"
        ),
        coalesce(col("previous.destino_id") != col("origen_id"), lit(False)).alias(
            "salto"
        ),
        coalesce(col("busy_until") > col(_LEAVES), lit(False)).alias("solape"),
        "diferencia_capacidad",
    )


def airport_daily_traffic(tables: Tables) -> DataFrame:
    """Count departing and arriving flights and passengers per airport and calendar day."""

    def build_movement(airport_col: str, time_col: str, is_departure: bool) -> Column:
        day = col(time_col).cast("date").alias("dia")
        return struct(
            col(airport_col).alias("aeropuerto_id"),
            day,
            lit(is_departure).alias("departure"),
        )

    movements = array(
        build_movement("origen_id", _LEAVES, True),
        build_movement("destino_id", _LANDS, False),
    )
    is_departure = col("departure")
    ticket_count = col("tickets")
    aggregations = {
        "salidas": count_if(is_departure),
        "llegadas": count_if(~is_departure),
        "pasajeros_salida": null_to_zero(F.sum(when(is_departure, ticket_count))),
        "pasajeros_llegada": null_to_zero(F.sum(when(~is_departure, ticket_count))),
    }
    return (
        flight_loads(tables)
        .select(ticket_count, inline(movements))
        .groupBy("aeropuerto_id", "dia")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .join(
            prepare_lookup(tables["aeropuerto"], "aeropuerto_id", "codigo_iata"),
            "aeropuerto_id",
        )
        .select("aeropuerto_id", "dia", "codigo_iata", *aggregations)
    )
