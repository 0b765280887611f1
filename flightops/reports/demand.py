"""Commercial reports per airline and route. Windows run only over aggregates, whose size is bounded by routes and dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    inline,
    lit,
    struct,
    trunc,
    unix_date,
    when,
)

from flightops.airport import BAG_LOST
from flightops.functions.measures import null_to_zero, percent
from flightops.functions.times import month_label
from flightops.operators.groups import top_per_group, union_all
from flightops.reports.common import ROUTE, flight_loads, flights, prepare_lookup
from flightops.reports.ground import accepted_scans
from flightops.storage.database import Tables

ALL_MONTHS = "TOTAL"
BOOKING_CURVE_DAYS = (60, 30, 14, 7, 1, 0)


def airline_monthly_scorecard(tables: Tables) -> DataFrame:
    """Count flights, seats, tickets, accepted scans, bags and lost bags per airline and month, with airline totals."""
    one = lit(1)
    lost_flag = when(col("estado") == BAG_LOST, one)
    facts = union_all(
        [
            tables["ticket_aereo"].select("vuelo_id", one.alias("tickets")),
            accepted_scans(tables).select("vuelo_id", one.alias("embarques")),
            tables["equipaje"].select(
                "vuelo_id", one.alias("equipajes"), lost_flag.alias("perdidos")
            ),
        ]
    )
    measures = ("tickets", "embarques", "equipajes", "perdidos")
    counts_per_flight = facts.groupBy("vuelo_id").agg(
        *(count(name).alias(name) for name in measures)
    )
    totals = (
        flights(tables)
        .join(counts_per_flight, "vuelo_id", "left")
        .withColumn("month", month_label(col("fecha")))
        .groupingSets(
            [["aerolinea_id", "month"], ["aerolinea_id"]], "aerolinea_id", "month"
        )
        .agg(
            count("*").alias("vuelos"),
            F.sum("capacidad_pasajeros").alias("asientos"),
            *(null_to_zero(F.sum(name)).alias(name) for name in measures),
        )
    )
    return totals.join(
        prepare_lookup(tables["aerolinea"], "aerolinea_id"), "aerolinea_id"
    ).select(
        "aerolinea_id",
        coalesce("month", lit(ALL_MONTHS)).alias("mes"),
        "vuelos",
        "asientos",
        "tickets",
        percent(col("tickets"), col("asientos"))
        .cast("double")
        .alias("porcentaje_ocupacion"),
        "embarques",
        "equipajes",
        "perdidos",
    )


def route_demand_trend(tables: Tables) -> DataFrame:
    """Return ticket counts per route and calendar week, with week-over-week change and rolling four-week occupancy."""
    weekly_totals = (
        flight_loads(tables)
        .groupBy(*ROUTE, trunc("fecha", "week").alias("semana"))
        .agg(
            count("*").alias("vuelos"),
            F.sum("tickets").alias("tickets"),
            F.sum("capacidad_pasajeros").alias("seats"),
        )
    )
    route_window = Window.partitionBy(*ROUTE).orderBy(unix_date("semana"))
    prior_week_window = route_window.rangeBetween(-7, -7)
    four_week_window = route_window.rangeBetween(-21, 0)
    occupancy = percent(
        F.sum("tickets").over(four_week_window), F.sum("seats").over(four_week_window)
    )
    return weekly_totals.select(
        *ROUTE,
        "semana",
        "vuelos",
        "tickets",
        (col("tickets") - null_to_zero(F.sum("tickets").over(prior_week_window))).alias(
            "cambio"
        ),
        occupancy.cast("double").alias("ocupacion_4_semanas"),
    )


def top_routes_per_airline(tables: Tables, top_n: int = 5) -> DataFrame:
    """Return each airline's top routes by ticket count, with distinct passengers and share of the airline's tickets."""
    routes = (
        tables["ticket_aereo"]
        .join(flights(tables), "vuelo_id")
        .groupBy("aerolinea_id", *ROUTE)
        .agg(
            count("*").alias("tickets"),
            count_distinct("pasajero_id").alias("pasajeros"),
        )
        .withColumn(
            "all_tickets", F.sum("tickets").over(Window.partitionBy("aerolinea_id"))
        )
    )
    ticket_share = percent(col("tickets"), col("all_tickets")).cast("double")
    return (
        top_per_group(
            routes, ["aerolinea_id"], [desc("tickets"), *ROUTE], top_n, "puesto"
        )
        .join(prepare_lookup(tables["aerolinea"], "aerolinea_id"), "aerolinea_id")
        .select(
            "aerolinea_id",
            "puesto",
            *ROUTE,
            "tickets",
            "pasajeros",
            ticket_share.alias("porcentaje"),
        )
    )


def booking_curve(
    tables: Tables, today: date, days_before: Sequence[int] = BOOKING_CURVE_DAYS
) -> DataFrame:
    """Return the cumulative occupancy of each route's past flights at each lead time in ``days_before``."""
    past_flights = flights(tables).filter(col("fecha") < today)
    lead_days = datediff("fecha", col("fecha_emision").cast("date")).alias("lead")
    facts = union_all(
        [
            past_flights.select(*ROUTE, "capacidad_pasajeros"),
            tables["ticket_aereo"]
            .join(past_flights, "vuelo_id")
            .select(*ROUTE, lead_days),
        ]
    )
    curve_points = (
        struct(
            lit(days).alias("dias_antes"),
            count_if(col("lead") >= days).alias("tickets"),
        )
        for days in days_before
    )
    return (
        facts.groupBy(*ROUTE)
        .agg(
            array(*curve_points).alias("curve"),
            F.sum("capacidad_pasajeros").alias("asientos"),
        )
        .select(*ROUTE, inline("curve"), "asientos")
        .withColumn(
            "porcentaje_ocupacion",
            percent(col("tickets"), col("asientos")).cast("double"),
        )
    )
