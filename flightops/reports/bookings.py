"""Ticket reports: overbooking, seat conflicts, connections and loyalty tiers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lead,
    lit,
    struct,
    trim,
    upper,
    when,
)

from flightops.functions.times import MINUTE, elapsed
from flightops.operators.batch import Batch
from flightops.operators.groups import join_summary, top_per_group
from flightops.operators.ordered import PrecedingAggregate, with_running_aggregates
from flightops.reports.common import flight_loads, flights, prepare_lookup
from flightops.reports.scales import LOYALTY
from flightops.storage.database import Tables

MAX_LAYOVER = timedelta(hours=6)


def overbooked_tickets(tables: Tables) -> DataFrame:
    """Return tickets issued after their flight reached capacity; ``puesto`` is the ticket's rank by issue time.

    Only tickets on overbooked flights are sorted.
    """
    capacity = col("capacidad_pasajeros")
    overbooked_flights = Batch(
        flight_loads(tables)
        .filter(col("tickets") > capacity)
        .select("vuelo_id", capacity)
    )
    tickets = prepare_lookup(
        tables["ticket_aereo"],
        "ticket_id",
        "vuelo_id",
        "pasajero_id",
        "estado_ticket",
        "fecha_emision",
    )
    ranked_tickets = with_running_aggregates(
        overbooked_flights.narrow(tickets, "vuelo_id").join(
            overbooked_flights.rows, "vuelo_id"
        ),
        keys=["vuelo_id"],
        order=["fecha_emision", "ticket_id"],
        sold_before=PrecedingAggregate(F.sum, lit(1)),
    )
    return ranked_tickets.filter(col("sold_before") >= capacity).select(
        "ticket_id",
        "vuelo_id",
        "pasajero_id",
        "estado_ticket",
        (col("sold_before") + 1).alias("puesto"),
        capacity,
    )


def seat_conflicts(tables: Tables) -> DataFrame:
    """Return seats assigned to multiple tickets on the same flight, ignoring case and surrounding spaces."""
    tickets_with_seats = (
        tables["ticket_aereo"]
        .withColumn("asiento", upper(trim("asiento")))
        .filter(col("asiento") != "")
    )
    seat_counts = tickets_with_seats.groupBy("vuelo_id", "asiento").agg(
        count("*").alias("tickets"),
        count_distinct("pasajero_id").alias("pasajeros"),
        F.min(struct("fecha_emision", "id"))["id"].alias("primer_ticket"),
    )
    return seat_counts.filter(col("tickets") > 1)


def passenger_connections(
    tables: Tables, max_layover: timedelta = MAX_LAYOVER
) -> DataFrame:
    """Match each ticket to the passenger's first other flight from its destination within ``max_layover`` of arrival.

    Arrivals and departures are partitioned by passenger and airport, then scanned in reverse chronological order. A
    self-join would be quadratic in the ticket count of the placeholder passenger used for group bookings.
    """
    tickets = prepare_lookup(
        tables["ticket_aereo"], "ticket_id", "pasajero_id", "vuelo_id"
    )
    leg_keys = ["pasajero_id", "vuelo_id"]
    legs = (
        tickets.groupBy(*leg_keys)
        .agg(F.min("ticket_id").alias("ticket_id"))
        .join(flights(tables), "vuelo_id")
    )
    departure_time = col("hora_salida_programada")
    arrival_time = col("llegada_programada")
    events = array(
        struct(
            col("origen_id").alias("aeropuerto_id"),
            departure_time.alias("at"),
            lit(True).alias("take_off"),
        ),
        struct(
            col("destino_id").alias("aeropuerto_id"),
            arrival_time.alias("at"),
            lit(False).alias("take_off"),
        ),
    )
    timeline_df = with_running_aggregates(
        legs.select(*leg_keys, "ticket_id", "destino_id", arrival_time, inline(events)),
        keys=["pasajero_id", "aeropuerto_id"],
        order=[desc("at"), "take_off", desc("ticket_id")],
        onward=PrecedingAggregate(
            F.min, when(col("take_off"), struct("at", "ticket_id", "destino_id"))
        ),
    )
    # A flight with the same origin and destination that arrives before it departs would match itself. The next
    # candidate follows its departure, so departure events at the leg's own destination are considered as well.
    is_valid_connection = (
        (col("aeropuerto_id") == col("destino_id"))
        & (col("at") >= arrival_time)
        & (col("onward.ticket_id") != col("ticket_id"))
        & (col("onward.at") > arrival_time)
        & (col("onward.at") <= arrival_time + lit(max_layover))
    )
    connections = (
        timeline_df.filter(is_valid_connection)
        .groupBy(*leg_keys, "aeropuerto_id", arrival_time)
        .agg(F.min("onward").alias("onward"))
    )
    return join_summary(tickets, connections, leg_keys, "inner").select(
        "ticket_id",
        "pasajero_id",
        col("onward.ticket_id").alias("siguiente_ticket_id"),
        "aeropuerto_id",
        col("onward.destino_id").alias("destino_final_id"),
        elapsed(arrival_time, col("onward.at"), MINUTE).alias("minutos_espera"),
    )


def tier_history(tables: Tables) -> DataFrame:
    """Return when each passenger entered and left each loyalty tier. Tickets beyond the top tier are never shuffled."""
    tier_thresholds = [1, *(bound for bound, _ in LOYALTY.steps)]
    tickets = prepare_lookup(
        tables["ticket_aereo"], "ticket_id", "pasajero_id", desde="fecha_emision"
    )
    earliest_tickets = top_per_group(
        tickets, ["pasajero_id"], ["desde", "ticket_id"], max(tier_thresholds), "nth"
    )
    valid_to = lead("desde").over(
        Window.partitionBy("pasajero_id").orderBy("desde", "ticket_id")
    )
    return (
        earliest_tickets.filter(col("nth").isin(tier_thresholds))
        .select(
            "pasajero_id",
            LOYALTY.label(col("nth")).alias("categoria"),
            "ticket_id",
            "desde",
            valid_to.alias("hasta"),
        )
        .join(prepare_lookup(tables["pasajero"], "pasajero_id"), "pasajero_id")
    )
