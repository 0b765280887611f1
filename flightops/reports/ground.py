"""Ground handling reports: boarding, baggage and terminal load."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from flightops.airport import BAG_LOST, BOARDING_OK
from flightops.functions.measures import any_of, percent
from flightops.functions.text import full_name
from flightops.functions.times import HOUR, MICROSECOND, timestamp_literal
from flightops.operators.groups import KeyDistribution, join_summary, with_group_minimum
from flightops.operators.ordered import (
    PrecedingAggregate,
    GroupAggregate,
    count_in_sliding_window,
    with_running_aggregates,
)
from flightops.reports.common import (
    ROUTE,
    flights,
    prepare_lookup,
    count_tickets_by,
    with_check_in,
    with_passenger,
)
from flightops.reports.scales import LOYALTY
from flightops.storage.database import Tables

TRIP_KEYS = ["ticket_aereo_id", "vuelo_id"]


def accepted_scans(tables: Tables) -> DataFrame:
    """Return the successful boarding scans."""
    return tables["embarque"].filter(col("estado") == BOARDING_OK)


def boarding_times(tables: Tables) -> DataFrame:
    """Return the earliest accepted scan time per ticket and flight as ``boarded_at``."""
    return (
        accepted_scans(tables)
        .groupBy(*TRIP_KEYS)
        .agg(F.min("hora_embarque").alias("boarded_at"))
    )


def flight_closeout(tables: Tables, as_of: datetime) -> DataFrame:
    """Summarize boarding for each flight scheduled to depart before ``as_of``.

    Includes boarded and no-show counts, and the first, median and last boarding times.
    """
    boarded_at = col("boarded_at")
    tickets = prepare_lookup(
        tables["ticket_aereo"], "ticket_aereo_id", "vuelo_id", "pasajero_id"
    )
    counts_by_time = (
        with_check_in(tickets, tables, "ticket_aereo_id")
        .join(boarding_times(tables), TRIP_KEYS, "left")
        .groupBy("vuelo_id", boarded_at)
        .agg(count("*").alias("n"), count("checked_in").alias("checked_in"))
    )
    boarded_count = when(boarded_at.isNotNull(), col("n"))
    running_totals = with_running_aggregates(
        counts_by_time,
        ["vuelo_id"],
        ["boarded_at"],
        ahead=PrecedingAggregate(F.sum, boarded_count),
        all=GroupAggregate(F.sum, boarded_count),
    )
    boarding_summary = running_totals.groupBy("vuelo_id").agg(
        F.sum("n").alias("tickets"),
        F.sum(boarded_count).alias("embarcados"),
        F.sum(when(boarded_at.isNull(), col("n"))).alias("no_presentados"),
        F.sum(when(boarded_at.isNull(), col("checked_in"))).alias(
            "no_presentados_con_check_in"
        ),
        F.min(boarded_at).alias("primer_embarque"),
        F.min(when(2 * (col("ahead") + boarded_count) >= col("all"), boarded_at)).alias(
            "mitad_embarcada"
        ),
        F.max(boarded_at).alias("ultimo_embarque"),
    )
    departed_flights = (
        flights(tables)
        .filter(col("hora_salida_programada") < timestamp_literal(as_of))
        .select("vuelo_id")
    )
    return departed_flights.join(boarding_summary, "vuelo_id", "left").fillna(0)


def baggage_reconciliation(tables: Tables, as_of: datetime) -> DataFrame:
    """Return bags not traveling with their passenger, labeled with the first reconciliation check they fail."""
    failure_reason = (
        when(isnull("booked_flight"), "SIN_TICKET")
        .when(isnull("leaves"), "SIN_VUELO")
        .when(col("booked_flight") != col("vuelo_id"), "OTRO_VUELO")
        .when(
            (col("leaves") < timestamp_literal(as_of)) & isnull("boarded_at"),
            "SIN_EMBARQUE",
        )
    )
    bags = prepare_lookup(
        tables["equipaje"], "equipaje_id", "tag", *TRIP_KEYS, "estado"
    )
    tickets = prepare_lookup(
        tables["ticket_aereo"],
        "ticket_aereo_id",
        "pasajero_id",
        booked_flight="vuelo_id",
    )
    return (
        join_summary(bags, boarding_times(tables), TRIP_KEYS)
        .join(tickets, "ticket_aereo_id", "left")
        .join(
            prepare_lookup(
                tables["vuelo"], "vuelo_id", leaves="hora_salida_programada"
            ),
            "vuelo_id",
            "left",
        )
        .select(*bags.columns, "pasajero_id", failure_reason.alias("hallazgo"))
        .filter(isnotnull("hallazgo"))
    )


def boarding_exceptions(tables: Tables) -> DataFrame:
    """Return accepted scans flagged for an unknown ticket, flight mismatch, duplicate scan or gate mismatch."""
    sort_key = struct("hora_embarque", "embarque_id")
    scans = prepare_lookup(
        accepted_scans(tables), "embarque_id", *TRIP_KEYS, "puerta_id", "hora_embarque"
    )
    flags = {
        "sin_ticket": isnull("booked_flight"),
        "otro_vuelo": col("booked_flight") != col("vuelo_id"),
        "repetido": col("first_scan.embarque_id") != col("embarque_id"),
        "otra_puerta": col("planned_gate") != col("puerta_id"),
    }
    return (
        with_group_minimum(
            scans,
            KeyDistribution.measure(scans, TRIP_KEYS),
            "embarque_id",
            first_scan=sort_key,
        )
        .join(
            prepare_lookup(
                tables["ticket_aereo"], "ticket_aereo_id", booked_flight="vuelo_id"
            ),
            "ticket_aereo_id",
            "left",
        )
        .join(
            prepare_lookup(tables["vuelo"], "vuelo_id", planned_gate="puerta_id"),
            "vuelo_id",
            "left",
        )
        .withColumns({name: coalesce(flag, lit(False)) for name, flag in flags.items()})
        .filter(any_of(map(col, flags)))
        .select("embarque_id", "vuelo_id", "ticket_aereo_id", *flags)
    )


def terminal_peak_boardings(
    tables: Tables, window_duration: timedelta = HOUR
) -> DataFrame:
    """Count scans and distinct gates per terminal and day, for staffing.

    Includes the busiest sliding window of ``window_duration`` that ends on each day.
    """
    gates = prepare_lookup(tables["puerta"], "puerta_id", "terminal_id")
    scans = (
        tables["embarque"].select("puerta_id", "hora_embarque").join(gates, "puerta_id")
    )
    scan_date = col("hora_embarque").cast("date").alias("dia")
    window_counts = count_in_sliding_window(
        scans,
        "terminal_id",
        "hora_embarque",
        before=window_duration - MICROSECOND,
        after=timedelta(0),
    )
    peaks = window_counts.groupBy("terminal_id", scan_date).agg(
        F.sum("simultaneous").alias("embarques"),
        F.max("nearby").alias("pico"),
        F.min(struct(-col("nearby"), "hora_embarque"))["hora_embarque"].alias(
            "fin_pico"
        ),
    )
    daily_gates = (
        tables["embarque"]
        .select("puerta_id", scan_date)
        .distinct()
        .join(gates, "puerta_id")
    )
    gate_counts = daily_gates.groupBy("terminal_id", "dia").agg(
        count("*").alias("puertas")
    )
    return (
        peaks.join(gate_counts, ["terminal_id", "dia"])
        .join(
            prepare_lookup(tables["terminal"], "terminal_id", terminal="nombre"),
            "terminal_id",
        )
        .select(
            "terminal_id", "dia", "terminal", "embarques", "puertas", "pico", "fin_pico"
        )
    )


def lost_baggage_claims(tables: Tables) -> DataFrame:
    """Return each lost bag with its owner's contact details and loyalty tier, and its route's baggage loss rate."""
    is_lost = col("estado") == BAG_LOST
    bag_counts = (
        tables["equipaje"]
        .groupBy("vuelo_id")
        .agg(count("*").alias("bags"), count_if(is_lost).alias("lost"))
    )
    counts_with_route = bag_counts.join(
        flights(tables).select("vuelo_id", *ROUTE), "vuelo_id"
    )
    route_rates = counts_with_route.groupBy(*ROUTE).agg(
        percent(F.sum("lost"), F.sum("bags")).cast("double").alias("rate")
    )
    flight_rates = join_summary(
        counts_with_route.filter(col("lost") > 0), route_rates, ROUTE
    ).select("vuelo_id", "rate")

    contacts = prepare_lookup(
        tables["pasajero"],
        "pasajero_id",
        full_name().alias("pasajero"),
        "email",
        "telefono",
    )
    owners = count_tickets_by(tables, "pasajero_id").join(contacts, "pasajero_id")
    lost_bags = prepare_lookup(
        tables["equipaje"].filter(is_lost), "equipaje_id", "tag", *TRIP_KEYS
    )
    claims = lost_bags.join(
        prepare_lookup(tables["ticket_aereo"], "ticket_aereo_id", "pasajero_id"),
        "ticket_aereo_id",
        "left",
    )
    claims_with_rate = join_summary(claims, flight_rates, ["vuelo_id"])
    return with_passenger(
        claims_with_rate, owners, tables, "equipaje_id", "left"
    ).select(
        "equipaje_id",
        "tag",
        "vuelo_id",
        "pasajero_id",
        "pasajero",
        "email",
        "telefono",
        when(isnotnull("tickets"), LOYALTY.label(col("tickets"))).alias("categoria"),
        col("rate").alias("porcentaje_perdido_ruta"),
    )
