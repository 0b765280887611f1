"""Simple listing and count reports that run directly on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
)

from flightops import presets
from flightops.functions.measures import null_to_zero, percent
from flightops.functions.text import concat_strict, full_name
from flightops.functions.times import within_lookback
from flightops.reports.common import (
    checked_in_passengers,
    flight_loads,
    flights,
    prepare_lookup,
    count_tickets_by,
    with_airline_name,
    with_airports,
    with_passenger,
)
from flightops.reports.scales import DEMAND, occupancy_category
from flightops.storage.database import open_tables

# Ticket statuses to pivot, mapped to their output column names.
TICKET_STATUS_COLUMNS = {
    "EMITIDO": "emitidos",
    "CONFIRMADO": "confirmados",
    "CANCELADO": "cancelados",
    "EN_ESPERA": "en_espera",
}

_FLIGHT_COLUMNS = ("vuelo_id", "numero_vuelo", "fecha")


def _recent_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    is_recent = within_lookback(col("fecha"), presets.LOOKBACK_DAYS, presets.TODAY)
    return flights(open_tables(spark, data_dir)).filter(is_recent)


def boarded_without_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time flights with positive capacity that have a boarding time but no gate."""
    return (
        flights(open_tables(spark, data_dir))
        .filter((col("resultado") == "A_TIEMPO") & (col("capacidad_pasajeros") > 0))
        .filter(isnull("puerta_id") & isnotnull("tiempo_embarque"))
        .select(*_FLIGHT_COLUMNS, "tiempo_embarque")
    )


def flights_of_the_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights in the preset year, including its first and last day."""
    return (
        flights(open_tables(spark, data_dir))
        .filter(col("fecha").between(*presets.YEAR))
        .select(*_FLIGHT_COLUMNS)
    )


def recent_and_coming_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent and upcoming flights used for route profitability ratings."""
    return _recent_flights(spark, data_dir).select(*_FLIGHT_COLUMNS)


def recent_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the capacity of recent and upcoming flights, and count those with an assigned gate."""
    agg_exprs = (
        F.sum("capacidad_pasajeros").alias("asientos"),
        count("puerta_id").alias("con_puerta"),
    )
    return _recent_flights(spark, data_dir).agg(*agg_exprs)


def departure_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flights sorted by date descending, then by gate (nulls first) and scheduled departure."""
    departures = flights(open_tables(spark, data_dir)).select(
        *_FLIGHT_COLUMNS, "puerta_id", "hora_salida_programada"
    )
    return departures.orderBy(
        desc("fecha"), "puerta_id", "hora_salida_programada", "vuelo_id"
    )


def bag_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bag to its ticket, passenger, flight, airline and aircraft, dropping unmatched bags."""
    tables = open_tables(spark, data_dir)
    bags = (
        tables["equipaje"]
        .join(
            prepare_lookup(
                tables["ticket_aereo"], "ticket_aereo_id", "pnr", "pasajero_id"
            ),
            "ticket_aereo_id",
        )
        .join(flights(tables), "vuelo_id")
        .join(
            prepare_lookup(tables["aeronave"], "aeronave_id", "modelo"), "aeronave_id"
        )
    )
    bags_with_owner = with_passenger(
        bags,
        prepare_lookup(
            tables["pasajero"], "pasajero_id", full_name().alias("pasajero")
        ),
        tables,
        "id",
    )
    return with_airline_name(bags_with_owner, tables).select(
        "tag", "pnr", "pasajero", *_FLIGHT_COLUMNS, "aerolinea", "modelo"
    )


def flight_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's origin and destination countries, and flag international flights."""
    tables = open_tables(spark, data_dir)
    is_international = (col("origen") != col("destino")).alias("internacional")
    return with_airports(flights(tables), tables, "pais").select(
        *_FLIGHT_COLUMNS, "origen", "destino", is_international
    )


def hold_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each flight's bags. A flight without bags has one row with a null tag."""
    tables = open_tables(spark, data_dir)
    return (
        flights(tables)
        .join(tables["equipaje"], "vuelo_id", "left")
        .select(*_FLIGHT_COLUMNS, "tag", "estado")
    )


def scans_on_booked_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boarding scans that match an existing ticket for the same flight."""
    tables = open_tables(spark, data_dir)
    tickets = prepare_lookup(tables["ticket_aereo"], "ticket_aereo_id", "vuelo_id")
    return (
        tables["embarque"]
        .join(tickets, tickets.columns, "left_semi")
        .select("id", *tickets.columns, "hora_embarque")
    )


def assigned_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's capacity with its aircraft's model and capacity, which are null for unknown aircraft."""
    tables = open_tables(spark, data_dir)
    aircraft = prepare_lookup(
        tables["aeronave"],
        "aeronave_id",
        "modelo",
        capacidad_aeronave="capacidad_pasajeros",
    )
    flights_with_aircraft = flights(tables).join(aircraft, "aeronave_id", "left")
    return flights_with_aircraft.select(
        *_FLIGHT_COLUMNS, "capacidad_pasajeros", "modelo", "capacidad_aeronave"
    )


def checked_in_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickets whose passenger has checked in."""
    tables = open_tables(spark, data_dir)
    ticket_counts = count_tickets_by(tables, "pasajero_id").join(
        checked_in_passengers(tables), "pasajero_id"
    )
    return ticket_counts.agg(null_to_zero(F.sum("tickets")).alias("tickets"))


def fleet_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per owning airline and aircraft model, including models with no flights."""
    tables = open_tables(spark, data_dir)
    flight_counts = tables["vuelo"].groupBy(col("aeronave_id").alias("id")).count()
    fleet = tables["aeronave"].join(flight_counts, "id", "left")
    return fleet.groupBy("aerolinea_id", "modelo").agg(
        null_to_zero(F.sum("count")).alias("vuelos")
    )


def ticket_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per flight, pivoted by status."""
    count_exprs = (
        count_if(col("estado_ticket") == status).alias(name)
        for status, name in TICKET_STATUS_COLUMNS.items()
    )
    return (
        open_tables(spark, data_dir)["ticket_aereo"]
        .groupBy("vuelo_id")
        .agg(*count_exprs)
    )


def repeated_flight_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flight numbers within each date."""
    flight_counts = (
        open_tables(spark, data_dir)["vuelo"]
        .groupBy("numero_vuelo", "fecha")
        .agg(count("*").alias("vuelos"))
    )
    return flight_counts.filter(col("vuelos") >= 2)


def audited_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct entity count for each entity type in the audit log."""
    audit_log = open_tables(spark, data_dir)["log_cambios"]
    return audit_log.groupBy("que").agg(count_distinct("entidad_id").alias("entidades"))


def mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each passenger as ``Name Surname <email>``, or null if the email is null."""
    recipient = concat_strict(full_name(), " <", col("email"), ">").alias(
        "destinatario"
    )
    return prepare_lookup(
        open_tables(spark, data_dir)["pasajero"], "pasajero_id", recipient
    )


def seat_assignment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of tickets with an assigned seat for each flight."""
    assignment_rate = (
        percent(count("asiento"), count("*"))
        .cast("double")
        .alias("porcentaje_con_asiento")
    )
    return (
        open_tables(spark, data_dir)["ticket_aereo"]
        .groupBy("vuelo_id")
        .agg(assignment_rate)
    )


def band_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights by occupancy band and demand class to show where the two classifications differ."""
    tickets = col("tickets")
    seats = col("capacidad_pasajeros")
    bands = (
        occupancy_category(tickets, seats).alias("categoria_ocupacion"),
        DEMAND.label(percent(tickets, seats)).alias("clasificacion"),
    )
    return (
        flight_loads(open_tables(spark, data_dir))
        .groupBy(*bands)
        .agg(count("*").alias("vuelos"))
    )
