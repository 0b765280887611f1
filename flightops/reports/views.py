"""The five reporting views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc

from flightops.airport import BAG_LOST
from flightops.functions.measures import null_to_zero, ratio
from flightops.functions.text import full_name
from flightops.reports.common import (
    flight_loads,
    flights,
    prepare_lookup,
    with_airline_name,
    with_airports,
    with_passenger,
)
from flightops.reports.scales import occupancy_category
from flightops.storage.database import Tables

# Output column for each bag status that is counted separately.
BAG_STATUS_COLUMNS = {
    "REGISTRADO": "equipaje_registrado",
    "EN_TRANSITO": "equipaje_transito",
    "ENTREGADO": "equipaje_entregado",
    BAG_LOST: "equipaje_perdido",
}


def flight_occupancy(tables: Tables) -> DataFrame:
    """Return the ticket count, available seats, occupancy percentage and category per flight with a known airline.

    Available seats are negative for overbooked flights. The percentage is null for flights with no capacity.
    """
    ticket_count = col("tickets")
    capacity = col("capacidad_pasajeros")
    return with_airline_name(flight_loads(tables), tables).select(
        "vuelo_id",
        "numero_vuelo",
        "fecha",
        "aerolinea",
        capacity,
        ticket_count.alias("pasajeros_registrados"),
        (capacity - ticket_count).alias("asientos_disponibles"),
        ratio(ticket_count, capacity, scale=100)
        .cast("double")
        .alias("porcentaje_ocupacion"),
        occupancy_category(ticket_count, capacity).alias("categoria_ocupacion"),
    )


def top_flights_by_occupancy(tables: Tables, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` rows of ``flight_occupancy`` by percentage, breaking ties by lowest flight ID."""
    return (
        flight_occupancy(tables)
        .orderBy(desc("porcentaje_ocupacion"), "vuelo_id")
        .limit(limit)
    )


def baggage_by_flight(tables: Tables) -> DataFrame:
    """Count each flight's bags, in total and by status. Statuses without a column count only towards the total."""
    bag_counts_df = (
        tables["equipaje"]
        .groupBy("vuelo_id")
        .agg(
            count("*").alias("total_equipaje"),
            *(
                count_if(col("estado") == status).alias(name)
                for status, name in BAG_STATUS_COLUMNS.items()
            ),
        )
    )
    count_cols = (
        null_to_zero(name).alias(name)
        for name in ("total_equipaje", *BAG_STATUS_COLUMNS.values())
    )
    return (
        flights(tables)
        .join(bag_counts_df, "vuelo_id", "left")
        .select("numero_vuelo", "fecha", *count_cols)
    )


def ticket_manifest(tables: Tables) -> DataFrame:
    """Inner join each ticket to its passenger, flight, airline and airport codes.

    Tables are joined one at a time because Spark knows each table's size, but would overestimate a join of small tables
    and not broadcast it. Flights are joined after passengers to keep flight columns out of that shuffle. Airlines and
    airports are joined last so that their names are never shuffled.
    """
    passenger_name = full_name().alias("nombre_pasajero")
    passengers_df = prepare_lookup(
        tables["pasajero"],
        "pasajero_id",
        passenger_name,
        "documento",
        "email",
        "telefono",
        "check_in",
    )
    tickets_df = with_passenger(
        tables["ticket_aereo"], passengers_df, tables, "id"
    ).join(flights(tables), "vuelo_id")
    return with_airports(
        with_airline_name(tickets_df, tables), tables, "codigo_iata"
    ).select(
        col("id").alias("ticket_id"),
        "pnr",
        "asiento",
        "estado_ticket",
        "fecha_emision",
        "nombre_pasajero",
        "documento",
        "email",
        "telefono",
        "check_in",
        "numero_vuelo",
        col("fecha").alias("fecha_vuelo"),
        "hora_salida_programada",
        "aerolinea",
        "origen",
        "destino",
    )


def boarding_detail(tables: Tables) -> DataFrame:
    """Inner join each boarding scan to its flight, passenger, seat, gate, terminal and airline.

    The flight and gate come from the scan, even if its ticket or flight references a different one.
    """
    tickets_df = prepare_lookup(
        tables["ticket_aereo"], "ticket_aereo_id", "pasajero_id", "asiento"
    )
    passengers_df = prepare_lookup(
        tables["pasajero"], "pasajero_id", full_name().alias("pasajero"), "documento"
    )
    scans_df = (
        tables["embarque"]
        .join(tickets_df, "ticket_aereo_id")
        .join(flights(tables).drop("puerta_id"), "vuelo_id")
    )
    passenger_scans_df = with_passenger(scans_df, passengers_df, tables, "id")
    return _join_gate_and_terminal(
        with_airline_name(passenger_scans_df, tables), tables, "inner"
    ).select(
        col("id").alias("embarque_id"),
        "hora_embarque",
        col("estado").alias("estado_embarque"),
        "numero_vuelo",
        col("fecha").alias("fecha_vuelo"),
        "pasajero",
        "documento",
        "asiento",
        "puerta",
        "terminal",
        "aerolinea",
    )


def flight_detail(tables: Tables) -> DataFrame:
    """Inner join each flight to its airline, aircraft and airports, and left join its gate and terminal."""
    with_airports_df = with_airports(
        with_airline_name(flights(tables), tables), tables, "codigo_iata"
    )
    with_aircraft_df = with_airports_df.join(
        prepare_lookup(tables["aeronave"], "aeronave_id", "modelo"), "aeronave_id"
    )
    return _join_gate_and_terminal(with_aircraft_df, tables, "left").select(
        "vuelo_id",
        "numero_vuelo",
        "fecha",
        "hora_salida_programada",
        "llegada_programada",
        "aerolinea",
        "modelo",
        "origen",
        "destino",
        "puerta",
        "terminal",
        "capacidad_pasajeros",
        "resultado",
    )


def _join_gate_and_terminal(df: DataFrame, tables: Tables, how: str) -> DataFrame:
    with_gate_df = df.join(
        prepare_lookup(
            tables["puerta"], "puerta_id", "terminal_id", puerta="identificador"
        ),
        "puerta_id",
        how,
    )
    return with_gate_df.join(
        prepare_lookup(tables["terminal"], "terminal_id", terminal="nombre"),
        "terminal_id",
        how,
    )
