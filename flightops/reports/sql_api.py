"""Register tables, views and parameterised reports in Spark SQL for the current session."""

from __future__ import annotations

from pyspark.sql import SparkSession

from flightops.reports import procedures, views
from flightops.reports.common import flight_loads, flights, with_airports
from flightops.reports.procedures import CapacityMode
from flightops.reports.scales import DEMAND, DEMAND_MESSAGES, PROFITABILITY
from flightops.storage.database import Tables

VIEWS = {
    "vista_ocupacion_vuelos": views.flight_occupancy,
    "vista_equipaje_vuelo": views.baggage_by_flight,
    "vista_tickets_pasajeros": views.ticket_manifest,
    "vista_embarques_detalle": views.boarding_detail,
    "vista_vuelos_completos": views.flight_detail,
}

# Each function filters a view of the DataFrame report, and Spark pushes the predicates down to the scans.
# Single-flight and single-route functions use a global aggregate so that an unknown key still returns one row.
_TABLE_FUNCTIONS = {
    "search_flights(airline BIGINT, first_day DATE, last_day DATE)": """
        SELECT vuelo_id AS id, numero_vuelo, fecha, hora_salida_programada, origen, destino, resultado,
               capacidad_pasajeros
        FROM informe_vuelos
        WHERE aerolinea_id = airline AND fecha >= first_day AND fecha <= last_day
        ORDER BY fecha, hora_salida_programada""",
    "flight_stats(flight BIGINT)": """
        SELECT flight AS vuelo_id,
               coalesce(max(total_pasajeros), 0) AS total_pasajeros,
               coalesce(max(total_equipaje), 0) AS total_equipaje,
               coalesce(max(check_in_completados), 0) AS check_in_completados,
               coalesce(max(porcentaje_ocupacion), 0) AS porcentaje_ocupacion
        FROM informe_estadisticas
        WHERE vuelo_id = flight""",
    "classify_flights(flight BIGINT)": f"""
        SELECT flight AS vuelo_id,
               coalesce(max(clasificacion), '{DEMAND.otherwise}') AS clasificacion,
               coalesce(max(mensaje), '{DEMAND_MESSAGES[DEMAND.otherwise]}') AS mensaje
        FROM informe_demanda
        WHERE vuelo_id = flight""",
    "frequent_flyers(minimum BIGINT)": """
        SELECT pasajero_id, nombre_completo, total_vuelos, categoria
        FROM informe_pasajeros
        WHERE total_vuelos >= minimum
        ORDER BY total_vuelos DESC""",
    "route_profitability(origin BIGINT, destination BIGINT, days INT, as_of DATE DEFAULT current_date())": f"""
        SELECT origin AS origen_id, destination AS destino_id, total_vuelos, promedio_ocupacion, total_pasajeros,
               {PROFITABILITY.sql("promedio_ocupacion")} AS rentabilidad
        FROM (
            SELECT count(*) AS total_vuelos,
                   double(if(sum(seats) > 0, round(CAST(sum(tickets) AS DECIMAL(19)) * 100 / sum(seats), 2), 0))
                       AS promedio_ocupacion,
                   coalesce(sum(tickets), 0) AS total_pasajeros
            FROM informe_cargas
            WHERE origen_id = origin AND destino_id = destination AND fecha >= date_sub(as_of, days))""",
}


def register_views(tables: Tables) -> None:
    """Register every table and the five reporting views as temporary views."""
    for name, table_df in tables.items():
        table_df.createOrReplaceTempView(name)
    for name, build_view in VIEWS.items():
        build_view(tables).createOrReplaceTempView(name)


def register_functions(spark: SparkSession, tables: Tables) -> None:
    """Make the five parameterised reports callable as table functions: ``SELECT * FROM flight_stats(42)``."""
    reports = {
        "informe_vuelos": with_airports(flights(tables), tables, "ciudad"),
        "informe_estadisticas": procedures.flight_stats(tables),
        "informe_demanda": procedures.classify_flights(tables),
        "informe_pasajeros": procedures.passenger_tiers(tables),
        "informe_cargas": flight_loads(tables).withColumn(
            "seats", procedures.counted_seats(CapacityMode.PER_TICKET)
        ),
    }
    for name, report_df in reports.items():
        report_df.createOrReplaceTempView(name)
    for signature, body in _TABLE_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS TABLE RETURN {body}"
        )
