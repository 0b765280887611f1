"""Report entry points that run against a data directory with preset parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightops import presets
from flightops.reports import (
    audit,
    bookings,
    demand,
    disruptions,
    ground,
    manifests,
    procedures,
    schedule,
    sql_api,
    views,
)
from flightops.reports.procedures import CapacityMode
from flightops.storage.database import open_tables
from flightops.storage.scratch import make_scratch_folder

PREVIEW_ROWS = 10


def flight_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket count, available seats, occupancy percentage and occupancy category per flight."""
    return views.flight_occupancy(open_tables(spark, data_dir))


def top_k_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten flights by occupancy."""
    return views.top_flights_by_occupancy(open_tables(spark, data_dir))


def baggage_by_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bags by flight and status."""
    return views.baggage_by_flight(open_tables(spark, data_dir))


def baggage_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the baggage view with up to ten arbitrary flights that have bags."""
    return (
        baggage_by_flight(spark, data_dir)
        .filter(col("total_equipaje") > 0)
        .limit(PREVIEW_ROWS)
    )


def ticket_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets with passenger, flight, airline and airport details."""
    return views.ticket_manifest(open_tables(spark, data_dir))


def boarding_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return boarding scans with flight, passenger, seat, gate, terminal and airline details."""
    return views.boarding_detail(open_tables(spark, data_dir))


def flight_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights with airline, aircraft, airport, gate and terminal details."""
    return views.flight_detail(open_tables(spark, data_dir))


def search_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights for the preset airline and year, ordered by departure."""
    return procedures.search_flights(
        open_tables(spark, data_dir), presets.AIRLINE_ID, *presets.YEAR
    )


def flight_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket, bag and check-in counts and the occupancy percentage per flight."""
    return procedures.flight_stats(open_tables(spark, data_dir))


def classify_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's demand category and its display message."""
    return procedures.classify_flights(open_tables(spark, data_dir))


def frequent_flyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passengers who meet the preset minimum ticket count, with their loyalty tier."""
    return procedures.frequent_flyers(
        open_tables(spark, data_dir), presets.FREQUENT_FLYER_MINIMUM
    )


def route_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate route profitability over the lookback period, counting capacity once per ticket."""
    return procedures.route_profitability(
        open_tables(spark, data_dir), presets.LOOKBACK_DAYS, presets.TODAY
    )


def route_profitability_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate route profitability over the lookback period, counting capacity once per flight for true occupancy."""
    tables = open_tables(spark, data_dir)
    return procedures.route_profitability(
        tables, presets.LOOKBACK_DAYS, presets.TODAY, capacity=CapacityMode.PER_FLIGHT
    )


def view_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five views and query each for its row count, distinct flight number count and date range."""
    sql_api.register_views(open_tables(spark, data_dir))
    summary_queries = []
    for view in sql_api.VIEWS:
        date_col = "fecha" if "fecha" in spark.table(view).columns else "fecha_vuelo"
        summary_queries.append(
            f"""SELECT '{view}' AS vista, count(*) AS filas, count(DISTINCT numero_vuelo) AS numeros,
                       min({date_col}) AS primera_fecha, max({date_col}) AS ultima_fecha
                FROM {view}"""
        )
    return spark.sql(" UNION ALL ".join(summary_queries))


def table_function_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five table functions and call each from SQL, including calls with an unknown flight ID."""
    sql_api.register_functions(spark, open_tables(spark, data_dir))
    return spark.sql(
        """
        SELECT 'search_flights' AS funcion, id, bigint(capacidad_pasajeros) AS cantidad, destino AS etiqueta
        FROM search_flights(:airline, :first_day, :last_day)
        UNION ALL SELECT 'flight_stats', vuelo_id, total_pasajeros, NULL FROM flight_stats(1)
        UNION ALL SELECT 'flight_stats', vuelo_id, total_pasajeros, NULL FROM flight_stats(-1)
        UNION ALL SELECT 'classify_flights', vuelo_id, NULL, mensaje FROM classify_flights(1)
        UNION ALL SELECT 'classify_flights', vuelo_id, NULL, mensaje FROM classify_flights(-1)
        UNION ALL SELECT 'frequent_flyers', pasajero_id, total_vuelos, categoria FROM frequent_flyers(:minimum)
        UNION ALL SELECT 'route_profitability', origen_id, total_pasajeros, rentabilidad
        FROM route_profitability(1, 2, :days, :today)
        """,
        args={
            "airline": presets.AIRLINE_ID,
            "first_day": presets.YEAR[0],
            "last_day": presets.YEAR[1],
            "minimum": presets.FREQUENT_FLYER_MINIMUM,
            "days": presets.LOOKBACK_DAYS,
            "today": presets.TODAY,
        },
    )


def overbooked_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets issued after their flight reached capacity."""
    return bookings.overbooked_tickets(open_tables(spark, data_dir))


def seat_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seats assigned to multiple tickets on the same flight."""
    return bookings.seat_conflicts(open_tables(spark, data_dir))


def passenger_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's connecting flight and layover time."""
    return bookings.passenger_connections(open_tables(spark, data_dir))


def frequent_flyer_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when passengers entered and left each loyalty tier."""
    return bookings.tier_history(open_tables(spark, data_dir))


def flight_closeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return boardings, no-shows and boarding times for departed flights."""
    return ground.flight_closeout(open_tables(spark, data_dir), presets.CLOCK)


def baggage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bags that do not travel with their passenger."""
    return ground.baggage_reconciliation(open_tables(spark, data_dir), presets.CLOCK)


def boarding_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted boarding scans that need review."""
    return ground.boarding_exceptions(open_tables(spark, data_dir))


def terminal_peak_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily boarding scan count and peak hour per terminal."""
    return ground.terminal_peak_boardings(open_tables(spark, data_dir))


def lost_baggage_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lost bags with their owners and route loss rates."""
    return ground.lost_baggage_claims(open_tables(spark, data_dir))


def gate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights scheduled too close together at the same gate."""
    return schedule.gate_conflicts(open_tables(spark, data_dir))


def aircraft_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ground times, overlaps and airport mismatches between each aircraft's flights."""
    return schedule.aircraft_rotations(open_tables(spark, data_dir))


def airport_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures, arrivals and passengers per airport and day."""
    return schedule.airport_daily_traffic(open_tables(spark, data_dir))


def airline_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs per airline and month, with totals."""
    return demand.airline_monthly_scorecard(open_tables(spark, data_dir))


def route_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly ticket counts and rolling occupancy per route."""
    return demand.route_demand_trend(open_tables(spark, data_dir))


def top_routes_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's five busiest routes."""
    return demand.top_routes_per_airline(open_tables(spark, data_dir))


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's cumulative bookings leading up to departure."""
    return demand.booking_curve(open_tables(spark, data_dir), presets.TODAY)


def audit_entity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit history per entity."""
    return audit.entity_history(open_tables(spark, data_dir))


def audit_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count audit events by day, entity type and action."""
    return audit.daily_activity(open_tables(spark, data_dir))


def on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly on-time performance, delays, diversions and cancellations by airline, origin and hour."""
    return disruptions.on_time_performance(open_tables(spark, data_dir), presets.CLOCK)


def rebook_cancelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proposed replacement flight for each ticket on a cancelled flight."""
    return disruptions.plan_rebooking(open_tables(spark, data_dir))
