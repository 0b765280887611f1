"""Predefined approximate queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightops.estimates import sketches
from flightops.storage.database import open_tables
from flightops.storage.scratch import checkpoint_to_parquet

SKEW_PRONE_COLUMNS = (
    ("ticket_aereo", "pasajero_id"),
    ("embarque", "puerta_id"),
    ("log_cambios", "quien"),
)


def approx_route_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint a passenger sketch per route and month, then estimate monthly and overall distinct counts by route."""
    return sketches.estimate_route_passengers(
        checkpoint_to_parquet(
            sketches.build_route_month_sketches(open_tables(spark, data_dir))
        )
    )


def approx_booking_lead_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate booking lead time quantiles for each airline."""
    return sketches.estimate_booking_lead_quantiles(open_tables(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every stored column."""
    return sketches.estimate_column_cardinality(open_tables(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the passengers, gates and operators that account for at least 1% of their table's rows."""
    return sketches.find_heavy_hitters(open_tables(spark, data_dir), SKEW_PRONE_COLUMNS)
