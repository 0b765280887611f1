"""Entry points that run the network analyses on a data directory with preset parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightops.network import contacts, routes
from flightops.presets import REBOOKING_START
from flightops.storage.database import open_tables


def route_min_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of legs between each pair of airports, per airline."""
    return routes.compute_min_legs(open_tables(spark, data_dir))


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest scheduled arrival for each origin-destination pair."""
    return routes.compute_earliest_arrivals(
        open_tables(spark, data_dir), REBOOKING_START
    )


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's PageRank, weighted by passenger traffic."""
    return routes.compute_hub_rank(open_tables(spark, data_dir))


def passenger_contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group passengers by shared e-mail addresses and phone numbers."""
    return contacts.find_contact_groups(open_tables(spark, data_dir))
