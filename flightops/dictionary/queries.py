"""Predefined data dictionary queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightops.dictionary import profile
from flightops.storage.database import open_tables
from flightops.storage.scratch import make_scratch_folder


def dict_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and storage size of each table."""
    return profile.describe_tables(open_tables(spark, data_dir))


def dict_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared columns with their null counts and maximum string lengths."""
    return profile.describe_columns(open_tables(spark, data_dir))


def dict_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared foreign keys with their orphan counts."""
    return profile.describe_foreign_keys(open_tables(spark, data_dir))


def dict_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared keys and indexes with their distinct and duplicate counts."""
    return profile.describe_indexes(open_tables(spark, data_dir))


def dict_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data dictionary's summary statistics."""
    return profile.compute_totals(open_tables(spark, data_dir))
