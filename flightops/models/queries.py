"""Entry points that run each model on a data directory using the preset dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightops.models import anomalies, forecast, recommend, risk, segments
from flightops.presets import LEARN_BEFORE, TODAY
from flightops.storage.database import open_tables


def predict_no_show(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the no-show probability for each recent ticket."""
    return risk.predict_no_shows(open_tables(spark, data_dir), LEARN_BEFORE, TODAY)


def predict_lost_baggage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent bag is lost."""
    return risk.predict_lost_bags(open_tables(spark, data_dir), LEARN_BEFORE, TODAY)


def forecast_flight_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each recent flight's ticket count with a three-week horizon."""
    return forecast.forecast_tickets(open_tables(spark, data_dir), LEARN_BEFORE, TODAY)


def segment_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group passengers into five segments by travel behaviour."""
    return segments.segment_passengers(open_tables(spark, data_dir))


def recommend_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three routes for each passenger."""
    return recommend.recommend_routes(open_tables(spark, data_dir), LEARN_BEFORE)


def detect_unusual_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each operator's daily activity and flag anomalous days."""
    return anomalies.score_operator_days(open_tables(spark, data_dir))
