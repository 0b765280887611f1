"""Forecast each flight's final ticket count from its early sales."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit, when

from flightops.functions.measures import null_to_zero
from flightops.operators.groups import join_summary
from flightops.reports.common import ROUTE, flights
from flightops.storage.database import Tables
from flightops.storage.scratch import checkpoint

HORIZON_DAYS = 21

# Shrinks each route's correction towards zero, using a prior of this many seats with zero residual.
_PRIOR_SEATS = 200


def forecast_tickets(
    tables: Tables, learn_before: date, today: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the ``horizon_days``-ahead forecast and actual ticket count for past flights on or after ``learn_before``.

    A linear regression predicts late sales from early sales and seat capacity. Predictions are then adjusted by each
    route's training residual per seat, since some routes fill late and others early.
    """
    sales_df = checkpoint(
        _aggregate_sales(tables, today, horizon_days).withColumn(
            "learn", col("fecha") < learn_before
        )
    )
    predictions_df = _predict_later_sales(sales_df)
    residual_per_seat = F.sum(col("later") - col("prediction")) / (
        F.sum("seats") + _PRIOR_SEATS
    )
    corrections_df = (
        predictions_df.filter("learn")
        .groupBy(*ROUTE)
        .agg(residual_per_seat.alias("missed_per_seat"))
    )
    adjusted_late_sales = greatest(
        col("prediction") + null_to_zero("missed_per_seat") * col("seats"), lit(0)
    )
    return join_summary(
        predictions_df.filter(~col("learn")), corrections_df, ROUTE
    ).select(
        "vuelo_id",
        "tickets_tempranos",
        "tickets_final",
        (col("tickets_tempranos") + adjusted_late_sales).alias("pronostico"),
    )


def _aggregate_sales(tables: Tables, today: date, horizon_days: int) -> DataFrame:
    daily_sales_df = (
        tables["ticket_aereo"]
        .groupBy("vuelo_id", col("fecha_emision").cast("date").alias("issued"))
        .count()
    )
    is_early_sale = datediff("fecha", "issued") > horizon_days
    return (
        flights(tables)
        .filter(col("fecha") < today)
        .join(daily_sales_df, "vuelo_id", "left")
        .groupBy(
            "vuelo_id",
            "fecha",
            *ROUTE,
            greatest("capacidad_pasajeros", lit(0)).alias("seats"),
        )
        .agg(
            null_to_zero(F.sum(when(is_early_sale, col("count")))).alias(
                "tickets_tempranos"
            ),
            null_to_zero(F.sum("count")).alias("tickets_final"),
        )
        .withColumn("later", col("tickets_final") - col("tickets_tempranos"))
    )


def _predict_later_sales(sales_df: DataFrame) -> DataFrame:
    if sales_df.filter("learn").isEmpty():
        return sales_df.withColumn("prediction", lit(0.0))
    features_df = VectorAssembler(
        inputCols=["tickets_tempranos", "seats"], outputCol="features"
    ).transform(sales_df)
    model = LinearRegression(labelCol="later", regParam=1e-3, solver="normal").fit(
        features_df.filter("learn")
    )
    return model.transform(features_df)
