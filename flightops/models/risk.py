"""Risk models for passenger no-shows and lost bags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    hour,
    isnull,
    least,
    lit,
    log2,
    trim,
    upper,
)

from flightops.airport import BAG_LOST, FLIGHT_CANCELLED
from flightops.functions.times import DAY, MINUTE, elapsed
from flightops.operators.groups import join_summary
from flightops.reports.common import (
    flights,
    prepare_lookup,
    count_tickets_by,
    with_check_in,
)
from flightops.reports.ground import TRIP_KEYS, boarding_times
from flightops.storage.database import Tables
from flightops.storage.scratch import checkpoint

# Feature hashing needs no vocabulary, so the model size is fixed and an unseen category simply has no weight.
_NUM_FEATURES = 8192
# L2 regularisation strength, in rows. It shrinks rare categories towards the average.
_PRIOR_STRENGTH = 8.0
_MAX_ITERATIONS = 40


def predict_no_shows(tables: Tables, learn_before: date, today: date) -> DataFrame:
    """Return the no-show probability and actual outcome for each ticket on a flight flown since ``learn_before``."""
    operated_flights_df = flights(tables).filter(
        (col("fecha") < today) & ~col("resultado").eqNullSafe(FLIGHT_CANCELLED)
    )
    passenger_stats_df = with_check_in(
        count_tickets_by(tables, "pasajero_id"), tables, "pasajero_id"
    )
    tickets_df = (
        join_summary(
            tables["ticket_aereo"].withColumnRenamed("id", "ticket_aereo_id"),
            passenger_stats_df,
            ["pasajero_id"],
        )
        .join(operated_flights_df, "vuelo_id")
        .join(boarding_times(tables), TRIP_KEYS, "left")
        .withColumns(
            {"ticket_id": col("ticket_aereo_id"), "no_presentado": isnull("boarded_at")}
        )
    )
    weeks_ahead = elapsed(col("fecha_emision"), col("hora_salida_programada"), 7 * DAY)
    features = {
        "status": upper(trim("estado_ticket")),
        "checked_in": col("checked_in"),
        "unseated": isnull("asiento"),
        "weeks_ahead": _clamp(weeks_ahead, 0, 52),
        "hour": hour("hora_salida_programada").cast("string"),
        "tickets_held": floor(log2("tickets")).cast("string"),
    }
    keys = ["ticket_id", "vuelo_id"]
    return _fit_predict_probability(
        tickets_df,
        keys,
        "no_presentado",
        features,
        col("fecha") < learn_before,
        "probabilidad",
    )


def predict_lost_bags(tables: Tables, learn_before: date, today: date) -> DataFrame:
    """Return the loss probability and actual outcome for each bag on a past flight since ``learn_before``."""
    past_flights_df = flights(tables).filter(col("fecha") < today)
    is_lost = (col("estado") == BAG_LOST).alias("perdido")
    bags_df = prepare_lookup(
        tables["equipaje"], "equipaje_id", "vuelo_id", "creado_en", is_lost
    ).join(past_flights_df, "vuelo_id")
    half_hours_early = elapsed(
        col("creado_en"), col("hora_salida_programada"), 30 * MINUTE
    )
    features = {
        "half_hours_early": _clamp(half_hours_early, -1, 6).cast("string"),
        "airline": col("aerolinea_id").cast("string"),
        "origin": col("origen_id").cast("string"),
        "destination": col("destino_id").cast("string"),
    }
    keys = ["equipaje_id", "vuelo_id"]
    return _fit_predict_probability(
        bags_df, keys, "perdido", features, col("fecha") < learn_before, "riesgo"
    )


def _clamp(value: Column, low: int, high: int) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _fit_predict_probability(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    features: Mapping[str, Column],
    is_train: Column,
    output_col: str,
) -> DataFrame:
    """Fit a logistic regression on the ``is_train`` rows and return the rest with the probability of ``label_col``.

    String and boolean features are categorical. Identical examples are aggregated into one weighted row, so the cost
    per iteration does not grow with the history. If the training set lacks either class, every row gets the
    Laplace-smoothed base rate.
    """
    examples_df = df.select(
        *keys,
        label_col,
        *(expr.alias(name) for name, expr in features.items()),
        is_train.alias("learn"),
    )
    train_df = checkpoint(
        examples_df.filter("learn")
        .groupBy(*features, col(label_col).cast("int").alias("label"))
        .count()
    )
    class_counts = dict(train_df.groupBy("label").sum("count").collect())
    train_count = sum(class_counts.values())
    test_df = examples_df.filter(~col("learn"))
    if len(class_counts) < 2:
        return test_df.select(
            *keys,
            label_col,
            lit((class_counts.get(1, 0) + 1) / (train_count + 2)).alias(output_col),
        )

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_FEATURES
    )
    classifier = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_STRENGTH / train_count,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    predictions_df = (
        Pipeline(stages=[hasher, classifier]).fit(train_df).transform(test_df)
    )
    return predictions_df.select(
        *keys, label_col, vector_to_array("probability")[1].alias(output_col)
    )
