"""Anomaly detection on daily operator activity, relative to each operator's own baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    hour,
    lit,
    log,
    log1p,
    median,
    sqrt,
    struct,
    when,
)

from flightops.storage.database import Tables

# Days scoring above this many standard deviations are flagged for review.
REVIEW_THRESHOLD = 3.5
# Minimum number of active days needed to establish an operator's baseline.
MIN_ACTIVE_DAYS = 5

# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826
# Prevents low-variance operators from being flagged for minor deviations. All metrics are on a log scale.
_MIN_SPREAD = 0.35
_PSEUDO_COUNT = 0.5


def score_operator_days(
    tables: Tables,
    threshold: float = REVIEW_THRESHOLD,
    min_active_days: int = MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Return one row per operator and active day, scored against that operator's baseline.

    The metrics are the day's volume and the surprisal of its hours and actions given the operator's other days.
    Each metric gets a robust z-score relative to the operator's median. ``puntuacion`` is the highest score, and
    ``motivo`` names the corresponding metric on days flagged as ``inusual``.

    The log is pre-aggregated by day, hour and action, so the windows process few rows per day even for busy accounts.
    """
    counts_df = (
        tables["log_cambios"]
        .groupBy(
            "quien",
            col("ts").cast("date").alias("dia"),
            hour("ts").alias("hora"),
            "accion",
        )
        .agg(count("*").alias("n"))
        .repartition("quien")
    )
    surprisals = {"horario": _surprisal("hora"), "acciones": _surprisal("accion")}
    daily_df = (
        counts_df.withColumns(surprisals)
        .groupBy("quien", "dia")
        .agg(
            F.sum("n").alias("entradas"),
            log1p(F.sum("n")).alias("volumen"),
            *(
                (F.sum(col(name) * col("n")) / F.sum("n")).alias(name)
                for name in surprisals
            ),
        )
    )

    metrics = ("volumen", *surprisals)
    operator_window = Window.partitionBy("quien")
    deviations_df = daily_df.withColumns(
        {name: col(name) - median(name).over(operator_window) for name in metrics}
    )
    robust_stddev = {
        name: _MAD_TO_STDDEV * median(F.abs(name)).over(operator_window)
        for name in metrics
    }
    # Mean surprisal is noisy on days with few log entries.
    sampling_noise = {
        name: lit(0) if name == "volumen" else 1 / sqrt("entradas") for name in metrics
    }
    z_scores = {
        name: col(name)
        / greatest(robust_stddev[name], sampling_noise[name], lit(_MIN_SPREAD))
        for name in metrics
    }
    scored_df = deviations_df.withColumns(
        {
            **z_scores,
            "entradas_habituales": median("entradas").over(operator_window),
            "dias_activos": count("*").over(operator_window),
        }
    )

    top_metric = greatest(
        *(struct(col(name).alias("score"), lit(name).alias("name")) for name in metrics)
    )
    is_anomalous = (top_metric["score"] > threshold) & (
        col("dias_activos") >= min_active_days
    )
    return scored_df.select(
        "quien",
        "dia",
        "entradas",
        "entradas_habituales",
        "dias_activos",
        *(F.round(name, 3).alias(f"desvio_{name}") for name in metrics),
        F.round(top_metric["score"], 3).alias("puntuacion"),
        is_anomalous.alias("inusual"),
        when(is_anomalous, top_metric["name"]).alias("motivo"),
    )


def _surprisal(feature: str) -> Column:
    """Return the negative log of this ``feature`` value's smoothed relative frequency on the operator's other days."""

    def count_on_other_days(*keys: str) -> Column:
        total_window, day_window = (
            Window.partitionBy("quien", *keys, *day_keys) for day_keys in ((), ("dia",))
        )
        return F.sum("n").over(total_window) - F.sum("n").over(day_window)

    return -log(
        (count_on_other_days(feature) + _PSEUDO_COUNT) / (count_on_other_days() + 1)
    )
