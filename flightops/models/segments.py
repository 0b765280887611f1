"""Passenger segmentation by flight frequency, booking lead time and checked bags."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from flightops.functions.measures import null_to_zero
from flightops.reports.common import flights, prepare_lookup
from flightops.session import map_in_parallel
from flightops.storage.database import Tables
from flightops.storage.scratch import checkpoint

NUM_SEGMENTS = 5

# k-means can converge to a poor local optimum, so fit once per seed and keep the model with the lowest cost.
_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 40
# Both values are in standard deviations.
_TOLERANCE = 0.005
_CELL_WIDTH = 0.05


def build_passenger_features(tables: Tables) -> DataFrame:
    """Return ticket count, mean days booked ahead and bags per ticket for each passenger booked on a known flight."""
    bag_counts_df = (
        tables["equipaje"]
        .groupBy(F.col("ticket_aereo_id").alias("id"))
        .agg(count("*").alias("bags"))
    )
    return (
        tables["ticket_aereo"]
        .join(bag_counts_df, "id", "left")
        .join(flights(tables), "vuelo_id")
        .groupBy("pasajero_id")
        .agg(
            count("*").alias("tickets"),
            avg(datediff("fecha", F.col("fecha_emision").cast("date"))).alias(
                "dias_anticipacion"
            ),
            avg(null_to_zero("bags")).alias("equipajes_por_ticket"),
        )
        .join(prepare_lookup(tables["pasajero"], "pasajero_id"), "pasajero_id")
    )


def segment_passengers(tables: Tables, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add ``segmento`` to ``build_passenger_features`` using k-means on standardised features (tickets log-scaled)."""
    features_df = checkpoint(build_passenger_features(tables))
    feature_cols = [
        log1p("tickets"),
        F.col("dias_anticipacion"),
        F.col("equipajes_por_ticket"),
    ]
    feature_stats = features_df.agg(
        *(struct(avg(col), stddev_pop(col)) for col in feature_cols)
    ).first()
    scaled_cols = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(feature_cols, feature_stats)
    ]

    # Train on one weighted point per non-empty grid cell, so the cost per iteration does not grow with the data.
    grid_cells = features_df.groupBy(
        *(F.round(col / _CELL_WIDTH) for col in scaled_cols)
    )
    centroid = array_to_vector(array(*map(avg, scaled_cols)))
    grid_df = checkpoint(
        grid_cells.agg(centroid.alias("features"), count("*").alias("weight")).select(
            "features", "weight"
        )
    )
    if grid_df.count() < 2:
        return features_df.withColumn("segmento", lit(0))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
            weightCol="weight",
        ).fit(grid_df)

    best_model = min(
        map_in_parallel(fit_kmeans, _SEEDS).values(),
        key=lambda model: model.summary.trainingCost,
    )
    clustered_df = best_model.transform(
        features_df.withColumn("features", array_to_vector(array(*scaled_cols)))
    )
    return clustered_df.select(
        *features_df.columns, F.col("prediction").alias("segmento")
    )
