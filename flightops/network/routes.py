"""Reachability and centrality in the route network."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, lead, lit, sequence

from flightops.airport import FLIGHT_CANCELLED
from flightops.functions.times import DAY, timestamp_literal, slot
from flightops.operators.graph import shortest_path_lengths, page_rank
from flightops.operators.groups import union_all
from flightops.reports.common import ROUTE, flight_loads, flights, prepare_lookup
from flightops.storage.database import Tables
from flightops.storage.scratch import checkpoint

MIN_CONNECTION_TIME = timedelta(minutes=45)
RANK_ITERATIONS = 20
RANK_DAMPING = 0.85

_EDGE_COLUMN_MAPPING = {"origen_id": "src", "destino_id": "dst"}


def compute_min_legs(tables: Tables) -> DataFrame:
    """Compute the minimum number of legs between each pair of airports per airline, ignoring flight times."""
    hops_df = shortest_path_lengths(
        flights(tables).withColumnsRenamed(_EDGE_COLUMN_MAPPING),
        within=["aerolinea_id"],
    )
    return hops_df.select("aerolinea_id", "src", "dst", "hops").toDF(
        "aerolinea_id", *ROUTE, "tramos"
    )


def compute_hub_rank(
    tables: Tables, iterations: int = RANK_ITERATIONS, damping: float = RANK_DAMPING
) -> DataFrame:
    """Compute each airport's PageRank, weighted by ticket count between distinct, known airports. Scores sum to 1."""
    airports_df = tables["aeropuerto"]
    edges_df = (
        flight_loads(tables)
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
        .filter((col("tickets") > 0) & (col("src") != col("dst")))
        .groupBy("src", "dst")
        .agg(F.sum("tickets").alias("weight"))
        .join(prepare_lookup(airports_df, "src"), "src")
        .join(prepare_lookup(airports_df, "dst"), "dst")
    )
    scores_df = page_rank(
        prepare_lookup(airports_df, "node"), edges_df, iterations, damping
    ).toDF("aeropuerto_id", "puntuacion")
    return prepare_lookup(airports_df, "aeropuerto_id", "codigo_iata").join(
        scores_df, "aeropuerto_id"
    )


def compute_earliest_arrivals(
    tables: Tables,
    start: datetime,
    min_connection_time: timedelta = MIN_CONNECTION_TIME,
) -> DataFrame:
    """Compute the earliest overall and direct arrival per origin-destination pair, departing at or after ``start``.

    Each iteration adds one leg to the itineraries that improved in the previous one, until none improves.
    """
    departure = col("hora_salida_programada")
    arrival = col("llegada_programada")
    eligible_df = flights(tables).filter(
        (departure >= timestamp_literal(start))
        & (arrival > departure)
        & ~col("resultado").eqNullSafe(FLIGHT_CANCELLED)
    )
    airports_differ = col("origen_id") != col("destino_id")
    timetable_df = checkpoint(
        eligible_df.filter(airports_differ)
        .groupBy(*ROUTE, departure.alias("leaves"))
        .agg(F.min(arrival).alias("llegada"))
    )
    options_df = checkpoint(_get_flight_options_by_day(timetable_df, start))

    direct_df = timetable_df.groupBy(*ROUTE).agg(F.min("llegada").alias("llegada"))
    earliest_df = direct_df.withColumns(
        {"llegada_directa": col("llegada"), "improved": lit(True)}
    )
    while not earliest_df.filter("improved").isEmpty():
        ready_at = col("llegada") + lit(min_connection_time)
        frontier_df = earliest_df.filter("improved").select(
            "origen_id",
            col("destino_id").alias("via"),
            ready_at.alias("ready"),
            slot(ready_at, DAY).alias("day"),
        )
        extended_df = frontier_df.join(options_df, ["via", "day"]).filter(
            (col("leaves") >= col("ready")) & airports_differ
        )
        itineraries_df = union_all(
            [
                earliest_df.withColumn("known", col("llegada")),
                extended_df.select(*ROUTE, "llegada"),
            ]
        )
        earliest_df = checkpoint(
            itineraries_df.groupBy(*ROUTE).agg(
                F.min("llegada").alias("llegada"),
                F.min("llegada_directa").alias("llegada_directa"),
                (~F.min("llegada").eqNullSafe(F.min("known"))).alias("improved"),
            )
        )
    return earliest_df.drop("improved")


def _get_flight_options_by_day(timetable_df: DataFrame, start: datetime) -> DataFrame:
    """Return, per ``via`` and ``day``, that day's flights plus each route's earliest arrival departing on a later day.

    This lets an itinerary join to one day of departures instead of the airport's entire timetable.
    """
    same_day_df = timetable_df.withColumn("day", slot(col("leaves"), DAY))
    daily_df = same_day_df.groupBy(*ROUTE, "day").agg(
        F.min("leaves").alias("leaves"), F.min("llegada").alias("llegada")
    )
    day_desc_window = Window.partitionBy(*ROUTE).orderBy(desc("day"))
    running_min_df = daily_df.withColumns(
        {
            "llegada": F.min("llegada").over(day_desc_window),
            "since": coalesce(
                lead("day").over(day_desc_window), slot(timestamp_literal(start), DAY)
            ),
        }
    ).filter(col("since") < col("day"))
    later_days_df = running_min_df.withColumn(
        "day", explode(sequence("since", col("day") - 1))
    ).drop("since")
    return same_day_df.unionByName(later_days_df).withColumnRenamed("origen_id", "via")
