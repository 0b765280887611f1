"""Route recommendations based on cohorts of passengers with the same favourite route."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat_ws,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from flightops.operators.batch import skew_aware_join
from flightops.operators.groups import top_per_group
from flightops.reports.common import ROUTE, flights, prepare_lookup
from flightops.storage.database import Tables
from flightops.storage.scratch import checkpoint, checkpoint_to_parquet

NUM_RECOMMENDATIONS = 3

# A route flown by a single peer is a weaker signal than global popularity.
_MIN_PEERS = 2


def recommend_routes(
    tables: Tables, learn_before: date, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend the ``top_k`` unflown routes for each passenger who flew before ``learn_before``.

    Routes are ranked by popularity within the passenger's cohort, falling back to global popularity.
    For a passenger who flew n routes, the top n + ``top_k`` entries of a ranking contain enough new ones, so only
    those ranks are joined and the cost is linear in the size of the history.
    """
    history_df = checkpoint(
        tables["ticket_aereo"]
        .join(flights(tables).filter(col("fecha") < learn_before), "vuelo_id")
        .groupBy("pasajero_id", *ROUTE)
        .agg(
            count("*").alias("tickets"),
            F.max("hora_salida_programada").alias("last_flown"),
        )
        .join(prepare_lookup(tables["pasajero"], "pasajero_id"), "pasajero_id")
    )
    favourite_route = max_by(
        concat_ws(">", *ROUTE), struct("tickets", "last_flown", *ROUTE)
    )
    # Each passenger is in two cohorts (the "circle" column): their favourite route's and the global one (null).
    cohorts_df = (
        history_df.groupBy("pasajero_id")
        .agg(favourite_route.alias("favourite"), count("*").alias("routes"))
        .select(
            "pasajero_id",
            "routes",
            explode(array("favourite", lit(None))).alias("circle"),
        )
    )
    route_rank = row_number().over(
        Window.partitionBy("circle").orderBy(desc("peers"), *ROUTE)
    )
    rankings_df = checkpoint_to_parquet(
        history_df.join(cohorts_df, "pasajero_id")
        .groupBy("circle", *ROUTE)
        .agg(count("*").alias("peers"))
        .filter(isnull("circle") | (col("peers") >= _MIN_PEERS))
        .withColumn("place", route_rank.cast("bigint"))
    )
    candidate_ranks_df = cohorts_df.withColumn(
        "place", explode(sequence(lit(1), col("routes") + top_k))
    )
    # Every passenger joins to the same few global ranks, so this join key is heavily skewed.
    is_global = isnull("circle")
    global_df = skew_aware_join(
        candidate_ranks_df.filter(is_global),
        rankings_df.filter(is_global).drop("circle"),
        "place",
        "pasajero_id",
    )
    unflown_df = (
        global_df.unionByName(candidate_ranks_df.join(rankings_df, ["circle", "place"]))
        .join(history_df, ["pasajero_id", *ROUTE], "left_anti")
        .groupBy("pasajero_id", *ROUTE)
        .agg(
            F.min(when(isnotnull("circle"), col("place"))).alias("among_peers"),
            F.min("place").alias("place"),
        )
    )
    top_routes_df = top_per_group(
        unflown_df,
        ["pasajero_id"],
        [asc_nulls_last("among_peers"), "place"],
        top_k,
        "puesto",
    )
    return top_routes_df.select("pasajero_id", "puesto", *ROUTE)
