"""Materialize the occupancy view and refresh it incrementally for flights affected by a ticket merge."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from flightops.operators.merge import PATCH, MergePlan
from flightops.reports.views import flight_occupancy
from flightops.storage.database import Database
from flightops.storage.scratch import checkpoint

OCCUPANCY_TABLE = "ocupacion_vuelos"


def store_occupancy(database: Database) -> None:
    """Materialize the full occupancy view as the ``ocupacion_vuelos`` table."""
    with database.transaction() as txn:
        txn.replace(OCCUPANCY_TABLE, flight_occupancy(txn.before))


def affected_flights(merge: MergePlan) -> DataFrame:
    """Return the ``vuelo_id`` of every flight that gains a ticket or loses one to a rebooking."""
    old_id = col("vuelo_id")
    new_id = col(PATCH)["vuelo_id"]
    rebooked_df = merge.replaced.filter(old_id != new_id).select(
        explode(array(old_id, new_id))
    )
    return merge.new_rows.select("vuelo_id").union(rebooked_df).distinct()


def refresh_occupancy(database: Database, flight_ids_df: DataFrame) -> DataFrame:
    """Recompute occupancy for the given flights from the current tickets and return those whose count changed.

    Recomputing instead of applying deltas keeps the refresh idempotent.
    """
    with database.transaction() as txn:
        tables = txn.before
        flights_df = tables["vuelo"].join(
            flight_ids_df.select(col("vuelo_id").alias("id")), "id", "left_semi"
        )
        previous_df = tables[OCCUPANCY_TABLE].select(
            "vuelo_id",
            col("pasajeros_registrados").alias("tickets_antes"),
            col("categoria_ocupacion").alias("categoria_antes"),
        )
        recomputed_df = flight_occupancy(ChainMap({"vuelo": flights_df}, tables)).join(
            previous_df, "vuelo_id", "left"
        )
        changed_df = checkpoint(
            recomputed_df.filter(
                ~col("pasajeros_registrados").eqNullSafe(col("tickets_antes"))
            )
        )
        if not changed_df.isEmpty():
            txn.upsert(OCCUPANCY_TABLE, changed_df, ["vuelo_id"])
    return changed_df.select(
        "vuelo_id",
        "tickets_antes",
        col("pasajeros_registrados").alias("tickets_despues"),
        "categoria_antes",
        col("categoria_ocupacion").alias("categoria_despues"),
    )
