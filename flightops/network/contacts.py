"""Detect households and duplicate registrations from shared contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    lower,
    regexp_replace,
    trim,
)

from flightops.functions.measures import null_to_zero
from flightops.operators.graph import connected_components
from flightops.operators.groups import join_summary, top_per_group
from flightops.reports.common import prepare_lookup, count_tickets_by
from flightops.storage.database import Tables
from flightops.storage.scratch import checkpoint

# An e-mail or phone shared by more passengers than this is treated as a placeholder or agency contact and ignored.
MAX_PASSENGERS_PER_CONTACT = 20


def build_contact_edges(
    passengers_df: DataFrame, max_passengers: int = MAX_PASSENGERS_PER_CONTACT
) -> DataFrame:
    """Link each passenger to the lowest id with the same e-mail or phone: one star graph per contact, not all pairs."""
    contact_map = create_map(
        lit("email"),
        lower(trim("email")),
        lit("phone"),
        regexp_replace("telefono", "[^0-9]", ""),
    )
    contacts_df = passengers_df.select(
        "id", explode(contact_map).alias("kind", "value")
    ).filter(col("value") != "")
    # One row over the limit is enough to detect a placeholder, so its remaining rows need not be shuffled.
    capped_df = top_per_group(
        contacts_df, ["kind", "value"], ["id"], max_passengers + 1, "nth"
    )
    window = Window.partitionBy("kind", "value")
    edges_df = capped_df.select(
        col("id").alias("src"),
        F.min("id").over(window).alias("dst"),
        F.max("nth").over(window).alias("sharers"),
    )
    return edges_df.filter(col("sharers") <= max_passengers).drop("sharers")


def find_contact_groups(
    tables: Tables, max_passengers: int = MAX_PASSENGERS_PER_CONTACT
) -> DataFrame:
    """Return the lowest id, size and total tickets of each passenger's connected component in the contact graph."""
    components_df = connected_components(
        build_contact_edges(tables["pasajero"], max_passengers)
    )
    members_df = checkpoint(
        prepare_lookup(tables["pasajero"], "pasajero_id")
        .join(
            components_df.withColumnRenamed("node", "pasajero_id"),
            "pasajero_id",
            "left",
        )
        .join(count_tickets_by(tables, "pasajero_id"), "pasajero_id", "left")
        .withColumn("component", coalesce("component", "pasajero_id"))
    )
    group_stats_df = members_df.groupBy("component").agg(
        F.min("pasajero_id").alias("grupo_id"),
        count("*").alias("miembros"),
        null_to_zero(F.sum("tickets")).alias("tickets_grupo"),
    )
    return join_summary(members_df, group_stats_df, ["component"]).select(
        "pasajero_id", "grupo_id", "miembros", "tickets_grupo"
    )
