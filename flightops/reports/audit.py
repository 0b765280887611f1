"""Audit log reports. All string comparisons are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    struct,
    when,
)

from flightops.airport import AUDIT_LOG, SYSTEM_OPERATOR
from flightops.functions.measures import null_to_zero
from flightops.functions.text import fingerprint
from flightops.operators.groups import union_all
from flightops.reports.common import prepare_lookup
from flightops.sources.csv import read_partitioned_csv, write_partitioned_csv
from flightops.storage.database import Tables
from flightops.storage.exports import Export

AUDITED_TABLES = ("vuelo", "pasajero", "ticket_aereo", "equipaje", "aeronave", "puerta")


def entity_history(tables: Tables) -> DataFrame:
    """Summarize each audited entity's entries, latest change and whether it still exists (null for unknown types)."""
    history = (
        tables["log_cambios"]
        .groupBy("que", "entidad_id")
        .agg(
            count("*").alias("entradas"),
            count_distinct("quien").alias("operadores"),
            F.min("ts").alias("primer_ts"),
            F.max(struct("ts", "id", "accion", "quien")).alias("last"),
        )
    )
    # A boarding is logged under the id of its ticket.
    table_name = when(col("que") == "embarque", "ticket_aereo").otherwise(col("que"))
    existing_entities = union_all(
        prepare_lookup(
            tables[name],
            "entidad_id",
            lit(name).alias("table"),
            lit(True).alias("stored"),
        )
        for name in AUDITED_TABLES
    )
    return (
        history.withColumn("table", table_name)
        .join(existing_entities, ["table", "entidad_id"], "left")
        .select(
            "que",
            "entidad_id",
            "entradas",
            "operadores",
            "primer_ts",
            col("last.ts").alias("ultimo_ts"),
            col("last.accion").alias("ultima_accion"),
            col("last.quien").alias("ultimo_operador"),
            when(col("table").isin(*AUDITED_TABLES), isnotnull("stored")).alias(
                "existe"
            ),
        )
    )


def daily_activity(tables: Tables) -> DataFrame:
    """Count entries per day, entity type and action. ``distintas`` deduplicates entries that differ only in id."""
    distinct_entries = (
        tables["log_cambios"]
        .groupBy(
            "ts", "que", "accion", "quien", "entidad_id", fingerprint(col("detalles"))
        )
        .agg(count("*").alias("copies"))
    )
    return distinct_entries.groupBy(
        col("ts").cast("date").alias("dia"), "que", "accion"
    ).agg(
        F.sum("copies").alias("entradas"),
        count("*").alias("distintas"),
        null_to_zero(F.sum(when(col("quien") == SYSTEM_OPERATOR, col("copies")))).alias(
            "del_sistema"
        ),
        count_distinct("quien").alias("operadores"),
        count_distinct("entidad_id").alias("entidades"),
    )


def publish_trails(tables: Tables, export: Export) -> None:
    """Publish the audit log as one CSV per audited table, sorted by timestamp, for that table's owner to review."""
    with export.edition() as output_dir:
        write_partitioned_csv(tables["log_cambios"], "que", ["ts", "id"], output_dir)


def read_trails(export: Export) -> DataFrame:
    """Read the entries from the published audit trails."""
    return read_partitioned_csv(
        export.spark, list(export.parts().values()), AUDIT_LOG.ddl
    ).drop("_place")
