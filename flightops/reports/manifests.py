"""Publish and read passenger manifests, stored as one CSV file per flight date."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    min_by,
)

from flightops.operators.groups import join_summary
from flightops.reports.common import prepare_lookup
from flightops.reports.views import ticket_manifest
from flightops.sources.csv import read_partitioned_csv, write_partitioned_csv
from flightops.storage.database import Tables
from flightops.storage.exports import Export
from flightops.storage.scratch import checkpoint_to_parquet

_DATE_COLUMN = "fecha_vuelo"
_SORT_COLUMNS = ("hora_salida_programada", "ticket_id")
_FILE_SCHEMA = (
    "ticket_id bigint, pnr string, asiento string, estado_ticket string, fecha_emision timestamp_ntz, "
    "nombre_pasajero string, documento string, email string, telefono string, check_in tinyint, numero_vuelo string, "
    "hora_salida_programada timestamp_ntz, aerolinea string, origen string, destino string"
)


def publish_manifests(
    tables: Tables, export: Export, dates: Collection[date] | None = None
) -> None:
    """Publish one manifest file for each of ``dates`` (default: all), sorted by scheduled departure and ticket ID.

    The partitions for those dates are overwritten atomically; other partitions are unchanged.
    """
    partitions_to_replace = None
    if dates is not None:
        tables = _filter_by_flight_dates(tables, dates)
        partitions_to_replace = {f"{_DATE_COLUMN}={day}" for day in dates}
    tickets_with_date = tables["ticket_aereo"].join(
        prepare_lookup(tables["vuelo"], "vuelo_id", **{_DATE_COLUMN: "fecha"}),
        "vuelo_id",
    )
    with export.edition(partitions_to_replace) as output_dir:
        write_partitioned_csv(
            ticket_manifest(tables),
            _DATE_COLUMN,
            _SORT_COLUMNS,
            output_dir,
            like=tickets_with_date,
        )


def _filter_by_flight_dates(tables: Tables, dates: Collection[date]) -> Tables:
    """Filter flights and tickets to the given flight dates.

    Both are checkpointed so Spark can tell whether they are small enough to broadcast.
    """
    flights = checkpoint_to_parquet(
        tables["vuelo"].filter(col("fecha").isin(list(dates)))
    )
    tickets = checkpoint_to_parquet(
        tables["ticket_aereo"].join(
            prepare_lookup(flights, "vuelo_id"), "vuelo_id", "left_semi"
        )
    )
    return ChainMap({"vuelo": flights, "ticket_aereo": tickets}, tables)


def published_dates(export: Export) -> list[date]:
    """Return the dates with a published manifest, in ascending order."""
    return sorted(
        date.fromisoformat(name.removeprefix(f"{_DATE_COLUMN}="))
        for name in export.parts()
    )


def read_manifests(export: Export) -> DataFrame:
    """Read the current manifests, including the ``fecha_vuelo`` partition column and ``_place`` row position."""
    return read_partitioned_csv(
        export.spark,
        list(export.parts().values()),
        f"{_FILE_SCHEMA}, {_DATE_COLUMN} date",
    )


def manifest_totals(export: Export) -> DataFrame:
    """Compute control totals per date from the published files.

    Distinct documents are counted separately to avoid shuffling the other partial aggregates with every document.
    """
    grouped_by_date = read_manifests(export).groupBy(_DATE_COLUMN)
    document_counts = grouped_by_date.agg(
        count_distinct(coalesce("documento", lit(""))).alias("documentos")
    )
    totals = grouped_by_date.agg(
        count("*").alias("filas"),
        count_if(isnull("asiento")).alias("sin_asiento"),
        min_by("ticket_id", "_place").alias("primer_ticket"),
    )
    return join_summary(totals, document_counts, [_DATE_COLUMN]).select(
        _DATE_COLUMN, "filas", "documentos", "sin_asiento", "primer_ticket"
    )
