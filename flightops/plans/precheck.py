"""Read-only data quality checks to run on a full delivery before loading it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from flightops.airport import SCHEMA, TICKET
from flightops.dictionary.profile import profile_columns
from flightops.functions.cells import empty_to_null, parse_cell
from flightops.operators.conform import SEQ, RAW_KEY, cast_to_schema, project_to_schema
from flightops.operators.foreign_keys import aggregate_foreign_key_metrics
from flightops.operators.groups import union_all
from flightops.operators.merge import SourceBatch, has_key_conflict, with_key_owner
from flightops.schema import ID, ColumnSpec, Schema, TableSpec
from flightops.session import map_in_parallel
from flightops.storage.database import Tables

Sources = Mapping[str, DataFrame]


def check_cells(sources: Sources, schema: Schema = SCHEMA) -> DataFrame:
    """Count empty values, type errors and length violations per source column, scanning each source once."""

    def build_metric_exprs(column: ColumnSpec) -> dict[str, str]:
        non_empty_count = f"count({empty_to_null(column.name)})"
        invalid_count = f"{non_empty_count} - count({parse_cell(column.name, column)})"
        return {
            "obligatoria": str(column.required),
            "filas": "count(*)",
            "vacias": f"count(*) - {non_empty_count}",
            "mal_tipo": "0L" if column.is_text else invalid_count,
            "muy_largas": invalid_count if column.is_text else "0L",
        }

    return union_all(
        profile_columns(
            table,
            project_to_schema(sources[table], spec),
            spec.cells,
            build_metric_exprs,
        )
        for table, spec in schema.items()
    )


def check_foreign_keys(
    tables: Tables, sources: Sources, schema: Schema = SCHEMA
) -> DataFrame:
    """For each foreign key, count rows whose reference is null, in the database, only in the delivery, or unmatched."""
    id_dfs = {
        table: cast_to_schema(
            sources[table],
            spec.only(*(c.name for c in spec.columns if c.is_identifier)),
        )
        for table, spec in schema.items()
    }
    is_null, row_count = isnull(ID), col("rows")
    return aggregate_foreign_key_metrics(
        id_dfs,
        schema,
        parents={"stored": tables, "delivered": id_dfs},
        nulas=when(is_null, row_count),
        guardadas=when(col("stored"), row_count),
        entregadas=when(~is_null & ~col("stored") & col("delivered"), row_count),
        desconocidas=when(~is_null & ~col("stored") & ~col("delivered"), row_count),
    )


def find_key_conflicts(
    tables: Tables, sources: Sources, schema: Schema = SCHEMA
) -> DataFrame:
    """Return source rows whose unique key is already used by another row, in the database or earlier in the delivery.

    Tickets are excluded: the booking code is their merge key, so a duplicate is not a conflict.
    """

    def find_table_conflicts(spec: TableSpec) -> DataFrame:
        batch = SourceBatch(sources[spec.name], spec.only(ID, spec.unique_key.name))
        with_owner_df = with_key_owner(
            batch, batch.rows, tables[spec.name], eligible=lit(True)
        )
        return with_owner_df.filter(has_key_conflict()).select(
            SEQ,
            lit(spec.name).alias("tabla"),
            col(RAW_KEY).alias("clave"),
            ID,
            col("_holder.id").alias("titular_id"),
            col("_holder.seq").alias("titular_seq"),
        )

    unique_key_specs = (
        spec for spec in schema.values() if spec.unique_key and spec.name != TICKET.name
    )
    return union_all(map_in_parallel(find_table_conflicts, unique_key_specs).values())
