"""Migrate tables into a Parquet database from a JDBC source or from a Parquet database with a different schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql.functions import col

from flightops.operators.conform import prepare_insert_rows
from flightops.schema import Schema
from flightops.session import map_in_parallel
from flightops.sources.jdbc import Connection, read_table
from flightops.storage.database import Database, Snapshot


def import_tables(
    database: Database, connection: Connection, table_names: Iterable[str] | None = None
) -> None:
    """Overwrite ``table_names`` (default: all declared tables) from the same-named JDBC tables in one transaction.

    Tables are read sequentially to stay within the source's connection limit. The source should not be written to
    during the import. A value that cannot be cast to its declared Spark type fails the import.
    """
    with database.transaction() as txn:
        for spec in (database.schema[name] for name in table_names or database.schema):
            source_df = read_table(database.spark, connection, spec.name)
            txn.replace(
                spec.name,
                source_df.select(
                    *(
                        col(c.name).cast(c.spark_type).alias(c.name)
                        for c in spec.columns
                    )
                ),
            )


def copy_with_schema(
    tables: Snapshot,
    root: str,
    schema: Schema,
    clock: datetime,
    column_renames: Mapping[str, Mapping[str, str]] | None = None,
) -> Database:
    """Create a database with ``schema`` at ``root`` and copy the declared tables into it.

    ``column_renames`` maps old column names to new ones for each table. Added columns get their default, or null.
    """
    database = Database.create(tables.spark, root, schema)
    with database.transaction() as txn:

        def copy_table(table: str) -> None:
            renamed_df = tables[table].withColumnsRenamed(
                dict((column_renames or {}).get(table, {}))
            )
            txn.replace(table, prepare_insert_rows(renamed_df, schema[table], clock))

        map_in_parallel(copy_table, (table for table in schema if table in tables))
    return database
