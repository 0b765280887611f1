"""Move past flights and their dependent rows from the live tables to an archive partitioned by month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from flightops.airport import BAG, BOARDING, BOARDING_PASS, FLIGHT, TICKET
from flightops.functions.times import month_label
from flightops.operators.batch import BloomFilter, is_broadcastable
from flightops.operators.groups import KeyDistribution, salted_join, union_all
from flightops.schema import ID
from flightops.session import map_in_parallel
from flightops.storage.database import Database, Snapshot
from flightops.storage.scratch import checkpoint_to_parquet

MONTH = "mes"
LIVE = "activa"


def archive_table_name(table: str) -> str:
    """Return the name of the archive table for ``table``. Archive tables are partitioned by ``mes``."""
    return f"archivo_{table}"


class _ArchivedParents:
    """Checkpointed flights or tickets to archive.

    If they are too large to broadcast, a Bloom filter limits the shuffle to child rows that may reference them.
    """

    def __init__(self, parent_df: DataFrame):
        self._months = parent_df.select(ID, MONTH)
        self._sieve = (
            None
            if is_broadcastable(self._months)
            else BloomFilter(parent_df.select(ID), parent_df.count())
        )

    def groups(self, child_df: DataFrame, foreign_key: str) -> KeyDistribution:
        """Return the distribution of ``foreign_key``, skipping skew detection if the parents can be broadcast."""
        return (
            KeyDistribution.measure(child_df, [foreign_key])
            if self._sieve
            else KeyDistribution([foreign_key], hot=[])
        )

    def split(
        self, child_df: DataFrame, distribution: KeyDistribution
    ) -> tuple[DataFrame, DataFrame]:
        """Split child rows into those that reference an archived parent, with its month added, and the rest."""
        [foreign_key] = distribution.keys

        def join_parents(df: DataFrame, how: str) -> DataFrame:
            return salted_join(
                df,
                self._months.withColumnRenamed(ID, foreign_key),
                distribution,
                ID,
                how,
            )

        if not self._sieve:
            return join_parents(child_df, "inner"), join_parents(child_df, "left_anti")
        unmatched_df = self._sieve.changing(
            child_df, foreign_key, lambda df: join_parents(df, "left_anti")
        )
        return (
            join_parents(self._sieve.passed(child_df, foreign_key), "inner"),
            unmatched_df,
        )


def _split_for_archive(
    df: DataFrame, parent_links: Sequence[tuple[_ArchivedParents, KeyDistribution]]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows to archive, each with the month of its first archived parent, and rows to retain."""
    archive_dfs, retained_df = [], df
    for parents, distribution in parent_links:
        matched_df, retained_df = parents.split(retained_df, distribution)
        archive_dfs.append(matched_df)
    return union_all(archive_dfs).select(*df.columns, MONTH), retained_df


def archive_flights(database: Database, cutoff: date) -> None:
    """Archive the flights before ``cutoff``, their tickets, and the bags, boardings and passes that reference either.

    A row takes its flight's month if that flight is archived, otherwise its ticket's. Live and archive tables are
    updated in one transaction. The job is idempotent, and a later cutoff appends to the archive.
    """
    with database.transaction() as txn:
        tables = txn.before
        past_flights_df = (
            tables[FLIGHT.name]
            .filter(col("fecha") < cutoff)
            .withColumn(MONTH, month_label(col("fecha")))
        )
        archive_dfs, parent_links = {
            FLIGHT.name: checkpoint_to_parquet(past_flights_df)
        }, {}
        parents_by_table = {FLIGHT.name: _ArchivedParents(archive_dfs[FLIGHT.name])}

        def find_rows_to_archive(table: str) -> DataFrame:
            df = tables[table]
            foreign_keys = {
                key.parent: key.name for key in tables.schema[table].foreign_keys
            }
            parent_links[table] = [
                (parents, parents.groups(df, foreign_keys[name]))
                for name, parents in parents_by_table.items()
                if name in foreign_keys
            ]
            return checkpoint_to_parquet(_split_for_archive(df, parent_links[table])[0])

        def move_to_archive(table: str) -> None:
            if archive_dfs[table].isEmpty():
                return
            txn.append(
                archive_table_name(table), archive_dfs[table], partitioned_by=[MONTH]
            )
            if table in parent_links:
                txn.update(
                    table,
                    archive_dfs[table].select(ID),
                    lambda df: _split_for_archive(df, parent_links[table])[1],
                )
            else:
                txn.delete(table, archive_dfs[table].select(ID))

        archive_dfs[TICKET.name] = find_rows_to_archive(TICKET.name)
        parents_by_table[TICKET.name] = _ArchivedParents(archive_dfs[TICKET.name])
        archive_dfs |= map_in_parallel(
            find_rows_to_archive,
            (
                spec.name
                for spec in (BAG, BOARDING, BOARDING_PASS)
                if spec.name in tables
            ),
        )
        map_in_parallel(move_to_archive, archive_dfs)


def compute_archive_totals(tables: Snapshot) -> DataFrame:
    """Compute control totals of flights, tickets, bags and boardings for each live table and archived month."""
    dfs = []
    for table in (FLIGHT.name, TICKET.name, BAG.name, BOARDING.name):
        columns = (
            lit(table).alias("tabla"),
            ID,
            col(ID if table == FLIGHT.name else "vuelo_id").alias("flight"),
        )
        dfs.append(tables[table].select(*columns, lit(LIVE).alias("destino")))
        if archive_table_name(table) in tables:
            dfs.append(
                tables[archive_table_name(table)].select(
                    *columns, col(MONTH).alias("destino")
                )
            )
    return (
        union_all(dfs)
        .groupBy("tabla", "destino")
        .agg(
            count("*").alias("filas"),
            F.min(ID).alias("id_minimo"),
            F.max(ID).alias("id_maximo"),
            count_distinct("flight").alias("vuelos"),
        )
    )
