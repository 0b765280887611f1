"""Exactly-once micro-batch writes to a database."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter

from flightops.operators.batch import Batch
from flightops.operators.conform import cast_to_schema
from flightops.schema import TableSpec
from flightops.sources.literals import create_empty_df
from flightops.storage.database import Database, Snapshot, Transaction

BATCHES_PER_COMPACTION = 25
MAX_BYTES_PER_BATCH = 4 * 1024**3


def read_parquet_stream(
    spark: SparkSession, path: str, ddl: str, max_batch_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories using the given schema.

    Each batch reads the oldest files up to ``max_batch_bytes``, but at least one. The rest are left for later batches.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    )
    return reader.schema(ddl).parquet(path)


def create_transactional_writer(
    database: Database,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Create a writer that runs ``process_batch`` in one transaction per micro-batch.

    The batch ID is committed atomically with the batch's writes. If the job stops before Spark marks the batch
    as complete, the restarted job finds the ID and does not reapply the batch. Patches and small files are
    compacted periodically.
    """
    progress_key = f"stream:{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with database.transaction() as txn:
            last_batch_id = txn.progress.get(progress_key, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"stream {name} lost its checkpoint: it is at batch {batch_id}, not {last_batch_id}"
                )
            if batch_id == last_batch_id:
                # A stateful stream must still execute the replayed batch to persist its state.
                batch_df.write.format("noop").mode("append").save()
                return
            process_batch(txn, batch_df)
            txn.progress[progress_key] = batch_id
            if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                for table in txn.written_tables():
                    txn.compact(table)

    return stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{database.root}/_streams/{name}"
    )


def table_or_empty(snapshot: Snapshot, name: str, ddl: str) -> DataFrame:
    """Return a job's output table, or an empty DataFrame if the first batch has not created it yet."""
    return snapshot[name] if name in snapshot else create_empty_df(snapshot.spark, ddl)


def upsert_aggregates(
    txn: Transaction,
    table: str,
    df: DataFrame,
    key: Sequence[str],
    **aggregations: Column,
) -> None:
    """Merge ``df`` into an aggregate table. Each aggregation must support re-aggregating its own partial results."""

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*key).agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )

    aggregated = aggregate(df)
    if table in txn.before:
        incoming = Batch(aggregated)
        existing = incoming.narrow(txn.before[table], *key).join(
            incoming.rows, list(key), "left_semi"
        )
        aggregated = aggregate(incoming.rows.unionByName(existing))
    txn.patch(table, aggregated, key)


def cast_batch(raw_df: DataFrame, spec: TableSpec) -> Batch:
    """Cast rows to the table schema, preserving the original values in ``_raw`` for ``quarantine``."""
    return Batch(
        cast_to_schema(raw_df.withColumn("_raw", struct("*")), spec, keep=["_raw"])
    )


def quarantine(
    txn: Transaction, spec: TableSpec, typed_df: DataFrame, reason: Column
) -> DataFrame:
    """Append rows with a non-null ``reason`` to ``cuarentena_<table>`` in raw form and return the valid rows.

    ``typed_df`` is read twice, so it should be checkpointed.
    """
    txn.append(
        f"cuarentena_{spec.name}",
        typed_df.filter(reason.isNotNull()).select("_raw.*", reason.alias("motivo")),
    )
    return typed_df.filter(reason.isNull()).drop("_raw")
