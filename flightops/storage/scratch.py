"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flightops.storage import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Snappy, Spark's default codec, compresses id, timestamp and code columns poorly.
PARQUET_CODEC = "zstd"

_setup_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-process session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(CHECKPOINT_DIR_KEY, None)
                or _make_local_scratch_root(spark)
            )
        return sc.getCheckpointDir()


def _make_local_scratch_root(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return files.make_temporary_folder(
        spark, f"file://{tempfile.gettempdir()}", "flightops"
    )


def make_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    return files.make_temporary_folder(spark, get_scratch_root(spark), prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` and truncate its lineage."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(
    df: DataFrame, partitioned_by: Sequence[str] = ()
) -> DataFrame:
    """Checkpoint ``df`` by writing it to Parquet and reading it back, giving the optimizer accurate size statistics.

    A regular checkpoint inherits the size estimate of its source plan. With iterative self-joins, that estimate is
    raised to a power on each iteration and soon takes longer to compute than the data itself.
    """
    path = f"{make_scratch_folder(df.sparkSession, 'table')}/rows"
    df.write.option("compression", PARQUET_CODEC).partitionBy(*partitioned_by).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
