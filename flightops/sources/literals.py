"""DataFrames built from driver-side metadata and counters, so that the optimizer has accurate size statistics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame backed by a local relation. Unlike a parallelized list, reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    return create_local_df(spark, [], ddl)


def bigint_array_literal(values: Iterable[int]) -> Column:
    """Return an ``array<bigint>`` column built from a single literal, regardless of its length."""
    return from_json(lit(str(list(values))), "array<bigint>")
