"""Distributed prefix sums (running totals) within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, spark_partition_id

from flightops.functions.measures import null_to_zero
from flightops.operators.groups import join_summary
from flightops.storage.scratch import checkpoint_to_parquet


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows in each group. Null keys form a group.

    Rows are range-partitioned into similarly sized partitions, so a large group is spread over many tasks. Each
    partition computes a local prefix sum, then adds its first group's total from the preceding partitions. This
    broadcasts at most one row per partition.
    """
    partitioned = checkpoint_to_parquet(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offsets = (
        partitioned.groupBy("_slice", *keys)
        .agg(F.sum(value).alias("_total"))
        .select(
            "_slice",
            *keys,
            F.sum("_total").over(preceding_partitions).alias("_carried"),
        )
        .filter(isnotnull("_carried"))
    )
    preceding_rows = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sums = partitioned.withColumn(output_col, F.sum(value).over(preceding_rows))
    joined = join_summary(local_sums, broadcast(partition_offsets), ["_slice", *keys])
    return joined.withColumn(
        output_col, null_to_zero(col(output_col)) + null_to_zero(col("_carried"))
    ).drop("_slice", "_carried")
