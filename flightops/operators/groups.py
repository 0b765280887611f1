"""Skew-aware group aggregations and joins."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    element_at,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from flightops.functions.measures import all_of
from flightops.sources.literals import bigint_array_literal

# Up to this many rows, processing a group in one task is faster than splitting it.
_SKEW_THRESHOLD_ROWS = 20_000
_BUCKETS_PER_PARTITION = 8
_SALTS_PER_SHARE = 16


def fair_share(
    spark: SparkSession, row_count: int, skew_threshold: int = _SKEW_THRESHOLD_ROWS
) -> int:
    """Return the per-task row limit for one key: the mean shuffle partition size, or ``skew_threshold`` if larger."""
    return max(skew_threshold, row_count // _shuffle_partitions(spark))


def fits_one_task(
    spark: SparkSession, row_count: int, skew_threshold: int = _SKEW_THRESHOLD_ROWS
) -> bool:
    """Return whether ``row_count`` rows need no splitting, even if they all have the same key."""
    return row_count <= fair_share(spark, row_count, skew_threshold)


def estimate_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows, with at least one per core.

    Adaptive execution sizes tasks by compressed bytes, a poor estimate of the memory needed to sort or group.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class KeyDistribution:
    """Key columns and the hashes of the ``hot`` keys, whose row counts exceed ``fair_share``.

    There are always fewer hot keys than shuffle partitions, so a row or two per hot key is safe to broadcast.
    ``shares`` holds each hot key's row count as a multiple of ``fair_share``, rounded up.
    """

    keys: Sequence[str]
    hot: Sequence[int]
    shares: Sequence[int] = ()

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        row_count: int | None = None,
        skew_threshold: int = _SKEW_THRESHOLD_ROWS,
    ) -> KeyDistribution:
        """Detect hot keys among those with more than ``skew_threshold`` rows. Pass ``row_count`` if it is known.

        Rows are first counted per hash bucket, which needs minimal shuffling. Only an oversized bucket can contain
        a hot key, so per-key counts are computed for those buckets only.
        """
        spark = df.sparkSession
        key_hash = xxhash64(*keys)
        if row_count is not None and fits_one_task(spark, row_count, skew_threshold):
            return cls(keys, hot=[])
        bucket = pmod(
            key_hash, lit(_BUCKETS_PER_PARTITION * _shuffle_partitions(spark))
        )
        bucket_counts = dict(df.groupBy(bucket).count().collect())
        limit = fair_share(spark, sum(bucket_counts.values()), skew_threshold)
        oversized_buckets = [
            bucket_id for bucket_id, count in bucket_counts.items() if count > limit
        ]
        if not oversized_buckets:
            return cls(keys, hot=[])
        hot_counts = dict(
            df.filter(bucket.isin(oversized_buckets))
            .groupBy(key_hash)
            .count()
            .filter(col("count") > limit)
            .collect()
        )
        return cls(
            keys,
            hot=list(hot_counts),
            shares=[math.ceil(count / limit) for count in hot_counts.values()],
        )

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, keys: Sequence[str], row_count: int
    ) -> KeyDistribution:
        """Detect hot keys from a materialized table of each key's ``count``, out of ``row_count`` rows in total."""
        if fits_one_task(counts_df.sparkSession, row_count):
            return cls(keys, hot=[])
        limit = fair_share(counts_df.sparkSession, row_count)
        hot_counts = dict(
            counts_df.filter(col("count") > limit)
            .select(xxhash64(*keys), "count")
            .collect()
        )
        return cls(
            keys,
            hot=list(hot_counts),
            shares=[math.ceil(count / limit) for count in hot_counts.values()],
        )

    def is_hot(self) -> Column:
        """Return whether a row has a hot key."""
        return xxhash64(*self.keys).isin(*self.hot)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a summary that has one row per key, using null-safe equality.

    Adaptive execution splits a hot key only if both sides of a join come straight from a shuffle, and a summary
    that was just grouped by ``keys`` would reuse its partitioning. The null-safe comparison makes Spark reshuffle
    the summary, which is cheap and lets the large side be split.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return df.join(
        summary_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    distribution: KeyDistribution,
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key, salting hot keys to spread them across tasks.

    The salt is derived from ``salt_col``, which must vary within a hot key, and the key's lookup rows are replicated
    once per salt. The salt count is proportional to the key's share, giving a few per shuffle partition in total.
    """
    if not distribution.hot:
        return df.join(lookup_df, list(distribution.keys), how)
    hashes, shares = (
        bigint_array_literal(values)
        for values in (distribution.hot, distribution.shares)
    )
    share = element_at(
        shares, array_position(hashes, xxhash64(*distribution.keys)).cast("int")
    )
    salt_count = when(distribution.is_hot(), share * _SALTS_PER_SHARE).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(xxhash64(salt_col), salt_count))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*distribution.keys, "_salt"], how).drop(
        "_salt"
    )


def with_group_minimum(
    df: DataFrame,
    distribution: KeyDistribution,
    salt_col: str,
    among: Column | None = None,
    **values: Column,
) -> DataFrame:
    """Add the per-group minimum of each expression over the rows matching ``among``. Null keys form a group.

    Equivalent to ``min(value) OVER (PARTITION BY keys)``, except that hot keys are salted with ``salt_col``, which
    must vary between rows. Their minima come from a partial aggregation instead, and are broadcast.
    """
    among = lit(True) if among is None else among

    def build_min_columns(window_keys: Sequence[str]) -> dict[str, Column]:
        window = Window.partitionBy(*window_keys)
        return {
            name: F.min(when(among, value)).over(window)
            for name, value in values.items()
        }

    if not distribution.hot:
        return df.withColumns(build_min_columns(distribution.keys))
    salted_keys = [*distribution.keys, "_salt"]
    salted_df = df.withColumn(
        "_salt", when(distribution.is_hot(), col(salt_col))
    ).repartition(*salted_keys)
    min_exprs = (F.min(value).alias(f"_hot_{name}") for name, value in values.items())
    hot_min_df = (
        df.filter(distribution.is_hot() & among)
        .groupBy(*distribution.keys)
        .agg(*min_exprs)
    )
    joined_df = join_summary(
        salted_df.withColumns(build_min_columns(salted_keys)),
        broadcast(hot_min_df),
        distribution.keys,
    )
    merged_df = joined_df.withColumns(
        {name: coalesce(f"_hot_{name}", name) for name in values}
    )
    return merged_df.drop("_salt", *(f"_hot_{name}" for name in values))


def keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order``. Null keys form a group.

    ``dropDuplicates`` would keep an arbitrary row. Spark also applies the rank limit before the shuffle, so each
    task shuffles one row per key.
    """
    return top_per_group(df, keys, [order], 1, "_rank").drop("_rank")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Each task shuffles at most ``limit`` rows per group.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col(rank_col) <= limit)
