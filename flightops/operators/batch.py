"""Checkpointed batches with cached statistics, used to choose join strategies from actual sizes."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, broadcast, col, shiftrightunsigned, xxhash64

from flightops.functions.measures import bit_mask
from flightops.operators.groups import KeyDistribution, salted_join
from flightops.storage.scratch import checkpoint

_BIGINT_BYTES = 8
_WORD_BITS = 64
_BLOOM_BITS_PER_KEY = 32


def fits_broadcast(
    spark: SparkSession, row_count: int, row_bytes: int = _BIGINT_BYTES
) -> bool:
    """Whether this many counted rows of a bounded width fit ``spark.sql.autoBroadcastJoinThreshold``."""
    return row_count * row_bytes <= _get_broadcast_threshold(spark)


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether Spark's size estimate for ``df`` fits the broadcast threshold, so joining it needs no shuffle."""
    return _estimate_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Run ``salted_join`` on one key, detecting hot keys in ``df`` only if ``lookup_df`` is too large to broadcast."""
    distribution = (
        KeyDistribution([key], hot=[])
        if is_broadcastable(lookup_df)
        else KeyDistribution.measure(df, [key])
    )
    return salted_join(df, lookup_df, distribution, salt_by, how)


class BloomFilter:
    """Drops non-matching rows before a shuffle when the checkpointed ``keys`` (``size`` rows) cannot be broadcast.

    Each key is hashed to one bit in a bitmap that fits the broadcast threshold. There are no false negatives, but
    false positives are possible, so an exact join must follow. With more keys than bits, all rows pass.
    """

    def __init__(self, keys: DataFrame, size: int):
        [(self._name, self._type)] = keys.dtypes
        max_words = _get_broadcast_threshold(keys.sparkSession) // (2 * _BIGINT_BYTES)
        num_words = min(size * _BLOOM_BITS_PER_KEY // _WORD_BITS, max_words)
        self._keys = keys
        self._address_bits = max(num_words, 1).bit_length() - 1
        self._passes_all = (
            not self._address_bits or size > _WORD_BITS << self._address_bits
        )

    def passed(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` might be in the key set."""
        return df if self._passes_all else self._sift(df, key, "left_semi")

    def changing(
        self, df: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to possible matches and pass other rows through. It must not alter false positives."""
        transformed_df = transform(self.passed(df, key))
        return (
            transformed_df
            if self._passes_all
            else transformed_df.unionByName(self._sift(df, key, "left_anti"))
        )

    @cached_property
    def _bitmap(self) -> DataFrame:
        word_index, mask = self._place(self._name)
        return broadcast(
            checkpoint(
                self._keys.groupBy(word_index.alias("_word")).agg(
                    bit_or(mask).alias("_bits")
                )
            )
        )

    def _place(self, key: str) -> tuple[Column, Column]:
        key_hash = xxhash64(col(key).try_cast(self._type))
        return shiftrightunsigned(key_hash, _WORD_BITS - self._address_bits), bit_mask(
            key_hash
        )

    def _sift(self, df: DataFrame, key: str, how: str) -> DataFrame:
        word_index, mask = self._place(key)
        return df.join(
            self._bitmap,
            (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0),
            how,
        )


class Batch:
    """A checkpointed DataFrame, such as an input delivery or a micro-batch. Pass the row count as ``size`` if known."""

    def __init__(self, df: DataFrame, size: int | None = None):
        self.rows = checkpoint(df)
        self._size = size
        self._groups: dict[tuple[str, ...], KeyDistribution] = {}

    @cached_property
    def size(self) -> int:
        return self.rows.count() if self._size is None else self._size

    def groups(self, *keys: str) -> KeyDistribution:
        """Return the cached distribution of ``keys``, which also holds for rows derived one-to-one from the batch."""
        if keys not in self._groups:
            self._groups[keys] = KeyDistribution.measure(self.rows, keys, self.size)
        return self._groups[keys]

    def narrow(self, lookup_df: DataFrame, *keys: str) -> DataFrame:
        """Prefilter ``lookup_df`` to rows that might match the batch on ``keys``. Key types must match on both sides.

        A left join cannot broadcast its left side, so looking up a few rows would shuffle the whole table. If the
        batch's key hashes can be broadcast, a semi join filters the table during the scan. The table is returned
        unchanged if the batch is too large or Spark would broadcast the table anyway.
        """
        if is_broadcastable(lookup_df) or not fits_broadcast(
            lookup_df.sparkSession, self.size
        ):
            return lookup_df
        key_hashes_df = self.rows.select(xxhash64(*keys).alias("_wanted"))
        return lookup_df.join(
            broadcast(key_hashes_df), xxhash64(*keys) == col("_wanted"), "left_semi"
        )

    def look_up(self, df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
        """Left-join ``df``, which must derive from this batch, with ``lookup_df``, which must be unique on ``key``.

        If neither side can be broadcast, the lookup table is prefiltered with a ``BloomFilter`` before the shuffle.
        Rows with a hot key, such as a placeholder passenger or the null id of new rows, are then salted by their
        other columns to spread them across tasks.
        """
        if is_broadcastable(lookup_df) or fits_broadcast(
            lookup_df.sparkSession, self.size
        ):
            return df.join(self.narrow(lookup_df, key), key, "left")
        candidates_df = BloomFilter(self.rows.select(key), self.size).passed(
            lookup_df, key
        )
        return salted_join(df, candidates_df, self.groups(key), "*", "left")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
