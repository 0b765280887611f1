"""Order-dependent computations that avoid a window over a whole table or a hot key.

Rows are split into range partitions of similar size. Each is processed independently, and only one summary per
partition is carried to the next. Range bounds may differ between runs, so partitions are checkpointed before reuse.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import accumulate
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from flightops.functions.measures import null_to_zero
from flightops.functions.times import MICROSECOND, slot
from flightops.operators.groups import (
    KeyDistribution,
    fits_one_task,
    join_summary,
    union_all,
)
from flightops.schema import ID
from flightops.sources.literals import bigint_array_literal
from flightops.storage.scratch import checkpoint

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33
_SPANS_PER_BAND = 8


def get_max_id(df: DataFrame, extra_id: int | None = None) -> int:
    """Return the maximum of the ids in ``df`` and ``extra_id``, or 0 if there are none."""
    return df.agg(null_to_zero(greatest(F.max(ID), lit(extra_id)))).first()[0]


def number_rows(
    df: DataFrame,
    order: str,
    output_col: str,
    where: Column,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``output_col``, numbering the rows that match ``where`` from 1, sorted by the unique column ``order``.

    Other rows get null and are not shuffled. If ``df`` is already checkpointed, pass the number of matching rows as
    ``row_count``. Row numbers are stable across retries.
    """
    flagged_df = df.withColumn("_counted", coalesce(where, lit(False)))
    if row_count is None:
        flagged_df = checkpoint(flagged_df)
        row_count = flagged_df.filter("_counted").count()
    if not row_count:
        return flagged_df.drop("_counted").withColumn(
            output_col, lit(None).cast("bigint")
        )
    matching_df = flagged_df.filter("_counted")
    if fits_one_task(df.sparkSession, row_count):
        row_number = F.row_number().over(Window.partitionBy("_counted").orderBy(order))
        numbered_df = matching_df.withColumn(output_col, row_number.cast("bigint"))
    else:
        numbered_df = _number_rows_by_partition(matching_df, order, output_col)
    return union_all([numbered_df, flagged_df.filter("NOT _counted")]).drop("_counted")


def _number_rows_by_partition(df: DataFrame, order: str, output_col: str) -> DataFrame:
    sorted_df = df.repartitionByRange(order).sortWithinPartitions(order)
    indexed_df = checkpoint(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in range(max(partition_sizes))),
        initial=1,
    )
    row_number = get(bigint_array_literal(offsets), partition_id) + col("_place") % (
        1 << _ROW_BITS
    )
    return indexed_df.withColumn(output_col, row_number).drop("_place")


def assign_ids(
    df: DataFrame,
    order: str,
    after: int,
    where: Column | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Fill null ids in rows matching ``where`` with consecutive values above ``after``, sorted by ``order``.

    See ``number_rows`` for ``row_count``.
    """
    is_missing_id = col(ID).isNull()
    numbered_df = number_rows(
        df,
        order,
        "_number",
        is_missing_id if where is None else is_missing_id & where,
        row_count,
    )
    return numbered_df.withColumn(ID, coalesce(ID, col("_number") + after)).drop(
        "_number"
    )


@dataclass(frozen=True)
class PrecedingAggregate:
    """An aggregate of ``value`` over a group's preceding rows. ``combine`` is ``F.sum``, ``F.min`` or ``F.max``."""

    combine: Callable[[Column], Column]
    value: Column

    last_row: ClassVar[int] = -1

    def over(self, value: Column, order: WindowSpec) -> Column:
        """Aggregate ``value`` over an ordered window."""
        result = self.combine(value).over(
            order.rowsBetween(Window.unboundedPreceding, self.last_row)
        )
        return null_to_zero(result) if self.combine is F.sum else result

    def merge(self, local: Column, carry: Column) -> Column:
        """Combine a partition-local result with the carry-over from the group's other partitions."""
        if self.combine is F.sum:
            return local + null_to_zero(carry)
        return {F.min: least, F.max: greatest}[self.combine](local, carry)


class GroupAggregate(PrecedingAggregate):
    """An aggregate of ``value`` over all rows in a group."""

    last_row = Window.unboundedFollowing

    def merge(self, local: Column, carry: Column) -> Column:
        return coalesce(carry, local)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **columns: PrecedingAggregate,
) -> DataFrame:
    """Add running aggregates per group, sorted by ``order``, which must have no ties within a group.

    A sum over no values is 0; a minimum or maximum is null. Hot keys are split across range partitions.
    """

    def build_window_columns(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return {name: agg.over(agg.value, window) for name, agg in columns.items()}

    checkpointed_df = checkpoint(df)
    distribution = KeyDistribution.measure(checkpointed_df, keys)
    if not distribution.hot:
        return checkpointed_df.withColumns(build_window_columns(*keys))
    hot_df = checkpointed_df.filter(distribution.is_hot()).repartitionByRange(
        *keys, *order
    )
    partitioned_df = checkpoint(hot_df.withColumn("_slice", spark_partition_id()))
    local_df = union_all(
        [partitioned_df, checkpointed_df.filter(~distribution.is_hot())]
    ).withColumns(build_window_columns("_slice", *keys))
    joined_df = join_summary(
        local_df, broadcast(_carried(partitioned_df, keys, columns)), ["_slice", *keys]
    )
    merged_cols = {
        name: agg.merge(col(name), col(f"_carried_{name}"))
        for name, agg in columns.items()
    }
    return joined_df.withColumns(merged_cols).select(*df.columns, *columns)


def _carried(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    columns: dict[str, PrecedingAggregate],
) -> DataFrame:
    """Compute the carry-over into each partition of a hot key from that key's other partitions.

    The result has fewer rows than the number of partitions plus hot keys.
    """
    totals_df = partitioned_df.groupBy("_slice", *keys).agg(
        *(agg.combine(agg.value).alias(name) for name, agg in columns.items())
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    carry_cols = (
        agg.over(col(name), window).alias(f"_carried_{name}")
        for name, agg in columns.items()
    )
    return totals_df.select("_slice", *keys, *carry_cols)


def with_next_event(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], since: Column, time: str
) -> DataFrame:
    """As-of join: add to each probe the ``time`` of the first event with its key at or after ``since``, or null.

    Probes and events are unioned and scanned in reverse time order, so no probe is paired with more than one event.
    """
    timeline_df = union_all(
        [
            probes.select(
                *keys, since.alias("_at"), struct(*probes.columns).alias("_probe")
            ),
            events.select(*keys, col(time).alias("_at")).distinct(),
        ]
    )
    next_event_time = PrecedingAggregate(
        F.min, when(col("_probe").isNull(), col("_at"))
    )
    aggregated_df = with_running_aggregates(
        timeline_df,
        keys,
        [desc("_at"), asc_nulls_first("_probe")],
        **{time: next_event_time},
    )
    return aggregated_df.filter(col("_probe").isNotNull()).select("_probe.*", time)


def count_in_sliding_window(
    events: DataFrame, key_col: str, time: str, before: timedelta, after: timedelta
) -> DataFrame:
    """Count events in a sliding window, returning one row per distinct ``key_col`` and ``time``.

    ``simultaneous`` counts the events at that timestamp, and ``nearby`` those in ``[time - before, time + after]``.
    ``gap`` is the interval to the nearest other timestamp; it is exact if that timestamp lies within the window.

    Events are first aggregated by timestamp, then split into time buckets a few windows wide that overlap at the
    edges. Each window partition therefore holds one bucket's distinct timestamps, however many events the key has.
    """
    bucket_width = _SPANS_PER_BAND * max(before, after)
    event_time = col(time)
    counts_df = events.groupBy(key_col, time).agg(count("*").alias("simultaneous"))
    buckets = sequence(
        slot(event_time - lit(after), bucket_width),
        slot(event_time + lit(before), bucket_width),
    )
    bucketed_df = counts_df.select(
        "*",
        slot(event_time, MICROSECOND).alias("_tick"),
        explode(buckets).alias("_band"),
    )
    window = Window.partitionBy(key_col, "_band").orderBy("_tick")

    # Subtracting two cumulative sums takes linear time; Spark would recompute a sliding frame for every row.
    def count_up_to(offset: timedelta) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset // MICROSECOND)
        return null_to_zero(F.sum("simultaneous").over(frame))

    metrics_df = bucketed_df.withColumns(
        {
            "nearby": count_up_to(after) - count_up_to(-before - MICROSECOND),
            "gap": least(
                event_time - lag(time).over(window),
                lead(time).over(window) - event_time,
            ),
        }
    )
    return metrics_df.filter(col("_band") == slot(event_time, bucket_width)).drop(
        "_tick", "_band"
    )
