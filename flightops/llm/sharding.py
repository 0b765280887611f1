"""Shards of near-equal bytes from a k-d tree over the documents' metadata.

The tree grows a level at a time. Each node is cut at the byte-weighted median of its widest dimension, so a shard is
a box in metadata space. Medians are found by narrowing histograms: a pass shuffles only bin totals, and one row per
node comes back. The number of shards therefore bounds all that is collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    get,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from flightops.functions.measures import or_zero
from flightops.llm.prefix_sums import with_prefix_sum
from flightops.sources.literals import literal_rows
from flightops.storage.scratch import written

# A position along a dimension is its coordinate, then a hash of the group, then a hash of the row.
_COORDINATE_BITS = 20
_GROUP_BITS = 22
_ROW_BITS = 20
_BINS = 1024
_CATEGORY_BITS = 48


@dataclass(frozen=True)
class Balance:
    """How far, as a part of one shard, a cut may miss the median: in general, and to keep a group together."""

    tolerance: float = 0.001
    group_tolerance: float = 0.025


def assign_shards(
    rows: DataFrame,
    size: Column,
    dimensions: Sequence[Column],
    group: Column,
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    balance: Balance = Balance(),
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's gapless place in it, replacing any columns of those names.

    Nodes are split until they hold about ``target_bytes`` of ``size``, or the total divided by ``shards``.
    ``dimensions`` are numbers or strings, and a node's width in one is measured against the whole table's. Rows with
    equal dimensions and ``group`` stay together unless that would upset the ``balance``.

    A null dimension is lowest and a null size is 0. Rows equal in every column share a shard and get a slot each.
    A shard may be empty if there are too few rows, or one is larger than a shard; no rows give no rows.
    All columns are carried along, so pass the metadata without the texts.
    """
    if (target_bytes is None) == (shards is None):
        raise ValueError("give either target_bytes or shards")
    kinds = [kind for _, kind in rows.select(*dimensions).dtypes]
    tie = shiftleft(_hash(group, _GROUP_BITS), _ROW_BITS) + _hash(
        struct("*").cast("string"), _ROW_BITS
    )
    points = written(
        rows.select(
            struct("*").alias("row"),
            or_zero(size).cast("bigint").alias("size"),
            array(*map(_coordinate, dimensions, kinds)).alias("point"),
            tie.alias("tie"),
            lit(0).alias("node"),
        )
    )
    # A node is named after the first of the consecutive shards that it will become.
    extents = _extents(points, len(dimensions))
    whole = extents.get(0)
    leaves = {0: shards or math.ceil(whole.size / target_bytes)} if whole else {}
    while splitting := {
        node: count for node, count in leaves.items() if count > 1 and node in extents
    }:
        placed = _along_widest(
            points, {node: extents[node] for node in splitting}, whole
        )
        goals = {
            node: extents[node].size * (count // 2) / count
            for node, count in splitting.items()
        }
        cuts = _weighted_medians(
            placed, goals, whole.size / sum(leaves.values()), balance
        )
        points = written(
            _split(
                placed,
                [(node, cut, node + leaves[node] // 2) for node, cut in cuts.items()],
            )
        )
        for node, count in splitting.items():
            leaves |= {node: count // 2, node + count // 2: count - count // 2}
        extents = _extents(points, len(dimensions)) if max(leaves.values()) > 1 else {}

    numbered = with_prefix_sum(points, ["node"], ["tie"], lit(1), "slot")
    carried = (
        col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in ("shard", "slot")
    )
    return numbered.select(*carried, col("node").alias("shard"), "slot")


def _hash(value: Column, bits: int) -> Column:
    return shiftrightunsigned(xxhash64(value), 64 - bits)


def _coordinate(value: Column, kind: str) -> Column:
    """A finite double, or null. Strings are categories, which a hash puts in some fixed order."""
    if kind == "string":
        return when(value.isNotNull(), _hash(value, _CATEGORY_BITS)).cast("double")
    return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def _extents(points: DataFrame, dimensions: int) -> dict[int, Row]:
    """Each node's ``size`` and the ``low`` and ``high`` corners of its box."""
    low, high = (
        array(*(or_zero(end(get("point", axis))) for axis in range(dimensions)))
        for end in (F.min, F.max)
    )
    boxes = points.groupBy("node").agg(
        F.sum("size").alias("size"), low.alias("low"), high.alias("high")
    )
    return {box.node: box for box in boxes.collect()}


def _along_widest(points: DataFrame, boxes: Mapping[int, Row], whole: Row) -> DataFrame:
    """Add each point's ``position`` along its node's widest dimension; null in nodes that have no box."""
    axes = []
    for node, box in boxes.items():
        widths = [high - low for low, high in zip(box.low, box.high)]
        axis = max(
            range(len(widths)),
            key=lambda axis: widths[axis] / (whole.high[axis] - whole.low[axis] or 1),
        )
        axes.append(
            (
                node,
                axis,
                box.low[axis],
                ((1 << _COORDINATE_BITS) - 1) / (widths[axis] or 1),
            )
        )
    chosen = literal_rows(
        points.sparkSession, axes, "node int, axis int, origin double, scale double"
    )
    steps = floor(
        (coalesce(get("point", "axis"), "origin") - col("origin")) * col("scale")
    )
    position = shiftleft(steps, _GROUP_BITS + _ROW_BITS) + col("tie")
    return points.join(broadcast(chosen), "node", "left").select(
        *points.columns, position.alias("position")
    )


def _weighted_medians(
    placed: DataFrame, goals: Mapping[int, float], shard_bytes: float, balance: Balance
) -> dict[int, int]:
    """For each node, the position below which its points weigh about as much as its goal."""
    searches = [
        (node, 0, 1 << _COORDINATE_BITS + _GROUP_BITS + _ROW_BITS, goal)
        for node, goal in goals.items()
    ]
    cuts = {}
    while searches:
        bins = _median_bins(placed, searches)
        searches = []
        for node, first, last, size, wanted in bins:
            one_group = first >> _ROW_BITS == last >> _ROW_BITS
            allowed = shard_bytes * (
                balance.group_tolerance if one_group else balance.tolerance
            )
            if first == last or min(wanted, size - wanted) <= allowed:
                cuts[node] = first if wanted < size - wanted else last + 1
            else:
                searches.append((node, first, last, wanted))
    return cuts


def _median_bins(placed: DataFrame, searches: Sequence[tuple]) -> list[Row]:
    """Bin each searched range. Return the bin where the goal is reached: its ends, its size, and the goal within it."""
    ranges = literal_rows(
        placed.sparkSession, searches, "node int, low bigint, high bigint, goal double"
    )
    bins = (
        placed.join(broadcast(ranges), "node")
        .filter(col("position").between(col("low"), col("high")))
        .groupBy(
            "node", "goal", expr(f"(position - low) div ((high - low) div {_BINS} + 1)")
        )
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            F.sum("size").alias("size"),
        )
    )
    before = F.sum("size").over(Window.partitionBy("node").orderBy("first")) - col(
        "size"
    )
    reached = bins.withColumn("wanted", col("goal") - before).filter(
        col("wanted") <= col("size")
    )
    earliest = reached.groupBy("node").agg(
        F.min(struct("first", "last", "size", "wanted")).alias("bin")
    )
    return earliest.select("node", "bin.*").collect()


def _split(placed: DataFrame, cuts: Sequence[tuple[int, int, int]]) -> DataFrame:
    """Move the points at or above their node's cut to its upper child."""
    moves = literal_rows(placed.sparkSession, cuts, "node int, cut bigint, upper int")
    child = when(col("position") >= col("cut"), col("upper")).otherwise(col("node"))
    return (
        placed.join(broadcast(moves), "node", "left")
        .withColumn("node", child)
        .drop("position", "cut", "upper")
    )
