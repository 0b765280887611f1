"""Near-duplicate detection using SimHash fingerprints and BK-trees.

A single tree over all fingerprints would need an almost full scan per query, since unrelated fingerprints have a
Hamming distance of about 32. Instead, the bits are split into blocks, and matching fingerprints must agree on all but
``max_distance`` of them (Manku et al., "Detecting near-duplicates for web crawling", 2007). Fingerprints are bucketed
by those blocks, with one tree per bucket.

Buckets are hash-partitioned into shards, and oversized shards into slices, so each task builds a forest of bounded size
and queries it with its own fingerprints. The forests of an oversized shard must also be queried by its other slices:
they are broadcast if their estimated size is within a threshold, and shuffled otherwise. Each search emits only a
spanning tree of its matches, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from flightops.llm.bk_trees import BITS, BKForest, union_sets
from flightops.llm.documents import (
    ID,
    find_hot_keys,
    row_key,
    join_documents,
    text_or_empty,
)
from flightops.operators.batch import skew_aware_join
from flightops.operators.graph import connected_components
from flightops.operators.groups import salted_join
from flightops.storage.scratch import checkpoint_to_parquet

_BUCKET_SIZE = 64
_PROBE_BATCH_SIZE = 256
_NODE_BYTES = 8 * len(BKForest._fields)
_EDGE_SCHEMA = "src bigint, dst bigint"
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class SimHash:
    """SimHash over ``shingle_words``-word shingles. Fingerprints match within a Hamming distance of ``max_distance``.

    ``forest_size`` is the approximate number of fingerprints indexed per task, and ``broadcast_bytes`` is the size
    limit for broadcasting forests. Neither affects the results.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    forest_size: int = 4_096
    broadcast_bytes: int = 32 << 20

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise strict majority of the XXH64 hashes of a UTF-8 text's shingles, as a signed integer.

        ASCII letters are lowercased. A text with too few words forms a single shingle; one with no words returns 0.
        """
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)), "<u8"
        )
        byte_counts = np.bincount(
            (hashes.view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)).ravel(),
            minlength=8 * 256,
        )
        bit_counts = byte_counts.reshape(8, 256) @ _BITS_OF_BYTE
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
            "little",
            signed=True,
        )


def find_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts are never truncated. Null, empty and blank texts have fingerprint 0 and are matched like any other.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the component is null.
    Empty input returns an empty result.
    """
    fingerprints_df = _compute_fingerprints(docs, simhash)
    components_df = salted_join(
        fingerprints_df,
        _find_component_representatives(fingerprints_df, simhash),
        find_hot_keys(fingerprints_df, "fingerprint"),
        "key",
    )
    return components_df.select(
        col("key")[ID].alias(ID),
        "fingerprint",
        col("leader.key")[ID].alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one unchanged row per ``find_near_duplicates`` component (its representative), even if ids repeat."""
    representatives_df = (
        _find_component_representatives(_compute_fingerprints(docs, simhash), simhash)
        .filter(col("first") == col("leader"))
        .select("leader.key")
    )
    return join_documents(docs, row_key(), representatives_df).select("row.*")


def build_spanning_edges(fingerprints_df: DataFrame, simhash: SimHash) -> DataFrame:
    """Return ``src``/``dst`` edges between distinct fingerprints that form the same components as all matching pairs."""
    bucketed_df = _assign_buckets(fingerprints_df, simhash)
    slice_counts_df = bucketed_df.groupBy("shard").agg(
        ceil(count("*") / simhash.forest_size).alias("slices")
    )
    oversized_shards_df = checkpoint_to_parquet(
        slice_counts_df.filter(col("slices") > 1)
    )
    joined_df = skew_aware_join(
        bucketed_df, oversized_shards_df, "shard", "fingerprint", "left"
    ).fillna(1, "slices")
    sliced_df = joined_df.withColumn("slice", pmod(xxhash64("fingerprint"), "slices"))

    def search_within_slice(table: pa.Table) -> pa.Table:
        forest = _build_forest(table)
        return pa.table(
            _build_spanning_tree(
                forest, forest.fingerprints, forest.buckets, simhash.max_distance
            )
        )

    def search_across_slices(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                probes, probe_buckets, *forest_arrays = (
                    list_scalar.values.to_numpy() for list_scalar in row
                )
                yield _build_spanning_tree(
                    BKForest(*forest_arrays),
                    probes,
                    probe_buckets,
                    simhash.max_distance,
                )

    edges_df = sliced_df.groupBy("shard", "slice").applyInArrow(
        search_within_slice, _EDGE_SCHEMA
    )
    if num_slices := oversized_shards_df.agg(F.sum("slices")).first()[0]:
        forests_df = checkpoint_to_parquet(
            _build_forest_rows(sliced_df.filter(col("slices") > 1))
        )
        fits_broadcast = (
            num_slices * simhash.forest_size * _NODE_BYTES <= simhash.broadcast_bytes
        )
        edges_df = edges_df.union(
            _with_later_probes(forests_df, fits_broadcast).mapInArrow(
                search_across_slices, _EDGE_SCHEMA
            )
        )
    return edges_df


def _with_later_probes(forests_df: DataFrame, fits_broadcast: bool) -> DataFrame:
    """Join each forest to the fingerprints and buckets of every later slice in the same shard."""
    earlier_slice = explode(sequence(lit(0), col("slice") - 1)).alias("slice")
    probe_cols = (
        col("slice").alias("asker"),
        col("fingerprints").alias("probes"),
        col("buckets").alias("homes"),
    )
    probes_df = (
        forests_df.filter(col("slice") > 0)
        .select("shard", earlier_slice, *probe_cols)
        .repartition("shard", "slice", "asker")
    )
    if fits_broadcast:
        joined_df = probes_df.join(broadcast(forests_df), ["shard", "slice"])
    else:
        replicated_df = forests_df.withColumn(
            "asker", explode(sequence("slice", col("slices") - 1))
        )
        joined_df = probes_df.join(replicated_df, ["shard", "slice", "asker"])
    return joined_df.select("probes", "homes", *BKForest._fields)


def _build_spanning_tree(
    forest: BKForest, probes: np.ndarray, probe_buckets: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Query ``forest`` with every probe and return edges from each fingerprint to the smallest in its component."""
    fingerprints, inverse_indices = np.unique(
        np.concatenate([probes, forest.fingerprints]), return_inverse=True
    )
    roots = np.arange(len(fingerprints))
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        batch = slice(start, start + _PROBE_BATCH_SIZE)
        for probe, node in forest.search(
            probes[batch], probe_buckets[batch], max_distance
        ):
            roots = union_sets(
                roots,
                inverse_indices[start + probe],
                inverse_indices[len(probes) + node],
            )
    is_non_root = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"src": fingerprints[is_non_root], "dst": fingerprints[roots[is_non_root]]}
    )


def _compute_fingerprints(docs: DataFrame, simhash: SimHash) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (simhash.fingerprint(text.as_py()) for text in texts), pa.int64()
        )

    fingerprint = arrow_udf(fingerprint_batch, "bigint")(text_or_empty().cast("binary"))
    return checkpoint_to_parquet(
        docs.select(row_key().alias("key"), fingerprint.alias("fingerprint"))
    )


def _find_component_representatives(
    fingerprints_df: DataFrame, simhash: SimHash
) -> DataFrame:
    """Return each distinct fingerprint with its ``first`` document and its component's first document (``leader``)."""
    sort_key = struct(isnull(col("key")[ID]).alias("missing"), "key")
    nodes_df = checkpoint_to_parquet(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges_df = build_spanning_edges(nodes_df.select("fingerprint"), simhash)
    components_df = checkpoint_to_parquet(
        nodes_df.join(
            connected_components(edges_df).toDF("fingerprint", "component"),
            "fingerprint",
        )
    )
    representatives_df = components_df.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    assignments_df = skew_aware_join(
        components_df, representatives_df, "component", "fingerprint"
    ).select("fingerprint", "leader")
    return nodes_df.join(assignments_df, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "first")
    )


def build_block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` are equal under at least one mask.

    Larger inputs use more and wider masks to keep buckets of unrelated fingerprints small.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    num_blocks = max_distance + 1
    while (
        num_blocks < BITS
        and num_fingerprints
        > _BUCKET_SIZE << BITS * (num_blocks - max_distance) // num_blocks
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_buckets(fingerprints_df: DataFrame, simhash: SimHash) -> DataFrame:
    """Return one row per fingerprint and ``bucket``, with its ``shard``. Shards average ``forest_size / 2`` rows."""
    num_fingerprints = fingerprints_df.count()
    masks = build_block_masks(num_fingerprints, simhash.max_distance)
    num_shards = max(
        1, math.ceil(2 * num_fingerprints * len(masks) / simhash.forest_size)
    )
    buckets = array(
        *(
            xxhash64(lit(mask), col("fingerprint").bitwiseAND(lit(mask)))
            for mask in masks
        )
    )
    bucketed_df = fingerprints_df.select(
        "fingerprint", explode(buckets).alias("bucket")
    )
    return bucketed_df.withColumn("shard", pmod("bucket", lit(num_shards)))


def _build_forest(table: pa.Table) -> BKForest:
    return BKForest.build(table["fingerprint"].to_numpy(), table["bucket"].to_numpy())


def _build_forest_rows(sliced_df: DataFrame) -> DataFrame:
    """Return one row per ``shard`` and ``slice``, with the shard's slice count (``slices``) and the forest's arrays."""
    group_keys = ["shard", "slice", "slices"]

    def build_row(table: pa.Table) -> pa.Table:
        forest_arrays = {
            name: [values] for name, values in _build_forest(table)._asdict().items()
        }
        return pa.table({name: table[name][:1] for name in group_keys} | forest_arrays)

    schema_fields = [
        *(f"{name} bigint" for name in group_keys),
        *(f"{name} array<bigint>" for name in BKForest._fields),
    ]
    return sliced_df.groupBy(*group_keys).applyInArrow(
        build_row, ", ".join(schema_fields)
    )
