"""Distributed aggregation of 64-bit hash counts that returns to each sender the global totals for its hashes.

Hashes are range-partitioned and shuffled as compressed sorted arrays, with one message per sender and shard. A
frequent hash takes only one entry per sender, which avoids skew. With more shards than ``fan_out``, messages would
shrink to a few hashes each, so they are routed through relays. Each relay merges many senders' messages for a wide
range and acts as the sender for its subranges. This keeps message and task sizes independent of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from flightops.llm.arrays import compress, decompress
from flightops.storage.scratch import checkpoint_to_parquet

REQUEST_SCHEMA = "sender bigint, shard bigint, hashes binary, counts binary"

_RESPONSE_SCHEMA = (
    "sender bigint, shard bigint, counts binary, seen bigint, total bigint"
)


class Exchange:
    """An exchange over at least ``shards`` hash ranges. Each sender's hashes already lie in one of ``input_ranges``."""

    def __init__(self, shards: int, fan_out: int, input_ranges: int = 1):
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        self.parts = min(fan_out, math.ceil(shards / input_ranges))
        self.ranges = input_ranges * self.parts
        self.relays = math.ceil(shards / self.ranges)
        self.onward = (
            Exchange(shards, fan_out, self.ranges) if self.relays > 1 else None
        )

    def requests(
        self, sender: int, hashes: np.ndarray, counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Encode a sender's sorted, distinct ``hashes`` and their ``counts`` as one ``REQUEST_SCHEMA`` row per shard."""
        if len(hashes):
            shards, starts = np.unique(
                (hashes >> 32) * self.ranges >> 32, return_index=True
            )
            yield pa.record_batch(
                {
                    "sender": np.full(len(shards), sender),
                    "shard": shards.astype(np.int64),
                    "hashes": [
                        compress(np.diff(part, prepend=np.uint64(0)))
                        for part in np.split(hashes, starts[1:])
                    ],
                    "counts": [compress(part) for part in np.split(counts, starts[1:])],
                }
            )


def resolve_count_requests(requests: DataFrame, exchange: Exchange) -> DataFrame:
    """Return the global ``counts`` of each request's hashes, keyed by ``sender`` and ``shard``.

    Across all responses, ``seen`` sums to the number of distinct hashes with a nonzero count, and ``total`` sums to
    their combined count.
    """
    next_exchange = exchange.onward
    if not next_exchange:
        return (
            requests.repartition(exchange.ranges, "shard")
            .groupBy("shard")
            .applyInArrow(_respond_as_owner, _RESPONSE_SCHEMA)
        )

    def forward_requests(incoming: pa.Table) -> pa.Table:
        hashes, counts, _ = _merge_requests(incoming)
        return pa.Table.from_batches(
            next_exchange.requests(incoming["relay"][0].as_py(), hashes, counts)
        )

    relayed = checkpoint_to_parquet(
        requests.withColumn("relay", pmod(xxhash64("sender"), lit(exchange.relays)))
    )
    responses = resolve_count_requests(
        relayed.groupBy("relay", "shard").applyInArrow(
            forward_requests, REQUEST_SCHEMA
        ),
        next_exchange,
    )
    responses_by_range = responses.withColumn(
        "within", expr(f"shard div {next_exchange.parts}")
    ).groupBy("sender", "within")
    return (
        relayed.groupBy("relay", "shard")
        .cogroup(responses_by_range)
        .applyInArrow(_respond_as_relay, _RESPONSE_SCHEMA)
    )


def extract_response_counts(responses: pa.Table) -> np.ndarray:
    """Return the counts from one sender's responses, in hash order."""
    return np.concatenate(
        [
            np.empty(0, np.uint8),
            *_decompress_column(responses.sort_by("shard")["counts"]),
        ]
    )


def _decompress_column(column: Iterable[pa.Scalar]) -> list[np.ndarray]:
    return [decompress(payload.as_py()) for payload in column]


def _merge_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct hashes, their summed counts, and each request's indices into those arrays."""
    request_hashes = [
        np.cumsum(deltas, dtype=np.uint64)
        for deltas in _decompress_column(requests["hashes"])
    ]
    hashes, inverse = np.unique(np.concatenate(request_hashes), return_inverse=True)
    counts = np.bincount(
        inverse, np.concatenate(_decompress_column(requests["counts"]))
    ).astype(np.int64)
    return (
        hashes,
        counts,
        np.split(inverse, np.cumsum([len(part) for part in request_hashes])[:-1]),
    )


def _respond_as_owner(requests: pa.Table) -> pa.Table:
    _, counts, hash_indices = _merge_requests(requests)
    return _build_responses(
        requests, hash_indices, counts, np.count_nonzero(counts), counts.sum()
    )


def _respond_as_relay(requests: pa.Table, returned: pa.Table) -> pa.Table:
    num_distinct, total = (
        returned[name].to_numpy().sum() for name in ("seen", "total")
    )
    return _build_responses(
        requests,
        _merge_requests(requests)[2],
        extract_response_counts(returned),
        num_distinct,
        total,
    )


def _build_responses(
    requests: pa.Table,
    hash_indices: list[np.ndarray],
    counts: np.ndarray,
    num_distinct: int,
    total: int,
) -> pa.Table:
    is_first = np.arange(len(hash_indices)) == 0
    return pa.table(
        {
            "sender": requests["sender"],
            "shard": requests["shard"],
            "counts": [compress(counts[indices]) for indices in hash_indices],
            "seen": is_first * num_distinct,
            "total": is_first * total,
        }
    )
