"""Best-fit-decreasing packing of token pieces into training sequences.

Pieces are placed longest first, each into the open sequence with the least remaining capacity that fits it; a segment
tree over the remaining capacities finds that sequence in logarithmic time (Ding et al., "Fewer truncations improve
language modeling", 2024). One shuffle hash-partitions the corpus into packs, which are filled in parallel. A pack is
large enough that the space wasted in its last, partially filled sequence is negligible.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from flightops.llm.documents import ID

DOCUMENTS_PER_PACK = 20_000

_SEQUENCE_BITS = 36
_PLACEMENT_COLUMNS = ("sequence_id", "offset")


class BestFitPacker:
    """Best-fit bin packer for one pack. Segment tree leaf ``r`` is ``r`` if a sequence has exactly ``r`` free slots."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._withheld: list[tuple[int, int]] = []
        self._opened = 0

    def place(self, length: int, apart: bool = False) -> tuple[int, int]:
        """Place a piece in the best-fitting sequence, or a new one, and return the sequence index and offset.

        A piece and any pieces placed immediately after it with ``apart=True`` all go to different sequences.
        """
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {self._capacity}"
            )
        while self._withheld and not apart:
            sequence_index, free_slots = self._withheld.pop()
            self._with_room[free_slots].append(sequence_index)
            self._refresh(free_slots)
        if self._most_room[1] >= length:
            free_slots = self._tightest(length)
            sequence_index = self._with_room[free_slots].pop()
            self._refresh(free_slots)
        else:
            free_slots = self._capacity
            sequence_index = self._opened
            self._opened += 1
        if free_slots > length:
            self._withheld.append((sequence_index, free_slots - length))
        return sequence_index, self._capacity - free_slots

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _refresh(self, free_slots: int) -> None:
        node = self._leaves + free_slots
        subtree_max = free_slots if self._with_room[free_slots] else 0
        while node and self._most_room[node] != subtree_max:
            self._most_room[node] = subtree_max
            node, subtree_max = node // 2, max(subtree_max, self._most_room[node ^ 1])


def compute_pack_count(
    docs: DataFrame, documents_per_pack: int = DOCUMENTS_PER_PACK
) -> int:
    """Return the pack count. Document count bounds open sequences, as only a document's last piece can leave space."""
    return max(1, math.ceil(docs.count() / documents_per_pack))


def pack_pieces(
    pieces: DataFrame, capacity: int, num_packs: int, repeats_apart: bool = False
) -> DataFrame:
    """Add or replace ``sequence_id`` and the contiguous ``offset`` within it on rows from ``tokenize_documents``.

    Only ``doc_id``, ``piece`` and ``length`` are read; other columns are passed through. Ties on length are broken
    by id, nulls first, and duplicate rows are each placed. Empty input returns an empty DataFrame.

    With ``repeats_apart``, pieces that match on all three columns and have a non-null id never share a sequence. Use it
    after a multi-epoch mix, where a model could otherwise copy a document from earlier in its own context.
    """
    pieces = pieces.drop(*_PLACEMENT_COLUMNS)
    partition_key = pmod(xxhash64(ID, "piece", "length"), lit(num_packs)).cast("int")
    partitioned = pieces.select(
        partition_key.alias("pack"), struct("*").alias("row")
    ).repartitionById(num_packs, "pack")
    sorted_pieces = partitioned.sortWithinPartitions(
        "pack", desc("row.length"), f"row.{ID}", "row.piece"
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers: dict[int, BestFitPacker] = defaultdict(lambda: BestFitPacker(capacity))
        previous_piece = None
        for batch in batches:
            rows, sequence_ids, offsets = (
                pa.RecordBatch.from_struct_array(batch["row"]),
                [],
                [],
            )
            for pack_id, piece in zip(
                batch["pack"].to_pylist(),
                rows.select([ID, "piece", "length"]).to_pylist(),
            ):
                is_duplicate = piece == previous_piece and piece[ID] is not None
                previous_piece = piece
                sequence_index, offset = packers[pack_id].place(
                    piece["length"], apart=repeats_apart and is_duplicate
                )
                sequence_ids.append(pack_id << _SEQUENCE_BITS | sequence_index)
                offsets.append(offset)
            placement_arrays = [
                pa.array(values, pa.int64()) for values in (sequence_ids, offsets)
            ]
            yield pa.record_batch(
                [*rows.columns, *placement_arrays],
                names=[*rows.schema.names, *_PLACEMENT_COLUMNS],
            )

    output_schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return sorted_pieces.mapInArrow(pack_partition, output_schema)


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", ID, "token_ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate(
                "parts.token_ids",
                lit(b""),
                lambda acc, token_ids: concat(acc, token_ids),
            ).alias("token_ids"),
            col("parts")[ID].alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
