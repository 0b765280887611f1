"""Document fingerprinting with closed syncmers, implemented in pure Spark SQL.

A k-mer is a sequence of k consecutive symbols. It is a closed syncmer if its first or last s-mer has the minimum hash
(Edgar, "Syncmers are more sensitive than minimizers for selecting conserved k-mers in biological sequences", 2021).
Selection depends only on the k-mer itself, so a passage has the same anchors regardless of position, and any k - s
consecutive k-mers include at least one syncmer. All operations are row-level expressions, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    concat,
    get,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from flightops.llm.documents import ID, SPACES, text_or_empty

# Chinese and Japanese are written without spaces, so each of their characters counts as a word.
_CJK_RANGE = r"\u2E80-\u9FFF"
WORDS = rf"[^{SPACES}{_CJK_RANGE}]+|[{_CJK_RANGE}]"
CHARACTERS = r"(?s)."


@dataclass(frozen=True)
class Syncmers:
    """Extracts closed syncmers from k-mers and s-mers of text tokenized by ``symbols``: ``WORDS`` or ``CHARACTERS``."""

    k: int = 5
    s: int = 2
    symbols: str = WORDS

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must be from 1 to k - 1")

    def anchors(self, text: Column) -> Column:
        """Return all syncmers of a text in order, each with its ``hash`` and zero-based symbol ``position``.

        A text too short to have a syncmer, including null or empty text, gets one anchor for the whole text.
        """
        symbols = regexp_extract_all(coalesce(text, lit("")), lit(self.symbols), 0)
        return _let(
            transform(symbols, lambda symbol: xxhash64(symbol)), self._anchors_or_whole
        )

    def _anchors_or_whole(self, symbol_hashes: Column) -> Column:
        smer_hashes = transform(
            _window_starts(symbol_hashes, self.s),
            lambda start: xxhash64(*_window_values(symbol_hashes, start, self.s)),
        )
        fallback = array(_make_anchor(xxhash64(symbol_hashes), lit(0)))
        return _let(
            _let(smer_hashes, self._closed),
            lambda anchors: when(size(anchors) > 0, anchors).otherwise(fallback),
        )

    def _closed(self, smer_hashes: Column) -> Column:
        window_size = self.k - self.s + 1

        def is_closed(start: Column) -> Column:
            first, *middle, last = _window_values(smer_hashes, start, window_size)
            return least(first, last) <= least(first, *middle, last)

        syncmer_starts = F.filter(_window_starts(smer_hashes, window_size), is_closed)
        return transform(
            syncmer_starts,
            lambda start: _make_anchor(
                xxhash64(*_window_values(smer_hashes, start, window_size)), start
            ),
        )


def fingerprint_documents(
    docs: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Return ``doc_id`` and the text's ``anchors`` for each row, including duplicate rows and rows with a null id."""
    return docs.select(ID, syncmers.anchors(text_or_empty()).alias("anchors"))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' distinct anchor hashes: 1 for identical texts, 0 for no overlap."""
    hashes = array(array_distinct(left["hash"]), array_distinct(right["hash"]))
    return _let(
        hashes,
        lambda pair: (size(pair[0]) + size(pair[1]))
        / size(array_union(pair[0], pair[1]))
        - 1,
    )


def matching_positions(left: Column, right: Column) -> Column:
    """Return the first ``left`` and ``right`` position of each shared anchor, sorted by left position.

    A copied passage appears as a run of pairs with a constant offset between their positions.
    """
    # Make left positions negative so that a hash's first left occurrence sorts just before its first right occurrence.
    combined_anchors = concat(
        transform(
            left, lambda anchor: _make_anchor(anchor["hash"], -anchor["position"] - 1)
        ),
        right,
    )

    def find_adjacent_matches(sorted_anchors: Column) -> Column:
        def is_match(index: Column) -> Column:
            current, following = _window_values(sorted_anchors, index, 2)
            return (
                (current["hash"] == following["hash"])
                & (current["position"] < 0)
                & (following["position"] >= 0)
            )

        def get_positions(index: Column) -> Column:
            current, following = _window_values(sorted_anchors, index, 2)
            return struct(
                (-current["position"] - 1).alias("left"),
                following["position"].alias("right"),
            )

        return sort_array(
            transform(
                F.filter(_window_starts(sorted_anchors, 2), is_match), get_positions
            )
        )

    return _let(sort_array(combined_anchors), find_adjacent_matches)


def _let(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(array(value), lambda bound: fn(bound))[0]


def _window_starts(values: Column, length: int) -> Column:
    """Return the start index of every complete sliding window of ``length`` values."""
    last_start = size(values) - length
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
        array().cast("array<int>")
    )


def _window_values(values: Column, start: Column, length: int) -> list[Column]:
    return [
        get(values, start + offset if offset else start) for offset in range(length)
    ]


def _make_anchor(digest: Column, position: Column) -> Column:
    return struct(digest.alias("hash"), position.alias("position"))
