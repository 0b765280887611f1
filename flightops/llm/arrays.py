"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

# The 64-bit golden ratio constant: an odd multiplier that mixes low bits into high bits.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into evenly sized chunks of at most ``max_bytes`` of text, plus one row."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = np.cumsum(pc.binary_length(batch[column]).to_numpy() + 1)
            split_offsets = np.linspace(
                0, end_offsets[-1], end_offsets[-1] // max_bytes + 2
            )
            for start, end in pairwise(
                np.unique(np.searchsorted(end_offsets, split_offsets, side="right"))
            ):
                yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize on ASCII whitespace. Return the vocabulary, each token's index into it, and the token count per text."""
    tokens = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_nonempty).dictionary_encode()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        np.diff(lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()]),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def extend_hashes(prefix_hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Extend each 64-bit sequence hash in ``prefix_hashes`` by one symbol."""
    mixed = prefix_hashes * _GOLDEN
    mixed ^= mixed >> np.uint64(29)
    mixed += symbols
    mixed *= _GOLDEN
    return mixed


def compress(values: np.ndarray) -> bytes:
    """Compress non-negative integers with Zstandard, split into byte planes so mostly zero high bytes compress well."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def decompress(payload: bytes) -> np.ndarray:
    """Decode the output of ``compress`` into the narrowest unsigned dtype that fits the values."""
    planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        payload[0], -1
    )
    return planes.T.copy().view(f"<u{payload[0]}").ravel()
