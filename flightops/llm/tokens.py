"""Documents as token ids, cut into pieces that fit a training sequence."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from flightops.llm.arrays import (
    lengths_to_offsets,
    ranges,
    split_words,
    chunk_text_batches,
)
from flightops.llm.documents import ID, TEXT, text_or_empty

ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 2 << 20
_REMEMBERED_WORDS = 2_000_000
_TEXTS_PER_CALL = 64
_WORDS_PER_TEXT = 64
_STOP = "[.,;:!?]"
_SIMPLE_WORD = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+{_STOP}?$"
_PROBE_TEXT = " One two,\tthree's\n\n4 (five)  six\r\n"


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids``, as little-endian uint32.

    A document is its ids and then ``end_id``, so a null or empty text is one piece of length 1. Only a document longer
    than ``max_length`` is cut. Each of several repeated rows gives its own pieces, and ids may be null.
    ``tokenizer_file`` is read here and sent to the executors.
    """
    # A worker keeps a broadcast's value from task to task, and with it the encoder and the words that it remembers.
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": Tokenizer.from_file(tokenizer_file).to_str()}
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.pop("encoder", None) or _create_encoder(
            shared.value["definition"]
        )
        for chunk in chunk_text_batches(batches, TEXT, _CHUNK_BYTES):
            ids, lengths = encoder.encode(chunk[TEXT])
            # Arrow's allocator would hold on to every buffer that the growing word list has left behind.
            pa.default_memory_pool().release_unused()
            yield _split_into_pieces(
                chunk[ID],
                np.insert(ids, np.cumsum(lengths), end_id),
                lengths + 1,
                max_length,
            )
        shared.value["encoder"] = encoder

    texts = docs.select(col(ID).cast("bigint"), text_or_empty().alias(TEXT))
    return texts.mapInArrow(
        cut, f"{ID} bigint, piece int, start bigint, length bigint, token_ids binary"
    )


def _create_encoder(definition: str) -> TextEncoder | WordEncoder:
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        WordEncoder(tokenizer)
        if WordEncoder.suits(tokenizer)
        else TextEncoder(tokenizer)
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    counts = -(-lengths // max_length)
    doc = np.repeat(np.arange(len(counts)), counts)
    piece = ranges(0, counts)
    length = np.minimum(max_length, lengths[doc] - piece * max_length)
    return pa.record_batch(
        {
            ID: doc_ids.take(doc),
            "piece": piece.astype(np.int32),
            "start": piece * max_length,
            "length": length,
            "token_ids": [
                part.tobytes() for part in np.split(ids, np.cumsum(length)[:-1])
            ],
        }
    )


class TextEncoder:
    """Encodes text by text, which is right for any tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        ids, lengths = array("I"), array("q")
        for some in batched(texts.to_numpy(zero_copy_only=False), _TEXTS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                lengths.append(len(encoding))
        return np.asarray(ids, ID_TYPE), np.asarray(lengths)


class WordEncoder:
    """Encodes each different word once and remembers a bounded number of them. Most words of a corpus repeat."""

    def __init__(self, tokenizer: Tokenizer):
        self._plain = TextEncoder(tokenizer)
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab() if suffix else {}
        self._closing_ids = np.array(
            [number for token, number in vocabulary.items() if token.endswith(suffix)]
        )
        self._forget()

    @classmethod
    def suits(cls, tokenizer: Tokenizer) -> bool:
        """Whether the tokenizer splits at white space and drops it, so that a text's ids are its words' ids."""
        probe = pa.array([_PROBE_TEXT])
        return np.array_equal(
            cls(tokenizer).encode(probe)[0], TextEncoder(tokenizer).encode(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        words, in_order, word_counts = split_words(texts.cast(pa.string()))
        entries = self._entries(words)
        starts = self._offsets[entries]
        starts, lengths = (
            starts[in_order],
            (self._offsets[entries + 1] - starts)[in_order],
        )
        return self._ids[ranges(starts, lengths)], np.diff(
            lengths_to_offsets(lengths)[lengths_to_offsets(word_counts)]
        )

    def _forget(self) -> None:
        self._words, self._ids, self._offsets = (
            pa.array([], pa.string()),
            np.empty(0, ID_TYPE),
            np.zeros(1, np.int64),
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Where each of these different words is remembered, after encoding the new ones."""
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        among_words = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        entries = np.full(len(words), -1)
        entries[among_words[among_words >= 0]] = np.flatnonzero(among_words >= 0)
        new = np.flatnonzero(entries < 0)
        is_simple = _matches(words.take(new), _SIMPLE_WORD) & (
            len(self._closing_ids) > 0
        )
        for some, encode in (
            (new[is_simple], self._encode_together),
            (new[~is_simple], self._plain.encode),
        ):
            entries[some] = len(self._words) + np.arange(len(some))
            self._learn(words.take(some), encode)
        return entries

    def _encode_together(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode simple words many to a text, since the tokenizer's cost per text is about that of a word.

        A word's letters end in a token that the vocabulary marks as closing, and so does the stop after them, which
        shows where to cut the ids. If the closing tokens do not add up, each word is encoded on its own.
        """
        runs = pa.ListArray.from_arrays(
            [*range(0, len(words), _WORDS_PER_TEXT), len(words)], words
        )
        ids, _ = self._plain.encode(pc.binary_join(runs, " "))
        ends = 1 + np.flatnonzero(np.isin(ids, self._closing_ids))
        parts = 1 + _matches(words, _STOP)
        if len(ends) != parts.sum():
            return self._plain.encode(words)
        return ids, np.diff(ends[np.cumsum(parts) - 1], prepend=0)

    def _learn(
        self,
        words: pa.Array,
        encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    ) -> None:
        ids, lengths = encode(words)
        self._words = pa.concat_arrays([self._words, words])
        self._offsets = np.concatenate(
            [self._offsets, len(self._ids) + np.cumsum(lengths)]
        )
        self._ids = np.concatenate([self._ids, ids])


def _matches(words: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)
