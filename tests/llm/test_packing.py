import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from flightops.llm import packing, presets, queries, tokens
from flightops.sources.literals import create_local_df
from flightops.storage.scratch import checkpoint_to_parquet
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sample_rows
from tests.llm.spans import generate_concatenated_texts
from tests.support.fixtures import settings
from tests.support.tables import assert_same_rows, collect_tuples


def reference_packing(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            yield doc_id, piece, start, len(
                token_ids[start : start + capacity]
            ), token_ids[start : start + capacity].tobytes()


def filled(packed, capacity):
    """Return the length of each sequence, asserting that its pieces are contiguous and fit within ``capacity``."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed, "sequence_id", "offset", "length")
    ):
        assert offset == lengths[sequence_id] <= capacity - length
        lengths[sequence_id] += length
    return list(lengths.values())


def test_sample_is_packed_with_minimal_padding(spark, sample_dir):
    packed = queries.packed_pieces(spark, sample_dir)
    expected = reference_packing(
        sample_rows(sample_dir), presets.get_tokenizer_path(), 2048
    )
    assert_same_rows(
        (row[:5] for row in collect_tuples(packed)),
        ((*row[:4], zlib.crc32(row[4])) for row in expected),
    )
    assert np.mean(filled(packed, 2048)) > 0.99 * 2048


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_packer_selects_best_fit_sequence(case):
    capacity, lengths = case
    packer, free_space = packing.BestFitPacker(capacity), []
    for length in lengths:
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        sequence_id, offset = packer.place(length)
        free_space += [capacity] * (best_fit == capacity)
        assert free_space[sequence_id] == best_fit == capacity - offset
        free_space[sequence_id] -= length


@pytest.mark.parametrize(
    "name, by_word", [(presets.TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_token_ids_match_reference_tokenizer(
    spark, monkeypatch, name, by_word
):
    monkeypatch.setattr(tokens, "_CHUNK_BYTES", 500)
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 300)
    fragments = [
        *" \n\t ́\u0085.,'Σİß1\x1f",
        "'s",
        "It",
        "ΟΔΟΣ",
        "e",
        "<|endoftext|>",
        "<|",
        "<|STARTOFTEXT|>",
    ]
    rows = [*EDGE_CASE_ROWS, *generate_concatenated_texts(fragments, 1500)]
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    assert tokens.WordEncoder.suits(Tokenizer.from_file(tokenizer_path)) == by_word
    assert_same_rows(
        collect_tuples(
            tokens.tokenize_documents(documents(spark, rows), tokenizer_path, 64, 0)
        ),
        reference_packing(rows, tokenizer_path, 64),
    )


@pytest.mark.parametrize("splits_off_stops", [True, False])
def test_batched_word_encoding_matches_text_encoder(splits_off_stops):
    tokenizer = Tokenizer.from_file(presets.get_tokenizer_path())
    if not splits_off_stops:
        tokenizer.pre_tokenizer = WhitespaceSplit()
    templates = ("{0}", "{0}.", "ab{0}", "A{0}{0}b?", "{0}..")
    words = pa.array(
        template.format(chr(code_point))
        for code_point in range(0x21, 0x180)
        for template in templates
    )
    actual, expected = (
        encoder_cls(tokenizer).encode(words)
        for encoder_cls in (tokens.WordEncoder, tokens.TextEncoder)
    )
    assert [values.tolist() for values in actual] == [
        values.tolist() for values in expected
    ]


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, *((n, "same length") for n in range(99))], []],
    ids=["odd", "none"],
)
def test_build_sequences_preserves_all_pieces(spark, rows):
    docs = documents(spark, rows)
    pieces = tokens.tokenize_documents(docs, presets.get_tokenizer_path(), 50, 0)
    packed = packing.pack_pieces(pieces, 50, packing.compute_pack_count(docs, 40))
    actual = [
        (doc_id, token_bytes[4 * start : 4 * end])
        for _, token_bytes, doc_ids, offsets in collect_tuples(
            packing.build_sequences(packed)
        )
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 50])
    ]
    assert_same_rows(
        actual,
        (
            (row[0], row[4])
            for row in reference_packing(rows, presets.get_tokenizer_path(), 50)
        ),
    )
    assert sum(length < 45 for length in filled(packed, 50)) <= 3


@given(st.lists(st.tuples(st.integers(1, 20), st.integers(1, 3))))
def test_packer_places_duplicates_in_distinct_best_fit_sequences(pieces):
    packer = packing.BestFitPacker(20)
    free_space = defaultdict(lambda: 20)
    for length, num_copies in pieces:
        used_sequences = set()
        for copy_index in range(num_copies):
            best_fit = min(
                (
                    space
                    for n, space in free_space.items()
                    if space >= length and n not in used_sequences
                ),
                default=20,
            )
            sequence_id, offset = packer.place(length, apart=copy_index > 0)
            assert (
                sequence_id not in used_sequences
                and free_space[sequence_id] == best_fit == 20 - offset
            )
            free_space[sequence_id] -= length
            used_sequences.add(sequence_id)


def test_separates_duplicates_with_few_extra_sequences(spark):
    rows = 3 * [(n, 0, 1 + n * 7 % 23) for n in range(200)] + 100 * [(None, 0, 1)]
    pieces = create_local_df(spark, rows, "doc_id bigint, piece int, length bigint")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        baseline, separated = (
            checkpoint_to_parquet(
                packing.pack_pieces(pieces, 50, 2, repeats_apart=enabled)
            )
            for enabled in (False, True)
        )
    assert baseline.dropna().select("doc_id", "sequence_id").distinct().count() < 600
    assert separated.dropna().select("doc_id", "sequence_id").distinct().count() == 600
    assert_same_rows(collect_tuples(separated, *pieces.columns), rows)
    assert len(filled(separated, 50)) <= len(filled(baseline, 50)) + 4
