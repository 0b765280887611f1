import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from flightops.llm import queries
from flightops.llm.arrays import compress, decompress, hash_words
from flightops.llm.automaton import ROOT, Smoothing, TokenStream, build_automaton
from flightops.llm.lm_scoring import BatchConfig, score_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    sample_rows,
    split_words,
)
from tests.support.tables import collect_tuples

START, END = object(), object()


def reference_scores(rows, order, smoothing=Smoothing()):
    """Score ``(doc_id, text, held_out)`` rows using in-memory n-gram counts and recursive interpolation."""
    tokenized_docs = [
        (START, *split_words(text, lower=True), END) for _, text, _ in rows
    ]
    ngram_counts = Counter()
    context_counts = Counter()
    for tokens in (tokens for tokens, row in zip(tokenized_docs, rows) if not row[2]):
        for end in range(2, len(tokens) + 1):
            for start in range(max(0, end - order), end):
                ngram_counts[tokens[start:end]] += 1
                context_counts[tokens[start : end - 1]] += 1
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 0.1) / (
                context_counts[()] + 0.1 * (vocab_size + 1)
            )
        context_count = context_counts[ngram[:-1]]
        backoff_prob = probability(ngram[1:])
        pseudocount = smoothing.strength * context_count**smoothing.growth
        return (
            (ngram_counts[ngram] + pseudocount * backoff_prob)
            / (context_count + pseudocount)
            if context_count
            else backoff_prob
        )

    def score(tokens, order):
        return sum(
            log10(probability(tokens[max(0, end - order) : end]))
            for end in range(2, len(tokens) + 1)
        )

    return [
        (
            doc_id,
            held_out,
            len(doc) - 1,
            sum((t,) in ngram_counts for t in doc),
            context_counts[()],
            score(doc, 1),
            score(doc, order),
        )
        for doc, (doc_id, _, held_out) in zip(tokenized_docs, rows)
    ]


def assert_same_scores(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: (str(row[:5]), row[5]))
        for rows in (actual, expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    np.testing.assert_allclose(
        [row[5:] for row in actual], [row[5:] for row in expected], rtol=1e-9, atol=1e-9
    )


def test_sample_scores_match_reference_and_beat_unigram_on_held_out_documents(
    spark, sample_dir
):
    rows = [
        (n, text, zlib.crc32(str(n).encode()) % 10 == 0)
        for n, text in sample_rows(sample_dir)
    ]
    actual = collect_tuples(queries.language_model_scores(spark, sample_dir))
    assert_same_scores(actual, reference_scores(rows, 3))
    assert (
        np.median(
            [
                score - unigram_score
                for _, held_out, *_, unigram_score, score in actual
                if held_out
            ]
        )
        > 0
    )


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("order, fan_out", [(1, 99), (2, 3), (5, 99)])
def test_edge_cases_match_reference_across_blocks_shards_and_fan_outs(
    spark, order, fan_out
):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n % 30, n, vocabulary=12)) for n in range(10, 90)),
    ]
    batching = BatchConfig(block_bytes=900, shard_grams=9000, fan_out=fan_out)
    scored = score_documents(
        documents(spark, rows), col("doc_id") % 3 == 0, order, batching=batching
    )
    assert_same_scores(
        collect_tuples(scored),
        reference_scores(
            [(n, text, n is None or n % 3 == 0) for n, text in rows], order
        ),
    )


def test_probabilities_sum_to_one_in_every_state():
    tokens = np.array([0, *np.random.default_rng(0).choice(5, 60), 0])
    smoothing = Smoothing(strength=1.5)
    # Word 5 never occurs and represents all out-of-vocabulary words.
    stream = TokenStream(tokens, hash_words(map(bytes, range(6))))
    unigram_counts = np.bincount(tokens[1:], minlength=6)
    higher_order_counts = [
        np.unique(hashes, return_counts=True)[1] for _, hashes in stream.grams(3)
    ][1:]
    automaton = build_automaton(
        stream,
        unigram_counts,
        smoothing.word_probability(unigram_counts, 61, 5),
        higher_order_counts,
        smoothing,
    )
    for state in {ROOT, *automaton.targets}:
        assert (
            10 ** automaton.step(np.full(6, state), np.arange(6))[1]
        ).sum() == pytest.approx(1)


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS[:5], EDGE_CASE_ROWS[:2], []],
    ids=["texts", "only empty texts", "no rows"],
)
def test_scores_are_zero_without_training_rows(spark, rows):
    scored = collect_tuples(score_documents(documents(spark, rows), lit(True)))
    assert [row[3:] for row in scored] == [(0, 0, 0.0, 0.0)] * len(rows)


@given(st.lists(st.integers(0, 2**64 - 1)))
def test_compression_round_trip(numbers):
    assert decompress(compress(np.array(numbers, np.uint64))).tolist() == numbers
