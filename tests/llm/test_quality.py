import zlib
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from flightops.llm import quality, queries
from flightops.sources.literals import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support.tables import assert_same_rows, collect_tuples

SMALL_SETTINGS = quality.ClassifierConfig(bucket_bits=14, min_steps=600)
LABELS_DDL = "doc_id bigint, quality int"


def generate_uppercase_text(seed, num_words=60):
    return generate_text(seed, num_words).upper().replace(" ", "!! ")


def generate_repetitive_text(seed):
    return " ".join(
        word
        for word in generate_text(seed, 6, vocabulary=5000).split()
        for _ in range(10)
    )


TRAINING_ROWS = [
    (
        n,
        [
            generate_text(n, 60),
            generate_uppercase_text(n),
            generate_text(n, 200),
            generate_repetitive_text(n),
        ][n % 4],
        1 - n % 2,
    )
    for n in range(100, 180)
]


def fit(spark, rows, settings=SMALL_SETTINGS):
    labels = create_local_df(
        spark, [(doc_id, label) for doc_id, _, label in rows], LABELS_DDL
    )
    return quality.fit_classifier(
        documents(spark, [row[:2] for row in rows]), labels, "quality", settings
    )


def score_documents(spark, classifier, rows):
    return [
        score
        for (score,) in collect_tuples(
            documents(spark, rows).select(classifier.score(spark))
        )
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit(spark, TRAINING_ROWS)


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    scored = collect_tuples(queries.quality_scores(spark, sample_dir))
    assert len(scored) == 1000
    for doc_id, held_out, score, predicted in scored:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    for label in (0, 1):
        correct = [
            predicted == label
            for n, held_out, _, predicted in scored
            if held_out and labels.get(n) == label
        ]
        assert np.mean(correct) >= 0.9


def test_classifies_unseen_texts_without_truncation(spark, classifier):
    texts = [
        generate_text(1, 80),
        generate_uppercase_text(2),
        "zzz " * 40,
        f"{generate_text(3, 3000)} {generate_uppercase_text(4, 30_000)}",
    ]
    high_quality_score, *low_quality_scores = score_documents(
        spark, classifier, enumerate(texts)
    )
    assert high_quality_score > 0.9 and max(low_quality_scores) < 0.1


def test_score_is_softmax_of_projected_mean_embedding(spark, classifier):
    mean_embeddings = [
        classifier.embeddings[SMALL_SETTINGS.features(text or "")].mean(
            axis=0, dtype=float
        )
        for _, text in EDGE_CASE_ROWS
    ]
    exp_logits = np.exp(np.array(mean_embeddings) @ classifier.output)
    assert score_documents(spark, classifier, EDGE_CASE_ROWS) == pytest.approx(
        exp_logits[:, 1] / exp_logits.sum(axis=1), abs=1e-5
    )


def test_filter_preserves_full_rows_and_duplicates(spark, classifier):
    high_quality = [
        (1, generate_text(1, 80)),
        (1, generate_text(1, 80)),
        (None, generate_text(2, 80)),
    ]
    filtered = quality.filter_by_quality(
        documents(spark, [*high_quality, (2, generate_uppercase_text(2))]),
        classifier,
        0.3,
    )
    assert_same_rows(
        collect_tuples(filtered), collect_tuples(documents(spark, high_quality))
    )


def test_invalid_and_duplicate_labels_do_not_affect_training(spark, classifier):
    noisy_rows = [
        *TRAINING_ROWS,
        *TRAINING_ROWS[:9],
        (101, TRAINING_ROWS[1][1], 1),
        (1, "a", None),
        (2, "b", 7),
        (None, "c", 1),
    ]
    assert np.array_equal(
        fit(spark, noisy_rows[::-1]).embeddings, classifier.embeddings
    )


def test_training_sample_respects_example_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(quality, "_descend", lambda examples, settings: examples)
    assert len(fit(spark, TRAINING_ROWS, replace(SMALL_SETTINGS, max_examples=7))) == 7
    sample = fit(spark, TRAINING_ROWS, replace(SMALL_SETTINGS, max_bytes=2000))
    assert 1500 < sum(len(text) for text, _ in sample) <= 2000 and set(sample) < {
        row[1:] for row in TRAINING_ROWS
    }


def test_untrained_classifier_scores_one_half(spark):
    untrained = fit(spark, [])
    assert (
        set(score_documents(spark, untrained, EDGE_CASE_ROWS)) == {0.5}
        and score_documents(spark, untrained, []) == []
    )
