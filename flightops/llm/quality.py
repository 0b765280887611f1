"""A document quality classifier based on supervised subword embeddings.

A document is represented by the mean embedding of its hashed words, word bigrams and character n-grams, and a softmax
layer turns that mean into class probabilities (Joulin et al., "Bag of tricks for efficient text classification",
2017). The model is trained on a bounded sample and has a fixed size, so scoring is one scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from flightops.llm.arrays import compress, decompress, extend_hashes, hash_words
from flightops.llm.documents import ID, TEXT, text_or_empty
from flightops.sources.literals import create_local_df
from flightops.storage.scratch import checkpoint_to_parquet

_END_OF_TEXT = b" "
# Each bigram of two identical words also counts in bucket 0, weighted about as much as a word's character n-grams, so
# that consecutive repetition is detected even for words not seen in training.
_DOUBLED_WORD_WEIGHT = 8


@dataclass(frozen=True)
class ClassifierConfig:
    """Model hyperparameters and training sample limits: at most ``max_examples`` full texts and ``max_bytes`` total."""

    bucket_bits: int = 19
    dimensions: int = 16
    character_grams: tuple[int, ...] = (2, 3, 4)
    epochs: int = 3
    min_steps: int = 4_000
    learning_rate: float = 0.4
    max_examples: int = 6_000
    max_bytes: int = 32 << 20
    seed: int = 0

    def features(self, text: str) -> np.ndarray:
        """Return the hash bucket of each word, word bigram and character n-gram.

        The end-of-text marker counts as a word, so the result is never empty.
        """
        word_hashes = hash_words([*text.encode().split(), _END_OF_TEXT])
        repetition_features = np.zeros(
            _DOUBLED_WORD_WEIGHT
            * np.count_nonzero(word_hashes[:-1] == word_hashes[1:]),
            np.uint64,
        )
        feature_hashes = [
            word_hashes,
            extend_hashes(word_hashes[:-1], word_hashes[1:]),
            repetition_features,
        ]
        ngram_hashes = code_points = np.frombuffer(
            text.encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        for n in range(2, max(self.character_grams) + 1):
            ngram_hashes = extend_hashes(ngram_hashes[:-1], code_points[n - 1 :])
            if n in self.character_grams:
                feature_hashes.append(ngram_hashes)
        return (
            np.concatenate(feature_hashes) >> np.uint64(64 - self.bucket_bits)
        ).view(np.int64)


@dataclass(frozen=True)
class Classifier:
    """A trained model: one embedding per hash bucket, and the softmax layer's weights for classes 0 and 1."""

    settings: ClassifierConfig
    embeddings: np.ndarray
    output: np.ndarray

    def score(self, spark: SparkSession) -> Column:
        """Return the probability of class 1 for each row's full text. Null and empty texts get the same score."""
        config = self.settings
        # The logits are linear in the embeddings, so precompute each bucket's margin once, before averaging.
        margins = spark.sparkContext.broadcast(
            self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        )

        def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                mean_margins = [
                    margins.value.take(config.features(text.as_py())).mean(dtype=float)
                    for text in texts
                ]
                yield pa.array(
                    np.exp(-np.logaddexp(0, -np.array(mean_margins))), pa.float64()
                )

        return arrow_udf(predict_probability, "double")(text_or_empty())


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    config: ClassifierConfig = ClassifierConfig(),
) -> Classifier:
    """Train a classifier to predict ``label_col`` from document text alone, joining ``labels`` to ``docs`` by id.

    Null labels, labels other than 0 and 1, and labels with no matching document are ignored. Duplicate rows count once,
    and conflicting labels resolve to the lower value. Without training examples, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy(ID)
        .agg(F.min(label_col).cast("int").alias("label"))
    )
    return _descend(_sample_training_examples(docs, valid_labels, config), config)


def filter_by_quality(
    docs: DataFrame, classifier: Classifier, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged. Duplicate rows are all kept or all dropped."""
    return docs.filter(classifier.score(docs.sparkSession) >= threshold)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: ClassifierConfig
) -> list[tuple[str, int]]:
    """Sample labelled texts in hash order up to the limits, selecting on sizes before collecting any text."""
    seed = lit(config.seed)
    sampled_labels = (
        labels.join(docs.select(ID), ID, "left_semi")
        .orderBy(xxhash64(seed, ID))
        .limit(config.max_examples)
    )
    labelled_docs = (
        docs.select(ID, text_or_empty().alias(TEXT))
        .join(broadcast(sampled_labels), ID)
        .distinct()
    )
    texts = checkpoint_to_parquet(
        labelled_docs.withColumn("draw", xxhash64(seed, ID, TEXT))
    )
    sizes = texts.select("draw", "label", octet_length(TEXT).alias("size"))
    labels_by_hash = {}
    remaining_bytes = config.max_bytes
    for example in sizes.orderBy("draw").limit(config.max_examples).collect():
        if example.size <= remaining_bytes:
            labels_by_hash[example.draw] = example.label
            remaining_bytes -= example.size
    selected_hashes = create_local_df(
        docs.sparkSession, zip(labels_by_hash), "draw bigint"
    )
    texts_by_hash = dict(
        texts.join(broadcast(selected_hashes), "draw").select("draw", TEXT).collect()
    )
    return [
        (texts_by_hash[sample_hash], label)
        for sample_hash, label in labels_by_hash.items()
    ]


def _descend(
    examples: Sequence[tuple[str, int]], config: ClassifierConfig
) -> Classifier:
    """Train with SGD on the cross-entropy loss, one document per step, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
    output_weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, 2)
    ).astype(np.float32)
    packed_features = [_pack_features(config.features(text)) for text, _ in examples]
    epochs = (
        max(config.epochs, config.min_steps // len(packed_features))
        if packed_features
        else 0
    )
    example_order = [
        index for _ in range(epochs) for index in rng.permutation(len(packed_features))
    ]
    for step, index in enumerate(example_order):
        (buckets, frequencies), learning_rate = _unpack_features(
            *packed_features[index]
        ), config.learning_rate * (1 - step / len(example_order))
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = frequencies @ vectors
        logits = doc_embedding @ output_weights
        logit_grad = np.exp(logits - np.logaddexp.reduce(logits))
        logit_grad[examples[index][1]] -= 1
        # Divide by the squared norm of the frequencies so the embedding moves equally far for short and long documents.
        embeddings[buckets] = vectors - np.outer(
            frequencies * (learning_rate / (frequencies @ frequencies)),
            output_weights @ logit_grad,
        )
        output_weights -= np.outer(
            doc_embedding * (learning_rate / (1 + doc_embedding @ doc_embedding)),
            logit_grad,
        )
    return Classifier(config, embeddings, output_weights)


def _pack_features(features: np.ndarray) -> tuple[bytes, bytes]:
    """Compress the distinct buckets (delta-encoded) and their counts to roughly the size of the original text."""
    buckets, counts = np.unique(features.astype(np.int32), return_counts=True)
    return compress(np.diff(buckets, prepend=0)), compress(counts)


def _unpack_features(
    bucket_deltas: bytes, counts: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed features into the distinct buckets and their relative frequencies."""
    bucket_counts = decompress(counts).astype(np.float32)
    return (
        np.cumsum(decompress(bucket_deltas), dtype=np.int64),
        bucket_counts / bucket_counts.sum(),
    )
