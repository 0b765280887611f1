"""Train a distributed n-gram language model on a corpus and score the corpus, without pruning or broadcasting.

The model is as large as the corpus, so it stays partitioned across the cluster and blocks of documents query it in
batches (Brants et al., "Large language models in machine translation", 2007):

1. Documents are encoded once, as blocks of block-local word ids.
2. Each block sends its distinct n-grams, with their counts in its training documents, to an ``Exchange``, and
   receives their corpus-wide counts.
3. Each block uses those counts to build the part of the back-off automaton that it can reach, and traverses it.

Words and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, monotonically_increasing_id

from flightops.functions.measures import null_to_zero
from flightops.llm.arrays import (
    compress,
    decompress,
    hash_words,
    lengths_to_offsets,
    split_words,
    chunk_text_batches,
)
from flightops.llm.automaton import END, Smoothing, TokenStream, build_automaton
from flightops.llm.count_exchange import (
    REQUEST_SCHEMA,
    Exchange,
    resolve_count_requests,
    extract_response_counts,
)
from flightops.llm.documents import ID, TEXT, text_or_empty
from flightops.operators.groups import union_all
from flightops.storage.scratch import checkpoint_to_parquet

_END_WORD = b" "
_BLOCK_SCHEMA = "ids array<bigint>, held_out array<boolean>, lengths array<bigint>, tokens binary, words binary, size bigint"
_SCORE_SCHEMA = f"{ID} bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class BatchConfig:
    """Target text bytes per block, target n-grams per shard, and maximum messages per sender.

    These settings bound task memory and do not affect results.
    """

    block_bytes: int = 4 << 20
    shard_grams: int = 1_500_000
    fan_out: int = 512


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    batching: BatchConfig = BatchConfig(),
) -> DataFrame:
    """Train on the rows that are not ``held_out``, and score the full text of every row.

    Tokens are the ASCII-lowercased words followed by one end token. Each output row has ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the text's log10 probability under the
    unigram model (``base_score``) and under the model of the given ``order`` (``score``).

    A null or empty text has only the end token, and a long text is never split across blocks. A null ``held_out``
    is treated as true. Duplicate rows are each trained on and scored, and ids may be null. Without training rows every
    token is out of vocabulary and scores 0. Empty input returns an empty DataFrame.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    blocks = checkpoint_to_parquet(_encode_blocks(docs, held_out, batching.block_bytes))
    num_blocks, total_tokens = (
        metric or 1 for metric in blocks.agg(count("*"), F.sum("size")).first()
    )
    exchange = Exchange(
        math.ceil(total_tokens / batching.shard_grams), batching.fan_out
    )
    ngram_orders = range(1, order + 1)
    with _enable_shuffle_cleanup(docs.sparkSession):
        responses_by_order = [
            checkpoint_to_parquet(_count_corpus_ngrams(blocks, n, exchange))
            for n in ngram_orders
        ]
    vocab_size, num_train_tokens = (
        responses_by_order[0]
        .agg(null_to_zero(F.sum("seen")), null_to_zero(F.sum("total")))
        .first()
    )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        stream = _read_token_stream(block, 0)
        lengths = block["lengths"][0].values.to_numpy()
        counts_by_hash, *higher_order_counts = (
            extract_response_counts(responses.filter(pc.equal(responses["length"], n)))
            for n in ngram_orders
        )
        word_counts = counts_by_hash[
            np.unique(stream.word_hashes, return_inverse=True)[1]
        ]
        unigram_probs = smoothing.word_probability(
            word_counts.astype(float), num_train_tokens, vocab_size
        )
        log_probs = build_automaton(
            stream, word_counts, unigram_probs, higher_order_counts, smoothing
        ).traverse(stream.tokens)
        doc_starts = 1 + lengths_to_offsets(lengths)[:-1]
        return pa.table(
            {
                ID: block["ids"][0].values,
                "held_out": block["held_out"][0].values,
                "n_tokens": lengths,
                "n_known": np.add.reduceat(
                    (word_counts > 0)[stream.tokens], doc_starts, dtype=np.int64
                ),
                "base_score": np.add.reduceat(
                    np.log10(unigram_probs)[stream.tokens], doc_starts
                ),
                "score": np.add.reduceat(log_probs, doc_starts),
            }
        )

    all_responses = union_all(
        counts.select("sender", "shard", "counts", lit(n).alias("length"))
        for n, counts in enumerate(responses_by_order, 1)
    )
    grouped_blocks, grouped_responses = (
        df.repartition(num_blocks, key).groupBy(key)
        for df, key in ((blocks, "block"), (all_responses, "sender"))
    )
    scores = grouped_blocks.cogroup(grouped_responses).applyInArrow(
        score_block, _SCORE_SCHEMA
    )
    train_tokens = lit(num_train_tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        ID, "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _encode_blocks(docs: DataFrame, held_out: Column, block_bytes: int) -> DataFrame:
    """Encode documents as one row per block. Word ids are assigned by descending frequency to keep stored ids small."""

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, TEXT, block_bytes):
            vocab, word_indices, word_counts = split_words(pc.ascii_lower(chunk[TEXT]))
            frequency_order = np.argsort(
                -np.bincount(word_indices, minlength=len(vocab))
            )
            word_ids = 1 + np.argsort(frequency_order)
            tokens = np.insert(
                word_ids[word_indices], lengths_to_offsets(word_counts), END
            )
            sorted_vocab = (
                vocab.take(frequency_order)
                .cast(pa.binary())
                .to_numpy(zero_copy_only=False)
            )
            yield pa.record_batch(
                {
                    "ids": pa.ListArray.from_arrays([0, chunk.num_rows], chunk[ID]),
                    "held_out": pa.ListArray.from_arrays(
                        [0, chunk.num_rows], chunk["held_out"]
                    ),
                    "lengths": [word_counts + 1],
                    "tokens": [compress(tokens)],
                    "words": [hash_words([_END_WORD, *sorted_vocab]).tobytes()],
                    "size": [len(tokens)],
                }
            )

    is_held_out = coalesce(held_out, lit(True)).alias("held_out")
    texts = docs.select(
        col(ID).cast("bigint"), is_held_out, text_or_empty().alias(TEXT)
    )
    return texts.mapInArrow(encode_batches, _BLOCK_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )


def _read_token_stream(
    blocks: pa.Table | pa.RecordBatch, row_index: int
) -> TokenStream:
    tokens = decompress(blocks["tokens"][row_index].as_py()).astype(np.int32)
    return TokenStream(
        tokens, np.frombuffer(blocks["words"][row_index].as_py(), np.uint64)
    )


def _count_corpus_ngrams(
    blocks: DataFrame, order: int, exchange: Exchange
) -> DataFrame:
    """Return the exchange responses with corpus-wide counts for each block's n-grams of the given order."""

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block_id in enumerate(batch["block"].to_pylist()):
                yield from exchange.requests(
                    block_id, *_count_block_ngrams(batch, row_index, order)
                )

    return resolve_count_requests(
        blocks.drop("ids").mapInArrow(build_requests, REQUEST_SCHEMA), exchange
    )


def _count_block_ngrams(
    blocks: pa.RecordBatch, row_index: int, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted distinct n-gram hashes and their counts in its training documents."""
    *_, (positions, hashes) = _read_token_stream(blocks, row_index).grams(order)
    is_train_doc = ~blocks["held_out"][row_index].values.to_numpy(zero_copy_only=False)
    is_train_token = np.concatenate(
        [
            [False],
            np.repeat(is_train_doc, blocks["lengths"][row_index].values.to_numpy()),
        ]
    )
    distinct_hashes, counts = np.unique(hashes, return_counts=True)
    excluded_hashes, excluded_counts = np.unique(
        hashes[~is_train_token[positions]], return_counts=True
    )
    counts[np.searchsorted(distinct_hashes, excluded_hashes)] -= excluded_counts
    return distinct_hashes, counts


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a job's shuffle files once its result is written, so only one exchange is on disk at a time."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
