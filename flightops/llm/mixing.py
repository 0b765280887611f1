"""Mix sources according to target weights, with exact word counts.

Each source gets a word budget. Its documents are ordered by a seeded hash and sampled in that order, over multiple
epochs if needed, until the budget is exhausted. Distributed prefix sums give each document its offset in that order,
so no source is funnelled through a single task and a rerun samples the same words.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    expr,
    format_string,
    get,
    greatest,
    least,
    lit,
    regexp_substr,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from flightops.functions.measures import null_to_zero
from flightops.llm.documents import (
    ID,
    SPACES,
    TEXT,
    row_key,
    join_documents,
    word_count,
)
from flightops.llm.prefix_sums import with_prefix_sum
from flightops.operators.groups import KeyDistribution, join_summary, salted_join
from flightops.sources.literals import create_local_df
from flightops.storage.scratch import checkpoint_to_parquet

# Adds a ``weight`` column to a DataFrame that has one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating ``volume`` times the corpus word count across sources by weight.

    Each source is capped at ``max_epochs`` passes. Any shortfall is redistributed to the other sources by weight.
    """

    weights: WeightFunction
    volume: float = 1.0
    max_epochs: float = 1.0
    source: str = "source"
    seed: int = 0


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that assigns weights by source name. Unlisted sources get weight 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_local_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return join_summary(sources, weights_df, ["source"]).fillna(0, "weight")

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_prefix_sum(
            sources, [], [asc_nulls_last("source")], lit(1), "rank"
        )
        weight = get(
            lit([float(weight) for weight in weights]),
            (col("rank") % len(weights)).cast("int"),
        )
        return ranked.withColumn("weight", weight).drop("rank")

    return add_weights


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` in words, ``source_size``, source ``target`` and words ``taken``.

    A source's ``taken`` values sum to its rounded target, so at most one of its documents is truncated. Null sources
    are grouped as one source. Null and empty texts contribute no words. Duplicate rows count as separate documents,
    and ids may be null. Empty input returns an empty DataFrame.
    """
    return _allocate_word_budgets(docs, config).select(
        col("key")[ID].alias(ID), "size", "source_size", "target", "taken"
    )


def mix_documents(
    docs: DataFrame, config: MixConfig, length: str | None = None
) -> DataFrame:
    """Apply the ``plan_mix`` allocation, emitting each row once per time it is sampled, with its id and columns.

    The copy that exhausts a budget is truncated after the last allocated word. If ``length`` names a column with the
    text's character count, it is recomputed for that row.
    """
    allocations = (
        _allocate_word_budgets(docs, config)
        .filter(col("taken") > 0)
        .select("key", "size", "taken")
    )
    copies = join_documents(docs, _source_row_key(config), allocations).select(
        "row",
        "size",
        explode(sequence("taken", lit(1), -col("size"))).alias("words_left"),
    )
    is_truncated = col("words_left") < col("size")
    row = col("row")
    prefix_pattern = format_string(
        rf"\A(?:[{SPACES}]*+[^{SPACES}]++){{%d}}+", "words_left"
    )
    truncated_text = regexp_substr(row[TEXT], prefix_pattern)
    overrides = {TEXT: truncated_text, length: F.length(truncated_text)}
    columns = (
        when(is_truncated, overrides.get(name, row[name]))
        .otherwise(row[name])
        .alias(name)
        for name in docs.columns
    )
    return copies.select(*columns)


def _source_row_key(config: MixConfig) -> Column:
    return row_key(col(config.source))


def _allocate_word_budgets(docs: DataFrame, config: MixConfig) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col(config.source).alias("source")).alias("pool")
    doc_sizes = checkpoint_to_parquet(
        docs.select(
            _source_row_key(config).alias("key"), source_key, word_count().alias("size")
        )
    )
    sources = (
        doc_sizes.groupBy("pool")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", col("pool.source"))
    )
    targets = _with_targets(checkpoint_to_parquet(config.weights(sources)), config)

    sort_hash = xxhash64(lit(config.seed), "key")
    doc_offsets = with_prefix_sum(
        doc_sizes, ["pool"], [sort_hash, "key"], col("size"), "before"
    )
    with_budgets = salted_join(
        doc_offsets, targets, KeyDistribution.measure(doc_sizes, ["pool"]), "key"
    )
    full_epochs = expr("budget div source_size")
    remainder = col("budget") % col("source_size")
    partial_epoch_words = greatest(lit(0), least("size", remainder - col("before")))
    return with_budgets.withColumn(
        "taken",
        when(
            col("size") > 0, full_epochs * col("size") + partial_epoch_words
        ).otherwise(0),
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` and the rounded ``budget``, raising words per unit weight as sources reach their epoch cap."""
    max_words = col("source_size") * float(config.max_epochs)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (max_words <= weight * words_per_weight)
        remaining_budget = F.sum("source_size") * float(config.volume) - null_to_zero(
            F.sum(when(is_capped, max_words))
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            target = least(max_words, weight * words_per_weight)
            return sources.withColumns(
                {"target": target, "budget": F.round(target).cast("bigint")}
            )
        words_per_weight = next_words_per_weight
