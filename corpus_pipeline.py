"""Five-stage pipeline that turns raw documents into packed training sequences using ``flightops.llm``.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
the input columns, including extra ones. Null text is treated as empty, null ids and sources are allowed, and empty
input produces empty output. See each operator's docstring for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightops.llm import exact_dedup, mixing, packing, presets, quality, simhash
from flightops.llm.documents import is_held_out, read_table
from flightops.llm.tokens import tokenize_documents
from flightops.storage.scratch import checkpoint_to_parquet

_ARROW_BATCH_BYTES = 4 << 20


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table. Keep all if there are no labels."""
    train_labels = read_table(spark, sf_dir, "labels").filter(
        ~is_held_out(presets.QUALITY_FOLDS)
    )
    return quality.filter_by_quality(
        docs,
        quality.fit_classifier(docs, train_labels, "quality"),
        presets.QUALITY_THRESHOLD,
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the largest id."""
    return exact_dedup.drop_duplicates(docs, presets.DEDUP_KEEP_STRATEGY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster of SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs, presets.SIMHASH)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count. Repeated documents keep their id."""
    return mixing.mix_documents(docs, presets.MIX_CONFIG, length="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the mixed documents, returning one row per chunk with its token ids and position.

    No sequence contains the same chunk twice.

    Token ids pass through Python, and a task holds several copies of each batch in memory, so this stage sets a small
    Arrow batch size. The setting is left on the session because the result is evaluated lazily.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _ARROW_BATCH_BYTES)
    chunks = tokenize_documents(
        docs,
        presets.get_tokenizer_path(),
        presets.SEQUENCE_TOKENS,
        presets.END_OF_DOCUMENT,
    )
    return packing.pack_pieces(
        chunks,
        presets.SEQUENCE_TOKENS,
        packing.compute_pack_count(docs),
        repeats_apart=True,
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
