"""Queries that run the corpus operators with production parameters on a data directory's full ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    log,
    lower,
    lpad,
    octet_length,
    replace,
)

from flightops.llm import (
    exact_dedup,
    lm_scoring,
    mixing,
    packing,
    pii,
    presets,
    quality,
    secret_scan,
    simhash,
)
from flightops.llm.documents import ID, is_held_out, read_table, text_or_empty
from flightops.llm.sharding import assign_shards
from flightops.llm.spans import summarise_spans
from flightops.llm.tokens import tokenize_documents


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. A fifth of the labels are held out of training."""
    docs = read_table(spark, data_dir)
    held_out = is_held_out(presets.QUALITY_FOLDS)
    classifier = quality.fit_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out), "quality"
    )
    scored = docs.select(
        ID, held_out.alias("held_out"), classifier.score(spark).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= presets.QUALITY_THRESHOLD).cast("int")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of similar byte size, by its length, line length and script.

    All three are derived from the text, so identical texts are co-located unless that would unbalance the shards.
    """
    text = text_or_empty()
    size_bytes = octet_length(text).cast("bigint") + 1
    metadata = read_table(spark, data_dir).select(
        ID,
        size_bytes.alias("size"),
        crc32(text).alias("text_crc32"),
        (size_bytes - octet_length(replace(text, lit("\n")))).alias("lines"),
        length(text).alias("characters"),
    )
    dimensions = [
        log("size"),
        log(col("size") / col("lines")),
        col("characters") / col("size"),
    ]
    assignments = assign_shards(
        metadata, col("size"), dimensions, col("text_crc32"), shards=presets.SHARDS
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        ID, "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained on 90% of the corpus."""
    held_out = is_held_out(presets.LANGUAGE_MODEL_FOLDS)
    return lm_scoring.score_documents(
        read_table(spark, data_dir), held_out, presets.LANGUAGE_MODEL_ORDER
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the document with the largest id is the one to keep."""
    duplicate_groups = exact_dedup.find_duplicates(
        read_table(spark, data_dir), presets.DEDUP_KEEP_STRATEGY
    )
    return duplicate_groups.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of email addresses, IP addresses, card numbers and phone numbers in each document."""
    return summarise_spans(pii.find_pii(read_table(spark, data_dir)), pii.SEED_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    return mixing.plan_mix(read_table(spark, data_dir), presets.MIX_CONFIG)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of credential assignments, access keys, long hex strings and passwords in each document."""
    return summarise_spans(
        secret_scan.find_secrets(read_table(spark, data_dir)), secret_scan.RULES
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum of its token ids."""
    docs = read_table(spark, data_dir)
    pieces = tokenize_documents(
        docs,
        presets.get_tokenizer_path(),
        presets.SEQUENCE_TOKENS,
        presets.END_OF_DOCUMENT,
    )
    with_checksums = pieces.withColumn("ids_crc32", crc32("token_ids")).drop(
        "token_ids"
    )
    return packing.pack_pieces(
        with_checksums, presets.SEQUENCE_TOKENS, packing.compute_pack_count(docs)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    duplicate_groups = simhash.find_near_duplicates(
        read_table(spark, data_dir), presets.SIMHASH
    )
    return duplicate_groups.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
