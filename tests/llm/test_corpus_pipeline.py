from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from flightops.llm import presets
from flightops.sources.literals import create_local_df
from flightops.storage.scratch import checkpoint_to_parquet
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.llm.test_packing import reference_packing, filled
from tests.support.tables import assert_same_rows, collect_tuples


def write_data_folder(spark, data_dir, rows, labels):
    rows_with_source = (
        (*row, ["web", "books", None][index % 3]) for index, row in enumerate(rows)
    )
    docs = documents(spark, rows_with_source, "source string").withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    create_local_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    high_quality = [(n, generate_text(n, 400)) for n in range(40)]
    low_quality = [
        (n, generate_text(n, 90).upper().replace(" ", "!! ")) for n in range(40, 70)
    ]
    duplicates = [
        (70, high_quality[0][1]),
        (71, high_quality[1][1].replace(" ", "\n", 3)),
        (72, f"{high_quality[2][1]} a"),
    ]
    labels = [(n, int(n < 40)) for n in range(0, 70, 2)]
    data_dir = write_data_folder(
        spark, tmp_path, high_quality + low_quality + duplicates, labels
    )

    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(checkpoint_to_parquet(stage(spark, results[-1], data_dir)))
    raw, filtered, exact_deduped, near_deduped, mixed, packed = results

    assert all(result.dtypes == raw.dtypes for result in results[:-1])
    assert [
        sorted(n for (n,) in collect_tuples(result, "doc_id"))
        for result in (filtered, exact_deduped, near_deduped)
    ] == [
        [*range(40), 70, 71, 72],
        [*range(1, 40), 70, 71, 72],
        [*range(1, 40), 70],
    ]
    mixed_rows = collect_tuples(mixed, "doc_id", "text")
    assert sum(len(split_words(text)) for _, text in mixed_rows) == pytest.approx(
        1.5 * 40 * 400, abs=1.5
    )
    assert max(Counter(n for n, _ in mixed_rows).values()) == 2
    assert_same_rows(
        (row[:5] for row in collect_tuples(packed)),
        reference_packing(mixed_rows, presets.get_tokenizer_path(), 2048),
    )
    assert len(filled(packed, 2048)) < len(mixed_rows)
    assert (
        max(
            Counter(
                collect_tuples(packed, "doc_id", "piece", "length", "sequence_id")
            ).values()
        )
        == 1
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_pipeline_runs_end_to_end_without_labels(spark, tmp_path, rows):
    packed = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, rows, []))
    assert {n for (n,) in collect_tuples(packed, "doc_id")} == (
        {5, 6, None, 4, 8} if rows else set()
    )


def test_token_id_arrow_batch_size_is_bounded(spark):
    packed = corpus_pipeline.pack_sequences(
        spark, documents(spark, [(n, "a b " * 1000) for n in range(1500)]), ""
    )
    sizes_df = packed.mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size bigint",
    )
    sizes = [size for (size,) in collect_tuples(sizes_df)]
    assert max(sizes) < 5 << 20 and sum(sizes) > 1500 * 2001 * 4
