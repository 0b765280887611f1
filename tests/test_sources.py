"""Tests for file and database sources. All edge-case strings and corrupt files are synthetic."""

import csv
import gzip
import json
import os
import tracemalloc
import zipfile
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when
from flightops.sources.csv import read_partitioned_csv, write_csv, write_partitioned_csv
from flightops.sources.delivery import find_sources
from flightops.sources.literals import create_local_df
from flightops.storage.files import unique_name
from tests.support.fixtures import MULTI_PARTITION_CONF, settings
from tests.support.tables import (
    lines,
    read_csv_files,
    collect_tuples,
)

TEXTS = [
    *(
        "NA",
        "null",
        " ",
        "12.0",
        None,
        "",
        "a,b",
        '"',
        '""',
        ' "a" ',
        "\\",
        '\\"',
        "#x",
        "a\nb",
        "a\r\nb",
        "\r",
    ),
    *(
        "\x00\x01",
        "_x000A_",
        "_x0041\x02",
        "<&>",
        "\ufeffñ\U0001f9f3\uffff",
        "y" * 70_000,
        None,
        "last",
    ),
]
EXPECTED_ROWS = [
    (text or None, text or None, line) for line, text in enumerate(TEXTS, 1)
]


@pytest.fixture
def texts(spark):
    return create_local_df(
        spark, ((text, text) for text in TEXTS), "a string, `b.c` string"
    )


def override_block_size(spark, size):
    """Override the file split size while capping the partition count to limit the number of tasks."""
    return settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": size,
            "spark.sql.files.maxPartitionNum": "6",
        },
    )


def test_storage_error_is_not_treated_as_corrupt_input(spark, tmp_path):
    write_csv(spark.range(9, numPartitions=1), str(tmp_path / "a.csv"))
    [part_file] = (tmp_path / "a.csv").glob("part-*")
    part_file.write_bytes(part_file.read_bytes().replace(b"7", b"8"))
    with pytest.raises(Exception, match="ChecksumException"):
        find_sources(spark, str(tmp_path), ["a"])


@pytest.mark.usefixtures("spread_out")
def test_skewed_key_is_written_as_one_sorted_file_with_one_header(spark, tmp_path):
    key = when(col("id") < 2, "small").when(col("id") < 4000, "large")
    df = spark.range(4100).select(
        key.alias("k"), (-col("id")).alias("n"), lit(' a,"\n').alias("text")
    )
    write_partitioned_csv(df.repartition(4), "k", ["n"], str(tmp_path / "out"))
    for name, numbers in (("small", range(-1, 1)), ("large", range(-3999, -1))):
        assert read_csv_files(tmp_path / f"out/k={name}") == [
            [["n", "text"], *([str(n), ' a,"\n'] for n in numbers)]
        ]
    assert len(list(tmp_path.glob("out/*/part-*"))) == 3


@pytest.mark.parametrize("line_breaks", [True, False])
def test_large_partition_file_is_read_by_multiple_tasks(spark, tmp_path, line_breaks):
    texts = [
        text
        for text in (*TEXTS, 'a\n1,"b",\n\nc', "d\re\r")
        if line_breaks or "\n" not in (text or "")
    ]
    keys = ["small", *[None] * 400, *["a b/100%"] * 1600]
    rows = [
        (n, key, texts[n % len(texts)], datetime(2024, 3, 31, 2, 30, 0, n))
        for n, key in enumerate(keys)
    ]
    rows = [
        (n, key, text[:40] if text else None, timestamp)
        for n, key, text, timestamp in rows
    ]
    ddl = "n bigint, k string, text string, at timestamp_ntz"
    write_partitioned_csv(
        create_local_df(spark, rows, ddl), "k", ["n"], str(tmp_path / "out")
    )

    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "4k", **MULTI_PARTITION_CONF}
    ):
        result_df = read_partitioned_csv(
            spark, [str(folder) for folder in tmp_path.glob("out/k=*")], ddl
        )
        partition_counts = collect_tuples(
            result_df.groupBy(spark_partition_id()).count()
        )
        actual = sorted(collect_tuples(result_df, "_place.*", "n", "k", "text", "at"))
    assert max(count for _, count in partition_counts) < len(rows) / 2
    assert (
        sorted(
            (record[3:] for record in actual), key=lambda record: keys.index(record[1])
        )
        == rows
    )
