"""Read and write the library's CSV format: UTF-8 with a header and quotes escaped by doubling.

Only empty strings are read as null.
"""

from __future__ import annotations

import posixpath
from collections.abc import Collection, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    replace,
    shiftright,
    sort_array,
    struct,
    to_csv,
)
from pyspark.sql.types import StructType

from flightops.operators.conform import named
from flightops.operators.groups import (
    KeyDistribution,
    fits_one_task,
    estimate_task_count,
    union_all,
)
from flightops.session import map_in_parallel
from flightops.sources.csv_text import read_csv_cells
from flightops.sources.literals import create_local_df, create_empty_df
from flightops.sources.text_files import LINE_NUMBER, file_position
from flightops.storage import files
from flightops.storage.scratch import checkpoint, checkpoint_to_parquet

# With the default charToEscapeQuoteEscaping, the reader drops NUL characters inside quotes.
_CSV_OPTIONS = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "mode": "FAILFAST"}
_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}
_LINES_PER_CHUNK_BITS = 8
_LINES_PER_TASK = 250_000


def read_csv(spark: SparkSession, paths: Sequence[str], ddl: str) -> DataFrame:
    """Read CSV files written by this module using an explicit schema."""
    if not paths:
        return create_empty_df(spark, ddl)
    return spark.read.options(**_READ_OPTIONS).schema(ddl).csv(list(paths))


def read_partitioned_csv(
    spark: SparkSession, partition_dirs: Sequence[str], ddl: str
) -> DataFrame:
    """Read ``<key>=<value>`` partitions from ``write_partitioned_csv``, adding ``_place`` as a line-order sort key.

    ``ddl`` includes the partition column. The directories may come from different writes. Files larger than
    ``spark.sql.files.maxPartitionBytes`` are split across tasks.
    """
    dfs = [
        create_empty_df(
            spark, f"{ddl}, _place struct<file: string, block: bigint, row: bigint>"
        )
    ]
    for base_path, sibling_dirs in groupby(
        sorted(partition_dirs), key=posixpath.dirname
    ):
        dfs += _read_sibling_partitions(spark, base_path, list(sibling_dirs), ddl)
    return union_all(dfs)


def _read_sibling_partitions(
    spark: SparkSession, base_path: str, partition_dirs: Sequence[str], ddl: str
) -> list[DataFrame]:
    """Read partitions that share a base path.

    Spark's CSV reader reads small files whole and splits large files that have one record per line. Other large files
    fall back to ``_read_in_blocks``.
    """

    def scan_csv(paths: Collection[str], **options: str | bool) -> DataFrame:
        reader = spark.read.options(
            **(_READ_OPTIONS | options), basePath=base_path
        ).schema(ddl)
        return reader.csv(sorted(paths)).select("*", file_position().alias("_place"))

    unsplit_df = scan_csv(partition_dirs)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    paths = set(map(files.path_of, unsplit_df.inputFiles()))
    large_files = {
        path for path in paths if files.total_bytes(spark, path) > max_partition_bytes
    }
    if not large_files:
        return [unsplit_df]
    partition_col = posixpath.basename(partition_dirs[0]).partition("=")[0]
    unsplittable_files = _find_unsplittable_files(
        spark, base_path, large_files, partition_col
    )
    dfs = (
        [_read_in_blocks(spark, unsplittable_files, partition_col, ddl)]
        if unsplittable_files
        else []
    )
    if small_files := paths - large_files:
        dfs.append(scan_csv(small_files))
    if splittable_files := large_files.difference(
        map(files.path_of, unsplittable_files)
    ):
        dfs.append(scan_csv(splittable_files, multiLine=False, lineSep="\n"))
    return dfs


def _find_unsplittable_files(
    spark: SparkSession, base_path: str, paths: Collection[str], partition_col: str
) -> dict[str, str | None]:
    """Map each file that contains a quoted line break or a blank line to its partition value."""
    reader = spark.read.option("basePath", base_path).schema(
        f"_text string, `{partition_col}` string"
    )
    lines_df = reader.text(sorted(paths), lineSep="\n")
    line = col("_text")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    unsplittable_df = lines_df.filter(
        (quote_count % 2 == 1) | ~line.rlike(r"[^\x00-\x20]")
    )
    return dict(
        unsplittable_df.select("_metadata.file_path", partition_col)
        .distinct()
        .collect()
    )


def _read_in_blocks(
    spark: SparkSession,
    partition_values: Mapping[str, str | None],
    partition_col: str,
    ddl: str,
) -> DataFrame:
    """Read files that may contain multiline records, given a mapping from file to partition value."""
    schema = StructType.fromDDL(ddl)
    partitions_df = create_local_df(
        spark, partition_values.items(), "file string, value string"
    )
    rows = read_csv_cells(spark, sorted(map(files.path_of, partition_values))).join(
        broadcast(partitions_df), "file"
    )
    data_cols = (name for name in schema.names if name != partition_col)
    raw_cols = {
        partition_col: col("value"),
        **{name: nullif(get("cells", i), lit("")) for i, name in enumerate(data_cols)},
    }
    position = struct(
        "file", lit(0).cast("bigint").alias("block"), col(LINE_NUMBER).alias("row")
    ).alias("_place")
    return rows.select(
        *(
            raw_cols[field.name].cast(field.dataType).alias(field.name)
            for field in schema
        ),
        position,
    )


def write_csv(rows: DataFrame, path: str, **options: str | int) -> None:
    """Write CSV to a new directory, passing ``options`` to Spark's writer. Timestamps use the format loads expect."""
    _cast_times_to_string(rows).write.options(**_WRITE_OPTIONS, **options).csv(path)


def write_summary_csv(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str, path: str
) -> None:
    """Write a small sequence of driver-side rows to a single CSV file, preserving their order."""
    write_csv(create_local_df(spark, rows, ddl).coalesce(1), path)


def write_partitioned_csv(
    rows: DataFrame,
    partition_col: str,
    sort_cols: Sequence[str],
    path: str,
    row_count: int | None = None,
    like: DataFrame | None = None,
) -> None:
    """Write one file per ``path/<partition_col>=<value>/``, sorted by ``sort_cols``, without the partition column.

    Rows are shuffled once, to the task that writes their file. A hot key with more than one core's share of the rows
    would cause a straggler task, so its rows are first encoded and sorted in parallel. Pass ``row_count`` if known.
    If ``rows`` is expensive to compute, pass a cheaper DataFrame with similar counts per key as ``like``. It is used
    only to estimate size and skew and does not affect the output.
    """
    spark = rows.sparkSession
    distribution = KeyDistribution([partition_col], hot=[])
    num_tasks = 1
    if row_count is None or not fits_one_task(spark, row_count):
        key_counts_df = checkpoint(
            (rows if like is None else like).groupBy(partition_col).count()
        )
        row_count = key_counts_df.agg(F.sum("count")).first()[0] or 0
        hot_keys_df = key_counts_df.filter(
            col("count") > row_count / spark.sparkContext.defaultParallelism
        )
        distribution = KeyDistribution.from_counts(
            hot_keys_df, [partition_col], row_count
        )
        num_tasks = estimate_task_count(spark, row_count, _LINES_PER_TASK)
    if distribution.hot:
        checkpointed_df = checkpoint_to_parquet(rows)
        _write_with_csv_writer(
            checkpointed_df.filter(~distribution.is_hot()),
            partition_col,
            sort_cols,
            path,
            num_tasks,
        )
        _write_in_chunks(
            checkpointed_df.filter(distribution.is_hot()),
            partition_col,
            sort_cols,
            path,
            num_tasks,
        )
    else:
        _write_with_csv_writer(rows, partition_col, sort_cols, path, num_tasks)


def _write_with_csv_writer(
    rows: DataFrame,
    partition_col: str,
    sort_cols: Sequence[str],
    path: str,
    num_tasks: int,
) -> None:
    tiebreaker = format_csv_line(
        *(named(name).cast("string") for name in rows.columns if name != partition_col)
    )
    sorted_df = rows.repartition(num_tasks, partition_col).sortWithinPartitions(
        partition_col, *sort_cols, tiebreaker
    )
    _cast_times_to_string(sorted_df, but=partition_col).write.options(
        **_WRITE_OPTIONS
    ).partitionBy(partition_col).csv(path)


def _write_in_chunks(
    rows: DataFrame,
    partition_col: str,
    sort_cols: Sequence[str],
    path: str,
    num_tasks: int,
) -> None:
    """Write partitions from pre-encoded, sorted chunks, so that each writer task only concatenates them."""
    data_cols = [name for name in rows.columns if name != partition_col]
    with_sort_key_df = _cast_times_to_string(
        rows.withColumn("_place", struct(*sort_cols)), but=partition_col
    )
    lines_df = with_sort_key_df.select(
        partition_col, "_place", format_csv_line(*map(named, data_cols)).alias("line")
    )
    headers_df = (
        rows.select(partition_col)
        .distinct()
        .withColumn("line", format_csv_line(*map(lit, data_cols)))
    )
    # Headers have a null _place, so they sort first.
    chunks_df = union_all([headers_df, _build_sorted_chunks(lines_df, partition_col)])
    sorted_df = chunks_df.repartition(num_tasks, partition_col).sortWithinPartitions(
        partition_col, "_place", "line"
    )
    sorted_df.select(partition_col, "line").write.mode("append").partitionBy(
        partition_col
    ).text(path)

    def rename_to_csv(file: str) -> None:
        files.publish(rows.sparkSession, file, f"{file.removesuffix('.txt')}.csv")

    map_in_parallel(
        rename_to_csv,
        files.glob_paths(rows.sparkSession, f"{path}/{partition_col}=*/*.txt"),
    )


def format_csv_line(*cols: Column) -> Column:
    """Encode the columns as one CSV record without a line terminator."""
    return to_csv(
        struct(*cols), {name: str(value) for name, value in _WRITE_OPTIONS.items()}
    )


def _build_sorted_chunks(lines_df: DataFrame, partition_col: str) -> DataFrame:
    """Range-partition and sort lines, then concatenate them into chunks of a few hundred.

    Each chunk keeps the ``_place`` sort key of its first line.
    """
    sort_cols = [partition_col, "_place", "line"]
    chunk_id = shiftright(monotonically_increasing_id(), _LINES_PER_CHUNK_BITS)
    with_chunk_id_df = (
        lines_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("run", chunk_id)
    )
    sorted_lines = sort_array(collect_list(struct("_place", "line")))
    chunk_sort_key = sorted_lines[0]["_place"].alias("_place")
    chunk_text = array_join(sorted_lines["line"], "\n").alias("line")
    return (
        with_chunk_id_df.groupBy(partition_col, "run")
        .agg(chunk_sort_key, chunk_text)
        .drop("run")
    )


def _cast_times_to_string(rows: DataFrame, but: str | None = None) -> DataFrame:
    timestamp_cols = [
        name for name, dtype in rows.dtypes if dtype == "timestamp_ntz" and name != but
    ]
    return rows.withColumns({name: col(name).cast("string") for name in timestamp_cols})
