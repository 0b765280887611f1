"""Read source deliveries from a directory of files or from a landing table with one row per raw record."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, length, lit, when

from flightops.functions.measures import null_to_zero
from flightops.operators.conform import SEQ, named, rename_headers
from flightops.operators.groups import union_all
from flightops.schema import ID, TableSpec
from flightops.sources.csv_text import read_csv_sources
from flightops.sources.literals import create_empty_df
from flightops.sources.text_files import LINE_NUMBER, FileDefect, ReadResult
from flightops.sources.xlsx import read_sheet_text, read_sheets
from flightops.storage import files

log = logging.getLogger(__name__)

FROM_CSV = "csv"
FROM_SHEET = "hoja"
FROM_NOWHERE = "ninguno"
READABLE = "legible"
LANDING_TABLE = "entrada"


@dataclass(frozen=True)
class Source:
    """One table's raw source data and its origin.

    ``text`` holds ``size`` rows of strings with their original headers, plus ``_line``. ``damage`` lists the unreadable
    files that were skipped: CSV files, most severe defect first, then workbooks.
    """

    origin: str
    text: DataFrame
    size: int
    damage: Sequence[FileDefect]

    @property
    def is_lost(self) -> bool:
        """Whether no source could be read, but unreadable files may contain data for the table."""
        return self.origin == FROM_NOWHERE and bool(self.damage)


def add_line_numbers(raw_df: DataFrame, senders_order: bool = False) -> DataFrame:
    """Add the source line number as ``seq``, replacing any existing column of that name.

    With ``senders_order``, use the source's own ``seq`` column instead, if present.
    """
    headers = raw_df.columns
    positional_df = raw_df.toDF(*map(str, range(len(headers))))
    seq_col = positional_df[
        headers.index(SEQ) if senders_order and SEQ in headers else -1
    ]
    data_cols = (
        positional_df[i].alias(name)
        for i, name in enumerate(headers)
        if name.lower() not in (SEQ, LINE_NUMBER)
    )
    return positional_df.select(seq_col.cast("bigint").alias(SEQ), *data_cols)


def find_sources(
    spark: SparkSession,
    folder: str,
    tables: Iterable[str],
    sheet_overrides: Mapping[str, str] | None = None,
) -> dict[str, Source]:
    """Read each table from ``<folder>/<table>.csv``, falling back to its worksheet and then to an empty source.

    The CSV path may be a directory of part files. A source is read in full or not at all, and a warning is logged for
    each unreadable file. A header-only CSV is a valid source with no rows. Sheet names default to the table name unless
    set in ``sheet_overrides``.
    """
    sheet_by_table = {
        table: (sheet_overrides or {}).get(table, table) for table in tables
    }
    file_names = files.list_folder(spark, folder)
    csv_results = dict.fromkeys(sheet_by_table, ReadResult())
    csv_results |= read_csv_sources(
        spark,
        {
            table: f"{folder}/{table}.csv"
            for table in csv_results
            if f"{table}.csv" in file_names
        },
    )
    fallback_sheets = sorted(
        {
            sheet_by_table[table]
            for table, result in csv_results.items()
            if result.text is None
        }
    )
    sheet_results = read_sheets(spark, folder, fallback_sheets)

    def resolve_source(table: str) -> Source:
        if csv_results[table].text is not None:
            return Source(
                FROM_CSV, csv_results[table].text, csv_results[table].size, ()
            )
        sheet_result = sheet_results[sheet_by_table[table]]
        defects = [*csv_results[table].damage, *sheet_result.damage]
        for file, reason in defects:
            log.warning("Cannot read %s for %s: %s", file, table, reason)
        if sheet_result.text is None:
            return Source(
                FROM_NOWHERE,
                create_empty_df(spark, f"{LINE_NUMBER} bigint"),
                0,
                defects,
            )
        return Source(FROM_SHEET, sheet_result.text, sheet_result.size, defects)

    return {table: resolve_source(table) for table in sheet_by_table}


def read_sources(
    spark: SparkSession, folder: str, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Read each table's raw records from a delivery folder. Tables without a readable source get an empty DataFrame."""
    return {
        table: add_line_numbers(source.text)
        for table, source in find_sources(spark, folder, tables).items()
    }


def read_table_sheet(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a table's worksheet from a folder of workbooks, mapping headers to the table's column names.

    ``seq`` comes from the sheet if it has that column, otherwise from the row position.
    """
    return rename_headers(
        add_line_numbers(read_sheet_text(spark, folder, spec.name), senders_order=True),
        spec.header_aliases,
    )


def summarize_sources(
    spark: SparkSession, folder: str, tables: Iterable[str]
) -> DataFrame:
    """Return each table's source type, row count, non-null ID count and maximum source-provided ``seq``."""
    stats_df = union_all(
        _compute_source_stats(table, source)
        for table, source in find_sources(spark, folder, tables).items()
    )
    return stats_df.select("tabla", "origen", "filas", "con_id", "seq_maximo")


def check_files(spark: SparkSession, folder: str, tables: Iterable[str]) -> DataFrame:
    """Return each table's status, ``legible`` or its most severe file defect, and log a warning per unreadable file.

    Readable sources include control totals: row count, non-null ID count and total characters across all fields.
    """
    stats_df = union_all(
        _compute_source_stats(table, source)
        for table, source in find_sources(spark, folder, tables).items()
    )
    is_readable = col("estado") == READABLE
    control_totals = (
        when(is_readable, col(name)).alias(name)
        for name in ("filas", "con_id", "caracteres")
    )
    return stats_df.select("tabla", "estado", *control_totals)


def _compute_source_stats(table: str, source: Source) -> DataFrame:
    source_df = rename_headers(source.text.drop(LINE_NUMBER), {})
    id_col, seq_col = (
        col(name) if name in source_df.columns else lit(None) for name in (ID, SEQ)
    )
    return source_df.agg(
        lit(table).alias("tabla"),
        lit(source.origin).alias("origen"),
        lit(source.damage[0].reason if source.damage else READABLE).alias("estado"),
        count("*").alias("filas"),
        count(id_col).alias("con_id"),
        F.max(seq_col.try_cast("bigint")).alias("seq_maximo"),
        null_to_zero(
            F.sum(length(concat_ws("", *map(named, source_df.columns))))
        ).alias("caracteres"),
    )


def lines_ddl(spec: TableSpec) -> str:
    """Return the DDL schema of a table's raw records in the landing table and in streams."""
    return ", ".join(
        [
            f"{SEQ} bigint",
            *(f"{column.name} string" for column in spec.cells),
            "notas string",
        ]
    )


def read_landing_source(
    spark: SparkSession, folder: str, spec: TableSpec, source_name: str | None = None
) -> DataFrame:
    """Read one source's records from the landing table. ``source_name`` defaults to the table name."""
    landing_df = spark.read.schema(f"fuente string, {lines_ddl(spec)}").parquet(
        f"{folder}/{LANDING_TABLE}.parquet"
    )
    return landing_df.filter(col("fuente") == (source_name or spec.name)).drop("fuente")


def read_landing_sources(
    spark: SparkSession, folder: str, specs: Iterable[TableSpec]
) -> dict[str, DataFrame]:
    """Return the result of ``read_landing_source`` for each table, keyed by table name."""
    return {spec.name: read_landing_source(spark, folder, spec) for spec in specs}
