"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import csv
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flightops.airport import BOARDING_PASS, SCHEMA
from flightops.schema import TableSpec
from flightops.sources.delivery import LANDING_TABLE, lines_ddl
from flightops.sources.literals import create_local_df

Rows = list[dict]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "tinyint": pa.int8(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULT_VALUES = {
    "string": "x",
    "date": date(2025, 1, 1),
    "timestamp_ntz": datetime(2025, 1, 1),
}
_STORED_TABLES = [name for name in SCHEMA if name != BOARDING_PASS.name]


def row(table: str, row_id: int, **overrides) -> dict:
    """Build a table row with default values for any unspecified columns."""
    defaults = {}
    for column in SCHEMA[table].columns:
        value = (
            str(row_id) if column.unique else _DEFAULT_VALUES.get(column.spark_type, 1)
        )
        defaults[column.name] = None if column.nullable else value
    return {**defaults, "id": row_id, **overrides}


def write_tables(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write tables to a directory as Parquet. Omitted tables are written empty; no file is written for boarding passes."""
    data_dir.mkdir(exist_ok=True)
    input_columns = sorted(
        {column.name for spec in SCHEMA.values() for column in spec.cells}
    )
    schemas = {
        name: [(c.name, _ARROW_TYPES[c.spark_type]) for c in SCHEMA[name].columns]
        for name in _STORED_TABLES
    }
    schemas[LANDING_TABLE] = [
        ("seq", pa.int64()),
        *((name, pa.string()) for name in ("fuente", *input_columns, "notas")),
    ]
    for name, fields in schemas.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(fields)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def lines(
    spark: SparkSession, spec: TableSpec, *records: Mapping[str, str]
) -> DataFrame:
    """Build a DataFrame of raw input lines, numbered from 1 unless they specify a ``seq``."""
    column_names = [*(column.name for column in spec.cells), "notas"]
    numbered_rows = (
        (line.get("seq", seq), *map(line.get, column_names))
        for seq, line in enumerate(records, 1)
    )
    return create_local_df(spark, numbered_rows, lines_ddl(spec))


def write_csv_file(path: Path, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n", quoting=csv.QUOTE_NOTNULL).writerows(rows)


def read_csv_files(directory: str | Path) -> list[list[list[str]]]:
    """Return the rows of each CSV file in a directory, including headers, in filename order."""
    rows_per_file = []
    for path in sorted(Path(str(directory).removeprefix("file:")).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows_per_file.append(list(csv.reader(file)))
    return rows_per_file


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in order, rounding doubles to ignore floating-point summation differences."""
    table = (
        result
        if isinstance(result, pa.Table)
        else (result.select(*columns) if columns else result).toArrow()
    )
    values = (
        [round(v, 10) if isinstance(v, float) else v for v in column.to_pylist()]
        for column in table.columns
    )
    return list(zip(*values))


def run_sql(data_dir: str, query: str, **dataframes: DataFrame) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and the given DataFrames."""
    with duckdb.connect() as connection:
        for name in (*_STORED_TABLES, LANDING_TABLE):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual_counts = Counter(actual)
    expected_counts = Counter(expected)
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}; missing: {list(expected_counts - actual_counts)[:3]}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert actual_df.columns == expected.column_names
    assert_same_rows(collect_tuples(actual_df), collect_tuples(expected))
