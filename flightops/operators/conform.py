"""Conform raw input to a declared table schema.

*Raw input* is a DataFrame of string columns plus ``seq``, a unique bigint that defines the row order.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, nanvl, nullif, when

from flightops.functions.cells import empty_to_null, parse_cell
from flightops.functions.text import match_key
from flightops.functions.times import timestamp_literal
from flightops.schema import NOW, ColumnSpec, TableSpec

SEQ = "seq"
RAW_KEY = "_written_key"
MATCH_KEY = "_match_key"
_PROVIDED = "_given"

MISSING_VALUE = "nulo"
WRONG_TYPE = "tipo"
TOO_LONG = "longitud"


def named(header: str) -> Column:
    """Reference a column by its exact header, quoting it to allow dots and backticks."""
    return col("`" + header.replace("`", "``") + "`")


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings and NaN with null. Whitespace is not trimmed."""
    cleaned_cols = {
        name: nullif(named(name), lit(""))
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    cleaned_cols |= {
        name: nanvl(named(name), lit(None))
        for name, dtype in df.dtypes
        if dtype in ("float", "double")
    }
    return df.withColumns(cleaned_cols)


def rename_headers(raw_df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename headers that exactly match an alias to their canonical name, unless that column already exists.

    Spark resolves column names case-insensitively. Among headers that differ only in case, the lowercase one (the form
    used by declared columns) keeps its name, or else the first does. The others are suffixed with their position.
    """
    input_cols = raw_df.columns
    names = [
        aliases[name] if aliases.get(name, name) not in input_cols else name
        for name in input_cols
    ]
    preferred_index = {}
    for index in sorted(
        range(len(names)), key=lambda index: names[index] != names[index].lower()
    ):
        preferred_index.setdefault(names[index].lower(), index)
    return raw_df.toDF(
        *(
            name if preferred_index[name.lower()] == i else f"{name}#{i}"
            for i, name in enumerate(names)
        )
    )


def project_to_schema(
    raw_df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``seq``, the table's input columns and ``keep``. Aliases are resolved and missing inputs are null."""
    renamed_df = rename_headers(raw_df, spec.header_aliases)
    input_cols = renamed_df.columns
    select_exprs = (
        f"string({column.name if column.name in input_cols else 'NULL'}) AS {column.name}"
        for column in spec.cells
    )
    return renamed_df.selectExpr(SEQ, *select_exprs, *keep)


def cast_to_schema(
    raw_df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast each input column to its declared type.

    Invalid values become null; the ``_given`` struct distinguishes them from empty ones. The unique key, valid or not,
    is also kept in raw form as ``_written_key`` and normalised for comparison as ``_match_key``.
    """
    select_exprs = [
        SEQ,
        *keep,
        *(
            f"{parse_cell(column.name, column)} AS {column.name}"
            for column in spec.cells
        ),
    ]
    provided_flags = [
        f"coalesce({column.name} != '', false) AS {column.name}"
        for column in spec.cells
        if not column.is_identifier
    ]
    if provided_flags:
        select_exprs.append(f"struct({', '.join(provided_flags)}) AS {_PROVIDED}")
    if spec.unique_key:
        select_exprs.append(f"{empty_to_null(spec.unique_key.name)} AS {RAW_KEY}")
    typed_df = project_to_schema(raw_df, spec, keep).selectExpr(*select_exprs)
    return (
        typed_df.withColumn(MATCH_KEY, match_key(col(RAW_KEY)))
        if spec.unique_key
        else typed_df
    )


def has_cast_error(columns: Iterable[ColumnSpec]) -> Column:
    """Check whether any of ``columns`` in a typed row failed to cast. An unparseable id counts as missing instead."""
    return _any(
        f"{_given(column)} AND {column.name} IS NULL"
        for column in columns
        if not column.is_identifier
    )


def is_missing(columns: Iterable[ColumnSpec]) -> Column:
    """Check whether any of ``columns`` in a typed row is null due to a missing value rather than a failed cast."""
    return _any(f"NOT {_given(column)}" for column in columns)


def is_blank(spec: TableSpec) -> Column:
    """Check whether every input value of a typed row is missing."""
    return ~_any(map(_given, spec.cells))


def _given(column: ColumnSpec) -> str:
    return (
        f"isnotnull({column.name})"
        if column.is_identifier
        else f"{_PROVIDED}.{column.name}"
    )


def _any(conditions: Iterable[str]) -> Column:
    return expr(" OR ".join(conditions) or "false")


def first_constraint_violation(spec: TableSpec) -> Column:
    """Return the first constraint a typed row would violate on insert (NOT NULL, type or length), or null if none."""
    return (
        when(
            is_missing(column for column in spec.cells if column.required),
            MISSING_VALUE,
        )
        .when(
            has_cast_error(column for column in spec.cells if not column.is_text),
            WRONG_TYPE,
        )
        .when(
            has_cast_error(column for column in spec.cells if column.is_text), TOO_LONG
        )
    )


def drop_empty_rows(typed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep the typed rows that provide at least one value, valid or not."""
    return typed_df.filter(~is_blank(spec))


def fill_defaults(df: DataFrame, spec: TableSpec, now: datetime) -> DataFrame:
    """Fill nulls and missing columns with their declared defaults, as on insert. Failed casts stay null."""
    input_cols = df.columns
    filled_cols = {}
    for column in spec.columns:
        if column.name not in input_cols:
            filled_cols[column.name] = _default(column, now)
        elif column.default is not None:
            needs_default = (
                is_missing([column]) if _PROVIDED in input_cols else isnull(column.name)
            )
            filled_cols[column.name] = when(
                needs_default, _default(column, now)
            ).otherwise(col(column.name))
    return df.withColumns(filled_cols)


def _default(column: ColumnSpec, now: datetime) -> Column:
    return (
        timestamp_literal(now)
        if column.default == NOW
        else lit(column.default).cast(column.spark_type)
    )


def prepare_insert_rows(df: DataFrame, spec: TableSpec, now: datetime) -> DataFrame:
    """Fill defaults in accepted rows and select exactly the table's columns."""
    return fill_defaults(df.drop(_PROVIDED), spec, now).selectExpr(*spec.names)


def conform(raw_df: DataFrame, spec: TableSpec, now: datetime) -> DataFrame:
    """Conform non-blank rows to the table schema, with ``valida`` flagging those that meet its column constraints."""
    typed_df = drop_empty_rows(cast_to_schema(raw_df, spec), spec).withColumn(
        "valida", first_constraint_violation(spec).isNull()
    )
    return fill_defaults(typed_df, spec, now).select(SEQ, *spec.names, "valida")
