"""DuckDB SQL equivalents of the column expressions, used to build each package's reference queries for tests."""

from __future__ import annotations

from flightops.presets import CLOCK
from flightops.schema import ColumnSpec, TableSpec

NOW = f"TIMESTAMP '{CLOCK}'"


def strip_whitespace(expr: str) -> str:
    return (
        rf"regexp_replace({expr}, '^[\s\v\x85\p{{Z}}]+|[\s\v\x85\p{{Z}}]+$', '', 'g')"
    )


def safe_int(expr: str) -> str:
    number = rf"regexp_extract({strip_whitespace(expr)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')"
    return f"TRY_CAST(trunc(TRY_CAST({number} AS DECIMAL(38, 18))) AS BIGINT)"


def safe_bool(expr: str) -> str:
    normalized = f"lower({strip_whitespace(expr)})"
    return f"""CASE WHEN {normalized} IN ('1', 'true', 't', 'yes', 'y', 'si', 'sí') THEN true
                    WHEN {normalized} IN ('0', 'false', 'f', 'no', 'n') THEN false END"""


def safe_datetime(expr: str) -> str:
    pattern = r"^[1-9]\d{3}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})?$"
    return f"TRY_CAST(regexp_extract({expr}, '{pattern}') AS TIMESTAMP)"


def parse_cell(expr: str, column: ColumnSpec) -> str:
    if column.is_identifier:
        return safe_int(expr)
    if column.is_text:
        return f"CASE WHEN length({expr}) <= {column.max_length} THEN {expr} END"
    if column.base_type == "date":
        return f"CASE WHEN length({expr}) = 10 THEN CAST({safe_datetime(expr)} AS DATE) END"
    if column.base_type == "datetime":
        return safe_datetime(expr)
    number = rf"TRY_CAST(regexp_extract({strip_whitespace(expr)}, '^[+-]?\d+$') AS {column.base_type})"
    return (
        f"coalesce(CAST({safe_bool(expr)} AS {column.base_type}), {number})"
        if column.yes_no
        else number
    )


def normalize_key(expr: str) -> str:
    return f"rtrim(lower(strip_accents({expr})), ' ')"


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half up with integer arithmetic; null unless ``denominator`` is positive."""
    return f"CASE WHEN {denominator} > 0 THEN CAST((20000 * {numerator} + {denominator}) // (2 * {denominator}) AS DOUBLE) / 100 END"


def select_raw_rows(spec: TableSpec, source: str | None = None) -> str:
    """Return a subquery for a source's ``seq``, raw columns and notes, converting empty strings to null."""
    select_list = ", ".join(
        f"nullif({name}, '') AS {name}"
        for name in (*(column.name for column in spec.cells), "notas")
    )
    return f"(SELECT seq, {select_list} FROM entrada WHERE fuente = '{source or spec.name}')"


def select_typed_rows(spec: TableSpec, source: str | None = None) -> str:
    """Return a subquery for a source's parsed columns, the original row as ``raw``, and validation flags.

    The flags are ``blank``, ``missing``, ``mistyped`` and ``too_long``.
    """

    def any_of(conditions) -> str:
        return f"({' OR '.join(conditions) or 'false'})"

    def is_missing(column: ColumnSpec) -> str:
        return (
            f"{column.name} IS NULL"
            if column.is_identifier
            else f"raw.{column.name} IS NULL"
        )

    parse_failed = {
        c: f"(raw.{c.name} IS NOT NULL AND {c.name} IS NULL)"
        for c in spec.cells
        if not c.is_identifier
    }
    select_list = ", ".join(
        f"{parse_cell(f'raw.{column.name}', column)} AS {column.name}"
        for column in spec.cells
    )
    return f"""(
        SELECT *, NOT {any_of(f"NOT {is_missing(column)}" for column in spec.cells)} AS blank,
               {any_of(is_missing(column) for column in spec.cells if column.required)} AS missing,
               {any_of(condition for column, condition in parse_failed.items() if not column.is_text)} AS mistyped,
               {any_of(condition for column, condition in parse_failed.items() if column.is_text)} AS too_long
        FROM (SELECT seq, raw, {select_list} FROM {select_raw_rows(spec, source)} raw))"""
