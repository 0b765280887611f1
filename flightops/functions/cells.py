"""Parse raw strings as ids, integers, booleans, dates and length-limited text. Invalid values become null.

Each function takes and returns a Spark SQL expression string, for use with ``selectExpr`` or ``expr``. A load parses
about 70 columns, and building that many expressions from ``Column`` objects would take longer than a small load itself.
"""

from __future__ import annotations

from flightops.schema import ColumnSpec

# Accepted boolean strings, in lowercase.
TRUE_VALUES = ("1", "true", "t", "yes", "y", "si", "sí")
FALSE_VALUES = ("0", "false", "f", "no", "n")

_SPACE = r"\p{IsWhite_Space}*+"
_DAY = r"[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}"
_OVERFLOWING_DIGITS = 20


def _anchor_pattern(pattern: str) -> str:
    return rf"r'^{pattern}\z'"


_PLAIN_ID = _anchor_pattern("[0-9]{1,18}")
# Capture groups: sign, integer digits, fractional digits, exponent sign and exponent digits.
_NUMBER = _anchor_pattern(
    rf"{_SPACE}([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?)([0-9]++))?{_SPACE}"
)
_INTEGER = _anchor_pattern(f"{_SPACE}([+-]?[0-9]++){_SPACE}")
_WORD = _anchor_pattern(rf"{_SPACE}(\P{{IsWhite_Space}}++){_SPACE}")
_DATE = _anchor_pattern(_DAY)
_DATETIME = _anchor_pattern(f"{_DAY}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?")


def empty_to_null(cell: str) -> str:
    """Convert empty strings to null. Whitespace and the strings ``NA`` and ``null`` are left unchanged."""
    return f"IF({cell} = '', NULL, {cell})"


def safe_int(cell: str) -> str:
    """Parse a decimal number such as `` 12 ``, ``12.0`` or ``1.2e1`` as a bigint, truncating toward zero.

    Spreadsheets export ids in all these formats, but most are plain digits. The other formats are handled in a lambda
    to exclude them from codegen: a few inlined copies would make the generated method too large for the JVM to compile.
    """
    fallback_expr = f"get(transform(regexp_extract_all({cell}, {_NUMBER}, 0), n -> {_extract_integer_part('n')}), 0)"
    return f"try_cast(IF({cell} RLIKE {_PLAIN_ID}, {cell}, {fallback_expr}) AS BIGINT)"


def _extract_integer_part(number: str) -> str:
    """Extract the signed integer part. The decimal point is shifted in the string to keep 64-bit values exact."""
    digits = f"trim(LEADING '0' FROM regexp_replace({number}, {_NUMBER}, '$2$3'))"
    exponent = rf"double(regexp_replace({number}, {_NUMBER}, r'$4\0$5'))"
    integer_length = f"length({digits}) - length(regexp_extract({number}, {_NUMBER}, 3)) + {exponent}"
    width = f"int(least(greatest({integer_length}, 0), {_OVERFLOWING_DIGITS}))"
    return f"concat(regexp_extract({number}, {_NUMBER}, 1), '0', rpad({digits}, {width}, '0'))"


def parse_strict_int(cell: str, spark_type: str) -> str:
    """Parse an integer within the range of ``spark_type``, allowing an optional sign and surrounding whitespace."""
    return (
        f"try_cast(get(regexp_extract_all({cell}, {_INTEGER}, 1), 0) AS {spark_type})"
    )


def safe_bool(cell: str) -> str:
    """Parse an English or Spanish boolean string, ignoring case and surrounding whitespace."""
    normalized = f"lower(regexp_extract({cell}, {_WORD}, 1))"
    return f"CASE WHEN {normalized} IN {TRUE_VALUES} THEN true WHEN {normalized} IN {FALSE_VALUES} THEN false END"


def safe_date(cell: str) -> str:
    """Parse a valid ``yyyy-MM-dd`` date. The format is checked first because a plain cast also accepts ``2024``."""
    return f"try_cast(IF({cell} RLIKE {_DATE}, {cell}, NULL) AS DATE)"


def safe_datetime(cell: str) -> str:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp. Date-only values default to midnight."""
    return f"try_cast(IF({cell} RLIKE {_DATETIME}, {cell}, NULL) AS TIMESTAMP_NTZ)"


def parse_cell(cell: str, column: ColumnSpec) -> str:
    """Parse the cell as the column's declared type, returning null if it is empty or invalid for that type."""
    if column.is_identifier:
        return safe_int(cell)
    if column.is_text:
        return (
            f"IF({cell} != '' AND length({cell}) <= {column.max_length}, {cell}, NULL)"
        )
    if column.base_type == "date":
        return safe_date(cell)
    if column.base_type == "datetime":
        return safe_datetime(cell)
    int_expr = parse_strict_int(cell, column.spark_type)
    return (
        f"coalesce(CAST({safe_bool(cell)} AS {column.spark_type}), {int_expr})"
        if column.yes_no
        else int_expr
    )
