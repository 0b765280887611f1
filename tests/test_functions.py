from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, collate, expr, floor, lit

from flightops.airport import AIRLINE, AUDIT_LOG, BOARDING_PASS, FLIGHT, PASSENGER
from flightops.functions.cells import parse_cell, safe_bool, safe_int
from flightops.functions.measures import percent, ratio
from flightops.functions.text import concat_strict, fingerprint, match_key
from flightops.functions.times import MINUTE, elapsed, timestamp_literal, slot_start
from flightops.sources.literals import create_local_df
from tests.support.line_by_line import parse_id
from tests.support.tables import collect_tuples


def evaluate(spark, column_fn, values, data_type="string"):
    input_df = create_local_df(
        spark, ((value,) for value in values), f"value {data_type}"
    )
    return [
        value for (value,) in collect_tuples(input_df.select(column_fn(col("value"))))
    ]


def read(spark, parser, raw_values):
    return evaluate(spark, lambda _: expr(parser("value")), raw_values)


def assert_parses(spark, parser, expected):
    assert dict(zip(expected, read(spark, parser, expected))) == expected


def test_safe_int_truncates_toward_zero_without_precision_loss(spark):
    valid_cases = {
        " 7 ": 7,
        "\N{NO-BREAK SPACE}+007\n": 7,
        "3.9": 3,
        "-3.9": -3,
        "3.": 3,
        ".5": 0,
        "1E3": 1000,
        "120e-1": 12,
    }
    boundary_cases = {
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807.9": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
        "3." + "9" * 60: 3,
        "0e" + "9" * 400: 0,
        "5e-" + "9" * 400: 0,
        "0" * 50 + "1": 1,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "e1",
        "1e",
        "nan",
        "inf",
        "1d",
        "0x1p3",
        "1_000",
        "٣",
        "1 2",
        "1e19",
        str(2**63),
    ]
    assert_parses(
        spark, safe_int, valid_cases | boundary_cases | dict.fromkeys(invalid_inputs)
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(
            r" ?[+-]?[0-9]{0,21}\.?[0-9]{0,21}([eE][+-]?[0-9]{0,2})?", fullmatch=True
        ),
        min_size=20,
    )
)
def test_safe_int_matches_decimal_reference(spark, raw_values):
    assert read(spark, safe_int, raw_values) == [
        parse_id(raw_value) for raw_value in raw_values
    ]


def test_safe_bool_parses_english_and_spanish(spark):
    assert_parses(
        spark,
        safe_bool,
        {
            " SÍ ": True,
            "Y": True,
            "\tNo": False,
            "0": False,
            "2": None,
            "s i": None,
            None: None,
        },
    )


@pytest.mark.parametrize(
    "column, expected",
    [
        (
            BOARDING_PASS["validado"],
            {"sí": 1, "F": 0, "2": 2, "-128": -128, "128": None, "quizá": None},
        ),
        (PASSENGER["check_in"], {" 1": 1, "sí": None, "1.0": None}),
        (AUDIT_LOG["entidad_id"], {"+12": 12, "12.0": None}),
        (
            AIRLINE["codigo_iata"],
            {" ": " ", "": None, "\U0001f9f3" * 3: "\U0001f9f3" * 3, "AB  ": None},
        ),
        (
            FLIGHT["fecha"],
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2024": None,
                "2024-01-01 00:00:00": None,
            },
        ),
        (
            AUDIT_LOG["ts"],
            {
                "1000-01-01": datetime(1000, 1, 1),
                "0999-12-31": None,
                "2024-01-01 24:00:00": None,
                "2024-01-01\n": None,
            },
        ),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_parse_cell_enforces_declared_type(spark, column, expected):
    assert_parses(spark, lambda column_name: parse_cell(column_name, column), expected)


def test_match_key_ignores_only_case_accents_and_trailing_spaces(spark):
    equivalent_keys = ["PEÑA-Ü1", "pena-u1", "pen\N{COMBINING TILDE}a-ǘ1  "]
    distinct_keys = [" PENA-U1", "PENA-U1\t", "PENAU1"]
    assert len(set(evaluate(spark, match_key, equivalent_keys))) == 1
    assert len(
        set(evaluate(spark, match_key, equivalent_keys + distinct_keys))
    ) == 1 + len(distinct_keys)
    assert len(set(evaluate(spark, match_key, ["ΟΔΌΣ", "οδος"]))) == 1


@pytest.mark.parametrize(
    "left, right, same",
    [
        ("कि1", "का1", False),
        ("कु", "क", False),
        ("क्ष", "कष", False),
        ("กิ", "กี", False),
        ("กุ", "กู", False),
        ("한글", "\u1112\u1161\u11ab\u1100\u1173\u11af", True),
        ("가힣É", "\u1100\u1161히\u11c2e", True),
        ("한", "하", False),
        ("\u0995\u09cb", "\u0995\u09c7\u09be", True),
        ("\u0995\u09cb", "\u0995\u09c7", False),
        ("\uf900", "\u8c48", True),
        ("\u05e9\u05b8", "\u05e9", True),
    ],
)
def test_match_key_agrees_with_unicode_collation_for_non_latin_scripts(
    spark, left, right, same
):
    pair_df = create_local_df(spark, [(left, right)], "a string, b string")
    collation_match = collate("a", "UNICODE_CI_AI") == collate("b", "UNICODE_CI_AI")
    assert pair_df.select(
        match_key(col("a")) == match_key(col("b")), collation_match
    ).first() == (same, same)


def test_fingerprint_hashes_full_text(spark):
    assert (
        len(
            set(
                evaluate(
                    spark,
                    fingerprint,
                    ["x" * 70_000 + "a", "x" * 70_000 + "b", "", None],
                )
            )
        )
        == 4
    )


def test_concat_strict_propagates_nulls(spark):
    assert evaluate(
        spark, lambda value: concat_strict("Total: ", value), [7, None], "int"
    ) == ["Total: 7", None]


def test_percent_rounds_exact_value_half_up(spark):
    pairs_df = spark.range(200 * 200).select(
        (col("id") % 200).alias("n"), (floor(col("id") / 200) + 1).alias("d")
    )
    for numerator, denominator, actual in collect_tuples(
        pairs_df.select("n", "d", percent(col("n"), col("d")))
    ):
        assert actual == (Decimal(100 * numerator) / denominator).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )


def test_ratio_and_percent_handle_zero_and_negative_denominators(spark):
    assert evaluate(
        spark, lambda denominator: ratio(lit(23), denominator, 100), [0, -160], "int"
    ) == [None, Decimal("-14.38")]
    assert evaluate(
        spark, lambda denominator: percent(lit(23), denominator), [0, -160], "int"
    ) == [None, None]


@pytest.mark.usefixtures("spread_out")
def test_time_functions_ignore_session_time_zone(spark):
    dst_gap_ts = datetime(2024, 10, 6, 2, 20)
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59)
    slot_starts = evaluate(
        spark,
        lambda ts: slot_start(ts, 15 * MINUTE),
        [dst_gap_ts, pre_epoch_ts],
        "timestamp_ntz",
    )
    assert slot_starts == [datetime(2024, 10, 6, 2, 15), datetime(1969, 12, 31, 23, 45)]
    end_times = [dst_gap_ts + timedelta(seconds=seconds) for seconds in (7200, -119)]
    minutes = evaluate(
        spark,
        lambda end: elapsed(timestamp_literal(dst_gap_ts), end, MINUTE),
        end_times,
        "timestamp_ntz",
    )
    assert minutes == [120, -1]
