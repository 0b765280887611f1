"""All keys and passwords here are made up for the tests."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightops.llm import queries, secret_scan
from flightops.llm.guess_cost import BRUTE_FORCE_COST, SEGMENT_COST, GuessCostEstimator
from flightops.llm.spans import summarise_spans
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, sample_rows
from tests.llm.spans import assert_spans_match_rules, generate_concatenated_texts
from tests.support.tables import collect_tuples

RULES = {
    "assign": (
        r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def summary(spark, rows):
    return collect_tuples(
        summarise_spans(
            secret_scan.find_secrets(documents(spark, rows)), secret_scan.RULES
        )
    )


def test_sample_spans_match_rules_and_clean_texts_are_not_flagged(spark, sample_dir):
    actual = collect_tuples(queries.secret_spans(spark, sample_dir))
    assert_spans_match_rules(actual, sample_rows(sample_dir), RULES)
    assert all(bool(row[-1]) == any(row[1:4]) for row in actual)


def test_edge_cases_and_adjacent_spans_match_rules(spark):
    fragments = [
        *"\"' :=\né\U0001f9f3",
        "ToKen",
        "toKen",
        "api_key=",
        "apikey",
        "AKIA",
        "0123abcd",
        "ZZ99ZZ9",
        "secret:",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (10, f"{LONG_TEXT} AKIA{'Q' * 14}"),
        *generate_concatenated_texts(fragments, 3000),
    ]
    assert_spans_match_rules(summary(spark, rows), rows, RULES)
    assert summary(spark, []) == []


@pytest.mark.parametrize(
    "text, expected",
    [
        ("pwd = 'k9#Lq!v2Xz@p'", [("strong", "k9#Lq!v2Xz@p")]),
        ("The password is Summer2024!, remember.", [("weak", "Summer2024!")]),
        (
            "db://app:r8Tq2zLw5mKv@host/x --password hunter2",
            [("strong", "r8Tq2zLw5mKv"), ("weak", "hunter2")],
        ),
        ("password=madeUpValue42!and$more", [("strong", "madeUpValue42!and$more")]),
        ("password=qwerty123456", [("weak", "qwerty123456")]),
        (
            'password: "changeme", token: "xxxxxxxx", secret = "${VAULT}", pwd=<yours> pwd=env[2]',
            [],
        ),
        ("The secret is patience. A token: something small.", []),
    ],
)
def test_classifies_credential_values_by_strength(text, expected):
    spans = secret_scan.SecretScanner().scan(text)
    assert [
        (span.kind, text[span.start : span.end]) for span in spans if not span.by_rule
    ] == expected


@pytest.mark.parametrize(
    "unit", ["password=", "pwd:", "pwd='", "token ", "://a:", "a1", "pwd=1."]
)
def test_scans_repetitive_input_in_linear_time(unit):
    assert (
        secret_scan.SecretScanner().scan(f"{unit * 30_000}\nAKIA{'Q' * 14}")[-1].kind
        == "access"
    )


def test_splits_password_into_minimum_cost_segments():
    password = "Dr4gon1987-03-14qwertyabababab#8%k"
    assert [
        (segment.kind, password[segment.start : segment.end])
        for segment in GuessCostEstimator().segment(password)
    ] == [
        ("word", "Dr4gon"),
        ("date", "1987-03-14"),
        ("walk", "qwerty"),
        ("repeat", "abababab"),
        ("brute force", "#8%k"),
    ]
    assert GuessCostEstimator().cost("") == 0 and GuessCostEstimator(["zorblax"]).cost(
        "zorblax"
    ) == 0 < GuessCostEstimator().cost("zorblax")


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["pass", "word", "my", "1999", "0312", "asdf", "aa", "Z", "7", "!"]
        ),
        max_size=8,
    )
)
def test_segmentation_cost_is_minimal(parts):
    password = "".join(parts)
    estimator = GuessCostEstimator()
    patterns = list(estimator.patterns(password))

    @cache
    def min_cost(start):
        candidates = [
            (end, BRUTE_FORCE_COST * (end - start))
            for end in range(start + 1, len(password) + 1)
        ]
        candidates += [
            (segment.end, segment.cost)
            for segment in patterns
            if segment.start == start
        ]
        return min(
            (
                cost + SEGMENT_COST * (start > 0) + min_cost(end)
                for end, cost in candidates
            ),
            default=0,
        )

    assert estimator.cost(password) == pytest.approx(min_cost(0))
