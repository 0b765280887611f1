"""Tests for PII detection. All addresses and numbers are synthetic."""

import re

import pytest

from flightops.llm import pii, queries
from flightops.llm.spans import summarise_spans
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, sample_rows
from tests.llm.spans import assert_spans_match_rules, generate_concatenated_texts
from tests.support.tables import collect_tuples


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match):
    luhn_terms = (
        sum(divmod(digit * 2, 10)) if position % 2 else digit
        for position, digit in enumerate(extract_digits(match)[::-1])
    )
    return 12 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def summary(spark, rows):
    return collect_tuples(
        summarise_spans(pii.find_pii(documents(spark, rows)), pii.SEED_RULES)
    )


def detect_pii(spark, texts, **config_overrides):
    results = collect_tuples(
        pii.find_pii(
            documents(spark, enumerate(texts)), pii.BootstrapConfig(**config_overrides)
        )
    )
    learned_spans = (
        (texts[doc_id], span)
        for doc_id, spans in results
        for span in spans
        if not span["by_rule"]
    )
    return {
        text[span["start"] : span["end"]]: (span["kind"], round(span["confidence"], 3))
        for text, span in learned_spans
    }


def test_sample_spans_match_reference_rules(spark, sample_dir, only_spark_sql):
    rows = sample_rows(sample_dir)
    actual = collect_tuples(
        only_spark_sql(queries.personal_data_spans(spark, sample_dir))
    )
    assert_spans_match_rules(actual, rows, RULES)
    assert {row[0] for row in actual if row[-1]} <= {
        doc_id for doc_id, text in rows if re.search("[0-9]{3}|@", text)
    }


def test_edge_cases_and_adjacent_spans_match_reference_rules(spark):
    fragments = [
        *"0159..@@+ -()_aé\n\U0001f9f3",
        "4111 1111 1111 1111",
        "0255",
        "256",
        "10.0.0.1",
        "x@y.z",
        "+34 600 123",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (10, "a@b.c_d@e.f"),
        (10, "a@b.c_d@e.f"),
        (None, "1.2.3.99999999999"),
        *generate_concatenated_texts(fragments, 2000),
    ]
    assert_spans_match_rules(summary(spark, rows), rows, RULES)


def test_long_and_repetitive_texts_are_fully_scanned(spark):
    prefixes = [
        LONG_TEXT,
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000,
        "1." * 2 + "x" * 99,
        "1.1.1.1 " * 30_000,
    ]
    actual = sorted(
        summary(
            spark,
            [(n, f"{prefix} ana@example.org") for n, prefix in enumerate(prefixes)],
        )
    )
    assert [row[-1].rpartition(",")[2] for row in actual] == [
        f"email:{len(prefix) + 1}:{len(prefix) + 16}" for prefix in prefixes
    ]
    assert actual[-1][1:5] == (1, 30_000, 0, 0)


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("iterations", [1, 3])
def test_bootstrapping_iteratively_learns_new_formats_and_patterns(spark, iterations):
    texts = [f"Please ring me on +34 600 100 {n:03} today" for n in range(189)]
    texts += [
        f"RING ME ON 555-01{n:02}, or my spare mobile: 555-01{n:02}" for n in range(10)
    ] * 2
    texts += [
        f"ring me on 555-02{n:02}. A spare mobile 555-02{n:02}" for n in range(10)
    ]
    texts += ["His spare mobile (020) 7946 0018.", "We sold some 123456 units in 2024"]
    expected = {f"555-0{group}{n:02}": "phone" for group in (1, 2) for n in range(10)}
    expected |= {"(020) 7946 0018": "phone"} if iterations > 1 else {}
    actual = detect_pii(spark, texts, iterations=iterations)
    assert {value: kind for value, (kind, _) in actual.items()} == expected
    assert iterations > 1 or actual["555-0100"][1] == round(0.95 * 189 / (209 + 1), 3)


def test_shape_patterns_detect_adjacent_numbers_and_reject_invalid_values(spark):
    numbers = [str(4_000_000_000_000_000 + n) for n in range(400)]
    cards = [number for number in numbers if is_card([number])]
    phones = [f"+1 (200) 555-01{n:02}" for n in range(40)]
    invalid_card = next(number for number in numbers if number not in cards)
    texts = [
        *cards[4:],
        *phones[2:],
        f"{cards[0]} {cards[1]}",
        f"{phones[0]} 10.20.30.40",
        f"{phones[1]} {cards[2]}",
    ]
    texts += [
        invalid_card,
        f"{invalid_card} {cards[3]}",
        *(f"100.20.30.{n}" for n in range(10, 30)),
        "300.20.30.40",
    ]
    actual = {value: kind for value, (kind, _) in detect_pii(spark, texts).items()}
    assert actual == dict.fromkeys(cards[:4], "card") | dict.fromkeys(
        phones[:2], "phone"
    )


def test_duplicate_seeds_and_ambiguous_contexts_yield_no_learned_spans(spark):
    texts = ["write to ana@example.org"] * 50 + ["write to ana_1984"]
    texts += [
        f"see also {value}"
        for n in range(9)
        for value in (f"10.0.0.{n}", f"b{n}@example.org", f"table-{n}")
    ]
    assert detect_pii(spark, texts) == {}


def test_empty_input_returns_empty_output(spark):
    assert summary(spark, []) == []
