"""Helpers for checking span summaries against a regex-based reference implementation."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from hashlib import sha256
from random import Random

Rules = Mapping[str, tuple[str, Callable[[re.Match], bool]]]


def assert_spans_match_rules(
    summary: list[tuple], rows: list[tuple], rules: Rules
) -> None:
    """Assert that each summary row has the expected counts and digest and lists every span matched by ``rules``."""
    expected = []
    for doc_id, text in rows:
        matches = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in rules.items()
            for match in filter(is_valid, re.finditer(pattern, text or ""))
        ]
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(matches, key=lambda span: span[1])
        ]
        counts = (sum(span[0] == kind for span in matches) for kind in rules)
        expected.append(
            (doc_id, *counts, sha256(",".join(spans).encode()).hexdigest(), spans)
        )
    for actual_row, expected_row in zip(
        sorted(summary, key=str), sorted(expected, key=str), strict=True
    ):
        assert actual_row[:-1] == expected_row[:-1] and set(expected_row[-1]) <= set(
            actual_row[-1].split(",")
        )


def generate_concatenated_texts(
    fragments: list[str], count: int
) -> list[tuple[int, str]]:
    """Generate texts by joining random ``fragments`` without separators, producing adjacent and overlapping matches."""
    rng = Random(4)
    return [
        (1000 + n, "".join(rng.choices(fragments, k=rng.randint(1, 30))))
        for n in range(count)
    ]
