"""Password strength estimation by minimum-cost segmentation into patterns that an attacker would try first.

Segments are dictionary words, dates, repeats, keyboard walks and brute-force spans, following Wheeler, "zxcvbn:
low-budget password strength estimation", 2016. Costs are log10 guess counts, so they are additive, and dynamic
programming over the positions finds the minimum-cost segmentation in time linear in the input length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from math import log10
from typing import NamedTuple

# Common passwords and words, roughly in the order an attacker would try them.
COMMON_WORDS = """
    password secret admin welcome login letmein test user root guest default master change changeme pass token key
    love hello dragon monkey shadow sunshine princess football baseball iloveyou superman batman trustno access
    freedom computer internet server system database service account private public local demo sample example dummy
    your my the here new old super top spring summer autumn winter january february march april may june july august
    september october november december red blue green black white orange apple banana coffee flower tiger horse
    battery staple correct michael daniel thomas jessica maria charlie
""".split()
# US keyboard rows, unshifted and shifted. Each row is offset by half a key from the one above.
_KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEYBOARD_ROWS, _SHIFTED_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_DIRECTIONS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
# Map uppercase letters and leetspeak substitutions to lowercase letters.
_LEET_TRANSLATION = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ@431!05$7", "abcdefghijklmnopqrstuvwxyzaaeiiosst"
)

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_ANY_YEAR = "(?:19|20)?[0-9]{2}"
_DATES = [
    (re.compile(f"(?=({'[-/.]?'.join(parts)}))"), log10(guesses))
    for parts, guesses in [
        ([_YEAR], 100),
        ([_DAY, _MONTH, _ANY_YEAR], 36_500),
        ([_MONTH, _DAY, _ANY_YEAR], 36_500),
        ([_ANY_YEAR, _MONTH, _DAY], 36_500),
    ]
]
_REPEAT = re.compile(r"(.{1,16}?)\1++", re.DOTALL)

BRUTE_FORCE_COST = 1.0
SEGMENT_COST = log10(5)
_MIN_WALK_LENGTH = 3


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    cost: float


class GuessCostEstimator:
    """Estimates guess costs, assuming an attacker who tries ``words`` in the given order."""

    def __init__(self, words: Iterable[str] = COMMON_WORDS):
        normalized_words = dict.fromkeys(
            word.translate(_LEET_TRANSLATION) for word in words
        )
        self._ranks = {word: rank for rank, word in enumerate(normalized_words, 1)}
        self._lengths = sorted(set(map(len, normalized_words)) - {0})

    def cost(self, value: str) -> float:
        """Return the log10 guess count for ``value``.

        Sums the segment costs and, for each segment after the first, the cost of choosing among the five kinds.
        """
        segments = self.segment(value)
        return sum(segment.cost for segment in segments) + SEGMENT_COST * max(
            len(segments) - 1, 0
        )

    def segment(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of ``value``, from left to right."""
        segments_by_end = defaultdict(list)
        for segment in self.patterns(value):
            segments_by_end[segment.end].append(segment)
        # Track each prefix's minimum cost and last segment, and the best start so far for a brute-force span.
        min_costs = [0.0]
        last_segments = [None]
        span_start = 0
        for end in range(1, len(value) + 1):
            if min_costs[end - 1] < min_costs[span_start] + BRUTE_FORCE_COST * (
                end - 1 - span_start
            ):
                span_start = end - 1
            span = Segment(
                "brute force", span_start, end, BRUTE_FORCE_COST * (end - span_start)
            )
            best = min(
                [*segments_by_end[end], span],
                key=lambda segment: min_costs[segment.start] + segment.cost,
            )
            min_costs.append(min_costs[best.start] + best.cost + SEGMENT_COST)
            last_segments.append(best)
        segments, segment = [], last_segments[-1]
        while segment:
            segments.append(segment)
            segment = last_segments[segment.start]
        return segments[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Find all dictionary words, dates, repeats and keyboard walks in ``value``. Matches may overlap."""
        return chain(
            self._words(value),
            _find_dates(value),
            self._repeats(value),
            _find_keyboard_walks(value),
        )

    def _words(self, value: str) -> Iterator[Segment]:
        """Yield dictionary matches.

        The guess count is the word's rank, doubled for each uppercase letter or leetspeak substitution, or doubled
        only once if the whole word is uppercase.
        """
        normalized = value.translate(_LEET_TRANSLATION)
        for length in self._lengths:
            for start in range(len(value) - length + 1):
                if rank := self._ranks.get(word := normalized[start : start + length]):
                    original = value[start : start + length]
                    substitutions = (
                        1
                        if original == word.upper()
                        else sum(map(str.__ne__, original, word))
                    )
                    yield Segment(
                        "word", start, start + length, log10(rank << substitutions)
                    )

    def _repeats(self, value: str) -> Iterator[Segment]:
        for match in _REPEAT.finditer(value):
            yield Segment(
                "repeat",
                *match.span(),
                self.cost(match[1]) + log10(len(match[0]) // len(match[1])),
            )


def _find_dates(value: str) -> Iterator[Segment]:
    return (
        Segment("date", *match.span(1), cost)
        for pattern, cost in _DATES
        for match in pattern.finditer(value)
    )


def _find_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of adjacent keys, scored by the choice of starting key, length and direction of each straight run."""
    start = 0
    for is_walk, run in groupby(
        (_get_key_direction(*keys) for keys in pairwise(value)),
        key=_DIRECTIONS.__contains__,
    ):
        moves = list(run)
        if is_walk and len(moves) + 1 >= _MIN_WALK_LENGTH:
            num_straight_runs = len(list(groupby(moves)))
            cost = log10(len(_KEY_POSITIONS) * len(moves)) + num_straight_runs * log10(
                len(_DIRECTIONS)
            )
            yield Segment("walk", start, start + len(moves) + 1, cost)
        start += len(moves)


def _get_key_direction(key: str, next_key: str) -> tuple[int, int] | None:
    if key not in _KEY_POSITIONS or next_key not in _KEY_POSITIONS:
        return None
    return (
        _KEY_POSITIONS[next_key][0] - _KEY_POSITIONS[key][0],
        _KEY_POSITIONS[next_key][1] - _KEY_POSITIONS[key][1],
    )
