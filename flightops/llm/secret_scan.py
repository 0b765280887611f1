"""Finding secrets: rules for the well-known forms, and guess costs for whatever stands where a credential would.

Any value after a credential's name, in a URL's user part or in an authorisation header is priced by ``Guesser``.
Stand-ins such as ``changeme`` or ``xxxxxxxx`` cost next to nothing and are left alone. The rest are reported, as
``weak`` or ``strong``. It is one scan, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightops.llm.documents import ID, TEXT, text_or_empty
from flightops.llm.guess_cost import GuessCostEstimator

_IGNORE_CASE_FLAGS = re.ASCII | re.IGNORECASE


class Rule(NamedTuple):
    """The leftmost, non-overlapping matches of ``pattern`` whose ``value`` has at least ``min_length`` characters."""

    pattern: re.Pattern
    min_length: int = 0


RULES = {
    "assign": Rule(
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[\w+/.=-]+)""",
            _IGNORE_CASE_FLAGS,
        ),
        min_length=12,
    ),
    "access": Rule(re.compile("(?P<value>AKIA[A-Z0-9]{14,})")),
    "hex": Rule(re.compile("(?P<value>[0-9a-f]{16,})")),
}

_CREDENTIAL_NAMES = "pass(?:word|wd|phrase|code)|pwd|secret|token|(?:api|access|secret|private)[_-]?key|credentials?"
_QUOTED_VALUE = r"""(?P<quote>["'])(?P<value>(?:(?!(?P=quote)).)++)(?P=quote)"""
_UNQUOTED_VALUE = r"""(?P<value>[^\s"',;]++)"""
_NOT_PROSE = re.compile(r"[0-9#$%&*+=@^_~]|[!?]\w")
_CREDENTIAL_CONTEXTS = [
    re.compile(pattern, _IGNORE_CASE_FLAGS)
    for pattern in (
        *(
            rf"""(?:{_CREDENTIAL_NAMES})(?:["']?[ \t]*+(?:=>|:=|[:=])|[ \t]is\b:?)[ \t]*+{value}"""
            for value in (_QUOTED_VALUE, _UNQUOTED_VALUE)
        ),
        rf"(?:--(?:{_CREDENTIAL_NAMES})|\bbearer|authorization: *basic) +{_UNQUOTED_VALUE}",
        r"://[^\s:/@]*+:(?P<value>[^\s/@]++)@",
    )
]
# A text without any of these holds no credential context.
_PREFILTER_KEYWORDS = (
    b"pass",
    b"pwd",
    b"secret",
    b"token",
    b"key",
    b"credential",
    b"bearer",
    b"authorization",
    b"://",
)
# A reference to a secret that is kept elsewhere: a variable, a template field or a call.
_REFERENCE = re.compile(r"\$[{(A-Z_][^a-z]*$|\$\{|<.*>$|\{|%\(|[A-Za-z_][\w.]*[(\[]")

_RESULT_SCHEMA = f"{ID} bigint, spans array<struct<kind: string, start: bigint, end: bigint, by_rule: boolean, guess_cost: double>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    by_rule: bool
    guess_cost: float | None = None


@dataclass(frozen=True)
class SecretScanner:
    """Values in credential contexts count from ``min_cost`` log10 guesses, and as strong from ``strong_cost``."""

    min_cost: float = 2.5
    strong_cost: float = 10.0
    guesser: GuessCostEstimator = field(default_factory=GuessCostEstimator)

    def scan(self, text: str) -> list[Span]:
        """The spans of the rules and of the priced values. Only the latter never overlap each other."""
        return sorted(
            [*_find_rule_spans(text), *self._priced(text)], key=lambda span: span.start
        )

    def _priced(self, text: str) -> Iterator[Span]:
        last_end = 0
        for start, end in sorted(_find_credential_values(text)):
            if start >= last_end:
                cost = self.guesser.cost(text[start:end])
                last_end = end
                if cost >= self.min_cost:
                    yield Span(
                        "strong" if cost >= self.strong_cost else "weak",
                        start,
                        end,
                        False,
                        cost,
                    )


def _find_rule_spans(text: str) -> Iterator[Span]:
    for kind, rule in RULES.items():
        for found in rule.pattern.finditer(text):
            if len(found["value"]) >= rule.min_length:
                yield Span(kind, *found.span(), True)


def _find_credential_values(text: str) -> Iterator[tuple[int, int]]:
    """Without quotes, a value of letters alone is taken for prose, and closing punctuation is not part of it."""
    if any(map(text.encode().lower().__contains__, _PREFILTER_KEYWORDS)):
        for found in (
            found
            for context in _CREDENTIAL_CONTEXTS
            for found in context.finditer(text)
        ):
            is_bare = found.end("value") == found.end()
            value = found["value"].rstrip(".:)") if is_bare else found["value"]
            if (_NOT_PROSE.search(value) or not is_bare) and not _REFERENCE.match(
                value
            ):
                yield found.start("value"), found.start("value") + len(value)


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Per row: ``doc_id`` and the ``spans`` in its whole text, however long.

    A rule's span is its whole match. A priced span is the value alone, with its ``guess_cost`` in log10 guesses, and
    follows a rule's span of the same start. Null and empty texts have no spans. Repeated rows each get a row, ids may
    be null, and no rows give no rows.
    """
    result = StructType.fromDDL(_RESULT_SCHEMA)
    schema = to_arrow_schema(result)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [batch[ID], [scanner.scan(text.as_py()) for text in batch[TEXT]]],
                schema=schema,
            )

    return docs.select(col(ID).cast("bigint"), text_or_empty().alias(TEXT)).mapInArrow(
        scan, result
    )
