"""Utilities for the text spans reported by the PII and secret scanners.

A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``by_rule`` flag that distinguishes
rule matches from inferred spans. A document's spans are sorted by start, then by kind in rule order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from flightops.llm.documents import ID


def summarise_spans(spans_df: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Return each document's span count per rule, a SHA-256 of its rule-based spans, and all spans as a string."""
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = sha2(_format_spans(rule_spans), 256).alias("base_sha256")
    return spans_df.select(
        ID, *map(count_spans, kinds), digest, _format_spans(col("spans")).alias("spans")
    )


def _format_spans(spans: Column) -> Column:
    formatted_spans = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted_spans, ",")
