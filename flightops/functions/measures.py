"""Column expressions for percentages, value bands and boolean conditions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two integers or two intervals, truncating the quotient toward zero."""
    return call_function("div", dividend, divisor)


def ratio(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """Return ``scale * numerator / denominator`` to two decimal places, or null if ``denominator`` is 0.

    Ties round away from zero. Uses decimals because doubles would round 23 / 160 to 14.37% instead of 14.38%.
    """
    return F.round(
        try_divide(
            numerator.cast("decimal(19,0)") * scale, denominator.cast("decimal(19,0)")
        ),
        2,
    )


def percent(numerator: Column, denominator: Column) -> Column:
    """Return a percentage rounded with decimal arithmetic, or null unless ``denominator`` is positive."""
    return when(denominator > 0, ratio(numerator, denominator, scale=100))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0, e.g. for the count of an unmatched row in an outer join."""
    return coalesce(value, lit(0))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


@dataclass(frozen=True)
class Bands:
    """Labelled value ranges. ``steps`` holds (lower bound, label) pairs in descending order."""

    steps: tuple[tuple[int | Decimal, str], ...]
    otherwise: str

    def label(self, value: Column) -> Column:
        """Return the label of the first lower bound that ``value`` meets, or ``otherwise`` for null or no match."""
        labels = (when(value >= lit(bound), label) for bound, label in self.steps)
        return coalesce(*labels, lit(self.otherwise))

    def sql(self, value: str) -> str:
        """Return the Spark SQL equivalent of ``label``, for use in SQL function bodies."""
        cases = " ".join(
            f"WHEN {value} >= {bound} THEN '{label}'" for bound, label in self.steps
        )
        return f"CASE {cases} ELSE '{self.otherwise}' END"


def bit_mask(position: Column) -> Column:
    """Return a bigint with a single bit set, at the index given by the lowest six bits of ``position``."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
    )
