"""Looking at physical plans."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql.classic.dataframe import DataFrame

_UNSCALABLE_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)
# A window's specification opens with its partition columns; without any, it opens with a sort order or the frame.
_UNPARTITIONED_WINDOW = re.compile(
    r"windowspecdefinition\(([^,]* (ASC|DESC) NULLS|specifiedwindowframe)"
)


def get_physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def checked_checkpoints() -> Iterator[None]:
    """Apply ``assert_scalable`` to everything that is checkpointed in the block, which a result's plan would hide."""
    checkpoint = DataFrame.checkpoint

    def checking(rows: DataFrame) -> DataFrame:
        assert_scalable(get_physical_plan(rows))
        return checkpoint(rows)

    with patch.object(DataFrame, "checkpoint", checking):
        yield


def assert_scalable(plan: str) -> None:
    """No cross join, no Python stage, and no window that gathers a table in one task."""
    assert not _UNSCALABLE_OPERATORS.search(plan), plan
    assert not _UNPARTITIONED_WINDOW.search(plan), plan
