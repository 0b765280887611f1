import pytest

from flightops import open_tables
from flightops.airport import SCHEMA
from flightops.dictionary import profile
from flightops.operators.groups import union_all
from tests.support.tables import row, collect_tuples, write_tables


def test_declared_schema_is_complete():
    specs = SCHEMA.values()
    assert len(specs) == 12
    assert sum(len(spec.columns) for spec in specs) == 81
    assert sum(len(spec.cells) for spec in specs) == 71
    assert sum(len(spec.foreign_keys) for spec in specs) == 15
    assert sum(len(index.columns) for spec in specs for index in spec.indexes) == 38


def test_cardinality_of_consecutive_integers_is_exact_and_uses_few_groups(
    spark, tmp_path, monkeypatch
):
    union_dfs = []
    monkeypatch.setattr(
        profile,
        "union_all",
        lambda dfs: union_dfs.append(union_all(dfs)) or union_dfs[-1],
    )
    ids = [*range(-3200, 3200), -1, 0, 63, 64, -(2**63), 2**63 - 1, 2**40, None]
    tables = open_tables(
        spark, write_tables(tmp_path, {"terminal": [row("terminal", n) for n in ids]})
    )
    assert ("terminal", "id", 6408, 1, 6403) in collect_tuples(
        profile.compute_column_cardinality(tables)
    )
    assert union_dfs[-1].count() < len(ids) / 50
