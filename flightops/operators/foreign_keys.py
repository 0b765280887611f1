"""Foreign key validation using joins against parent table ids.

No parent table gets a broadcast hint: Spark broadcasts those it estimates to be small, and hot keys are salted otherwise.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    isnotnull,
    isnull,
    posexplode,
)

from flightops.functions.measures import all_of, any_of, null_to_zero
from flightops.operators.batch import Batch
from flightops.operators.groups import union_all
from flightops.schema import ID, ColumnSpec, Schema
from flightops.sources.literals import create_local_df


def _parent_flag_name(name: str) -> str:
    return f"_has_{name}"


def look_up_parents(
    batch: Batch,
    keys: Iterable[ColumnSpec],
    parents: Mapping[str, DataFrame],
    df: DataFrame | None = None,
) -> DataFrame:
    """Add a flag per key to the batch, or to ``df`` derived from it, for ``has_valid_parents`` and ``is_dangling_key``."""
    df = batch.rows if df is None else df
    for key in keys:
        parent_ids_df = parents[key.parent].selectExpr(
            f"{ID} AS {key.name}", f"true AS {_parent_flag_name(key.name)}"
        )
        df = batch.look_up(df, parent_ids_df, key.name)
    return df


def has_valid_parents(keys: Iterable[ColumnSpec]) -> Column:
    """Check whether every foreign key is non-null and references an existing parent."""
    return all_of(isnotnull(_parent_flag_name(key.name)) for key in keys)


def is_dangling_key(name: str) -> Column:
    """Check whether the foreign key is non-null but has no matching parent."""
    return isnotnull(name) & isnull(_parent_flag_name(name))


@dataclass(frozen=True)
class OrphanRule:
    """A lenient check that flags rows with a dangling key in any of ``columns``. ``zero_is_unset`` treats 0 as null."""

    columns: tuple[str, ...] = ()
    zero_is_unset: bool = False

    def applies(self) -> Column:
        """Check whether the row is an orphan. Requires the flags added by ``look_up_parents``."""
        return any_of(
            (
                is_dangling_key(name) & (col(name) != 0)
                if self.zero_is_unset
                else is_dangling_key(name)
            )
            for name in self.columns
        )


def split_by_foreign_key_validity(
    df: DataFrame, keys: list[ColumnSpec], parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, invalid) by whether all their foreign keys reference an existing parent."""
    flagged_df = look_up_parents(Batch(df), keys, parents)
    return flagged_df.filter(has_valid_parents(keys)).select(
        *df.columns
    ), flagged_df.filter(~has_valid_parents(keys)).select(*df.columns)


def drop_orphans(
    df: DataFrame,
    keys: list[ColumnSpec],
    parents: Mapping[str, DataFrame],
    rule: OrphanRule,
) -> DataFrame:
    """Drop the rows that ``rule`` identifies as orphans."""
    flagged_df = look_up_parents(
        Batch(df), (key for key in keys if key.name in rule.columns), parents
    )
    return flagged_df.filter(~rule.applies()).select(*df.columns)


def aggregate_foreign_key_metrics(
    children: Mapping[str, DataFrame],
    schema: Schema,
    parents: Mapping[str, Mapping[str, DataFrame]],
    **metrics: Column,
) -> DataFrame:
    """Sum each metric over the distinct values of every declared foreign key, per ``tabla`` and ``columna``.

    A metric may reference the value (``id``), its row count (``rows``), and one flag per entry of ``parents`` that
    indicates whether those tables contain the id. Children and parents are aggregated together by id, so all keys
    share a single shuffle, and partial aggregation reduces a hot key to one row per task.
    """
    keys_by_parent = defaultdict(list)
    for spec in schema.values():
        for key in spec.foreign_keys:
            keys_by_parent[key.parent].append((spec.name, key.name))
    key_positions = {
        key: (parent_idx, slot)
        for parent_idx, keys in enumerate(keys_by_parent.values())
        for slot, key in enumerate(keys)
    }
    num_slots = max(map(len, keys_by_parent.values()))

    def unpivot_ids(
        df: DataFrame, positions: Mapping[str, tuple[int, int]]
    ) -> DataFrame:
        structs = (
            f"struct({parent_idx} AS parent, {slot} AS slot, {name} AS id)"
            for name, (parent_idx, slot) in positions.items()
        )
        return df.selectExpr(f"inline(array({', '.join(structs)}))")

    id_dfs = [
        unpivot_ids(
            children[table],
            {key.name: key_positions[table, key.name] for key in spec.foreign_keys},
        )
        for table, spec in schema.items()
        if spec.foreign_keys
    ]
    for slot, tables in enumerate(parents.values(), num_slots):
        id_dfs += [
            unpivot_ids(tables[name], {ID: (parent_idx, slot)})
            for parent_idx, name in enumerate(keys_by_parent)
        ]

    value_counts_df = (
        union_all(id_dfs)
        .groupBy("parent", ID)
        .agg(
            array(*(count_if(col("slot") == slot) for slot in range(num_slots))).alias(
                "counts"
            ),
            *(
                bool_or(col("slot") == slot).alias(flag)
                for slot, flag in enumerate(parents, num_slots)
            ),
        )
        .select("*", posexplode("counts").alias("slot", "rows"))
        .filter(col("rows") > 0)
    )
    totals_df = value_counts_df.groupBy("parent", "slot").agg(
        *(F.sum(expr).alias(name) for name, expr in metrics.items())
    )
    declared_keys_df = create_local_df(
        value_counts_df.sparkSession,
        ((*key, *position) for key, position in key_positions.items()),
        "tabla string, columna string, parent int, slot int",
    )
    metrics_df = declared_keys_df.join(totals_df, ["parent", "slot"], "left")
    return metrics_df.select(
        "tabla", "columna", *(null_to_zero(name).alias(name) for name in metrics)
    )
