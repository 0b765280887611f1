"""Database repairs for orphan rows and for duplicates created by repeated loads.

Each repair runs in a single transaction. Affected rows are identified on narrow projections, and only the files that
contain them are rewritten. Removed rows are saved to separate quarantine tables.
"""

from __future__ import annotations

from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from flightops.airport import BAG, BOARDING, FLIGHT, TICKET
from flightops.dictionary.profile import describe_foreign_keys
from flightops.operators.batch import skew_aware_join
from flightops.operators.groups import KeyDistribution, union_all, with_group_minimum
from flightops.schema import ID, ColumnSpec, TableSpec
from flightops.session import map_in_parallel
from flightops.storage.database import Database, Tables, Transaction
from flightops.storage.scratch import checkpoint_to_parquet

ORPHANED = "huerfana"
DRAGGED = "arrastrada"
UNLINKED = "desvinculada"
REMOVED, REPOINTED = "eliminada", "redirigida"


class RepairError(RuntimeError):
    """Raised when the repaired tables fail validation and are not committed."""


def quarantine_orphans(database: Database) -> DataFrame:
    """Restore referential integrity and return the action taken for each removed or updated row.

    A row is moved to ``huerfanas_<table>`` if a required foreign key references a missing row (``huerfana``) or a
    removed one (``arrastrada``). A nullable foreign key is set to null instead (``desvinculada``). ``columna`` is the
    first violating key, and ``valor`` is the id it referenced.
    """
    with database.transaction() as txn:
        schema, findings = txn.before.schema, {}
        child_tables = {table for table, spec in schema.items() if spec.foreign_keys}
        dependencies = {
            table: child_tables & {key.parent for key in schema[table].foreign_keys}
            for table in sorted(child_tables)
        }

        def check_table(table: str) -> None:
            findings[table] = checkpoint_to_parquet(
                _find_orphans(txn.before, schema[table], findings)
            )

        map_in_parallel(
            check_table,
            TopologicalSorter(dependencies).static_order(),
            after=dependencies,
        )
        map_in_parallel(
            lambda table: _remove_orphans(txn, schema[table], findings[table]), findings
        )
        if (
            unresolved := describe_foreign_keys(txn.after)
            .filter("huerfanos > 0")
            .collect()
        ):
            raise RepairError(
                f"still unresolved: {', '.join(key.nombre_constraint for key in unresolved)}"
            )
    return _union_findings(findings).drop("unlinked")


def _find_orphans(
    tables: Tables, spec: TableSpec, findings: dict[str, DataFrame]
) -> DataFrame:
    """Return each affected row's id, its first foreign key violation, and all keys to set to null (``unlinked``)."""
    foreign_keys = spec.foreign_keys
    df = tables[spec.name].select(ID, *(key.name for key in foreign_keys))
    for key in foreign_keys:
        dangling_values = _find_dangling_values(
            tables, spec.name, key, findings.get(key.parent)
        )
        df = skew_aware_join(df, dangling_values, key.name, ID, "left")

    violation_exprs = (
        when(
            col(f"_{key.name}") == action,
            struct(lit(action), lit(key.name), col(key.name).alias("id")),
        )
        for action in (ORPHANED, DRAGGED, UNLINKED)
        for key in foreign_keys
    )
    first_violation = coalesce(*violation_exprs).cast(
        "struct<accion: string, columna: string, valor: bigint>"
    )
    unlinked_keys = array(
        *(when(col(f"_{key.name}") == UNLINKED, key.name) for key in foreign_keys)
    )
    violations_df = df.select(
        ID, first_violation.alias("first"), unlinked_keys.alias("unlinked")
    ).filter(isnotnull("first"))
    return violations_df.select(ID, "first.*", "unlinked")


def _find_dangling_values(
    tables: Tables, table: str, key: ColumnSpec, parent_findings: DataFrame | None
) -> DataFrame:
    """Return the distinct foreign key values whose parent is missing or removed, with the action in ``_<key>``."""
    referenced_ids = tables[table].select(col(key.name).alias(ID)).dropna().distinct()
    dangling_values = referenced_ids.join(
        tables[key.parent], ID, "left_anti"
    ).withColumn("accion", lit(ORPHANED))
    if parent_findings is not None:
        dangling_values = dangling_values.union(
            parent_findings.filter(col("accion") != UNLINKED).select(ID, lit(DRAGGED))
        )
    action = lit(UNLINKED) if key.nullable else col("accion")
    return checkpoint_to_parquet(
        dangling_values.select(col(ID).alias(key.name), action.alias(f"_{key.name}"))
    )


def _remove_orphans(txn: Transaction, spec: TableSpec, findings: DataFrame) -> None:
    is_removed = col("accion") != UNLINKED

    def apply_repairs(df: DataFrame) -> DataFrame:
        retained_df = df.join(findings, ID, "left").filter(
            isnull("accion") | ~is_removed
        )
        nullable_keys = (key.name for key in spec.foreign_keys if key.nullable)
        return retained_df.withColumns(
            {
                n: when(array_contains("unlinked", n), None).otherwise(col(n))
                for n in nullable_keys
            }
        )

    if not (removed_df := findings.filter(is_removed).drop("unlinked")).isEmpty():
        txn.append(f"huerfanas_{spec.name}", txn.before[spec.name].join(removed_df, ID))
    txn.update(spec.name, findings.select(ID), apply_repairs)


def remove_double_loads(database: Database) -> DataFrame:
    """Deduplicate flights and boardings, and return each removed or updated row.

    Rows are duplicates if they differ only in id and creation timestamp; the lowest id is retained. References to a
    removed flight are remapped to the retained one (``redirigida``) before boardings are compared. Removed rows
    (``eliminada``) are moved to ``duplicados_<table>`` with the retained row's id in ``conservado_id``.
    """
    with database.transaction() as txn:
        tables, schema = txn.before, txn.before.schema
        duplicate_flights = _quarantine_duplicates(
            txn, schema[FLIGHT.name], tables[FLIGHT.name]
        )
        id_mapping = duplicate_flights.select(
            col(ID).alias("vuelo_id"), col("conservado_id").alias("_kept_flight")
        )
        duplicate_boardings = _quarantine_duplicates(
            txn,
            schema[BOARDING.name],
            _remap_flight_ids(tables[BOARDING.name], id_mapping),
        )

        def repair_child_table(table: str) -> DataFrame:
            duplicate_ids = duplicate_boardings.select(ID).filter(
                lit(table == BOARDING.name)
            )
            updated_df = checkpoint_to_parquet(
                _remap_flight_ids(
                    tables[table].select(ID, "vuelo_id"), id_mapping, "inner"
                ).join(duplicate_ids, ID, "anti")
            )
            affected_ids = updated_df.select(ID).union(duplicate_ids)
            txn.update(
                table,
                affected_ids,
                lambda df: _remap_flight_ids(df, id_mapping).join(
                    duplicate_ids, ID, "anti"
                ),
            )
            return updated_df

        txn.delete(FLIGHT.name, duplicate_flights.select(ID))
        remapped_df = _union_findings(
            map_in_parallel(repair_child_table, (TICKET.name, BAG.name, BOARDING.name))
        )
    removed_df = _union_findings(
        {
            FLIGHT.name: duplicate_flights.withColumn("vuelo_id", col("conservado_id")),
            BOARDING.name: duplicate_boardings,
        }
    )
    findings = union_all(
        [
            removed_df.withColumn("accion", lit(REMOVED)),
            remapped_df.withColumn("accion", lit(REPOINTED)),
        ]
    )
    return findings.select("tabla", ID, "accion", "conservado_id", "vuelo_id")


def _remap_flight_ids(
    df: DataFrame, id_mapping: DataFrame, how: str = "left"
) -> DataFrame:
    joined_df = skew_aware_join(df, id_mapping, "vuelo_id", ID, how)
    return joined_df.withColumn(
        "vuelo_id", coalesce("_kept_flight", "vuelo_id")
    ).select(*df.columns)


def _quarantine_duplicates(
    txn: Transaction, spec: TableSpec, df: DataFrame
) -> DataFrame:
    """Append duplicates to the quarantine table and return them, with each group's lowest id as ``conservado_id``."""
    key_distribution = KeyDistribution.measure(
        df, [column.name for column in spec.cells if column.name != ID]
    )
    duplicates = checkpoint_to_parquet(
        with_group_minimum(df, key_distribution, ID, conservado_id=col(ID)).filter(
            f"{ID} > conservado_id"
        )
    )
    if not duplicates.isEmpty():
        txn.append(f"duplicados_{spec.name}", duplicates)
    return duplicates


def _union_findings(findings: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(lit(table).alias("tabla"), "*") for table, df in findings.items()
    )
