"""Data dictionary profiling. Each summary scans a table once and returns one row per table, column or key."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    col,
    count_if,
    inline,
    isnotnull,
    length,
    lit,
    shiftright,
    struct,
    unix_date,
    when,
)

from flightops.functions.measures import all_of, bit_mask, null_to_zero, ratio
from flightops.functions.text import fingerprint, match_key
from flightops.functions.times import MICROSECOND, slot
from flightops.operators.conform import named
from flightops.operators.foreign_keys import aggregate_foreign_key_metrics
from flightops.operators.groups import estimate_task_count, union_all
from flightops.schema import ID, NOW, ColumnSpec
from flightops.sources.literals import create_local_df
from flightops.storage import files
from flightops.storage.database import Snapshot, Tables

# Precision of each integer type, in decimal digits.
_PRECISION = {"bigint": 19, "int": 10, "tinyint": 3}
_KILOBYTE = 1024
_IDS_PER_TASK = 1_000_000


def get_row_counts(tables: Tables, names: Iterable[str]) -> DataFrame:
    """Return each table's name (``tabla``) and exact row count (``filas``)."""
    return union_all(
        tables[name].agg(lit(name).alias("tabla"), F.count("*").alias("filas"))
        for name in names
    )


def collect_row_counts(tables: Tables, names: Iterable[str]) -> dict[str, int]:
    """Return the same counts as ``get_row_counts`` in a dict, using a single job for all tables."""
    counts = dict.fromkeys(names, 0)
    labels_df = union_all(
        tables[name].select(lit(name).alias("tabla")) for name in counts
    )
    return counts | dict(labels_df.groupBy("tabla").count().collect())


def describe_tables(
    snapshot: Snapshot, names: Iterable[str] | None = None
) -> DataFrame:
    """Return the row count and storage size of the given tables (default: all declared tables).

    ``total_kb`` also includes the marker and checksum files stored alongside the data files.
    """
    spark, sizes = snapshot.spark, []
    for name, row_count in collect_row_counts(
        snapshot, names or snapshot.schema
    ).items():
        paths = [*snapshot.layouts[name].paths, *snapshot.layouts[name].patches]
        data_bytes = sum(files.data_bytes(spark, path) for path in paths)
        sizes.append(
            (
                name,
                row_count,
                data_bytes,
                sum(files.total_bytes(spark, path) for path in paths),
            )
        )
    kb_cols = (
        ratio(col(size), lit(_KILOBYTE)).cast("double").alias(f"{size}_kb")
        for size in ("datos", "total")
    )
    stats_df = create_local_df(
        spark, sizes, "tabla string, filas_aprox bigint, datos bigint, total bigint"
    )
    return stats_df.select("tabla", "filas_aprox", *kb_cols)


def describe_stored_columns(snapshot: Snapshot) -> DataFrame:
    """Return the row count, null count and maximum string length of every stored column, declared or not."""

    def profile_table(table: str) -> DataFrame:
        declared_columns = (
            snapshot.schema[table].columns if table in snapshot.schema else ()
        )
        key_roles = {column.name: _get_key_role(column) for column in declared_columns}
        profiles = (
            struct(
                lit(table).alias("tabla"),
                lit(name).alias("columna"),
                lit(position).alias("posicion"),
                lit(dtype).alias("tipo"),
                lit(name in key_roles).alias("declarada"),
                lit(key_roles.get(name)).cast("string").alias("tipo_clave"),
                F.count("*").alias("filas"),
                count_if(named(name).isNull()).alias("nulos"),
                F.max(length(named(name) if dtype == "string" else lit(None))).alias(
                    "longitud_observada"
                ),
            )
            for position, (name, dtype) in enumerate(snapshot[table].dtypes, 1)
        )
        return (
            snapshot[table]
            .agg(array(*profiles).alias("profiles"))
            .select(inline("profiles"))
        )

    return union_all(map(profile_table, snapshot))


def describe_columns(snapshot: Snapshot) -> DataFrame:
    """Return each declared column's type, default and key role, with its null count and maximum string length."""
    metadata_df = create_local_df(
        snapshot.spark,
        (
            (name, position, *_get_column_metadata(column))
            for name, spec in snapshot.schema.items()
            for position, column in enumerate(spec.columns, 1)
        ),
        "tabla string, posicion int, columna string, tipo_completo string, tipo_dato string, long_max int, "
        "precision_num int, permite_null string, valor_default string, tipo_clave string, extra string, "
        "comentario string",
    )

    def build_metrics(column: ColumnSpec) -> dict[str, str]:
        max_length = f"max(length({column.name}))" if column.is_text else "int(NULL)"
        return {
            "nulos": f"count(*) - count({column.name})",
            "longitud_observada": max_length,
        }

    stats_df = union_all(
        profile_columns(name, snapshot[name], spec.columns, build_metrics)
        for name, spec in snapshot.schema.items()
    )
    return stats_df.join(metadata_df, ["tabla", "columna"]).select(
        *metadata_df.columns, "nulos", "longitud_observada"
    )


def _get_key_role(column: ColumnSpec) -> str | None:
    if column.name == ID:
        return "PRI"
    if column.unique:
        return "UNI"
    return "MUL" if column.index or column.parent else None


def _get_column_metadata(column: ColumnSpec) -> tuple:
    extra = (
        "auto_increment"
        if column.name == ID
        else "DEFAULT_GENERATED" if column.default == NOW else None
    )
    return (
        column.name,
        column.declared,
        column.base_type,
        column.max_length,
        _PRECISION.get(column.base_type),
        "YES" if column.nullable else "NO",
        None if column.default is None else str(column.default),
        _get_key_role(column),
        extra,
        column.comment,
    )


def profile_columns(
    table: str,
    df: DataFrame,
    columns: Iterable[ColumnSpec],
    metrics_fn: Callable[[ColumnSpec], Mapping[str, str]],
) -> DataFrame:
    """Return ``tabla``, ``columna`` and the metrics for each column, computed in a single pass.

    ``metrics_fn`` returns a column's SQL aggregate expressions, keyed by output name.
    """

    def profile_expr(column: ColumnSpec) -> str:
        aggregates = ", ".join(
            f"{aggregate} AS {name}" for name, aggregate in metrics_fn(column).items()
        )
        return f"struct('{table}' AS tabla, '{column.name}' AS columna, {aggregates})"

    return df.selectExpr(
        f"array({', '.join(map(profile_expr, columns))}) AS profiles"
    ).select(inline("profiles"))


def describe_foreign_keys(snapshot: Snapshot) -> DataFrame:
    """Return each declared foreign key with its counts of orphan rows and distinct orphan values."""
    metadata_df = create_local_df(
        snapshot.spark,
        (
            (name, key.name, f"fk_{name}_{key.name}", key.parent, ID)
            for name, spec in snapshot.schema.items()
            for key in spec.foreign_keys
        ),
        "tabla string, columna string, nombre_constraint string, tabla_referenciada string, "
        "columna_referenciada string",
    )
    is_orphan = isnotnull(ID) & ~col("stored")
    orphan_counts_df = aggregate_foreign_key_metrics(
        snapshot,
        snapshot.schema,
        parents={"stored": snapshot},
        huerfanos=when(is_orphan, col("rows")),
        valores_huerfanos=when(is_orphan, 1),
    )
    return metadata_df.join(orphan_counts_df, ["tabla", "columna"])


def describe_indexes(snapshot: Snapshot) -> DataFrame:
    """Return one row per declared index column, with the index's distinct and duplicate counts on normalized keys."""
    indexes = [
        (name, index)
        for name, spec in snapshot.schema.items()
        for index in spec.indexes
    ]
    metadata_df = create_local_df(
        snapshot.spark,
        (
            (group_id, name, index.name, position, int(not index.unique), column)
            for group_id, (name, index) in enumerate(indexes)
            for position, column in enumerate(index.columns, 1)
        ),
        "number int, tabla string, nombre_indice string, secuencia int, no_unico int, columna string",
    )
    counts_df = _count_values(
        snapshot, [(name, index.columns) for name, index in indexes], match_key
    )
    return metadata_df.join(counts_df, "number", "left").select(
        *metadata_df.columns[1:],
        null_to_zero("different").alias("distintos"),
        null_to_zero(col("filled") - col("different")).alias("repetidos"),
    )


def compute_column_cardinality(snapshot: Snapshot) -> DataFrame:
    """Return exact row, null and distinct counts for each column. Strings are compared without normalization."""
    columns = [
        (name, column)
        for name, spec in snapshot.schema.items()
        for column in spec.names
    ]
    metadata_rows = ((group_id, *column) for group_id, column in enumerate(columns))
    metadata_df = create_local_df(
        snapshot.spark, metadata_rows, "number int, tabla string, columna string"
    )
    counts_df = _count_values(
        snapshot, [(name, (column,)) for name, column in columns], fingerprint
    )
    return metadata_df.join(counts_df, "number", "left").select(
        "tabla",
        "columna",
        null_to_zero("rows").alias("filas"),
        (null_to_zero("rows") - null_to_zero("filled")).alias("nulos"),
        null_to_zero("different").alias("distintos"),
    )


def _count_values(
    snapshot: Snapshot,
    column_groups: Sequence[tuple[str, Sequence[str]]],
    text_key_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return total (``rows``), non-null (``filled``) and distinct (``different``) counts per ``(table, columns)``.

    ``number`` is the group's position in ``column_groups``. Groups with the same type signature, such as a single
    numeric or a single string column, share a shuffle, so numbers are never cast to strings.
    """
    groups_by_signature = defaultdict(lambda: defaultdict(dict))
    for group_id, (table, names) in enumerate(column_groups):
        columns = [snapshot.schema[table][name] for name in names]
        groups_by_signature[tuple(column.is_text for column in columns)][table][
            group_id
        ] = columns

    count_dfs = []
    for signature, tables in groups_by_signature.items():
        values_df = union_all(
            _unpivot_column_groups(snapshot[table], groups, text_key_fn)
            for table, groups in tables.items()
        )
        count_dfs.append(_aggregate_value_counts(values_df, ends_in_text=signature[-1]))
    return (
        union_all(count_dfs)
        .groupBy("number")
        .agg(
            F.sum("count").alias("rows"),
            F.sum(when(col("complete"), col("count"))).alias("filled"),
            F.sum(when(col("complete"), col("different"))).alias("different"),
        )
    )


def _aggregate_value_counts(values_df: DataFrame, ends_in_text: bool) -> DataFrame:
    """Aggregate the output of ``_unpivot_column_groups`` into buckets.

    Each bucket has a row ``count``, a distinct count (``different``) and a no-nulls flag (``complete``).

    Numbers are bucketed into bigint bitmaps of 64 consecutive values. This is exact for any input, and shuffles far
    fewer rows when the values are dense, as generated ids are.
    """
    *leading_cols, last_col = values_df.columns
    bucket, distinct_count = col(last_col), lit(1)
    if not ends_in_text:
        bucket = shiftright(last_col, 6)
        distinct_count = bit_count(bit_or(bit_mask(col(last_col))))
    aggregates = F.count("*").alias("count"), distinct_count.alias("different")
    buckets_df = values_df.groupBy(*leading_cols, bucket.alias("group")).agg(
        *aggregates
    )
    all_non_null = all_of(map(isnotnull, [*leading_cols, "group"])).alias("complete")
    return buckets_df.select("number", all_non_null, "count", "different")


def _unpivot_column_groups(
    df: DataFrame,
    groups: Mapping[int, Sequence[ColumnSpec]],
    text_key_fn: Callable[[Column], Column],
) -> DataFrame:
    """Unpivot to one row per input row and group, with the group id (``number``) and values as text keys or bigints."""
    converters = {
        "string": text_key_fn,
        "date": unix_date,
        "timestamp_ntz": lambda ts: slot(ts, MICROSECOND),
    }
    column_types = {
        column.name: column.spark_type
        for columns in groups.values()
        for column in columns
    }
    converted = {
        name: converters[dtype](col(name))
        for name, dtype in column_types.items()
        if dtype in converters
    }

    def struct_expr(group_id: int, columns: Sequence[ColumnSpec]) -> str:
        values = (
            column.name if column.is_text else f"bigint({column.name})"
            for column in columns
        )
        fields = ", ".join(
            f"{value} AS value{position}" for position, value in enumerate(values)
        )
        return f"struct({group_id} AS number, {fields})"

    return df.withColumns(converted).selectExpr(
        f"inline(array({', '.join(starmap(struct_expr, groups.items()))}))"
    )


def compute_totals(snapshot: Snapshot) -> DataFrame:
    """Return a single row with counts of tables, columns, foreign keys, distinct index names, rows and orphans."""
    specs = snapshot.schema.values()
    schema_counts = {
        "tablas": len(specs),
        "columnas": sum(len(spec.columns) for spec in specs),
        "referencias": sum(len(spec.foreign_keys) for spec in specs),
        "indices": len({index.name for spec in specs for index in spec.indexes}),
    }
    stats_df = union_all(
        [get_row_counts(snapshot, snapshot.schema), describe_foreign_keys(snapshot)]
    )
    return stats_df.agg(
        *(
            lit(count).cast("bigint").alias(name)
            for name, count in schema_counts.items()
        ),
        *(null_to_zero(F.sum(name)).alias(name) for name in ("filas", "huerfanos")),
    )


def growth(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the row count, distinct id count, new row count and maximum id for each table in ``after``.

    A row is new if its id is not in ``before``. Use this to check whether a load dropped or duplicated rows. Ids from
    both snapshots go through a single aggregation whose partition count scales with the data to bound task size.
    """

    def select_ids(snapshot: Snapshot, old: bool) -> DataFrame:
        id_dfs = (
            snapshot[name].select(lit(index).alias("number"), ID)
            for index, name in enumerate(after.schema)
        )
        return union_all(id_dfs).withColumn("old", lit(old))

    all_ids_df = select_ids(after, old=False).union(
        select_ids(before, old=True).filter(isnotnull(ID))
    )
    id_counts_df = (
        all_ids_df.repartition(
            estimate_task_count(after.spark, all_ids_df.count(), _IDS_PER_TASK),
            "number",
            ID,
        )
        .groupBy("number", ID)
        .agg(count_if(~col("old")).alias("count"), bool_or("old").alias("old"))
        .filter(col("count") > 0)
    )
    stats_df = id_counts_df.groupBy("number").agg(
        F.sum("count").alias("filas"),
        F.count("*").alias("ids_distintos"),
        F.sum(when(~col("old"), col("count"))).alias("filas_nuevas"),
        F.max(ID).alias("id_maximo"),
    )
    metadata_df = create_local_df(
        after.spark, enumerate(after.schema), "number int, tabla string"
    )
    growth_df = metadata_df.join(stats_df, "number", "left").drop("number")
    return growth_df.fillna(0, ["filas", "ids_distintos", "filas_nuevas"])
