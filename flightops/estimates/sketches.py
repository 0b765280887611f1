"""Approximate distinct counts, quantiles and heavy hitters. Every row is scanned, but only sketches are shuffled."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from flightops.dictionary.profile import profile_columns
from flightops.functions.times import MINUTE, elapsed, month_label
from flightops.operators.groups import union_all
from flightops.reports.common import ROUTE, flights
from flightops.reports.demand import ALL_MONTHS
from flightops.schema import ColumnSpec
from flightops.storage.database import Snapshot, Tables

# 2^14 registers give a standard error of 0.8% in at most 16 KB; small sets are nearly exact and much smaller.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Counters per frequent-items sketch. The count error is at most 3.5 / MAX_TRACKED_KEYS of the total row count.
MAX_TRACKED_KEYS = 4_000


def build_route_month_sketches(tables: Tables) -> DataFrame:
    """Return the exact ``tickets`` count and a mergeable HLL ``sketch`` of passenger ids per route and month."""
    return (
        tables["ticket_aereo"]
        .join(flights(tables).withColumn("mes", month_label(col("fecha"))), "vuelo_id")
        .groupBy(*ROUTE, "mes")
        .agg(
            count("*").alias("tickets"),
            hll_sketch_agg("pasajero_id", HLL_PRECISION).alias("sketch"),
        )
    )


def estimate_route_passengers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct passengers per route and month, and per route overall, using only the sketches.

    Multiple sketches for the same month, such as those from successive loads, are also merged.
    """
    return (
        sketches_df.withColumn("mes", explode(array("mes", lit(ALL_MONTHS))))
        .groupBy(*ROUTE, "mes")
        .agg(
            F.sum("tickets").alias("tickets"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("pasajeros_aprox"),
        )
    )


def estimate_booking_lead_quantiles(tables: Tables) -> DataFrame:
    """Estimate p50, p90 and p99 lead time per airline, in minutes from ticket issue to scheduled departure."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    lead_minutes = elapsed(col("fecha_emision"), col("hora_salida_programada"), MINUTE)
    estimates = percentile_approx(
        lead_minutes, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        tables["ticket_aereo"]
        .join(flights(tables), "vuelo_id")
        .groupBy("aerolinea_id")
        .agg(
            count("*").alias("tickets"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def estimate_column_cardinality(snapshot: Snapshot) -> DataFrame:
    """Return each column's non-null count and approximate distinct count, skipping tables with no data files."""

    def build_metrics(column: ColumnSpec) -> dict[str, str]:
        # Hash the value first because hll_sketch_agg supports only a few types and ignores empty strings.
        sketch = f"hll_sketch_agg(nvl2({column.name}, xxhash64({column.name}), NULL), {HLL_PRECISION})"
        return {
            "no_nulos": f"count({column.name})",
            "distintos_aprox": f"hll_sketch_estimate({sketch})",
        }

    specs = (
        spec for name, spec in snapshot.schema.items() if snapshot.layouts[name].paths
    )
    return union_all(
        profile_columns(spec.name, snapshot[spec.name], spec.columns, build_metrics)
        for spec in specs
    )


def find_heavy_hitters(
    tables: Tables, columns: Iterable[tuple[str, str]], min_share: float = 0.01
) -> DataFrame:
    """Find all values that occur in at least ``min_share`` of the rows, for each ``(table, column)``.

    The result may include false positives, but none with a frequency below half of ``min_share``.
    """
    if min_share * MAX_TRACKED_KEYS < 16:
        raise ValueError(f"the sketch is too coarse for a share of {min_share}")
    cutoff = 0.75 * min_share
    heavy_hitter_dfs = []
    for table, column in columns:
        top_k = call_function(
            "approx_top_k", col(column), lit(int(2 / min_share)), lit(MAX_TRACKED_KEYS)
        )
        heavy_hitter_dfs.append(
            tables[table]
            .agg(top_k.alias("top"), count("*").alias("filas_tabla"))
            .select(inline("top"), "filas_tabla")
            .filter(col("count") >= cutoff * col("filas_tabla"))
            .select(
                lit(f"{table}.{column}").alias("columna"),
                col("item").cast("string").alias("valor"),
                col("count").alias("filas_aprox"),
                "filas_tabla",
            )
        )
    return union_all(heavy_hitter_dfs)
