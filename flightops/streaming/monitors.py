"""Streaming jobs that maintain live tables: occupancy, gate throughput, bag alerts and operator sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from flightops.airport import BOARDING_OK, TICKET
from flightops.functions.times import slot, slot_start
from flightops.operators.batch import Batch
from flightops.operators.groups import union_all
from flightops.operators.ordered import with_next_event
from flightops.reports.common import prepare_lookup
from flightops.reports.ground import TRIP_KEYS
from flightops.reports.scales import occupancy_category
from flightops.storage.database import Database, Transaction
from flightops.storage.scratch import checkpoint
from flightops.streaming.sink import (
    upsert_aggregates,
    create_transactional_writer,
    table_or_empty,
)

LIVE_OCCUPANCY = "ocupacion_en_vivo"
GATE_THROUGHPUT = "puerta_escaneos"
BAG_MATCHES = "equipaje_cobertura"
ACCEPTED_SCANS = "embarque_aceptados"
SESSIONS = "operador_sesiones"

THROUGHPUT_WINDOW = timedelta(minutes=15)
LATENESS_THRESHOLD = timedelta(minutes=10)
BAG_TOLERANCE = timedelta(hours=6)
SESSION_GAP = timedelta(minutes=30)

_SCANS_DDL = "ticket_aereo_id bigint, vuelo_id bigint, hora_embarque timestamp_ntz"
_BAGS_DDL = f"equipaje_id bigint, creado_en timestamp_ntz, {_SCANS_DDL}"
_SESSIONS_DDL = "quien string, inicio timestamp_ntz, fin timestamp_ntz, entradas bigint, sobre_tickets bigint"


def track_occupancy(database: Database, tickets: DataFrame) -> DataStreamWriter:
    """Maintain each stored flight's ticket count, available seats and occupancy category in ``ocupacion_en_vivo``.

    Spark's state store holds a count per flight, including flights not yet stored, and emits only updated counts.
    """
    ticket_counts = tickets.groupBy("vuelo_id").agg(
        count("*").alias("pasajeros_registrados"),
        F.max("fecha_emision").alias("ultima_emision"),
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        passengers = col("pasajeros_registrados")
        capacity = col("capacidad_pasajeros")
        occupancy = batch_df.join(
            prepare_lookup(txn.before["vuelo"], "vuelo_id", capacity), "vuelo_id"
        ).select(
            "vuelo_id",
            passengers,
            (capacity - passengers).alias("asientos_disponibles"),
            occupancy_category(passengers, capacity).alias("categoria_ocupacion"),
            "ultima_emision",
        )
        txn.patch(LIVE_OCCUPANCY, occupancy, ["vuelo_id"])

    return create_transactional_writer(
        database, "occupancy", ticket_counts, process_batch
    ).outputMode("update")


def count_gate_scans(
    database: Database,
    scans: DataFrame,
    window: timedelta = THROUGHPUT_WINDOW,
    late_after: timedelta = LATENESS_THRESHOLD,
) -> DataStreamWriter:
    """Count scans per gate and event-time window in ``puerta_escaneos``. Late scans update their original window."""
    conditions = {
        "escaneos": lit(True),
        "aceptados": col("estado") == BOARDING_OK,
        "tardios": col("creado_en") > col("hora_embarque") + lit(late_after),
    }
    scan_flags = scans.select(
        "puerta_id",
        slot_start(col("hora_embarque"), window).alias("inicio"),
        *(condition.cast("int").alias(name) for name, condition in conditions.items()),
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        upsert_aggregates(
            txn,
            GATE_THROUGHPUT,
            batch_df,
            ["puerta_id", "inicio"],
            **{name: F.sum(name) for name in conditions},
        )

    return create_transactional_writer(
        database, "gate_throughput", scan_flags, process_batch
    )


def match_bags_with_boardings(
    database: Database,
    bags: DataFrame,
    scans: DataFrame,
    tolerance: timedelta = BAG_TOLERANCE,
) -> DataStreamWriter:
    """Record each bag's first accepted scan within ``tolerance`` of its check-in in ``equipaje_cobertura``.

    An unmatched bag is flagged with ``alerta`` immediately, and the flag is cleared when its scan arrives.
    A stream-stream join would need a watermark to report missing scans, which would drop late rows.
    """
    bags_and_scans = union_all(
        [
            prepare_lookup(bags, "equipaje_id", *TRIP_KEYS, "creado_en"),
            scans.filter(col("estado") == BOARDING_OK).select(
                *TRIP_KEYS, "hora_embarque"
            ),
        ]
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_bags = batch_df.filter(isnotnull("equipaje_id")).drop("hora_embarque")
        new_scans = batch_df.filter(isnull("equipaje_id")).select(
            *TRIP_KEYS, "hora_embarque"
        )
        trips = Batch(
            batch_df.select(
                *TRIP_KEYS, isnull("equipaje_id").alias("scanned")
            ).distinct()
        )

        def read_existing_rows(table: str, ddl: str, scanned: bool) -> DataFrame:
            existing = trips.narrow(table_or_empty(txn.before, table, ddl), *TRIP_KEYS)
            return existing.join(
                trips.rows.filter(col("scanned") == scanned), TRIP_KEYS, "left_semi"
            )

        bags_to_rematch = read_existing_rows(
            BAG_MATCHES, _BAGS_DDL, scanned=True
        ).withColumnRenamed("hora_embarque", "so_far")
        bags_with_next_scan = with_next_event(
            probes=union_all([new_bags, bags_to_rematch]),
            events=new_scans.unionByName(
                read_existing_rows(ACCEPTED_SCANS, _SCANS_DDL, scanned=False)
            ),
            keys=TRIP_KEYS,
            since=col("creado_en") - lit(tolerance),
            time="hora_embarque",
        )
        candidate_ts = when(
            col("hora_embarque") <= col("creado_en") + lit(tolerance),
            col("hora_embarque"),
        )
        matched_ts = least(candidate_ts, "so_far")
        matches = bags_with_next_scan.select(
            *new_bags.columns,
            matched_ts.alias("hora_embarque"),
            matched_ts.isNull().alias("alerta"),
        )
        txn.patch(BAG_MATCHES, matches, ["equipaje_id"])
        txn.append(ACCEPTED_SCANS, new_scans)

    return create_transactional_writer(
        database, "bag_matches", bags_and_scans, process_batch
    )


def track_operator_sessions(
    database: Database, entries: DataFrame, gap: timedelta = SESSION_GAP
) -> DataStreamWriter:
    """Maintain each operator's sessions in ``operador_sesiones``. Late entries may extend or merge existing sessions.

    Entries are pre-aggregated into time buckets of width ``gap``, so no bucket can span two sessions. This reduces
    even the system account to a few dozen rows per day.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        buckets = batch_df.groupBy("quien", slot(col("ts"), gap).alias("slot")).agg(
            F.min("ts").alias("inicio"),
            F.max("ts").alias("fin"),
            count("*").alias("entradas"),
            count_if(col("que") == TICKET.name).alias("sobre_tickets"),
        )
        new_intervals = checkpoint(buckets.drop("slot"))
        lookback_bounds = new_intervals.groupBy("quien").agg(
            (F.min("inicio") - lit(gap)).alias("reach")
        )
        existing_sessions = table_or_empty(txn.before, SESSIONS, _SESSIONS_DDL)
        affected_sessions = (
            existing_sessions.join(lookback_bounds, "quien")
            .filter(col("fin") >= col("reach"))
            .drop("reach")
        )
        sessions = _sessionize(new_intervals.unionByName(affected_sessions), gap)
        txn.upsert(SESSIONS, sessions, ["quien", "inicio"], replacing=affected_sessions)

    return create_transactional_writer(
        database,
        "operator_sessions",
        entries.select("quien", "que", "ts"),
        process_batch,
    )


def _sessionize(intervals: DataFrame, gap: timedelta) -> DataFrame:
    operator_window = Window.partitionBy("quien").orderBy("inicio")
    max_previous_end = F.max("fin").over(
        operator_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("opens", col("inicio") > max_previous_end + lit(gap))
        .withColumn("session", count_if("opens").over(operator_window))
        .groupBy("quien", "session")
        .agg(
            F.min("inicio").alias("inicio"),
            F.max("fin").alias("fin"),
            F.sum("entradas").alias("entradas"),
            F.sum("sobre_tickets").alias("sobre_tickets"),
        )
        .drop("session")
    )
