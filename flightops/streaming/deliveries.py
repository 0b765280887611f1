"""Streaming ingestion of raw delivery lines: tickets, bag updates, audit entries and boarding requests.

Jobs that write timestamps use the wall-clock time of each micro-batch, unless given a fixed ``clock``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from flightops.airport import AUDIT_LOG, BAG, TICKET
from flightops.functions.measures import any_of, null_to_zero
from flightops.functions.text import match_key
from flightops.functions.times import get_current_time
from flightops.operators.batch import Batch
from flightops.operators.conform import (
    MATCH_KEY,
    SEQ,
    prepare_insert_rows,
    has_cast_error,
    first_constraint_violation,
)
from flightops.operators.foreign_keys import look_up_parents, has_valid_parents
from flightops.operators.groups import keep_first, union_all, with_group_minimum
from flightops.operators.merge import BAD_PARENT, BAD_VALUE
from flightops.operators.ordered import (
    PrecedingAggregate,
    assign_ids,
    get_max_id,
    with_running_aggregates,
)
from flightops.plans.phases import REBOOKING_COLUMNS
from flightops.plans.requests import check_boarding_requests
from flightops.schema import CREATED_AT, ID
from flightops.session import run_in_parallel
from flightops.storage.database import Database, Snapshot, Transaction
from flightops.storage.scratch import checkpoint
from flightops.streaming.sink import (
    upsert_aggregates,
    create_transactional_writer,
    quarantine,
    table_or_empty,
    cast_batch,
)

TICKET_LINES = "ticket_lineas"
BAG_STATUS = "equipaje_estado"
DECISIONS = "embarque_decisiones"
COUNTERS = "embarque_contadores"

UNKNOWN_BAG = "desconocida"

_TICKET_LINES_DDL = f"{MATCH_KEY} string, id bigint, nuevo boolean, primer_seq bigint, ultimo_seq bigint"
_DECISIONS_DDL = "ticket_aereo_id bigint, repetida boolean"


def merge_tickets(
    database: Database, lines: DataFrame, clock: datetime | None = None
) -> DataStreamWriter:
    """Upsert ticket lines into ``ticket_aereo`` by booking code (PNR), handling out-of-order arrival.

    The valid line with the highest ``seq`` sets the rebooking columns. A new ticket takes its PNR spelling and issue
    time from the one with the lowest. ``ticket_lineas`` stores both sequence numbers for each PNR.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        snapshot = txn.before
        batch = cast_batch(batch_df, TICKET)
        typed_df = checkpoint(look_up_parents(batch, TICKET.foreign_keys, snapshot))
        has_bad_value = any_of(
            map(isnull, ("pnr", "estado_ticket", "fecha_emision"))
        ) | has_cast_error(TICKET.cells)
        reject_reason = when(~has_valid_parents(TICKET.foreign_keys), BAD_PARENT).when(
            has_bad_value, BAD_VALUE
        )
        upserts_df = _build_ticket_upserts(
            snapshot, batch, quarantine(txn, TICKET, typed_df, reject_reason)
        )
        tickets_df = assign_ids(
            upserts_df, "primer_seq", get_max_id(snapshot[TICKET.name])
        )
        state_df = tickets_df.select(MATCH_KEY, ID, "nuevo", "primer_seq", "ultimo_seq")
        run_in_parallel(
            lambda: txn.patch(
                TICKET.name,
                prepare_insert_rows(tickets_df, TICKET, clock or get_current_time()),
                [ID],
            ),
            lambda: txn.patch(TICKET_LINES, state_df, [ID]),
        )

    return create_transactional_writer(database, "tickets", lines, process_batch)


def _build_ticket_upserts(
    snapshot: Snapshot, batch: Batch, valid_df: DataFrame
) -> DataFrame:
    issue_columns = ("pnr", "fecha_emision")
    incoming_df = valid_df.groupBy(MATCH_KEY).agg(
        F.min(struct(SEQ, *issue_columns)).alias("first"),
        F.max(struct(SEQ, *REBOOKING_COLUMNS)).alias("last"),
    )
    existing_df = snapshot[TICKET.name].select(
        match_key(col("pnr")).alias(MATCH_KEY), struct("*").alias("stored")
    )
    state_df = table_or_empty(snapshot, TICKET_LINES, _TICKET_LINES_DDL).drop(ID)

    first_seq = least("first.seq", "primer_seq")
    last_seq = greatest("last.seq", "ultimo_seq")
    is_new = coalesce("nuevo", isnull("stored"))
    use_incoming = {
        "first": is_new & (col("first.seq") == first_seq),
        "last": col("last.seq") == last_seq,
    }
    merged_columns = (
        when(use_incoming[source], col(f"{source}.{name}"))
        .otherwise(col(f"stored.{name}"))
        .alias(name)
        for source, names in (("first", issue_columns), ("last", REBOOKING_COLUMNS))
        for name in names
    )
    return batch.look_up(
        batch.look_up(incoming_df, existing_df, MATCH_KEY), state_df, MATCH_KEY
    ).select(
        MATCH_KEY,
        f"stored.{ID}",
        f"stored.{CREATED_AT}",
        *merged_columns,
        is_new.alias("nuevo"),
        first_seq.alias("primer_seq"),
        last_seq.alias("ultimo_seq"),
    )


def streamed_tickets(snapshot: Snapshot) -> DataFrame:
    """Return all tickets, each with a flag for whether the stream inserted it and the highest ``seq`` applied to it."""
    state_df = table_or_empty(snapshot, TICKET_LINES, _TICKET_LINES_DDL)
    is_new = coalesce("nuevo", lit(False)).alias("nuevo")
    return (
        snapshot[TICKET.name]
        .join(state_df, ID, "left")
        .select("pnr", *REBOOKING_COLUMNS, "fecha_emision", is_new, "ultimo_seq")
    )


def track_bags(database: Database, lines: DataFrame) -> DataStreamWriter:
    """Maintain the latest ticket, flight and status of each existing bag in ``equipaje_estado``.

    A line with a null status leaves the status unchanged, so it has its own sequence number, ``estado_seq``.
    Late-arriving lines never overwrite newer values.
    """
    update_spec = BAG.only(ID, "ticket_aereo_id", "vuelo_id", "estado")

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        snapshot = txn.before
        batch = cast_batch(batch_df, update_spec)
        existing_df = snapshot[BAG.name].select(
            ID, col("estado").alias("stored_status")
        )
        typed_df = checkpoint(
            batch.look_up(
                look_up_parents(batch, update_spec.foreign_keys, snapshot),
                existing_df,
                ID,
            )
        )
        reject_reason = (
            when(isnull("stored_status"), UNKNOWN_BAG)
            .when(~has_valid_parents(update_spec.foreign_keys), BAD_PARENT)
            .when(has_cast_error(update_spec.cells), BAD_VALUE)
        )
        updates_df = quarantine(txn, BAG, typed_df, reject_reason).select(
            col(ID).alias("equipaje_id"),
            "ticket_aereo_id",
            "vuelo_id",
            coalesce("estado", "stored_status").alias("estado"),
            when(isnotnull("estado"), col(SEQ)).alias("estado_seq"),
            col(SEQ).alias("ultimo_seq"),
            lit(1).alias("actualizaciones"),
        )
        upsert_aggregates(
            txn,
            BAG_STATUS,
            updates_df,
            ["equipaje_id"],
            ticket_aereo_id=max_by("ticket_aereo_id", "ultimo_seq"),
            vuelo_id=max_by("vuelo_id", "ultimo_seq"),
            estado=F.max(struct("estado_seq", "estado"))["estado"],
            estado_seq=F.max("estado_seq"),
            ultimo_seq=F.max("ultimo_seq"),
            actualizaciones=F.sum("actualizaciones"),
        )

    return create_transactional_writer(database, "bag_status", lines, process_batch)


def ingest_audit_entries(
    database: Database, lines: DataFrame, clock: datetime | None = None
) -> DataStreamWriter:
    """Append the first valid line for each new id to ``log_cambios``. Lines must arrive in ``seq`` order.

    Lines are deduplicated against the log itself, so duplicates are detected however late they arrive. Lines with a
    null id cannot be deduplicated and are quarantined.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch = cast_batch(batch_df, AUDIT_LOG)
        is_invalid = isnull(ID) | first_constraint_violation(AUDIT_LOG).isNotNull()
        valid_df = quarantine(txn, AUDIT_LOG, batch.rows, when(is_invalid, BAD_VALUE))
        existing_ids_df = batch.narrow(txn.before[AUDIT_LOG.name].select(ID), ID)
        new_entries_df = keep_first(valid_df, [ID], SEQ).join(
            existing_ids_df, ID, "left_anti"
        )
        txn.append(
            AUDIT_LOG.name,
            prepare_insert_rows(new_entries_df, AUDIT_LOG, clock or get_current_time()),
        )

    return create_transactional_writer(database, "audit", lines, process_batch)


def decide_boardings(database: Database, requests: DataFrame) -> DataStreamWriter:
    """Append one decision per request to ``embarque_decisiones``. Requests must arrive in ``seq`` order.

    For accepted requests, ``contador`` is the flight's running count and ``repetida`` flags a previously accepted ticket.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        snapshot = txn.before
        batch = Batch(check_boarding_requests(snapshot, batch_df).drop("puerta_id"))
        accepted_df = batch.rows.filter("aceptada")
        rejected_df = batch.rows.filter("NOT aceptada")
        increments_df = accepted_df.select("vuelo_id", lit(1).alias("embarcados"))
        run_in_parallel(
            lambda: txn.append(
                DECISIONS,
                union_all(
                    [_add_boarding_counts(snapshot, batch, accepted_df), rejected_df]
                ),
            ),
            lambda: upsert_aggregates(
                txn,
                COUNTERS,
                increments_df,
                ["vuelo_id"],
                embarcados=F.sum("embarcados"),
            ),
        )

    return create_transactional_writer(
        database, "boarding_requests", requests, process_batch
    )


def _add_boarding_counts(
    snapshot: Snapshot, batch: Batch, accepted_df: DataFrame
) -> DataFrame:
    counters_df = table_or_empty(
        snapshot, COUNTERS, "vuelo_id bigint, embarcados bigint"
    )
    first_boardings_df = table_or_empty(snapshot, DECISIONS, _DECISIONS_DDL).filter(
        ~col("repetida")
    )
    boarded_df = first_boardings_df.select(
        "ticket_aereo_id", lit(True).alias("boarded")
    )

    counted_df = with_running_aggregates(
        accepted_df, ["vuelo_id"], [SEQ], ahead=PrecedingAggregate(F.sum, lit(1))
    )
    counted_df = batch.look_up(counted_df, counters_df, "vuelo_id")
    with_first_request_df = with_group_minimum(
        counted_df, batch.groups("ticket_aereo_id"), SEQ, first_request=col(SEQ)
    )
    return batch.look_up(with_first_request_df, boarded_df, "ticket_aereo_id").select(
        *accepted_df.columns,
        (null_to_zero("embarcados") + col("ahead") + 1).alias("contador"),
        (isnotnull("boarded") | (col(SEQ) > col("first_request"))).alias("repetida"),
    )
