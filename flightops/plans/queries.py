"""Preset loads and validation checks for the landing table in a data directory.

Loads are trial runs: each writes to a branch of the database in the shared scratch directory and returns the
results from that branch. The data directory itself is never modified.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, isnotnull, isnull, lit, when

from flightops.airport import (
    AUDIT_LOG,
    BAG,
    BOARDING,
    BOARDING_PASS,
    FLIGHT,
    MASTER_TABLES,
    PASSENGER,
    RELATED_TABLES,
    SCHEMA,
    TICKET,
)
from flightops.dictionary.profile import get_row_counts
from flightops.operators.batch import fits_broadcast
from flightops.operators.conform import SEQ
from flightops.operators.groups import union_all
from flightops.operators.merge import (
    ACTION,
    INSERTED,
    ORPHAN,
    REASON,
    SKIPPED,
    IS_STORED,
    UPDATED,
    SourceBatch,
    MergePlan,
)
from flightops.plans import archive, occupancy, phases, precheck, repair
from flightops.plans.load import Load, PhaseRules
from flightops.plans.phases import Phase
from flightops.presets import ARCHIVE_BEFORE, CLOCK
from flightops.schema import ID, TableSpec
from flightops.sources.csv import read_csv
from flightops.sources.delivery import (
    read_landing_source,
    read_landing_sources,
    lines_ddl,
)
from flightops.sources.literals import create_local_df
from flightops.storage.database import Database, open_tables
from flightops.storage.scratch import make_scratch_folder

MANUAL_PASSENGER_SOURCE = "pasajero_manual"


def create_trial_database(spark: SparkSession, data_dir: str) -> Database:
    """Create a temporary branch of the database in ``data_dir`` that lasts until the application ends."""
    return Database(spark, data_dir).branch(make_scratch_folder(spark, "database"))


def create_trial_load(spark: SparkSession, data_dir: str) -> Load:
    """Create a load into a trial database, using the preset clock."""
    return Load(
        create_trial_database(spark, data_dir),
        make_scratch_folder(spark, "output"),
        CLOCK,
    )


def plan_ticket_merge(spark: SparkSession, data_dir: str) -> MergePlan:
    """Build the merge plan for the source tickets without applying it."""
    source_batch = SourceBatch(read_landing_source(spark, data_dir, TICKET), TICKET)
    return phases.merge_tickets(open_tables(spark, data_dir), source_batch, CLOCK)


def _run_phase(
    load: Load, rules: PhaseRules, sources: Mapping[str, DataFrame]
) -> Phase:
    phase = load.run_phase("prueba", rules, phases.read_delivery(sources))
    load.finish()
    return phase


def _union_outcomes(phase: Phase) -> DataFrame:
    return union_all(
        merge.outcomes.select(SEQ, lit(table).alias("tabla"), ACTION, REASON, ID)
        for table, merge in phase.merges.items()
    )


def _load_and_read_table(
    spark: SparkSession,
    data_dir: str,
    rules: PhaseRules,
    spec: TableSpec,
    label: Column,
) -> DataFrame:
    """Load one table and read it back. ``label`` may reference ``_was_stored``, which is null for unaffected rows."""
    load = create_trial_load(spark, data_dir)
    merge = _run_phase(
        load, rules, read_landing_sources(spark, data_dir, [spec])
    ).merges[spec.name]
    affected_ids = merge.accepted.select(
        ID, isnotnull(IS_STORED).alias("_was_stored")
    ).distinct()
    if fits_broadcast(
        spark, merge.count(INSERTED) + merge.count(UPDATED), row_bytes=16
    ):
        affected_ids = broadcast(affected_ids)
    return (
        load.database.snapshot()[spec.name]
        .join(affected_ids, ID, "left")
        .select(*spec.names, label)
    )


def _row_action() -> Column:
    was_stored = col("_was_stored")
    return (
        when(was_stored, UPDATED)
        .when(~was_stored, INSERTED)
        .otherwise("intacta")
        .alias("accion")
    )


def _is_new() -> Column:
    return isnotnull("_was_stored").alias("nueva")


def load_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seven master tables atomically and return the outcome of each source row."""
    phase = _run_phase(
        create_trial_load(spark, data_dir),
        phases.master_phase,
        read_landing_sources(spark, data_dir, MASTER_TABLES),
    )
    action_label = (
        when(col(ACTION) == INSERTED, "nueva")
        .when(col(ACTION) == SKIPPED, SKIPPED)
        .when(col(REASON) == ORPHAN, ORPHAN)
        .otherwise("invalida")
    )
    is_committed = lit(phase.confirmed).alias("confirmado")
    return _union_outcomes(phase).select(
        SEQ, "tabla", action_label.alias("accion"), ID, is_committed
    )


def load_masters_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt the master load with the manually entered passengers and return row counts before and after."""
    sources = read_landing_sources(spark, data_dir, MASTER_TABLES)
    sources[PASSENGER.name] = read_landing_source(
        spark, data_dir, PASSENGER, MANUAL_PASSENGER_SOURCE
    )
    load = create_trial_load(spark, data_dir)
    counts_before = get_row_counts(load.database.snapshot(), sources).withColumnRenamed(
        "filas", "filas_antes"
    )
    phase = _run_phase(load, phases.master_phase, sources)
    counts_after = get_row_counts(load.database.snapshot(), sources).withColumnRenamed(
        "filas", "filas_despues"
    )
    merge_counts = [
        (
            table,
            merge.count(INSERTED) + phases.invalid_lines(merge),
            phases.invalid_lines(merge),
            phase.confirmed,
        )
        for table, merge in phase.merges.items()
    ]
    summary_df = create_local_df(
        spark,
        merge_counts,
        "tabla string, candidatas bigint, invalidas bigint, confirmado boolean",
    )
    columns = (
        "tabla",
        "filas_antes",
        "candidatas",
        "invalidas",
        "filas_despues",
        "confirmado",
    )
    return (
        summary_df.join(counts_before, "tabla")
        .join(counts_after, "tabla")
        .select(*columns)
    )


def load_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically insert new flights from the source schedule and return the flight table."""
    return _load_and_read_table(spark, data_dir, phases.master_phase, FLIGHT, _is_new())


def load_passengers_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually entered passengers and return each source row's stored values or rejection reason."""
    sources = {
        PASSENGER.name: read_landing_source(
            spark, data_dir, PASSENGER, MANUAL_PASSENGER_SOURCE
        )
    }
    merge = _run_phase(
        create_trial_load(spark, data_dir), phases.hand_typed_passenger_phase, sources
    ).merges[PASSENGER.name]
    stored_values = {ID: col(ID), "documento": col("documento")}
    stored_values["check_in"] = coalesce(
        "check_in", lit(PASSENGER["check_in"].default).cast("tinyint")
    )
    output_columns = (
        when(isnull(REASON), value).alias(name) for name, value in stored_values.items()
    )
    return merge.outcomes.select(
        SEQ, coalesce(REASON, ACTION).alias("accion"), *output_columns
    )


def load_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the source tickets by booking code and return the ticket table."""
    return _load_and_read_table(
        spark, data_dir, phases.ticket_phase, TICKET, _row_action()
    )


def load_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load boarding passes, bags, boardings and audit entries, and return the outcome of each source row."""
    phase = _run_phase(
        create_trial_load(spark, data_dir),
        phases.related_phase,
        read_landing_sources(spark, data_dir, RELATED_TABLES),
    )
    reason = when(col(ACTION) != SKIPPED, col(REASON))
    return _union_outcomes(phase).select(
        SEQ, "tabla", col(ACTION).alias("accion"), reason.alias("motivo"), ID
    )


def load_boarding_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the source boarding passes in order and return the boarding pass table."""
    load = create_trial_load(spark, data_dir)
    _run_phase(
        load,
        phases.related_phase,
        read_landing_sources(spark, data_dir, [BOARDING_PASS]),
    )
    return load.database.snapshot()[BOARDING_PASS.name]


def load_baggage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the source bags, patching existing rows, and return the bag table."""
    return _load_and_read_table(
        spark, data_dir, phases.related_phase, BAG, _row_action()
    )


def load_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the source boarding scans, patching existing rows, and return the boarding table."""
    return _load_and_read_table(
        spark, data_dir, phases.related_phase, BOARDING, _row_action()
    )


def load_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the source audit entries with new ids and return the audit log."""
    return _load_and_read_table(
        spark, data_dir, phases.related_phase, AUDIT_LOG, _is_new()
    )


def refresh_occupancy_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the occupancy table, refresh it after merging the source tickets, and return the changed flights."""
    load = create_trial_load(spark, data_dir)
    occupancy.store_occupancy(load.database)
    phase = _run_phase(
        load, phases.ticket_phase, read_landing_sources(spark, data_dir, [TICKET])
    )
    return occupancy.refresh_occupancy(
        load.database, occupancy.affected_flights(phase.merges[TICKET.name])
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delivery's missing values, type errors and length violations per source and column."""
    return precheck.check_cells(read_landing_sources(spark, data_dir, SCHEMA.values()))


def delivery_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the delivery's foreign keys resolve."""
    return precheck.check_foreign_keys(
        open_tables(spark, data_dir),
        read_landing_sources(spark, data_dir, SCHEMA.values()),
    )


def delivery_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows that conflict with another row on a unique key."""
    return precheck.find_key_conflicts(
        open_tables(spark, data_dir),
        read_landing_sources(spark, data_dir, SCHEMA.values()),
    )


def quarantine_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with unresolved foreign keys, cascade to dependent rows, and return the changes."""
    return repair.quarantine_orphans(create_trial_database(spark, data_dir))


def remove_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate flights and boardings, and return the removed and remapped rows."""
    return repair.remove_double_loads(create_trial_database(spark, data_dir))


def archive_past_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive flights before the preset cutoff date with their dependent rows, and return row counts by location."""
    database = create_trial_database(spark, data_dir)
    archive.archive_flights(database, ARCHIVE_BEFORE)
    return archive.compute_archive_totals(database.snapshot())
