"""Read-only previews of individual load steps on the landing table, for debugging how a source row was processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnotnull, lit

from flightops.airport import (
    AUDIT_LOG,
    BAG,
    BOARDING,
    BOARDING_PASS,
    FLIGHT,
    PASSENGER,
    TICKET,
)
from flightops.functions.cells import safe_bool, safe_datetime, safe_int
from flightops.functions.text import match_key
from flightops.operators.conform import (
    MATCH_KEY,
    SEQ,
    blank_to_null,
    cast_to_schema,
    drop_empty_rows,
    fill_defaults,
    project_to_schema,
    first_constraint_violation,
)
from flightops.operators.foreign_keys import (
    OrphanRule,
    drop_orphans,
    split_by_foreign_key_validity,
)
from flightops.operators.merge import SourceBatch, insert_if_missing, upsert_patch
from flightops.operators.ordered import assign_ids, get_max_id
from flightops.plans import phases
from flightops.plans.queries import plan_ticket_merge
from flightops.presets import CLOCK
from flightops.schema import ID, TableSpec
from flightops.sources.delivery import read_landing_source
from flightops.storage.database import open_tables


def _read_typed_lines(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return cast_to_schema(read_landing_source(spark, data_dir, spec), spec)


def passenger_lines_without_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source passenger rows with blank values replaced by null."""
    return blank_to_null(read_landing_source(spark, data_dir, PASSENGER))


def declared_bag_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source bag rows, dropping columns that are not in the table schema."""
    return project_to_schema(read_landing_source(spark, data_dir, BAG), BAG)


def non_blank_audit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source audit rows that are non-empty after their id is parsed."""
    return drop_empty_rows(
        _read_typed_lines(spark, data_dir, AUDIT_LOG), AUDIT_LOG
    ).select(SEQ, *AUDIT_LOG.names)


def typed_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source flight rows cast to the schema, each with its first constraint violation."""
    column_names = (column.name for column in FLIGHT.cells)
    return _read_typed_lines(spark, data_dir, FLIGHT).select(
        SEQ, *column_names, first_constraint_violation(FLIGHT).alias("falta")
    )


def bag_lines_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source bag rows with insert defaults applied."""
    return fill_defaults(_read_typed_lines(spark, data_dir, BAG), BAG, CLOCK).select(
        SEQ, *BAG.names
    )


def stamped_ticket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source ticket's issue and creation timestamps, defaulting missing values to the load time."""
    return fill_defaults(
        _read_typed_lines(spark, data_dir, TICKET), TICKET, CLOCK
    ).select(SEQ, "fecha_emision", "creado_en")


def boarding_line_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed identifier columns of each source boarding row."""
    return _read_typed_lines(spark, data_dir, BOARDING).select(
        SEQ, *(column.name for column in BOARDING.cells if column.is_identifier)
    )


def flag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw value of the boarding pass ``validado`` flag with its row count and parsed value."""
    value_counts = (
        read_landing_source(spark, data_dir, BOARDING_PASS)
        .groupBy("validado")
        .agg(count("*").alias("lineas"))
    )
    return value_counts.withColumn("leido", expr(safe_bool("validado")))


def coerce_pass_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each source boarding pass's ids, flag and timestamp, and count the non-blank values that fail to parse."""
    parsers = {
        ID: safe_int,
        "ticket_aereo_id": safe_int,
        "validado": safe_bool,
        "emitido_en": safe_datetime,
    }
    non_null_count = sum(isnotnull(name).cast("int") for name in parsers)
    parsed_columns = (expr(parse(name)).alias(name) for name, parse in parsers.items())
    typed_df = blank_to_null(
        read_landing_source(spark, data_dir, BOARDING_PASS)
    ).select(SEQ, *parsed_columns, non_null_count.alias("given"))
    return typed_df.select(
        SEQ, *parsers, (col("given") - non_null_count).alias("ilegibles")
    )


def unknown_booking_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source ticket rows whose booking code has no match in the ticket table."""
    join_key = match_key(col("pnr")).alias(MATCH_KEY)
    source_df = (
        read_landing_source(spark, data_dir, TICKET)
        .filter(col("pnr") != "")
        .select(SEQ, "pnr", join_key)
    )
    return source_df.join(
        open_tables(spark, data_dir)[TICKET.name].select(join_key),
        MATCH_KEY,
        "left_anti",
    ).drop(MATCH_KEY)


def flight_lines_without_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop source flight rows that reference an unknown airline, aircraft or airport. Null and 0 mean no reference."""
    rule = phases.ORPHAN_RULES[FLIGHT.name]
    source_df = _read_typed_lines(spark, data_dir, FLIGHT).select(SEQ, *rule.columns)
    return drop_orphans(
        source_df, FLIGHT.foreign_keys, open_tables(spark, data_dir), rule
    )


def bag_lines_by_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each source bag row by whether both its ticket and flight foreign keys resolve."""
    source_df = _read_typed_lines(spark, data_dir, BAG).select(
        SEQ, *(key.name for key in BAG.foreign_keys)
    )
    resolved_df, unresolved_df = split_by_foreign_key_validity(
        source_df, BAG.foreign_keys, open_tables(spark, data_dir)
    )
    return resolved_df.withColumn("resuelta", lit(True)).unionByName(
        unresolved_df.withColumn("resuelta", lit(False))
    )


def numbered_boarding_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id each source boarding row would be assigned if all rows were accepted."""
    source_df = _read_typed_lines(spark, data_dir, BOARDING).select(SEQ, ID)
    known_ids = (
        open_tables(spark, data_dir)[BOARDING.name]
        .select(ID)
        .union(source_df.select(ID))
    )
    return assign_ids(source_df, SEQ, get_max_id(known_ids))


def passengers_to_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid passenger rows that the master phase would insert."""
    source_batch = SourceBatch(
        read_landing_source(spark, data_dir, PASSENGER), PASSENGER
    )
    return insert_if_missing(
        open_tables(spark, data_dir), source_batch, CLOCK, OrphanRule()
    ).changes


def bags_to_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bags that the delivery would upsert, as they would be stored."""
    return upsert_patch(
        open_tables(spark, data_dir),
        SourceBatch(read_landing_source(spark, data_dir, BAG), BAG),
        CLOCK,
    ).changes


def tickets_to_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets that the delivery would insert or rebook, as they would be stored."""
    return plan_ticket_merge(spark, data_dir).changes
