"""Merge rules for the three load phases. Each phase plans its changes; ``Load`` commits them."""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from flightops.airport import (
    AUDIT_LOG,
    FLIGHT,
    GATE,
    MASTER_TABLES,
    PASSENGER,
    RELATED_TABLES,
    SCHEMA,
    TICKET,
)
from flightops.operators.foreign_keys import OrphanRule
from flightops.operators.merge import (
    ORPHAN,
    REJECTED,
    SourceBatch,
    MergePlan,
    append_first_valid,
    insert_if_missing,
    insert_or_quarantine,
    merge_by_natural_key,
    upsert_patch,
)
from flightops.schema import ID, Schema, TableSpec
from flightops.session import map_in_parallel
from flightops.storage.database import Tables

log = logging.getLogger(__name__)

Delivery = Mapping[str, SourceBatch]

# Master rows that violate one of these foreign keys are dropped. Any other foreign key violation fails the phase.
ORPHAN_RULES = {
    GATE.name: OrphanRule(("terminal_id",)),
    FLIGHT.name: OrphanRule(
        (
            "aerolinea_id",
            "aeronave_id",
            "aeropuerto_origen_id",
            "aeropuerto_destino_id",
        ),
        zero_is_unset=True,
    ),
}

# Columns that a delivery may update on an existing ticket.
REBOOKING_COLUMNS = ("pasajero_id", "vuelo_id", "asiento", "estado_ticket")


@dataclass(frozen=True)
class Phase:
    """Per-table merge plans that are committed atomically, and only if ``confirmed`` is true."""

    merges: Mapping[str, MergePlan]
    confirmed: bool = True


def read_delivery(
    sources: Mapping[str, DataFrame],
    schema: Schema = SCHEMA,
    row_counts: Mapping[str, int] | None = None,
) -> Delivery:
    """Parse each table's source rows into the types declared in ``schema``. Pass ``row_counts`` if already known."""
    return map_in_parallel(
        lambda table: SourceBatch(
            sources[table], schema[table], (row_counts or {}).get(table)
        ),
        sources,
    )


def master_phase(tables: Tables, delivery: Delivery, clock: datetime) -> Phase:
    """Insert missing master rows atomically. Foreign keys may reference parent rows in the same delivery."""
    specs = {
        spec.name: spec for spec in _get_loadable_specs(MASTER_TABLES, tables, delivery)
    }
    parents = {
        table: specs.keys() & {key.parent for key in spec.foreign_keys}
        for table, spec in specs.items()
    }
    known_ids: dict[str, DataFrame] = {}

    def plan_merge(table: str) -> MergePlan:
        lookup_tables = ChainMap(
            {parent: known_ids[parent] for parent in parents[table]}, tables
        )
        merge = insert_if_missing(
            lookup_tables, delivery[table], clock, ORPHAN_RULES.get(table, OrphanRule())
        )
        known_ids[table] = tables[table].select(ID).union(merge.claimed_ids)
        return merge

    merges = map_in_parallel(plan_merge, specs, after=parents)
    return Phase(
        merges,
        confirmed=not any(map_in_parallel(invalid_lines, merges.values()).values()),
    )


def invalid_lines(merge: MergePlan) -> int:
    """Count the rejected rows, excluding orphans, that prevent the master phase from committing."""
    return merge.count(REJECTED) - merge.count(REJECTED, ORPHAN)


def merge_tickets(tables: Tables, batch: SourceBatch, clock: datetime) -> MergePlan:
    """Merge ticket rows on booking code.

    New tickets get generated ids regardless of their source ids. Passes, bags and boardings that use the source
    ids may then reference a different ticket; ``tickets.id_crosswalk`` shows the mapping.
    """
    return merge_by_natural_key(tables, batch, clock, REBOOKING_COLUMNS)


def ticket_phase(tables: Tables, delivery: Delivery, clock: datetime) -> Phase:
    """Insert and rebook tickets. Invalid rows are rejected individually."""
    specs = _get_loadable_specs([TICKET], tables, delivery)
    return Phase(
        {spec.name: merge_tickets(tables, delivery[spec.name], clock) for spec in specs}
    )


def related_phase(tables: Tables, delivery: Delivery, clock: datetime) -> Phase:
    """Upsert passes, bags and boardings, and append audit entries. Invalid rows are rejected individually."""

    def plan_merge(spec: TableSpec) -> MergePlan:
        merge_fn = append_first_valid if spec.name == AUDIT_LOG.name else upsert_patch
        return merge_fn(tables, delivery[spec.name], clock)

    merges = map_in_parallel(
        plan_merge, _get_loadable_specs(RELATED_TABLES, tables, delivery)
    )
    return Phase({spec.name: merge for spec, merge in merges.items()})


def hand_typed_passenger_phase(
    tables: Tables, delivery: Delivery, clock: datetime
) -> Phase:
    """Insert manually entered passengers. Invalid rows are expected, so quarantine them instead of failing."""
    return Phase(
        {PASSENGER.name: insert_or_quarantine(tables, delivery[PASSENGER.name], clock)}
    )


def validation_phase(tables: Tables, delivery: Delivery, clock: datetime) -> Phase:
    """Validate tickets and related rows against existing tables only. This dry run outputs only rejected rows."""
    merges_by_phase = map_in_parallel(
        lambda plan_phase: plan_phase(tables, delivery, clock).merges,
        (ticket_phase, related_phase),
    )
    return Phase(dict(ChainMap(*merges_by_phase.values())), confirmed=False)


def _get_loadable_specs(
    specs: Iterable[TableSpec], tables: Tables, delivery: Delivery
) -> list[TableSpec]:
    """Return the delivery's spec for each requested table that exists in the database along with all its parents."""
    loadable_specs = []
    for spec in (delivery[spec.name].spec for spec in specs if spec.name in delivery):
        missing_tables = {
            spec.name,
            *(key.parent for key in spec.foreign_keys),
        }.difference(tables)
        if missing_tables:
            log.warning(
                "Skipping %s: the database has no table %s",
                spec.name,
                ", ".join(sorted(missing_tables)),
            )
        else:
            loadable_specs.append(spec)
    return loadable_specs
