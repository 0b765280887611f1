"""Commit load phases so that an interrupted load can be resumed.

A phase's table changes and its completion record are committed atomically as one database version. On a restart
under the same name, each phase is therefore either complete or not started.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from flightops.dictionary.profile import collect_row_counts
from flightops.operators.conform import SEQ
from flightops.operators.merge import ACTIONS, INSERTED, REJECTED, UPDATED, MergePlan
from flightops.plans.phases import Delivery, Phase
from flightops.session import map_in_parallel, run_in_parallel
from flightops.sources.csv import read_csv, write_csv, write_summary_csv
from flightops.sources.text_files import FileDefect
from flightops.storage import files
from flightops.storage.database import Database, Tables, Transaction

log = logging.getLogger(__name__)

PhaseRules = Callable[[Tables, Delivery, datetime], Phase]

_REPORT_SCHEMA = (
    "tabla string, leidas bigint, insertadas bigint, actualizadas bigint, saltadas bigint, rechazadas bigint, "
    "filas_final bigint, confirmado boolean"
)
_CORRUPT_FILES_SCHEMA = "tabla string, archivo string, motivo string"


@dataclass(frozen=True)
class PhaseRecord:
    """Persisted state of a completed phase, including row counts by table and action and the rejects staging path."""

    clock: str
    confirmed: bool
    counts: dict[str, dict[str, int]]
    staged_rejects: str


class Load:
    """A load into ``database``. Writes ``rechazos/``, ``ilegibles/`` and ``informe/`` under ``<output>/<name>/``.

    To resume an interrupted load, pass the same ``name``; the original ``clock`` timestamp is reused. Omit the name
    to start a new load.
    """

    def __init__(
        self,
        database: Database,
        output_folder: str,
        clock: datetime,
        name: str | None = None,
    ):
        self.database = database
        self.name = name or files.unique_name(f"carga-{clock:%Y%m%d-%H%M%S}")
        self.folder = files.qualify_path(database.spark, f"{output_folder}/{self.name}")
        self._spark = database.spark
        prior_record = next(iter(self.finished_phases().values()), None)
        if not prior_record and files.exists(self._spark, f"{self.folder}/informe"):
            raise FileExistsError(
                f"{self.folder} holds the report of a load into another database"
            )
        self.clock = (
            datetime.fromisoformat(prior_record.clock) if prior_record else clock
        )

    def finished_phases(self) -> dict[str, PhaseRecord]:
        """Return the records of this load's completed phases, keyed by phase name."""
        progress = self.database.snapshot().progress.get(self._progress_key, {})
        return {name: PhaseRecord(**record) for name, record in progress.items()}

    @property
    def confirmed(self) -> bool:
        """Whether every completed phase committed its changes."""
        return all(record.confirmed for record in self.finished_phases().values())

    def run_phase(self, name: str, plan_phase: PhaseRules, delivery: Delivery) -> Phase:
        """Run ``plan_phase`` on the current tables, commit the changes if confirmed, and publish the rejected rows."""
        staging_dir = files.staging_path(self.folder)
        with self.database.transaction() as txn:
            completed_phases = txn.progress.get(self._progress_key, {})
            if name in completed_phases:
                raise ValueError(f"load {self.name} has already finished phase {name}")
            phase = plan_phase(txn.before, delivery, self.clock)
            counts = map_in_parallel(
                lambda table: phase.merges[table].counts(), phase.merges
            )
            run_in_parallel(*_iter_write_tasks(phase, txn, staging_dir))
            record = PhaseRecord(
                self.clock.isoformat(), phase.confirmed, counts, staging_dir
            )
            txn.progress[self._progress_key] = {
                **completed_phases,
                name: asdict(record),
            }
        log.info(
            "Load %s, phase %s: %s",
            self.name,
            name,
            "stored" if phase.confirmed else "invalid, nothing stored",
        )
        self._publish_rejects([record])
        return phase

    def reject_folders(self) -> dict[str, str]:
        """Return the path to each table's rejected rows. Tables with no rejects are omitted."""
        folder = f"{self.folder}/rechazos"
        return {
            table: f"{folder}/{table}"
            for table in files.list_folder(self._spark, folder)
        }

    def record_damage(
        self, defects_by_table: Mapping[str, Sequence[FileDefect]]
    ) -> None:
        """Report each table's corrupt files, if any, under ``ilegibles/``. Each restart writes a separate report."""
        rows = [
            (table, *defect)
            for table, defects in defects_by_table.items()
            for defect in defects
        ]
        if rows:
            self._publish_summary(
                rows,
                _CORRUPT_FILES_SCHEMA,
                f"{self.folder}/ilegibles/{files.unique_name('lectura')}",
            )

    def finish(self, input_counts: Mapping[str, int] | None = None) -> DataFrame:
        """Write the row count report if missing and return it. ``input_counts`` covers tables no phase processed."""
        records = self.finished_phases().values()
        self._publish_rejects(records)
        report_path = f"{self.folder}/informe"
        if not files.exists(self._spark, report_path):
            self._publish_summary(
                self._report(records, input_counts or {}), _REPORT_SCHEMA, report_path
            )
        return read_csv(self._spark, [report_path], _REPORT_SCHEMA)

    @property
    def _progress_key(self) -> str:
        return f"load:{self.name}"

    def _report(
        self, records: Iterable[PhaseRecord], input_counts: Mapping[str, int]
    ) -> list[tuple]:
        counts = {
            table: [row_count, *(0 for _ in ACTIONS)]
            for table, row_count in input_counts.items()
        }
        for record in records:
            for table, action_counts in record.counts.items():
                counts[table] = [
                    sum(action_counts.values()),
                    *(
                        action_counts[action] if record.confirmed else 0
                        for action in ACTIONS
                    ),
                ]
        tables = self.database.snapshot()
        confirmed = self.confirmed
        final_counts = collect_row_counts(tables, counts)
        return [
            (table, *counts[table], final_counts[table], confirmed)
            for table in tables
            if table in counts
        ]

    def _publish_summary(self, rows: Sequence[Sequence], ddl: str, path: str) -> None:
        staging_dir = files.staging_path(self.folder)
        write_summary_csv(self._spark, rows, ddl, staging_dir)
        files.publish(self._spark, staging_dir, path)

    def _publish_rejects(self, records: Iterable[PhaseRecord]) -> None:
        for staging_dir in (record.staged_rejects for record in records):
            for table in files.list_folder(self._spark, staging_dir):
                files.publish(
                    self._spark,
                    f"{staging_dir}/{table}",
                    f"{self.folder}/rechazos/{table}",
                )


def _iter_write_tasks(
    phase: Phase, changes: Transaction, reject_folder: str
) -> Iterator[Callable[[], None]]:
    """Yield independent tasks that write a phase's table changes and rejected rows. Empty outputs are not written."""
    for table, merge in phase.merges.items():
        if phase.confirmed:
            yield partial(_store, changes, table, merge)
        if merge.count(REJECTED):
            rebalanced_df = merge.rejects.hint("rebalance").sortWithinPartitions(SEQ)
            yield partial(write_csv, rebalanced_df, f"{reject_folder}/{table}")


def _store(changes: Transaction, table: str, merge: MergePlan) -> None:
    if merge.count(UPDATED):
        changes.update(table, merge.updated_ids, merge.patched, merge.maybe_updated)
    if merge.count(INSERTED):
        changes.append(table, merge.new_rows)
