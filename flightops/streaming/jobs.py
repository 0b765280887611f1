"""Registry of streaming jobs by name, each with its input schemas and target table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter

from flightops.airport import AUDIT_LOG, BAG, BOARDING, TICKET
from flightops.plans.requests import BOARDING_REQUEST
from flightops.sources.delivery import lines_ddl
from flightops.storage.database import Database
from flightops.streaming import deliveries, monitors
from flightops.streaming.sink import MAX_BYTES_PER_BATCH, read_parquet_stream


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes to ``table``. ``build`` takes a database and one stream per DDL schema in ``inputs``."""

    build: Callable[..., DataStreamWriter]
    inputs: Sequence[str]
    table: str

    def writer(
        self,
        database: Database,
        input_dirs: Sequence[str],
        batch_bytes: int = MAX_BYTES_PER_BATCH,
    ) -> DataStreamWriter:
        """Build the job's writer, streaming Parquet files from ``input_dirs`` (one directory per input)."""
        if len(input_dirs) != len(self.inputs):
            raise ValueError(
                f"{self.table} is fed from {len(self.inputs)} folder(s), not {len(input_dirs)}"
            )
        streams = (
            read_parquet_stream(database.spark, path, ddl, batch_bytes)
            for path, ddl in zip(input_dirs, self.inputs)
        )
        return self.build(database, *streams)


JOBS = {
    "tickets": StreamJob(deliveries.merge_tickets, [lines_ddl(TICKET)], TICKET.name),
    "bag_status": StreamJob(
        deliveries.track_bags, [lines_ddl(BAG)], deliveries.BAG_STATUS
    ),
    "audit": StreamJob(
        deliveries.ingest_audit_entries, [lines_ddl(AUDIT_LOG)], AUDIT_LOG.name
    ),
    "boarding_requests": StreamJob(
        deliveries.decide_boardings, [lines_ddl(BOARDING_REQUEST)], deliveries.DECISIONS
    ),
    "occupancy": StreamJob(
        monitors.track_occupancy, [TICKET.ddl], monitors.LIVE_OCCUPANCY
    ),
    "gate_throughput": StreamJob(
        monitors.count_gate_scans, [BOARDING.ddl], monitors.GATE_THROUGHPUT
    ),
    "bag_matches": StreamJob(
        monitors.match_bags_with_boardings,
        [BAG.ddl, BOARDING.ddl],
        monitors.BAG_MATCHES,
    ),
    "operator_sessions": StreamJob(
        monitors.track_operator_sessions, [AUDIT_LOG.ddl], monitors.SESSIONS
    ),
}
