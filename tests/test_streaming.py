"""Streaming tests with hand-written late and out-of-order batches. Each query is restarted before every batch."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from flightops import Database
from flightops.airport import AUDIT_LOG, BAG, BOARDING, SCHEMA, TICKET
from flightops.cli import main
from flightops.functions.times import get_current_time
from flightops.presets import CLOCK
from flightops.sources.literals import create_local_df
from flightops.storage.versions import VersionLog
from flightops.streaming import deliveries, monitors
from flightops.streaming.sink import read_parquet_stream
from tests.support.tables import lines, row, collect_tuples, write_tables

FOREIGN_KEYS = {"ticket_aereo_id": "1", "vuelo_id": "1"}


def at(minutes):
    return datetime(2025, 1, 1) + timedelta(minutes=minutes)


@pytest.fixture
def database(spark, tmp_path):
    tables = {name: [row(name, 1)] for name in SCHEMA}
    tables["vuelo"] = [row("vuelo", n, capacidad_pasajeros=4) for n in (1, 2)]
    tables["ticket_aereo"] = [
        row("ticket_aereo", 1, pnr="A", asiento="1A"),
        row("ticket_aereo", 2),
        row("ticket_aereo", 3, vuelo_id=2),
    ]
    return Database(spark, write_tables(tmp_path / "db", tables))


@pytest.fixture
def feed(spark, database, tmp_path):
    """Provide a helper that appends one batch per input, runs the job on all available data and returns a snapshot."""

    def run(job, *batches, **options):
        streams = []
        for index, batch_df in enumerate(batches):
            batch_df.write.mode("append").parquet(str(tmp_path / f"in{index}"))
            streams.append(
                read_parquet_stream(
                    spark, str(tmp_path / f"in{index}"), batch_df.schema.toDDL()
                )
            )
        job(database, *streams, **options).trigger(
            availableNow=True
        ).start().awaitTermination()
        return database.snapshot()

    return run


@pytest.fixture
def typed(spark):
    def build(spec, *rows):
        return create_local_df(
            spark,
            (row(spec.name, values.pop("id", 1), **values).values() for values in rows),
            spec.ddl,
        )

    return build


def test_merge_tickets_keeps_latest_record_regardless_of_arrival_order(spark, feed):
    def make_ticket(seq, pnr, seat=None, flight_id="1"):
        fields = {
            "pasajero_id": "1",
            "vuelo_id": flight_id,
            "estado_ticket": "E",
            "fecha_emision": f"2024-12-{seq:02}",
        }
        return {"seq": seq, "pnr": pnr, "asiento": seat, **fields}

    for batch in (
        [make_ticket(5, "n", "5A"), make_ticket(6, "a", flight_id="2")],
        [
            make_ticket(2, "Ñ", "2A"),
            make_ticket(3, "A", "3A"),
            make_ticket(9, "N", flight_id="7"),
        ],
    ):
        tables = feed(
            deliveries.merge_tickets, lines(spark, TICKET, *batch), clock=CLOCK
        )
    assert sorted(collect_tuples(deliveries.streamed_tickets(tables)))[2:] == [
        ("A", 1, 2, None, "E", at(0), False, 6),
        ("Ñ", 1, 1, "5A", "E", datetime(2024, 12, 2), True, 5),
    ]
    assert sorted(collect_tuples(tables[TICKET.name], "id", "pnr")) == [
        (1, "A"),
        (2, "2"),
        (3, "3"),
        (4, "Ñ"),
    ]
    assert collect_tuples(
        tables["cuarentena_ticket_aereo"], "seq", "vuelo_id", "motivo"
    ) == [(9, "7", "referencia")]


def test_sparse_updates_write_only_changed_rows(spark, database, feed):
    with database.transaction() as txn:
        values = {
            name: lit(value)
            for name, value in row("ticket_aereo", 0).items()
            if name != "id"
        }
        tickets_df = spark.range(4000, numPartitions=40).withColumns(
            values | {"pnr": col("id").cast("string")}
        )
        txn.replace(TICKET.name, tickets_df)
    files_before = set(database.snapshot()[TICKET.name].inputFiles())
    fields = {
        "pasajero_id": "1",
        "vuelo_id": "2",
        "estado_ticket": "E",
        "fecha_emision": "2024-12-01",
    }
    rebooked_df = lines(
        spark, TICKET, *({"pnr": str(n), **fields} for n in range(0, 4000, 100))
    )

    after_df = feed(deliveries.merge_tickets, rebooked_df, clock=CLOCK)[TICKET.name]

    assert len(files_before) == 40 and files_before < set(after_df.inputFiles())
    assert spark.read.parquet(*set(after_df.inputFiles()) - files_before).count() == 40
    assert dict(collect_tuples(after_df.groupBy("vuelo_id").count())) == {
        1: 3960,
        2: 40,
    }


def test_backlog_is_processed_in_bounded_batches(database, typed, tmp_path):
    for _ in range(3):
        typed(BOARDING, {}).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "in")
        )
    assert (
        main(
            [
                "stream",
                database.root,
                "gate_throughput",
                str(tmp_path / "in"),
                "--batch-bytes",
                "1",
            ]
        )
        == 0
    )
    tables = database.snapshot()
    assert tables.version == 3 and collect_tuples(
        tables[monitors.GATE_THROUGHPUT], "escaneos"
    ) == [(3,)]


def test_late_bag_record_updates_only_columns_not_set_by_newer_records(spark, feed):
    tables = feed(
        deliveries.track_bags,
        lines(
            spark,
            BAG,
            {"seq": 9, "id": "1", **FOREIGN_KEYS, "vuelo_id": "2"},
            {"id": "8", **FOREIGN_KEYS},
        ),
    )
    assert collect_tuples(tables[deliveries.BAG_STATUS], "estado") == [("x",)]
    tables = feed(
        deliveries.track_bags,
        lines(
            spark,
            BAG,
            {"seq": 4, "id": "1", **FOREIGN_KEYS, "estado": "PERDIDO", "tag": "t" * 99},
        ),
    )
    assert collect_tuples(tables[deliveries.BAG_STATUS]) == [
        (1, 1, 2, "PERDIDO", 4, 9, 2)
    ]
    assert collect_tuples(tables["cuarentena_equipaje"], "id", "motivo") == [
        ("8", "desconocida")
    ]


def test_audit_stream_deduplicates_entries_and_compacts_files(spark, feed, monkeypatch):
    monkeypatch.setattr("flightops.streaming.sink.BATCHES_PER_COMPACTION", 2)
    entry = {"quien": "a", "que": "vuelo", "entidad_id": "1", "accion": "ALTA"}
    first_batch = [
        {"id": "1"},
        {"id": "5", "ts": "ayer"},
        {"id": "5", "detalles": "first"},
        {"id": "5"},
        {},
    ]
    for batch in (
        first_batch,
        [{"seq": 9, "id": "5.0"}, {"seq": 10, "id": "6", "ts": "1999-01-01"}],
    ):
        tables = feed(
            deliveries.ingest_audit_entries,
            lines(spark, AUDIT_LOG, *(entry | fields for fields in batch)),
            clock=CLOCK,
        )
    audit_rows = sorted(collect_tuples(tables[AUDIT_LOG.name], "id", "detalles", "ts"))
    assert audit_rows == [
        (1, None, at(0)),
        (5, "first", CLOCK),
        (6, None, datetime(1999, 1, 1)),
    ]
    assert tables["cuarentena_log_cambios"].count() == 2
    assert len(tables[AUDIT_LOG.name].inputFiles()) == 1


def test_cli_stream_uses_wall_clock_time(spark, database, tmp_path):
    entry = {
        "id": "5",
        "quien": "a",
        "que": "vuelo",
        "entidad_id": "1",
        "accion": "ALTA",
    }
    lines(spark, AUDIT_LOG, entry).write.parquet(str(tmp_path / "in"))
    start_time = get_current_time()
    assert main(["stream", database.root, "audit", str(tmp_path / "in")]) == 0
    [(entry_time,)] = collect_tuples(
        database.snapshot()[AUDIT_LOG.name].filter("id = 5"), "ts"
    )
    assert start_time <= entry_time <= get_current_time()


def test_late_boarding_scan_clears_bag_alert(feed, typed):
    def make_scan(minute, ticket_id=1, status="OK"):
        return {
            "ticket_aereo_id": ticket_id,
            "hora_embarque": at(minute),
            "estado": status,
        }

    def run_batch(bags, scans):
        tables = feed(
            monitors.match_bags_with_boardings,
            typed(BAG, *bags),
            typed(BOARDING, *scans),
        )
        return sorted(
            collect_tuples(
                tables[monitors.BAG_MATCHES], "equipaje_id", "hora_embarque", "alerta"
            )
        )

    assert run_batch(
        [{"id": 1}],
        [make_scan(361), make_scan(0, status="ok"), make_scan(-360, ticket_id=2)],
    ) == [(1, None, True)]
    assert run_batch([{"id": 2, "ticket_aereo_id": 2}], [make_scan(360)]) == [
        (1, at(360), False),
        (2, at(-360), False),
    ]
    assert run_batch(
        [], [make_scan(-361), make_scan(5), make_scan(5), make_scan(0, ticket_id=2)]
    ) == [(1, at(5), False), (2, at(-360), False)]


def test_late_audit_entry_merges_adjacent_sessions(feed, typed):
    def run_batch(*minutes):
        entries_df = typed(
            AUDIT_LOG,
            *(
                {"ts": at(minute), "que": "ticket_aereo" if minute else "vuelo"}
                for minute in minutes
            ),
        )
        return [
            session[1:]
            for session in sorted(
                collect_tuples(
                    feed(monitors.track_operator_sessions, entries_df)[
                        monitors.SESSIONS
                    ]
                )
            )
        ]

    assert run_batch(0, 30, 90, 121) == [
        (at(0), at(30), 2, 1),
        (at(90), at(90), 1, 1),
        (at(121), at(121), 1, 1),
    ]
    assert run_batch(60, 60) == [(at(0), at(90), 5, 4), (at(121), at(121), 1, 1)]
    assert run_batch(-10, 10) == [(at(-10), at(90), 7, 6), (at(121), at(121), 1, 1)]


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
@pytest.mark.parametrize(
    "job, spec, values, table, expected",
    [
        (
            monitors.track_occupancy,
            TICKET,
            {},
            monitors.LIVE_OCCUPANCY,
            (1, 3, 1, "ALTA", at(0)),
        ),
        (
            monitors.count_gate_scans,
            BOARDING,
            {"hora_embarque": at(-11)},
            monitors.GATE_THROUGHPUT,
            (1, at(-15), 3, 0, 3),
        ),
    ],
    ids=["occupancy", "gate scans"],
)
def test_batch_is_applied_exactly_once_after_job_failure(
    feed, typed, monkeypatch, published, job, spec, values, table, expected
):
    def inject_failure(version_log, version, content, original_add=VersionLog.add):
        if published:
            original_add(version_log, version, content)
        raise RuntimeError("killed for the test")

    feed(job, typed(spec, values))
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(VersionLog, "add", inject_failure)
        feed(job, typed(spec, values))
    assert collect_tuples(feed(job, typed(spec, values))[table]) == [expected]
