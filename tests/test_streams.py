from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clubflow.plans import streams
from clubflow.plans.file_ingest import PARKING_FORMAT
from clubflow.sinks.outbox import Destination
from clubflow.sources.csv_splits import split_large_contents
from clubflow.sources.tables import SCHEMAS
from clubflow.streaming.replay import read_inbox_stream
from clubflow.transport import Response
from tests.helpers import (
    NOON,
    CallLog,
    make_arrow_table,
    bag,
    make_df,
    make_ticket_page,
    values,
    write_tables,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that writes one inbox file per batch of rows and returns the inbox stream."""
    inbox = Path(tmp_path, "inbox")
    inbox.mkdir()

    def write_batches(table, *batches):
        for rows in batches:
            pq.write_table(
                make_arrow_table(SCHEMAS[table], rows),
                inbox / f"{len(list(inbox.iterdir()))}.parquet",
            )
        return read_inbox_stream(spark, str(inbox), SCHEMAS[table], batch_bytes=1)

    return write_batches


def crash_before_checkpoint_commit(monkeypatch, job):
    """Run a job and crash it after its first micro-batch is written but before the checkpoint commits."""
    original_run = streams._run

    def crashing_run(stream_df, write_batch, *args):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise ConnectionError("crashed")

        return original_run(stream_df, write_and_crash, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(streams, "_run", crashing_run)
        job()


def change(change_id, sale_id, day, is_deleted=None):
    transaction_date = day and datetime(2025, 3, day)
    return {
        "change_id": change_id,
        "sale_id": sale_id,
        "status": f"change {change_id}",
        "transaction_date": transaction_date,
        "is_deleted": is_deleted,
    }


def test_late_and_replayed_changes_do_not_overwrite_or_undelete_rows(
    spark, warehouse, arrive, monkeypatch
):
    ledger_df = make_df(
        spark,
        SCHEMAS["ticket_ledger"],
        [{"sale_id": key, "status": "old"} for key in (1, 2, 2, 3, None)],
    )
    job = partial(streams.keep_tickets_current, warehouse=warehouse, ledger=ledger_df)
    initial_stream = arrive(
        "ticket_updates",
        [
            change(1, 2, 9),
            change(2, 3, 9, True),
            change(3, None, 9),
            change(4, None, 9),
        ],
    )
    crash_before_checkpoint_commit(monkeypatch, lambda: job(initial_stream))
    assert values(warehouse.table("tickets"), "sale_id") == [None, 1, 2]
    assert job(
        arrive(
            "ticket_updates", [change(5, 2, 1), change(6, 3, None), change(7, 4, None)]
        )
    )
    tickets_df = warehouse.table("tickets").select("sale_id", "status")
    assert bag(tickets_df) == bag(
        [(None, "old"), (1, "old"), (2, "change 1"), (4, "change 7")]
    )
    assert values(warehouse.table("tickets_rejects"), "change_id") == [3, 4]


def test_stream_stops_when_time_budget_expires_and_next_run_resumes(warehouse, arrive):
    pages = arrive(
        "ticket_pages",
        *([make_ticket_page(n, [{"_id": n}])] for n in range(4)),
        [make_ticket_page(9, "")],
    )
    assert not streams.land_ticket_records(pages, warehouse, time_budget_seconds=0)
    assert 1 <= warehouse.table("ticket_records").count() < 4
    assert streams.land_ticket_records(pages, warehouse)
    assert values(warehouse.table("ticket_records"), "record") == [
        f'{{"_id":{n}}}' for n in range(4)
    ]
    assert values(warehouse.table("ticket_records_rejects"), "reason") == ["empty_body"]


def test_events_are_not_lost_or_duplicated_on_retry(warehouse, arrive, tmp_path):
    calls = CallLog(tmp_path / "calls")

    def make_destination(rejected_id):
        def receive(row):
            if row["payload_id"] == rejected_id:
                return Response(400)
            calls.add(row["payload_id"])
            return Response(200)

        return Destination(receive)

    changes = arrive(
        "ticket_updates", [change(1, 7, 1), change(2, 7, 1), change(3, None, 1)]
    )
    with pytest.raises(StreamingQueryException, match="1 payloads were not accepted"):
        streams.publish_change_events(changes, warehouse, make_destination("ticket-2"))
    streams.publish_change_events(
        arrive("ticket_updates", [change(2, 7, 1), change(4, 7, 1)]),
        warehouse,
        make_destination(None),
    )
    assert (
        calls.entries()
        == values(warehouse.table("event_outbox"), "payload_id")
        == [
            "ticket-1",
            "ticket-2",
            "ticket-4",
        ]
    )
    assert values(warehouse.table("event_rejects"), "change_id") == [3]


def test_scans_are_deduplicated_regardless_of_lateness(
    spark, warehouse, arrive, monkeypatch
):
    def make_scan(scan_id, minutes):
        return (
            scan_id,
            scan_id,
            "G1",
            "West",
            "admitted",
            NOON + timedelta(minutes=minutes),
        )

    games_df = make_df(spark, SCHEMAS["game_schedule"], [("game", "G1", None, NOON)])
    job = partial(streams.count_admissions, warehouse=warehouse, games=games_df)
    crash_before_checkpoint_commit(
        monkeypatch,
        lambda: job(
            arrive(
                "gate_scans",
                [make_scan(1, -6000), make_scan(2, 105), make_scan(3, 106)],
            )
        ),
    )
    job(arrive("gate_scans", [make_scan(1, -6000), make_scan(4, -5986)]))
    counts_df = warehouse.table("admission_counts").drop("product_id")
    assert bag(counts_df) == bag(
        [(NOON - timedelta(minutes=6000), 2), (NOON + timedelta(minutes=105), 1)]
    )


def test_replayed_or_resent_file_is_loaded_once(warehouse, arrive, monkeypatch):
    files = arrive(
        "drop_files",
        [
            ("parking/a.csv", NOON, b'\n\namount\n"1,000"\n1,2\n'),
            ("notes/b.csv", NOON, b""),
        ],
    )
    crash_before_checkpoint_commit(
        monkeypatch, lambda: streams.load_parking_files(files, warehouse)
    )
    streams.load_parking_files(
        arrive(
            "drop_files",
            [
                ("parking/empty.csv", datetime(1999, 1, 1), b""),
                ("parking/a.csv", NOON, b""),
            ],
        ),
        warehouse,
    )
    assert bag(warehouse.table("parking_register")) == bag(
        [("parking/a.csv", 1, 1, 1000), ("parking/empty.csv", 0, 0, 0)]
    )
    assert values(warehouse.table("parking_arrivals"), "amount") == [1000]
    assert values(warehouse.table("parking_arrivals_rejects"), "raw_fields") == [
        ["1", "2"]
    ]


def test_large_streamed_file_is_loaded_in_splits(spark, warehouse, arrive):
    lines = b"".join(b'%d,2,"two\nlines"\r\n' % number for number in range(300))
    rows = [
        (
            "parking/large.csv",
            NOON,
            b"title\n\ntransaction_id,amount,remark\n" + lines + b"short\n",
        ),
        ("parking/small.csv", NOON, b"\n\namount\n5\n"),
        ("parking/lost.csv", NOON, None),
    ]
    with split_large_contents(
        make_df(spark, SCHEMAS["drop_files"], rows), PARKING_FORMAT, 1000
    ) as splits_df:
        sizes = [len(split.content or b"") for split in splits_df.collect()]
    assert len(sizes) == 8 and max(sizes) < 1100
    streams.load_parking_files(arrive("drop_files", rows), warehouse, block_bytes=1000)
    assert bag(warehouse.table("parking_register")) == bag(
        [
            ("parking/large.csv", 300, 1, 600),
            ("parking/small.csv", 1, 0, 5),
            ("parking/lost.csv", 0, 0, 0),
        ]
    )
    loaded_df = (
        warehouse.table("parking_arrivals")
        .filter("amount = 2")
        .select("transaction_id", "remark")
    )
    assert bag(loaded_df) == bag((number, "two\nlines") for number in range(300))


def test_stream_job_resumes_from_provided_warehouse(spark, warehouse, arrive, tmp_path):
    for page_id in (1, 2):
        arrive("ticket_pages", [make_ticket_page(page_id, [{"_id": page_id}])])
        landed_df = streams.ticket_cursor_stream(
            spark, "", warehouse=warehouse, inbox=str(tmp_path / "inbox")
        )
    assert values(landed_df, "id") == [1, 2]
    data_dir = write_tables(tmp_path / "data [1]", ticket_updates=[change(1, 7, 1)])
    for _ in range(2):
        events_df = streams.change_event_stream(spark, data_dir, warehouse=warehouse)
    assert values(events_df, "event_id") == ["ticket-1"]
