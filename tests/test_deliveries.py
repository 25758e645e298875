"""Tests for outbox delivery, receivers and bulk jobs. All personal data is synthetic."""

import csv
import io
import json
import os
from collections import Counter, defaultdict
from datetime import UTC, datetime
from decimal import Decimal
from urllib.parse import parse_qsl

import pytest

from clubflow import journal
from clubflow.plans import deliveries
from clubflow.plans.reject_reports import marketing_rejects
from clubflow.sinks.bulk_jobs import (
    BulkJob,
    read_bulk_rejects,
    build_csv_chunks,
    deliver_bulk,
    parse_sent_rows,
)
from clubflow.sinks.outbox import DeliveryError, Destination, Outbox
from clubflow.sinks.payloads import AGENT_FIELDS, build_item_payloads
from clubflow.sinks.receivers import (
    AudienceReceiver,
    BulkJobReceiver,
    JsonReceiver,
    MarketingReceiver,
)
from clubflow.sinks.sequences import SequenceOutbox
from clubflow.transport import RateLimit, Response, RetryPolicy
from tests.helpers import CallLog, bag, make_df, read_input_rows, values, write_tables

NO_DELAY_RETRY = RetryPolicy(5, 0)


@pytest.fixture
def calls(tmp_path):
    return CallLog(tmp_path / "calls")


@pytest.fixture
def outbox_with(spark, tmp_path):
    """Return a factory that reopens the same outbox path on each call, simulating a job restart."""

    def open_outbox(receiver, kind=Outbox, quota=None):
        return kind(
            spark,
            str(tmp_path / "outbox"),
            Destination(receiver, NO_DELAY_RETRY, quota),
        )

    return open_outbox


def test_member_payloads_include_all_contacts_in_order(spark, any_data_dir):
    members = [
        {
            **{
                name: contact[name]
                for name in ("account_id", "email", "first_name", "last_name")
            },
            "serviceRepresentative": {
                field: contact[name] for name, field in AGENT_FIELDS.items()
            },
        }
        for contact in sorted(
            read_input_rows(any_data_dir, "fan_contacts"),
            key=lambda contact: contact["account_id"],
        )
    ]
    batches = [members[start : start + 25] for start in range(0, len(members), 25)]
    sent_rows = (
        deliveries.member_app_delivery(spark, any_data_dir)
        .orderBy("batch_no")
        .collect()
    )
    assert [(*row[:4], json.loads(row.payload)) for row in sent_rows] == [
        (
            n,
            len(batch),
            batch[0]["account_id"],
            batch[-1]["account_id"],
            {"members": batch},
        )
        for n, batch in enumerate(batches, start=1)
    ]


def test_failures_are_retried_and_recorded_and_rerun_resends_only_failures(
    spark, outbox_with, calls
):
    def failing_receiver(row):
        if row["batch_no"] == 2:
            raise TimeoutError("timed out")
        return Response(400 if row["batch_no"] == 3 else 200)

    def fake_service(request):
        calls.add([request.method, request.url, json.loads(request.body)])
        return Response(202)

    df = make_df(spark, "id int, score double", [(n, float("nan")) for n in range(4)])
    failing_outbox = outbox_with(failing_receiver)
    with pytest.raises(DeliveryError, match="2 payloads"):
        failing_outbox.deliver(
            lambda: build_item_payloads(df, ["id"], "fans", "upsert", size=1)
        )
    assert Counter(values(failing_outbox.receipts(), "error")) == {
        None: 2,
        "TimeoutError: timed out": 5,
        "status 400": 1,
    }
    for _ in range(2):
        outbox_with(JsonReceiver(fake_service), quota=RateLimit(100, 1)).deliver(
            lambda: pytest.fail("built again")
        )
    url = "data/v1/async/dataextensions/key:fans/rows"
    assert sorted(calls.entries(), key=str) == [
        ["PUT", url, {"items": [{"id": n, "score": None}]}] for n in (1, 2)
    ]


@pytest.mark.parametrize("kind", [Outbox, SequenceOutbox])
def test_task_retry_after_worker_crash_skips_delivered_payloads(
    spark, outbox_with, calls, monkeypatch, kind
):
    def crash_once(row):
        calls.add([row["payload_id"], row["idempotency_key"]])
        if len(calls.entries()) == 4:
            os._exit(1)
        return Response(200)

    monkeypatch.setattr(journal, "FLUSH_SECONDS", 0)
    payloads_df = spark.range(1, 7, numPartitions=1).selectExpr(
        "string(id) AS payload_id",
        "'a' AS sequence",
        "id AS sequence_no",
        "'{}' AS payload",
    )
    outbox = outbox_with(crash_once, kind)
    (outbox.publish if kind is SequenceOutbox else outbox.deliver)(lambda: payloads_df)
    assert [payload_id for payload_id, _ in calls.entries()] == list("1234456")
    assert len({key for _, key in calls.entries()}) == 6
    assert values(outbox.receipts(), "payload_id") == list("123456")


def test_rejects_invalid_methods_and_operations(spark):
    with pytest.raises(ValueError, match="method"):
        build_item_payloads(spark.range(1), ["id"], "fans", "delete")
    with pytest.raises(ValueError, match="operation"):
        BulkJob("Contact", "merge")
    with pytest.raises(ValueError, match="external id"):
        BulkJob("Contact", "upsert")


def test_final_batch_is_sent_last_and_session_persists_across_restarts(
    spark, outbox_with, calls, tmp_path
):
    fans = [
        {"account_id": n, "email": f"fan{n}@example.com", "opted_in": True}
        for n in range(10_001)
    ]
    data_dir = write_tables(tmp_path / "data", fan_contacts=fans)

    def make_outbox(rejected_batch_no):
        def receive(row):
            calls.add(list(json.loads(row["payload"])["session"].values()))
            assert "@" not in row["payload"]
            return Response(400 if row["batch_no"] == rejected_batch_no else 200)

        return outbox_with(receive)

    first_run_time = datetime.fromtimestamp(1744696800, UTC)
    with pytest.raises(DeliveryError):
        deliveries.audience_replace_delivery(
            spark, data_dir, outbox=make_outbox(2), run_time=first_run_time
        )
    assert sorted(calls.entries()) == [[1744696800, 1, False], [1744696800, 2, False]]
    deliveries.audience_replace_delivery(spark, data_dir, outbox=make_outbox(None))
    assert calls.entries()[2:] == [[1744696800, 2, False], [1744696800, 3, True]]


def test_audience_receiver_sends_batch_and_session_as_form_fields():
    row = {"method": "POST", "url": "7/usersreplace", "idempotency_key": "k"}
    request = AudienceReceiver(lambda request: request)(
        {**row, "payload": '{"data": [], "session": {}}'}
    )
    assert dict(parse_qsl(request.body)) == {"payload": '{"data": []}', "session": "{}"}


def test_marketing_receiver_polls_until_results_are_ready():
    bodies = [
        b'{"requestStatus": "Pending"}',
        None,
        b'{"requestStatus": "Done"}',
        b"[]",
    ]
    endpoints = []

    def fake_service(request):
        endpoints.append(request.url.rpartition("/")[2])
        return Response(200 if bodies[0] else 503, bodies.pop(0))

    assert (
        MarketingReceiver(fake_service, poll_seconds=0)
        .results({"answer": '{"requestId": "r"}'})
        .text
        == "[]"
    )
    assert endpoints == ["status", "status", "status", "results"]


def test_accepted_batch_is_not_reposted_when_fetching_results_fails(
    spark, outbox_with, calls
):
    def make_outbox(results_status):
        def handle_request(request):
            calls.add(request.method)
            items = [
                {"status": "OK"},
                {
                    "keys": {"sale_id": 7},
                    "status": "Error",
                    "errorCode": 2,
                    "message": "no",
                },
            ]
            body = json.dumps({"requestId": "r", "items": items}).encode()
            return Response(
                results_status if request.url.endswith("results") else 202, body
            )

        return outbox_with(MarketingReceiver(handle_request, poll_seconds=0))

    with pytest.raises(DeliveryError):
        make_outbox(503).deliver(
            lambda: build_item_payloads(spark.range(2), ["id"], "fans", "insert")
        )
    make_outbox(200).deliver(lambda: pytest.fail("built again"))
    assert calls.entries().count("POST") == 1
    assert bag(marketing_rejects(make_outbox(200))) == bag(
        [('{"batch_no":1}', 2, 7, "Error", 2, "no")]
    )


def notes(spark, n_rows):
    texts = [
        'say "hi"',
        "a,b",
        "two\r\nlines\n",
        "",
        None,
        " ",
        '"',
        "x" * 50_000 + '"' * 20_000,
    ]
    timestamp = datetime(2024, 3, 5, 19, 4, 5, 120)
    rows = [
        (n, texts[n % len(texts)], Decimal(5), timestamp, timestamp.replace(tzinfo=UTC))
        for n in range(n_rows)
    ]
    return make_df(
        spark,
        "id int, note string, spend decimal(18,2), wall timestamp_ntz, zoned timestamp",
        rows,
    )


def reassemble_payloads(chunks_df):
    parts = defaultdict(str)
    for chunk in chunks_df.orderBy("part_no", "piece_no").collect():
        parts[chunk.part_no] += chunk.payload
    return list(parts.values())


def test_chunks_concatenate_into_one_standard_csv_payload_per_part(spark):
    df = notes(spark, 29)
    chunks_df = build_csv_chunks(
        df, "id", BulkJob("Note", "insert", single_part_rows=20, piece_rows=3)
    )
    parts = [
        list(csv.reader(io.StringIO(payload, newline="")))
        for payload in reassemble_payloads(chunks_df)
    ]
    assert [len(part) - 1 for part in parts] == [4, 4, 4, 4, 4, 9] and all(
        part[0] == df.columns for part in parts
    )
    timestamps = ["2024-03-05T19:04:05.000120", "2024-03-05T19:04:05.000120+0000"]
    expected = [
        [str(n), "#N/A" if note is None else note, "5.00", *timestamps]
        for n, note in df.select("id", "note").collect()
    ]
    assert [record for part in parts for record in part[1:]] == expected
    numbered_records = [
        (p, r, *record)
        for p, part in enumerate(parts, 1)
        for r, record in enumerate(part)
        if r
    ]
    assert bag(parse_sent_rows(chunks_df, df.columns)) == bag(numbered_records)


def test_parts_are_split_to_fit_max_part_bytes(spark):
    payloads = reassemble_payloads(
        build_csv_chunks(
            spark.range(1000), "id", BulkJob("Note", "delete", max_part_bytes=300)
        )
    )
    assert max(map(len, payloads)) <= 300
    assert [int(line) for payload in payloads for line in payload.split()[1:]] == list(
        range(1000)
    )


def crm(calls, rejected_upload=None, final_state="JobComplete"):
    """Return a receiver backed by a fake CRM that accepts one upload per job.

    Each job reports its minimum id as failed and its maximum id as unprocessed.
    """

    def handle_request(request):
        if request.method == "POST":
            calls.add(["open", json.loads(request.body)])
            return Response(
                200, json.dumps({"id": request.headers["Idempotency-Key"]}).encode()
            )
        job_id = request.url.split("/")[2]
        job_calls = {
            entry[0]: entry[2] for entry in calls.entries() if entry[1] == job_id
        }
        if request.method == "PUT":
            body = b"".join(request.body)
            if (
                "PUT" in job_calls
                or body == rejected_upload
                or request.headers["Content-Length"] != str(len(body))
            ):
                return Response(400)
            calls.add(["PUT", job_id, body.decode()])
            return Response(201)
        if request.method == "PATCH":
            calls.add(["PATCH", job_id, request.body])
            return Response(200, b'{"state": "UploadComplete"}')
        if request.url.endswith(job_id):
            return Response(
                200,
                json.dumps(
                    {"state": final_state if "PATCH" in job_calls else "Open"}
                ).encode(),
            )
        ids = list(map(int, job_calls["PUT"].split()[1:]))
        report = (
            f"sf__Error,id\nlocked,{min(ids)}\n"
            if "failed" in request.url
            else f"id\n{max(ids)}\n"
        )
        return Response(200, report.encode())

    return BulkJobReceiver(handle_request, poll_seconds=0)


def test_bulk_delivery_creates_one_job_per_part_and_keeps_all_rejects(
    spark, outbox_with, calls
):
    job = BulkJob("Contact", "upsert", "id", single_part_rows=5, piece_rows=1)
    with pytest.raises(DeliveryError):
        deliver_bulk(outbox_with(crm(calls, b"id\n2\n3\n")), spark.range(12), "id", job)
    assert Counter(entry[0] for entry in calls.entries()) == {
        "open": 6,
        "PUT": 5,
        "PATCH": 5,
    }
    restarted_outbox = outbox_with(crm(calls))
    deliver_bulk(restarted_outbox, spark.range(12), "id", job)
    assert Counter(entry[0] for entry in calls.entries()) == {
        "open": 6,
        "PUT": 6,
        "PATCH": 6,
    }
    assert (
        calls.entries()[0][1].items()
        >= {
            "object": "Contact",
            "operation": "upsert",
            "externalIdFieldName": "id",
        }.items()
    )
    assert bag(
        read_bulk_rejects(restarted_outbox, ["id"]).drop("raw_fields", "job_state")
    ) == bag(
        (
            n // 2 + 1,
            *(("unprocessed", None) if n % 2 else ("failed", "locked")),
            str(n),
        )
        for n in range(12)
    )


def test_large_part_is_uploaded_once_in_order_and_aborted_job_raises(
    spark, outbox_with, calls
):
    outbox = outbox_with(crm(calls, final_state="Aborted"))
    for _ in range(2):
        with pytest.raises(DeliveryError):
            deliver_bulk(outbox, spark.range(6000), "id", BulkJob("Contact", "insert"))
    uploads = [entry[2] for entry in calls.entries() if entry[0] == "PUT"]
    assert uploads == ["".join(f"{line}\n" for line in ["id", *range(6000)])]
    assert values(outbox.answers(), "payload_id") == ["part 1 open", "part 1 upload"]
    assert bag(read_bulk_rejects(outbox, ["id"]).select("job_state", "id")) == bag(
        [("Aborted", "0"), ("Aborted", "5999")]
    )


def test_publish_stops_once_all_sequences_have_failed(spark, outbox_with, monkeypatch):
    outbox = outbox_with(lambda row: Response(400), SequenceOutbox)
    send_results = []
    original_send = outbox._send_in_order
    monkeypatch.setattr(
        outbox,
        "_send_in_order",
        lambda *args: send_results.append(original_send(*args)),
    )
    events_df = spark.range(1, 9).selectExpr(
        "string(id) AS payload_id",
        "'a' AS sequence",
        "id AS sequence_no",
        "'' AS payload",
    )
    assert (
        values(outbox.publish(lambda: events_df, events_per_wave=1), "state")
        == ["failed"] + ["not_sent"] * 7
    )
    assert len(send_results) == 1


def test_rejection_blocks_only_its_sequence_across_batches_and_restart_resumes(
    spark, outbox_with, calls
):
    def make_outbox(rejected_payload):
        def receive(row):
            calls.add(row["payload"])
            return Response(400 if row["payload"] == rejected_payload else 200)

        return outbox_with(receive, SequenceOutbox)

    events = [
        (name, n, f"{name}{n}", f"{name}{n}") for name in "ab" for n in range(5, 0, -1)
    ]
    events_df = make_df(
        spark,
        "sequence string, sequence_no bigint, payload_id string, payload string",
        events,
    )
    states = dict(
        make_outbox("a2")
        .publish(lambda: events_df, events_per_wave=3)
        .select("payload", "state")
        .collect()
    )
    assert [states[f"a{n}"] for n in range(1, 6)] == [
        "sent",
        "failed",
        "not_sent",
        "not_sent",
        "not_sent",
    ]
    assert {states[f"b{n}"] for n in range(1, 6)} == {"sent"}

    restarted_outbox = make_outbox(None)
    assert set(
        values(restarted_outbox.publish(lambda: events_df, events_per_wave=3), "state")
    ) == {"sent"}
    attempts = {
        name: [payload for payload in calls.entries() if payload[0] == name]
        for name in "ab"
    }
    assert attempts == {
        "a": ["a1", "a2", "a2", "a3", "a4", "a5"],
        "b": ["b1", "b2", "b3", "b4", "b5"],
    }
    assert (
        bag(restarted_outbox.published()) == bag(events)
        and min(values(restarted_outbox.receipts(), "elapsed_seconds")) > 0
    )
