"""Tests for incremental syncs that resume from a saved cursor or watermark, using stub services."""

import json
from datetime import datetime

import pytest

from clubflow.plans import form_sync, ticket_cursors
from clubflow.sources.api.landing import Fetcher
from clubflow.sources.tables import SCHEMAS
from clubflow.transport import Response, RetryPolicy
from tests.helpers import CallLog, bag, make_df, values


def ok(**body):
    return Response(200, json.dumps(body).encode())


def test_ticket_sync_resumes_from_saved_cursor(spark, warehouse, tmp_path, monkeypatch):
    calls = CallLog(tmp_path / "calls")
    chains_df = make_df(
        spark, "box_office string, endpoint string", [("main", "sales")]
    )
    ledger_df = make_df(
        spark,
        SCHEMAS["ticket_ledger"],
        [{"sale_id": sale_id, "status": "old"} for sale_id in (1, 2, 2, 3, None)],
    )
    pages = [
        [
            {"_id": 2, "status": "newest", "transaction_date": "2025-03-09"},
            {"_id": 2},
            {"_id": 4},
            {"status": "no id"},
        ],
        [
            {"_id": 2, "status": "older", "transaction_date": "2025-03-01"},
            {"_id": 3, "is_deleted": True},
        ],
    ]

    def run_sync(n_pages):
        def serve_sales(request):
            page_index = int(request.params.get("cursor", 0))
            calls.add(page_index)
            return ok(
                data=pages[page_index] if page_index < n_pages else [],
                cursor=str(page_index + 1),
                has_more=False,
            )

        page_provider = ticket_cursors.make_live_page_provider(
            Fetcher({"ticket": serve_sales}), chains_df, warehouse
        )
        return bag(
            ticket_cursors.sync_tickets(page_provider, warehouse, ledger_df).select(
                "sale_id", "status", "run_no"
            )
        )

    unchanged_rows = [(1, "old", 0), (None, "old", 0), (4, None, 1)]
    assert run_sync(1) == bag([*unchanged_rows, (2, "newest", 1), (3, "old", 0)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse, "replace", lambda *args: 1 / 0)
        run_sync(2)
    assert run_sync(2) == bag([*unchanged_rows, (2, "older", 2)])
    assert calls.entries() == [0, 1, 1]
    assert values(warehouse.table("synced_sales_cursors"), "resume_cursor") == ["2"]
    assert values(warehouse.table("synced_sales_rejected_records"), "record_no") == [4]


def test_form_sync_requests_only_submissions_since_watermark(
    spark, warehouse, tmp_path
):
    calls = CallLog(tmp_path / "calls")
    forms_df = make_df(spark, "form_id bigint", [(7,), (8,)])
    timestamps = [f"2024-12-0{day} 19:04:05" for day in (1, 2, 3)]

    def run_sync(n_submissions):
        def serve_submissions(request):
            if request.url == "form/8/submission.json":
                first_page = ok(
                    pages=2, submissions=[{"id": 1, "timestamp": timestamps[0]}]
                )
                return first_page if request.params["page"] == 1 else Response(503)
            calls.add(since := request.params.get("min_time", ""))
            submissions = [
                {"id": n, "timestamp": timestamp, "data": {"seat": {"value": n}}}
                for n, timestamp in enumerate(timestamps[:n_submissions])
            ]
            return ok(
                submissions=[
                    {"id": 99},
                    *(record for record in submissions if record["timestamp"] >= since),
                ]
            )

        live_fetcher = form_sync.make_live_fetcher(
            Fetcher({"form": serve_submissions}, retry=RetryPolicy(1)), warehouse
        )
        return form_sync.sync_submissions(live_fetcher, forms_df, warehouse)

    run_sync(2)
    watermark = datetime(2024, 12, 2, 19, 4, 5)
    synced_df = run_sync(3).select(
        "form_id", "id", "run_no", "min_time", "answers.seat"
    )
    assert bag(synced_df) == bag(
        [("7", 0, 1, None, "0"), ("7", 1, 1, None, "1"), ("7", 2, 2, watermark, "2")]
    )
    assert calls.entries() == ["", timestamps[1]]
    assert bag(warehouse.table("synced_submissions_rejects")) == bag(
        [("7", '{"id":99}', "no_timestamp")]
    )
    assert values(
        warehouse.table("synced_submissions_failed_pulls"), "request_key"
    ) == ["8"]
