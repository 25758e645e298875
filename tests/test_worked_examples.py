"""Job tests with small inputs and hand-computed expected results. All people and pages are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from hashlib import sha256

import pytest

from clubflow.plans import (
    deliveries,
    fan_reports,
    game_reports,
    page_reports,
    run_reports,
    service_extracts,
    ticket_feeds,
)
from tests.helpers import NOON, bag, make_ticket_page, vendor_pages, write_tables

MONDAY, TUESDAY = ({"request_date": date(2024, 3, day)} for day in (4, 5))


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: bag(job(spark, write_tables(tmp_path, **tables)))


def rows(column_names, *values):
    return [dict(zip(column_names.split(), row)) for row in values]


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def test_mail_members(run):
    member = {"id": "m", "email_address": " A@x ", "status": "", "stats": {"opens": 3}}
    pages = vendor_pages(
        "mail_members",
        ("a", 0, {"total_items": 1001, "members": [member, member]}),
        ("a", 1000, {"members": [{"id": 5, "stats": {"opens": "many"}}]}),
        ("a", 2000, {"members": [member]}),
        ("uncounted", 0, {"members": [member]}),
    )
    assert run(service_extracts.mail_members_extract, vendor_pages=pages) == bag(
        [
            ("a", 1, 1, "m", " A@x ", "", 3),
            ("a", 1, 2, "m", " A@x ", "", 3),
            ("a", 2, 1, "5", None, None, None),
        ]
    )


def test_large_raffle_amount_preserves_decimal_precision(run):
    pages = vendor_pages(
        "raffle_sales",
        (
            "a",
            1,
            '{"items": [{"id": 1, "amount": 1234567890123456.78, "event": null}]}',
        ),
    )
    assert run(service_extracts.raffle_sales_extract, vendor_pages=pages) == bag(
        [("a", 1, 1, 1, Decimal("1234567890123456.78"), None, None)]
    )


def test_ad_leads(run):
    answers = [
        {"name": "Email", "values": ["no"]},
        {"name": "email", "values": ["a", "b"]},
        {"name": "email"},
    ]
    lead = {
        "id": "1",
        "created_time": "2024-03-05T19:00:00-05:00",
        "field_data": answers,
    }
    pages = vendor_pages(
        "ad_leads",
        ("a", "u", {"data": [{"field_data": [{"name": "interest", "values": []}]}]}),
        ("a", None, {"data": [lead], "paging": {"next": "u"}}),
        ("a", "unreached", {"data": [lead]}),
        ("broken", None, {"data": [lead], "paging": {"next": "u"}}),
    )
    assert run(service_extracts.ad_leads_extract, vendor_pages=pages) == bag(
        [
            ("a", 2, 1, 1, "1", datetime(2024, 3, 6), "a", None),
            ("a", 1, 2, 1, None, None, None, None),
        ]
    )


def test_social_audience(run):
    mediums = [
        {"medium": "quiet"},
        {
            "medium": "video",
            "channels": [{"id": 1, "followers": 9}, {"followers": "x"}],
        },
    ]
    pages = vendor_pages(
        "social_audience",
        ("a", 1, {"mediums": [{"channels": [{"id": 0}]}]}, MONDAY),
        ("a", 1, {"day": "2024-03-03", "mediums": mediums}, MONDAY),
        ("a", 1, {"message": "busy"}, TUESDAY),
    )
    assert run(service_extracts.social_audience_extract, vendor_pages=pages) == bag(
        [
            ("a", 2, 2, 1, date(2024, 3, 3), "video", 1, 9),
            ("a", 2, 2, 2, date(2024, 3, 3), "video", None, None),
        ]
    )


def test_social_assets(run):
    entity = {
        "entity_name": "Club",
        "by_asset": [{"asset": "shirt", "value": 1.5, "metrics": {"impressions": 7}}],
    }
    report = {
        "entity_id": "e",
        "start_date": "2024-03-04",
        "end_date": "soon",
        "entity": entity,
    }
    pages = vendor_pages(
        "social_assets",
        ("a", 1, report, MONDAY),
        ("a", 1, report, TUESDAY),
        ("a", 1, {"entity_id": "e"}, TUESDAY),
    )
    assert run(service_extracts.social_assets_extract, vendor_pages=pages) == bag(
        [("a", 1, 1, "e", "Club", date(2024, 3, 4), None, "shirt", Decimal("1.50"), 7)]
    )


def test_league_schedule(run):
    game = {
        "id": 1,
        "teams": {
            "away": {"team": {"name": "Owls"}, "score": 2},
            "home": {"score": "tbd"},
        },
    }
    pages = vendor_pages(
        "league_schedule",
        ("a", 1, {"dates": [{"games": [game]}, {"games": [{"id": 2}]}]}, MONDAY),
        ("a", 1, {"dates": []}, TUESDAY),
    )
    assert run(service_extracts.league_schedule_extract, vendor_pages=pages) == bag(
        [("a", date(2024, 3, 4), 1, 1, 1, "Owls", 2, None, None)]
    )


def test_dashboard_jobs(run):
    timestamps = {
        "startedAt": "2024-03-05T12:00:00.25Z",
        "completedAt": "2024-03-05T08:00:01-04:00",
    }
    jobs = [
        {
            "id": "j",
            "status": "done",
            "tag": "daily",
            "owner": {"name": "Ops"},
            **timestamps,
        },
        {**timestamps, "startedAt": "?"},
    ]
    partial_response = {
        "jobs": {"job": jobs},
        "pagination": {"pageNumber": 1, "pageSize": 2, "totalAvailable": 3},
    }
    pages = vendor_pages(
        "dashboard_jobs", ("a", 1, {"jobs": {"job": jobs}}), ("b", 1, partial_response)
    )
    assert run(service_extracts.dashboard_jobs_extract, vendor_pages=pages) == bag(
        [("a", 1, 1, "j", "done", "Ops", "daily", 0.75), ("a", 1, 2, *[None] * 5)]
    )


def test_revenue_after_applying_change_feed(run):
    ledger = rows(
        "sale_id status total_price",
        (1, "sold", 5),
        (2, "sold", 7),
        (None, "", 1),
        (None, "", 1),
        (3, None, None),
    )
    changes = [
        {
            "_id": 1,
            '"status"': "sold",
            "total_price": "$1,000.25",
            "transaction_date": "2025-03-02",
        },
        {
            "_id": 1,
            "status": "older",
            "transaction_date": "2025-03-01T23:59:59.9-05:00",
        },
        {"_id": 2, "is_deleted": True},
        {"_id": 4, "status": "", "total_price": "($5.00)"},
        {"status": "no id"},
    ]
    assert run(
        ticket_feeds.ticket_revenue_after_feed,
        ticket_ledger=ledger,
        ticket_pages=[make_ticket_page(1, changes)],
    ) == bag([("sold", 1, 100_025), ("", 2, 200), (None, 2, 0)])


def test_payments(run):
    payment = {
        **{
            "_id": 1,
            "sale_id": "x",
            '"method"': " card",
            "debit_amt": "-$1,234.50",
            "credit_amt": "($5.00)",
        },
        **{
            "event_datetime_utc": "2024-03-05T19:04:05.99+02:00",
            "datetime_utc": "2024-03-05",
            "credit_applied_amnt": "",
        },
    }
    pages = [
        make_ticket_page(1, [{"_id": 9}], "payments"),
        make_ticket_page(2, [payment], "payments"),
        make_ticket_page(3, [payment]),
    ]
    timestamps = datetime(2024, 3, 5, 19, 4, 5), datetime(2024, 3, 5)
    assert run(ticket_feeds.ticket_payments_extract, ticket_pages=pages) == bag(
        [
            (
                "main",
                2,
                1,
                1,
                None,
                " card",
                *timestamps,
                Decimal("-1234.50"),
                None,
                None,
                None,
            )
        ]
    )


def test_payment_reconciliation(run):
    payments = rows(
        "_id sale_id credit_amt debit_amt",
        *[
            (1, 1, "$99"),
            (1, 1, "$12"),
            (2, 1, "TBD", "$2"),
            (3, 2, "$1"),
            (4, 3, "$6"),
            (5, 4, "$1"),
            (None, 1, "$5"),
        ],
    )
    ledger = rows("sale_id total_price", (1, 10), (1, 8), (2, 5), (3, 5))
    pages = [make_ticket_page(1, payments, "payments")]
    assert run(
        ticket_feeds.ticket_payment_reconciliation,
        ticket_pages=pages,
        ticket_ledger=ledger,
    ) == bag(
        [
            (1, 2, 10, 10, "settled"),
            (2, 1, 1, 5, "underpaid"),
            (3, 1, 6, 5, "overpaid"),
            (4, 1, 1, None, "unbilled"),
        ]
    )


def test_game_day_spend(run):
    raffle_sales = [
        {"id": 1, "amount": amount, "event": {"code": "G"}} for amount in (99, 3)
    ]
    orders = rows(
        "id event_code payment_status total",
        (1, "G", 8, 4),
        (2, "G", 9, 50),
        (3, "g", 1, 50),
        (4, None, 1, 50),
    )
    pages = vendor_pages(
        "raffle_sales",
        ("a", 1, {"items": raffle_sales}),
        ("a", 1, {"results": orders}, {"source": "concession_orders"}),
    )
    scans = rows(
        "sale_id productcode scan_result",
        *[(sale_id, "G", "admitted") for sale_id in (1, 1, 2, None)],
        (3, "G", "exit"),
    )
    assert run(
        game_reports.game_day_spend,
        game_schedule=[("game", "G"), ("play-off", None)],
        ticket_ledger=rows(
            "product_id total_price", ("game", 5), ("game", 5), ("game", None)
        ),
        gate_scans=scans,
        vendor_pages=pages,
    ) == bag([("game", 10, 2, 3, 4, 3.5), ("play-off", 0, 0, 0, 0, None)])


def test_email_union(run):
    latest_fetch = datetime(2025, 3, 2)
    pages = vendor_pages(
        "shop_orders",
        ("a", 1, [{"email": " A@x "}, {"email": "no address"}, {}]),
        (
            "a",
            1,
            {"members": [{"email_address": "a@X"}]},
            {"source": "mail_members", "fetched_at": latest_fetch},
        ),
        ("a", 1, {"data": [{"email": "a@x"}]}, {"source": "fan_profiles"}),
        (
            "a",
            1,
            {"data": {"visitors": [{"email": "b@x"}]}},
            {"source": "wifi_visitors"},
        ),
        (
            "a",
            1,
            {"items": [{"buyer": {"email": "b@x"}}] * 2},
            {"source": "raffle_sales"},
        ),
        ("a", 1, [{"email": "c@x"}], {"status": 500}),
    )
    assert run(
        fan_reports.fan_email_union,
        vendor_pages=pages,
        fan_contacts=[(8, "a@x"), (7, "A@X ")],
    ) == bag(
        [
            ("a@x", 3, "fan_profiles,mail_members,shop_orders", latest_fetch, 7),
            ("b@x", 3, "raffle_sales,wifi_visitors", NOON, None),
        ]
    )


def test_no_shows(run):
    tickets = rows(
        "sale_id account_id product_id status",
        *[
            (1, 1, "played", "sold"),
            (2, 1, "played", "sold"),
            (3, 2, "played", "sold"),
            (None, 2, "played", "sold"),
        ],
        *[(4, 2, "future", "sold"), (5, 3, "played", "Sold"), (6, 4, "played", "sold")],
    )
    assert run(
        deliveries.no_show_audience,
        ticket_ledger=tickets,
        game_schedule=[("played", "P"), ("future", "F")],
        gate_scans=rows(
            "sale_id productcode scan_result",
            (1, "P", "admitted"),
            (3, "P", "refused"),
            (None, "P", "admitted"),
        ),
        fan_contacts=rows(
            "account_id email opted_in",
            *[(key, " Fan@x ", key != 4) for key in (1, 2, 3, 4)],
        ),
    ) == bag([(2, 1, 1, sha256_hex("fan@x"))])


def test_audience_update(run):
    members = rows(
        "group_name account_id removed_at",
        ("g", 1, NOON),
        ("g", 1),
        ("g", 2),
        ("g", 9),
        ("G", 1, NOON),
    )
    contacts = rows(
        "account_id email phone opted_in", (1, " A@x", None, True), (2, "", "5", None)
    )
    assert run(
        deliveries.audience_update_delivery,
        group_members=members,
        fan_contacts=contacts,
    ) == bag(
        [
            ("g", "add", 1, 1, sha256_hex(" A@x"), ""),
            ("g", "remove", 1, 1, sha256_hex(""), sha256_hex("5")),
            ("G", "remove", 1, 1, sha256_hex(" A@x"), ""),
        ]
    )


def test_group_lists(run):
    contacts = [(0, ""), (1, None), *((key, f" {key // 2}@x") for key in range(2, 102))]
    members = [
        *[("g", key) for key in range(103)] * 2,
        ("G", 5),
        ("left", 5, None, NOON),
    ]
    first_batch = [("g", 1, key - 1, f" {key // 2}@x") for key in range(2, 101)]
    assert run(
        deliveries.group_list_delivery, group_members=members, fan_contacts=contacts
    ) == bag([*first_batch, ("g", 2, 1, " 50@x"), ("G", 1, 1, " 2@x")])


def test_backfill_windows(run):
    failed_wednesday = {"request_date": date(2024, 3, 6), "status": 503}
    pages = vendor_pages(
        "web_report",
        ("a", 1, "<html>", MONDAY),
        *[("a", 1, None, failed_wednesday)] * 2,
        ("a", 1, None),
    )

    def make_window(day, start_epoch):
        bounds = (f"2024-03-0{day}T{time}.000000Z" for time in ("00:00:00", "23:59:59"))
        return (
            *bounds,
            f"2024030{day}",
            f"03/0{day}/24",
            start_epoch,
            start_epoch + 86_399,
        )

    assert run(page_reports.backfill_window_plan, vendor_pages=pages) == bag(
        [
            ("web_report", "a", date(2024, 3, 5), 0, *make_window(5, 1709596800)),
            ("web_report", "a", date(2024, 3, 6), 2, *make_window(6, 1709683200)),
        ]
    )


def test_distinct_keys_in_first_seen_order(run):
    changes = rows(
        "change_id account_id",
        (0, None),
        *((n, 100 - n) for n in range(1, 27)),
        (50, 99),
    )
    assert run(fan_reports.distinct_keys_first_seen, ticket_updates=changes) == bag(
        [
            (99, 1, 2, 1, 1),
            *((100 - n, n, 1, n, 1) for n in range(2, 26)),
            (74, 26, 1, 26, 2),
        ]
    )


def test_reject_summary(run):
    failures = [
        (n, 1, "failed", error)
        for n, error in enumerate(["b", "B", "b", "", None, "é"], start=8)
    ]
    receipts = rows(
        "receipt_id job_id outcome error_text",
        *failures,
        (1, 1, "unprocessed", "other"),
        (2, 2, None, "x"),
    )
    assert run(run_reports.delivery_reject_summary, delivery_receipts=receipts) == bag(
        [(1, 7, 6, 1, "B | b | é", "8,9,10,11,12", "1"), (2, 1, 0, 0, "", "", "")]
    )
