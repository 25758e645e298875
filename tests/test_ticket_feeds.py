"""Tests for ticket feed extracts and syncs. The truncated response bodies are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from clubflow.plans import (
    ticket_cursors,
    ticket_cursors_sql,
    ticket_feeds,
    ticket_feeds_sql,
)
from tests.helpers import (
    assert_matches_sql,
    bag,
    make_ticket_page,
    values,
    write_tables,
)


def make_sale(sale_id, status, day, **extra_fields):
    return {
        "_id": sale_id,
        "status": status,
        "transaction_date": day and f"2025-03-{day:02}",
        **extra_fields,
    }


LEDGER = [{"sale_id": sale_id, "status": "old"} for sale_id in (1, 2, 2, 3, None)]
FIRST_PAGES = [
    make_ticket_page(
        1,
        [
            make_sale(2, "early", 5),
            make_sale(2, "kept", 5),
            make_sale(2, "undated", None),
            make_sale(None, "x", 1),
        ],
        cursor="a",
    ),
    make_ticket_page(
        2,
        [make_sale(3, "gone", 9, is_deleted=True), make_sale(4, "new", 1)],
        asked="a",
        cursor="b",
    ),
    make_ticket_page(3, '{"data": [{"_id": 1', asked="b"),
]
LATE_PAGE = make_ticket_page(
    4,
    [make_sale(2, "late", 1), make_sale(3, "late", 1), make_sale(4, "newer", 2)],
    asked="b",
    cursor="c",
)


def tickets(df):
    return bag(df.select("sale_id", "status"))


def test_extract_cleans_records_and_keeps_last_duplicate_field(
    spark, warehouse, tmp_path
):
    record = {
        "id": 1,
        "_id": 2,
        '"status"': "sold",
        '_"product_id"': "unread",
        "seat_label": "A",
        '"seat_label"': "",
        "list_price": "($5.00)",
        "total_price": "-$1,234.50",
        "transaction_date": "2024-03-05T19:04:05.9999999-05:00",
    }
    pages = [
        make_ticket_page(1, [make_sale(9, "superseded", 1)]),
        make_ticket_page(2, [record, None]),
        make_ticket_page(3, "<html>"),
    ]
    data_dir = write_tables(tmp_path, ticket_pages=pages)
    for _ in range(2):
        sales_df = ticket_feeds.ticket_sales_extract(
            spark, data_dir, warehouse=warehouse
        )
    expected = (
        2,
        None,
        None,
        "sold",
        None,
        None,
        Decimal("-1234.50"),
        datetime(2024, 3, 5, 19, 4, 5),
        None,
    )
    assert bag(sales_df) == bag(
        [("main", 2, 1, *expected), ("main", 2, 2, *[None] * 9)]
    )
    assert bag(
        warehouse.table("ticket_sales_rejected_pages").select("body", "reason")
    ) == bag([("<html>", "bad_json")])


def test_rerun_removes_rows_from_superseded_page(spark, warehouse, tmp_path):
    pages = [
        make_ticket_page(1, [make_sale(1, "old", 1)]),
        make_ticket_page(2, [make_sale(2, "other", 1)], asked="a"),
    ]
    for input_pages in (pages, [*pages, make_ticket_page(3, [make_sale(1, "new", 1)])]):
        data_dir = write_tables(tmp_path, ticket_pages=input_pages)
        sales_df = ticket_feeds.ticket_sales_extract(
            spark, data_dir, warehouse=warehouse
        )
    assert values(sales_df, "status") == ["new", "other"]


def test_incremental_sync_applies_new_pages_and_ignores_stale_records(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(tmp_path, ticket_pages=FIRST_PAGES, ticket_ledger=LEDGER)
    synced_df = ticket_feeds.ticket_sales_sync(spark, data_dir, warehouse=warehouse)
    assert tickets(synced_df) == bag(
        [(1, "old"), (None, "old"), (2, "kept"), (4, "new")]
    )

    write_tables(tmp_path, ticket_pages=[*FIRST_PAGES, LATE_PAGE])
    for _ in range(2):
        synced_df = ticket_feeds.ticket_sales_sync(spark, data_dir, warehouse=warehouse)
        assert tickets(synced_df) == bag(
            [(1, "old"), (None, "old"), (2, "kept"), (4, "newer")]
        )
    cursors_df = warehouse.table("sales_cursors").select("page_id", "cursor")
    assert bag(cursors_df) == bag([(1, "a"), (2, "b"), (3, None), (4, "c")])
    assert values(warehouse.table("sales_rejected_pages"), "page_id") == [3]
    assert values(warehouse.table("sales_rejected_records"), "record_no") == [4]
    assert values(warehouse.audit.rows(), "status") == ["success"] * 3


@pytest.mark.parametrize("failing_step", ["publishing", "saving cursors"])
def test_interrupted_sync_recovers_without_loss_or_duplicates(
    spark, warehouse, tmp_path, monkeypatch, failing_step
):
    def raise_connection_error(*args):
        raise ConnectionError("stopped")

    data_dir = write_tables(
        tmp_path, ticket_pages=[*FIRST_PAGES, LATE_PAGE], ticket_ledger=LEDGER
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            *(
                (ticket_feeds, "apply_changes")
                if failing_step == "publishing"
                else (warehouse, "append")
            ),
            raise_connection_error,
        )
        ticket_feeds.ticket_sales_sync(spark, data_dir, warehouse=warehouse)
    assert not warehouse.exists("sales_cursors")
    synced_df = ticket_feeds.ticket_sales_sync(spark, data_dir, warehouse=warehouse)
    assert_matches_sql(synced_df, data_dir, ticket_feeds_sql.TICKET_SALES_SYNC)
    assert values(warehouse.audit.rows(), "status") == ["failure", "success"]
    assert warehouse.table("sales_rejected_records").count() == 1


def test_older_page_does_not_overwrite_stored_account(spark, warehouse, tmp_path):
    for page_id, accounts in [
        (5, [{"_id": 1, "language": "fr"}]),
        (4, [{"_id": 1, "name": "Old"}, {"_id": 2}, {"_id": "x"}]),
    ]:
        data_dir = write_tables(
            tmp_path, ticket_pages=[make_ticket_page(page_id, accounts, "clients")]
        )
        stored_df = ticket_feeds.ticket_accounts_sync(
            spark, data_dir, warehouse=warehouse
        )
    assert bag(stored_df.select("id", "name", "language_column")) == bag(
        [(1, None, "fr"), (2, None, None)]
    )
    assert values(warehouse.table("accounts_rejected_records"), "record") == [
        '{"_id":"x"}'
    ]


def test_feeds_without_declared_schema_are_written_to_separate_tables(
    spark, warehouse, tmp_path
):
    timestamp = "2025-03-01T10:00:00.5Z"
    records = [
        {
            "_id": 1,
            "__x": [1, 2],
            "Seat Number": "",
            "group": None,
            "creation_datetime": timestamp,
        }
    ]
    data_dir = write_tables(
        tmp_path,
        ticket_pages=[
            make_ticket_page(1, records, "manifests"),
            make_ticket_page(2, records, "pricing"),
        ],
    )
    assert (
        ticket_feeds.ticket_other_feeds_extract(
            spark, data_dir, warehouse=warehouse
        ).count()
        == 10
    )
    expected_fields = {
        "id": "1",
        "_x": "[1,2]",
        "seat_number": "",
        "group_column": None,
        "record_no": 1,
    }
    assert warehouse.table("ticket_manifests").first().asDict() == {
        **expected_fields,
        "page_id": 1,
        "creation_datetime": timestamp[:19],
    }
    assert warehouse.table("ticket_pricing").first().creation_datetime == timestamp
    with pytest.raises(ValueError, match="refunds"):
        ticket_feeds.ticket_other_feeds_extract(spark, data_dir, endpoints=["refunds"])


def test_resuming_from_saved_cursors_matches_full_read(spark, warehouse, tmp_path):
    one_record = [{"_id": 1}]
    page_specs = [
        ("waiting", None, one_record, "a", False),
        ("waiting", "a", [], "z", False),
        ("cut", None, one_record, "a", True),
        ("circle", None, one_record, "a", True),
        ("circle", "a", one_record, None, False),
        ("down", None, "<html>", None, False),
        ("will circle", None, one_record, "a", False),
        ("will circle", "a", one_record, "b", False),
        ("waiting", "a", one_record * 2, "b", False),
        ("cut", "a", one_record, "b", False),
        ("will circle", "b", one_record, "a", True),
    ]
    pages = [
        make_ticket_page(n, records, "sales", office, request_cursor, *rest)
        for n, (office, request_cursor, records, *rest) in enumerate(page_specs)
    ]
    for input_pages in (pages[:8], pages, pages):
        data_dir = write_tables(tmp_path, ticket_pages=input_pages)
        cursors_df = ticket_cursors.ticket_cursor_resume(
            spark, data_dir, warehouse=warehouse
        )
        assert_matches_sql(
            cursors_df, data_dir, ticket_cursors_sql.TICKET_CURSOR_RESUME
        )
    assert bag(cursors_df.drop("endpoint")) == bag(
        [
            ("waiting", 2, 3, "b", "caught_up"),
            ("cut", 2, 2, "b", "caught_up"),
            ("circle", 2, 2, None, "loop"),
            ("down", 0, 0, None, "broken"),
            ("will circle", 3, 3, "a", "loop"),
        ]
    )
    assert values(warehouse.table("ticket_landed_pages"), "page_id") == [
        0,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
        10,
    ]
