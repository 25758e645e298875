"""End-to-end tests of the README flow from source API to receiver, with both stubbed as functions."""

import json
from datetime import date

from pyspark.sql.functions import col

from clubflow.operators.validation import Model
from clubflow.plans.fetching import outstanding_pulls
from clubflow.plans.fetching_sql import CALLED_FOR_PULLS
from clubflow.plans.service_extracts import extract_feed, shop_order_products_fetch
from clubflow.sinks.layout import KeyRanges
from clubflow.sinks.outbox import Destination, Outbox
from clubflow.sinks.payloads import build_item_payloads
from clubflow.sinks.receivers import MarketingReceiver
from clubflow.sources.api.catalogue import FEEDS
from clubflow.sources.api.landing import Fetcher
from clubflow.sources.api.pulls import assess_pulls
from clubflow.sources.tables import read_table
from clubflow.storage import materialize
from clubflow.transport import RateLimit, Response, RetryPolicy
from tests.helpers import CallLog, assert_matches_sql, bag, make_df, values


def shop(request):
    if request.params["page"] > 1:
        return Response(204)
    if request.url == "v2/orders":
        records = [
            {"id": n, "total": n + 0.5, "billing": {"zip": f"0{n}"}} for n in (1, 2, 3)
        ]
    else:
        records = [{"id": 9, "name": request.url}]
    return Response(200, json.dumps(records).encode())


def test_shop_orders_are_extracted_upserted_and_delivered_to_marketing(
    spark, warehouse, tmp_path
):
    pulls_df = make_df(
        spark, "source string, request_key string", [("shop_orders", "main store")]
    )
    pages_df = Fetcher({"shop": shop}).land(pulls_df, str(tmp_path / "pages")).pages
    fields = {"id": "bigint", "total": "decimal(18,2)", "billing.zip": "string"}
    orders_df = extract_feed(pages_df, "shop_orders", fields, warehouse)
    assert values(orders_df, "billing_zip") == ["01", "02", "03"]

    model = Model(
        {"id": "bigint", "total": "decimal(18,2)"},
        checks={"not_negative": "total >= 0"},
    )
    warehouse.replace("totals", model.project(orders_df), model, layout=KeyRanges("id"))
    changes_df = warehouse.sql(
        "SELECT id, total * 2 AS total, id = 3 AS is_deleted FROM shop_orders WHERE id > 1"
    )
    warehouse.upsert("totals", changes_df, ["id"], tombstone=col("is_deleted"))

    calls = CallLog(tmp_path / "calls")

    def fake_marketing_api(request):
        if request.body:
            calls.add(json.loads(request.body))
        return Response(200, b'{"requestId": "r"}')

    destination = Destination(
        MarketingReceiver(fake_marketing_api),
        quota=RateLimit(requests=10, seconds=1, max_tasks=4),
    )
    outbox = Outbox(spark, str(tmp_path / "outbox"), destination)
    outbox.deliver(
        lambda: build_item_payloads(
            warehouse.table("totals"), ["id"], "order_list", "upsert"
        )
    )
    assert calls.entries() == [
        {"items": [{"id": 1, "total": 1.5}, {"id": 2, "total": 5.0}]}
    ]


def test_fetching_outstanding_pulls_completes_page_table(spark, tmp_path):
    data_dir = str(tmp_path)
    folder = str(tmp_path / "vendor_pages.parquet")
    fetcher = Fetcher({"shop": shop})
    fetcher.land(
        make_df(
            spark, "source string, request_key string", [("shop_orders", "main store")]
        ),
        folder,
    )
    outstanding_df = outstanding_pulls(spark, data_dir)
    assert bag(outstanding_df) == bag(
        ("shop_order_products", key, None, "unfinished_order", None) for key in "123"
    )
    fetcher.land(outstanding_df, folder)
    assert outstanding_pulls(spark, data_dir).isEmpty()
    line_items_df = shop_order_products_fetch(spark, data_dir)
    assert bag(line_items_df.select("order_id", "name")) == bag(
        (n, f"v2/orders/{n}/products") for n in (1, 2, 3)
    )


def test_failed_and_missing_days_are_backfilled_with_original_params(spark, tmp_path):
    def fake_reports_api(request):
        assert json.loads(request.body)["dimensions"] == ["city"]
        return Response(200, b'{"rows": []}')

    data_dir = str(tmp_path)
    folder = str(tmp_path / "vendor_pages.parquet")
    schema = "source string, request_key string, request_date date, params map<string,string>"
    pulls_df = make_df(
        spark,
        schema,
        [
            ("web_report", "7", date(2024, 3, day), {"dimensions": '["city"]'})
            for day in (1, 3)
        ],
    )
    Fetcher(
        {"web": lambda request: Response(200, b'{"message": "busy"}')},
        retry=RetryPolicy(1),
    ).land(pulls_df, folder)
    outstanding_df = materialize(outstanding_pulls(spark, data_dir))
    assert bag(outstanding_df.selectExpr("day(request_date)", "reason")) == bag(
        [(1, "failed_pull"), (2, "missing_day"), (3, "failed_pull")]
    )
    assert (
        Fetcher({"web": fake_reports_api}, retry=RetryPolicy(1))
        .land(outstanding_df, folder)
        .is_complete
    )
    assert outstanding_pulls(spark, data_dir).isEmpty()


def test_outstanding_pulls_include_all_pulls_excluded_from_extracts(spark, data_dir):
    outstanding_df = materialize(outstanding_pulls(spark, data_dir))
    pages_df = read_table(spark, data_dir, "vendor_pages")
    missing_or_unfinished_df = outstanding_df.filter(
        "reason RLIKE 'missing|unfinished'"
    ).drop("params")
    assert_matches_sql(missing_or_unfinished_df, data_dir, CALLED_FOR_PULLS)
    for feed in map(
        FEEDS.get,
        ["wifi_visitors", "social_posts", "payout_runs", "raffle_sales", "ad_leads"],
    ):
        outstanding_keys_df = outstanding_df.filter(
            col("source") == feed.source
        ).select(feed.pull_key)
        failed_keys = bag(assess_pulls(pages_df, feed).failures.select(feed.pull_key))
        assert failed_keys and (
            failed_keys <= bag(outstanding_keys_df)
            if feed.daily
            else failed_keys == bag(outstanding_keys_df)
        )
