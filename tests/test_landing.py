"""Tests for fetching and landing API pages from stub services. The bearer token is a dummy value."""

import io
import json
import time
import urllib.error
import urllib.request
from collections import Counter
from dataclasses import replace
from datetime import date
from email.message import Message
from operator import length_hint
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest

from clubflow import transport
from clubflow.operators.nested import explode_records, parse_json_records
from clubflow.plans.fetching import daily_pulls
from clubflow.plans.service_extracts import extract_feed, load_reports
from clubflow.plans.ticket_cursors import poll_ticket_feeds
from clubflow.sources.api.catalogue import FEEDS
from clubflow.sources.api.landing import Fetcher, download
from clubflow.sources.api.pulls import report_runs, assess_pulls
from clubflow.transport import (
    HttpTransport,
    RateLimit,
    Request,
    Response,
    RetryPolicy,
    call_safely,
)
from tests.helpers import CallLog, bag, make_df, values

N_PAGES = 5
NO_DELAY_RETRY = RetryPolicy(3, 0)
PAGINATED_SOURCES = [
    *[
        "gate_attendance",
        "shop_products",
        "shop_orders",
        "concession_orders",
        "mail_members",
    ],
    *[
        "dashboard_jobs",
        "stock_items",
        "fan_profiles",
        "social_posts",
        "job_applications",
        "ad_leads",
    ],
    *["fan_activities", "ticket_sales"],
]


def ok(body, **headers):
    return Response(
        200,
        json.dumps(body).encode(),
        {name.replace("_", "-"): value for name, value in headers.items()},
    )


def serve(request):
    """Return a stub page for any feed, where page n contains a single record with id 10 * n."""
    source = request.context["source"]
    params = {
        **dict(parse_qsl(urlsplit(request.url).query)),
        **request.params,
    }
    params |= json.loads(request.body or "{}")
    n = int(
        params.get("page")
        or params.get("pageNumber")
        or params.get("PageNumber")
        or params.get("cursor")
        or 1
    )
    n += params.get("offset", 0) // 1000 + int(params.get("min_activity_id", 0)) // 10
    if params.get("search_uid"):
        n = request.context["page_no"]
    records = [{"id": 10 * n}] * (n <= N_PAGES)
    has_more = n < N_PAGES
    next_url = f"https://service.example/next?page={n + 1}" if has_more else None
    pagination = {
        "total_pages": N_PAGES,
        "pageNumber": n,
        "pageSize": 1,
        "totalAvailable": N_PAGES,
    }
    if source == "shop_orders" and not records:
        return Response(204)
    if FEEDS[source].records == "":
        return ok(
            records,
            link=next_url and f'<{next_url}>; rel="next"',
            x_pagination=json.dumps({"nextPageLink": next_url or ""}),
        )
    return ok(
        {
            **dict.fromkeys(["data", "results", "members", "posts"], records),
            "jobs": {"job": records},
            "statistics": {"numberOfPages": N_PAGES},
            "pagination": pagination,
            "meta": {
                "pagination": pagination,
                "search_uid": "s",
                "max_activity_id": 10 * n,
            },
            "total_items": N_PAGES * 1000,
            "end": not has_more,
            "next_page": str(n + 1) if has_more else None,
            "paging": {"next": next_url},
            "cursor": str(n + 1),
            "has_more": has_more,
        }
    )


def make_fetcher(handler, **overrides):
    return Fetcher(
        {feed.service: handler for feed in FEEDS.values()},
        **{"quotas": {}, "retry": NO_DELAY_RETRY, **overrides},
    )


def make_pulls_df(spark, *sources, keys=("a",)):
    return make_df(
        spark,
        "source string, request_key string",
        [(source, key) for source in sources for key in keys],
    )


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Return pages landed from a flaky service where every request fails twice before succeeding."""
    attempt_counts = Counter()

    def serve_flaky(request):
        attempt_counts[repr(request)] += 1
        if attempt_counts[repr(request)] == 1:
            raise TimeoutError("timed out")
        if attempt_counts[repr(request)] == 2:
            return [
                Response(429),
                Response(200, b'{"data": ['),
                ok({"message": "busy"}),
            ][len(attempt_counts) % 3]
        return serve(request)

    return (
        make_fetcher(serve_flaky, pages_per_wave=2)
        .land(
            make_pulls_df(spark, *PAGINATED_SOURCES, *PAGINATED_SOURCES),
            str(tmp_path_factory.mktemp("l") / "pages"),
        )
        .pages
    )


@pytest.mark.parametrize("source", PAGINATED_SOURCES)
def test_every_pagination_strategy_lands_all_pages(landed, source):
    pages_df = assess_pulls(landed, FEEDS[source]).pages.select("page_seq", "records")
    records_df = parse_json_records(explode_records(pages_df), {"id": "int"})
    assert bag(records_df.select("page_seq", "id")) == bag(
        (n, 10 * n) for n in range(1, N_PAGES + 1)
    )


def test_every_attempt_is_stored_with_unique_page_id(landed):
    attempt_counts = Counter(values(landed, "attempt"))
    assert attempt_counts == dict.fromkeys(
        [1, 2, 3], len(PAGINATED_SOURCES) * N_PAGES + 3
    )
    assert len(set(values(landed, "page_id"))) == attempt_counts.total()


def test_restart_fetches_only_missing_pages(spark, tmp_path):
    calls = CallLog(tmp_path / "calls")
    pulls_df = make_pulls_df(spark, "shop_products", "ad_leads")
    landing_dir = str(tmp_path / "pages")

    def fail_on_page_3(request):
        return (
            Response(503) if b'"id": 30' in serve(request).content else serve(request)
        )

    def serve_and_log(request):
        calls.add(
            [
                request.context["source"],
                json.loads(serve(request).text)["data"][0]["id"],
            ]
        )
        return serve(request)

    result = make_fetcher(fail_on_page_3).land(pulls_df, landing_dir)
    assert result.pages.filter("NOT settled").count() == 2 * NO_DELAY_RETRY.attempts
    assert values(result.open_requests, "reason") == ["failed"] * 2
    Fetcher({"shop": serve_and_log}).land(
        make_pulls_df(spark, "shop_products"), landing_dir
    )
    assert calls.entries() == [["shop_products", 30]]
    assert make_fetcher(serve_and_log).land(pulls_df, landing_dir).is_complete
    assert sorted(calls.entries()) == [
        ["ad_leads", 30],
        ["ad_leads", 40],
        ["ad_leads", 50],
        ["shop_products", 30],
    ]


@pytest.mark.parametrize("pages_per_wave", [1, 100])
def test_repeated_cursor_stops_pull_and_reports_loop(spark, tmp_path, pages_per_wave):
    def serve_cursor_loop(request):
        return ok(
            {
                "posts": [],
                "next_page": "y" if request.params.get("cursor") == "x" else "x",
            }
        )

    pages_df = (
        make_fetcher(serve_cursor_loop, pages_per_wave=pages_per_wave)
        .land(make_pulls_df(spark, "social_posts"), str(tmp_path / "pages"))
        .pages
    )
    assert values(pages_df, "page_token") == [None, "x", "y"]
    assert values(assess_pulls(pages_df, FEEDS["social_posts"]).failures, "state") == [
        "loop"
    ]


def test_service_rate_limit_is_enforced_across_tasks(spark, tmp_path):
    calls = CallLog(tmp_path / "calls")

    def serve_and_log_time(request):
        calls.add(time.time())
        return serve(request)

    pulls_df = make_pulls_df(
        spark, "job_candidate", "job_post", keys=list(map(str, range(25)))
    )
    make_fetcher(
        serve_and_log_time, quotas={"job": RateLimit(20, 1, max_tasks=2)}
    ).land(pulls_df, str(tmp_path / "pages"))
    call_times = sorted(calls.entries())
    assert (
        len(call_times) == 50
        and min(end - start for start, end in zip(call_times, call_times[20:])) > 0.9
    )


@pytest.mark.parametrize("requests_per_task", [1, 10_000])
def test_rate_limited_services_are_fetched_concurrently(
    spark, tmp_path, monkeypatch, requests_per_task
):
    monkeypatch.setattr(
        "clubflow.sources.api.landing._REQUESTS_PER_TASK", requests_per_task
    )
    calls = CallLog(tmp_path / "calls")

    def serve_and_log_time(request):
        calls.add([request.context["source"], time.time()])
        return serve(request)

    sources = (
        "job_post",
        "league_people",
        "social_teams",
        "ad_audience",
        "fan_campaigns",
        "dashboard_groups",
    )
    quotas = {FEEDS[source].service: RateLimit(2, 1) for source in sources}
    make_fetcher(serve_and_log_time, quotas=quotas).land(
        make_pulls_df(spark, *sources, keys="abcdefghij"), str(tmp_path / "pages")
    )
    times_per_source = [
        [
            called_at
            for call_source, called_at in calls.entries()
            if call_source == source
        ]
        for source in sources
    ]
    for call_times in times_per_source:
        assert (
            len(call_times) == 10
            and min(end - start for start, end in zip(call_times, call_times[4:])) > 1.8
        )
    assert max(call_times[0] for call_times in times_per_source) < min(
        call_times[-1] for call_times in times_per_source
    )


def test_retry_backoff_does_not_block_other_services(spark, tmp_path):
    sources = (
        "job_post",
        "league_people",
        "social_teams",
        "ad_audience",
        "fan_campaigns",
        "dashboard_groups",
    )
    # The wave times out between attempts, which must not cancel the remaining retries.
    fetcher = make_fetcher(
        lambda request: Response(503), retry=RetryPolicy(3, 1.5), wave_seconds=1
    )
    pages_df = fetcher.land(
        make_pulls_df(spark, *sources), str(tmp_path / "pages")
    ).pages
    fetch_times = {
        (page.source, page.attempt): page.fetched_at for page in pages_df.collect()
    }
    assert bag(pages_df.select("source", "attempt")) == bag(
        (source, n) for source in sources for n in (1, 2, 3)
    )
    assert all(
        (fetch_times[source, 3] - fetch_times[source, 1]).total_seconds() > 4.4
        for source in sources
    )
    assert max(fetch_times[source, 1] for source in sources) < min(
        fetch_times[source, 3] for source in sources
    )


def test_interleaving_bounds_look_ahead_and_yields_all_items():
    limiters = [transport.RateLimiter(None), transport.RateLimiter(None)]
    numbers = iter(range(20))
    items = transport.interleave_by_readiness(
        ((limiters[n % 2], iter([n] * (n % 3))) for n in numbers), look_ahead=4
    )
    consumed = [next(items)]
    assert length_hint(numbers) >= 15
    consumed += items
    for parity in (0, 1):
        assert [n for n in consumed if n % 2 == parity] == [
            n for n in range(parity, 20, 2) for _ in range(n % 3)
        ]


def test_ticket_feed_polling_resumes_from_saved_cursor(spark, warehouse):
    def fail_on_page_4(request):
        return Response(500) if request.params.get("cursor") == "4" else serve(request)

    chains_df = make_df(
        spark, "box_office string, endpoint string", [("main", "sales")]
    )
    poll_ticket_feeds(make_fetcher(fail_on_page_4), chains_df, warehouse)
    assert bag(warehouse.table("ticket_cursors")) == bag(
        [("main", "sales", 3, 3, "4", "broken")]
    )
    assert values(
        poll_ticket_feeds(make_fetcher(serve), chains_df, warehouse), "request_cursor"
    ) == ["4", "5"]
    assert bag(warehouse.table("ticket_cursors")) == bag(
        [("main", "sales", 5, 5, "6", "caught_up")]
    )
    assert values(warehouse.table("ticket_landed_pages"), "page_seq") == [1, 2, 3, 4, 5]


def test_wave_timeout_defers_remaining_requests_to_next_wave(spark, tmp_path):
    fetcher = make_fetcher(serve, wave_seconds=0, quotas={"shop": RateLimit(1000, 1)})
    pages_df = fetcher.land(
        make_pulls_df(spark, "shop_products"), str(tmp_path / "pages")
    ).pages
    assert (
        values(pages_df, "page_no") == [1, 2, 3, 4, 5]
        and len(pages_df.inputFiles()) == 5
    )
    partial_result = fetcher.land(
        make_pulls_df(spark, "shop_products"),
        str(tmp_path / "some"),
        time_budget_seconds=0,
    )
    assert (
        values(partial_result.pages, "page_no") == [1]
        and not partial_result.is_complete
    )
    assert bag(partial_result.open_requests.select("page_no", "reason")) == bag(
        (n, "out_of_time") for n in (2, 3, 4, 5)
    )


def test_daily_feed_is_requested_once_per_day(spark, tmp_path):
    pulls_df = daily_pulls(
        make_pulls_df(spark, "wifi_visitors"), date(2024, 3, 9), date(2024, 3, 11)
    )
    fetcher = make_fetcher(
        lambda request: ok({"data": {"visitors": [request.params["from"]]}})
    )
    pages_df = assess_pulls(
        fetcher.land(pulls_df, str(tmp_path / "pages")).pages, FEEDS["wifi_visitors"]
    ).pages
    assert values(pages_df, "records") == [["20240309"], ["20240310"], ["20240311"]]


def test_report_is_started_polled_and_downloaded(spark, tmp_path):
    def serve_reports(request):
        if request.method == "POST":
            form_data = dict(parse_qsl(request.body))
            return ok(
                {
                    "id": f"{form_data['report_type']}-{form_data['parameters[interval_end]']}",
                    "status": "pending",
                }
            )
        if request.url.startswith("https://"):
            return Response(200, f"run\n{request.url.rpartition('/')[2]}\n".encode())
        completed_body = {
            "status": "succeeded",
            "result": {"url": f"https://files.example/{request.url}"},
        }
        return ok(
            completed_body if request.context["page_no"] == 3 else {"status": "pending"}
        )

    runs_feed = replace(
        FEEDS["payout_runs"],
        paging=replace(FEEDS["payout_runs"].paging, poll_seconds=0),
    )
    land = make_fetcher(
        serve_reports, feeds={**FEEDS, runs_feed.source: runs_feed}
    ).land
    landing_dir = str(tmp_path / "pages")
    schema = "source string, request_key string, request_date date, params map<string,string>"
    polls_df = land(
        make_df(
            spark,
            schema,
            [(runs_feed.source, "a", date(1970, 1, 2), {"report_type": "fees"})],
        ),
        landing_dir,
    ).pages
    pages_df = land(
        report_runs(polls_df, runs_feed).selectExpr(
            "'payout_files' AS source", "file_url AS request_key"
        ),
        landing_dir,
    ).pages
    assert values(pages_df.filter("source = 'payout_files'"), "body") == [
        "run\nfees-172799\n"
    ]
    assert pages_df.count() == 4


def test_daily_pulls_load_every_date_for_feeds_keyed_without_date(
    spark, warehouse, tmp_path
):
    def echo_request_date(request):
        assert request.context["request_key"] == "a"
        records = [{"day": str(request.context["request_date"])}]
        return ok(
            {
                "items": records,
                "data": records,
                "results": records,
                "end": True,
                "statistics": {"numberOfPages": 1},
            }
        )

    sources = "raffle_sales", "gate_attendance", "concession_orders"
    pulls_df = daily_pulls(
        make_pulls_df(spark, *sources), date(2024, 3, 9), date(2024, 3, 11)
    )
    pages_df = (
        make_fetcher(echo_request_date).land(pulls_df, str(tmp_path / "pages")).pages
    )
    for source in sources:
        loaded_df = extract_feed(pages_df, source, {"day": "date"}, warehouse)
        assert values(loaded_df, "day") == [date(2024, 3, day) for day in (9, 10, 11)]
    with pytest.raises(ValueError, match="several dates"):
        make_fetcher(echo_request_date).land(
            pulls_df.selectExpr("source", "'a' AS request_key", "request_date"),
            str(tmp_path / "mixed"),
        )


def test_multi_page_web_report_is_fetched_completely(spark, tmp_path):
    def serve_report(request):
        payload = json.loads(request.body)
        assert payload["keepEmptyRows"] and payload["dimensions"]
        return ok({"rowCount": 500_001, "rows": [payload["offset"]]})

    feed = FEEDS["web_report"]
    pages_df = (
        make_fetcher(serve_report)
        .land(make_pulls_df(spark, feed.source), str(tmp_path / "pages"))
        .pages
    )
    assert values(assess_pulls(pages_df, feed).pages, "records") == [
        ["0"],
        ["250000"],
        ["500000"],
    ]
    assert values(
        assess_pulls(pages_df.filter("page_no < 500000"), feed).failures,
        "first_missing",
    ) == [3]


def test_restart_fetches_pending_parking_report(spark, warehouse, tmp_path):
    def serve_parking(request):
        if request.url == "https://files.example/lots":
            return Response(200, b"lot,cars\nWest,12\n")
        completed_body = {"status": "COMPLETED", "url": "https://files.example/lots"}
        return ok(
            completed_body
            if request.context["page_no"] == 4
            else {"fileIdentifier": "f", "status": "PENDING"}
        )

    runs_feed = replace(
        FEEDS["parking_runs"],
        paging=replace(FEEDS["parking_runs"].paging, max_polls=2, poll_seconds=0),
    )
    land = make_fetcher(
        serve_parking, feeds={**FEEDS, runs_feed.source: runs_feed}
    ).land
    landing_dir = str(tmp_path / "pages")
    first_result = land(make_pulls_df(spark, runs_feed.source), landing_dir)
    assert bag(first_result.open_requests.select("page_no", "reason")) == bag(
        [(3, "pending")]
    )
    files_df = report_runs(
        land(make_pulls_df(spark, runs_feed.source), landing_dir).pages, runs_feed
    )
    pages_df = land(
        files_df.selectExpr("'parking_files' AS source", "file_url AS request_key"),
        landing_dir,
    ).pages
    assert pages_df.count() == 5
    loaded_df = load_reports(
        pages_df,
        "parking",
        {"lot": "string", "cars": "int"},
        warehouse,
        "parking_report",
    )
    assert bag(loaded_df) == bag([("a", None, "West", 12)])


def test_unknown_source_raises(spark, tmp_path):
    with pytest.raises(Exception, match="unknown source typo"):
        make_fetcher(serve).land(make_pulls_df(spark, "typo"), str(tmp_path / "pages"))


def test_attachments_are_downloaded_as_bytes(spark):
    urls_df = make_df(spark, "url string", [("cv",), ("cv",), ("gone",), (None,)])
    files_df = download(
        urls_df,
        lambda request: (
            Response(200, b"\xff") if request.url == "cv" else Response(404, b"no")
        ),
    )
    assert bag(files_df) == bag([("cv", b"\xff", None), ("gone", None, "status 404")])


@pytest.mark.parametrize("day", [None, date(2024, 3, 5)])
def test_feed_requests_have_no_unresolved_placeholders(day):
    for feed in FEEDS.values():
        request = feed.request("a/b", day, feed.paging.first)
        assert not any(
            placeholder in f"{request.url}{request.params}{request.body}"
            for placeholder in ("{key", "{day", "{start")
        )
    trackers_request = FEEDS["fan_trackers"].request(
        "a", day, FEEDS["fan_trackers"].paging.first
    )
    assert trackers_request.params.get("min_creation_date") == (day and "03/05/24")


def test_pull_can_add_structured_parameters():
    feed = FEEDS["web_report"]
    request = feed.request(
        "7", date(2024, 3, 5), feed.paging.first, {"dimensions": '[{"name": "city"}]'}
    )
    body = json.loads(request.body)
    assert (request.method, request.url) == ("POST", "properties/7:runReport")
    assert (
        body["dimensions"] == [{"name": "city"}]
        and body["dateRanges"][0]["endDate"] == "2024-03-05"
    )


def test_credentials_are_sent_only_to_service_host(monkeypatch):
    calls = []

    def fake_urlopen(http_request, timeout):
        calls.append(http_request)
        headers = Message()
        headers["X-Pagination"] = "{}"
        if "elsewhere" in http_request.full_url:
            raise urllib.error.HTTPError(
                http_request.full_url, 429, "", headers, io.BytesIO(b"slow down")
            )
        return addinfourl(io.BytesIO(b"[]"), headers, http_request.full_url, 200)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    send = HttpTransport(
        "https://service.example/v1/",
        lambda request: {"Authorization": "Bearer made-up"},
    )
    assert send(Request("GET", "/items", {"id": [1, 2]})) == Response(
        200, b"[]", {"x-pagination": "{}"}
    )
    throttled_response = send(Request("GET", "https://elsewhere.example/next"))
    assert throttled_response.is_transient and throttled_response.text == "slow down"
    assert calls[0].full_url == "https://service.example/v1/items?id=1&id=2"
    assert [call.unredirected_hdrs for call in calls] == [
        {"Authorization": "Bearer made-up"},
        {},
    ]
    sink = io.BytesIO()
    assert (
        send(Request("PUT", "/file", body=iter([b"a", b"b"]), sink=sink)).content == b""
    )
    assert (list(calls[-1].data), sink.getvalue()) == ([b"a", b"b"], b"[]")


def test_retries_back_off_exponentially_and_exceptions_become_responses(monkeypatch):
    delays = []
    monkeypatch.setattr(transport.time, "sleep", delays.append)
    assert list(RetryPolicy()) == [1, 2, 3, 4, 5] and [
        delay for delay in delays if delay > 1
    ] == [2, 4, 8, 16]
    assert call_safely(lambda: 1 / 0).error == "ZeroDivisionError: division by zero"
