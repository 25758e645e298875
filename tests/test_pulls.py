"""Tests for validating stored API pages. The failures and truncated bodies are synthetic."""

from datetime import date, datetime

import pandas as pd
import pytest

from clubflow.plans import page_reports, service_extracts
from clubflow.session import session_settings
from clubflow.sources.api.catalogue import FEEDS
from clubflow.sources.api.pulls import report_runs, assess_pulls
from clubflow.sources.api.records import infer_and_flatten_records
from clubflow.sources.tables import SCHEMAS
from tests.helpers import (
    bag,
    make_df,
    get_query_plan,
    values,
    vendor_pages,
    write_tables,
)

FAILED, ENDED = {"status": 503}, {"status": 204}
ONE = [{"id": 1}]


def make_pages_df(spark, source, *responses):
    return make_df(spark, SCHEMAS["vendor_pages"], vendor_pages(source, *responses))


def make_body_with_total_pages(total_pages):
    return {"data": ONE, "meta": {"pagination": {"total_pages": total_pages}}}


def jobs(records, page_number=None, total_available=None):
    return {
        "jobs": {"job": records},
        "pagination": {
            "pageNumber": page_number,
            "pageSize": "2",
            "totalAvailable": total_available,
        },
    }


def header(name, value):
    return {"headers": {name: value}}


def activities(records, max_activity_id):
    return {"data": records, "meta": {"max_activity_id": max_activity_id}}


# source -> (responses with page IDs starting at 1, accepted page IDs in page order, failed request keys)
CASES = {
    "shop_products": (
        [
            ("whole", 1, make_body_with_total_pages(3)),
            ("whole", 1, make_body_with_total_pages(2)),
            ("whole", 2, make_body_with_total_pages(9)),
            ("whole", 2, '{"data": [{"id"'),
            ("whole", 2, make_body_with_total_pages(2), FAILED),
            ("whole", 3, make_body_with_total_pages(9)),
            ("gap", 1, make_body_with_total_pages(3)),
            ("gap", 2, {"message": "busy"}),
            ("gap", 3, make_body_with_total_pages(3)),
            ("uncounted", 1, make_body_with_total_pages(None)),
            ("huge", 1, make_body_with_total_pages(10**15)),
            ("unnumbered", None, make_body_with_total_pages(1)),
        ],
        [2, 3],
        {"gap", "uncounted", "huge", "unnumbered"},
    ),
    "raffle_sales": (
        [
            ("one", 1, {"items": ONE}),
            ("one", 2, {"items": ONE}),
            ("late", 2, {"items": ONE}),
        ],
        [1],
        {"late"},
    ),
    "mail_members": (
        [
            *(
                ("full", offset, {"members": ONE, "total_items": 2000})
                for offset in (0, 500, 1000, 2000, -1000)
            ),
            ("nobody", 0, {"members": ONE, "total_items": 0}),
            ("short", 0, {"members": ONE, "total_items": 1001}),
        ],
        [1, 3],
        {"short"},
    ),
    "shop_orders": (
        [
            ("whole", 1, None, ENDED),
            ("whole", 1, ONE),
            ("whole", 2, None, ENDED),
            ("whole", 2, None, FAILED),
            ("whole", 3, ONE),
            ("none", 1, None, {"status": 404}),
            ("gap", 1, ONE),
            ("gap", 2, None, FAILED),
            ("gap", 3, None, ENDED),
            ("far", 2**31 - 1, ONE),
        ],
        [2],
        {"gap", "far"},
    ),
    "concession_orders": (
        [
            ("a", 1, {"results": ONE, "end": False}),
            ("a", 2, {"results": []}),
            ("a", 3, {"results": ONE, "end": True}),
            ("b", 1, {"results": ONE}),
        ],
        [1, 2],
        {"b"},
    ),
    "dashboard_jobs": (
        [
            ("a", 1, jobs(ONE * 1000)),
            ("a", 2, jobs(ONE, 2, 5)),
            ("a", 3, jobs(ONE, 3, 6)),
            ("a", 4, jobs(ONE)),
            ("b", 1, jobs(ONE, 1, 3)),
        ],
        [1, 2, 3],
        {"b"},
    ),
    "stock_items": (
        [
            ("a", 1, ONE, header("x_pagination", '{"nextPageLink":""')),
            ("a", 2, ONE, header("x_pagination", '{"nextPageLink":""}')),
            ("b", 1, []),
        ],
        [1, 2],
        {"b"},
    ),
    "social_posts": (
        [
            ("a", "t", {"posts": ONE}),
            ("a", None, {"posts": ONE, "next_page": "T"}),
            ("a", None, {"posts": ONE, "next_page": "t"}),
            ("a", "stray", {"posts": ONE}),
            ("loop", None, {"posts": ONE, "next_page": "t"}),
            ("loop", "t", {"posts": ONE, "next_page": "t"}),
            ("cut", None, {"posts": ONE, "next_page": "t"}),
            ("quiet", None, {"post_count": 0}),
            ("down", None, None, FAILED),
        ],
        [3, 1],
        {"loop", "cut", "down"},
    ),
    "job_applications": (
        [
            (
                "a",
                None,
                ONE,
                header(
                    "link",
                    '<u?f=a,b&p=1>; rel="first", <u?f=a,b&p=2>; title="x"; rel="next", <v>; rel="next"',
                ),
            ),
            ("a", "u?f=a,b&p=2", ONE, header("link", '<u?f=a,b&p=1>; rel="first"')),
        ],
        [1, 2],
        set(),
    ),
    "fan_activities": (
        [
            ("a", "1", activities(ONE, 7)),
            ("a", "7", activities([], None)),
            ("b", "1", activities(ONE, None)),
            ("b", None, activities([], None)),
        ],
        [1, 2],
        {"b"},
    ),
}


@pytest.mark.parametrize("source", CASES)
def test_accepts_only_complete_pulls(spark, source):
    responses, accepted_page_ids, failed_keys = CASES[source]
    pulls = assess_pulls(make_pages_df(spark, source, *responses), FEEDS[source])
    assert bag(pulls.pages.select("page_seq", "page_id")) == bag(
        enumerate(accepted_page_ids, start=1)
    )
    assert set(values(pulls.failures, "request_key")) == failed_keys


def test_report_run_uses_first_terminal_status(spark):
    success_body = {"status": "succeeded", "result": {"url": "file"}}
    polls = [
        ("a", 1, {"status": "pending"}),
        ("a", 3, {"status": "failed"}),
        ("a", 2, success_body),
        ("slow", 11, success_body),
    ]
    pages_df = make_pages_df(spark, "payout_runs", *polls)
    feed = FEEDS["payout_runs"]
    runs_df = report_runs(pages_df, feed, max_polls=10)
    assert bag(runs_df) == bag(
        [("a", None, "succeeded", "file"), ("slow", None, None, None)]
    )
    assert values(report_runs(pages_df, feed), "file_url") == ["file", "file"]


def test_scans_use_first_page_timestamp_and_incomplete_pull_is_reported(
    spark, warehouse, tmp_path
):
    def make_body(**scan):
        return {"statistics": {"numberOfPages": 2}, "data": [scan]}

    pages = vendor_pages(
        "gate_attendance",
        (
            "a",
            1,
            make_body(fbMemberID="007", accountID=12, seat=1.0),
            header("date", "Mon, 01 Jul 2024 12:00:00 GMT"),
        ),
        ("a", 2, make_body(seat="5"), header("date", "Tue, 02 Jul 2024 12:00:00 GMT")),
        ("b", 1, make_body(seat="6")),
    )
    scans_df = service_extracts.gate_attendance_extract(
        spark, write_tables(tmp_path, vendor_pages=pages), warehouse=warehouse
    )
    first_page_time = datetime(2024, 7, 1, 8)
    assert bag(scans_df.select(scans_df.columns[-4:])) == bag(
        [("007", "12", "999", first_page_time), ("999", "999", "5", first_page_time)]
    )
    failed_df = warehouse.table("gate_attendance_failed_pulls")
    assert bag(failed_df.select("request_key", "last_page", "first_missing")) == bag(
        [("b", 2, 2)]
    )


def test_form_extract_creates_column_per_answer_field(spark, warehouse, tmp_path):
    answers = {
        "rating": {"value": "5"},
        "Rating": {"value": "yes"},
        "seat.view": {"value": 1},
        "odd": 3,
    }
    forms = [{"id": 1}, {"id": 1}, {"id": 2, "name": "TEST"}, {"id": 2}, {"id": 3}]
    pages = vendor_pages(
        "form_submissions",
        ("folder", 1, {"forms": forms}, {"source": "form_list"}),
        (
            "1",
            1,
            {"submissions": [{"id": 10, "data": answers}, {"id": 11, "data": []}]},
        ),
        ("2", 1, {"submissions": ONE}),
    )
    result = service_extracts.form_folder_extract(
        spark, write_tables(tmp_path, vendor_pages=pages), warehouse=warehouse
    )
    assert bag(result.select("id", "rating_value", "email_value")) == bag(
        [(10, "5", None), (11, None, None)]
    )
    row = warehouse.table("form_submissions").where("id = 10").first()
    assert (row.rating_value_2, row.seat_view_value, row.odd_value) == (
        "yes",
        "1",
        None,
    )
    assert bag(
        warehouse.table("form_submissions_failed_pulls").select("form_id", "state")
    ) == bag([(3, "not_asked")])


def test_activities_resume_from_max_stored_id(spark, warehouse, tmp_path):
    runs = [
        [("a", "1", activities([{"id": 5}], 5)), ("a", "5", activities([], None))],
        [
            ("a", "5", activities([{"id": 5}, {"id": 8}], 8)),
            ("a", "8", activities([], None)),
        ]
        + [("b", "1", activities([{"id": 2}], 2)), ("b", "2", activities([], None))],
    ]
    for responses in [*runs, runs[1]]:
        data_dir = write_tables(
            tmp_path, vendor_pages=vendor_pages("fan_activities", *responses)
        )
        stored_df = service_extracts.fan_activities_extract(
            spark, data_dir, warehouse=warehouse, resume=True
        )
    assert values(stored_df, "id") == [2, 5, 8]


def test_loading_adjacent_date_ranges_matches_full_load(spark, data_dir, warehouse):
    load = service_extracts.wifi_visitors_extract
    all_rows = bag(load(spark, data_dir))
    assert (
        0
        < load(
            spark, data_dir, warehouse=warehouse, last_day=date(2024, 12, 31)
        ).count()
        < all_rows.total()
    )
    assert (
        bag(load(spark, data_dir, warehouse=warehouse, first_day=date(2025, 1, 1)))
        == all_rows
    )


def test_triage_preserves_rejected_bodies_and_flatten_reports_key_collisions(
    spark, warehouse, tmp_path
):
    bodies = [
        ONE,
        [{"a": {"b": 1}, "a.b": 2}, {"a": {"b": 3}}],
        "[",
        "",
        '"text"',
        {"message": None},
    ]
    pages = vendor_pages("stock_items", *(("a", 1, body) for body in bodies))
    data_dir = write_tables(tmp_path, vendor_pages=pages)
    verdicts = (
        page_reports.page_triage(spark, data_dir, warehouse=warehouse)
        .orderBy("page_id")
        .collect()
    )
    assert [row.verdict for row in verdicts] == [
        "superseded",
        "usable",
        "bad_json",
        "empty_body",
        "bad_json",
        "error_body",
    ]
    assert values(warehouse.table("rejected_pages"), "body") == sorted(
        page["body"] for page in pages if page["page_id"] != 2
    )
    fields_df = page_reports.record_flatten_depth(spark, data_dir, warehouse=warehouse)
    assert bag(fields_df) == bag([(1, 1, "id", "1"), (2, 2, "a.b", "3")])
    assert bag(
        warehouse.table("colliding_records").select("page_id", "record_no")
    ) == bag([(2, 1)])


def test_inferred_records_match_pandas_json_normalize(spark):
    reports = [
        {
            "day": "mon",
            "mediums": [
                {
                    "medium": "video",
                    "channels": [{"id": 1, "size": {"fans": 5}, "tag": "x"}],
                }
            ],
        },
        {
            "day": "tue",
            "mediums": [
                {
                    "medium": "photo",
                    "channels": [{"id": 2, "size": {"fans": 6}, "tag": "y"}],
                }
            ],
        },
    ]
    feed = FEEDS["social_audience"]
    pages_df = make_pages_df(
        spark, feed.source, *((report["day"], 1, report) for report in reports)
    )
    flattened_df = infer_and_flatten_records(
        assess_pulls(pages_df, feed).pages, feed
    ).orderBy("page_id")
    expected = pd.json_normalize(
        reports, ["mediums", "channels"], ["day", ["mediums", "medium"]], sep="_"
    )
    actual = flattened_df.drop(
        "request_key", "request_date", "page_id", "record_no", "channels_no"
    )
    assert actual.toArrow().to_pylist() == expected.rename(
        columns={"tag": "tag_column"}
    ).to_dict("records")


def test_inferred_and_declared_schemas_produce_same_values(spark, any_data_dir):
    declared_df = service_extracts.stock_items_extract(spark, any_data_dir)
    inferred_df = service_extracts.undeclared_feed_extract(spark, any_data_dir)
    assert set(inferred_df.columns) - set(declared_df.columns) == {"allergens"}
    assert bag(
        inferred_df.select(
            *(inferred_df[name].cast(dtype) for name, dtype in declared_df.dtypes)
        )
    ) == bag(declared_df)


def test_irregular_field_names_get_unique_columns_and_only_first_date_is_read(
    spark, tmp_path
):
    game = {
        "name": "a",
        "Name": "b",
        "page_id": 7,
        "x": {"y": 1},
        "x_y": 2,
        "x.y": 3,
        "VOID": None,
        "a`b": [{"K": 1}],
    }
    pages = vendor_pages(
        "league_schedule",
        ("k", 1, {"dates": [{"games": [game, {}]}, {"games": [{"late": 1}]}]}),
    )
    games_df = service_extracts.undeclared_feed_extract(
        spark, write_tables(tmp_path, vendor_pages=pages), source="league_schedule"
    )
    first_row, _ = (
        games_df.drop("request_key", "request_date")
        .orderBy("games_no")
        .toArrow()
        .to_pylist()
    )
    assert first_row == {
        **{
            "page_id": 1,
            "record_no": 1,
            "games_no": 1,
            "name": "a",
            "name_2": "b",
            "page_id_2": 7,
        },
        **{"x_y": 2, "x_y_2": 1, "x_y_3": 3, "void": None, "a_b": '[{"K":1}]'},
    }


def test_trailing_text_is_bad_json_and_does_not_fail_reports(spark, tmp_path):
    pages = vendor_pages(
        "stock_items",
        ("a", 1, '[{"id":1}],"x":1'),
        ("b", 1, '[{"id":1,"id":"x"},{"":null}]'),
    )
    data_dir = write_tables(tmp_path, vendor_pages=pages)
    assert values(page_reports.page_triage(spark, data_dir), "verdict") == [
        "bad_json",
        "usable",
    ]
    assert values(page_reports.record_flatten_depth(spark, data_dir), "page_id") == [
        2,
        2,
    ]
    drift_df = page_reports.schema_drift_report(spark, data_dir).select(
        "path", "kind", "n_values", "n_pages"
    )
    assert bag(drift_df) == bag([("[].id", "string", 1, 1), ("[].", "null", 1, 1)])


@pytest.mark.parametrize("source", ["shop_products", "social_posts"])
def test_page_selection_does_not_shuffle_records(spark, capsys, source):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pulls = assess_pulls(
            make_pages_df(spark, source, *CASES[source][0]), FEEDS[source]
        )
        assert " Exchange " not in get_query_plan(pulls.pages, capsys)
