"""Tests for reject reports. All receiver responses, including malformed ones, are synthetic."""

import csv
import io
import json
from contextlib import suppress
from decimal import Decimal

from clubflow.plans.reject_reports import bulk_reject_report, marketing_reject_report
from tests.helpers import NOON, serialize_body, bag, read_input_rows, write_tables


def responses(tmp_path, destination, *entries):
    """Write receiver responses from (part_no, endpoint, body[, status]) tuples given in fetch order."""
    rows = [
        (
            response_id,
            destination,
            1,
            part_no,
            endpoint,
            NOON,
            status[0] if status else 200,
            serialize_body(body),
        )
        for response_id, (part_no, endpoint, body, *status) in enumerate(entries)
    ]
    return write_tables(tmp_path, receiver_responses=rows)


def test_bulk_report_lists_rejects_from_finished_parts(spark, warehouse, tmp_path):
    failed_csv = (
        "notes,sf__Error,extra,account_id\n"
        '"two\nlines",locked,x,1\n\n"#N/A",,y,many\nshort\n back\\ ,locked,,1\n'
    )
    data_dir = responses(
        tmp_path,
        "crm_bulk",
        (1, "status", {"state": "InProgress"}),
        (1, "status", {"state": "Aborted"}),
        (1, "status", {"message": "busy"}),
        (1, "status", '{"state": "InProgress"'),
        (1, "failed", "account_id\n9\n"),
        (1, "failed", failed_csv),
        (1, "failed", "account_id\n9\n", 503),
        (1, "unprocessed", "lifetime_spend\n2.50\n2.50\n"),
        (2, "status", {"state": "InProgress"}),
        (2, "failed", failed_csv),
        (3, "status", {"state": "JobComplete"}),
        (3, "failed", ""),
        (4, "status", None, 429),
    )
    assert bag(bulk_reject_report(spark, data_dir, warehouse=warehouse)) == bag(
        [
            (1, 1, "Aborted", "failed", 1, None, None, "two\nlines", None, "locked"),
            (1, 1, "Aborted", "failed", None, None, None, None, None, None),
            (1, 1, "Aborted", "failed", 1, None, None, " back\\ ", None, "locked"),
            *[
                (
                    1,
                    1,
                    "Aborted",
                    "unprocessed",
                    None,
                    None,
                    None,
                    None,
                    Decimal("2.50"),
                    None,
                )
            ]
            * 2,
        ]
    )
    assert bag(warehouse.table("bulk_parts")) == bag(
        [
            (1, 1, "Aborted", None, 3, 2, ["locked"]),
            (1, 2, "InProgress", "unfinished", 0, 0, []),
            (1, 3, "JobComplete", "no_result", 0, 0, []),
            (1, 4, None, "unfinished", 0, 0, []),
        ]
    )
    assert bag(warehouse.table("bulk_returns_rejects")) == bag(
        [(1, 1, "failed", "field_count", ["short"])]
    )
    assert (
        warehouse.table("bulk_returns")
        .filter("other_fields.extra IN ('x', 'y')")
        .count()
        == 2
    )


def test_bulk_report_matches_python_csv_parser(spark, data_dir):
    csv.field_size_limit(2**31 - 1)
    states, bodies, expected = {}, {}, []
    for row in sorted(
        read_input_rows(data_dir, "receiver_responses"),
        key=lambda row: row["response_id"],
    ):
        if (row["destination"], row["status"]) == ("crm_bulk", 200) and row[
            "body"
        ] is not None:
            part_key = row["delivery_id"], row["part_no"]
            bodies[part_key, row["endpoint"]] = row["body"]
            with suppress(ValueError, KeyError):
                states[part_key] = json.loads(row["body"])["state"] or states[part_key]
    for (part_key, outcome), body in bodies.items():
        if outcome != "status" and states.get(part_key) in (
            "JobComplete",
            "Failed",
            "Aborted",
        ):
            header, *records = [
                *filter(None, csv.reader(io.StringIO(body, newline=""))),
                [],
            ]
            for record in (
                dict(zip(header, fields))
                for fields in records
                if fields and len(fields) == len(header)
            ):
                raw_values = (
                    record.get(name)
                    for name in ("email", "last_name", "notes", "sf__Error")
                )
                expected.append(
                    (
                        *part_key,
                        states[part_key],
                        outcome,
                        *(
                            None if value in ("", "#N/A") else value
                            for value in raw_values
                        ),
                    )
                )
    assert expected and bag(
        bulk_reject_report(spark, data_dir).drop("account_id", "lifetime_spend")
    ) == bag(expected)


def test_marketing_report_lists_rejects_from_finished_batches(
    spark, warehouse, tmp_path
):
    error = {
        "keys": {"sale_id": "7"},
        "status": "Error",
        "errorCode": "x",
        "message": " no ",
    }
    results = {"items": [{"status": "OK"}, error, {"status": "ok"}, None]}
    data_dir = responses(
        tmp_path,
        "marketing",
        (1, "status", {"requestStatus": "Pending"}),
        (1, "status", {"requestId": "r"}),
        (1, "results", results),
        (1, "results", {"message": "busy"}),
        (2, "status", {"requestStatus": "Pending"}),
        (2, "status", []),
        (2, "results", results),
        (3, "status", {"requestStatus": "Error"}),
        (4, "results", results),
    )
    assert bag(marketing_reject_report(spark, data_dir, warehouse=warehouse)) == bag(
        [
            (1, 1, 2, None, 7, "Error", None, " no "),
            (1, 1, 3, None, None, "ok", None, None),
            (1, 1, 4, *[None] * 5),
        ]
    )
    open_batches_df = warehouse.table("marketing_open_batches").select(
        "batch_no", "problem"
    )
    assert bag(open_batches_df) == bag(
        [(2, "unfinished"), (3, "no_results"), (4, "unfinished")]
    )
