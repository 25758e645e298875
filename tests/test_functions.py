import csv
import hashlib
import io
import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, struct

from clubflow.functions import json_text, names, times, values
from tests.helpers import evaluate_expression


def assert_expression_results(spark, expression, cases, input_type="string"):
    assert evaluate_expression(spark, input_type, list(cases), expression) == list(
        cases.values()
    )


def test_money_parsing(spark):
    cases = {
        "-$1,234.50": Decimal("-1234.50"),
        "7": Decimal(7),
        "($5.00)": None,
        "TBD": None,
        "": None,
    }
    assert_expression_results(
        spark, values.money, {**cases, None: None, "9" * 20: None}
    )


def test_bigint_parsing_is_exact_and_rejects_fractions(spark):
    cases = {"9007199254740993": 2**53 + 1, "12.0": 12, "1.2E3": 1200}
    invalid = ["12.5", "9" * 19, "two", "", None]
    assert_expression_results(
        spark,
        lambda text: values.try_parse_as(text, "bigint"),
        {**cases, **dict.fromkeys(invalid)},
    )


def test_non_digit_strings_fall_back_to_placeholder(spark):
    invalid = ["12A", "-1", "1.0", "", " 5", "12\n", "²", "١٢", None]
    assert_expression_results(
        spark, values.digits_or, {"007": "007", **dict.fromkeys(invalid, "999")}
    )


def test_empty_and_blank_strings_become_null(spark):
    assert_expression_results(
        spark, values.empty_as_null, {"": None, " ": " ", None: None}
    )
    assert_expression_results(
        spark,
        values.blank_as_null,
        {" \t\r\n": None, "": None, " a ": " a ", "\u00a0": "\u00a0"},
    )


def test_hashing_normalizes_only_when_requested(spark):
    texts = ["fan@example.com", " Fan@Example.com ", "", "Zoë"]
    assert_expression_results(
        spark,
        values.hashed,
        {**{t: hashlib.sha256(t.encode()).hexdigest() for t in texts}, None: None},
    )
    plain_hash, padded_hash = evaluate_expression(
        spark, "string", texts[:2], lambda text: values.hashed(text, normalize=True)
    )
    assert plain_hash == padded_hash


def test_csv_lines_round_trip_through_standard_reader(spark):
    texts = [
        "a,b",
        'say "hi"',
        " padded ",
        "two\r\nlines",
        "\r",
        "back\\",
        "",
        "#note",
        "\0",
    ]
    lines = evaluate_expression(
        spark, "string", texts, lambda text: values.to_csv_line(text, lit("end"))
    )
    assert list(csv.reader(io.StringIO("\n".join(lines), newline=""))) == [
        [text, "end"] for text in texts
    ]


def test_truncated_time_ignores_utc_offset(spark):
    cases = {
        "2024-03-05T19:04:05.123-05:00": datetime(2024, 3, 5, 19, 4, 5),
        "2024-03-05": datetime(2024, 3, 5),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid = ["2025-02-30T10:00:00Z", "2024", "0000-01-01", "10:00:00", "", None]
    assert_expression_results(
        spark, times.truncated_time, {**cases, **dict.fromkeys(invalid)}
    )


def test_instant_applies_offset_and_defaults_to_utc(spark):
    noon = datetime(2024, 7, 1, 12, tzinfo=UTC)
    iso_strings = [
        "2024-07-01T12:00:00Z",
        "2024-07-01T07:00:00-05:00",
        "2024-07-01T12:00:00+0000",
    ]
    assert_expression_results(
        spark,
        times.instant,
        {**dict.fromkeys([*iso_strings, "2024-07-01 12:00:00"], noon), "soon": None},
    )


def test_birth_date_parsing(spark):
    invalid = [
        "1899-12-31",
        "1990-02-30",
        "1990",
        "1987-02-01T00:00:00",
        "2/17/1987",
        "1990-02-03\n",
        None,
    ]
    cases = {
        "1900-01-01": date(1900, 1, 1),
        "1990-2-3": date(1990, 2, 3),
        **dict.fromkeys(invalid),
    }
    assert_expression_results(spark, times.birth_date, cases)


def test_http_date_parsing_handles_daylight_saving_time(spark):
    cases = {
        "Mon, 01 Jul 2024 12:00:00 GMT": datetime(2024, 7, 1, 8),
        "Mon, 01 Jan 2024 12:00:00 GMT": datetime(2024, 1, 1, 7),
        "Sun, 03 Nov 2024 09:30:00 GMT": datetime(2024, 11, 3, 4, 30),
        **dict.fromkeys(["Fri, 30 Feb 2024 12:00:00 GMT", "0", None]),
    }
    assert_expression_results(
        spark, lambda header: times.parse_http_date(header, "America/New_York"), cases
    )


@pytest.mark.parametrize(
    ("pattern", "evening", "skipped_hour"),
    [
        (times.ISO_MICROS, "2024-03-05T19:04:05.000120", "2024-03-10T02:30:00.000000"),
        (times.US_DATETIME_FORMAT, "03/05/2024, 07:04 PM", "03/10/2024, 02:30 AM"),
        (times.TIME_12H_FORMAT, "7:04 PM", "2:30 AM"),
    ],
)
def test_format_time_does_not_convert_time_zone(spark, pattern, evening, skipped_hour):
    cases = {
        datetime(2024, 3, 5, 19, 4, 5, 120): evening,
        datetime(2024, 3, 10, 2, 30): skipped_hour,
        None: None,
    }
    assert_expression_results(
        spark,
        lambda timestamp: times.format_time(timestamp, pattern),
        cases,
        "timestamp_ntz",
    )


def test_utc_day_bounds(spark):
    def build_bounds_struct(day):
        return struct(
            *(value.alias(name) for name, value in times.utc_day_bounds(day).items())
        )

    expected = {
        "start_iso": "2024-03-05T00:00:00.000000Z",
        "end_iso": "2024-03-05T23:59:59.000000Z",
        "compact_date": "20240305",
        "us_date": "03/05/24",
        "start_epoch": 1709596800,
        "end_epoch": 1709683199,
    }
    assert_expression_results(
        spark, build_bounds_struct, {date(2024, 3, 5): expected}, "date"
    )


def test_field_name_cleaning_and_validation(spark):
    assert_expression_results(
        spark,
        names.clean_field_name,
        {"_id": "id", "__x": "_x", '"a"': "a", '_"b"': '"b"', "_": ""},
    )
    validation_cases = {
        "user": "reserved",
        "USER": "reserved",
        "first name": "white_space",
        "user_id": "ok",
    }
    assert_expression_results(
        spark, names.name_verdict, {**validation_cases, "no\u00a0break": "white_space"}
    )


# Synthetic, deliberately malformed JSON bodies.
MALFORMED_JSON_BODIES = [
    '{"data":[1]} x',
    '{"data":[1]}{"a":1}',
    '{"data":[1]}}',
    '[{"id":1}],"x":1',
    '[1],"closed":true}',
    "[1],[2]",
    '{12345678.9:1,"data":[1]}',
    "{'data':[1]}",
    '{"data":[NaN]}',
    '{"data":[01]}',
    '{"data":[1],}',
    '{"data":["a\tb"]}',
    '{"meta":{"n":01},"data":[1]}',
    "<html></html>",
    "5",
    "null",
    '"text"',
    None,
]
VALID_JSON_BODY = (
    '{"meta": {"n": 2}, "data": [{"a": "x\\"y"}, [1], null], "more": true}'
)


def test_only_well_formed_objects_and_arrays_are_documents(spark):
    truncated_bodies = [
        VALID_JSON_BODY[:length] for length in range(len(VALID_JSON_BODY))
    ]
    valid_bodies = [
        VALID_JSON_BODY,
        " [] \n",
        '{"a":1,"a":2}',
        '{"closed":false,"root":1}',
    ]
    cases = {
        **dict.fromkeys(valid_bodies, True),
        **dict.fromkeys(MALFORMED_JSON_BODIES + truncated_bodies, False),
    }
    assert_expression_results(spark, json_text.is_document, cases)
    field_types = {"data": json_text.STRING_ARRAY_TYPE, "meta.n": json_text.STRING_TYPE}
    assert_expression_results(
        spark,
        lambda text: json_text.parse_document(text, field_types).isNotNull(),
        cases,
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    bodies = [
        '{"meta":[1,{"n":3}],"data":[1,{"a":2}]}',
        '{"data":{"x":[1]},"meta":{"n":3}}',
        "[1]",
    ]
    field_types = {"data": json_text.STRING_ARRAY_TYPE, "meta.n": json_text.STRING_TYPE}
    assert evaluate_expression(
        spark,
        "string",
        bodies,
        lambda text: json_text.parse_document(text, field_types)["root"],
    ) == [
        {"data": ["1", '{"a":2}'], "meta": None},
        {"data": None, "meta": {"n": "3"}},
        None,
    ]


def test_json_numbers_keep_full_precision(spark):
    body = r"""{"a": 12345678.90, "b": [-1234567890123456.78, 0.00001, {"c": 2.5}], "s": "\", 12345678.90"}"""
    assert dict(evaluate_expression(spark, "string", [body], json_text.members)[0]) == {
        "a": "12345678.90",
        "b": '[-1234567890123456.78,0.00001,{"c":2.5}]',
        "s": '", 12345678.90',
    }


def test_json_output_keeps_nulls_and_microseconds(spark):
    def serialize(timestamp):
        return json_text.to_json_with_nulls(struct(timestamp.alias("at")))

    json_strings = evaluate_expression(
        spark, "timestamp_ntz", [datetime(2024, 3, 5, 19, 4, 5, 120), None], serialize
    )
    assert list(map(json.loads, json_strings)) == [
        {"at": "2024-03-05T19:04:05.000120"},
        {"at": None},
    ]
