"""Tests for WARC reading and writing. All pages and archives, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from clubflow.llm.warc import (
    ArchiveLayout,
    build_capture_index,
    read_archives,
    write_archives,
)
from clubflow.llm.warc_format import CorruptRecordError, decode_chunked
from tests.helpers import bag, make_df, values, write_files
from tests.llm.texts import generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_HTTP_RESPONSE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"3;x=1\r\nabc\r\nA\r\n0123456789\r\n0\r\nT: 1\r\n\r\n"
)


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_pages_round_trip_across_segments_and_files(spark, tmp_path):
    edge_case_html = "é😀\r\n\r\nWARC/1.1\r\n0\r\n\r\n" * 300
    long_html = generate_text(1, 60_000)
    rows = [
        (1, "http://a.example/é\r\nX: y", edge_case_html),
        (4, None, edge_case_html),
        (-3, "", edge_case_html),
        (5, "u", None),
        (6, "u", ""),
    ]
    rows += [
        (7, "u", long_html),
        (7, "u", long_html),
        (7, "u", "other"),
        (None, "u", edge_case_html),
    ]
    pages = make_df(spark, PAGES_SCHEMA, rows).withColumn("payload", lit("extra"))
    files = write_archives(
        pages,
        str(tmp_path),
        ArchiveLayout(file_bytes=100_000, segment_bytes=1001, chunk_bytes=77),
    )
    paths = values(files, "path")
    assert len(paths) > 4
    assert gzip.decompress(
        Path(paths[0].removeprefix("file://")).read_bytes()
    ).startswith(b"WARC/1.1\r\n")

    records_df = read_archives(files).cache()
    responses = [
        (4, edge_case_html),
        (None, edge_case_html),
        (6, ""),
        (7, long_html),
        (7, "other"),
    ]
    revisits = [(1, edge_case_html, 4), (-3, edge_case_html, 4), (5, "", 6)]
    assert bag(
        records_df.filter("record_type = 'response'").selectExpr(
            "page_id", "string(payload)"
        )
    ) == bag(responses)
    assert set(values(records_df, "url")) == {
        "about:blank",
        "u",
        "http://a.example/%C3%A9%0D%0AX:%20y",
    }
    assert bag(build_capture_index(records_df)) == bag(
        [
            (page_id, len(html.encode()), digest(html), "response", None, None)
            for page_id, html in responses
        ]
        + [
            (page_id, len(html.encode()), digest(html), "revisit", target_id, None)
            for page_id, html, target_id in revisits
        ]
    )
    records_df.unpersist()


def test_small_duplicates_are_not_revisits_and_empty_input_yields_no_records(
    spark, tmp_path
):
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
    )
    records_df = read_archives(
        write_archives(pages, str(tmp_path), min_revisit_bytes=3)
    )
    assert values(records_df.filter("record_type = 'revisit'"), "page_id") == [3]
    assert (
        build_capture_index(
            read_archives(write_archives(pages.limit(0), str(tmp_path)))
        ).count()
        == 0
    )


def record(block, **headers):
    header_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items()
    )
    header = f"WARC/1.0\r\n{header_lines}content-type:\r\n application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def segments(name, total=len(CHUNKED_HTTP_RESPONSE)):
    continuation_headers = {"Type": "continuation", "Segment_Origin_ID": name}
    return [
        record(
            CHUNKED_HTTP_RESPONSE[:20],
            Type="response",
            Record_ID=name,
            Segment_Number=1,
        ),
        record(CHUNKED_HTTP_RESPONSE[20:60], **continuation_headers, Segment_Number=2),
        record(
            CHUNKED_HTTP_RESPONSE[60:],
            **continuation_headers,
            Segment_Number=3,
            Segment_Total_Length=total,
        ),
    ]


def test_reassembles_third_party_archives_and_reports_corruption(spark, tmp_path):
    complete, missing_middle, missing_first, missing_last = map(
        segments, ["good", "gap", "headless", "endless"]
    )
    unsegmented = record(CHUNKED_HTTP_RESPONSE, Type="response", Record_ID="whole")
    archives = {
        "a.warc": b"".join(
            [
                complete[2],
                complete[1],
                missing_middle[0],
                missing_middle[2],
                *missing_first[1:],
                *missing_last[:2],
                unsegmented,
                unsegmented[:-20],
            ]
        ),
        "b.warc.gz": gzip.compress(
            b"".join([complete[1], complete[0], *segments("short", total=5)])
        ),
        "c.warc": record(CHUNKED_HTTP_RESPONSE[:-16], Record_ID="chunks"),
        "c2.warc": record(
            CHUNKED_HTTP_RESPONSE, Record_ID="sum", Payload_Digest=f"sha1:{digest('')}"
        ),
        "d.warc.gz": gzip.compress(unsegmented)[:30],
        "e.warc": b"<html>",
        "f.warc": b"",
    }
    write_files(tmp_path, archives)
    files = make_df(
        spark,
        "path string",
        [(None,), *[(f"{tmp_path}/{name}",) for name in archives] * 2],
    )
    assert bag(read_archives(files).select("record_id", "payload", "problem")) == bag(
        [
            *((name, b"abc0123456789", None) for name in ("good", "whole")),
            *(
                (name, None, "missing_segment")
                for name in ("gap", "headless", "endless")
            ),
            ("short", None, "wrong_length"),
            ("chunks", None, "bad_chunks"),
            ("sum", None, "wrong_digest"),
            *(
                (None, None, problem)
                for problem in ("cut_off", "bad_gzip", "not_a_record")
            ),
        ]
    )


def test_segments_without_ids_are_not_merged(spark, tmp_path):
    first = record(CHUNKED_HTTP_RESPONSE[:20], Type="response", Segment_Number=1)
    last = record(
        CHUNKED_HTTP_RESPONSE[20:],
        Type="continuation",
        Segment_Number=2,
        Segment_Total_Length=len(CHUNKED_HTTP_RESPONSE),
    )
    write_files(tmp_path, {"a.warc": first + first + last})
    records_df = read_archives(make_df(spark, "path string", [(f"{tmp_path}/a.warc",)]))
    assert bag(records_df.select("payload", "problem")) == bag(
        [(None, "missing_segment")] * 3
    )


@pytest.mark.parametrize(
    "body",
    [
        b"3\r\nabc\r\n",
        b"3\r\nabcd\r\n0\r\n\r\n",
        b"x\r\n",
        b"-1\r\n",
        b"F" * 40 + b"\r\n",
    ],
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(CorruptRecordError):
        decode_chunked(body)
