"""Write pages to WARC archives and read them back, reassembling segmented records.

A record larger than the segment size is split into `continuation` records, which may span multiple files.
The reader shuffles only segmented records: it groups segments by origin record ID, sorts them by segment
number, and validates the sequence and total length before decoding the chunked transfer encoding.

Tasks open files through PyArrow, so the folder must be on storage accessible to all executors.
"""

import gzip
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, unhex, when

from clubflow.llm.tables import join_side
from clubflow.llm.warc_format import (
    CorruptRecordError,
    encode_chunked,
    extract_http_payload,
    parse_http_status,
    parse_records,
    record_bytes,
    sha1_base32,
    parse_header_int,
)
from clubflow.operators.joins import build_lookup_table
from clubflow.storage import (
    resolve_file_system,
    create_dir,
    materialize,
    qualify_path,
    generate_unique_name,
)
from clubflow.tasks import map_partitions

_HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_SEGMENT_SCHEMA = "origin string, number bigint, path string, headers map<string,string>, block binary"
_RECORD_SCHEMA = """
    path string, record_id string, record_type string, page_id bigint, url string, date string,
    refers_to string, status int, payload binary, payload_digest string, problem string"""


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive size and compression settings. Files roll over at `file_bytes`, even between a record's segments."""

    file_bytes: int = 256 * 1024**2
    segment_bytes: int = 32 * 1024
    chunk_bytes: int = 8 * 1024
    gzip_level: int = 1


def write_archives(
    pages_df: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row and return each file's `path` and `n_bytes`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest ID is written as a
    `response` and the rest as `revisit` records referencing it. A null `html` becomes an empty payload and
    a null `url` becomes `about:blank`. Pages with a null ID are always responses. Rows with the same ID and
    payload share a record ID. Empty input produces no files.

    Each task attempt writes its own files, and only those from successful attempts are returned.
    Read the archives using the returned paths instead of listing the folder.
    """
    folder = qualify_path(pages_df.sparkSession, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    crawl_id = uuid.uuid4()
    payload = coalesce("html", lit("")).cast("binary")
    pages_df = pages_df.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )

    eligible_df = pages_df.filter(
        col("page_id").isNotNull() & (length("payload") >= min_revisit_bytes)
    )
    hashes_df = materialize(eligible_df.select("page_id", "content"))
    matched_df = hashes_df.join(
        build_lookup_table(hashes_df, ["content"], response_id=F.max("page_id")),
        "content",
    )
    revisits_df = join_side(
        matched_df.filter(col("page_id") != col("response_id")).distinct(), 500_000
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        records = chain.from_iterable(
            _serialize_page_records(page, crawl_id, date, layout) for page in rows
        )
        gzip_members = (
            zlib.compress(record, layout.gzip_level, wbits=31) for record in records
        )
        for first_member in gzip_members:
            path = f"{folder}/{generate_unique_name('pages')}.warc.gz"
            yield path, _write_file(
                path, chain([first_member], gzip_members), layout.file_bytes
            )

    create_dir(folder)
    output_df = pages_df.join(revisits_df, ["page_id", "content"], "left")
    return materialize(
        map_partitions(output_df, write_partition, "path string, n_bytes bigint")
    )


def read_archives(files_df: DataFrame) -> DataFrame:
    """Read the logical records from the plain or gzipped archives listed in the `path` column.

    Returns `path`, `record_id`, `record_type`, `page_id`, `url`, `date`, `refers_to` (a record ID), the HTTP
    `status`, `payload`, `payload_digest` (base32 SHA-1) and `problem`. Revisits have a null payload and the
    digest declared in their header. Records with missing segments, a length or digest mismatch, or invalid
    chunked encoding have `problem` set and a null payload. A corrupt file yields the records read before the
    error, followed by a row with only `path` and `problem` set. Null paths, duplicate paths and duplicate
    segments are ignored. A segment with neither an origin ID nor a record ID is reported as its own row.

    Files are read twice, once for unsegmented records and once for segments, so that unsegmented
    records are never shuffled or materialized.
    """
    paths_df = materialize(files_df.select("path").dropna().distinct())
    paths_df = paths_df.repartition(max(paths_df.count(), 1))

    def read_unsegmented_records(rows: Iterator[dict]) -> Iterator[tuple]:
        for path, headers, block, error in _iter_raw_records(rows):
            if "warc-segment-number" not in headers:
                yield _build_record_row(path, headers, block, error)
            elif not _origin(headers):
                yield _build_record_row(path, headers, block, "missing_segment")

    def read_segments(rows: Iterator[dict]) -> Iterator[tuple]:
        for path, headers, block, _ in _iter_raw_records(rows):
            if "warc-segment-number" in headers and (origin_id := _origin(headers)):
                yield origin_id, parse_header_int(
                    headers["warc-segment-number"]
                ), path, [*headers.items()], block

    sorted_segments_df = (
        map_partitions(paths_df, read_segments, _SEGMENT_SCHEMA)
        .repartition("origin")
        .sortWithinPartitions("origin", "number", "path")
    )
    reassembled_df = map_partitions(
        sorted_segments_df, _reassemble_segments, _RECORD_SCHEMA
    )
    return map_partitions(paths_df, read_unsegmented_records, _RECORD_SCHEMA).union(
        reassembled_df
    )


def build_capture_index(records: DataFrame) -> DataFrame:
    """Build an index of payload metadata and location for each distinct response and revisit.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` (the response's page ID)
    and `problem`. A revisit inherits its size and digest from the referenced response, if it exists.
    """
    metadata_cols = (
        length("payload").cast("bigint").alias("payload_bytes"),
        "payload_digest",
        "record_type",
    )
    captures_df = records.filter(col("record_type").isin("response", "revisit"))
    captures_df = materialize(
        captures_df.select(
            "record_id", "page_id", *metadata_cols, "refers_to", "problem"
        ).distinct()
    )
    responses_df = captures_df.filter(col("record_type") == "response")
    targets_df = responses_df.selectExpr(
        "record_id AS refers_to", "page_id AS target", "payload_bytes", "payload_digest"
    )
    revisits_df = (
        captures_df.filter(col("record_type") == "revisit")
        .drop("payload_bytes", "payload_digest")
        .join(targets_df, "refers_to", "left")
        .withColumn("problem", when(col("payload_digest").isNull(), "no_response"))
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "target AS refers_to",
        "problem",
    )


def _serialize_page_records(
    page: dict, crawl_id: uuid.UUID, date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    def make_record_id(page_id: int | None, segment_number: int = 1) -> str:
        return f"<{uuid.uuid5(crawl_id, f'{page_id} {page['content'].hex()} {segment_number}').urn}>"

    common_headers = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URL_SAFE_CHARS),
    }
    headers = {
        "WARC-Record-ID": make_record_id(page["page_id"]),
        **common_headers,
        **({} if page["page_id"] is None else {"Page-ID": page["page_id"]}),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(page['payload'])}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["response_id"] is not None:
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["response_id"]),
        }
        yield record_bytes(
            {"WARC-Type": "revisit", **headers, **revisit_headers},
            _HTTP_RESPONSE_HEADER,
        )
        return

    block = _HTTP_RESPONSE_HEADER + encode_chunked(page["payload"], layout.chunk_bytes)
    size = layout.segment_bytes
    segment_headers = {"WARC-Segment-Number": 1} if len(block) > size else {}
    yield record_bytes(
        {"WARC-Type": "response", **headers, **segment_headers}, block[:size]
    )
    for segment_number, start in enumerate(range(size, len(block), size), start=2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": make_record_id(page["page_id"], segment_number),
            **common_headers,
            "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            **(
                {"WARC-Segment-Total-Length": len(block)}
                if start + size >= len(block)
                else {}
            ),
        }
        yield record_bytes(continuation_headers, block[start : start + size])


def _write_file(path: str, gzip_members: Iterable[bytes], target_bytes: int) -> int:
    fs, fs_path = resolve_file_system(path)
    n_bytes = 0
    with fs.open_output_stream(
        fs_path, compression=None, buffer_size=1024**2
    ) as stream:
        for member in gzip_members:
            n_bytes += stream.write(member)
            if n_bytes >= target_bytes:
                break
    return n_bytes


@contextmanager
def _open_archive(path: str) -> Iterator[BinaryIO]:
    fs, fs_path = resolve_file_system(path)
    with io.BufferedReader(
        fs.open_input_stream(fs_path, compression=None), 1024**2
    ) as stream:
        is_gzip = stream.peek(2).startswith(b"\x1f\x8b")
        yield gzip.GzipFile(fileobj=stream) if is_gzip else stream


def _iter_raw_records(
    files: Iterator[dict],
) -> Iterator[tuple[str, dict, bytes, str | None]]:
    for path in map(itemgetter("path"), files):
        try:
            with _open_archive(path) as stream:
                for headers, block in parse_records(stream):
                    yield path, headers, block, None
        except CorruptRecordError as exc:
            yield path, {}, b"", str(exc)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield path, {}, b"", "bad_gzip"


def _origin(headers: dict[str, str]) -> str | None:
    return headers.get("warc-segment-origin-id") or headers.get("warc-record-id")


def _reassemble_segments(segments: Iterator[dict]) -> Iterator[tuple]:
    for origin_id, group in groupby(segments, itemgetter("origin")):
        parts = [
            next(duplicates) for _, duplicates in groupby(group, itemgetter("number"))
        ]
        block = b"".join(part["block"] for part in parts)
        expected_length = parse_header_int(
            dict(parts[-1]["headers"]).get("warc-segment-total-length")
        )
        error = None
        if expected_length is None or [part["number"] for part in parts] != list(
            range(1, len(parts) + 1)
        ):
            error = "missing_segment"
        elif expected_length != len(block):
            error = "wrong_length"
        yield _build_record_row(
            parts[0]["path"],
            {**dict(parts[0]["headers"]), "warc-record-id": origin_id},
            block,
            error,
        )


def _build_record_row(
    path: str, headers: dict[str, str], block: bytes, error: str | None
) -> tuple:
    record_type = headers.get("warc-type")
    is_http = headers.get("content-type", "").startswith("application/http")
    algorithm, _, declared_digest = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    payload = None
    digest = (
        declared_digest if algorithm == "SHA1" and len(declared_digest) == 32 else None
    )
    if not error and record_type != "revisit":
        try:
            content = extract_http_payload(block) if is_http else block
            if digest not in (None, actual_digest := sha1_base32(content)):
                raise CorruptRecordError("wrong_digest")
            payload, digest = content, actual_digest
        except CorruptRecordError as exc:
            error = str(exc)
    return (
        path,
        headers.get("warc-record-id"),
        record_type,
        parse_header_int(headers.get("page-id")),
        headers.get("warc-target-uri"),
        headers.get("warc-date"),
        headers.get("warc-refers-to"),
        parse_http_status(block) if is_http else None,
        payload,
        digest,
        error,
    )
