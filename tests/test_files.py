"""Tests for file ingestion and export. All malformed files are synthetic."""

import csv
import io
import random
import re
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from html import unescape
from pathlib import Path
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException

from clubflow.operators.columns import ColumnNameError
from clubflow.plans import (
    DRY_RUN_TIME,
    file_exports,
    file_ingest,
    service_extracts,
    streams,
)
from clubflow.sinks.exports import export_csv, export_files, export_parquet, export_xml
from clubflow.sources.csv_files import (
    CsvFormat,
    read_csv_records,
    read_standard_csv,
    replace_across_chunks,
)
from clubflow.sources.csv_splits import split_large_files
from clubflow.sources.files import list_files
from clubflow.sources.tables import SCHEMAS, TICKET_COLUMNS
from clubflow.sources.workbooks import read_workbook_rows
from clubflow.sources.xml_files import read_standard_xml
from tests.helpers import (
    bag,
    make_df,
    read_input_rows,
    make_parquet_bytes,
    get_query_plan,
    run_sql,
    values,
    write_files,
    write_tables,
    make_zip_bytes,
)

EDGE_CASE_TEXTS = [
    *[
        "a\rb",
        "a\r\nb",
        "\n",
        " ",
        " a ",
        "\t",
        'a"b',
        '"',
        '""',
        "a\\",
        '\\"',
        "#x",
        "NA",
        "a,b",
    ],
    *["<&>]]>", "\x85\u2028", "😀", "x" * 100_000],
]


def read_archived_files(data_dir, folder, suffix):
    files = {
        row["file_path"]: row["content"]
        for row in read_input_rows(data_dir, "drop_files")
    }
    return {
        path: content
        for path, content in files.items()
        if path.startswith(folder) and path.endswith(suffix)
    }


def attempt(parse, text):
    try:
        return parse(text) if text else None
    except (ValueError, InvalidOperation):
        return None


def cents(text):
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def parse_csv_records(text):
    """Parse CSV text into one dict per record, using None for records with the wrong field count."""
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    return [
        dict(zip(header, record)) if len(record) == len(header) else None
        for record in records
    ]


def parse_parking_records(content):
    return parse_csv_records("".join(content.decode("cp1252").split("\n", 2)[2:]))


def test_parking_ingest_matches_reference_parser(spark, any_data_dir, warehouse):
    expected, n_rejected = [], 0
    for path, content in read_archived_files(any_data_dir, "parking/", ".csv").items():
        n_rejected += parse_parking_records(content).count(None)
        for record in filter(None, parse_parking_records(content)):
            fields = {
                name: value
                for name, value in record.items()
                if value not in ("", "NA", "N/A", "#N/A", "null", "None")
            }
            transaction_id = attempt(int, fields.get("transaction_id"))
            entered_at = attempt(datetime.fromisoformat, fields.get("entered_at"))
            amount = attempt(cents, fields.get("amount", "").replace(",", ""))
            expected.append(
                (
                    path,
                    transaction_id,
                    fields.get("lot"),
                    entered_at,
                    amount,
                    fields.get("remark"),
                )
            )
    assert bag(
        file_ingest.parking_csv_ingest(spark, any_data_dir, warehouse=warehouse)
    ) == bag(expected)
    assert warehouse.table("parking_rejects").count() == n_rejected > 0


def test_drop_folder_stream_matches_reference_parser(spark, any_data_dir):
    expected = []
    for path, content in read_archived_files(any_data_dir, "parking/", ".csv").items():
        records = parse_parking_records(content)
        amounts = [
            attempt(cents, record.get("amount", "").replace(",", ""))
            for record in records
            if record
        ]
        expected.append(
            (path, len(amounts), records.count(None), sum(filter(None, amounts)))
        )
    assert bag(streams.drop_folder_stream(spark, any_data_dir)) == bag(expected)


def test_merch_ingest_matches_reference_parser(spark, any_data_dir):
    expected = [
        (
            path,
            attempt(int, r["receipt_id"]),
            r["description"] or None,
            attempt(int, r["quantity"]),
            attempt(cents, r["price"]),
        )
        for path, content in read_archived_files(any_data_dir, "merch/", ".csv").items()
        for r in parse_csv_records(
            content.decode().replace("\0", "").replace("|~|", ",").replace('\\"', '""')
        )
        if r
    ]
    assert bag(file_ingest.merch_csv_repair_ingest(spark, any_data_dir)) == bag(
        expected
    )


def test_payout_backfill_matches_reference_parser(spark, any_data_dir, warehouse):
    files = run_sql(
        any_data_dir,
        """WITH runs AS (
               SELECT *, TRY_CAST(body AS JSON) AS doc FROM vendor_pages
               WHERE source = 'payout_runs' AND status = 200 AND page_no BETWEEN 1 AND 10
                 AND (doc ->> 'status') <> 'pending'
               QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY page_no, page_id DESC) = 1)
           SELECT r.request_key, r.request_date, f.body
           FROM runs r JOIN vendor_pages f ON f.request_key = (doc ->> '$.result.url')
           WHERE (doc ->> 'status') = 'succeeded' AND f.source = 'payout_files' AND f.status = 200
           QUALIFY f.page_id = max(f.page_id) OVER (PARTITION BY r.request_key)""",
    )
    parsers = [str, datetime.fromisoformat, str, cents, cents, str]
    columns = ["transaction_id", "created", "category", "gross", "fee", "description"]
    expected = [
        (
            run_id,
            request_date,
            *(
                attempt(parse, record.get(name))
                for parse, name in zip(parsers, columns)
            ),
        )
        for run_id, request_date, body in bag(files)
        for record in filter(None, parse_csv_records(body or ""))
    ]
    assert bag(
        service_extracts.payout_report_backfill(
            spark, any_data_dir, warehouse=warehouse
        )
    ) == bag(expected)
    run_ids = {
        page["request_key"]
        for page in read_input_rows(any_data_dir, "vendor_pages")
        if page["source"] == "payout_runs"
    }
    recorded_run_ids = [
        run_id
        for name in ("payout_files", "payouts_failed_pulls")
        for run_id in values(warehouse.table(name), "run_id")
    ]
    assert sorted(recorded_run_ids) == sorted(run_ids)


def test_suite_ingest_matches_reference_parser(spark, any_data_dir):
    parsers = {
        "booking_id": int,
        "suite": str,
        "company": str,
        "guests": int,
        "amount": cents,
    }
    expected = []
    for path, content in read_archived_files(any_data_dir, "suites/", ".xml").items():
        try:
            children = minidom.parseString(content).documentElement.childNodes
        except ExpatError:
            continue
        for row in (
            child for child in children if child.nodeType == child.ELEMENT_NODE
        ):
            fields = {
                field.nodeName: "".join(node.data for node in field.childNodes).strip()
                for field in row.childNodes
            }
            expected.append(
                (
                    path,
                    *(
                        attempt(parse, fields.get(name))
                        for name, parse in parsers.items()
                    ),
                )
            )
    assert bag(file_ingest.suite_xml_ingest(spark, any_data_dir)) == bag(expected)


def parse_budget_cells(content):
    """Return the Budget sheet's cell values, keyed by row number and column letter.

    The regular expressions used here only support the sample workbooks.
    """
    try:
        parts = {
            name: ZipFile(io.BytesIO(content)).read(name).decode()
            for name in ZipFile(io.BytesIO(content)).namelist()
        }
    except BadZipFile:
        return {}
    rows = {}
    for rel_id in re.findall(
        r'<sheet name="Budget"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
    ):
        sheet_path = re.search(
            rf'Id="{rel_id}"[^>]*Target="/?(?:xl/)?([^"]+)"',
            parts["xl/_rels/workbook.xml.rels"],
        )[1]
        shared_strings = re.findall(
            "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
        )
        cells = re.findall(
            r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{sheet_path}"], re.S
        )
        for col_letter, row_no, attrs, inner_xml in cells:
            text = re.sub("<f>.*?</f>|<[^>]*>", "", inner_xml)
            text = (
                re.sub("<[^>]*>", "", shared_strings[int(text)])
                if 't="s"' in attrs
                else text
            )
            rows.setdefault(int(row_no), {})[col_letter] = unescape(text)
    return rows


def test_budget_ingest_matches_reference_parser(spark, any_data_dir):
    expected = []
    for path, content in read_archived_files(any_data_dir, "budgets/", ".xlsx").items():
        rows = parse_budget_cells(content)
        for row_no in (row_no for row_no in rows if row_no > 3):
            get_cell = {
                name: rows[row_no].get(col_letter)
                for col_letter, name in rows[3].items()
            }.get
            expected.append(
                (
                    path,
                    row_no,
                    attempt(int, get_cell("line_id")),
                    get_cell("division"),
                    get_cell("item"),
                    attempt(cents, get_cell("amount")),
                )
            )
    assert bag(file_ingest.budget_workbook_ingest(spark, any_data_dir)) == bag(expected)


def test_note_scan_reads_whole_files(spark, any_data_dir):
    texts = {
        path: content.decode("utf-8", "replace")
        for path, content in read_archived_files(any_data_dir, "notes/", ".txt").items()
    }
    assert bag(file_ingest.note_text_scan(spark, any_data_dir)) == bag(
        (path, text, len(text)) for path, text in texts.items()
    )


def test_note_scan_handles_invalid_utf8_and_hidden_or_empty_files(spark, tmp_path):
    contents = [
        b"",
        b"\xef\xbb\xbfa\r\n",
        b"caf\xe9",
        b"\xf0\x9f\x98",
        b"\xed\xa0\x80",
        b"\xc0\x80\x00",
    ]
    files = {f"notes/_in/.{n}.txt": content for n, content in enumerate(contents)}
    notes_df = file_ingest.note_text_scan(
        spark, "", folder=write_files(tmp_path, files)
    )
    assert bag(notes_df.drop("n_chars")) == bag(
        (path, content.decode("utf-8", "replace")) for path, content in files.items()
    )


def read_staged_chunks(data_dir):
    return {
        path: attempt(
            lambda content: pq.ParquetFile(pa.BufferReader(content)).read(), content
        )
        for path, content in read_archived_files(data_dir, "staging/", "").items()
    }


def test_parquet_chunks_are_unioned_by_name(spark, any_data_dir, warehouse):
    chunks = read_staged_chunks(any_data_dir)
    columns = [*TICKET_COLUMNS, "id", "amount"]
    expected = [
        (path, *map(row.get, columns))
        for path, chunk in chunks.items()
        if chunk
        for row in chunk.to_pylist()
    ]
    assert bag(
        file_ingest.parquet_folder_union(spark, any_data_dir, warehouse=warehouse)
    ) == bag(expected)
    assert values(warehouse.table("unreadable_chunks"), "file_path") == sorted(
        p for p in chunks if chunks[p] is None
    )


def test_parquet_chunks_use_native_scan_regardless_of_name_or_encoding(
    spark, tmp_path, capsys
):
    files = {
        "staging/a=1/año 1.parquet": make_parquet_bytes("id bigint", [(1,)]),
        "staging/b/_hidden.parquet": make_parquet_bytes("id bigint", [(2,)]),
        "staging/b/[x]+100%:.parquet": make_parquet_bytes("id bigint", [(3,)]),
        "staging/b/brotli.parquet": make_parquet_bytes(
            "id bigint", [(4,)], compression="brotli"
        ),
        "staging/b/void.parquet": make_parquet_bytes(
            "id bigint, status void", [(5, None)]
        ),
        "staging/capitals.parquet": make_parquet_bytes("ID bigint", [(6,)]),
    }
    df = file_ingest.parquet_folder_union(
        spark, "", folder=write_files(tmp_path, files)
    )
    assert bag(df.select("file_path", "id")) == bag(zip(files, [1, 2, 3, 4, 5, None]))
    plan = get_query_plan(df.select("id"), capsys)
    assert (
        "FileScan parquet" in plan
        and "ReadSchema: struct<id:bigint>" in plan
        and "Arrow" not in plan
    )


def test_staged_folder_copy_matches_reference_implementation(spark, any_data_dir):
    chunks_by_folder = defaultdict(list)
    for path, chunk in read_staged_chunks(any_data_dir).items():
        chunks_by_folder[path.split("/")[1]].append(chunk)
    ledger = pq.read_table(f"{any_data_dir}/ticket_ledger.parquet")
    expected = bag(ledger)
    for chunks in chunks_by_folder.values():
        if all(
            chunk is not None and chunk.schema.types == ledger.schema.types
            for chunk in chunks
        ):
            expected = sum(map(bag, chunks), expected)
    assert (
        bag(file_ingest.staged_folder_copy(spark, any_data_dir))
        == expected
        != bag(ledger)
    )


def test_staged_folder_copy_is_atomic_per_folder(spark, warehouse, tmp_path):
    schema = SCHEMAS["ticket_ledger"]
    large_file = make_parquet_bytes(
        schema, [(n,) for n in range(100, 9000)], row_group_size=3000
    )
    files = {
        "staging/good/a.parquet": make_parquet_bytes(schema, [(2,)]),
        "staging/good/deeper/_b": make_parquet_bytes(
            schema.replace("sale_id", "id"), [(3,), (3,)]
        ),
        "staging/narrow/a.parquet": make_parquet_bytes(schema, [(4,)]),
        "staging/narrow/b.parquet": make_parquet_bytes(
            schema.replace("status string, ", ""), [(5,)]
        ),
        "staging/retyped/a.parquet": make_parquet_bytes(
            schema.replace("sale_id bigint", "sale_id int"), [(6,)]
        ),
        "staging/damaged/a.parquet": large_file[:20_000]
        + bytes(20_000)
        + large_file[40_000:],
        "staging/text/a.csv": b"sale_id\n7\n",
        "staging/loose.parquet": make_parquet_bytes(schema, [(8,)]),
    }
    data_dir = write_tables(tmp_path / "data", ticket_ledger=[(1,)])
    folder = write_files(tmp_path / "drop", files)
    result_df = file_ingest.staged_folder_copy(
        spark, data_dir, folder=folder, warehouse=warehouse
    )
    assert values(result_df, "sale_id") == [1, 2, 3, 3]
    audit_df = warehouse.audit.rows().selectExpr(
        "substr(s3_folder, 9)", "is_successful", "error IS NULL", "s3_num_files"
    )
    expected_failures = [
        (name, False, False, n)
        for name, n in [("narrow", 2), ("retyped", 1), ("damaged", 1), ("text", 1)]
    ]
    assert bag(audit_df) == bag([("good", True, True, 2), *expected_failures])
    with pytest.raises(ValueError, match="only Parquet"):
        file_ingest.staged_folder_copy(spark, data_dir, file_format="csv")


def test_list_files_returns_full_tree_across_multiple_passes(spark, tmp_path):
    files = {
        f"{a}/{b}/año {c}/_f.{c}": b"x" * c
        for a in range(3)
        for b in range(4)
        for c in range(3)
    }
    listing_df = list_files(spark, write_files(tmp_path, files), entries_per_task=4)
    assert bag(listing_df.drop("uri")) == bag(
        (path, len(content)) for path, content in files.items()
    )
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "missing"))


def test_inventory_and_folder_sizes(spark, tmp_path):
    file_types = {
        "a/b/x.tar.gz": "gz",
        "a/bc/.env": "",
        "a/README": "",
        "a/..x.PNG": "PNG",
        "a/Cache/end.": "",
    }
    files = {
        **dict.fromkeys([*file_types, "loose.txt", "a/cache/x", "a/x.pgp"], b""),
        "a/b/x.tar.gz": bytes(131_072),
    }
    folder = write_files(tmp_path, files)
    assert (
        dict(
            file_ingest.file_inventory(spark, "", folder=folder)
            .select("file_path", "file_type")
            .collect()
        )
        == file_types
    )
    size_mib = Decimal("0.12")
    assert bag(file_ingest.folder_size_stats(spark, "", folder=folder)) == bag(
        [
            ("a", 7, 131_072, size_mib),
            ("a/b", 1, 131_072, size_mib),
            *((f"a/{n}", 1, 0, 0) for n in ("bc", "Cache", "cache")),
        ]
    )


@given(
    st.lists(st.text("ab|", max_size=4)),
    st.text("ab|", min_size=1, max_size=3),
    st.text("ab", max_size=2),
)
def test_replace_across_chunks_matches_str_replace(chunks, old, new):
    assert "".join(replace_across_chunks(iter(chunks), old, new)) == "".join(
        chunks
    ).replace(old, new)


def test_csv_reader_handles_edge_cases(spark):
    files = {
        "reordered": (
            b'an "open quote\r\n\r\nnote,n\r\n'
            b'"two\r\nlines, ""quoted""","1,200"\r\n\r\nback\\,NA\r\n caf\xe9 ,x'
        ),
        "ragged": b"\n\nn,other\n1\n2,a,b\n3,a\n",
        "title only": b"one\ntwo\n",
        "returns": b'\n\nn,note\r\n4,a\rb\r\n5,"c\rd"\n',
        "empty": b"",
    }
    legacy_format = CsvFormat("cp1252", skip_lines=2, null_words=["NA"], thousands=",")
    files_df = make_df(spark, "file_path string, content binary", list(files.items()))
    assert bag(
        read_csv_records(files_df, {"n": "int", "note": "string"}, legacy_format)
    ) == bag(
        [
            ("reordered", None, None, 1200, 'two\r\nlines, "quoted"'),
            ("reordered", None, None, None, "back\\"),
            ("reordered", None, None, None, " café "),
            ("ragged", "field_count", ["1"], None, None),
            ("ragged", "field_count", ["2", "a", "b"], None, None),
            ("ragged", None, None, 3, None),
            ("returns", None, None, 4, "a\rb"),
            ("returns", None, None, 5, "c\rd"),
        ]
    )


@pytest.mark.parametrize("block_bytes", [37, 400])
def test_splitting_large_csv_files_preserves_records(spark, tmp_path, block_bytes):
    rng = random.Random(block_bytes)
    tokens = [
        b"a",
        b"\xe9",
        b"|~|",
        b"|~|",
        b'"',
        b'\\"',
        b"\n",
        b"\r\n",
        b"1|~|2\n",
        b'3|~|"x\ny"\n',
    ]
    header = b'a "title\n\n"first\nname"|~|b\n'
    files = {
        f"{n}.csv": header + b"".join(rng.choices(tokens, k=n * 100)) for n in range(4)
    }
    files["long field.csv"] = header + b'1|~|"' + b"line\n" * 200 + b'"\n2|~|end'
    files["small.csv"] = b"title\nb\n5"
    dialect = CsvFormat("cp1252", file_ingest.MERCH_FORMAT.replacements, skip_lines=1)
    listing_df = list_files(spark, write_files(tmp_path, files))
    columns = {
        "first\nname": "string",
        "b": "string",
    }
    splits_df = split_large_files(listing_df, dialect, block_bytes)
    assert splits_df.count() > len(files)
    assert bag(read_csv_records(splits_df, columns, dialect)) == bag(
        read_csv_records(listing_df.drop("n_bytes"), columns, dialect)
    )


def test_xml_ingest_handles_edge_cases(spark, warehouse, tmp_path):
    files = {
        "suites/named.xml": b"""<all xmlns="urn:x"><one><suite> 007 </suite><guests>many</guests>
            <company>A &amp; <![CDATA[<B>]]></company></one><two><company/></two></all>""",
        "suites/cut.xml": b"<data>" + b"<row><suite>1</suite></row>" * 5000 + b"<row>",
        "suites/empty.xml": b"",
        "suites/encoding.xml": b'<?xml version="1.0" encoding="made-up"?><data/>',
    }
    bookings_df = file_ingest.suite_xml_ingest(
        spark, "", folder=write_files(tmp_path, files), warehouse=warehouse
    )
    assert bag(bookings_df.select("suite", "company", "guests")) == bag(
        [("007", "A & <B>", None), (None, None, None)]
    )
    assert (
        values(warehouse.table("suite_bookings_rejects"), "file_path")
        == sorted(files)[:3]
    )


def test_workbook_reader_handles_edge_cases(spark):
    sheet_xml = """<worksheet><sheetData><row r="2"><c t="s"><v>0</v></c><c t="str"><v>n</v></c>
        <c r="AB2" t="inlineStr"><is><t>day</t></is></c></row>
        <row><c r="B3"><f>1+1</f><v>2.0</v></c><c r="AB3"><v>45356.5</v></c></row><row r="4"><c r="A4"/></row>
        <row r="9"><c r="A9" t="s"><v>1</v></c><c r="B9"><v>2.5</v></c></row></sheetData></worksheet>"""
    rels_xml = '<R><L Id="a" Target="/xl/x.xml"/><L Id="b" Type="x/sharedStrings" Target="s.xml"/></R>'
    rich_text = "<r><t>ri</t></r><r><t>ch </t></r><rPh><t>!</t></rPh>"
    workbook = make_zip_bytes(
        {
            "xl/workbook.xml": '<w xmlns:r="urn:r"><sheets><sheet name="Data" r:id="a"/></sheets></w>',
            "xl/_rels/workbook.xml.rels": rels_xml,
            "xl/x.xml": sheet_xml,
            "xl/s.xml": f"<sst><si><t>item</t></si><si>{rich_text}</si></sst>",
        }
    )
    files_df = make_df(
        spark,
        "file_path string, content binary",
        [("good", workbook), ("cut", workbook[:300])],
    )
    result_df = read_workbook_rows(
        files_df, {"item": "string", "n": "int", "day": "date"}, "Data", skip_rows=1
    )
    assert bag(result_df.filter("problem IS NULL").drop("problem")) == bag(
        [("good", 3, None, 2, date(2024, 3, 5)), ("good", 9, "rich ", None, None)]
    )
    assert values(
        read_workbook_rows(files_df, {"n": "int"}, "Other").filter(
            "problem IS NOT NULL"
        ),
        "file_path",
    ) == ["cut", "good"]


def make_edge_case_df(spark, *extra_texts):
    texts = [*EDGE_CASE_TEXTS, "", None, *extra_texts]
    return make_df(
        spark,
        "id int, text string, at timestamp_ntz",
        [(n, text, datetime(2024, 3, 10, 2, 30, 0, n)) for n, text in enumerate(texts)],
    )


def test_csv_export_round_trips_through_spark_and_stdlib_readers(spark, tmp_path):
    df = make_edge_case_df(spark, "a\0b")
    folder = str(tmp_path / "out")
    export_result = export_csv(df, folder)
    assert bag(read_standard_csv(spark, folder, df.schema)) == bag(df.replace("", None))
    records = [
        record
        for path in Path(folder).glob("*.csv")
        for record in parse_csv_records(path.read_bytes().decode())
    ]
    assert bag((int(record["id"]), record["text"]) for record in records) == bag(
        df.fillna("").drop("at")
    )
    assert export_result.n_rows == len(records)
    with pytest.raises(AnalysisException):
        export_csv(df, folder)


def test_xml_export_is_well_formed_and_strips_only_illegal_characters(spark, tmp_path):
    folder = tmp_path / "out"
    export_xml(make_edge_case_df(spark, "a\0\x0bb\uffff"), str(folder))
    expected_df = make_edge_case_df(spark, "ab").replace("", None)
    assert bag(read_standard_xml(spark, str(folder), expected_df.schema)) == bag(
        expected_df
    )
    assert {
        minidom.parse(str(path)).documentElement.tagName
        for path in folder.glob("*.xml")
    } == {"data"}


def test_parquet_export_chunks_are_row_limited_compressed_and_audited(
    spark, any_data_dir, warehouse, tmp_path
):
    options = {
        "folder": str(tmp_path),
        "warehouse": warehouse,
        "run_time": DRY_RUN_TIME,
    }
    exported_df = file_exports.parquet_chunk_export(
        spark, any_data_dir, chunk_rows=5000, **options
    )
    ledger = read_input_rows(any_data_dir, "ticket_ledger")
    expected = [
        (*(None if value == "" else value for value in row.values()), DRY_RUN_TIME)
        for row in ledger
    ]
    assert bag(exported_df.drop("file_name")) == bag(expected)
    chunks = {
        path.name: pq.ParquetFile(path)
        for path in tmp_path.glob("20250415-*/*.parquet")
    }
    assert dict(exported_df.groupBy("file_name").count().collect()) == {
        name: c.metadata.num_rows for name, c in chunks.items()
    }
    for chunk in chunks.values():
        assert (
            chunk.metadata.num_rows <= 5000
            and chunk.metadata.row_group(0).column(0).compression == "ZSTD"
        )
        assert chunk.schema_arrow.field("processed_date").type == pa.timestamp(
            "us", "UTC"
        )
    assert bag(warehouse.audit.rows().select("num_rows", "s3_num_files")) == bag(
        [(len(ledger), len(chunks))]
    )
    with pytest.raises(ColumnNameError):
        export_parquet(spark.range(1).toDF("order"), str(tmp_path / "refused"))


def test_export_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="plain relative path"):
        export_files(
            make_df(spark, "file_path string, content binary", [("../out", b"")]),
            str(tmp_path / "in"),
        )
    assert not (tmp_path / "out").exists()
