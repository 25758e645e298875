"""Small edge-case input tables with nulls, duplicates and corrupt data. All people and files are synthetic."""

import math
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import cycle

from clubflow.sources.tables import SCHEMAS
from tests.helpers import (
    NOON,
    make_parquet_bytes,
    vendor_pages,
    write_tables,
    make_zip_bytes,
)

TEXTS = [None, "", "  ", 'say "hi", twice', "two\r\nlines", "back\\", "Zoë 😀", "NA"]
EMAILS = [
    None,
    "",
    "fan@example.com",
    " FAN@example.com ",
    "other@example.com",
    "no address",
]
TIMES = [
    None,
    NOON,
    NOON,
    datetime(2024, 3, 10, 2, 30),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
]
AMOUNTS = [None, Decimal("0.00"), Decimal("-0.01"), Decimal("1234567.89")]


def mixed(n_rows, **columns):
    """Generate `n_rows` rows by cycling through the values given for each column."""
    value_cycles = {name: cycle(values) for name, values in columns.items()}
    return [
        {name: next(values) for name, values in value_cycles.items()}
        for _ in range(n_rows)
    ]


def tickets(n_rows, **extra_columns):
    return mixed(
        n_rows,
        sale_id=[None, 1, 1, 2, -5, 2**63 - 1],
        account_id=[7, 7, 7, 7, None, *range(8, 20)],
        status=["sold", "Sold", *TEXTS[:5]],
        total_price=AMOUNTS,
        transaction_date=TIMES,
        **extra_columns,
    )


def workbook(sheet_name, rows):
    rows_xml = "".join(map(_make_sheet_row_xml, rows.items()))
    return make_zip_bytes(
        {
            "xl/workbook.xml": f'<w xmlns:r="urn:r"><sheet name="{sheet_name}" r:id="a"/></w>',
            "xl/_rels/workbook.xml.rels": '<links><link Id="a" Target="one.xml"/></links>',
            "xl/one.xml": f"<worksheet><sheetData>{rows_xml}</sheetData></worksheet>",
        }
    )


def _make_sheet_row_xml(numbered):
    row_number, cells = numbered
    cell_elements = (
        f'<c r="{column}{row_number}" t="inlineStr"><is><t>{text}</t></is></c>'
        for column, text in cells.items()
    )
    return f'<row r="{row_number}">{"".join(cell_elements)}</row>'


def make_file_drops():
    ledger_schema = SCHEMAS["ticket_ledger"]
    budget_rows = {
        3: {"A": "amount", "C": "line_id", "D": "item"},
        4: {"A": "1.005", "D": " R&amp;D "},
        7: {"A": "tbd", "C": "2"},
        8: {"B": "a remark without a header"},
    }
    return {
        "parking/año/_a.csv": (
            b'"title\r\n\r\nremark,amount,entered_at\r\n"5 \x80\r\n""due""","1,250.00",unknown\r\n\r\n'
            b"None,free,2024-03-10 02:30:00\r\nshort\r\n NA,#N/A,\r\n NA,#N/A,"
        ),
        "parking/.empty.csv": b"",
        "parking/skipped.CSV": b"\n\namount\n1\n",
        "merch/till 1.csv": (
            b"price|~|receipt_id|~\0|description,quantity\n"
            b'1.50|~|1|~|"3\\" a|~|b"|~|two\n\n,,"",\n1,2,3,4,5\n'
        ),
        "merch/empty.csv": b"",
        "suites/a.xml": b"<r><a><suite> 007 </suite><guests>many</guests></a><b><amount/></b><b/></r>",
        "suites/cut.xml": b"<r><a><suite>1</suite></a>",
        "budgets/a.xlsx": workbook("Budget", budget_rows),
        "budgets/other sheet.xlsx": workbook("budget", budget_rows),
        "budgets/empty.xlsx": b"",
        "notes/_a.txt": b"caf\xe9\r\n\r\n ",
        "notes/empty.txt": b"",
        "staging/a/1.parquet": make_parquet_bytes(
            ledger_schema, tickets(9), row_group_size=2
        ),
        "staging/a/.copy.parquet": make_parquet_bytes(ledger_schema, tickets(9)),
        "staging/a/cut.parquet": make_parquet_bytes(ledger_schema, tickets(9))[:-9],
        "staging/b/1.parquet": make_parquet_bytes(
            "extra int, status string, id bigint", [(1, "", 2), (1, None, None)]
        ),
        "staging/b/bad name.parquet": make_parquet_bytes(
            ledger_schema, tickets(2)
        ).replace(b"status", b"st\xd6tus"),
        "staging/b/no rows.parquet": make_parquet_bytes(ledger_schema, []),
        "staging/c/1.parquet": make_parquet_bytes(
            ledger_schema.replace("total_price", "amount"), tickets(4)
        ),
    }


def make_service_responses():
    def make_success_response(url):
        return {"status": "succeeded", "result": {"url": url}}

    file_overrides = {"source": "payout_files"}
    stock_overrides = {
        "source": "stock_items",
        "headers": {"x_pagination": '{"nextPageLink": ""}'},
    }
    cost = {"amount": 1.5, "unit": {"name": "kg", "size": 6}}
    item = {
        "id": 1,
        "name": "",
        "cost": cost,
        "supplier": {"name": "é"},
        "bin": 2,
        "active": "Y",
    }
    return vendor_pages(
        "payout_runs",
        ("a", 1, {"status": "pending"}),
        ("a", 2, make_success_response("one")),
        ("same file", 10, make_success_response("one")),
        ("too slow", 11, make_success_response("one")),
        ("no file", 1, make_success_response("two")),
        ("failed", 1, {"status": "failed"}),
        ("failed", 2, make_success_response("one")),
        ("one", 1, "fee\n9\n", file_overrides),
        (
            "one",
            1,
            'fee,description\n1.50,"a,""b""\nc\\"\n\npending,\npending,\nshort\n',
            file_overrides,
        ),
        ("one", 1, None, {**file_overrides, "status": 500}),
        (
            "store",
            1,
            [item, item, {"cost": None, "active": True, "allergens": []}, {}],
            stock_overrides,
        ),
    )


def write_edge_case_tables(folder):
    hit_timestamps = [NOON + timedelta(days) for days in (0, 0, 1, 27, 28, 60, 61)]
    return write_tables(
        folder,
        ticket_ledger=tickets(600),
        ticket_updates=tickets(20, change_id=range(20), is_deleted=[None, True, False]),
        fan_contacts=mixed(
            51,
            account_id=[2**63 - 1, *range(-5, 45)],
            email=EMAILS,
            phone=["555", "555\n", "²", "", None],
            first_name=TEXTS,
            postal_code=[None, 0, 501],
            lifetime_spend=AMOUNTS,
            opted_in=[True, True, True, False, None],
            notes=[*TEXTS, "é" * 40_000],
            service_rep_email=[None, None, ""],
        ),
        group_members=mixed(
            200,
            group_name=["a", "A", ""],
            account_id=[None, 99, *range(21)],
            removed_at=[None] * 4 + [NOON],
        ),
        web_hits=2
        * mixed(
            40,
            hit_id=range(40),
            property_id=[1, 2],
            visitor_id=[None, 1, 1, 2, 3],
            hit_at=hit_timestamps,
        ),
        delivery_receipts=mixed(
            60,
            receipt_id=range(60),
            job_id=[1],
            destination=["crm", "CRM"],
            sent_at=TIMES[2:],
            elapsed_seconds=[None, math.nan, math.inf, 90.0, 90.0, 0.0, 0.25],
        ),
        drop_files=[
            (path, NOON, content) for path, content in make_file_drops().items()
        ],
        vendor_pages=make_service_responses(),
        load_audit=[],
    )
