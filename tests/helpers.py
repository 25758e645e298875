"""Helpers for building small input tables and comparing results."""

import io
import json
import sys
from collections import Counter
from datetime import datetime
from pathlib import Path
from zipfile import ZipFile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clubflow.session import session_settings
from clubflow.sources.tables import SCHEMAS

cloudpickle.register_pickle_by_value(sys.modules[__package__])

NOON = datetime(2025, 3, 1, 12)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples in schema order, or from dicts whose missing columns become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_tables(folder, **tables):
    """Write the given input tables to `folder` as Parquet and return its path."""
    Path(folder).mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_input_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_files(folder, files):
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def make_parquet_bytes(schema, rows, **options):
    stream = io.BytesIO()
    pq.write_table(make_arrow_table(schema, rows), stream, **options)
    return stream.getvalue()


def make_zip_bytes(files):
    stream = io.BytesIO()
    with ZipFile(stream, "w") as archive:
        for name, text in files.items():
            archive.writestr(name, text)
    return stream.getvalue()


def bag(rows):
    """Convert a DataFrame, Arrow table or tuples to a multiset of rows for order-insensitive comparison."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_to_comparable, row)) for row in rows)


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value


def values(rows, column_name):
    """Collect one column as a sorted list, with nulls first."""
    column_values = rows.select(column_name).toArrow().column(0).to_pylist()
    return sorted(column_values, key=lambda value: (value is not None, value))


def evaluate_expression(spark, data_type, inputs, expression):
    """Apply `expression` to a Column of `inputs` and return the results in input order."""
    df = make_df(spark, f"place int, value {data_type}", list(enumerate(inputs)))
    return (
        df.orderBy("place")
        .select(expression(df["value"]))
        .toArrow()
        .column(0)
        .to_pylist()
    )


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert result.columns == expected.column_names
    assert bag(result) == bag(expected)


def disable_partition_coalescing(spark):
    """Return a context manager that stops AQE from coalescing small shuffle partitions."""
    return session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


def get_query_plan(rows, capsys):
    capsys.readouterr()
    rows.explain()
    return capsys.readouterr().out


def serialize_body(body):
    return body if body is None or isinstance(body, str) else json.dumps(body)


def vendor_pages(source, *responses):
    """Build page rows from (request_key, page number or token, body[, extra columns]) tuples in fetch order."""
    rows = []
    for page_id, (request_key, page_ref, body, *extra) in enumerate(responses, start=1):
        pagination = (
            {"page_no": page_ref}
            if isinstance(page_ref, int)
            else {"page_token": page_ref}
        )
        row = {
            "page_id": page_id,
            "source": source,
            "request_key": request_key,
            "fetched_at": NOON,
            "status": 200,
        }
        rows.append(
            {
                **row,
                **pagination,
                "body": serialize_body(body),
                **(extra[0] if extra else {}),
            }
        )
    return rows


def make_ticket_page(
    page_id,
    records,
    endpoint="sales",
    office="main",
    asked=None,
    cursor=None,
    more=False,
):
    """Build a ticket page row. `records` is a list of records, or a raw response body that contains none."""
    body = (
        records
        if isinstance(records, str)
        else {"data": records, "cursor": cursor, "has_more": more}
    )
    return (page_id, office, endpoint, asked, NOON, 200, serialize_body(body))


class CallLog:
    """A file-backed log that tasks in other processes can append to."""

    def __init__(self, path):
        self.path = Path(path)
        self.path.touch()

    def add(self, entry):
        with self.path.open("ab", buffering=0) as file:
            file.write(json.dumps(entry, default=str).encode() + b"\n")

    def entries(self):
        lines = self.path.read_text().splitlines(keepends=True)
        return [json.loads(line) for line in lines if line.endswith("\n")]
