"""Read-only queries on relational databases, partitioned by ranges of an integer key.

The database computes partition bounds that give each range the same number of rows, so that
sparse or clustered ids do not cause data skew.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, suppress
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clubflow.functions.names import quoted
from clubflow.operators.columns import rename_columns
from clubflow.operators.validation import Model

_FETCH_SIZE = 10_000


def build_range_predicates(key: str, bounds: Sequence[int]) -> list[str]:
    """Build SQL predicates such that every row, even one with a null key, matches exactly one."""
    bounds = sorted({int(bound) for bound in bounds})
    if not bounds:
        return ["1 = 1"]
    inner_predicates = [
        f"{key} >= {low} AND {key} < {high}" for low, high in zip(bounds, bounds[1:])
    ]
    return [
        f"({key} < {bounds[0]} OR {key} IS NULL)",
        *inner_predicates,
        f"{key} >= {bounds[-1]}",
    ]


def _bounds_query(query: str, key: str, n_ranges: int) -> str:
    return f"""
        SELECT MIN(k) AS low
        FROM (SELECT {key} AS k, NTILE({n_ranges:d}) OVER (ORDER BY {key}) AS tile
              FROM ({query}) q WHERE {key} IS NOT NULL) tiles
        WHERE tile > 1 GROUP BY tile"""


def read_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    key: str,
    n_ranges: int = 8,
    bounds: Sequence[int] | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a query result over JDBC and lowercase its column names.

    Pass `bounds` explicitly if the database lacks the window functions needed to compute them.
    """
    properties = {
        "fetchsize": str(_FETCH_SIZE),
        "preferTimestampNTZ": "true",
        **(properties or {}),
    }
    if bounds is None:
        bounds_df = spark.read.jdbc(
            url, f"({_bounds_query(query, key, n_ranges)}) b", properties=properties
        )
        bounds = [row[0] for row in bounds_df.collect()]
    predicates = build_range_predicates(key, bounds)
    df = spark.read.jdbc(
        url, f"({query}) q", predicates=predicates, properties=properties
    )
    return rename_columns(df, str.lower)


def read_database(
    spark: SparkSession,
    connect: Callable[[], Any],
    query: str,
    key: str,
    model: Model,
    n_ranges: int = 8,
) -> DataFrame:
    """Read a query result over Python DB-API connections, for sources such as ODBC.

    `connect` is called once per task to open a connection. Column names are lowercased, and the rows
    are validated against the model and materialized, so that the database is read only once.
    """
    with closing(connect()) as connection:
        cursor = connection.cursor()
        cursor.execute(f"SELECT * FROM ({query}) q WHERE 1 = 0")
        names = [description[0].lower() for description in cursor.description]
        cursor.execute(_bounds_query(query, key, n_ranges))
        predicates = build_range_predicates(key, [row[0] for row in cursor.fetchall()])

    data_types = [
        "binary" if model.columns.get(name) == "binary" else "string" for name in names
    ]

    def fetch_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(connect()) as task_connection:
            task_cursor = task_connection.cursor()
            for range_id in (
                range_id for batch in batches for range_id in batch["id"].to_pylist()
            ):
                task_cursor.execute(
                    f"SELECT * FROM ({query}) q WHERE {predicates[range_id]}"
                )
                while records := task_cursor.fetchmany(_FETCH_SIZE):
                    yield from pa.table(
                        list(map(_to_arrow_array, zip(*records), data_types)), names
                    ).to_batches()

    schema = ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in zip(names, data_types)
    )
    raw_df = spark.range(len(predicates), numPartitions=len(predicates)).mapInArrow(
        fetch_ranges, schema
    )
    return model.checked_copy(model.project(raw_df, coerce=True))


def _to_arrow_array(values: Sequence[object], kind: str) -> pa.Array:
    """Convert a column of values to an Arrow string or binary array.

    Database drivers return different Python types, but their string representations agree. Arrow
    converts string, bytes and integer columns in bulk; other types are converted value by value.
    """
    types = set(map(type, values)) - {type(None)}
    if types == {int}:
        with suppress(OverflowError):
            return pa.array(values, pa.int64()).cast("string").cast(kind)
    if not types <= {str, bytes}:
        values = [
            value if value is None or isinstance(value, str | bytes) else str(value)
            for value in values
        ]
    return pa.array(values, kind)
