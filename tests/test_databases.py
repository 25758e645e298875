import sqlite3
from contextlib import closing
from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest

from clubflow.operators.validation import Model, ValidationError, not_null_checks
from clubflow.sinks.exports import export_jdbc
from clubflow.sources.databases import read_database, read_jdbc
from clubflow.storage import generate_unique_name
from tests.helpers import bag, make_df

KEYS = [None, -5, *range(40), 7, 7, 2**62]


@pytest.fixture
def embedded_database():
    """Return the JDBC URL of an in-memory Derby database, which runs in the JVM and needs no server."""
    return f"jdbc:derby:memory:{generate_unique_name('crm')};create=true"


def test_partitioned_query_reads_each_row_exactly_once(spark, tmp_path):
    path = tmp_path / "crm.sqlite"
    seen_at = datetime(2024, 3, 10, 2, 30, 0, 120)
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(
            "CREATE TABLE FANS (ID INTEGER, NAME TEXT, SPEND TEXT, OK BOOLEAN, SEEN TEXT, PHOTO BLOB)"
        )
        connection.executemany(
            "INSERT INTO FANS VALUES (?, ' é', '1.50', 1, ?, x'00ff')",
            [(k, str(seen_at)) for k in KEYS],
        )
    dtypes = ["bigint", "string", "decimal(18,2)", "boolean", "timestamp_ntz", "binary"]
    columns = dict(zip(["id", "name", "spend", "ok", "seen", "photo"], dtypes))
    read_fans = partial(
        read_database,
        spark,
        partial(sqlite3.connect, f"file:{path}?mode=ro", uri=True),
        "SELECT * FROM FANS",
        "ID",
    )
    fans_df = read_fans(Model(columns), n_ranges=4)
    assert bag(fans_df) == bag(
        (key, " é", Decimal("1.50"), True, seen_at, b"\x00\xff") for key in KEYS
    )
    assert (
        max(n for _, n in fans_df.groupBy("_metadata.file_name").count().collect())
        < len(KEYS) / 3
    )
    with pytest.raises(ValidationError, match="id_filled"):
        read_fans(Model(columns, not_null_checks("id")))


def test_mixed_type_column_preserves_string_representations(spark, tmp_path):
    path = tmp_path / "crm.sqlite"
    mixed_values = [2**62 + 1, 1.0, "n/a", None]
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute("CREATE TABLE notes (id INTEGER, note, unset)")
        connection.executemany(
            "INSERT INTO notes VALUES (?, ?, NULL)", enumerate(mixed_values)
        )
    model = Model({"id": "bigint", "note": "string", "unset": "int"})
    notes_df = read_database(
        spark, partial(sqlite3.connect, path), "SELECT * FROM notes", "id", model, 1
    )
    assert bag(notes_df) == bag(
        [(0, str(2**62 + 1), None), (1, "1.0", None), (2, "n/a", None), (3, None, None)]
    )


def test_jdbc_round_trip(spark, embedded_database):
    fans_df = make_df(
        spark,
        "ID bigint, NAME string, SPEND decimal(18,2)",
        [(key, "é ", Decimal("1.50")) for key in KEYS],
    )
    export_jdbc(fans_df, embedded_database, "FANS")
    result_df = read_jdbc(
        spark, embedded_database, "SELECT * FROM FANS", "ID", bounds=[7, 20, 7]
    )
    assert result_df.columns == ["id", "name", "spend"] and bag(result_df) == bag(
        fans_df
    )


def test_jdbc_export_rejects_oversized_strings_before_writing(spark, embedded_database):
    with pytest.raises(ValidationError, match="name_fits_width"):
        export_jdbc(
            make_df(spark, "name string", [("é" * 129,)]), embedded_database, "FANS"
        )
