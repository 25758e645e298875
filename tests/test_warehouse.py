from collections import defaultdict
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from clubflow.operators.columns import ColumnNameError
from clubflow.operators.validation import Model, ValidationError, not_null_checks
from clubflow.plans import warehouse_jobs
from clubflow.plans.run_reports import summarize_load_health
from clubflow.session import session_settings
from clubflow.sinks import tables
from clubflow.sinks.layout import Distribution, KeyRanges
from clubflow.sinks.warehouse import Warehouse
from clubflow.sources.tables import read_table
from clubflow.storage import data_files, resolve_file_system, generate_unique_name
from tests.helpers import (
    bag,
    make_df,
    read_input_rows,
    disable_partition_coalescing,
    get_query_plan,
    values,
)

ID_MODEL = Model({"id": "bigint"}, not_null_checks("id"), {"id_unique": ["id"]})


def ids(spark, *keys):
    return make_df(spark, "id bigint", [(key,) for key in keys])


def log(warehouse, *columns):
    return [
        tuple(row)
        for row in warehouse.audit.rows()
        .orderBy("processed_date")
        .select(*columns)
        .collect()
    ]


def count_versions(warehouse, table_name):
    return len(
        list(
            Path(
                resolve_file_system(warehouse.location)[1], f"{table_name}.versions"
            ).iterdir()
        )
    )


@pytest.mark.parametrize(
    "layout", [None, KeyRanges("id", [2])], ids=["plain", "key ranges"]
)
def test_failed_write_preserves_table_and_cleans_up_staging(spark, warehouse, layout):
    warehouse.replace("t", ids(spark, 1, 2), ID_MODEL, layout)
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "if(id = 99, raise_error('disk full'), id) AS id"
    )
    for df, message in [
        (ids(spark, None), "id_filled"),
        (ids(spark, 3, 3), "id_unique"),
        (failing_df, "disk full"),
    ]:
        with pytest.raises(Exception, match=message):
            warehouse.replace("t", df, ID_MODEL, layout)
    with pytest.raises(Exception, match="disk full"):
        warehouse.append("t", failing_df)
    assert values(warehouse.table("t"), "id") == [1, 2]
    assert warehouse.names() == ["t"] and count_versions(warehouse, "t") == 1


def test_failed_table_swap_rolls_back(spark, warehouse, monkeypatch):
    warehouse.replace("t", ids(spark, 1))
    original_sql = spark.sql

    def fail_on_staging_rename(statement):
        if "_staging" in statement and "RENAME" in statement:
            raise ConnectionError("catalog is down")
        return original_sql(statement)

    monkeypatch.setattr(spark, "sql", fail_on_staging_rename)
    with pytest.raises(ConnectionError):
        warehouse.replace("t", ids(spark, 2).toDF("other"))
    assert values(warehouse.table("t"), "id") == [1] and warehouse.names() == ["t"]


def test_next_run_recovers_from_crash_during_table_swap(spark, warehouse, monkeypatch):
    warehouse.replace("t", ids(spark, 1))
    original_sql, statements = spark.sql, []

    def crash_after_first_rename(statement):
        if any("RENAME" in executed for executed in statements):
            raise SystemExit
        statements.append(statement)
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(spark, "sql", crash_after_first_rename)
        warehouse.replace("t", ids(spark, 2).toDF("other"))
    assert not warehouse.exists("t")
    assert values(
        Warehouse(spark, warehouse.location, database=warehouse.database).table("t"),
        "id",
    ) == [1]


def test_replace_can_read_from_target_and_removes_old_versions(spark, warehouse):
    warehouse.replace("t", ids(spark, 1))
    for _ in range(3):
        warehouse.replace("t", warehouse.table("t").selectExpr("id + 1 AS id"))
    warehouse.replace("t", warehouse.table("t").withColumn("new name", lit("x")))
    assert bag(warehouse.table("t")) == bag([(4, "x")])
    assert warehouse.names() == ["t"] and count_versions(warehouse, "t") == 2


def test_versions_from_previous_run_are_never_removed(spark, tmp_path):
    location = str(tmp_path / "año 1%")
    schema = generate_unique_name("club")
    Warehouse(spark, location, schema).replace(
        "t", ids(spark, 1), layout=KeyRanges("id", [10])
    )
    reopened = Warehouse(spark, location, schema)
    previous_files = set(data_files(reopened.location))
    for key in (11, 12, 2, 3):
        reopened.upsert("t", ids(spark, key), ["id"])
    assert values(reopened.table("t"), "id") == [1, 2, 3, 11, 12]
    assert previous_files <= set(data_files(reopened.location))
    unused_folders = [
        folder.rpartition("/")[2] for folder in reopened.unused_folders("t")
    ]
    assert len(unused_folders) == 2 and not any(
        name in file
        for name in unused_folders
        for file in reopened.table("t").inputFiles()
    )
    with pytest.raises(RuntimeError, match="persistent catalog"):
        Warehouse(spark, location, generate_unique_name("forgetful"))


def test_upsert_rewrites_only_affected_key_ranges(spark, warehouse):
    df = make_df(
        spark,
        "id bigint, v string",
        [(key, "old") for key in (1, 2, 11, 21, -15, None)],
    )
    warehouse.replace("t", df, layout=KeyRanges("id", [0, 10, 20, 30]))
    files_before = set(warehouse.table("t").inputFiles())
    staged_df = make_df(
        spark,
        "id bigint, v string, gone boolean",
        [(2, "new", False), (21, None, True), (31, "new", None)],
    )
    for _ in range(3):
        write_stats = warehouse.upsert("t", staged_df, ["id"], col("gone"))
    unaffected_files = {
        path for path in files_before if "=0/" not in path and "=20/" not in path
    }
    assert (
        write_stats.n_rows == 3
        and files_before & set(warehouse.table("t").inputFiles()) == unaffected_files
    )
    assert (
        warehouse.append(
            "t", make_df(spark, "v string, id bigint", [("added", 12), ("added", 99)])
        ).n_files
        == 2
    )
    warehouse.delete_where("t", col("id") == 1)
    assert bag(warehouse.table("t")) == bag(
        [
            (2, "new"),
            (11, "old"),
            (-15, "old"),
            (None, "old"),
            (31, "new"),
            (12, "added"),
            (99, "added"),
        ]
    )
    assert warehouse.names() == ["t"] and warehouse.layout("t") == KeyRanges(
        "id", [0, 10, 20, 30]
    )


def test_sparse_ids_do_not_create_many_small_files(spark, warehouse):
    sparse_df = spark.range(500, numPartitions=2).selectExpr("xxhash64(id) AS id")
    assert warehouse.replace("t", sparse_df, layout=KeyRanges("id")).n_files == 2


def test_key_ranges_split_on_growth_and_small_upsert_skips_other_ranges(
    spark, warehouse
):
    def make_range_df(start, end):
        return spark.range(start, end).selectExpr(
            "id * id * id AS id", "sha2(string(id), 256) AS v"
        )

    write_stats = warehouse.replace(
        "t", make_range_df(0, 8000), layout=KeyRanges("id", target_bytes=100_000)
    )
    bounds = warehouse.layout("t").bounds
    assert (
        3 <= len(bounds) <= write_stats.n_bytes // 100_000
        and count_versions(warehouse, "t") == 1
    )
    assert warehouse.upsert("t", make_range_df(10, 20), ["id"]).n_rows < 2500
    warehouse.upsert("t", make_range_df(8000, 14_000), ["id"])
    assert set(warehouse.layout("t").bounds) > set(bounds)
    warehouse.upsert("t", make_range_df(0, 14_000).filter("id % 7 = 0"), ["id"])
    assert bag(warehouse.table("t")) == bag(make_range_df(0, 14_000))


def test_upsert_above_broadcast_threshold_gives_same_result(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 1)
    warehouse.replace(
        "t", ids(spark, 1, 1, 5, None, -(2**63)), layout=KeyRanges("id", [3])
    )
    warehouse.upsert("t", ids(spark, 1, 2, None, -(2**63)), ["id"])
    assert values(warehouse.table("t"), "id") == [None, None, -(2**63), 1, 2, 5]


@pytest.mark.parametrize(
    "layout",
    [None, KeyRanges("id", [2]), Distribution("id")],
    ids=["plain", "ranges", "buckets"],
)
def test_append_lists_only_new_files(spark, warehouse, monkeypatch, layout):
    warehouse.replace("t", ids(spark, 1), layout=layout)
    existing_files = warehouse.table("t").inputFiles()
    listed_files = set()

    def spy_data_files(folder):
        listed_files.update(data_files(folder))
        return data_files(folder)

    monkeypatch.setattr(tables, "data_files", spy_data_files)
    assert warehouse.append("t", ids(spark, 1, 2, None)).n_files == len(listed_files)
    assert not any(file.endswith(tuple(listed_files)) for file in existing_files)
    assert values(warehouse.table("t").filter("id = 1 OR id IS NULL"), "id") == [
        None,
        1,
        1,
    ]


def test_update_uses_original_values_preserves_types_and_is_logged(spark, warehouse):
    df = make_df(
        spark,
        "id bigint, a int, b int",
        [(1, 1, 2), (1, 1, 2), (12, 3, 4), (None, 5, 6)],
    )
    warehouse.replace("t", df, layout=KeyRanges("id", [10]))
    warehouse.replace("chosen", ids(spark, 1, 1, None))
    warehouse.update("t", {"a": "b", "b": "a + 0.0"}, "id IN (SELECT id FROM chosen)")
    warehouse.update("t", {"id": "2"}, "id = 12")
    with pytest.raises(Exception, match="is not a int"):
        warehouse.update("t", {"a": "'many'"})
    with pytest.raises(ValueError, match="no column c"):
        warehouse.update("t", {"c": "1"})
    assert warehouse.table("t").dtypes == df.dtypes
    assert bag(warehouse.table("t")) == bag(
        [(1, 2, 1), (1, 2, 1), (2, 3, 4), (None, 5, 6)]
    )
    assert values(warehouse.rows_with_keys("t", ids(spark, 2), "id"), "a") == [3]
    assert log(warehouse, "sql_query", "is_successful")[1:3] == [
        ("UPDATE t SET id = 2 WHERE id = 12", True),
        ("UPDATE t SET a = 'many' WHERE true", False),
    ]


def test_append_once_is_idempotent_per_batch(spark, warehouse):
    warehouse.append_once("t", ids(spark, 1), 0)
    assert values(warehouse.append_once("t", ids(spark, 9), 0), "id") == [1]
    warehouse.append_once("t", ids(spark, 2), 1)
    assert bag(warehouse.table("t")) == bag([(1,), (2,)])


def test_loads_are_cleaned_timestamped_and_logged(spark, warehouse):
    model = Model({"id": "bigint", "code": "string", "note": "string"})
    run_time = datetime(2025, 1, 1, tzinfo=UTC)
    df = make_df(
        spark,
        "note string, extra int, code int, id bigint",
        [("", 0, 7, 1), (" ", 0, None, 2)],
    )
    for append in (False, False, True):
        loaded_df = warehouse.load("t", df, model, append=append, run_time=run_time)
    assert bag(loaded_df) == bag(
        [(1, "7", None, run_time), (2, None, " ", run_time)] * 2
    )
    with pytest.raises(ColumnNameError):
        warehouse.load("t", ids(spark, 1).toDF("user"))
    with pytest.raises(ValidationError):
        warehouse.load("t", ids(spark, 1), append=True)
    assert log(
        warehouse, "operation", "status", "num_rows", col("s3_num_files") > 0
    ) == [
        ("write", "success", 2, True),
        ("write", "success", 2, True),
        ("append", "success", 2, True),
        ("write", "failure", None, None),
        ("append", "failure", None, None),
    ]
    health = summarize_load_health(warehouse.audit.rows()).first()
    assert (
        health.table_schema,
        health.rows_since_write,
        health.failures_since_success,
    ) == ("custom", 4, 2)


def test_copy_matches_columns_by_position(spark, warehouse, tmp_path):
    warehouse.replace("t", make_df(spark, "id bigint, v string", [(1, "a")]))
    make_df(spark, "v bigint, id string", [(2, "")]).write.parquet(
        str(tmp_path / "good")
    )
    make_df(spark, "v string, id bigint", [("b", 3)]).write.parquet(
        str(tmp_path / "swapped")
    )
    warehouse.copy_into("t", str(tmp_path / "good"))
    with pytest.raises(ValidationError):
        warehouse.copy_into("t", str(tmp_path / "swapped"))
    with pytest.raises(ValueError, match="only Parquet"):
        warehouse.copy_into("t", str(tmp_path / "good"), "csv")
    assert bag(warehouse.table("t")) == bag([(1, "a"), (2, "")])


def test_first_fill_requires_base_table_and_replaces_target(spark, warehouse):
    with pytest.raises(ValueError, match="base table"):
        warehouse.first_fill("t", ids(spark, 1), None)
    warehouse.replace("base", make_df(spark, "n int, day date", [(1, None)]))
    warehouse.replace("t", ids(spark, 1))
    warehouse.first_fill(
        "t", make_df(spark, "a string, b string", [("7", None)]), "base"
    )
    assert warehouse.table("t").dtypes == [("n", "int"), ("day", "date")]
    assert bag(warehouse.table("t")) == bag([(7, None)])


def test_queries_and_statements_are_logged_even_when_they_fail(spark, warehouse):
    warehouse.replace("t", ids(spark, 1, 2, None), layout=KeyRanges("id"))
    original_database = spark.catalog.currentDatabase()
    assert bag(
        warehouse.query("SELECT * FROM t WHERE id > :low", ID_MODEL, {"low": 1})
    ) == bag([(2,)])
    with pytest.raises(ValidationError):
        warehouse.query("SELECT id FROM t", ID_MODEL)
    with pytest.raises(AnalysisException):
        warehouse.execute("DROP TABLE missing", "drop")
    for _ in range(2):
        assert warehouse.query("SELECT id FROM t", unload=True).count() == 3
    assert spark.catalog.currentDatabase() == original_database
    assert log(warehouse, "operation", "is_successful", "num_rows") == [
        ("query", True, 1),
        ("query", False, None),
        ("drop", False, None),
        ("query-unload", True, 3),
        ("query-unload", True, 3),
    ]
    assert len(set(values(warehouse.audit.rows(), "s3_folder")) - {None}) == 2


def test_statement_run_is_idempotent_and_drops_work_table(
    spark, small_data_dir, warehouse
):
    results = [
        bag(
            warehouse_jobs.warehouse_statement_run(
                spark, small_data_dir, warehouse=warehouse
            )
        )
        for _ in range(2)
    ]
    assert results[0] == results[1]
    assert warehouse.names() == ["admissions", "load_audit", "scans"]
    assert not any(
        path.startswith("scans_work") for path in data_files(warehouse.location)
    )
    assert log(warehouse, "operation")[:4] == [
        ("create-table-as",),
        ("delete",),
        ("create-table-as",),
        ("drop",),
    ]


def test_audit_log_matches_executed_operations(spark, any_data_dir, warehouse):
    ledger, changes = (
        read_input_rows(any_data_dir, name)
        for name in ("ticket_ledger", "ticket_updates")
    )
    audit_df = warehouse_jobs.audited_load_run(spark, any_data_dir, warehouse=warehouse)
    actual_df = audit_df.withColumns(
        {name: col(name).isNotNull() for name in ("sql_query", "error")}
    )
    n_sold = sum(row["status"] == "sold" for row in ledger + changes)
    assert bag(actual_df) == bag(
        [
            ("write", "custom", "tickets", False, "success", True, False, len(ledger)),
            (
                "append",
                "custom",
                "tickets",
                False,
                "success",
                True,
                False,
                len(changes),
            ),
            ("query", None, None, True, "success", True, False, n_sold),
            ("copy", "custom", "tickets", False, "failure", False, True, None),
            ("delete", None, None, True, "success", True, False, None),
        ]
    )
    assert warehouse.table("tickets").count() == sum(
        row["sale_id"] is not None for row in ledger + changes
    )
    assert (
        warehouse.audit.rows().dtypes
        == spark.read.parquet(f"{any_data_dir}/load_audit.parquet").dtypes
    )


def test_incremental_rerun_returns_only_rows_with_null_id(
    spark, small_data_dir, warehouse
):
    n_loaded = warehouse_jobs.incremental_since_mark(
        spark, small_data_dir, warehouse=warehouse
    ).count()
    assert (
        warehouse.table("tickets").count()
        == len(read_input_rows(small_data_dir, "ticket_ledger")) + n_loaded
    )
    rerun_df = warehouse_jobs.incremental_since_mark(
        spark, small_data_dir, warehouse=warehouse
    )
    assert set(values(rerun_df, "sale_id")) <= {None}


def test_slices_colocate_accounts_and_sort_by_date_across_multiple_files(
    spark, any_data_dir, warehouse, capsys
):
    with disable_partition_coalescing(spark):
        layout_df = warehouse_jobs.table_layout_write(
            spark, any_data_dir, warehouse=warehouse, n_slices=3
        )
    ledger_df = read_table(spark, any_data_dir, "ticket_ledger").select(
        "sale_id", "account_id", "transaction_date"
    )
    assert bag(layout_df.drop("slice_no", "row_no")) == bag(ledger_df)
    dates_by_slice = defaultdict(dict)
    slices_by_account = defaultdict(set)
    for row in layout_df.toArrow().to_pylist():
        dates_by_slice[row["slice_no"]][row["row_no"]] = (
            row["transaction_date"] or datetime.min
        )
        slices_by_account[row["account_id"]].add(row["slice_no"])
    assert set(dates_by_slice) == {1, 2, 3} and all(
        len(slices) == 1 for slices in slices_by_account.values()
    )
    assert sum(map(len, dates_by_slice.values())) == ledger_df.count()
    for dates in dates_by_slice.values():
        assert [dates[row_no] for row_no in range(1, len(dates) + 1)] == sorted(
            dates.values()
        )

    bucketed_df = warehouse.table("tickets_by_account")
    assert len(bucketed_df.inputFiles()) >= 8
    assert "Exchange" not in get_query_plan(
        bucketed_df.groupBy("account_id").count(), capsys
    )
    account_id = next(filter(None, slices_by_account))
    assert (
        bucketed_df.filter(col("account_id") == account_id).count()
        == ledger_df.filter(col("account_id") == account_id).count()
    )


def test_distribution_styles(spark, warehouse, capsys, monkeypatch):
    with pytest.raises(ValueError, match="style"):
        Distribution(style="auto")
    assert Distribution(key="id", style="auto").clause.startswith("CLUSTERED BY")
    assert (
        warehouse.replace(
            "even", spark.range(90), layout=Distribution(n_slices=3)
        ).n_files
        == 3
    )
    warehouse.replace("copied", spark.range(9), layout=Distribution(style="all"))

    def is_broadcast(table_name):
        return "Broadcast" in get_query_plan(
            spark.range(9).join(warehouse.join_side(table_name), "id"), capsys
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert is_broadcast("copied") and not is_broadcast("even")
        monkeypatch.setattr(tables, "MAX_REPLICATED_BYTES", 10)
        assert not is_broadcast("copied")
