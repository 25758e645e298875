"""Ingestion jobs for the transfer folder, where upstream systems drop their files.

Each job reads from `folder`. If it is omitted, the job first restores the files it needs from the
`drop_files` archive table. Rejected records are written to
`<table>_rejects`.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from clubflow.functions.values import MONEY
from clubflow.operators.validation import Model
from clubflow.plans.warehouse_jobs import ensure_tickets_table
from clubflow.session import run_concurrently
from clubflow.sinks.exports import export_files
from clubflow.sinks.staged_loads import copy_staged_loads
from clubflow.sinks.warehouse import Warehouse, require_parquet
from clubflow.sources.csv_files import CsvFormat, read_csv_records
from clubflow.sources.csv_splits import split_large_files
from clubflow.sources.files import (
    describe_files,
    compute_folder_sizes,
    list_files,
    read_bytes,
    read_texts,
)
from clubflow.sources.parquet_files import check_parquet_files, read_valid_parquet_files
from clubflow.sources.tables import TICKET_COLUMNS, read_table
from clubflow.sources.workbooks import read_workbook_rows
from clubflow.sources.xml_files import parse_xml_records
from clubflow.storage import materialize, new_shared_path

PARKING_FORMAT = CsvFormat(
    encoding="cp1252",
    skip_lines=2,
    null_words=("NA", "N/A", "#N/A", "null", "None"),
    thousands=",",
)
PARKING_COLUMNS = {
    "transaction_id": "bigint",
    "lot": "string",
    "entered_at": "timestamp_ntz",
    "amount": MONEY,
    "remark": "string",
}
# The shop's point-of-sale exports contain stray NULs, a custom delimiter and backslash-escaped quotes.
MERCH_FORMAT = CsvFormat(replacements=(("\0", ""), ("|~|", ","), ('\\"', '""')))
# Paths containing any of these substrings are excluded from the inventory.
EXCLUDED_PATHS = ("cache", "optimus", "pgp")


def _restore_archived_files(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> str:
    archived = read_table(spark, data_dir, "drop_files").filter(
        col("file_path").startswith(prefix)
    )
    return export_files(archived, new_shared_path(spark, "transfer"))


def _files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    prefix: str,
    suffix: str = "",
) -> DataFrame:
    files = list_files(
        spark, folder or _restore_archived_files(spark, data_dir, prefix), below=prefix
    )
    return files.filter(col("file_path").endswith(suffix))


def _store(
    warehouse: Warehouse | None, table: str, records: DataFrame, columns: dict[str, str]
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(records.sparkSession)
    model = Model({"file_path": "string", **columns})
    reject_cols = [
        name
        for name in ("file_path", "problem", "raw_fields")
        if name in records.columns
    ]
    return warehouse.replace_with_rejects(table, records, model, reject_cols)


def parking_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the parking CSV exports, which use Windows-1252, two title lines and any column order."""
    files = split_large_files(
        _files(spark, data_dir, folder, "parking/", ".csv"), PARKING_FORMAT
    )
    records = read_csv_records(files, PARKING_COLUMNS, PARKING_FORMAT)
    return _store(warehouse, "parking", records, PARKING_COLUMNS)


def merch_csv_repair_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the shop's point-of-sale receipts, repairing the malformed CSV before parsing it."""
    columns = {
        "receipt_id": "bigint",
        "description": "string",
        "quantity": "int",
        "price": MONEY,
    }
    files = split_large_files(
        _files(spark, data_dir, folder, "merch/", ".csv"), MERCH_FORMAT
    )
    return _store(
        warehouse, "merch", read_csv_records(files, columns, MERCH_FORMAT), columns
    )


def suite_xml_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load suite bookings from XML files. A malformed file is rejected in full."""
    columns = {
        "booking_id": "bigint",
        "suite": "string",
        "company": "string",
        "guests": "int",
        "amount": MONEY,
    }
    files = _files(spark, data_dir, folder, "suites/", ".xml").drop("n_bytes")
    return _store(
        warehouse, "suite_bookings", parse_xml_records(files, columns), columns
    )


def budget_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the 'Budget' sheet of each workbook, skipping its two title rows."""
    columns = {
        "line_id": "bigint",
        "division": "string",
        "item": "string",
        "amount": MONEY,
    }
    files = _files(spark, data_dir, folder, "budgets/", ".xlsx").drop("n_bytes")
    budget_lines = read_workbook_rows(files, columns, sheet="Budget", skip_rows=2)
    return _store(
        warehouse, "budget_lines", budget_lines, {"sheet_row": "int", **columns}
    )


def parquet_folder_union(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Union the staged Parquet chunks by column name, recording invalid files in `unreadable_chunks`."""
    warehouse = warehouse or Warehouse.scratch(spark)
    columns = {**TICKET_COLUMNS, "id": "bigint", "amount": MONEY}
    files = _files(spark, data_dir, folder, "staging/", ".parquet")
    checked_files = materialize(check_parquet_files(files, columns))
    unreadable_files = checked_files.filter("problem IS NOT NULL").select(
        "file_path", "problem"
    )
    warehouse.replace("unreadable_chunks", unreadable_files)
    return read_valid_parquet_files(checked_files, columns)


def staged_folder_copy(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    warehouse: Warehouse | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Append each `staging` subfolder to `tickets` atomically, matching columns by position."""
    require_parquet(file_format)
    files, warehouse = run_concurrently(
        spark,
        lambda: _files(spark, data_dir, folder, "staging/"),
        lambda: ensure_tickets_table(spark, data_dir, warehouse),
    )
    loads = files.filter("file_path LIKE '%/%/%'").withColumn(
        "load", substring_index("file_path", "/", 2)
    )
    copy_staged_loads(warehouse, "tickets", loads)
    return warehouse.table("tickets")


def note_text_scan(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Return one row per note file with its full, unmodified text."""
    notes = read_texts(_files(spark, data_dir, folder, "notes/", ".txt"))
    return notes.selectExpr("file_path", "text", "bigint(length(text)) AS n_chars")


def binary_file_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load binary files into the `attachments` table and return their sizes and SHA-256 checksums."""
    warehouse = warehouse or Warehouse.scratch(spark)
    files = _files(spark, data_dir, folder, "attachments/").drop("n_bytes")
    warehouse.replace("attachments", read_bytes(files))
    return warehouse.table("attachments").selectExpr(
        "file_path",
        "substring_index(file_path, '/', -1) AS file_name",
        "bigint(length(content)) AS n_bytes",
        "sha2(content, 256) AS content_sha256",
    )


def file_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    skip: Collection[str] = EXCLUDED_PATHS,
) -> DataFrame:
    """List the files in the transfer folder's subfolders with name, type and size."""
    files = list_files(
        spark, folder or _restore_archived_files(spark, data_dir), skip=skip
    )
    return describe_files(files.filter("contains(file_path, '/')"))


def folder_size_stats(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Return each folder's recursive file count and size. Archived files are measured without restoring."""
    if folder:
        return compute_folder_sizes(list_files(spark, folder))
    archived = read_table(spark, data_dir, "drop_files")
    return compute_folder_sizes(
        archived.selectExpr("file_path", "length(content) AS n_bytes")
    )
