"""Jobs that export tables to files. Each job returns the rows read back from its output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clubflow.operators.columns import blanks_to_null, add_load_timestamp
from clubflow.operators.validation import Model, not_null_checks
from clubflow.plans import resolve_run_time
from clubflow.sinks.exports import (
    CHUNK_ROWS,
    dated_name,
    export_csv,
    export_parquet,
    export_xml,
)
from clubflow.sinks.warehouse import Warehouse
from clubflow.sources.csv_files import read_standard_csv
from clubflow.sources.tables import read_table
from clubflow.sources.xml_files import read_standard_xml
from clubflow.storage import new_shared_path

CONTACT_EXPORT_MODEL = Model(
    {
        "account_id": "bigint",
        "last_name": "string",
        "first_name": "string",
        "nickname": "string",
        "email": "string",
        "notes": "string",
    },
    checks=not_null_checks("account_id"),
    optional=["nickname"],
)


def _build_output_path(
    spark: SparkSession, folder: str | None, name: str, run_time: datetime
) -> str:
    return f"{folder or new_shared_path(spark, 'exports')}/{dated_name(name, run_time)}"


def contacts_csv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Export the contacts as date-stamped CSV files with all `CONTACT_EXPORT_MODEL` columns, in order."""
    run_time = resolve_run_time(run_time, folder)
    contacts = CONTACT_EXPORT_MODEL.project(
        read_table(spark, data_dir, "fan_contacts"), fill=True
    )
    export_df = add_load_timestamp(
        CONTACT_EXPORT_MODEL.validate(contacts), run_time, wall_zone="UTC"
    )
    write_result = export_csv(
        export_df, _build_output_path(spark, folder, "contacts-csv", run_time)
    )
    return read_standard_csv(spark, write_result.folder, export_df.schema)


def contacts_xml_export(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Export the contacts as XML files with one element per account."""
    run_time = resolve_run_time(run_time, folder)
    contacts = read_table(spark, data_dir, "fan_contacts").select(
        "account_id", "first_name", "last_name", "email", "lifetime_spend", "created_at"
    )
    export_df = add_load_timestamp(contacts, run_time, wall_zone="UTC")
    write_result = export_xml(
        export_df, _build_output_path(spark, folder, "contacts-xml", run_time)
    )
    return read_standard_xml(spark, write_result.folder, export_df.schema)


def parquet_chunk_export(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Export the ledger as compressed Parquet chunks and audit-log the row count, file count and size."""
    run_time = resolve_run_time(run_time, folder, warehouse)
    warehouse = warehouse or Warehouse.scratch(spark)
    export_df = add_load_timestamp(
        blanks_to_null(read_table(spark, data_dir, "ticket_ledger")), run_time
    )
    output_path = _build_output_path(spark, folder, "tickets-parquet", run_time)
    with warehouse.audit.operation("export", table="ticket_ledger") as outcome:
        outcome.written = export_parquet(export_df, output_path, chunk_rows)
        outcome.n_rows = outcome.written.n_rows
    return (
        spark.read.schema(export_df.schema)
        .parquet(output_path)
        .selectExpr("*", "_metadata.file_name")
    )
