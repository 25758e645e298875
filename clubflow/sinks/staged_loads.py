"""Bulk load multiple staged folders of Parquet files into one table."""

import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit

from clubflow.operators.joins import build_lookup_table
from clubflow.sinks.warehouse import Warehouse
from clubflow.sources.parquet_files import check_parquet_files, read_valid_parquet_files
from clubflow.storage import materialize


def copy_staged_loads(warehouse: Warehouse, table: str, files: DataFrame) -> None:
    """Append each listed `load` whose files all match the table schema, and audit every load.

    Files are validated in one job and appended in another, regardless of the number of loads.
    """
    start_time = time.monotonic()
    column_types = dict(warehouse.table(table).dtypes)
    checked_files = materialize(
        check_parquet_files(files, column_types, by_position=True)
    )
    loads = build_lookup_table(
        checked_files,
        ["load"],
        error=expr("min(file_path || ': ' || problem)"),
        s3_num_files=count("*"),
        s3_total_file_size_mb=expr("bround(sum(n_bytes) / 1048576, 2)"),
    )
    valid_files = checked_files.join(loads.filter("error IS NULL"), "load", "left_semi")
    append_error = None
    try:
        warehouse.append(
            table, read_valid_parquet_files(valid_files, column_types).drop("file_path")
        )
    except BaseException as error:
        append_error = f"{type(error).__name__}: {error}"
        raise
    finally:
        audit_columns = {
            "operation": lit("copy"),
            "table_schema": lit(warehouse.audit.table_schema),
            "table_name": lit(table),
            "error": coalesce("error", lit(append_error)),
            "execution_time_seconds": lit(time.monotonic() - start_time),
            "s3_folder": col("load"),
        }
        warehouse.audit.append_many(loads.withColumns(audit_columns))
