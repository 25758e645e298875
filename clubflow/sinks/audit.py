"""Append-only audit log of warehouse operations."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clubflow.sinks.tables import TableStore
from clubflow.sources.tables import SCHEMAS
from clubflow.storage import WriteResult, append_parquet_file

AUDIT_TABLE = "load_audit"


@dataclass
class OperationResult:
    """Metrics that an audited operation sets for its log entry."""

    written: WriteResult | None = None
    n_rows: int | None = None


class AuditLog:
    """Audit table with one row per operation, created in the table store on first use."""

    def __init__(self, store: TableStore, table_schema: str):
        self._store = store
        self.table_schema = table_schema
        self._folder = f"{store.location}/{AUDIT_TABLE}.log"

    def rows(self) -> DataFrame:
        self._ensure_table()
        return self._store.table(AUDIT_TABLE)

    def n_successes(self, operation: str, table: str) -> int:
        if not self._store.exists(AUDIT_TABLE):
            return 0
        is_match = (col("operation") == operation) & (col("table_name") == table)
        return self.rows().where(is_match & col("is_successful")).count()

    @contextmanager
    def operation(
        self, operation: str, table: str | None = None, statement: str | None = None
    ) -> Iterator[OperationResult]:
        """Log the enclosed block as one operation. Exceptions are logged and re-raised."""
        result = OperationResult()
        error = None
        start_time = time.monotonic()
        try:
            yield result
        except BaseException as exc:
            error = f"{type(exc).__name__}: {exc}"
            raise
        finally:
            write_result = result.written
            self._append(
                {
                    "log_id": str(uuid.uuid4()),
                    "operation": operation,
                    "table_schema": table and self.table_schema,
                    "table_name": table,
                    "sql_query": statement,
                    "status": "failure" if error else "success",
                    "is_successful": not error,
                    "error": error,
                    "execution_time_seconds": time.monotonic() - start_time,
                    "num_rows": result.n_rows,
                    "s3_folder": write_result and write_result.folder,
                    "s3_num_files": write_result and write_result.n_files,
                    "s3_total_file_size_mb": write_result and write_result.megabytes,
                    "processed_date": datetime.now(UTC).replace(tzinfo=None),
                }
            )

    def append_many(self, entries_df: DataFrame) -> None:
        """Append a DataFrame of log entries. Status is derived from `error`; missing columns are null."""
        enriched_df = entries_df.selectExpr(
            "*",
            "uuid() AS log_id",
            "nvl2(error, 'failure', 'success') AS status",
            "error IS NULL AS is_successful",
            f"TIMESTAMP_NTZ '{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}' AS processed_date",
        )
        enriched_df.to(self._ensure_table()).write.insertInto(
            self._store.full_name(AUDIT_TABLE)
        )

    def _append(self, entry: dict) -> None:
        """Write one entry without a Spark job, which could fail for the same reason as the operation."""
        append_parquet_file(
            self._folder,
            pa.Table.from_pylist([entry], to_arrow_schema(self._ensure_table())),
        )
        self._store.spark.catalog.refreshTable(self._store.full_name(AUDIT_TABLE))

    def _ensure_table(self) -> StructType:
        schema = StructType.fromDDL(SCHEMAS["load_audit"])
        if not self._store.exists(AUDIT_TABLE):
            self._store.create(AUDIT_TABLE, schema, self._folder)
        return schema
