"""Warehouse loads, queries and SQL statements on stored tables, with audit logging."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubflow.functions.names import quoted
from clubflow.operators.columns import (
    LOAD_TIMESTAMP_COLUMN,
    blanks_to_null,
    require_valid_column_names,
    add_load_timestamp,
)
from clubflow.operators.validation import Model, ValidationError
from clubflow.sinks.audit import AuditLog
from clubflow.sinks.layout import PART_COLUMN, TableLayout
from clubflow.sinks.tables import TableStore, write_validated
from clubflow.storage import (
    exists,
    new_shared_path,
    qualify_path,
    new_staging_path,
    generate_unique_name,
)

STATEMENT_KINDS = ("create-table", "create-table-as", "drop", "statement")

# The current database is session-wide state, so threads must not switch it concurrently.
_CURRENT_DATABASE_LOCK = threading.RLock()


def require_parquet(file_format: str) -> None:
    if file_format.lower() != "parquet":
        raise ValueError(f"only Parquet can be copied into a table, not {file_format}")


class Warehouse(TableStore):
    """A single warehouse schema. The catalog database name defaults to the schema name."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str = "custom",
        database: str | None = None,
    ):
        super().__init__(spark, database or schema, location)
        self.audit = AuditLog(self, schema)

    @classmethod
    def scratch(cls, spark: SparkSession, schema: str = "custom") -> "Warehouse":
        """Create an empty warehouse in the shared folder, for runs that need no prior state."""
        return cls(
            spark,
            new_shared_path(spark, "warehouse"),
            schema,
            generate_unique_name(schema),
        )

    def folder(self, name: str) -> str:
        """Return a job state path under the warehouse location that is stable across runs."""
        return f"{self.location}/jobs.state/{name}"

    def load(
        self,
        name: str,
        df: DataFrame,
        model: Model | None = None,
        *,
        append: bool = False,
        run_time: datetime | None = None,
        layout: TableLayout | None = None,
    ) -> DataFrame:
        """Overwrite or append to the table and return it.

        The input is projected to the model's columns and validated against the model. Empty strings
        are converted to null, and every row gets the same load timestamp.
        """
        with self.audit.operation(
            "append" if append else "write", table=name
        ) as outcome:
            if model:
                df = model.project(model.require_schema(df) if model.strict else df)
                model = model.with_columns(**{LOAD_TIMESTAMP_COLUMN: "timestamp"})
            prepared_df = add_load_timestamp(
                blanks_to_null(require_valid_column_names(df)),
                run_time or datetime.now(UTC),
            )
            if append:
                outcome.written = self.append(name, prepared_df, model)
            else:
                outcome.written = self.replace(name, prepared_df, model, layout)
            outcome.n_rows = outcome.written.n_rows
        return self.table(name)

    def copy_into(self, name: str, folder: str, file_format: str = "parquet") -> None:
        """Append a folder's files to the table without transformation, matching columns by position."""
        with self.audit.operation("copy", table=name) as outcome:
            require_parquet(file_format)
            if not exists(qualify_path(self.spark, folder)):
                raise FileNotFoundError(
                    f"no folder {folder.removeprefix(self.location + '/')}"
                )
            source_df = self.spark.read.option("mergeSchema", "true").parquet(folder)
            target_df = self.table(name)
            if len(source_df.columns) != len(target_df.columns):
                raise ValidationError(
                    f"{source_df.columns} cannot fill {target_df.columns} by position"
                )
            outcome.written = self.append(name, source_df.toDF(*target_df.columns))

    def sql(self, sql_text: str, args: Mapping[str, object] | None = None) -> DataFrame:
        """Run Spark SQL, resolving unqualified table names in this warehouse. Writes no audit record."""
        with self._as_current_database():
            return self.spark.sql(sql_text, args and dict(args)).drop(PART_COLUMN)

    def query(
        self,
        sql_text: str,
        model: Model | None = None,
        args: Mapping[str, object] | None = None,
        unload: bool = False,
    ) -> DataFrame:
        """Run a query once, validate the result against the model and write an audit record.

        The result is materialized, so the returned rows are the ones that were validated and counted.
        With `unload`, it is written to a new folder under the warehouse location, and that path is
        recorded in the audit log.
        """
        with self.audit.operation(
            "query-unload" if unload else "query", statement=sql_text
        ) as outcome:
            result_df = self.sql(sql_text, args)
            folder = (
                self.folder(generate_unique_name("unload"))
                if unload
                else new_staging_path(self.spark)
            )
            write_result = write_validated(result_df, folder, model)
            outcome.n_rows = write_result.n_rows
            outcome.written = write_result if unload else None
            if not unload:
                return self.spark.read.schema(result_df.schema).parquet(folder)
            unloaded_df = self.spark.read.parquet(folder)
            return model.require_schema(unloaded_df) if model else unloaded_df

    def execute(self, statement: str, kind: str = "statement") -> None:
        """Execute a statement that returns no rows and write an audit record of the given kind.

        Spark does not support DELETE or UPDATE on Parquet tables, and its DROP does not remove a table's
        stored versions. Use `delete`, `update` and `drop` instead.
        """
        if kind not in STATEMENT_KINDS:
            raise ValueError(f"kind must be one of {STATEMENT_KINDS}, not {kind!r}")
        with self.audit.operation(kind, statement=statement):
            self.sql(statement)

    def delete(self, name: str, condition: str) -> None:
        """Delete the rows matching a SQL condition and write an audit record."""
        with self.audit.operation(
            "delete", statement=f"DELETE FROM {name} WHERE {condition}"
        ):
            with self._as_current_database():
                self.delete_where(name, F.expr(condition))

    def update(
        self, name: str, assignments: Mapping[str, str], condition: str = "true"
    ) -> None:
        """Set columns to SQL expressions in rows matching `condition`, which may query other tables."""
        set_clause = ", ".join(
            f"{column} = {expr}" for column, expr in assignments.items()
        )
        with self.audit.operation(
            "update", statement=f"UPDATE {name} SET {set_clause} WHERE {condition}"
        ):
            with self._as_current_database():
                column_exprs = {
                    column: F.expr(expr) for column, expr in assignments.items()
                }
                self.update_where(name, column_exprs, F.expr(condition))

    def drop(self, name: str) -> None:
        """Drop a table, delete the files this run wrote for it and write an audit record."""
        with self.audit.operation("drop", statement=f"DROP TABLE {name}"):
            self.drop_table(name)

    @contextmanager
    def _as_current_database(self) -> Iterator[None]:
        with _CURRENT_DATABASE_LOCK:
            previous_database = self.spark.catalog.currentDatabase()
            self.spark.catalog.setCurrentDatabase(quoted(self.database))
            try:
                yield
            finally:
                self.spark.catalog.setCurrentDatabase(previous_database)
