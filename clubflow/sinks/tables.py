"""Parquet tables in the Spark catalog with atomic updates.

New data is written to a new folder and validated there before the table is pointed at it. Readers
see either the old rows or the new ones, and a failed job leaves the table unchanged. Concurrent
writes to the same table are not supported.
"""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from itertools import takewhile
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, when
from pyspark.sql.types import StructType

from clubflow.functions.names import column, quoted
from clubflow.operators.joins import MAX_BROADCAST_ROWS, build_lookup_table
from clubflow.operators.merge import get_rows_to_insert, delete_matching_keys, upsert
from clubflow.operators.validation import Model, cast_or_fail
from clubflow.sinks.layout import (
    PART_COLUMN,
    Distribution,
    KeyRanges,
    TableLayout,
    parse_table_layout,
)
from clubflow.storage import (
    WriteResult,
    data_files,
    create_dir,
    move_files,
    run_with_metrics,
    passing_folder,
    qualify_path,
    remove_owned_dir,
    generate_unique_name,
)

MAX_REPLICATED_BYTES = 32 * 1024**2

# Table property that maps each key range partition to its version, to avoid listing the table's files.
_RANGES_PROPERTY = "clubflow.ranges"


def write_validated(
    rows: DataFrame,
    folder: str,
    model: Model | None = None,
    write: Callable[[DataFrame], object] | None = None,
) -> WriteResult:
    """Write rows to a new folder, as Parquet unless `write` is given, and raise if they violate the model.

    Row-level failures are counted during the write. Only uniqueness needs a second scan, of just its columns.
    """
    model = model or Model({})
    write = write or (lambda df: df.write.parquet(folder))
    metrics = run_with_metrics(
        model.require_schema(rows),
        write,
        {**model.failure_counts(), "_rows": count("*")},
    )
    stored = (
        rows.sparkSession.read.schema(rows.schema).parquet(folder)
        if model.unique
        else rows
    )
    model.finish_validation(stored, metrics)
    file_sizes = data_files(folder)
    return WriteResult(
        folder, metrics["_rows"], len(file_sizes), sum(file_sizes.values())
    )


class TableStore:
    """Manages the tables of one catalog database, with their files stored under `location`."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark, self.database = spark, database
        self.location = qualify_path(spark, location)
        self._own_versions: dict[str, set[str]] = defaultdict(set)
        self._current_versions: dict[str, set[str]] = defaultdict(set)
        if spark.catalog.databaseExists(database):
            self._undo_interrupted_swaps()
        elif data_files(self.location):
            raise RuntimeError(
                f"{location} holds tables that this session's catalog does not know;"
                " tables outlive a session only in a persistent catalog"
            )
        else:
            spark.sql(
                f"CREATE DATABASE {quoted(database)} LOCATION {_sql_string_literal(self.location)}"
            )

    def full_name(self, name: str) -> str:
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(f"{name!r} is not a table name")
        return f"{quoted(self.database)}.{quoted(name)}"

    def names(self) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {quoted(self.database)}").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.full_name(name)).drop(PART_COLUMN)

    def layout(self, name: str) -> TableLayout | None:
        return parse_table_layout(self._describe(name).get("table_properties", {}))

    def join_side(self, name: str) -> DataFrame:
        """Return the table, with a broadcast hint if its distribution style is 'all' and it is small enough."""
        layout = self.layout(name)
        if (
            isinstance(layout, Distribution)
            and not layout.key
            and layout.style == "all"
        ):
            if sum(data_files(self._folder_of(name)).values()) <= MAX_REPLICATED_BYTES:
                return broadcast(self.table(name))
        return self.table(name)

    def attach(self, name: str, path: str) -> None:
        """Register a view over external Parquet data without copying it."""
        source = f"parquet.{quoted(qualify_path(self.spark, path))}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.full_name(name)} AS SELECT * FROM {source}"
        )

    def create(
        self, name: str, schema: StructType, folder: str, clauses: str = ""
    ) -> None:
        """Create an external table over a folder, creating the folder if needed."""
        create_dir(folder)
        self.spark.sql(
            f"CREATE TABLE {self.full_name(name)} ({schema.toNullable().toDDL()})"
            f" USING parquet {clauses} LOCATION {_sql_string_literal(folder)}"
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        model: Model | None = None,
        layout: TableLayout | None = None,
    ) -> WriteResult:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        layout = (layout or TableLayout()).sized_for(rows)
        return self._write_version(name, layout.arrange(rows), model, layout, {})

    def replace_several(
        self,
        rows: DataFrame,
        target_table: Column,
        columns: Mapping[str, Sequence[str]],
    ) -> None:
        """Overwrite several tables in one pass, such as a table and its quarantine table.

        `target_table` gives each row's table name, and `columns` maps each table to the columns it exposes.
        """
        folder = self._new_folder(next(iter(columns)))
        rows.withColumn("_table", target_table).write.partitionBy("_table").parquet(
            folder
        )
        for name, table_columns in columns.items():
            schema = StructType([rows.schema[col_name] for col_name in table_columns])
            self._publish(name, f"{folder}/_table={name}", schema, TableLayout(), {})

    def replace_with_rejects(
        self, name: str, rows: DataFrame, model: Model, reject_columns: Sequence[str]
    ) -> DataFrame:
        """Overwrite and return the table, routing rows with a non-null `problem` to `<name>_rejects`."""
        rejects_table = f"{name}_rejects"
        self.replace_several(
            model.require_schema(rows),
            when(col("problem").isNull(), name).otherwise(rejects_table),
            {name: list(model.columns), rejects_table: reject_columns},
        )
        return self.table(name)

    def append(
        self, name: str, rows: DataFrame, model: Model | None = None
    ) -> WriteResult:
        """Append rows that have exactly the table's columns, in any order. Creates the table if missing.

        The rows are written and validated in a staging folder before their files are moved into the
        table. The table's existing files are never listed.
        """
        if not self.exists(name):
            return self.replace(name, rows, model)
        table_model = Model(self._column_types(name), strict=True)
        rows = table_model.project(table_model.require_schema(rows))
        layout = self.layout(name)
        table_folder = self._folder_of(name)
        if layout is None:
            return self._insert(
                name, model.validate(rows) if model else rows, table_folder
            )
        partition_folders = {
            f"{PART_COLUMN}={start}": folder
            for start, folder in self._range_folders(name).items()
        }

        def get_target_path(path: str) -> str:
            partition, _, file_name = path.rpartition("/")
            return f"{partition_folders.get(partition, table_folder)}/{file_name}"

        with passing_folder(self._versions(name)) as staging_folder:
            write = partial(layout.write, folder=staging_folder, database=self.database)
            result = write_validated(layout.arrange(rows), staging_folder, model, write)
            move_files(
                {
                    f"{staging_folder}/{path}": get_target_path(path)
                    for path in data_files(staging_folder)
                }
            )
        self.spark.catalog.refreshTable(self.full_name(name))
        return WriteResult(table_folder, result.n_rows, result.n_files, result.n_bytes)

    def _insert(self, name: str, rows: DataFrame, folder: str) -> WriteResult:
        """Append to an externally created table, whose format is known only to the catalog."""
        existing_files = data_files(folder)
        table = self.full_name(name)
        metrics = run_with_metrics(
            rows, lambda df: df.write.insertInto(table), {"n_rows": count("*")}
        )
        new_file_sizes = [
            size
            for path, size in data_files(folder).items()
            if path not in existing_files
        ]
        return WriteResult(
            folder, metrics["n_rows"], len(new_file_sizes), sum(new_file_sizes)
        )

    def append_missing(
        self, name: str, rows: DataFrame, keys: Sequence[str]
    ) -> WriteResult:
        """Append only rows whose key is not already in the table, so reruns are idempotent."""
        if self.exists(name):
            rows = delete_matching_keys(rows, self.table(name), keys)
        return self.append(name, rows)

    def append_once(self, name: str, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch unless its `batch_id` is already in the table, and return the stored batch.

        The batch is committed atomically as a partition, so a stream can safely replay it.
        """
        table = self.full_name(name)
        partition_spec = f"{PART_COLUMN} = {batch_id:d}"
        if not self.exists(name):
            self.create(
                name,
                rows.schema,
                self._new_folder(name),
                f"PARTITIONED BY ({PART_COLUMN} bigint)",
            )
        if not self.spark.sql(
            f"SHOW PARTITIONS {table} PARTITION ({partition_spec})"
        ).collect():
            folder = self._new_folder(name)
            rows.write.parquet(folder)
            self._add_partitions(name, {batch_id: folder})
            for versions in (self._own_versions, self._current_versions):
                versions[name].add(folder.rpartition("/")[2])
        return self.spark.table(table).filter(partition_spec).drop(PART_COLUMN)

    def upsert(
        self,
        name: str,
        staged: DataFrame,
        keys: Sequence[str],
        tombstone: Column | None = None,
        model: Model | None = None,
        initial: DataFrame | None = None,
        layout: TableLayout | None = None,
    ) -> WriteResult:
        """Upsert the staged rows into the table, replacing existing rows with matching keys.

        With a `KeyRanges` layout, only the affected partitions are read and rewritten; other tables are
        rewritten in full. `staged` is read more than once, so it should be materialized or cheap to compute.

        A missing table is seeded with the `initial` rows, using the given `layout`. By default it starts
        empty, with the model's columns or, without a model, the staged columns.
        """
        if not self.exists(name):
            if initial is None:
                initial = (model.project(staged) if model else staged).limit(0)
            return self.replace(
                name, upsert(initial, staged, keys, tombstone), model, layout
            )
        layout = self.layout(name) or TableLayout()
        if layout.range_key not in keys:
            return self.replace(
                name, upsert(self.table(name), staged, keys, tombstone), model, layout
            )
        target, unchanged_partitions, n_staged = self._touched_ranges(
            name, layout, staged
        )
        if n_staged > MAX_BROADCAST_ROWS:
            output_rows = layout.arrange(upsert(target, staged, keys, tombstone))
        else:
            unmatched_rows = target.join(
                broadcast(staged.select(*keys)), list(keys), "left_anti"
            )
            new_rows = layout.arrange(get_rows_to_insert(staged, target, tombstone))
            output_rows = layout.in_place(
                unmatched_rows.select(*map(quoted, target.columns))
            ).union(new_rows)
        return self._write_version(
            name, output_rows, model, layout, unchanged_partitions
        )

    def rows_with_keys(self, name: str, changes: DataFrame, key: str) -> DataFrame:
        """Return the table rows whose key appears in `changes`, pruning range partitions where possible."""
        rows, layout = self.table(name), self.layout(name)
        if layout and layout.range_key == key:
            rows = self._touched_ranges(name, layout, changes)[0]
        return rows.join(build_lookup_table(changes, [key]), key, "left_semi").select(
            *map(quoted, rows.columns)
        )

    def first_fill(
        self, name: str, rows: DataFrame, base_table: str | None
    ) -> WriteResult:
        """Recreate the table with the base table's schema and load `rows`, matching columns by position."""
        if not base_table or not self.exists(base_table):
            raise ValueError("a first fill needs an existing base table")
        base = self.table(base_table)
        typed_rows = rows.toDF(*base.columns).select(
            *(cast_or_fail(*field) for field in base.dtypes)
        )
        return self.replace(name, typed_rows)

    def delete_where(self, name: str, condition: Column) -> WriteResult:
        """Delete rows where the condition is true. Rows where it is null are kept."""
        return self._rewrite(
            name, condition, lambda rows: rows.filter(~condition.eqNullSafe(True))
        )

    def update_where(
        self, name: str, assignments: Mapping[str, Column], condition: Column
    ) -> WriteResult:
        """Update rows where the condition is true. All assignments are evaluated against the original row.

        Column types are preserved, and the update fails if a value cannot be cast.
        """
        column_types = dict(self.table(name).dtypes)
        if unknown_columns := sorted(set(assignments) - set(column_types)):
            raise ValueError(f"{name} has no column {', '.join(unknown_columns)}")

        def apply_assignments(rows: DataFrame) -> DataFrame:
            temp_names = {
                col_name: generate_unique_name(col_name) for col_name in assignments
            }
            temp_columns = {
                temp_names[col_name]: when(col("_hit"), value)
                for col_name, value in assignments.items()
            }
            updated_columns = {
                col_name: when(
                    col("_hit"),
                    cast_or_fail(temp_names[col_name], column_types[col_name]),
                ).otherwise(column(col_name))
                for col_name in temp_names
            }
            flagged_rows = rows.withColumn("_hit", condition)
            return (
                flagged_rows.withColumns(temp_columns)
                .withColumns(updated_columns)
                .drop("_hit", *temp_columns)
            )

        return self._rewrite(name, condition, apply_assignments, assignments)

    def drop_table(self, name: str) -> None:
        """Drop the table and delete the versions written by this store instance.

        Versions written by previous runs are kept, and `unused_folders` lists them.
        """
        self.spark.sql(f"DROP TABLE {self.full_name(name)}")
        self._current_versions.pop(name, None)
        for version in self._own_versions.pop(name, ()):
            remove_owned_dir(f"{self._versions(name)}/{version}")

    def unused_folders(self, name: str) -> list[str]:
        """List the table's version folders that no table references, for a retention job to delete."""
        referenced_segments = {
            segment
            for table in self.names()
            for file in self.table(table).inputFiles()
            for segment in file.split("/")
        }
        stored_versions = {
            path.partition("/")[0] for path in data_files(self._versions(name))
        }
        return [
            f"{self._versions(name)}/{version}"
            for version in sorted(stored_versions - referenced_segments)
        ]

    def _rewrite(
        self,
        name: str,
        condition: Column,
        transform: Callable[[DataFrame], DataFrame],
        modified_columns: Collection[str] = (),
    ) -> WriteResult:
        """Apply a transform that only deletes rows matching `condition` or updates their `modified_columns`."""
        target = self.table(name)
        layout = self.layout(name) or TableLayout()
        if not layout.range_key or layout.range_key in modified_columns:
            return self.replace(name, transform(target), None, layout)
        target, unchanged_partitions, _ = self._touched_ranges(
            name, layout, target.filter(condition)
        )
        return self._write_version(
            name, layout.arrange(transform(target)), None, layout, unchanged_partitions
        )

    def _touched_ranges(
        self, name: str, layout: KeyRanges, changes: DataFrame
    ) -> tuple[DataFrame, dict[int, str], int]:
        """Return the affected partitions' rows, the unchanged partitions' folders, and the change count."""
        change_counts = dict(changes.groupBy(layout.range_start()).count().collect())
        unchanged_partitions = {
            start: folder
            for start, folder in self._range_folders(name).items()
            if start not in change_counts
        }
        rows = self.spark.table(self.full_name(name)).filter(
            col(PART_COLUMN).isin(list(change_counts))
        )
        return rows.drop(PART_COLUMN), unchanged_partitions, sum(change_counts.values())

    def _range_folders(self, name: str) -> dict[int, str]:
        versions = json.loads(
            self._describe(name)["table_properties"].get(_RANGES_PROPERTY, "{}")
        )
        folder = self._versions(name)
        return {
            int(start): f"{folder}/{version}/{PART_COLUMN}={start}"
            for start, version in versions.items()
        }

    def _column_types(self, name: str) -> dict[str, str]:
        """Read column types from catalog metadata, since loading the table would list its files."""
        describe_rows = self.spark.sql(
            f"DESCRIBE TABLE {self.full_name(name)}"
        ).collect()
        columns = takewhile(lambda row: row.data_type, describe_rows)
        return {
            row.col_name: row.data_type
            for row in columns
            if row.col_name != PART_COLUMN
        }

    def _describe(self, name: str) -> dict:
        statement = f"DESCRIBE TABLE EXTENDED {self.full_name(name)} AS JSON"
        return json.loads(self.spark.sql(statement).collect()[0][0])

    def _folder_of(self, name: str) -> str:
        return unquote(self._describe(name)["location"])

    def _versions(self, name: str) -> str:
        self.full_name(name)
        return f"{self.location}/{name}.versions"

    def _new_folder(self, name: str) -> str:
        return f"{self._versions(name)}/{generate_unique_name('version')}"

    def _write_version(
        self,
        name: str,
        output_rows: DataFrame,
        model: Model | None,
        layout: TableLayout,
        kept: dict[int, str],
        may_split: bool = True,
    ) -> WriteResult:
        """Write and publish a new table version, reusing the `kept` partitions from previous versions."""
        folder, partitions = self._new_folder(name), {}
        try:
            write = partial(layout.write, folder=folder, database=self.database)
            result = write_validated(output_rows, folder, model, write)
            if (
                may_split
                and isinstance(layout, KeyRanges)
                and result.n_bytes >= 2 * layout.target_bytes
            ):
                stored = self.spark.read.schema(output_rows.schema).parquet(folder)
                if (
                    split_layout := layout.split(stored, _get_bytes_per_range(folder))
                ) != layout:
                    rows = split_layout.arrange(stored.drop(PART_COLUMN))
                    result = self._write_version(
                        name, rows, None, split_layout, kept, may_split=False
                    )
                    remove_owned_dir(folder)
                    return result
        except Exception:
            remove_owned_dir(folder)
            raise
        if isinstance(layout, KeyRanges):
            partitions = {
                start: f"{folder}/{PART_COLUMN}={start}"
                for start in layout.starts
                if start not in kept
            }
            for partition_folder in partitions.values():
                create_dir(partition_folder)
        self._publish(
            name,
            folder,
            output_rows.drop(PART_COLUMN).schema,
            layout,
            kept | partitions,
        )
        self._retire_versions(
            name,
            folder.rpartition("/")[2],
            {path.split("/")[-2] for path in kept.values()},
        )
        return result

    def _retire_versions(
        self, name: str, latest_version: str, reused_versions: set[str]
    ) -> None:
        """Delete versions written by this store that neither the current nor the previous snapshot references.

        The previous snapshot is kept for in-flight queries. Versions from previous runs are never deleted.
        """
        owned_versions = self._own_versions[name]
        current_versions = {latest_version, *reused_versions}
        for stale_version in (
            owned_versions - current_versions - self._current_versions[name]
        ):
            remove_owned_dir(f"{self._versions(name)}/{stale_version}")
            owned_versions.remove(stale_version)
        owned_versions.add(latest_version)
        self._current_versions[name] = current_versions

    def _publish(
        self,
        name: str,
        folder: str,
        schema: StructType,
        layout: TableLayout,
        partitions: dict[int, str],
    ) -> None:
        is_new = not self.exists(name)
        versions = {start: path.split("/")[-2] for start, path in partitions.items()}
        properties = {**layout.properties, _RANGES_PROPERTY: json.dumps(versions)}
        properties_sql = ", ".join(
            f"{_sql_string_literal(key)} = {_sql_string_literal(value)}"
            for key, value in properties.items()
        )
        clauses = f"{layout.clause} TBLPROPERTIES ({properties_sql})"
        if is_new and not partitions:
            self.create(name, schema, folder, clauses)
        elif (
            not is_new
            and not isinstance(layout, KeyRanges)
            and self._is_defined_as(name, schema, layout)
        ):
            create_dir(folder)
            self.spark.sql(
                f"ALTER TABLE {self.full_name(name)} SET LOCATION {_sql_string_literal(folder)}"
            )
        else:
            staging_table = generate_unique_name(f"{name}_staging")
            try:
                self.create(staging_table, schema, folder, clauses)
                self._add_partitions(staging_table, partitions)
                self._swap_in(staging_table, name)
            except BaseException:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(staging_table)}")
                raise

    def _swap_in(self, staging_table: str, name: str) -> None:
        """Rename the staging table to `name`, restoring the original table on failure."""
        if not self.exists(name):
            self._rename(staging_table, name)
            return
        backup_table = generate_unique_name(f"{name}_retired")
        self._rename(name, backup_table)
        try:
            self._rename(staging_table, name)
        except BaseException:
            self._rename(backup_table, name)
            raise
        self.spark.sql(f"DROP TABLE {self.full_name(backup_table)}")

    def _rename(self, old_name: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.full_name(old_name)} RENAME TO {self.full_name(new_name)}"
        )

    def _undo_interrupted_swaps(self) -> None:
        """Restore tables whose writer crashed between a swap's two renames, so they are not treated as missing."""
        table_names = self.names()
        for table_name in table_names:
            if (
                match := re.fullmatch("(.+)_retired_[0-9a-f]{24}", table_name)
            ) and match[1] not in table_names:
                self._rename(table_name, match[1])

    def _is_defined_as(
        self, name: str, schema: StructType, layout: TableLayout
    ) -> bool:
        """Return whether the table already has this schema and layout, so only its location must change."""
        current_layout = self.layout(name)
        schema_matches = self.table(name).schema.simpleString() == schema.simpleString()
        return (
            current_layout is not None
            and current_layout.properties == layout.properties
            and schema_matches
        )

    def _add_partitions(self, name: str, folders: Mapping[int, str]) -> None:
        if folders:
            partitions_sql = " ".join(
                f"PARTITION ({PART_COLUMN} = {partition_value:d}) LOCATION {_sql_string_literal(folder)}"
                for partition_value, folder in folders.items()
            )
            self.spark.sql(f"ALTER TABLE {self.full_name(name)} ADD {partitions_sql}")


def _get_bytes_per_range(folder: str) -> Counter:
    sizes = Counter()
    for path, size in data_files(folder).items():
        sizes[int(path.partition("/")[0].removeprefix(f"{PART_COLUMN}="))] += size
    return sizes


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
