"""List and read directories of files as DataFrames.

A file table has a relative `file_path` and either the file's `content` or its `uri`, optionally with the
`byte_ranges` to read. Spark's built-in file sources are not used to build one: they skip empty files
and names that start with a dot or an underscore, and they hold the entire listing on the driver.
"""

import io
from collections import deque
from collections.abc import Callable, Collection, Iterable, Iterator
from typing import BinaryIO

from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    substring_index,
)
from pyspark.sql.types import StructType

from clubflow.operators.columns import union_by_name
from clubflow.storage import (
    exists,
    resolve_file_system,
    materialize_with_metrics,
    qualify_path,
)
from clubflow.tasks import map_partitions

ENTRIES_PER_TASK = 20_000

_TASK_BYTES = 128 * 1024**2
# Opening a file costs about as much as reading this many bytes of it.
_OPEN_COST_BYTES = 64 * 1024


def list_files(
    spark: SparkSession,
    root: str,
    below: str = "",
    skip: Collection[str] = (),
    entries_per_task: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """List the `file_path`, `n_bytes` and `uri` of every file under `root`, without opening any.

    `below` restricts the listing to one subdirectory, which need not exist. Paths that contain any of
    the `skip` substrings are excluded, and matching directories are not traversed.

    Once a task has listed `entries_per_task` entries, it defers its unvisited directories to the next
    round of tasks, so a large tree is listed in parallel. The result is partitioned for reading the files.
    """
    root = qualify_path(spark, root)
    if not exists(root):
        raise FileNotFoundError(root)

    def walk_dirs(rows: Iterator[dict]) -> Iterator[tuple]:
        fs, base_path = resolve_file_system(root)
        pending_dirs = deque(row["file_path"] for row in rows)
        n_entries = 0
        while pending_dirs and n_entries < entries_per_task:
            directory = pending_dirs.popleft()
            selector = arrow_fs.FileSelector(
                f"{base_path}/{directory}", allow_not_found=True
            )
            for entry in fs.get_file_info(selector):
                n_entries += 1
                path = directory + entry.base_name
                if any(substring in path for substring in skip):
                    continue
                if entry.type == arrow_fs.FileType.Directory:
                    pending_dirs.append(path + "/")
                elif entry.is_file:
                    yield path, entry.size
        yield from ((directory, None) for directory in pending_dirs)

    n_cores = spark.sparkContext.defaultParallelism
    start_dir = below.strip("/") + "/" if below else ""
    dirs_df = spark.range(1, numPartitions=1).select(lit(start_dir).alias("file_path"))
    listing_dfs, read_cost = [], 0
    while True:
        entries_df, metrics = materialize_with_metrics(
            map_partitions(dirs_df, walk_dirs, "file_path string, n_bytes bigint"),
            n_folders=expr("count_if(n_bytes IS NULL)"),
            weight=estimate_read_cost(),
        )
        listing_dfs.append(entries_df.filter("n_bytes IS NOT NULL"))
        read_cost += metrics["weight"]
        if not metrics["n_folders"]:
            break
        n_tasks = max(n_cores, metrics["n_folders"] // entries_per_task)
        dirs_df = entries_df.filter("n_bytes IS NULL").repartition(n_tasks, "file_path")
    files_df = repartition_by_file_size(union_by_name(listing_dfs), read_cost)
    return files_df.withColumn("uri", concat(lit(root + "/"), "file_path"))


def estimate_read_cost() -> Column:
    """Return an aggregate that estimates the cost of reading the listed files, in bytes."""
    return expr(f"coalesce(sum(n_bytes + {_OPEN_COST_BYTES}), 0)")


def repartition_by_file_size(
    files_df: DataFrame, read_cost: int, *extra_keys: str
) -> DataFrame:
    """Repartition a listing based on the total size of its files, not the much smaller listing itself."""
    n_cores = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.repartition(
        max(n_cores, read_cost // _TASK_BYTES), "file_path", *extra_keys
    )


def open_file(file: dict) -> BinaryIO:
    """Open one row of a file table as a seekable binary stream."""
    if "content" in file:
        return io.BytesIO(file["content"] or b"")
    fs, path = resolve_file_system(file["uri"])
    if not file.get("byte_ranges"):
        return fs.open_input_file(path)
    with fs.open_input_file(path) as stream:
        return io.BytesIO(
            b"".join(
                stream.read_at(end - start, start) for start, end in file["byte_ranges"]
            )
        )


def passthrough_schema(files_df: DataFrame) -> StructType:
    """Return the schema of the file table columns that are copied to every row read from a file."""
    return StructType(
        [
            field
            for field in files_df.schema
            if field.name not in ("uri", "byte_ranges", "content")
        ]
    )


def flat_map_files(
    files_df: DataFrame, parse: Callable[[BinaryIO], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `parse` to each file and return its rows, prefixed with the file's passthrough columns."""
    passthrough_fields = passthrough_schema(files_df)
    passthrough_names = passthrough_fields.names

    def read_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for file in rows:
            passthrough_values = tuple(file[name] for name in passthrough_names)
            with open_file(file) as stream:
                yield from (passthrough_values + values for values in parse(stream))

    return map_partitions(
        files_df,
        read_partition,
        StructType([*passthrough_fields, *StructType.fromDDL(schema)]),
    )


def read_bytes(files_df: DataFrame) -> DataFrame:
    """Read each file into one row with a binary `content` column."""
    return flat_map_files(files_df, lambda stream: [(stream.read(),)], "content binary")


def read_texts(files_df: DataFrame) -> DataFrame:
    """Read each file into one row with a UTF-8 `text` column. Invalid bytes become U+FFFD."""
    text = make_valid_utf8(col("content").cast("string"))
    return read_bytes(files_df).withColumn("text", text).drop("content")


def describe_files(files_df: DataFrame) -> DataFrame:
    """Return each file's name, extension, size and top-level directory. Leading dots do not start an extension."""
    file_name = substring_index("file_path", "/", -1)
    return files_df.select(
        "file_path",
        file_name.alias("file_name"),
        regexp_extract(file_name, r"(?s)\A\.*+.*\.([^.]*)\z", 1).alias("file_type"),
        col("n_bytes").alias("file_size_bytes"),
        (col("n_bytes") / 1024**3).alias("file_size_gb"),
        regexp_extract("file_path", r"\A([^/]*)/", 1).alias("top_level_directory"),
    )


def compute_folder_sizes(files_df: DataFrame) -> DataFrame:
    """Compute the recursive file count and total size of every directory.

    Files are pre-aggregated by parent directory, so only directory rows are exploded per ancestor.
    """
    return (
        files_df.filter("contains(file_path, '/')")
        .groupBy(regexp_replace("file_path", r"/[^/]*\z", "").alias("parent"))
        .agg(count("*").alias("n_files"), F.sum("n_bytes").alias("n_bytes"))
        .selectExpr("*", "explode(sequence(1, size(split(parent, '/')))) AS depth")
        .groupBy(expr("substring_index(parent, '/', depth) AS folder"))
        .agg(F.sum("n_files").alias("n_files"), F.sum("n_bytes").alias("total_bytes"))
        .withColumn(
            "total_mb", expr("cast(bround(total_bytes / 1048576, 2) AS decimal(18,2))")
        )
    )
