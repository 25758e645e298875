"""Utilities for shared storage paths and for materializing intermediate results that survive executor loss."""

import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_SCHEME_PATTERN = re.compile(r"([A-Za-z][\w+.-]*):(?=/)")
# Spark skips names that start with a dot, or with an underscore unless they are partition directories.
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)(\.|_[^/=]*(/|$))")
# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Readers decode thousands of rows at once, up to a row group. API pages and payloads make such batches large.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(16 * 1024**2)}

_PROCESS_TOKEN = uuid.uuid4().hex[:12]
_DEFAULT_FILE_SYSTEMS: dict[str, str] = {}
_CLEANUP_LISTS: list[list[str]] = []


@dataclass(frozen=True)
class WriteResult:
    """Row, file and byte counts that a single write added to a directory."""

    folder: str
    n_rows: int
    n_files: int
    n_bytes: int

    @property
    def megabytes(self) -> float:
        return round(self.n_bytes / 1024**2, 2)


def generate_unique_name(prefix: str) -> str:
    """Generate a unique name whose suffix identifies the current process."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}{_PROCESS_TOKEN}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` with an explicit scheme, so that Spark and Arrow resolve it to the same location."""
    if _SCHEME_PATTERN.match(path):
        return path.rstrip("/")
    default_fs = _get_default_file_system(spark)
    if default_fs.startswith("file:"):
        return f"file://{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"{path!r} must be an absolute path on {default_fs}")
    return default_fs.rstrip("/") + path.rstrip("/")


def _get_default_file_system(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _DEFAULT_FILE_SYSTEMS:
        _DEFAULT_FILE_SYSTEMS[app_id] = spark.sql("SET fs.defaultFS").first().value
    return _DEFAULT_FILE_SYSTEMS[app_id]


def get_shared_dir(spark: SparkSession) -> str:
    """Return the fully qualified path of the configured directory that all executors can access.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    folder = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder on shared storage"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clubflow-"))
        folder = spark.sparkContext.getCheckpointDir()
    return qualify_path(spark, folder)


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/clubflow/{generate_unique_name(prefix)}"


def new_staging_path(spark: SparkSession) -> str:
    """Return a new staging path for an intermediate result."""
    folder = new_shared_path(spark, "stage")
    if _CLEANUP_LISTS:
        _CLEANUP_LISTS[-1].append(folder)
    return folder


@contextmanager
def removing_intermediate_results() -> Iterator[None]:
    """On exit, delete the intermediate results that this process staged inside the `with` block.

    A job's result may still read from them lazily, so it must also be consumed inside the block.
    """
    _CLEANUP_LISTS.append([])
    try:
        yield
    finally:
        for folder in _CLEANUP_LISTS.pop():
            remove_owned_dir(folder)


def resolve_file_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system for `uri` and the path within it."""
    scheme_match = _SCHEME_PATTERN.match(uri)
    if not scheme_match:
        return arrow_fs.LocalFileSystem(), os.path.abspath(uri)
    remainder = uri[scheme_match.end() :]
    if scheme_match[1] == "file":
        return arrow_fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    authority, _, path = remainder.removeprefix("//").partition("/")
    arrow_scheme = _ARROW_SCHEMES.get(scheme_match[1], scheme_match[1])
    fs, base_path = arrow_fs.FileSystem.from_uri(f"{arrow_scheme}://{authority}")
    return fs, f"{base_path.rstrip('/')}/{path}"


def exists(uri: str) -> bool:
    fs, path = resolve_file_system(uri)
    return fs.get_file_info(path).type != arrow_fs.FileType.NotFound


def create_dir(uri: str) -> None:
    fs, path = resolve_file_system(uri)
    fs.create_dir(path)


def remove_owned_dir(uri: str) -> None:
    """Delete a directory whose name was generated by this process. Any other path is rejected."""
    if not uri.endswith(_PROCESS_TOKEN):
        raise ValueError(f"{uri} was not made by this run")
    if exists(uri):
        fs, path = resolve_file_system(uri)
        fs.delete_dir(path)


def data_files(folder: str) -> dict[str, int]:
    """Return the sizes of the committed files under a Spark output directory, keyed by relative path."""
    fs, root = resolve_file_system(folder)
    entries = fs.get_file_info(
        arrow_fs.FileSelector(root, allow_not_found=True, recursive=True)
    )
    sizes = {
        entry.path[len(root) + 1 :]: entry.size for entry in entries if entry.is_file
    }
    return {
        path: size
        for path, size in sizes.items()
        if not _HIDDEN_PATH_PATTERN.search(path)
    }


def move_files(destinations: Mapping[str, str]) -> None:
    """Move files concurrently within one file system. If any move fails, the others are rolled back."""
    if not destinations:
        return
    fs, _ = resolve_file_system(next(iter(destinations)))
    moves = [
        (resolve_file_system(source)[1], resolve_file_system(target)[1])
        for source, target in destinations.items()
    ]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(fs.move, *move) for move in moves]
    if error := next(filter(None, (future.exception() for future in futures)), None):
        for (source, target), future in zip(moves, futures):
            if not future.exception():
                fs.move(target, source)
        raise error


def run_with_metrics(
    rows: DataFrame,
    action: Callable[[DataFrame], object],
    metrics: Mapping[str, Column],
) -> dict:
    """Run `action` on the DataFrame and return aggregate metrics observed in the same pass."""
    observation = Observation()
    action(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return observation.get


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write the DataFrame to the shared directory and read it back.

    Downstream stages then see the same rows on every retry, benefit from column pruning, and are
    planned with the actual data size instead of an estimate.
    """
    return _write_and_read(rows, new_staging_path(rows.sparkSession), partition_by)


def _write_and_read(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
        folder, partitionBy=list(partition_by) or None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def passing_folder(parent: str) -> Iterator[str]:
    """Yield a temporary directory path under `parent`, and delete anything written there on exit."""
    folder = f"{parent}/{generate_unique_name('stage')}"
    try:
        yield folder
    finally:
        remove_owned_dir(folder)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the DataFrame for the duration of a `with` block, and delete the copy on exit."""
    with passing_folder(f"{get_shared_dir(rows.sparkSession)}/clubflow") as folder:
        yield _write_and_read(rows, folder)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and return it with aggregate metrics observed in the same pass."""
    folder = new_staging_path(rows.sparkSession)
    metric_values = run_with_metrics(
        rows,
        lambda df: df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(folder),
        metrics,
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder), metric_values


def write_once(
    spark: SparkSession,
    folder: str,
    build_df: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a DataFrame under `folder` idempotently, returning the data from the first successful write.

    Each attempt writes to its own subdirectory, so partial output from an interrupted one is never read.
    """
    fs, root = resolve_file_system(folder)
    attempts = fs.get_file_info(arrow_fs.FileSelector(root, allow_not_found=True))
    for name in sorted(attempt.base_name for attempt in attempts):
        if exists(f"{folder}/{name}/_SUCCESS"):
            # An empty partitioned write leaves no data file to infer the schema from.
            has_no_files = partition_by and not data_files(f"{folder}/{name}")
            return (
                build_df().limit(0)
                if has_no_files
                else spark.read.parquet(f"{folder}/{name}")
            )
    rows = build_df()
    attempt_dir = f"{folder}/{generate_unique_name('attempt')}"
    options = {
        **_SMALL_ROW_GROUP_OPTIONS,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    rows.write.options(**options).parquet(
        attempt_dir, partitionBy=list(partition_by) or None
    )
    return spark.read.schema(rows.schema).parquet(attempt_dir)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    return spark.sql(
        f"SELECT empty.* FROM (SELECT cast(NULL AS struct<{schema}>) AS empty) LIMIT 0"
    )


def append_parquet_file(folder: str, rows: pa.Table) -> None:
    """Append one small Parquet file to a directory without a Spark job. Safe for concurrent writers."""
    fs, root = resolve_file_system(folder)
    fs.create_dir(root)
    file_name = f"{generate_unique_name('rows')}.parquet"
    # Readers skip names that start with a dot, so they never see a partially written file.
    pq.write_table(rows, f"{root}/.{file_name}", filesystem=fs)
    fs.move(f"{root}/.{file_name}", f"{root}/{file_name}")
