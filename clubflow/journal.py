"""A durable journal of calls to external systems, written incrementally by Spark tasks.

Spark keeps a task's output only if the task succeeds, so losing an executor would lose the record of
irreversible calls. Instead, each task flushes its own Parquet files every few seconds, and a retried
task starts by reading the records of its previous attempts.
"""

import time
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clubflow.storage import (
    append_parquet_file,
    data_files,
    exists,
    resolve_file_system,
    create_empty_df,
    generate_unique_name,
)
from clubflow.tasks import map_partitions

FLUSH_SECONDS = 5.0
_FLUSH_ROWS = 20_000


class TaskJournal:
    """Buffered writer and reader for a single task's journal records."""

    def __init__(self, folder: str, schema: pa.Schema):
        self._folder, self._schema = folder, schema
        self._waiting: list[tuple] = []
        self._flushed_at = time.monotonic()

    def earlier(self, *columns: str) -> Iterator[tuple]:
        """Yield the given columns of the records written by previous attempts of this task."""
        filesystem, root = resolve_file_system(self._folder)
        for file_name in data_files(self._folder):
            with filesystem.open_input_file(f"{root}/{file_name}") as stream:
                table = pq.ParquetFile(stream).read(list(columns))
            yield from zip(*(column.to_pylist() for column in table.columns))

    def record(self, entries: Iterable[tuple]) -> None:
        self._waiting.extend(entries)
        if (
            len(self._waiting) >= _FLUSH_ROWS
            or time.monotonic() - self._flushed_at >= FLUSH_SECONDS
        ):
            self.flush()

    def flush(self) -> None:
        if self._waiting:
            append_parquet_file(
                self._folder,
                pa.table(list(map(list, zip(*self._waiting))), schema=self._schema),
            )
        self._waiting, self._flushed_at = [], time.monotonic()


def run_journaled(
    rows: DataFrame,
    func: Callable[[Iterator[dict], TaskJournal], int],
    folder: str,
    schema: str,
) -> int:
    """Run `func` on each partition with a journal in `folder`, and sum the counts it returns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    run_id = generate_unique_name("run")

    def run_task(partition: Iterator[dict]) -> Iterator[tuple]:
        journal = TaskJournal(
            f"{folder}/{run_id}/task_{TaskContext.get().partitionId()}", arrow_schema
        )
        try:
            count = func(partition, journal)
        finally:
            journal.flush()
        yield (count,)

    return sum(
        count for (count,) in map_partitions(rows, run_task, "count bigint").collect()
    )


def read_journal(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all journal records. Retried calls may appear as duplicates."""
    if not exists(folder):
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
    )
