"""Run Python code on executors for transformations that have no built-in Spark function."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_BATCH_ROWS = 8192
_MAX_BATCH_BYTES = 16 * 1024**2


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[tuple]],
    schema: str | StructType,
) -> DataFrame:
    """Stream each partition through `func`, which yields tuples in the column order of `schema`.

    Rows are transferred in Arrow batches bounded by row count and byte size, so neither a partition
    nor its output has to fit in memory.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    variable_width_indices = [
        index
        for index, field in enumerate(arrow_schema)
        if pa.types.is_string(field.type) or pa.types.is_binary(field.type)
    ]

    def to_record_batch(results: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*results)], schema=arrow_schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, batch_size = [], 0
        for result in func(row for batch in batches for row in batch.to_pylist()):
            results.append(result)
            for index in variable_width_indices:
                batch_size += len(result[index] or "")
            if len(results) >= _MAX_BATCH_ROWS or batch_size >= _MAX_BATCH_BYTES:
                yield to_record_batch(results)
                results, batch_size = [], 0
        if results:
            yield to_record_batch(results)

    return df.mapInArrow(process_partition, schema)
