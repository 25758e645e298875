"""Feed files or a stored table to a streaming job: a callable that runs a stream and returns whether it caught up."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from clubflow.storage import data_files

MAX_BATCH_BYTES = 8 * 1024**3

StreamingJob = Callable[[DataFrame], bool]


def read_inbox_stream(
    spark: SparkSession,
    input_path: str,
    schema: StructType | str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files at a path in size-limited micro-batches, reading each once regardless of age."""
    options = {"maxBytesPerTrigger": str(batch_bytes), "maxFileAge": "36500d"}
    # The streaming file source accepts a single file only if its path is a glob pattern.
    input_path = input_path.rstrip("/")
    glob_pattern = (
        re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", input_path[:-1]) + f"[{input_path[-1]}]"
    )
    return spark.readStream.schema(schema).options(**options).parquet(glob_pattern)


def run_until_caught_up(job: StreamingJob, stream_df: DataFrame) -> None:
    while not job(stream_df):
        pass


def replay(
    df: DataFrame, key: str, input_path: str, job: StreamingJob, n_buckets: int = 3
) -> None:
    """Replay a DataFrame through a streaming job, simulating out-of-order arrival and a restart.

    Rows are bucketed by a hash of `key` and written to `input_path`, which must not exist yet. The job
    runs on the first bucket, then must resume from its checkpoint to process the rest.
    """
    bucket = pmod(xxhash64(key), lit(n_buckets))
    df.filter(bucket == 0).write.parquet(input_path)
    # Size micro-batches to fit one bucket but not two, capped at MAX_BATCH_BYTES.
    batch_bytes = min(sum(data_files(input_path).values()) * 3 // 2, MAX_BATCH_BYTES)
    stream_df = read_inbox_stream(df.sparkSession, input_path, df.schema, batch_bytes)
    run_until_caught_up(job, stream_df)
    for bucket_id in range(1, n_buckets):
        df.filter(bucket == bucket_id).write.parquet(input_path, "append")
    run_until_caught_up(job, stream_df)
