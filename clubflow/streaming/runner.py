"""Run a streaming query as a scheduled job that resumes from its checkpoint and has a time budget."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clubflow.session import session_settings

TIME_BUDGET_SECONDS = 300

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Keep state on disk in RocksDB, and checkpoint only the changes from each micro-batch.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    time_budget_seconds: float = TIME_BUDGET_SECONDS,
) -> bool:
    """Process the data that has arrived since the last run, and return whether the query caught up.

    A micro-batch's offsets are committed only after its sink has finished. When the time budget expires,
    the in-flight micro-batch completes before the query stops, so every run makes progress.
    """
    # State store partitions are never coalesced, so Spark's default of 200 suits few clusters.
    n_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with session_settings(
        spark, {**_STATE_STORE_CONFIG, _SHUFFLE_PARTITIONS_KEY: n_partitions}
    ):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    try:
        if query.awaitTermination(max(time_budget_seconds, 0.001)):
            return True
        batch_id_at_deadline = _get_last_batch_id(query)
        while _get_last_batch_id(query) == batch_id_at_deadline:
            if query.awaitTermination(0.05):
                return True
        return False
    finally:
        query.stop()


def _get_last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return progress and progress["batchId"]
