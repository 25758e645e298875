"""Streaming jobs.

Each job has two entry points. The first, called by a scheduler, processes a stream within a time budget
and returns whether it caught up. The second runs until caught up and returns the result. Given an `inbox`
or a `warehouse`, it streams Parquet files in place from the inbox, falling back to its input table, and
later calls with the same warehouse read only new data. Given neither, it runs a simulation: it replays
the input table in a scratch warehouse, out of order and with a restart partway through.

Rows may arrive out of order and arbitrarily late, so no watermarks are used. Every sink is idempotent
when a micro-batch is replayed.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    from_json,
    inline,
    lit,
    window,
)

from clubflow.functions.values import sum_money
from clubflow.operators.merge import get_latest_per_key
from clubflow.plans.file_ingest import PARKING_COLUMNS, PARKING_FORMAT
from clubflow.plans.game_reports import admissions, milestone_time
from clubflow.plans.ticket_feeds import apply_changes
from clubflow.session import run_concurrently
from clubflow.sinks.outbox import Destination, Outbox
from clubflow.sinks.payloads import build_event_request
from clubflow.sinks.warehouse import Warehouse
from clubflow.sources.csv_files import read_csv_records
from clubflow.sources.csv_splits import BLOCK_BYTES, split_large_contents
from clubflow.sources.tables import SCHEMAS, read_table, table_path
from clubflow.sources.ticket_pages import (
    PAGINATION_KEYS,
    parse_ticket_pages,
    ticket_records,
    get_invalid_pages,
)
from clubflow.storage import materialized
from clubflow.streaming.replay import run_until_caught_up, read_inbox_stream, replay
from clubflow.streaming.runner import TIME_BUDGET_SECONDS, run_stream

EVENT_SCHEMA = """
    event_id string, action string, sale_id bigint, account_id bigint, total_price decimal(18,2),
    transaction_date string
"""
_IS_PARKING_EXPORT = "startswith(file_path, 'parking/') AND endswith(file_path, '.csv')"


def _run_stream_job(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[..., bool],
    warehouse: Warehouse | None,
    inbox: str | None,
    wanted: str = "true",
) -> Warehouse:
    """Run a streaming job until it catches up, and return the warehouse it wrote to."""
    target_warehouse = warehouse or Warehouse.scratch(spark)
    job = partial(job, warehouse=target_warehouse)
    if warehouse or inbox:
        run_until_caught_up(
            job,
            read_inbox_stream(
                spark, inbox or table_path(data_dir, table), SCHEMAS[table]
            ),
        )
    else:
        source_df = read_table(spark, data_dir, table).filter(wanted)
        replay(source_df, source_df.columns[0], target_warehouse.folder("inbox"), job)
    return target_warehouse


def _run(
    rows: DataFrame,
    store: Callable[[DataFrame, int], object],
    warehouse: Warehouse,
    name: str,
    time_budget_seconds: float,
) -> bool:
    writer = rows.writeStream.outputMode("update").foreachBatch(store)
    checkpoint_dir = warehouse.folder(f"{name}/checkpoint")
    return run_stream(warehouse.spark, writer, checkpoint_dir, time_budget_seconds)


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def land_ticket_records(
    pages: DataFrame,
    warehouse: Warehouse,
    time_budget_seconds: float = TIME_BUDGET_SECONDS,
) -> bool:
    """Append the full records from a stream of ticketing pages to `ticket_records`."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _cached(batch_df) as parsed_pages:
            records = ticket_records(
                parsed_pages, {"id": "bigint"}, [*PAGINATION_KEYS, "page_id", "cursor"]
            )
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.append_once("ticket_records", records, batch_id),
                lambda: warehouse.append_once(
                    "ticket_records_rejects", get_invalid_pages(parsed_pages), batch_id
                ),
            )

    return _run(
        parse_ticket_pages(pages),
        write_batch,
        warehouse,
        "ticket_records",
        time_budget_seconds,
    )


def ticket_cursor_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    inbox: str | None = None,
    time_budget_seconds: float = TIME_BUDGET_SECONDS,
) -> DataFrame:
    """Ingest the records of all ticketing feeds exactly once, each with its page's next cursor."""
    job = partial(land_ticket_records, time_budget_seconds=time_budget_seconds)
    warehouse = _run_stream_job(spark, data_dir, "ticket_pages", job, warehouse, inbox)
    return warehouse.table("ticket_records").selectExpr(
        *PAGINATION_KEYS, "page_id", "record_no", "id", "cursor AS next_cursor"
    )


def keep_tickets_current(
    changes: DataFrame,
    warehouse: Warehouse,
    ledger: DataFrame,
    time_budget_seconds: float = TIME_BUDGET_SECONDS,
) -> bool:
    """Apply a change stream to `tickets`, which is initialized from the ledger.

    The streaming state holds the latest change per ticket, including tombstones. Each micro-batch
    therefore applies only the latest changes seen so far, and is idempotent.
    """
    latest_changes = get_latest_per_key(
        changes.filter("sale_id IS NOT NULL"),
        ["sale_id"],
        ["transaction_date", "change_id"],
    )
    # Changes with a null sale_id bypass the stateful aggregation and are quarantined by the sink.
    latest_changes = latest_changes.unionByName(changes.filter("sale_id IS NULL"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as batch_changes:
            null_key_df = batch_changes.filter("sale_id IS NULL")
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.append_once("tickets_rejects", null_key_df, batch_id),
                lambda: apply_changes(
                    warehouse, batch_changes.filter("sale_id IS NOT NULL"), ledger
                ),
            )

    return _run(latest_changes, write_batch, warehouse, "tickets", time_budget_seconds)


def ticket_stream_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Return the ticket table after applying a change stream with late rows, tombstones and replays."""
    job = partial(
        keep_tickets_current, ledger=read_table(spark, data_dir, "ticket_ledger")
    )
    return _run_stream_job(
        spark, data_dir, "ticket_updates", job, warehouse, inbox
    ).table("tickets")


def load_parking_files(
    files: DataFrame,
    warehouse: Warehouse,
    time_budget_seconds: float = TIME_BUDGET_SECONDS,
    block_bytes: int = BLOCK_BYTES,
) -> bool:
    """Load parking exports from a file stream, skipping files already in `parking_register`.

    Files larger than `block_bytes` are split and parsed by multiple tasks.
    """

    def write_batch(new_files: DataFrame, batch_id: int) -> None:
        if warehouse.exists("parking_register"):
            new_files = new_files.join(
                warehouse.table("parking_register"), "file_path", "left_anti"
            )
        with (
            split_large_contents(new_files, PARKING_FORMAT, block_bytes) as splits,
            _cached(
                read_csv_records(splits, PARKING_COLUMNS, PARKING_FORMAT)
            ) as records,
        ):
            valid_df = records.filter("problem IS NULL").drop("problem", "raw_fields")
            rejected_df = records.filter("problem IS NOT NULL").select(
                "file_path", "problem", "raw_fields"
            )
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.append_once("parking_arrivals", valid_df, batch_id),
                lambda: warehouse.append_once(
                    "parking_arrivals_rejects", rejected_df, batch_id
                ),
            )
            warehouse.append_once(
                "parking_register",
                _build_load_register_entries(new_files, records),
                batch_id,
            )

    exports = files.filter(_IS_PARKING_EXPORT)
    return _run(
        exports.select("file_path", "content"),
        write_batch,
        warehouse,
        "parking",
        time_budget_seconds,
    )


def _build_load_register_entries(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row of load statistics per file, including files with no records."""
    return (
        records.selectExpr("file_path", "problem IS NULL AS is_loaded", "amount")
        .unionByName(files.select("file_path"), allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            expr("count_if(is_loaded) AS n_loaded"),
            expr("count_if(NOT is_loaded) AS n_rejected"),
            sum_money("amount").alias("total_amount"),
        )
    )


def drop_folder_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Ingest all parking files and return the load register, with loaded and rejected counts per file."""
    warehouse = _run_stream_job(
        spark,
        data_dir,
        "drop_files",
        load_parking_files,
        warehouse,
        inbox,
        _IS_PARKING_EXPORT,
    )
    return warehouse.table("parking_register")


def publish_change_events(
    changes: DataFrame,
    warehouse: Warehouse,
    destination: Destination = Destination(),
    time_budget_seconds: float = TIME_BUDGET_SECONDS,
) -> bool:
    """Write a stream of ticket changes to `event_outbox` as events, and send them to the destination.

    Event IDs are derived only from the change, so redelivered changes are deduplicated. If the
    destination rejects an event, the run fails and the next run retries only the unsent events.
    """
    event = expr(
        """struct('ticket-' || change_id AS event_id, if(is_deleted, 'delete', 'upsert') AS action,
                  sale_id, account_id, total_price, transaction_date)"""
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_changes = batch_df.filter("sale_id IS NOT NULL").distinct()
        if warehouse.exists("event_outbox"):
            # This filter enables data skipping: file statistics prune outbox data older than the batch.
            min_change_id = batch_df.agg(F.min("change_id")).first()[0]
            existing_events = warehouse.table("event_outbox").filter(
                col("change_id") >= lit(min_change_id)
            )
            new_changes = new_changes.join(existing_events, "change_id", "left_anti")
        events = new_changes.select(
            "change_id",
            event["event_id"].alias("payload_id"),
            *build_event_request(event),
        )
        payloads, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.append_once("event_outbox", events, batch_id),
            lambda: warehouse.append_once(
                "event_rejects", batch_df.filter("sale_id IS NULL"), batch_id
            ),
        )
        outbox = Outbox(
            warehouse.spark, warehouse.folder(f"events/batch_{batch_id}"), destination
        )
        outbox.raise_if_failed(outbox.send(payloads))

    return _run(changes, write_batch, warehouse, "events", time_budget_seconds)


def change_event_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    inbox: str | None = None,
    destination: Destination = Destination(),
) -> DataFrame:
    """Publish every ticket change as an event, and return the events stored in the outbox."""
    job = partial(publish_change_events, destination=destination)
    warehouse = _run_stream_job(
        spark, data_dir, "ticket_updates", job, warehouse, inbox
    )
    return warehouse.table("event_outbox").select(
        inline(array(from_json("payload", EVENT_SCHEMA)))
    )


def count_admissions(
    scans: DataFrame,
    warehouse: Warehouse,
    games: DataFrame,
    time_budget_seconds: float = TIME_BUDGET_SECONDS,
) -> bool:
    """Aggregate a stream of scans into `admission_counts`, per game and 15-minute window.

    Each micro-batch contains the updated totals for the windows that changed, not increments.
    """
    counts = (
        admissions(scans)
        .join(games, "productcode")
        .filter(col("scanned_at") <= milestone_time("last_turnstile"))
        .dropDuplicates(["scan_id", "product_id"])
        .groupBy("product_id", window("scanned_at", "15 minutes"))
        .agg(count("*").alias("n_admitted"))
        .selectExpr("product_id", "window.start AS quarter_start", "n_admitted")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as updated_counts:
            warehouse.upsert(
                "admission_counts", updated_counts, ["product_id", "quarter_start"]
            )

    return _run(counts, write_batch, warehouse, "admission_counts", time_budget_seconds)


def gate_scan_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Return admissions per game and 15-minute window, with a running total."""
    job = partial(count_admissions, games=read_table(spark, data_dir, "game_schedule"))
    warehouse = _run_stream_job(spark, data_dir, "gate_scans", job, warehouse, inbox)
    running_total = F.sum("n_admitted").over(
        Window.partitionBy("product_id").orderBy("quarter_start")
    )
    return warehouse.table("admission_counts").withColumn(
        "running_total", running_total
    )
