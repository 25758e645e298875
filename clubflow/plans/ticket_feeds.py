"""Batch jobs that process the ticketing service's change feeds."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    lit,
    transform_values,
    when,
)

from clubflow.functions.times import truncate_iso_to_seconds
from clubflow.functions.values import MONEY, sum_money
from clubflow.operators.columns import (
    LOAD_TIMESTAMP_COLUMN,
    rename_reserved,
    require_valid_column_names,
)
from clubflow.operators.joins import build_lookup_table
from clubflow.operators.merge import (
    delete_matching_keys,
    get_latest_per_key,
    filter_new_rows,
    upsert,
)
from clubflow.operators.nested import explode_records, map_to_columns
from clubflow.operators.validation import Model, not_null_checks
from clubflow.plans import resolve_run_time
from clubflow.session import run_concurrently
from clubflow.sinks.layout import KeyRanges
from clubflow.sinks.warehouse import Warehouse
from clubflow.sources.tables import TICKET_COLUMNS, read_table
from clubflow.sources.ticket_pages import (
    PAGINATION_KEYS,
    build_field_map,
    get_latest_responses,
    filter_by_endpoints,
    parse_ticket_pages,
    ticket_records,
    get_invalid_pages,
    with_normalized_fields,
)
from clubflow.storage import WriteResult, materialize

TICKETS = Model(TICKET_COLUMNS)
BY_SALE_ID = KeyRanges("sale_id")
SALE_FIELDS = {
    **{
        "id" if name == "sale_id" else name: data_type
        for name, data_type in TICKET_COLUMNS.items()
    },
    "is_deleted": "boolean",
}
PAYMENT_FIELDS = {
    "id": "bigint",
    "sale_id": "bigint",
    "method": "string",
    "event_datetime_utc": "timestamp_ntz",
    "datetime_utc": "timestamp_ntz",
    "debit_amt": MONEY,
    "credit_amt": MONEY,
    "credit_applied_amnt": MONEY,
    "debit_commissions_amount": MONEY,
}
ACCOUNT_FIELDS = {
    "id": "bigint",
    "name": "string",
    "email": "string",
    "language": "string",
    "creation_datetime": "timestamp_ntz",
    "account_linked_at": "timestamp_ntz",
}
# Feeds with no declared schema, mapped to the timestamp field (if any) to truncate to seconds.
OTHER_FEEDS = {
    "installments": "execution_date",
    "manifests": "creation_datetime",
    "products": "creation_date",
    "attendance": None,
    "attribution": None,
    "pricing": None,
}

_PLACE = {"page_id": "bigint", "record_no": "int"}
SALE_CHANGES = Model(
    {**TICKET_COLUMNS, "is_deleted": "boolean", **_PLACE}, not_null_checks("sale_id")
)
CHANGE_ORDER = ["transaction_date", *_PLACE]
_ACCOUNTS = Model(
    {
        "id": "bigint",
        **_PLACE,
        "name": "string",
        "email": "string",
        "language_column": "string",
        "creation_datetime": "timestamp_ntz",
        "account_linked_at": "timestamp_ntz",
    },
    not_null_checks("id", "page_id"),
)


def _read_ticket_pages(
    spark: SparkSession, data_dir: str, *endpoints: str
) -> DataFrame:
    return filter_by_endpoints(read_table(spark, data_dir, "ticket_pages"), *endpoints)


def parse_sale_records(parsed_pages: DataFrame) -> DataFrame:
    return ticket_records(parsed_pages, SALE_FIELDS).withColumnRenamed("id", "sale_id")


def ticket_sales_sync(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply inserts, updates and deletes from the sales feed to the ticket table.

    The table is initialized from the ledger. Each run reads only unprocessed pages and compares their
    records with each ticket's latest known change, so a late-arriving record cannot overwrite a newer
    one or restore a deleted ticket. Pages and their cursors are marked as processed last, so an
    interrupted run can be retried idempotently.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    with warehouse.audit.operation("upsert", table="tickets") as outcome:
        pages = _read_ticket_pages(spark, data_dir, "sales")
        if warehouse.exists("sales_cursors"):
            pages = filter_new_rows(pages, warehouse.table("sales_cursors"), "page_id")
        parsed_pages = materialize(parse_ticket_pages(pages))
        records = parse_sale_records(parsed_pages)
        latest_changes, _ = run_concurrently(
            spark,
            lambda: _upsert_latest(
                warehouse,
                "sales_changes",
                SALE_CHANGES,
                records,
                "sale_id",
                CHANGE_ORDER,
            ),
            lambda: quarantine(warehouse, "sales", parsed_pages, records, "sale_id"),
        )
        outcome.written = apply_changes(
            warehouse, latest_changes, read_table(spark, data_dir, "ticket_ledger")
        )
        outcome.n_rows = outcome.written.n_rows
        processed_pages = parsed_pages.selectExpr(
            *PAGINATION_KEYS, "page_id", "nvl2(reason, NULL, cursor) AS cursor"
        )
        warehouse.append("sales_cursors", processed_pages)
    return warehouse.table("tickets")


def _upsert_latest(
    warehouse: Warehouse,
    name: str,
    model: Model,
    records: DataFrame,
    key: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Upsert the latest record per key unless the table has a newer one. Return the current rows for those keys."""
    incoming_df = get_latest_per_key(
        model.project(records.filter(col(key).isNotNull())), [key], order_by
    )
    if not warehouse.exists(name):
        warehouse.replace(name, incoming_df, model, KeyRanges(key))
        return warehouse.table(name)
    incoming_df = materialize(incoming_df)
    candidates_df = incoming_df.union(warehouse.rows_with_keys(name, incoming_df, key))
    latest_df = model.checked_copy(get_latest_per_key(candidates_df, [key], order_by))
    warehouse.upsert(name, latest_df, [key])
    return latest_df


def quarantine(
    warehouse: Warehouse,
    feed: str,
    parsed_pages: DataFrame,
    records: DataFrame,
    key: str,
) -> None:
    """Idempotently write invalid pages and records with a null key to the feed's reject tables."""
    null_key_df = records.filter(col(key).isNull()).selectExpr(
        *_PLACE, "record", "'no_id' AS reason"
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append_missing(
            f"{feed}_rejected_pages", get_invalid_pages(parsed_pages), ["page_id"]
        ),
        lambda: warehouse.append_missing(
            f"{feed}_rejected_records", null_key_df, ["page_id"]
        ),
    )


def apply_changes(
    warehouse: Warehouse, changes: DataFrame, ledger: DataFrame
) -> WriteResult:
    """Upsert changes into `tickets`, which is initialized from the ledger. Tombstones delete their tickets."""
    return warehouse.upsert(
        "tickets",
        changes,
        ["sale_id"],
        col("is_deleted"),
        TICKETS,
        initial=ledger,
        layout=BY_SALE_ID,
    )


def ticket_revenue_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket counts and revenue by status after applying the sales feed to the ledger."""
    records = parse_sale_records(
        parse_ticket_pages(_read_ticket_pages(spark, data_dir, "sales"))
    )
    changes = SALE_CHANGES.project(records.filter("sale_id IS NOT NULL"))
    latest_changes = SALE_CHANGES.checked_copy(
        get_latest_per_key(changes, ["sale_id"], CHANGE_ORDER)
    )
    ledger = read_table(spark, data_dir, "ticket_ledger")
    return (
        upsert(ledger, latest_changes, ["sale_id"], col("is_deleted"))
        .groupBy("status")
        .agg(
            count("*").alias("n_sales"),
            (sum_money("total_price") * 100).cast("bigint").alias("revenue_cents"),
        )
    )


def _load_incremental(
    pages: DataFrame,
    name: str,
    fields: Mapping[str, str],
    warehouse: Warehouse,
    run_time: datetime,
) -> DataFrame:
    """Append records from pages not yet loaded, and delete records from superseded pages."""
    model = Model(
        {"box_office": "string", **_PLACE, **fields}, not_null_checks(*_PLACE)
    )
    parsed_pages = materialize(parse_ticket_pages(pages))
    responses = get_latest_responses(parsed_pages)
    if warehouse.exists(name):
        superseded_ids = delete_matching_keys(
            parsed_pages.filter("reason IS NULL").select("page_id"),
            responses,
            ["page_id"],
        )
        stale_ids = materialize(
            superseded_ids.join(
                build_lookup_table(warehouse.table(name), ["page_id"]), "page_id"
            )
        )
        if not stale_ids.isEmpty():
            warehouse.upsert(name, stale_ids, ["page_id"], tombstone=lit(True))
        responses = delete_matching_keys(responses, warehouse.table(name), ["page_id"])
    records = ticket_records(responses, fields, ["box_office", "page_id"])
    loaded_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.load(name, records, model, append=True, run_time=run_time),
        lambda: warehouse.append_missing(
            f"{name}_rejected_pages", get_invalid_pages(parsed_pages), ["page_id"]
        ),
    )
    return loaded_df.drop(LOAD_TIMESTAMP_COLUMN)


def ticket_sales_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load all sales feed records, normalizing field names, prices and timestamps."""
    run_time = resolve_run_time(run_time, warehouse)
    warehouse = warehouse or Warehouse.scratch(spark)
    pages = _read_ticket_pages(spark, data_dir, "sales")
    return _load_incremental(pages, "ticket_sales", SALE_FIELDS, warehouse, run_time)


def ticket_payments_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load all payments feed records, normalizing amounts and timestamps."""
    run_time = resolve_run_time(run_time, warehouse)
    warehouse = warehouse or Warehouse.scratch(spark)
    pages = _read_ticket_pages(spark, data_dir, "payments")
    return _load_incremental(
        pages, "ticket_payments", PAYMENT_FIELDS, warehouse, run_time
    )


def ticket_accounts_sync(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest record for each ticketing account, replacing the entire row."""
    warehouse = warehouse or Warehouse.scratch(spark)
    parsed_pages = materialize(
        parse_ticket_pages(_read_ticket_pages(spark, data_dir, "clients"))
    )
    records = require_valid_column_names(
        rename_reserved(ticket_records(parsed_pages, ACCOUNT_FIELDS))
    )
    run_concurrently(
        spark,
        lambda: _upsert_latest(
            warehouse, "ticket_accounts", _ACCOUNTS, records, "id", list(_PLACE)
        ),
        lambda: quarantine(warehouse, "accounts", parsed_pages, records, "id"),
    )
    return warehouse.table("ticket_accounts").drop("record_no")


def ticket_other_feeds_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    endpoints: Sequence[str] = tuple(OTHER_FEEDS),
) -> DataFrame:
    """Load each feed with no declared schema into its own table, with one column per discovered field.

    Returns all feeds in long format (one row per field), which distinguishes null from missing fields.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    parsed_pages = materialize(
        parse_ticket_pages(_read_ticket_pages(spark, data_dir, *endpoints))
    )
    timestamp_fields = [
        f"{endpoint}.{name}" for endpoint, name in OTHER_FEEDS.items() if name
    ]

    def truncate_timestamp(name: Column, value: Column) -> Column:
        return when(
            concat_ws(".", "endpoint", name).isin(timestamp_fields),
            truncate_iso_to_seconds(value),
        ).otherwise(value)

    fields = transform_values(build_field_map(), truncate_timestamp)
    responses = get_latest_responses(parsed_pages).select(
        "endpoint", "page_id", "records"
    )
    records = materialize(
        with_normalized_fields(explode_records(responses)).select(
            "endpoint", *_PLACE, fields.alias("fields")
        ),
        partition_by=["endpoint"],
    )

    def write_endpoint_table(endpoint: str) -> None:
        endpoint_records = records.filter(col("endpoint") == endpoint).drop("endpoint")
        warehouse.replace(
            f"ticket_{endpoint}", map_to_columns(endpoint_records, "fields")[0]
        )

    run_concurrently(
        spark,
        lambda: warehouse.append_missing(
            "other_rejected_pages", get_invalid_pages(parsed_pages), ["page_id"]
        ),
        *(partial(write_endpoint_table, endpoint) for endpoint in endpoints),
    )
    return records.select(
        "endpoint", *_PLACE, explode("fields").alias("field_name", "field_value")
    )


def ticket_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile paid and billed amounts for each ticket in the payments feed."""
    records = ticket_records(
        parse_ticket_pages(_read_ticket_pages(spark, data_dir, "payments")),
        PAYMENT_FIELDS,
    )
    payments = records.filter("id IS NOT NULL").selectExpr(
        "id", *_PLACE, "sale_id", "nvl(credit_amt, 0) - nvl(debit_amt, 0) AS net"
    )
    paid_df = (
        get_latest_per_key(payments, ["id"], list(_PLACE))
        .filter("sale_id IS NOT NULL")
        .groupBy("sale_id")
        .agg(count("*").alias("n_payments"), sum_money("net").alias("paid"))
    )
    ledger = read_table(spark, data_dir, "ticket_ledger")
    billed_df = ledger.groupBy("sale_id").agg(F.max("total_price").alias("billed"))
    return paid_df.join(billed_df, "sale_id", "left").selectExpr(
        "*",
        """CASE WHEN billed IS NULL THEN 'unbilled' WHEN paid = billed THEN 'settled'
                WHEN paid < billed THEN 'underpaid' ELSE 'overpaid' END AS state""",
    )
