"""Jobs that send data to the CRM and to marketing and advertising systems.

The `outbox` defines the destination and where payloads and receipts are stored. Reusing an outbox
resumes its delivery. Most jobs return the sent records, parsed back from the payloads.
"""

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, count, expr, lit, struct

from clubflow.operators.batching import assign_batches, assign_byte_batches
from clubflow.operators.joins import build_lookup_table
from clubflow.operators.ordering import with_group_row_number
from clubflow.plans import resolve_run_time
from clubflow.sinks.bulk_jobs import BulkJob, deliver_bulk, parse_sent_rows
from clubflow.sinks.outbox import Destination, Outbox
from clubflow.sinks.payloads import (
    AGENT_FIELDS,
    AUDIENCE_ROWS_PER_BATCH,
    build_audience_payloads,
    build_audience_session_payloads,
    build_event_request,
    build_group_list_payloads,
    hashed_rows,
    build_item_payloads,
    build_member_payloads,
    unpack_payloads,
)
from clubflow.sinks.sequences import SequenceOutbox
from clubflow.sources.tables import read_table
from clubflow.storage import materialize, new_shared_path
from clubflow.transport import Response

CONTACT_UPSERT = BulkJob("Contact", "upsert", external_id_field="account_id")
# Per-record framing overhead added by the destination.
RECORD_OVERHEAD_BYTES = 32

_IDENTIFIER_COLUMNS = ["email", "phone"]
_HASH_COLUMN_EXPRS = ["item[0] AS email_hash", "item[1] AS phone_hash"]


def _get_or_create_outbox(outbox: Outbox | None, spark: SparkSession) -> Outbox:
    return outbox or Outbox(spark, new_shared_path(spark, "outbox"))


def crm_bulk_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    outbox: Outbox | None = None,
    job: BulkJob = CONTACT_UPSERT,
) -> DataFrame:
    """Upsert all contacts into the CRM. Rejected records are stored with the receipts."""
    contacts_df = read_table(spark, data_dir, "fan_contacts").select(
        "account_id",
        "email",
        "last_name",
        "notes",
        "lifetime_spend",
        "created_at",
        "updated_at",
    )
    chunks_df = deliver_bulk(
        _get_or_create_outbox(outbox, spark), contacts_df, "account_id", job
    )
    return parse_sent_rows(chunks_df, contacts_df.columns).selectExpr(
        "bigint(account_id) AS account_id",
        "part_no",
        "row_no",
        *contacts_df.columns[1:],
    )


def reject_retry_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    outbox: Outbox | None = None,
    job: BulkJob = CONTACT_UPSERT,
) -> DataFrame:
    """Resend current data for contacts whose latest bulk delivery failed or was not processed."""
    latest_receipt = expr(
        "max_by(struct(outcome, error_text), struct(sent_at, receipt_id)) AS latest"
    )
    rejected_df = (
        read_table(spark, data_dir, "delivery_receipts")
        .filter("destination = 'crm_bulk'")
        .groupBy("account_id")
        .agg(latest_receipt, count("*").alias("n_receipts"))
        .filter("latest.outcome IN ('failed', 'unprocessed')")
    )
    contacts_df = read_table(spark, data_dir, "fan_contacts").select(
        "account_id", "email", "last_name"
    )
    retry_df = materialize(rejected_df.join(contacts_df, "account_id"))
    chunks_df = deliver_bulk(
        _get_or_create_outbox(outbox, spark),
        retry_df.select(*contacts_df.columns),
        "account_id",
        job,
    )
    sent_df = parse_sent_rows(chunks_df, contacts_df.columns).withColumn(
        "account_id", expr("bigint(account_id)")
    )
    return sent_df.join(
        retry_df.drop("email", "last_name"), "account_id", "left"
    ).selectExpr(
        "account_id",
        "part_no",
        "latest.outcome AS last_outcome",
        "latest.error_text AS last_error",
        "n_receipts",
        "email",
        "last_name",
    )


def marketing_items_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    outbox: Outbox | None = None,
    list_key: str = "ticket_purchases",
    method: str = "insert",
) -> DataFrame:
    """Send every ticket purchase to the marketing system."""
    purchases_df = read_table(spark, data_dir, "ticket_ledger").select(
        "sale_id", "account_id", "total_price", "transaction_date"
    )
    order_by = [asc_nulls_last(name) for name in purchases_df.columns]
    payloads_df = _get_or_create_outbox(outbox, spark).deliver(
        lambda: build_item_payloads(purchases_df, order_by, list_key, method)
    )
    schema = """items array<struct<
        sale_id: bigint, account_id: bigint, total_price: decimal(18,2), transaction_date: string>>"""
    items_df = unpack_payloads(payloads_df, ["batch_no"], schema, "items")
    return items_df.selectExpr("batch_no", "row_no AS item_no", "item.*")


def member_app_delivery(
    spark: SparkSession, data_dir: str, *, outbox: Outbox | None = None
) -> DataFrame:
    """Send every contact, with their service agent, to the fan app. Returns one row per batch."""
    members_df = read_table(spark, data_dir, "fan_contacts").select(
        "account_id", "email", "first_name", "last_name", *AGENT_FIELDS
    )
    payloads_df = _get_or_create_outbox(outbox, spark).deliver(
        lambda: build_member_payloads(members_df, "account_id")
    )
    return payloads_df.selectExpr(
        "batch_no",
        "n_rows AS n_members",
        "first_key AS first_account_id",
        "last_key AS last_account_id",
        "payload",
    )


def group_list_delivery(
    spark: SparkSession, data_dir: str, *, outbox: Outbox | None = None
) -> DataFrame:
    """Send the email addresses of each group's current members to the fan app."""
    contacts_df = read_table(spark, data_dir, "fan_contacts").filter("email != ''")
    members_df = (
        read_table(spark, data_dir, "group_members")
        .filter("removed_at IS NULL")
        .select("group_name", "account_id")
        .distinct()
        .join(contacts_df.select("account_id", "email"), "account_id")
    )
    payloads_df = _get_or_create_outbox(outbox, spark).deliver(
        lambda: build_group_list_payloads(members_df, ["account_id"])
    )
    schema = "groupName string, emailAddresses array<string>"
    return unpack_payloads(
        payloads_df, ["batch_no"], schema, "emailAddresses"
    ).selectExpr(
        "groupName AS group_name", "batch_no", "row_no AS address_no", "item AS email"
    )


def audience_update_delivery(
    spark: SparkSession, data_dir: str, *, outbox: Outbox | None = None
) -> DataFrame:
    """Add current opted-in members to each audience, and remove former or non-opted-in members."""
    audience_keys = ["group_name", "action"]
    changes_df = (
        read_table(spark, data_dir, "group_members")
        .groupBy("group_name", "account_id")
        .agg(expr("bool_or(removed_at IS NULL) AS is_member"))
        .join(read_table(spark, data_dir, "fan_contacts"), "account_id")
        .withColumn("action", expr("if(is_member AND opted_in, 'add', 'remove')"))
        .select(*audience_keys, "account_id", *_IDENTIFIER_COLUMNS)
    )

    def build_payloads() -> DataFrame:
        hashed_df = hashed_rows(changes_df, _IDENTIFIER_COLUMNS)
        batched_df = assign_batches(
            hashed_df, AUDIENCE_ROWS_PER_BATCH, ["account_id"], audience_keys
        )
        return build_audience_payloads(batched_df, _IDENTIFIER_COLUMNS)

    batch_keys = [*audience_keys, "batch_no"]
    sent_df = unpack_payloads(
        _get_or_create_outbox(outbox, spark).deliver(build_payloads),
        batch_keys,
        "data array<array<string>>",
        "data",
    )
    return sent_df.selectExpr(*batch_keys, "row_no", *_HASH_COLUMN_EXPRS)


def audience_replace_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    outbox: Outbox | None = None,
    audience: str = "opted_in_fans",
    run_time: datetime | None = None,
) -> DataFrame:
    """Replace an audience with all opted-in contacts.

    The destination swaps the audience when it receives the flagged batch, so that batch is sent last.
    The session ID is the first run's timestamp and persists in the stored payloads across restarts.
    """
    run_time = resolve_run_time(run_time, outbox)
    fans_df = read_table(spark, data_dir, "fan_contacts").filter("opted_in")
    hashed_df = hashed_rows(
        fans_df.select("account_id", *_IDENTIFIER_COLUMNS), _IDENTIFIER_COLUMNS
    )
    session_id = int(run_time.timestamp())
    payloads_df = _get_or_create_outbox(outbox, spark).deliver(
        lambda: build_audience_session_payloads(
            hashed_df, _IDENTIFIER_COLUMNS, ["account_id"], audience, session_id
        ),
        last="is_last",
    )
    schema = """data array<array<string>>,
        session struct<session_id: bigint, batch_seq: bigint, last_batch_flag: boolean>"""
    return unpack_payloads(payloads_df, [], schema, "data").selectExpr(
        "session.*", "row_no", *_HASH_COLUMN_EXPRS
    )


def no_show_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    outbox: Outbox | None = None,
    audience: str = "no_shows",
) -> DataFrame:
    """Add opted-in buyers to an ad audience if they used none of their tickets for a played game."""
    scans_df = read_table(spark, data_dir, "gate_scans")
    played_games_df = read_table(spark, data_dir, "game_schedule").join(
        scans_df.select("productcode").distinct(), "productcode", "left_semi"
    )
    admissions_df = build_lookup_table(
        scans_df.filter("scan_result = 'admitted'"), ["sale_id"], n_scans=count("*")
    )
    no_shows_df = (
        read_table(spark, data_dir, "ticket_ledger")
        .filter("status = 'sold'")
        .join(played_games_df, "product_id", "left_semi")
        .join(admissions_df, "sale_id", "left")
        .groupBy("account_id", "product_id")
        .agg(count("n_scans").alias("n_used"))
        .filter("n_used = 0")
        .groupBy("account_id")
        .agg(count("*").alias("n_missed"))
    )
    contactable_df = read_table(spark, data_dir, "fan_contacts").filter(
        "opted_in AND contains(email, '@')"
    )
    fans_df = no_shows_df.join(
        contactable_df.select("account_id", "email"), "account_id"
    )
    hashed_df = hashed_rows(fans_df, ["email"], normalize=True)
    batched_df = assign_batches(hashed_df, AUDIENCE_ROWS_PER_BATCH, ["account_id"])
    additions_df = batched_df.withColumns(
        {"group_name": lit(audience), "action": lit("add")}
    )
    _get_or_create_outbox(outbox, spark).deliver(
        lambda: build_audience_payloads(additions_df, ["email"])
    )
    return batched_df.selectExpr(
        "account_id", "n_missed", "batch_no", "email AS email_hash"
    )


def refuse_without_sale_id(row: dict) -> Response:
    """Simulate the CRM offline by applying its only ticket event rule: `sale_id` is required."""
    if json.loads(row["payload"])["sale_id"] is None:
        return Response(400, b"sale_id is required")
    return Response(202)


def change_event_publish(
    spark: SparkSession, data_dir: str, *, outbox: SequenceOutbox | None = None
) -> DataFrame:
    """Publish each account's ticket changes in order, stopping at that account's first rejection."""
    outbox = outbox or SequenceOutbox(
        spark, new_shared_path(spark, "outbox"), Destination(refuse_without_sale_id)
    )
    changes_df = read_table(spark, data_dir, "ticket_updates")

    def build_payloads() -> DataFrame:
        return with_group_row_number(
            changes_df, ["account_id"], ["change_id"], "sequence_no"
        ).select(
            "change_id",
            "account_id",
            "sequence_no",
            expr("nvl('account ' || account_id, 'no account') AS sequence"),
            expr("'change ' || change_id AS payload_id"),
            *build_event_request(struct(*changes_df.columns)),
        )

    return outbox.publish(build_payloads).select(
        "change_id", "account_id", "sequence_no", "state"
    )


def byte_capped_batches(
    spark: SparkSession, data_dir: str, *, max_bytes: int = 65_536
) -> DataFrame:
    """Batch contacts in account order for a destination with a byte limit rather than a row limit."""
    text_bytes_expr = "octet_length(concat_ws('', email, first_name, last_name, notes))"
    record_sizes_df = read_table(spark, data_dir, "fan_contacts").selectExpr(
        "account_id", f"{RECORD_OVERHEAD_BYTES}L + {text_bytes_expr} AS record_bytes"
    )
    return assign_byte_batches(
        record_sizes_df, "record_bytes", max_bytes, ["account_id"]
    ).selectExpr(
        "account_id",
        "record_bytes",
        f"record_bytes > {max_bytes:d} AS is_oversize",
        "batch_no",
    )
