"""Jobs that load, merge, query and maintain warehouse tables."""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clubflow.functions.values import MONEY, MONEY_TOTAL
from clubflow.operators.columns import blanks_to_null, require_valid_column_names
from clubflow.operators.merge import filter_since_watermark
from clubflow.operators.validation import Model, not_null_checks
from clubflow.plans import resolve_run_time
from clubflow.plans.ticket_feeds import BY_SALE_ID, TICKETS
from clubflow.sinks.exports import export_csv
from clubflow.sinks.layout import Distribution, with_storage_position
from clubflow.sinks.warehouse import Warehouse
from clubflow.sources.csv_files import read_standard_csv
from clubflow.sources.tables import read_table, table_path
from clubflow.storage import materialize, generate_unique_name

CONTACTS_MODEL = Model(
    {
        "account_id": "bigint",
        "last_name": "string",
        "first_name": "string",
        "email": "string",
        "nickname": "string",
        "postal_code": "string",
        "tier": "string",
        "notes": "string",
        "lifetime_spend": MONEY,
        "created_at": "timestamp_ntz",
    },
    checks=not_null_checks("account_id"),
    unique={"account_id_unique": ["account_id"]},
    optional=["nickname"],
)

# Maps the aliases used in SQL queries to input table names.
_INPUT_TABLES = {
    "ledger": "ticket_ledger",
    "games": "game_schedule",
    "fans": "fan_contacts",
    "scans": "gate_scans",
}

SALES_BY_PRODUCT_QUERY = """
    SELECT product_id, status, full_opponent, season, n_tickets, n_accounts, revenue, last_sale
    FROM (SELECT product_id, status, count(*) AS n_tickets, count(DISTINCT account_id) AS n_accounts,
                 coalesce(sum(total_price), 0) AS revenue, max(transaction_date) AS last_sale
          FROM ledger GROUP BY product_id, status)
    LEFT JOIN games USING (product_id)
"""
PRODUCT_SALES_MODEL = Model(
    {
        "product_id": "string",
        "status": "string",
        "full_opponent": "string",
        "season": "string",
        "n_tickets": "bigint",
        "n_accounts": "bigint",
        "revenue": MONEY_TOTAL,
        "last_sale": "timestamp_ntz",
    },
    checks={"has_tickets": "n_tickets >= 1"},
)

TICKET_DETAILS_QUERY = """
    SELECT sale_id, account_id, product_id, total_price, email, tier, event_datetime
    FROM ledger LEFT JOIN fans USING (account_id) LEFT JOIN games USING (product_id)
"""
TICKET_DETAILS_MODEL = Model(
    {
        "sale_id": "bigint",
        "account_id": "bigint",
        "product_id": "string",
        "total_price": MONEY,
        "email": "string",
        "tier": "string",
        "event_datetime": "timestamp_ntz",
    }
)

STATUS_UPDATES = (
    ({"status": "lower(trim(status))"}, "status IS NOT NULL"),
    (
        {"status": "'released'", "account_id": "NULL", "total_price": "0"},
        "status = 'reserved' AND transaction_date < TIMESTAMP_NTZ '2025-01-01 00:00:00'",
    ),
    (
        {"status": "'used'"},
        "status = 'sold' AND sale_id IN (SELECT sale_id FROM scans WHERE scan_result = 'admitted')",
    ),
)


def _prepare_input_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, *aliases: str
) -> Warehouse:
    warehouse = warehouse or Warehouse.scratch(spark)
    for alias in aliases:
        warehouse.attach(alias, table_path(data_dir, _INPUT_TABLES[alias]))
    return warehouse


def ensure_tickets_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> Warehouse:
    """Create `tickets` from the ledger if it does not exist, and return the warehouse."""
    warehouse = warehouse or Warehouse.scratch(spark)
    if not warehouse.exists("tickets"):
        warehouse.replace(
            "tickets", read_table(spark, data_dir, "ticket_ledger"), TICKETS, BY_SALE_ID
        )
    return warehouse


def ticket_table_upsert(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert staged changes on `sale_id`, replacing each matched ticket with all of its staged rows."""
    warehouse = ensure_tickets_table(spark, data_dir, warehouse)
    warehouse.upsert(
        "tickets", read_table(spark, data_dir, "ticket_updates"), ["sale_id"]
    )
    return warehouse.table("tickets")


def ticket_upsert_with_deletes(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert staged changes. Tombstone rows (`is_deleted`) delete their ticket and are not inserted."""
    warehouse = ensure_tickets_table(spark, data_dir, warehouse)
    updates_df = read_table(spark, data_dir, "ticket_updates")
    warehouse.upsert("tickets", updates_df, ["sale_id"], tombstone=col("is_deleted"))
    return warehouse.table("tickets")


def ticket_first_fill(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Recreate `daily_tickets` with the ledger's schema from staged changes, truncating timestamps to dates.

    Columns are matched by position, so their names and types need not match the target schema.
    """
    warehouse = _prepare_input_tables(spark, data_dir, warehouse, "ledger")
    updates_df = read_table(spark, data_dir, "ticket_updates").selectExpr(
        "sale_id AS ticket_no",
        "account_id",
        "product_id",
        "status",
        "seat_label",
        "list_price",
        "string(total_price)",
        "date(transaction_date)",
    )
    warehouse.first_fill("daily_tickets", updates_df, base_table="ledger")
    return warehouse.table("daily_tickets")


def incremental_since_mark(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append and return new tickets at or after each game's watermark (its latest stored sale)."""
    warehouse = ensure_tickets_table(spark, data_dir, warehouse)
    updates_df = read_table(spark, data_dir, "ticket_updates")
    new_tickets_df = materialize(
        filter_since_watermark(
            updates_df,
            warehouse.table("tickets"),
            "product_id",
            "transaction_date",
            "sale_id",
        )
    )
    warehouse.append("tickets", TICKETS.project(new_tickets_df))
    return new_tickets_df.select(
        "change_id", "sale_id", "product_id", "transaction_date", "mark"
    )


def contacts_table_load(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Overwrite `contacts` with the validated, cleaned CRM accounts, adding a load timestamp."""
    run_time = resolve_run_time(run_time, warehouse)
    warehouse = warehouse or Warehouse.scratch(spark)
    contacts_df = read_table(spark, data_dir, "fan_contacts")
    return warehouse.load("contacts", contacts_df, CONTACTS_MODEL, run_time=run_time)


def contacts_csv_staged_load(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load contacts via staged CSV files. Blank strings become null; all other values are preserved."""
    run_time = resolve_run_time(run_time, warehouse)
    warehouse = warehouse or Warehouse.scratch(spark)
    contacts_df = read_table(spark, data_dir, "fan_contacts").select(
        "account_id",
        "email",
        "first_name",
        "last_name",
        "notes",
        "lifetime_spend",
        "opted_in",
        "created_at",
    )
    export = export_csv(
        require_valid_column_names(contacts_df),
        warehouse.folder(generate_unique_name("staged_csv")),
    )
    staged_df = blanks_to_null(
        read_standard_csv(spark, export.folder, contacts_df.schema), white_space=True
    )
    return warehouse.load("staged_contacts", staged_df, run_time=run_time)


def ticket_table_append(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    ledger_time: datetime | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load the ledger into `ticket_history`, then append all staged changes, each with its load timestamp.

    In a scratch warehouse, the ledger load is backdated 45 days by default to distinguish the two loads.
    """
    run_time = resolve_run_time(run_time, warehouse)
    ledger_time = ledger_time or run_time - timedelta(days=0 if warehouse else 45)
    warehouse = warehouse or Warehouse.scratch(spark)
    ledger_df = read_table(spark, data_dir, "ticket_ledger")
    warehouse.load("ticket_history", ledger_df, TICKETS, run_time=ledger_time)
    updates_df = read_table(spark, data_dir, "ticket_updates")
    return warehouse.load(
        "ticket_history", updates_df, TICKETS, append=True, run_time=run_time
    )


def warehouse_query_validated(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    query: str = SALES_BY_PRODUCT_QUERY,
    model: Model | None = PRODUCT_SALES_MODEL,
) -> DataFrame:
    """Run, validate and log a query. Defaults to ticket sales by game and status."""
    return _prepare_input_tables(spark, data_dir, warehouse, "ledger", "games").query(
        query, model
    )


def warehouse_query_unload(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    query: str = TICKET_DETAILS_QUERY,
    model: Model | None = TICKET_DETAILS_MODEL,
) -> DataFrame:
    """Unload a query result to a new Parquet folder. Defaults to all tickets joined to buyer and game."""
    warehouse = _prepare_input_tables(
        spark, data_dir, warehouse, "ledger", "games", "fans"
    )
    return warehouse.query(query, model, unload=True)


def warehouse_statement_run(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    since: datetime = datetime(2024, 12, 1),
) -> DataFrame:
    """Rebuild `admissions` from deduplicated admitted scans at or after `since`, logging each statement."""
    warehouse = _prepare_input_tables(spark, data_dir, warehouse, "scans")
    for stale_table in filter(warehouse.exists, ["scans_work", "admissions"]):
        warehouse.drop(stale_table)
    warehouse.execute(
        "CREATE TABLE scans_work USING parquet AS SELECT * FROM scans",
        "create-table-as",
    )
    warehouse.delete(
        "scans_work",
        f"scan_result <> 'admitted' OR scanned_at < TIMESTAMP_NTZ '{since}'",
    )
    warehouse.execute(
        "CREATE TABLE admissions USING parquet AS SELECT DISTINCT * FROM scans_work",
        "create-table-as",
    )
    warehouse.drop("scans_work")
    return warehouse.table("admissions")


def warehouse_update_run(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    updates: Sequence[tuple[Mapping[str, str], str]] = STATUS_UPDATES,
) -> DataFrame:
    """Apply and log updates to `tickets`.

    Each update is an (assignments, condition) pair in SQL and sees the result of the previous one.
    The defaults normalize statuses, release expired reservations and mark admitted tickets as used.
    """
    warehouse = _prepare_input_tables(
        spark, data_dir, ensure_tickets_table(spark, data_dir, warehouse), "scans"
    )
    for assignments, condition in updates:
        warehouse.update("tickets", assignments, condition)
    return warehouse.table("tickets")


def audited_load_run(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload `tickets` in five audited steps and return the audit log.

    The steps load the ledger, append the changes, count sold tickets, copy in late-arriving files and
    delete rows with a null `sale_id`. Late-arriving files are optional: if their folder is missing, the
    copy is logged as failed and the run continues.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.load("tickets", read_table(spark, data_dir, "ticket_ledger"), TICKETS)
    warehouse.load(
        "tickets", read_table(spark, data_dir, "ticket_updates"), TICKETS, append=True
    )
    warehouse.query("SELECT * FROM tickets WHERE status = 'sold'")
    with suppress(FileNotFoundError):
        warehouse.copy_into("tickets", warehouse.folder("late_tickets"))
    warehouse.delete("tickets", "sale_id IS NULL")
    return warehouse.audit.rows().select(
        "operation",
        "table_schema",
        "table_name",
        "sql_query",
        "status",
        "is_successful",
        "error",
        "num_rows",
    )


def table_layout_write(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    n_slices: int | None = None,
) -> DataFrame:
    """Write the ledger bucketed by account and sorted by date, and return each row's bucket and position."""
    warehouse = warehouse or Warehouse.scratch(spark)
    layout = Distribution(
        key="account_id", sort_by=["transaction_date"], n_slices=n_slices
    )
    ledger_df = read_table(spark, data_dir, "ticket_ledger")
    warehouse.replace("tickets_by_account", ledger_df, TICKETS, layout)
    positions_df = with_storage_position(warehouse.table("tickets_by_account"))
    return positions_df.select(
        "sale_id", "account_id", "transaction_date", "slice_no", "row_no"
    )
