"""Schemas and readers for the club's input tables, each a Parquet file or directory named after the table."""

from pyspark.sql import DataFrame, SparkSession

TICKET_COLUMNS = {
    "sale_id": "bigint",
    "account_id": "bigint",
    "product_id": "string",
    "status": "string",
    "seat_label": "string",
    "list_price": "decimal(18,2)",
    "total_price": "decimal(18,2)",
    "transaction_date": "timestamp_ntz",
}
_TICKET_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in TICKET_COLUMNS.items()
)

SCHEMAS = {
    "ticket_ledger": _TICKET_DDL,
    "ticket_updates": f"change_id bigint, {_TICKET_DDL}, is_deleted boolean",
    "ticket_pages": """
        page_id bigint, box_office string, endpoint string, request_cursor string,
        fetched_at timestamp_ntz, status int, body string""",
    "vendor_pages": """
        page_id bigint, source string, request_key string, request_date date, page_no int,
        page_token string, fetched_at timestamp_ntz, status int,
        headers struct<date: string, link: string, x_pagination: string>, body string""",
    "drop_files": "file_path string, modified_at timestamp_ntz, content binary",
    "gate_scans": """
        scan_id bigint, sale_id bigint, productcode string, gate string, scan_result string,
        scanned_at timestamp_ntz""",
    "fan_contacts": """
        account_id bigint, email string, phone string, first_name string, last_name string,
        postal_code int, tier string, lifetime_spend decimal(18,2), opted_in boolean, notes string,
        service_rep_name string, service_rep_email string, service_rep_phone string,
        created_at timestamp_ntz, updated_at timestamp""",
    "group_members": """
        group_name string, account_id bigint, added_at timestamp_ntz, removed_at timestamp_ntz""",
    "web_hits": """
        hit_id bigint, property_id bigint, visitor_id bigint, hit_at timestamp_ntz,
        event_name string, channel string, event_value decimal(18,2)""",
    "delivery_receipts": """
        receipt_id bigint, job_id bigint, destination string, account_id bigint, outcome string,
        error_text string, sent_at timestamp_ntz, elapsed_seconds double""",
    "load_audit": """
        log_id string, operation string, table_schema string, table_name string, sql_query string,
        status string, is_successful boolean, error string, execution_time_seconds double,
        num_rows bigint, s3_folder string, s3_num_files bigint, s3_total_file_size_mb double,
        processed_date timestamp_ntz""",
    "game_schedule": """
        product_id string, productcode string, full_opponent string, event_datetime timestamp_ntz,
        season string""",
    "receiver_responses": """
        response_id bigint, destination string, delivery_id bigint, part_no int, endpoint string,
        fetched_at timestamp_ntz, status int, body string""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, so that no file is opened for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
