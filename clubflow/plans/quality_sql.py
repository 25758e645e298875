"""DuckDB reference queries for the data quality checks."""

LEDGER_VIOLATION_REPORT = """
    SELECT check_name, n_rows, n_failed, n_failed = 0 AS passed
    FROM (UNPIVOT (
        SELECT count(*) AS n_rows,
               count(*) FILTER (sale_id IS NULL) AS sale_id_filled,
               count(*) FILTER (transaction_date IS NULL) AS date_filled,
               count(*) FILTER (copies > 1) AS sale_id_unique,
               count(*) FILTER (status NOT IN ('sold', 'reserved', 'transferred', 'resold', 'refunded',
                                               'comp')) AS status_allowed,
               count(*) FILTER (list_price < 0) AS price_range,
               count(*) FILTER (NOT regexp_full_match(seat_label, '[A-Z0-9]+-[A-Z]-[0-9]+')) AS seat_pattern
        FROM (SELECT *, count(sale_id) OVER (PARTITION BY sale_id) AS copies FROM ticket_ledger))
        ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME check_name VALUE n_failed)
"""

CONTACTS_QUARANTINE_LOAD = r"""
    SELECT account_id,
           nullif(concat_ws(',',
               CASE WHEN email <> '' AND NOT regexp_full_match(email, '[^@\s\v]+@[^@\s\v]+')
                    THEN 'email_format' END,
               CASE WHEN coalesce(email, '') = '' THEN 'email_missing' END,
               CASE WHEN email <> '' AND copies > 1 THEN 'email_repeated' END,
               CASE WHEN lifetime_spend < 0 THEN 'spend_negative' END,
               CASE WHEN nullif(tier, '') NOT IN ('single', 'flex', 'season', 'premium')
                    THEN 'tier_unknown' END), '') AS failed_checks,
           if(failed_checks IS NULL, 'table', 'quarantine') AS stored_in
    FROM (SELECT *, count(*) OVER (PARTITION BY email) AS copies FROM fan_contacts)
"""

_CONTACT_TYPES = {
    "account_id": "INT8",
    "email": "VARCHAR(256)",
    "phone": "VARCHAR(256)",
    "first_name": "VARCHAR(256)",
    "last_name": "VARCHAR(256)",
    "postal_code": "INT",
    "tier": "VARCHAR(256)",
    "lifetime_spend": "FLOAT8",
    "opted_in": "BOOL",
    "notes": "VARCHAR(MAX)",
    "service_rep_name": "VARCHAR(256)",
    "service_rep_email": "VARCHAR(256)",
    "service_rep_phone": "VARCHAR(256)",
    "created_at": "TIMESTAMP",
    "updated_at": "TIMESTAMPTZ",
}


def _column_profile_sql(ordinal: int, name: str, warehouse_type: str) -> str:
    byte_limit = {"VARCHAR(256)": 256, "VARCHAR(MAX)": 65535}.get(warehouse_type)
    max_bytes_sql = f"coalesce(max(strlen({name})), 0)" if byte_limit else "NULL"
    n_too_wide_sql = (
        f"count(*) FILTER (strlen({name}) > {byte_limit})" if byte_limit else "NULL"
    )
    return f"""
        SELECT '{name}' AS column_name, {ordinal} AS ordinal, '{warehouse_type}' AS warehouse_type,
               count(*) - count({name}) AS n_null, ({max_bytes_sql})::BIGINT AS max_bytes,
               ({n_too_wide_sql})::BIGINT AS n_too_wide
        FROM fan_contacts"""


WAREHOUSE_TYPE_CHECK = " UNION ALL ".join(
    _column_profile_sql(ordinal, *column)
    for ordinal, column in enumerate(_CONTACT_TYPES.items(), start=1)
)
