"""DuckDB reference queries for the expected output of the warehouse jobs."""

TICKET_COLUMNS_SQL = "sale_id, account_id, product_id, status, seat_label, list_price, total_price, transaction_date"

_CLEAN_TICKET_COLUMNS_SQL = """
    sale_id, account_id, nullif(product_id, '') AS product_id, nullif(status, '') AS status,
    nullif(seat_label, '') AS seat_label, list_price, total_price, transaction_date"""
_PROCESSED_DATE_SQL = "TIMESTAMPTZ '2025-04-15 06:00:00+00' AS processed_date"

TICKET_TABLE_UPSERT = f"""
    SELECT * FROM ticket_ledger ANTI JOIN ticket_updates USING (sale_id)
    UNION ALL SELECT {TICKET_COLUMNS_SQL} FROM ticket_updates
"""

TICKET_UPSERT_WITH_DELETES = f"{TICKET_TABLE_UPSERT} WHERE is_deleted IS NOT TRUE"

TICKET_FIRST_FILL = """
    SELECT sale_id, account_id, product_id, status, seat_label, list_price, total_price,
           transaction_date::DATE::TIMESTAMP AS transaction_date
    FROM ticket_updates
"""

INCREMENTAL_SINCE_MARK = """
    SELECT change_id, sale_id, product_id, transaction_date, mark
    FROM ticket_updates u LEFT JOIN (
        SELECT product_id, max(transaction_date) AS mark FROM ticket_ledger GROUP BY ALL) USING (product_id)
    WHERE (mark IS NULL OR transaction_date >= mark)
      AND NOT EXISTS (SELECT 1 FROM ticket_ledger l WHERE l.sale_id = u.sale_id)
"""

CONTACTS_TABLE_LOAD = f"""
    SELECT account_id, nullif(last_name, '') AS last_name, nullif(first_name, '') AS first_name,
           nullif(email, '') AS email, postal_code::VARCHAR AS postal_code, nullif(tier, '') AS tier,
           nullif(notes, '') AS notes, lifetime_spend, created_at, {_PROCESSED_DATE_SQL}
    FROM fan_contacts
"""


def _blank_to_null_sql(col_name: str) -> str:
    return f"if(regexp_full_match({col_name}, '[ \\t\\r\\n]*'), NULL, {col_name}) AS {col_name}"


CONTACTS_CSV_STAGED_LOAD = f"""
    SELECT account_id, {_blank_to_null_sql("email")}, {_blank_to_null_sql("first_name")},
           {_blank_to_null_sql("last_name")}, {_blank_to_null_sql("notes")}, lifetime_spend, opted_in, created_at,
           {_PROCESSED_DATE_SQL}
    FROM fan_contacts
"""

TICKET_TABLE_APPEND = f"""
    SELECT {_CLEAN_TICKET_COLUMNS_SQL}, TIMESTAMPTZ '2025-03-01 06:00:00+00' AS processed_date FROM ticket_ledger
    UNION ALL SELECT {_CLEAN_TICKET_COLUMNS_SQL}, {_PROCESSED_DATE_SQL} FROM ticket_updates
"""

WAREHOUSE_QUERY_VALIDATED = """
    SELECT product_id, status, full_opponent, season, count(*) AS n_tickets,
           count(DISTINCT account_id) AS n_accounts,
           coalesce(sum(total_price), 0)::DECIMAL(28, 2) AS revenue, max(transaction_date) AS last_sale
    FROM ticket_ledger LEFT JOIN game_schedule USING (product_id) GROUP BY ALL
"""

WAREHOUSE_QUERY_UNLOAD = """
    SELECT sale_id, account_id, product_id, total_price, email, tier, event_datetime
    FROM ticket_ledger LEFT JOIN fan_contacts USING (account_id) LEFT JOIN game_schedule USING (product_id)
"""

WAREHOUSE_STATEMENT_RUN = """
    SELECT DISTINCT * FROM gate_scans
    WHERE (scan_result <> 'admitted' OR scanned_at < TIMESTAMP '2024-12-01 00:00:00') IS NOT TRUE
"""

WAREHOUSE_UPDATE_RUN = """
    SELECT sale_id, if(released, NULL, account_id) AS account_id, product_id,
           CASE WHEN released THEN 'released'
                WHEN tidy = 'sold' AND admitted THEN 'used' ELSE tidy END AS status,
           seat_label, list_price, if(released, 0, total_price)::DECIMAL(18, 2) AS total_price,
           transaction_date
    FROM (SELECT *, lower(trim(status, ' ')) AS tidy,
                 tidy = 'reserved' AND transaction_date < TIMESTAMP '2025-01-01' AS released,
                 sale_id IN (SELECT sale_id FROM gate_scans WHERE scan_result = 'admitted') AS admitted
          FROM ticket_ledger)
"""
