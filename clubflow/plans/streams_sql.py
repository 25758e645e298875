"""DuckDB reference queries for the final output of the streaming jobs."""

from clubflow.plans.ticket_feeds_sql import TICKET_RECORDS_CTE
from clubflow.plans.warehouse_jobs_sql import TICKET_COLUMNS_SQL

TICKET_CURSOR_STREAM = f"""
    WITH {TICKET_RECORDS_CTE}
    SELECT box_office, endpoint, page_id, record_no, TRY_CAST(f['id'] AS BIGINT) AS id, next_cursor
    FROM records
"""

TICKET_STREAM_UPSERT = f"""
    SELECT * FROM ticket_ledger ANTI JOIN ticket_updates USING (sale_id)
    UNION ALL
    SELECT {TICKET_COLUMNS_SQL} FROM ticket_updates WHERE sale_id IS NOT NULL
    QUALIFY is_deleted IS NOT TRUE AND 1 = row_number() OVER (
        PARTITION BY sale_id ORDER BY transaction_date DESC NULLS LAST, change_id DESC)
"""

CHANGE_EVENT_STREAM = """
    SELECT 'ticket-' || change_id AS event_id, if(is_deleted, 'delete', 'upsert') AS action, sale_id,
           account_id, total_price, strftime(transaction_date, '%Y-%m-%dT%H:%M:%S.%f') AS transaction_date
    FROM ticket_updates WHERE sale_id IS NOT NULL
"""

GATE_SCAN_STREAM = """
    SELECT *, (sum(n_admitted) OVER (PARTITION BY product_id ORDER BY quarter_start))::BIGINT
               AS running_total
    FROM (SELECT product_id, time_bucket(INTERVAL 15 MINUTE, scanned_at) AS quarter_start,
                 count(DISTINCT scan_id) AS n_admitted
          FROM gate_scans JOIN game_schedule USING (productcode)
          WHERE scan_result = 'admitted' AND scanned_at <= event_datetime + INTERVAL 105 MINUTE
          GROUP BY ALL)
"""
