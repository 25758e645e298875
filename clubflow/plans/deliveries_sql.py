"""DuckDB SQL for the expected output of the delivery jobs."""

_ROW_INDEX_SQL = (
    "row_number() OVER (ORDER BY account_id) - 1 AS place, count(*) OVER () AS n"
)
_PART_INDEX_SQL = "if(n <= 300000, 0, least(place // (n // 6), 5))"
_HASH_COLUMNS_SQL = "coalesce(sha256(email), '') AS email_hash, coalesce(sha256(phone), '') AS phone_hash"

CRM_BULK_DELIVERY = f"""
    SELECT account_id, ({_PART_INDEX_SQL} + 1)::INT AS part_no, place + 1 - {_PART_INDEX_SQL} * (n // 6) AS row_no,
           coalesce(email, '#N/A') AS email, coalesce(last_name, '#N/A') AS last_name,
           coalesce(notes, '#N/A') AS notes, coalesce(lifetime_spend::VARCHAR, '#N/A') AS lifetime_spend,
           coalesce(strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f'), '#N/A') AS created_at,
           coalesce(strftime(timezone('UTC', updated_at), '%Y-%m-%dT%H:%M:%S.%f+0000'), '#N/A')
               AS updated_at
    FROM (SELECT *, {_ROW_INDEX_SQL} FROM fan_contacts)
"""

REJECT_RETRY_DELIVERY = f"""
    WITH latest AS (
        SELECT *, count(*) OVER (PARTITION BY account_id) AS n_receipts
        FROM delivery_receipts WHERE destination = 'crm_bulk'
        QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY sent_at DESC, receipt_id DESC) = 1)
    SELECT account_id, ({_PART_INDEX_SQL} + 1)::INT AS part_no, outcome AS last_outcome, error_text AS last_error,
           n_receipts, coalesce(email, '#N/A') AS email, coalesce(last_name, '#N/A') AS last_name
    FROM (SELECT *, {_ROW_INDEX_SQL} FROM latest JOIN fan_contacts USING (account_id)
          WHERE outcome IN ('failed', 'unprocessed'))
"""

MARKETING_ITEMS_DELIVERY = """
    SELECT place // 9500 + 1 AS batch_no, (place % 9500 + 1)::INT AS item_no, sale_id, account_id,
           total_price, strftime(transaction_date, '%m/%d/%Y, %I:%M %p') AS transaction_date
    FROM (SELECT *, row_number() OVER (ORDER BY sale_id NULLS LAST, account_id NULLS LAST,
                                       total_price NULLS LAST, transaction_date NULLS LAST) - 1 AS place
          FROM ticket_ledger)
"""

GROUP_LIST_DELIVERY = """
    SELECT group_name, place // 99 + 1 AS batch_no, (place % 99 + 1)::INT AS address_no, email
    FROM (SELECT *, row_number() OVER (PARTITION BY group_name ORDER BY account_id) - 1 AS place
          FROM (SELECT DISTINCT group_name, account_id FROM group_members WHERE removed_at IS NULL)
          JOIN fan_contacts USING (account_id) WHERE email <> '')
"""

AUDIENCE_UPDATE_DELIVERY = f"""
    WITH changes AS (
        SELECT group_name, account_id, email, phone,
               if(bool_or(removed_at IS NULL AND opted_in), 'add', 'remove') AS action
        FROM group_members JOIN fan_contacts USING (account_id) GROUP BY ALL)
    SELECT group_name, action, place // 5000 + 1 AS batch_no, (place % 5000 + 1)::INT AS row_no, {_HASH_COLUMNS_SQL}
    FROM (SELECT *, row_number() OVER (PARTITION BY group_name, action ORDER BY account_id) - 1 AS place
          FROM changes)
"""

AUDIENCE_REPLACE_DELIVERY = f"""
    SELECT 1744696800::BIGINT AS session_id, place // 5000 + 1 AS batch_seq,
           place // 5000 = (n - 1) // 5000 AS last_batch_flag, (place % 5000 + 1)::INT AS row_no, {_HASH_COLUMNS_SQL}
    FROM (SELECT *, {_ROW_INDEX_SQL} FROM fan_contacts WHERE opted_in)
"""

NO_SHOW_AUDIENCE = """
    WITH held AS (
        SELECT account_id, product_id, sale_id FROM ticket_ledger JOIN game_schedule USING (product_id)
        WHERE status = 'sold' AND productcode IN (SELECT productcode FROM gate_scans)),
    missed AS (
        SELECT account_id, product_id FROM held
        EXCEPT
        SELECT account_id, product_id FROM held JOIN gate_scans USING (sale_id)
        WHERE scan_result = 'admitted')
    SELECT account_id, count(*) AS n_missed,
           (row_number() OVER (ORDER BY account_id) - 1) // 5000 + 1 AS batch_no,
           sha256(lower(trim(email, ' '))) AS email_hash
    FROM missed JOIN fan_contacts USING (account_id)
    WHERE opted_in AND contains(email, '@') GROUP BY account_id, email
"""

CHANGE_EVENT_PUBLISH = """
    SELECT change_id, account_id,
           row_number() OVER (PARTITION BY account_id ORDER BY change_id) AS sequence_no,
           CASE WHEN change_id = refused THEN 'failed' WHEN change_id > refused THEN 'not_sent'
                ELSE 'sent' END AS state
    FROM (SELECT *, min(change_id) FILTER (sale_id IS NULL) OVER (PARTITION BY account_id) AS refused
          FROM ticket_updates)
"""
