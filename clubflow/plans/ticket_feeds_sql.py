"""DuckDB reference queries for the ticketing feed jobs."""

TICKET_RECORDS_CTE = """
    good AS (
        SELECT *, doc -> '$.data' AS data
        FROM (SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS doc
              FROM ticket_pages)
        WHERE json_type(doc, '$.data') = 'ARRAY'),
    answers AS (
        SELECT * FROM good
        QUALIFY page_id = max(page_id) OVER (PARTITION BY box_office, endpoint, request_cursor)),
    sent AS (
        SELECT box_office, endpoint, page_id, doc ->> '$.cursor' AS next_cursor,
               unnest(range(1, json_array_length(data)::BIGINT + 1))::INT AS record_no,
               unnest(data -> '$[*]') AS record
        FROM good),
    raw_fields AS (
        SELECT endpoint, page_id, record_no, unnest(json_keys(record)) AS raw_name,
               unnest(range(len(json_keys(record)))) AS place, unnest(record ->> '$.*') AS text,
               if(raw_name[1] = '_', raw_name[2:], replace(raw_name, '"', '')) AS name
        FROM sent),
    fields AS (
        SELECT * FROM raw_fields
        QUALIFY place = max(place) OVER (PARTITION BY page_id, record_no, name)),
    records AS (
        SELECT * FROM sent LEFT JOIN (
            SELECT page_id, record_no, map_from_entries(list((name, nullif(text, '')))) AS f
            FROM fields GROUP BY ALL) USING (page_id, record_no))"""


def _money_field_sql(name: str) -> str:
    return f"TRY_CAST(translate(f['{name}'], '$,', '') AS DECIMAL(18, 2)) AS {name}"


def _timestamp_field_sql(name: str) -> str:
    return f"TRY_CAST(f['{name}'][:19] AS TIMESTAMP) AS {name}"


_SALES_CTE = f"""
    sales AS (
        SELECT box_office, page_id, record_no, TRY_CAST(f['id'] AS BIGINT) AS id,
               TRY_CAST(f['account_id'] AS BIGINT) AS account_id, f['product_id'] AS product_id,
               f['status'] AS status, f['seat_label'] AS seat_label, {_money_field_sql("list_price")},
               {_money_field_sql("total_price")}, {_timestamp_field_sql("transaction_date")},
               TRY_CAST(f['is_deleted'] AS BOOLEAN) AS is_deleted
        FROM records WHERE endpoint = 'sales')"""

_PAYMENTS_CTE = f"""
    payments AS (
        SELECT box_office, page_id, record_no, TRY_CAST(f['id'] AS BIGINT) AS id,
               TRY_CAST(f['sale_id'] AS BIGINT) AS sale_id, f['method'] AS method,
               {_timestamp_field_sql("event_datetime_utc")}, {_timestamp_field_sql("datetime_utc")}, {_money_field_sql("debit_amt")},
               {_money_field_sql("credit_amt")}, {_money_field_sql("credit_applied_amnt")},
               {_money_field_sql("debit_commissions_amount")}
        FROM records WHERE endpoint = 'payments')"""

TICKET_SALES_SYNC = f"""
    WITH {TICKET_RECORDS_CTE}, {_SALES_CTE},
    latest AS (
        SELECT * FROM sales WHERE id IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY id ORDER BY transaction_date DESC NULLS LAST, page_id DESC, record_no DESC))
    SELECT * FROM ticket_ledger ANTI JOIN latest ON sale_id = id
    UNION ALL
    SELECT id, account_id, product_id, status, seat_label, list_price, total_price, transaction_date
    FROM latest WHERE is_deleted IS NOT TRUE
"""

TICKET_REVENUE_AFTER_FEED = f"""
    SELECT status, count(*) AS n_sales, (coalesce(sum(total_price), 0) * 100)::BIGINT AS revenue_cents
    FROM ({TICKET_SALES_SYNC}) GROUP BY status
"""

TICKET_SALES_EXTRACT = f"""
    WITH {TICKET_RECORDS_CTE}, {_SALES_CTE}
    SELECT * FROM sales SEMI JOIN answers USING (page_id)
"""

TICKET_PAYMENTS_EXTRACT = f"""
    WITH {TICKET_RECORDS_CTE}, {_PAYMENTS_CTE}
    SELECT * FROM payments SEMI JOIN answers USING (page_id)
"""

TICKET_ACCOUNTS_SYNC = f"""
    WITH {TICKET_RECORDS_CTE}
    SELECT TRY_CAST(f['id'] AS BIGINT) AS id, page_id, f['name'] AS name, f['email'] AS email,
           f['language'] AS language_column, {_timestamp_field_sql("creation_datetime")}, {_timestamp_field_sql("account_linked_at")}
    FROM records WHERE endpoint = 'clients' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id DESC, record_no DESC) = 1
"""

TICKET_OTHER_FEEDS_EXTRACT = f"""
    WITH {TICKET_RECORDS_CTE}
    SELECT endpoint, page_id, record_no, name AS field_name,
           CASE WHEN (endpoint, name) IN (('installments', 'execution_date'),
                                          ('manifests', 'creation_datetime'),
                                          ('products', 'creation_date'))
                THEN text[:19] ELSE text END AS field_value
    FROM fields SEMI JOIN answers USING (page_id)
    WHERE endpoint IN ('installments', 'manifests', 'products', 'attendance', 'attribution', 'pricing')
"""

TICKET_PAYMENT_RECONCILIATION = f"""
    WITH {TICKET_RECORDS_CTE}, {_PAYMENTS_CTE},
    latest AS (
        SELECT * FROM payments WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id DESC, record_no DESC) = 1),
    totals AS (
        SELECT sale_id, count(*) AS n_payments,
               sum(coalesce(credit_amt, 0) - coalesce(debit_amt, 0))::DECIMAL(28, 2) AS paid,
               (SELECT max(total_price) FROM ticket_ledger l WHERE l.sale_id = latest.sale_id) AS billed
        FROM latest WHERE sale_id IS NOT NULL GROUP BY sale_id)
    SELECT *, CASE WHEN billed IS NULL THEN 'unbilled' WHEN paid < billed THEN 'underpaid'
                   WHEN paid > billed THEN 'overpaid' ELSE 'settled' END AS state
    FROM totals
"""
