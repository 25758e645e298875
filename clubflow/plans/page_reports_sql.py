"""DuckDB reference queries for the page reports."""

from clubflow.plans.service_extracts_sql import (
    DOCUMENTS_CTE,
    KNOWN_ORDERS_CTE,
    until_no_content_cte,
)
from clubflow.plans.ticket_feeds_sql import TICKET_RECORDS_CTE

PAGE_TRIAGE = f"""
    WITH {DOCUMENTS_CTE},
    tested AS (
        SELECT *, CASE WHEN status IS NULL THEN 'no_response'
                       WHEN status IN (204, 404) THEN 'no_data'
                       WHEN status <> 200 THEN 'http_error'
                       WHEN coalesce(body, '') = '' THEN 'empty_body'
                       WHEN source = 'payout_files' THEN NULL
                       WHEN coalesce(json_type(doc), '') NOT IN ('OBJECT', 'ARRAY') THEN 'bad_json'
                       WHEN json_exists(doc, '$.message') THEN 'error_body' END AS problem
        FROM documents)
    SELECT page_id, source, coalesce(problem, if(page_id = max(page_id) OVER (
        PARTITION BY problem, source, request_key, request_date, page_no, page_token),
        'usable', 'superseded')) AS verdict
    FROM tested
"""

RECORD_FLATTEN_DEPTH = f"""
    WITH {DOCUMENTS_CTE},
    records AS (
        SELECT page_id, unnest(range(1, json_array_length(doc)::BIGINT + 1))::INT AS record_no,
               unnest(doc -> '$[*]') AS r
        FROM documents WHERE source = 'stock_items'),
    top AS (
        SELECT page_id, record_no, unnest(json_keys(r)) AS name, unnest(r -> '$.*') AS v FROM records),
    fields AS (
        SELECT page_id, record_no, name AS field_name, v ->> '$' AS field_value
        FROM top WHERE json_type(v) IS DISTINCT FROM 'OBJECT'
        UNION ALL
        SELECT page_id, record_no, name || '.' || unnest(json_keys(v)), unnest(v ->> '$.*')
        FROM top WHERE json_type(v) = 'OBJECT')
    SELECT * FROM fields
    QUALIFY count(*) OVER (PARTITION BY page_id, record_no)
          = count(DISTINCT field_name) OVER (PARTITION BY page_id, record_no)
"""

SCHEMA_DRIFT_REPORT = f"""
    WITH RECURSIVE {DOCUMENTS_CTE},
    nodes AS (
        SELECT source, page_id, fetched_at, NULL::VARCHAR AS path, doc AS v
        FROM documents WHERE json_type(doc) IN ('OBJECT', 'ARRAY')
        UNION ALL
        SELECT source, page_id, fetched_at,
               concat_ws('.', path, coalesce(unnest(json_keys(v)), '[]')),
               unnest(if(json_type(v) = 'ARRAY', v -> '$[*]', v -> '$.*'))
        FROM nodes WHERE json_type(v) IN ('OBJECT', 'ARRAY'))
    SELECT source, path,
           CASE coalesce(json_type(v), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
           count(*) AS n_values, count(DISTINCT page_id) AS n_pages, min(fetched_at) AS first_seen,
           max(fetched_at) AS last_seen
    FROM nodes WHERE coalesce(json_type(v), 'NULL') NOT IN ('OBJECT', 'ARRAY') GROUP BY ALL
"""

COLUMN_NAME_CHECK = f"""
    WITH {TICKET_RECORDS_CTE}
    SELECT endpoint, raw_name, count(DISTINCT (page_id, record_no)) AS n_records, name AS clean_name,
           CASE WHEN lower(name) IN ('default', 'end', 'group', 'language', 'order', 'percent', 'start',
                                     'table', 'tag', 'timestamp', 'user') THEN 'reserved'
                WHEN regexp_matches(name, '[\\s\\pZ]') THEN 'white_space' ELSE 'ok' END AS verdict,
           if(verdict = 'reserved', name || '_column', name) AS renamed
    FROM raw_fields GROUP BY endpoint, raw_name, name
"""

BACKFILL_WINDOW_PLAN = """
    WITH days AS (
        SELECT source, request_key,
               unnest(generate_series(min(request_date), max(request_date), INTERVAL 1 DAY)) AS midnight
        FROM vendor_pages GROUP BY source, request_key)
    SELECT d.source, d.request_key, midnight::DATE AS day, count(page_id) AS n_attempts,
           strftime(midnight, '%Y-%m-%dT%H:%M:%S.%fZ') AS start_iso,
           strftime(midnight + INTERVAL 86399 SECOND, '%Y-%m-%dT%H:%M:%S.%fZ') AS end_iso,
           strftime(midnight, '%Y%m%d') AS compact_date, strftime(midnight, '%m/%d/%y') AS us_date,
           epoch(midnight)::BIGINT AS start_epoch, epoch(midnight)::BIGINT + 86399 AS end_epoch
    FROM days d LEFT JOIN vendor_pages p
      ON p.source = d.source AND p.request_key = d.request_key AND request_date = midnight::DATE
    GROUP BY d.source, d.request_key, midnight HAVING count(*) FILTER (status = 200) = 0
"""

ORDER_FETCH_BACKLOG = f"""
    WITH {until_no_content_cte("shop_order_products")}, {KNOWN_ORDERS_CTE},
    progress AS (
        SELECT order_id, request_key, (count(page_id) + 1)::INT AS page_no
        FROM orders LEFT JOIN unbroken USING (request_key) GROUP BY order_id, request_key)
    SELECT order_id, o.page_no AS next_page_no, count(page_id) AS n_responses,
           max(fetched_at) AS last_attempt
    FROM (FROM progress ANTI JOIN ends USING (request_key, page_no)) o
    LEFT JOIN vendor_pages p ON p.source = 'shop_order_products' AND p.request_key = o.request_key
    GROUP BY order_id, o.page_no
"""
