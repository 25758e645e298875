"""DuckDB SQL for the outstanding pulls required by other pages or by the backfill window."""

from clubflow.plans.page_reports_sql import BACKFILL_WINDOW_PLAN, ORDER_FETCH_BACKLOG
from clubflow.plans.service_extracts_sql import FORMS_AND_SUBMISSIONS_CTE

CALLED_FOR_PULLS = f"""
    WITH {FORMS_AND_SUBMISSIONS_CTE},
    finished_runs AS (
        SELECT doc FROM documents
        WHERE source = 'payout_runs' AND page_no >= 1 AND (doc ->> '$.status') <> 'pending'
        QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY page_no, page_id DESC) = 1)
    SELECT source, request_key, day AS request_date, 'missing_day' AS reason FROM ({BACKFILL_WINDOW_PLAN})
    UNION ALL
    SELECT 'shop_order_products', order_id::VARCHAR, NULL, 'unfinished_order' FROM ({ORDER_FETCH_BACKLOG})
    UNION ALL
    SELECT 'form_submissions', *, NULL, 'unfinished_form'
    FROM (SELECT form_id::VARCHAR FROM forms WHERE form_id IS NOT NULL
          EXCEPT SELECT request_key FROM kept
          EXCEPT SELECT request_key FROM answers WHERE page_no = 1 AND TRY_CAST(doc ->> '$.pages' AS INT) < 1)
    UNION ALL
    SELECT 'payout_files', *, NULL, 'missing_file'
    FROM (SELECT doc ->> '$.result.url' AS url FROM finished_runs
          WHERE (doc ->> '$.status') = 'succeeded' AND url IS NOT NULL
          EXCEPT SELECT request_key FROM vendor_pages WHERE source = 'payout_files' AND status = 200
                 AND body IS NOT NULL)
"""
