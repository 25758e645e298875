"""DuckDB reference queries for the load and delivery reports."""

LOAD_HEALTH_REPORT = """
    WITH loads AS (
        SELECT *, row_number() OVER (
            PARTITION BY table_schema, table_name ORDER BY processed_date, log_id) AS place
        FROM load_audit WHERE operation IN ('write', 'append', 'copy') AND table_name IS NOT NULL)
    SELECT table_schema, table_name, count(*) AS n_loads, count(*) FILTER (NOT is_successful) AS n_failed,
           max(processed_date) FILTER (is_successful) AS last_success_at,
           count(*) - coalesce(max(place) FILTER (is_successful), 0) AS failures_since_success,
           (sum(coalesce(num_rows, 0)) FILTER (is_successful AND place >= last_write))::BIGINT
               AS rows_since_write,
           last(error ORDER BY place) FILTER (NOT is_successful) AS last_error
    FROM (SELECT *, max(place) FILTER (is_successful AND operation = 'write')
                    OVER (PARTITION BY table_schema, table_name) AS last_write
          FROM loads)
    GROUP BY table_schema, table_name
"""


def _preview(outcome: str) -> str:
    ids = f"(list(receipt_id ORDER BY receipt_id) FILTER (outcome = '{outcome}'))[:5]"
    return f"coalesce(array_to_string({ids}, ','), '') AS {outcome}_preview"


DELIVERY_REJECT_SUMMARY = f"""
    SELECT job_id, count(*) AS n_records, count(*) FILTER (outcome = 'failed') AS n_failed,
           count(*) FILTER (outcome = 'unprocessed') AS n_unprocessed,
           coalesce(string_agg(DISTINCT error_text, ' | ' ORDER BY error_text)
                    FILTER (outcome = 'failed' AND error_text <> ''), '') AS errors,
           {_preview("failed")}, {_preview("unprocessed")}
    FROM delivery_receipts GROUP BY job_id
"""

DELIVERY_LATENCY_STATS = """
    SELECT destination, count(taken) AS n_timed, min(taken) * 1000 AS min_ms,
           median(taken) * 1000 AS median_ms, avg(taken) * 1000 AS mean_ms, max(taken) * 1000 AS max_ms,
           sum(taken) AS total_seconds
    FROM (SELECT destination, if(isfinite(elapsed_seconds), elapsed_seconds, NULL) AS taken
          FROM delivery_receipts)
    GROUP BY destination
"""
