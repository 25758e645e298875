"""DuckDB SQL for the expected output of the game reports."""

from clubflow.plans.service_extracts_sql import DOCUMENTS_CTE

GAME_TIMELINE = """
    SELECT product_id, productcode, full_opponent, event_datetime, dayname(event_datetime) AS day_of_week,
           strftime(event_datetime, '%-I:%M %p') AS start_time,
           strftime(event_datetime - INTERVAL 45 MINUTE, '%-I:%M %p') AS doors_time,
           strftime(event_datetime + INTERVAL 15 MINUTE, '%-I:%M %p') AS puck_drop,
           strftime(event_datetime + INTERVAL 105 MINUTE, '%-I:%M %p') AS last_turnstile
    FROM game_schedule
"""

GAME_ENTRY_PHASES = """
    SELECT *, n_scans / sum(n_scans) OVER (PARTITION BY product_id) AS share
    FROM (SELECT product_id, gate,
                 CASE WHEN scanned_at < event_datetime - INTERVAL 45 MINUTE THEN 'before_doors'
                      WHEN scanned_at < event_datetime + INTERVAL 15 MINUTE THEN 'pregame'
                      WHEN scanned_at <= event_datetime + INTERVAL 105 MINUTE THEN 'in_game'
                      ELSE 'after_close' END AS phase,
                 count(DISTINCT scan_id) AS n_scans, count(DISTINCT sale_id) AS n_tickets,
                 min(scanned_at) AS first_scan
          FROM gate_scans JOIN game_schedule USING (productcode)
          WHERE scan_result = 'admitted' AND scanned_at IS NOT NULL AND event_datetime IS NOT NULL
          GROUP BY ALL)
"""

GAME_DAY_SPEND = f"""
    WITH {DOCUMENTS_CTE},
    sales AS (
        SELECT * FROM (
            SELECT source, page_id, unnest(items) AS r, unnest(range(len(items))) AS place,
                   TRY_CAST(r ->> '$.id' AS BIGINT) AS id
            FROM (SELECT *, if(source = 'raffle_sales', doc -> '$.items[*]', doc -> '$.results[*]') AS items
                  FROM documents WHERE source IN ('raffle_sales', 'concession_orders')))
        WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY page_id DESC, place DESC) = 1),
    games AS (
        SELECT product_id,
               (SELECT coalesce(sum(total_price), 0) FROM ticket_ledger l
                WHERE l.product_id = g.product_id)::DECIMAL(28, 2) AS ticket_revenue,
               (SELECT count(DISTINCT sale_id) FROM gate_scans s
                WHERE s.productcode = g.productcode AND scan_result = 'admitted') AS attendance,
               (SELECT coalesce(sum(TRY_CAST(r ->> '$.amount' AS DECIMAL(18, 2))), 0) FROM sales
                WHERE source = 'raffle_sales' AND (r ->> '$.event.code') = productcode
               )::DECIMAL(28, 2) AS raffle_revenue,
               (SELECT coalesce(sum(TRY_CAST(r ->> '$.total' AS DECIMAL(18, 2))), 0) FROM sales
                WHERE source = 'concession_orders' AND (r ->> '$.event_code') = productcode
                  AND TRY_CAST(r ->> '$.payment_status' AS INT) BETWEEN 1 AND 8
               )::DECIMAL(28, 2) AS concession_revenue
        FROM game_schedule g)
    SELECT *, (raffle_revenue + concession_revenue)::DOUBLE / nullif(attendance, 0) AS spend_per_head
    FROM games
"""
