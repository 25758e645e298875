"""DuckDB reference query for the resume cursor and state of each pagination chain."""

from clubflow.plans.ticket_feeds_sql import TICKET_RECORDS_CTE

TICKET_CURSOR_RESUME = f"""
    WITH RECURSIVE {TICKET_RECORDS_CTE},
    walk AS (
        SELECT DISTINCT box_office, endpoint, 0::BIGINT AS n_pages, 0::BIGINT AS n_records,
               NULL::VARCHAR AS resume_cursor, true AS must_go_on, []::VARCHAR[] AS visited,
               false AS looped
        FROM ticket_pages
        UNION ALL
        SELECT w.box_office, w.endpoint, n_pages + 1, n_records + json_array_length(data)::BIGINT,
               doc ->> '$.cursor', (doc ->> '$.has_more') = 'true', list_append(visited, request_cursor),
               (doc ->> '$.cursor') IS NULL
                   OR list_contains(list_append(visited, request_cursor), doc ->> '$.cursor')
        FROM walk w JOIN answers a
          ON (a.box_office, a.endpoint) = (w.box_office, w.endpoint)
         AND request_cursor IS NOT DISTINCT FROM resume_cursor
        WHERE NOT looped AND json_array_length(data) > 0)
    SELECT w.box_office, w.endpoint, n_pages, n_records, resume_cursor,
           CASE WHEN looped THEN 'loop' WHEN page_id IS NULL AND must_go_on THEN 'broken'
                ELSE 'caught_up' END AS state
    FROM walk w LEFT JOIN answers a
      ON (a.box_office, a.endpoint) = (w.box_office, w.endpoint)
     AND request_cursor IS NOT DISTINCT FROM resume_cursor
    QUALIFY n_pages = max(n_pages) OVER (PARTITION BY w.box_office, w.endpoint)
"""
