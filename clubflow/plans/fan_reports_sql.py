"""DuckDB SQL for the expected output of the fan reports."""

from clubflow.plans.service_extracts_sql import DOCUMENTS_CTE

FAN_EMAIL_UNION = f"""
    WITH {DOCUMENTS_CTE},
    sightings AS (
        SELECT source, fetched_at, lower(trim(unnest(CASE source
            WHEN 'mail_members' THEN doc ->> '$.members[*].email_address'
            WHEN 'fan_profiles' THEN doc ->> '$.data[*].email'
            WHEN 'wifi_visitors' THEN doc ->> '$.data.visitors[*].email'
            WHEN 'raffle_sales' THEN doc ->> '$.items[*].buyer.email'
            WHEN 'shop_orders' THEN doc ->> '$[*].email' END), ' ')) AS email
        FROM documents)
    SELECT email, count(*) AS n_records, string_agg(DISTINCT source, ',' ORDER BY source) AS sources,
           max(fetched_at) AS last_seen,
           (SELECT min(account_id) FROM fan_contacts c WHERE lower(trim(c.email, ' ')) = s.email)
               AS account_id
    FROM sightings s WHERE contains(email, '@') GROUP BY email
"""

DISTINCT_KEYS_FIRST_SEEN = """
    SELECT *, row_number() OVER (ORDER BY first_change_id) AS seen_order,
           (seen_order - 1) // 25 + 1 AS batch_no
    FROM (SELECT account_id, min(change_id) AS first_change_id, count(*) AS n_changes
          FROM ticket_updates WHERE account_id IS NOT NULL GROUP BY ALL)
"""

DAILY_TRAFFIC_REPORT = """
    WITH hits AS (
        SELECT *, hit_at::DATE AS report_date,
               min(hit_at::DATE) OVER (PARTITION BY property_id, visitor_id) AS first_day,
               hit_at > lag(hit_at) OVER (PARTITION BY property_id, hit_at::DATE, channel, visitor_id
                                          ORDER BY hit_at, hit_id) + INTERVAL 30 MINUTE AS after_gap
        FROM (SELECT DISTINCT * FROM web_hits)),
    visits AS (
        SELECT property_id, report_date, channel, visitor_id, first_day, session_no,
               epoch_us(max(hit_at)) - epoch_us(min(hit_at)) AS micros, count(*) AS events,
               count(*) FILTER (event_name = 'page_view') AS views,
               count(*) FILTER (event_name = 'purchase') AS purchases, sum(event_value) AS worth
        FROM (SELECT *, count(*) FILTER (after_gap) OVER (
                  PARTITION BY property_id, report_date, channel, visitor_id ORDER BY hit_at, hit_id)
                  AS session_no
              FROM hits)
        GROUP BY ALL)
    SELECT property_id, report_date, channel,
           count(DISTINCT visitor_id) FILTER (engaged) AS active_users,
           count(DISTINCT visitor_id) FILTER (first_day = report_date) AS new_users,
           count(DISTINCT visitor_id) AS total_users, count(visitor_id) AS sessions,
           sum(views)::BIGINT AS page_views, sum(purchases)::BIGINT AS conversions,
           count(visitor_id) FILTER (engaged) AS engaged_sessions, sum(events)::BIGINT AS event_count,
           coalesce(sum(worth), 0)::DECIMAL(28, 2) AS event_value,
           coalesce(sum(micros) FILTER (visitor_id IS NOT NULL), 0) / 1e6 AS engagement_seconds
    FROM (SELECT *, micros > 10000000 OR purchases > 0 OR views > 1 AS engaged FROM visits)
    GROUP BY ALL
"""
