"""DuckDB SQL reference queries that define the expected output of the service extracts."""

DOCUMENTS_CTE = """
    documents AS (
        SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS doc
        FROM vendor_pages)"""

KNOWN_ORDERS_CTE = """
    orders AS (
        SELECT DISTINCT TRY_CAST(id AS BIGINT) AS order_id, order_id::VARCHAR AS request_key
        FROM (SELECT unnest(doc ->> '$[*].id') AS id FROM documents WHERE source = 'shop_orders')
        WHERE order_id IS NOT NULL)"""

_RECORDS_CTE = """
    records AS (
        SELECT *, unnest(range(1, json_array_length(items)::BIGINT + 1))::INT AS record_no,
               unnest(items -> '$[*]') AS r
        FROM kept)"""

_MONEY_TYPE = "DECIMAL(18, 2)"


def _json_field_sql(
    path: str, data_type: str = "VARCHAR", name: str | None = None
) -> str:
    return (
        f"TRY_CAST(r ->> '$.{path}' AS {data_type}) AS {name or path.replace('.', '_')}"
    )


def _latest_responses_cte(
    source: str, records_path: str, dedup_keys: str, valid_condition: str | None = None
) -> str:
    """Build CTEs that select the latest valid response per request, with its record array as `items`."""
    valid_condition = valid_condition or f"json_type(doc, '{records_path}') = 'ARRAY'"
    return f"""{DOCUMENTS_CTE},
    answers AS (
        SELECT *, doc -> '{records_path}' AS items, json_array_length(items) AS n_items
        FROM documents WHERE source = '{source}' AND {valid_condition}
        QUALIFY page_id = max(page_id) OVER (PARTITION BY request_key, {dedup_keys}))"""


def _counted_pages_cte(source: str, records_path: str, page_count_expr: str) -> str:
    return f"""{_latest_responses_cte(source, records_path, "page_no")},
    kept AS (
        SELECT * FROM answers JOIN (
            SELECT request_key, {page_count_expr} AS n_pages, headers.date AS first_date
            FROM answers WHERE page_no = 1) USING (request_key)
        WHERE page_no BETWEEN 1 AND n_pages
        QUALIFY count(*) OVER (PARTITION BY request_key) = n_pages), {_RECORDS_CTE}"""


def _until_last_page_cte(
    source: str, records_path: str, last_page_condition: str
) -> str:
    return f"""{_latest_responses_cte(source, records_path, "page_no")},
    kept AS (
        SELECT * FROM answers JOIN (
            SELECT request_key, min(page_no) AS n_pages
            FROM answers WHERE page_no >= 1 AND ({last_page_condition}) GROUP BY ALL) USING (request_key)
        WHERE page_no BETWEEN 1 AND n_pages
        QUALIFY count(*) OVER (PARTITION BY request_key) = n_pages), {_RECORDS_CTE}"""


def until_no_content_cte(source: str) -> str:
    return f"""{_latest_responses_cte(source, "$", "page_no")},
    unbroken AS (
        SELECT * FROM answers WHERE page_no >= 1
        QUALIFY page_no = row_number() OVER (PARTITION BY request_key ORDER BY page_no)),
    ends AS (
        SELECT request_key, page_no FROM vendor_pages WHERE source = '{source}' AND status IN (204, 404)),
    kept AS (
        SELECT * FROM unbroken SEMI JOIN (
            SELECT request_key, count(*) + 1 AS page_no FROM unbroken GROUP BY request_key
            INTERSECT SELECT * FROM ends) USING (request_key)), {_RECORDS_CTE}"""


def _chained_pages_cte(
    source: str,
    records_path: str,
    next_token_expr: str,
    last_page_condition: str = "following IS NULL",
    start_token_expr: str = "NULL",
    day: str = "1",
) -> str:
    return f"""RECURSIVE {_latest_responses_cte(source, records_path, f"{day}, page_token")},
    links AS (
        SELECT request_key, {day} AS day, page_id, page_token, {next_token_expr} AS following,
               {last_page_condition} AS is_last
        FROM answers),
    walk AS (
        SELECT *, [page_id] AS path FROM links WHERE page_token IS NOT DISTINCT FROM {start_token_expr}
        UNION ALL
        SELECT l.*, list_append(path, l.page_id)
        FROM walk w JOIN links l
          ON l.request_key = w.request_key AND l.day IS NOT DISTINCT FROM w.day
         AND l.page_token = w.following
        WHERE NOT w.is_last AND NOT list_contains(path, l.page_id)),
    kept AS (
        SELECT * FROM answers JOIN (
            SELECT unnest(path) AS page_id, unnest(range(1, len(path) + 1))::INT AS page_seq
            FROM walk WHERE is_last) USING (page_id)), {_RECORDS_CTE}"""


def _daily_pages_cte(
    source: str, records_path: str, valid_condition: str | None = None
) -> str:
    return f"{_latest_responses_cte(source, records_path, 'request_date', valid_condition)}, kept AS (FROM answers), {_RECORDS_CTE}"


def _numeric_id_sql(path: str, name: str) -> str:
    return f"if(regexp_full_match(r ->> '$.{path}', '[0-9]+'), r ->> '$.{path}', '999') AS {name}"


GATE_ATTENDANCE_EXTRACT = f"""
    WITH {_counted_pages_cte("gate_attendance", "$.data", "TRY_CAST(doc ->> '$.statistics.numberOfPages' AS INT)")}
    SELECT request_key, page_id, record_no, {_json_field_sql("scanID", "BIGINT", "scan_id")},
           {_json_field_sql("productCode", name="productcode")}, {_json_field_sql("scanTime", "TIMESTAMP", "scan_time")},
           {_numeric_id_sql("fbMemberID", "member_no")}, {_numeric_id_sql("accountID", "account_no")},
           {_numeric_id_sql("seat", "seat")},
           timezone('America/New_York', timezone('UTC',
               try_strptime(first_date, '%a, %d %b %Y %H:%M:%S GMT'))) AS response_datetime
    FROM records
"""

SHOP_PRODUCTS_EXTRACT = f"""
    WITH {_counted_pages_cte("shop_products", "$.data", "TRY_CAST(doc ->> '$.meta.pagination.total_pages' AS INT)")}
    SELECT request_key, page_id, record_no, {_json_field_sql("id", "BIGINT")}, {_json_field_sql("name")},
           {_json_field_sql("price", _MONEY_TYPE)}, {_json_field_sql("inventory_level", "INT")},
           CASE WHEN json_type(r, '$.categories') = 'ARRAY'
                THEN coalesce(array_to_string(TRY_CAST(r ->> '$.categories[*]' AS BIGINT[]), ','), '')
           END AS categories
    FROM records
"""

SHOP_ORDERS_EXTRACT = f"""
    WITH {until_no_content_cte("shop_orders")}
    SELECT request_key, page_id, record_no, {_json_field_sql("id", "BIGINT")}, {_json_field_sql("email")},
           {_json_field_sql("status")}, {_json_field_sql("total", _MONEY_TYPE)}
    FROM records
"""

SHOP_ORDER_PRODUCTS_FETCH = f"""
    WITH {until_no_content_cte("shop_order_products")}, {KNOWN_ORDERS_CTE}
    SELECT order_id, page_id, record_no, {_json_field_sql("id", "BIGINT")}, {_json_field_sql("name")},
           {_json_field_sql("quantity", "INT")}, {_json_field_sql("price", _MONEY_TYPE)}
    FROM records JOIN orders USING (request_key)
"""

RAFFLE_SALES_EXTRACT = f"""
    WITH {_counted_pages_cte("raffle_sales", "$.items", "coalesce(TRY_CAST(doc ->> '$.totalPages' AS INT), 1)")}
    SELECT request_key, page_id, record_no, {_json_field_sql("id", "BIGINT")}, {_json_field_sql("amount", _MONEY_TYPE)},
           {_json_field_sql("event.code")}, {_json_field_sql("buyer.email")}
    FROM records
"""

CONCESSION_ORDERS_EXTRACT = f"""
    WITH {_until_last_page_cte("concession_orders", "$.results", "(doc ->> '$.end') = 'true' OR n_items = 0")}
    SELECT request_key, page_id, record_no, {_json_field_sql("id", "BIGINT")}, {_json_field_sql("event_code")},
           {_json_field_sql("payment_status", "INT")}, {_json_field_sql("total", _MONEY_TYPE)}, {_json_field_sql("stand.name")}
    FROM records WHERE payment_status BETWEEN 1 AND 8
"""

_TOTAL_REACHED = """n_items = 0 OR coalesce(
    TRY_CAST(doc ->> '$.pagination.pageNumber' AS BIGINT)
        * TRY_CAST(doc ->> '$.pagination.pageSize' AS BIGINT)
        >= TRY_CAST(doc ->> '$.pagination.totalAvailable' AS BIGINT), n_items < 1000)"""

DASHBOARD_JOBS_EXTRACT = f"""
    WITH {_until_last_page_cte("dashboard_jobs", "$.jobs.job", _TOTAL_REACHED)}
    SELECT request_key, page_id, record_no, {_json_field_sql("id")}, {_json_field_sql("status")}, {_json_field_sql("owner.name")},
           {_json_field_sql("tag", name="tag_column")},
           (epoch_us(TRY_CAST(r ->> '$.completedAt' AS TIMESTAMPTZ))
            - epoch_us(TRY_CAST(r ->> '$.startedAt' AS TIMESTAMPTZ))) / 1e6 AS duration_seconds
    FROM records
"""

_NO_NEXT_PAGE = "(TRY_CAST(headers.x_pagination AS JSON) ->> '$.nextPageLink') = ''"

STOCK_ITEMS_EXTRACT = f"""
    WITH {_until_last_page_cte("stock_items", "$", _NO_NEXT_PAGE)}
    SELECT request_key, page_id, record_no, {_json_field_sql("id", "BIGINT")}, {_json_field_sql("name")},
           {_json_field_sql("cost.amount", _MONEY_TYPE)}, {_json_field_sql("cost.unit.name")}, {_json_field_sql("cost.unit.size", "INT")},
           {_json_field_sql("supplier.name")}, {_json_field_sql("bin", "INT")}, {_json_field_sql("active")}
    FROM records
"""

FAN_PROFILES_EXTRACT = f"""
    WITH {_until_last_page_cte("fan_profiles", "$.data", "n_items = 0")}
    SELECT request_key, page_id, record_no, {_json_field_sql("id", "BIGINT")}, {_json_field_sql("email")},
           CASE WHEN regexp_full_match(r ->> '$.birth_date', '(19|[2-9]\\d)\\d\\d-\\d\\d?-\\d\\d?')
                THEN TRY_CAST(r ->> '$.birth_date' AS DATE) END AS birth_date,
           {_json_field_sql("location.city")}
    FROM records
"""

SOCIAL_POSTS_EXTRACT = f"""
    WITH {_chained_pages_cte("social_posts", "$.posts", "doc ->> '$.next_page'", day="request_date")}
    SELECT request_key, page_id, page_seq, record_no, request_date, {_json_field_sql("id", "BIGINT")},
           {_json_field_sql("medium")}, {_json_field_sql("text")}, {_json_field_sql("engagement.likes", "BIGINT")},
           {_json_field_sql("engagement.shares", "BIGINT")}
    FROM records
"""

_NEXT_LINK = """nullif(regexp_extract(headers.link, '<([^>]*)>; *rel="next"', 1), '')"""

JOB_APPLICATIONS_EXTRACT = f"""
    WITH {_chained_pages_cte("job_applications", "$", _NEXT_LINK)}
    SELECT request_key, page_id, page_seq, record_no, {_json_field_sql("id", "BIGINT")}, {_json_field_sql("status")},
           {_json_field_sql("job.title")}
    FROM records
"""


def _first_answer_sql(name: str) -> str:
    entries = f"list_filter(json_extract(r, '$.field_data[*]'), lambda e: (e ->> '$.name') = '{name}')"
    return f"{entries}[1] ->> '$.values[0]' AS {name}"


AD_LEADS_EXTRACT = f"""
    WITH {_chained_pages_cte("ad_leads", "$.data", "doc ->> '$.paging.next'")}
    SELECT request_key, page_id, page_seq, record_no, {_json_field_sql("id")},
           timezone('UTC', TRY_CAST(r ->> '$.created_time' AS TIMESTAMPTZ)) AS created_time,
           {_first_answer_sql("email")}, {_first_answer_sql("interest")}
    FROM records
"""

FAN_ACTIVITIES_EXTRACT = f"""
    WITH {_chained_pages_cte("fan_activities", "$.data", "doc ->> '$.meta.max_activity_id'", "n_items = 0", "'1'")}
    SELECT request_key, page_id, page_seq, record_no, {_json_field_sql("id", "BIGINT")},
           {_json_field_sql("fan_id", "BIGINT")}, {_json_field_sql("kind")}, {_json_field_sql("campaign.name")}
    FROM records
"""

FORMS_AND_SUBMISSIONS_CTE = f"""
    {_counted_pages_cte("form_submissions", "$.submissions", "coalesce(TRY_CAST(doc ->> '$.pages' AS INT), 1)")},
    lists AS (
        SELECT * FROM documents WHERE source = 'form_list' AND json_type(doc, '$.forms') = 'ARRAY'
        QUALIFY page_id = max(page_id) OVER (PARTITION BY request_key, page_no)),
    forms AS (
        SELECT folder_id, {_json_field_sql("id", "BIGINT", "form_id")}
        FROM (SELECT request_key AS folder_id, unnest(doc -> '$.forms[*]') AS r FROM lists)
        GROUP BY ALL HAVING count(*) FILTER ((r ->> '$.name') = 'TEST') = 0)"""

FORM_FOLDER_EXTRACT = f"""
    WITH {FORMS_AND_SUBMISSIONS_CTE}
    SELECT folder_id, form_id, page_id, record_no, {_json_field_sql("id", "BIGINT")},
           {_json_field_sql("timestamp", "TIMESTAMP", "submitted_at")},
           {_json_field_sql("data.email.value", name="email_value")},
           {_json_field_sql("data.rating.value", name="rating_value")},
           {_json_field_sql("data.comment.value", name="comment_value")},
           {_json_field_sql("data.section.value", name="section_value")}
    FROM records JOIN forms ON request_key = form_id::VARCHAR
"""

SOCIAL_AUDIENCE_EXTRACT = f"""
    WITH {_daily_pages_cte("social_audience", "$.mediums")}
    SELECT request_key, page_id, medium_no, channel_no, day, mediums_medium, {_json_field_sql("id", "BIGINT")},
           {_json_field_sql("followers", "BIGINT")}
    FROM (SELECT request_key, page_id, record_no AS medium_no, TRY_CAST(doc ->> '$.day' AS DATE) AS day,
                 records.r ->> '$.medium' AS mediums_medium,
                 unnest(range(1, len(records.r -> '$.channels[*]') + 1))::INT AS channel_no,
                 unnest(records.r -> '$.channels[*]') AS r
          FROM records)
"""

SOCIAL_ASSETS_EXTRACT = f"""
    WITH {_daily_pages_cte("social_assets", "$.entity.by_asset", "(doc ->> '$.entity_id') IS NOT NULL")}
    SELECT request_key, page_id, record_no, doc ->> '$.entity_id' AS entity_id,
           doc ->> '$.entity.entity_name' AS entity_entity_name,
           TRY_CAST(doc ->> '$.start_date' AS DATE) AS start_date,
           TRY_CAST(doc ->> '$.end_date' AS DATE) AS end_date, {_json_field_sql("asset")},
           {_json_field_sql("value", _MONEY_TYPE)}, {_json_field_sql("metrics.impressions", "BIGINT")}
    FROM records
"""


def _metric_sql(header: str, name: str) -> str:
    return f"list_filter(texts, lambda text, i: names[i] = '{header}' AND text IS NOT NULL)[-1] AS {name}"


WEB_REPORT_EXTRACT = f"""
    WITH {_daily_pages_cte("web_report", "$.rows")}
    SELECT request_key AS property_id, request_date AS report_date, page_id, record_no,
           doc ->> '$.dimension_headers[0].name' AS dimension_name,
           r ->> '$.dimension_values[0].value' AS dimension_value,
           {_metric_sql("activeUsers", "active_users")}, {_metric_sql("newUsers", "new_users")},
           {_metric_sql("totalUsers", "total_users")}, {_metric_sql("sessions", "sessions")},
           {_metric_sql("screenPageViews", "screen_page_views")}, {_metric_sql("conversions", "conversions")},
           {_metric_sql("engagedSessions", "engaged_sessions")}, {_metric_sql("eventCount", "event_count")},
           {_metric_sql("eventValue", "event_value")},
           {_metric_sql("userEngagementDuration", "user_engagement_duration")}
    FROM (SELECT *, [h ->> '$.name' FOR h IN json_extract(doc, '$.metric_headers[*]')] AS names,
                 [v ->> '$.value' FOR v IN json_extract(r, '$.metric_values[*]')] AS texts
          FROM records)
"""

LEAGUE_SCHEDULE_EXTRACT = f"""
    WITH {_daily_pages_cte("league_schedule", "$.dates[0].games", "json_type(doc, '$.dates') = 'ARRAY'")}
    SELECT request_key, request_date, page_id, record_no, {_json_field_sql("id", "BIGINT")},
           {_json_field_sql("teams.away.team.name")}, {_json_field_sql("teams.away.score", "INT")},
           {_json_field_sql("teams.home.team.name")}, {_json_field_sql("teams.home.score", "INT")}
    FROM records
"""

WIFI_VISITORS_EXTRACT = f"""
    WITH {_daily_pages_cte("wifi_visitors", "$.data.visitors")}
    SELECT request_key, page_id, record_no, request_date, {_json_field_sql("id", "BIGINT")}, {_json_field_sql("email")},
           {_json_field_sql("visits", "INT")}
    FROM records
"""

DASHBOARD_GROUP_USERS_EXTRACT = f"""
    WITH {_latest_responses_cte("dashboard_groups", "$", "1", "json_type(doc) IN ('ARRAY', 'OBJECT')")},
    located AS (
        SELECT *, list_filter(
            flatten(list_transform(json_keys(doc), lambda k: list_prepend(
                [k], list_transform(json_keys(doc, '$."' || k || '"'), lambda j: [k, j])))),
            lambda p: json_type(doc, '$."' || array_to_string(p, '"."') || '"') = 'ARRAY')[1] AS steps
        FROM answers),
    kept AS (
        SELECT request_key, page_id, coalesce(array_to_string(steps, '.'), '') AS record_path,
               CASE WHEN json_type(doc) = 'ARRAY' THEN doc WHEN steps IS NULL THEN json_array(doc)
                    ELSE doc -> ('$."' || array_to_string(steps, '"."') || '"') END AS items
        FROM located), {_RECORDS_CTE}
    SELECT request_key, page_id, record_no, record_path, {_json_field_sql("id")}, {_json_field_sql("name")},
           CASE WHEN bool_or(json_exists(r, '$.group_id')) OVER (PARTITION BY page_id)
                THEN r ->> '$.group_id' ELSE request_key END AS group_id
    FROM records
"""
