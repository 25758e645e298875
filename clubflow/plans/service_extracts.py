"""Jobs that load stored API responses from the club's other services into warehouse tables.

Each job writes its records to a table named after the feed. Pulls excluded because of a missing
page or a pagination cycle are written to a table with the same name plus `_failed_pulls`.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count_if,
    expr,
    get,
    lit,
    max_by,
    nullif,
    transform,
    transform_values,
    when,
)

from clubflow.functions.json_text import STRING_ARRAY_TYPE, get_json_field, members
from clubflow.functions.times import (
    birth_date,
    parse_http_date,
    seconds_between,
    to_utc_ntz,
)
from clubflow.functions.values import MONEY, digits_or, try_parse_as
from clubflow.operators.chains import COMPLETE
from clubflow.operators.columns import rename_reserved
from clubflow.operators.joins import inner_join_no_left_broadcast, build_lookup_table
from clubflow.operators.merge import get_latest_per_key
from clubflow.operators.nested import (
    explode_records,
    parse_json_records,
    map_to_columns,
    extract_columns_by_header,
)
from clubflow.operators.shapes import find_records
from clubflow.operators.validation import Model, not_null_checks
from clubflow.operators.warehouse_types import conform_types, infer_warehouse_types
from clubflow.session import run_concurrently
from clubflow.sinks.warehouse import Warehouse
from clubflow.sources.api.catalogue import FEEDS, PAYOUT_COLUMNS, WEB_METRICS
from clubflow.sources.api.pulls import (
    PullResults,
    extract_all_records,
    parse_pages,
    report_runs,
    classify_response_error,
    assess_pulls,
)
from clubflow.sources.api.records import infer_and_flatten_records
from clubflow.sources.csv_files import read_csv_records
from clubflow.sources.tables import read_table
from clubflow.storage import materialize

ARENA_TIME_ZONE = "America/New_York"
# The concession service's codes for orders that count as sales.
PAID_STATUS_FILTER = "payment_status BETWEEN 1 AND 8"
SKIPPED_FORM_NAMES = ("TEST",)

_CONTEXT_TYPES = {
    "request_key": "string",
    "request_date": "date",
    "page_id": "bigint",
    "page_seq": "int",
    "record_no": "int",
}
_NUMBERED_CONTEXT_COLUMNS = ("request_key", "page_id", "record_no")
_CHAINED_CONTEXT_COLUMNS = ("request_key", "page_id", "page_seq", "record_no")


def _read_vendor_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vendor_pages")


def _build_model(context_columns: Sequence[str], fields: Mapping[str, str]) -> Model:
    field_types = {
        path.replace(".", "_"): data_type for path, data_type in fields.items()
    }
    return Model(
        {**{name: _CONTEXT_TYPES[name] for name in context_columns}, **field_types},
        not_null_checks("page_id"),
    )


def _parse_records(
    pages: DataFrame, fields: Mapping[str, str], *extra_columns: Column | str
) -> DataFrame:
    """Explode pages into typed records, retaining their request and page metadata."""
    selected_pages = pages.select(
        "request_key", "request_date", "page_id", "page_seq", *extra_columns, "records"
    )
    return parse_json_records(explode_records(selected_pages), fields)


def _envelope_field(path: str, data_type: str = "string") -> Column:
    return try_parse_as(col(f"envelope.`{path}`"), data_type).alias(
        path.replace(".", "_")
    )


def _store(
    warehouse: Warehouse | None,
    table_name: str,
    records: DataFrame,
    model: Model,
    failures: DataFrame,
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(records.sparkSession)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(table_name, model.project(records), model),
        lambda: warehouse.replace(f"{table_name}_failed_pulls", failures),
    )
    return warehouse.table(table_name)


def extract_feed(
    pages: DataFrame,
    source: str,
    fields: Mapping[str, str],
    warehouse: Warehouse | None = None,
    context_columns: Sequence[str] = _NUMBERED_CONTEXT_COLUMNS,
) -> DataFrame:
    """Load a feed from the catalogue, using `fields` to map dotted JSON paths to data types."""
    pulls = assess_pulls(pages, FEEDS[source])
    records = _parse_records(pulls.pages, fields)
    return _store(
        warehouse,
        source,
        records,
        _build_model(context_columns, fields),
        pulls.failures,
    )


def undeclared_feed_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    source: str = "stock_items",
) -> DataFrame:
    """Load a feed with an inferred schema, creating a column for every field found in any record.

    Types are inferred from all records and fall back to string on conflict. Arrays become JSON strings.
    """
    pulls = assess_pulls(_read_vendor_pages(spark, data_dir), FEEDS[source])
    records = infer_and_flatten_records(pulls.pages, FEEDS[source])
    conformed = conform_types(records, infer_warehouse_types(records))
    return _store(
        warehouse,
        f"{source}_inferred",
        conformed,
        Model(dict(conformed.dtypes)),
        pulls.failures,
    )


def gate_attendance_extract(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load turnstile scans with the response timestamp, replacing non-numeric IDs with '999'."""
    pulls = assess_pulls(_read_vendor_pages(spark, data_dir), FEEDS["gate_attendance"])
    id_fields = {"member_no": "fbMemberID", "account_no": "accountID", "seat": "seat"}
    fields = {"scanID": "bigint", "productCode": "string", "scanTime": "timestamp_ntz"}
    first_page_times = build_lookup_table(
        pulls.responses.filter("usable AND page_no = 1"),
        ["request_key"],
        response_datetime=parse_http_date(
            max_by("headers.date", "page_id"), ARENA_TIME_ZONE
        ),
    )
    pages = pulls.pages.join(first_page_times, "request_key", "left")
    scans = (
        _parse_records(
            pages,
            {**fields, **dict.fromkeys(id_fields.values(), "string")},
            "response_datetime",
        )
        .withColumns(
            {
                name: digits_or(col(source_field))
                for name, source_field in id_fields.items()
            }
        )
        .withColumnsRenamed(
            {"scanID": "scan_id", "productCode": "productcode", "scanTime": "scan_time"}
        )
    )
    columns = {
        "scan_id": "bigint",
        "productcode": "string",
        "scan_time": "timestamp_ntz",
        **dict.fromkeys(id_fields, "string"),
        "response_datetime": "timestamp_ntz",
    }
    return _store(
        warehouse,
        "gate_attendance",
        scans,
        _build_model(_NUMBERED_CONTEXT_COLUMNS, columns),
        pulls.failures,
    )


def shop_products_extract(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the web shop's products, with category IDs as a comma-separated string."""
    pulls = assess_pulls(_read_vendor_pages(spark, data_dir), FEEDS["shop_products"])
    fields = {
        "id": "bigint",
        "name": "string",
        "price": MONEY,
        "inventory_level": "int",
    }
    products = _parse_records(
        pulls.pages, {**fields, "categories": "array<bigint>"}
    ).withColumn("categories", array_join(col("categories").cast("array<string>"), ","))
    model = _build_model(_NUMBERED_CONTEXT_COLUMNS, {**fields, "categories": "string"})
    return _store(warehouse, "shop_products", products, model, pulls.failures)


def shop_orders_extract(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load web shop orders for stores whose pagination completed rather than stopping on an error."""
    fields = {"id": "bigint", "email": "string", "status": "string", "total": MONEY}
    return extract_feed(
        _read_vendor_pages(spark, data_dir), "shop_orders", fields, warehouse
    )


def get_known_orders(pages: DataFrame) -> DataFrame:
    """Return each distinct `order_id` found on any page, with the `request_key` for its line items."""
    ids = parse_json_records(
        extract_all_records(pages, [FEEDS["shop_orders"]]), {"id": "bigint"}
    )
    orders = ids.filter("id IS NOT NULL").select("id").distinct()
    return orders.selectExpr("id AS order_id", "string(id) AS request_key")


def shop_order_products_fetch(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the line items of every known order. Orders that were never requested count as failed pulls."""
    pages = _read_vendor_pages(spark, data_dir)
    orders, pulls = run_concurrently(
        spark,
        lambda: materialize(get_known_orders(pages)),
        lambda: assess_pulls(pages, FEEDS["shop_order_products"]),
    )
    fields = {"id": "bigint", "name": "string", "quantity": "int", "price": MONEY}
    matched_pages = pulls.pages.join(orders, "request_key", "left_semi")
    line_items = _parse_records(
        matched_pages, fields, col("request_key").try_cast("bigint").alias("order_id")
    )
    model = Model(
        {"order_id": "bigint", "page_id": "bigint", "record_no": "int", **fields},
        not_null_checks("order_id"),
    )
    return _store(
        warehouse,
        "shop_order_products",
        line_items,
        model,
        _find_incomplete_pulls(orders, pulls),
    )


def _find_incomplete_pulls(
    expected_requests: DataFrame, pulls: PullResults
) -> DataFrame:
    pull_states = expected_requests.join(pulls.report, "request_key", "left").fillna(
        {"state": "not_asked"}
    )
    return pull_states.filter(col("state") != COMPLETE)


def raffle_sales_extract(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load raffle sales with the event code and the buyer's email address."""
    fields = {
        "id": "bigint",
        "amount": MONEY,
        "event.code": "string",
        "buyer.email": "string",
    }
    return extract_feed(
        _read_vendor_pages(spark, data_dir), "raffle_sales", fields, warehouse
    )


def concession_orders_extract(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load concession orders whose payment status counts as a sale."""
    pulls = assess_pulls(
        _read_vendor_pages(spark, data_dir), FEEDS["concession_orders"]
    )
    fields = {
        "id": "bigint",
        "event_code": "string",
        "payment_status": "int",
        "total": MONEY,
        "stand.name": "string",
    }
    orders = _parse_records(pulls.pages, fields).filter(PAID_STATUS_FILTER)
    return _store(
        warehouse,
        "concession_orders",
        orders,
        _build_model(_NUMBERED_CONTEXT_COLUMNS, fields),
        pulls.failures,
    )


def mail_members_extract(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the members of every mailing list."""
    fields = {
        "id": "string",
        "email_address": "string",
        "status": "string",
        "stats.opens": "int",
    }
    return extract_feed(
        _read_vendor_pages(spark, data_dir), "mail_members", fields, warehouse
    )


def form_folder_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    skip_names: Collection[str] = SKIPPED_FORM_NAMES,
    skip_ids: Collection[int] = (),
    answer_fields: Sequence[str] = ("email", "rating", "comment", "section"),
) -> DataFrame:
    """Load the submissions for the forms in each folder.

    The stored table has a column for every answer field found; only those in `answer_fields` are returned.
    """
    pages = _read_vendor_pages(spark, data_dir)
    forms, pulls = run_concurrently(
        spark,
        lambda: materialize(get_listed_forms(pages, skip_names, skip_ids)),
        lambda: assess_pulls(pages, FEEDS["form_submissions"]),
    )
    base_columns = [
        "folder_id",
        "form_id",
        "page_id",
        "record_no",
        "id",
        "submitted_at",
    ]
    matched_pages = inner_join_no_left_broadcast(
        pulls.pages, forms, "request_key"
    ).select(*base_columns[:3], "records")
    submissions = materialize(parse_submissions(explode_records(matched_pages)))
    wide_submissions, column_names = map_to_columns(
        submissions, "answers", "_value", required=answer_fields
    )
    model = Model(dict(wide_submissions.dtypes), not_null_checks("form_id", "page_id"))
    stored = _store(
        warehouse,
        "form_submissions",
        wide_submissions,
        model,
        _find_incomplete_pulls(forms, pulls),
    )
    return stored.select(*base_columns, *(column_names[key] for key in answer_fields))


def parse_submissions(records: DataFrame) -> DataFrame:
    """Parse each `record` into `id`, `submitted_at` and an `answers` map."""
    parsed = parse_json_records(
        records, {"id": "bigint", "timestamp": "timestamp_ntz", "data": "string"}
    )
    answers = transform_values(
        members(col("data")), lambda _, answer: get_json_field(answer, "value")
    )
    return (
        parsed.withColumnRenamed("timestamp", "submitted_at")
        .withColumn("answers", answers)
        .drop("data")
    )


def get_listed_forms(
    pages: DataFrame, skip_names: Collection[str] = (), skip_ids: Collection[int] = ()
) -> DataFrame:
    """Return the `folder_id`, `form_id` and submissions `request_key` of each form that is not skipped."""
    form_list_pages = parse_pages(pages, FEEDS["form_list"]).filter("usable")
    latest_pages = get_latest_per_key(
        form_list_pages.selectExpr(
            "request_key AS folder_id", "page_no", "page_id", "records"
        ),
        ["folder_id", "page_no"],
        ["page_id"],
    )
    is_skipped = col("name").isin(list(skip_names)) | col("id").isin(list(skip_ids))
    return (
        parse_json_records(
            explode_records(latest_pages), {"id": "bigint", "name": "string"}
        )
        .filter("id IS NOT NULL")
        .groupBy("folder_id", "id")
        .agg(count_if(is_skipped).alias("n_unwanted"))
        .filter("n_unwanted = 0")
        .selectExpr("folder_id", "id AS form_id", "string(id) AS request_key")
    )


def dashboard_jobs_extract(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the dashboard server's background jobs with their duration in seconds."""
    pulls = assess_pulls(_read_vendor_pages(spark, data_dir), FEEDS["dashboard_jobs"])
    passthrough_fields = {"id": "string", "status": "string", "owner.name": "string"}
    fields = {
        **passthrough_fields,
        "tag": "string",
        "startedAt": "timestamp",
        "completedAt": "timestamp",
    }
    jobs = rename_reserved(_parse_records(pulls.pages, fields)).withColumn(
        "duration_seconds", seconds_between(col("startedAt"), col("completedAt"))
    )
    model = _build_model(
        _NUMBERED_CONTEXT_COLUMNS,
        {**passthrough_fields, "tag_column": "string", "duration_seconds": "double"},
    )
    return _store(warehouse, "dashboard_jobs", jobs, model, pulls.failures)


def stock_items_extract(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load inventory items. `active` stays a string because the API has sent both letters and booleans."""
    fields = {
        "id": "bigint",
        "name": "string",
        "cost.amount": MONEY,
        "cost.unit.name": "string",
        "cost.unit.size": "int",
        "supplier.name": "string",
        "bin": "int",
        "active": "string",
    }
    return extract_feed(
        _read_vendor_pages(spark, data_dir), "stock_items", fields, warehouse
    )


def fan_profiles_extract(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load fan profiles, setting invalid birth dates to null."""
    pulls = assess_pulls(_read_vendor_pages(spark, data_dir), FEEDS["fan_profiles"])
    fields = {
        "id": "bigint",
        "email": "string",
        "birth_date": "string",
        "location.city": "string",
    }
    fans = _parse_records(pulls.pages, fields).withColumn(
        "birth_date", birth_date(col("birth_date"))
    )
    model = _build_model(_NUMBERED_CONTEXT_COLUMNS, {**fields, "birth_date": "date"})
    return _store(warehouse, "fan_profiles", fans, model, pulls.failures)


def social_posts_extract(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load daily social media posts with their like and share counts."""
    fields = {
        "id": "bigint",
        "medium": "string",
        "text": "string",
        "engagement.likes": "bigint",
        "engagement.shares": "bigint",
    }
    context_columns = (*_CHAINED_CONTEXT_COLUMNS, "request_date")
    return extract_feed(
        _read_vendor_pages(spark, data_dir),
        "social_posts",
        fields,
        warehouse,
        context_columns,
    )


def job_applications_extract(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load applications for the club's job openings."""
    fields = {"id": "bigint", "status": "string", "job.title": "string"}
    return extract_feed(
        _read_vendor_pages(spark, data_dir),
        "job_applications",
        fields,
        warehouse,
        _CHAINED_CONTEXT_COLUMNS,
    )


def ad_leads_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    questions: Sequence[str] = ("email", "interest"),
) -> DataFrame:
    """Load the leads from every ad form, with the first answer to each of the `questions`."""
    pulls = assess_pulls(_read_vendor_pages(spark, data_dir), FEEDS["ad_leads"])

    def get_first_answer(question: str) -> Column:
        entries = F.filter(
            "field_data", lambda entry: get_json_field(entry, "name") == question
        )
        return get(get_json_field(get(entries, 0), "values", STRING_ARRAY_TYPE), 0)

    fields = {
        "id": "string",
        "created_time": "timestamp",
        "field_data": "array<string>",
    }
    leads = _parse_records(pulls.pages, fields).withColumns(
        {
            "created_time": to_utc_ntz(col("created_time")),
            **{question: get_first_answer(question) for question in questions},
        }
    )
    columns = {
        "id": "string",
        "created_time": "timestamp_ntz",
        **dict.fromkeys(questions, "string"),
    }
    return _store(
        warehouse,
        "ad_leads",
        leads,
        _build_model(_CHAINED_CONTEXT_COLUMNS, columns),
        pulls.failures,
    )


def fan_activities_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    resume: bool = False,
) -> DataFrame:
    """Load fan campaign activities.

    With `resume`, the load is incremental: each pull starts at its highest stored ID and appends newer rows.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table_name = "fan_activities"
    fields = {
        "id": "bigint",
        "fan_id": "bigint",
        "kind": "string",
        "campaign.name": "string",
    }
    if not (resume and warehouse.exists(table_name)):
        return extract_feed(
            _read_vendor_pages(spark, data_dir),
            table_name,
            fields,
            warehouse,
            _CHAINED_CONTEXT_COLUMNS,
        )
    watermarks = materialize(get_activity_watermarks(warehouse.table(table_name)))
    pulls = assess_pulls(
        _read_vendor_pages(spark, data_dir), FEEDS[table_name], start_tokens=watermarks
    )
    records = _parse_records(
        pulls.pages.join(watermarks, "request_key", "left"), fields, "start_token"
    )
    model = _build_model(_CHAINED_CONTEXT_COLUMNS, fields)
    new_records = records.filter("(id <= bigint(start_token)) IS NOT TRUE")
    warehouse.append(table_name, model.project(new_records), model)
    warehouse.replace(f"{table_name}_failed_pulls", pulls.failures)
    return warehouse.table(table_name)


def get_activity_watermarks(activities: DataFrame) -> DataFrame:
    """Return the highest activity ID per `request_key` as the `start_token` to resume from."""
    return activities.groupBy("request_key").agg(
        F.max("id").cast("string").alias("start_token")
    )


def social_audience_extract(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load daily follower counts per channel, with the report date and medium."""
    pulls = assess_pulls(_read_vendor_pages(spark, data_dir), FEEDS["social_audience"])
    reports = pulls.pages.select(
        "request_key", "page_id", _envelope_field("day", "date"), "records"
    )
    mediums = parse_json_records(
        explode_records(reports, place="medium_no"),
        {"medium": "string", "channels": "array<string>"},
    ).withColumnRenamed("medium", "mediums_medium")
    fields = {"id": "bigint", "followers": "bigint"}
    channels = parse_json_records(
        explode_records(mediums, "channels", "channel_no"), fields
    )
    parent_fields = {
        "medium_no": "int",
        "channel_no": "int",
        "day": "date",
        "mediums_medium": "string",
    }
    model = _build_model(["request_key", "page_id"], {**parent_fields, **fields})
    return _store(warehouse, "social_audience", channels, model, pulls.failures)


def social_assets_extract(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the daily value of each sponsorship asset, with the report's entity and date range."""
    pulls = assess_pulls(_read_vendor_pages(spark, data_dir), FEEDS["social_assets"])
    envelope_fields = {
        "entity_id": "string",
        "entity.entity_name": "string",
        "start_date": "date",
        "end_date": "date",
    }
    fields = {"asset": "string", "value": MONEY, "metrics.impressions": "bigint"}
    assets = _parse_records(
        pulls.pages,
        fields,
        *(_envelope_field(*field) for field in envelope_fields.items()),
    )
    model = _build_model(_NUMBERED_CONTEXT_COLUMNS, {**envelope_fields, **fields})
    return _store(warehouse, "social_assets", assets, model, pulls.failures)


def web_report_extract(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load web analytics reports, mapping values to columns by header. Values remain strings."""
    header_fields = {
        "dimension_headers": STRING_ARRAY_TYPE,
        "metric_headers": STRING_ARRAY_TYPE,
    }
    pulls = assess_pulls(
        _read_vendor_pages(spark, data_dir), FEEDS["web_report"], header_fields
    )
    rows = _parse_records(
        pulls.pages,
        {"dimension_values": "array<string>", "metric_values": "array<string>"},
        get_json_field(get("envelope.dimension_headers", 0), "name").alias(
            "dimension_name"
        ),
        transform(
            "envelope.metric_headers",
            lambda header_json: get_json_field(header_json, "name"),
        ).alias("headers"),
    )
    metric_headers = {
        re.sub("(?=[A-Z])", "_", header).lower(): header for header in WEB_METRICS
    }
    metric_values = transform(
        "metric_values", lambda value_json: get_json_field(value_json, "value")
    )
    report = (
        extract_columns_by_header(rows, col("headers"), metric_values, metric_headers)
        .withColumn(
            "dimension_value", get_json_field(get("dimension_values", 0), "value")
        )
        .withColumnsRenamed(
            {"request_key": "property_id", "request_date": "report_date"}
        )
    )
    context_fields = {
        "property_id": "string",
        "report_date": "date",
        "page_id": "bigint",
        "record_no": "int",
    }
    string_fields = dict.fromkeys(
        ["dimension_name", "dimension_value", *metric_headers], "string"
    )
    return _store(
        warehouse,
        "web_report",
        report,
        _build_model([], {**context_fields, **string_fields}),
        pulls.failures,
    )


def league_schedule_extract(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the league's games for each requested date, which is the first date in the response."""
    pulls = assess_pulls(_read_vendor_pages(spark, data_dir), FEEDS["league_schedule"])
    fields = {
        "id": "bigint",
        "teams.away.team.name": "string",
        "teams.away.score": "int",
        "teams.home.team.name": "string",
        "teams.home.score": "int",
    }
    game_pages = pulls.pages.withColumn(
        "records", get_json_field(get("records", 0), "games", STRING_ARRAY_TYPE)
    )
    model = _build_model(
        ["request_key", "request_date", "page_id", "record_no"], fields
    )
    return _store(
        warehouse,
        "league_schedule",
        _parse_records(game_pages, fields),
        model,
        pulls.failures,
    )


def wifi_visitors_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Load Wi-Fi visitors per venue and day.

    Given a date range, only those dates are read and overwritten; existing rows outside the range
    are preserved. A null `request_date` is treated as earlier than any date.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table_name = "wifi_visitors"
    request_date = col("request_date")
    in_date_range = lit(True)
    if first_day:
        in_date_range &= request_date.isNotNull() & (request_date >= first_day)
    if last_day:
        in_date_range &= request_date.isNull() | (request_date <= last_day)
    pulls = assess_pulls(
        _read_vendor_pages(spark, data_dir).filter(in_date_range), FEEDS[table_name]
    )
    fields = {"id": "bigint", "email": "string", "visits": "int"}
    model = _build_model((*_NUMBERED_CONTEXT_COLUMNS, "request_date"), fields)
    visitors = model.project(_parse_records(pulls.pages, fields))
    failures = pulls.failures
    if warehouse.exists(table_name):
        visitors = visitors.union(warehouse.table(table_name).filter(~in_date_range))
    if warehouse.exists(f"{table_name}_failed_pulls"):
        failures = failures.union(
            warehouse.table(f"{table_name}_failed_pulls").filter(~in_date_range)
        )
    return _store(warehouse, table_name, visitors, model, failures)


def payout_report_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    max_polls: int | None = 10,
) -> DataFrame:
    """Load every payout report that was ready within `max_polls` polls (no limit if None)."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return load_reports(
        _read_vendor_pages(spark, data_dir),
        "payout",
        PAYOUT_COLUMNS,
        warehouse,
        "payouts",
        max_polls,
    )


def load_reports(
    pages: DataFrame,
    service: str,
    columns: Mapping[str, str],
    warehouse: Warehouse,
    table_name: str,
    max_polls: int | None = None,
) -> DataFrame:
    """Load CSV reports from a service that generates them asynchronously: 'payout' or 'parking'.

    Raw files are stored in `{service}_files`, and runs without a file in `{table_name}_failed_pulls`.
    """
    files_table = f"{service}_files"
    failures_table = f"{table_name}_failed_pulls"
    downloads = pages.filter((col("source") == files_table) & (col("status") == 200))
    files = build_lookup_table(
        downloads.withColumnRenamed("request_key", "file_url"),
        ["file_url"],
        content=expr("max_by(binary(body), page_id)"),
    )
    runs = report_runs(pages, FEEDS[f"{service}_runs"], max_polls).join(
        files, "file_url", "left"
    )
    run_columns = ["run_id", "report_date", "file_url"]
    warehouse.replace_several(
        runs.withColumn(
            "state", expr("nvl2(file_url, 'no_file', nvl(status, 'pending'))")
        ),
        when(col("content").isNull(), failures_table).otherwise(files_table),
        {
            files_table: [*run_columns, "content"],
            failures_table: [*run_columns, "state"],
        },
    )
    records = read_csv_records(warehouse.table(files_table).drop("file_url"), columns)
    model = Model({"run_id": "string", "report_date": "date", **columns})
    return warehouse.replace_with_rejects(
        table_name, records, model, ["run_id", "problem", "raw_fields"]
    )


def dashboard_group_users_extract(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the members of each dashboard group, auto-detecting the record path in each response.

    `group_id` is set to the requested group, unless any record on the page has its own `group_id` field.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    # Ignore `error_body`: in this feed any object can be a record, including one with a message field.
    rejection_reason = nullif(
        classify_response_error(lit(True)), lit("error_body")
    ).alias("reason")
    responses = _read_vendor_pages(spark, data_dir).filter(
        "source = 'dashboard_groups'"
    )
    classified_responses = materialize(
        responses.select("request_key", "page_id", "status", "body", rejection_reason)
    )
    valid_responses = classified_responses.filter("reason IS NULL").select(
        "request_key", "page_id", "body"
    )
    pages = find_records(
        get_latest_per_key(valid_responses, ["request_key"], ["page_id"])
    ).withColumn(
        "names_groups",
        expr(
            "exists(records, record -> array_contains(json_object_keys(record), 'group_id'))"
        ),
    )
    fields = {"id": "string", "name": "string", "group_id": "string"}
    users = parse_json_records(explode_records(pages), fields).withColumn(
        "group_id", expr("if(names_groups, group_id, request_key)")
    )
    model = _build_model(_NUMBERED_CONTEXT_COLUMNS, {"record_path": "string", **fields})
    run_concurrently(
        spark,
        lambda: warehouse.replace("group_users", model.project(users), model),
        lambda: warehouse.replace(
            "group_users_rejected_pages",
            classified_responses.filter("reason IS NOT NULL"),
        ),
    )
    return warehouse.table("group_users")
