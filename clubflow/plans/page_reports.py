"""Monitoring reports on raw API responses, for operators of the extraction jobs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    inline,
    lead,
    lit,
)

from clubflow.functions.json_text import is_document
from clubflow.functions.names import RESERVED_SUFFIX, clean_field_name, name_verdict
from clubflow.functions.times import utc_day_bounds
from clubflow.operators.chains import COMPLETE
from clubflow.operators.nested import explode_records
from clubflow.operators.shapes import flat_records, count_json_leaves
from clubflow.plans.service_extracts import get_known_orders
from clubflow.sinks.warehouse import Warehouse
from clubflow.sources.api.catalogue import FEEDS
from clubflow.sources.api.pulls import (
    build_numbered_report,
    classify_rejected_pages,
    parse_pages,
)
from clubflow.sources.tables import read_table
from clubflow.sources.ticket_pages import parse_ticket_pages

# Reserved words that are most likely to appear as field names in a feed.
COMMON_RESERVED_WORDS = tuple(
    "default end group language order percent start table tag timestamp user".split()
)


def page_triage(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split all responses into `usable_pages` and `rejected_pages`, and return each page's verdict.

    Each request has at most one usable page: its latest valid response, even if a later attempt failed.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    pages = read_table(spark, data_dir, "vendor_pages")
    file_sources = [source for source, feed in FEEDS.items() if not feed.is_json]
    rejects = classify_rejected_pages(
        pages, expects_json=~col("source").isin(file_sources)
    )
    classified = pages.join(rejects, "page_id", "left").fillna({"verdict": "usable"})
    warehouse.replace_several(
        classified,
        expr("if(verdict = 'usable', 'usable_pages', 'rejected_pages')"),
        {"usable_pages": classified.columns, "rejected_pages": classified.columns},
    )
    stored = warehouse.table("usable_pages").union(warehouse.table("rejected_pages"))
    return stored.select("page_id", "source", "verdict")


def record_flatten_depth(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    source: str = "stock_items",
    separator: str = ".",
    depth: int = 1,
) -> DataFrame:
    """Flatten the records of each top-level JSON array to `depth` and return one row per field.

    Records whose flattened field names collide are written to `colliding_records` instead.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    body = col("body")
    pages = (
        read_table(spark, data_dir, "vendor_pages")
        .filter((col("source") == source) & (col("status") == 200))
        .filter(body.rlike(r"\A\s*\[") & is_document(body))
        .select("page_id", flat_records(body, separator, depth).alias("records"))
    )
    records = explode_records(pages)
    has_name_collision = "size(array_distinct(record.field_name)) < size(record)"
    warehouse.replace_several(
        records,
        expr(f"if({has_name_collision}, 'colliding_records', 'flat_records')"),
        {"flat_records": records.columns, "colliding_records": records.columns},
    )
    return warehouse.table("flat_records").select(
        "page_id", "record_no", inline("record")
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's JSON paths and value types, with when they were first and last seen.

    A path with multiple types or a late `first_seen` reveals schema drift before it breaks a load.
    """
    pages = read_table(spark, data_dir, "vendor_pages")
    documents = pages.filter((col("status") == 200) & is_document(col("body")))
    return (
        count_json_leaves(documents, "body", ["source", "page_id", "fetched_at"])
        .groupBy("source", "path", "kind")
        .agg(
            F.sum("n_values").alias("n_values"),
            count("*").alias("n_pages"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def column_name_check(
    spark: SparkSession,
    data_dir: str,
    *,
    reserved: Collection[str] = COMMON_RESERVED_WORDS,
) -> DataFrame:
    """Check whether each ticketing feed field name is a valid column name, and suggest a name to use."""
    parsed = parse_ticket_pages(read_table(spark, data_dir, "ticket_pages"))
    return (
        explode_records(parsed.select("endpoint", "records"))
        .selectExpr(
            "endpoint", "explode(array_distinct(json_object_keys(record))) AS raw_name"
        )
        .groupBy("endpoint", "raw_name")
        .agg(count("*").alias("n_records"))
        .withColumn("clean_name", clean_field_name(col("raw_name")))
        .withColumn("verdict", name_verdict(col("clean_name"), reserved))
        .withColumn(
            "renamed",
            expr(f"clean_name || if(verdict = 'reserved', '{RESERVED_SUFFIX}', '')"),
        )
    )


def backfill_window_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days to backfill for each daily pull, with the date bounds needed to request them.

    These are the days with no HTTP 200 response between the pull's first and last request dates.
    """
    pull_keys = ["source", "request_key"]
    next_request_date = lead("request_date").over(
        Window.partitionBy(*pull_keys).orderBy("request_date")
    )
    # Aggregate to one row per pull and day before the window, then expand each row up to the next date.
    days = (
        read_table(spark, data_dir, "vendor_pages")
        .filter("request_date IS NOT NULL")
        .groupBy(*pull_keys, "request_date")
        .agg(count("*").alias("n_rows"), expr("count_if(status = 200) AS n_good"))
        .withColumn(
            "span", coalesce(datediff(next_request_date, "request_date"), lit(1))
        )
        .selectExpr("*", "explode(sequence(0, span - 1)) AS later")
    )
    return (
        days.filter("later > 0 OR n_good = 0")
        .selectExpr(
            *pull_keys,
            "date_add(request_date, later) AS day",
            "if(later = 0, n_rows, 0) AS n_attempts",
        )
        .withColumns(utc_day_bounds(col("day")))
    )


def order_fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known orders whose product lines are not fully fetched, with the next page to request."""
    pages = read_table(spark, data_dir, "vendor_pages")
    feed = FEEDS["shop_order_products"]
    progress = build_numbered_report(parse_pages(pages, feed), feed)
    return (
        get_known_orders(pages)
        .join(progress, "request_key", "left")
        .filter(~col("state").eqNullSafe(COMPLETE))
        .selectExpr(
            "order_id",
            "int(nvl(first_missing, 1)) AS next_page_no",
            "nvl(n_responses, 0) AS n_responses",
            "last_attempt",
        )
    )
