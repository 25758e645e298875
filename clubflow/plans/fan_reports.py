"""Fan reports covering email addresses, audience sizes and traffic to the club's websites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    get_json_object,
    lit,
    to_date,
    when,
    xxhash64,
)

from clubflow.functions.values import sum_money, normalize_email
from clubflow.operators.batching import batch_number
from clubflow.operators.joins import build_lookup_table
from clubflow.operators.ordering import with_row_number
from clubflow.operators.sessions import sessionize
from clubflow.operators.statistics import (
    estimate_distinct_bounds,
    approx_rolling_distinct,
)
from clubflow.sources.api.catalogue import FEEDS
from clubflow.sources.api.pulls import extract_all_records
from clubflow.sources.tables import read_table

# JSON path of the email field in each source's records.
EMAIL_PATHS = {
    "mail_members": "email_address",
    "fan_profiles": "email",
    "wifi_visitors": "email",
    "raffle_sales": "buyer.email",
    "shop_orders": "email",
}
SESSION_GAP_MINUTES = 30
ENGAGED_SESSION_CONDITION = (
    "length_micros > 10000000 OR conversions > 0 OR page_views >= 2"
)


def fan_email_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct email in the vendor feeds with its sources and matching CRM account, if any."""
    feeds = [FEEDS[source] for source in EMAIL_PATHS]
    raw_email = coalesce(
        *(
            when(col("source") == source, get_json_object("record", f"$.{path}"))
            for source, path in EMAIL_PATHS.items()
        )
    )
    source_aggs = [
        expr(f"if(bool_or(source = '{name}'), '{name}', NULL)")
        for name in sorted(EMAIL_PATHS)
    ]
    emails = (
        extract_all_records(read_table(spark, data_dir, "vendor_pages"), feeds)
        .select("source", "fetched_at", explode(array(raw_email)).alias("email"))
        .filter("contains(email, '@')")
        .groupBy(normalize_email(col("email")).alias("email"))
        .agg(
            count("*").alias("n_records"),
            concat_ws(",", *source_aggs).alias("sources"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    accounts = (
        read_table(spark, data_dir, "fan_contacts")
        .groupBy(normalize_email(col("email")).alias("email"))
        .agg(F.min("account_id").alias("account_id"))
    )
    return emails.join(accounts, "email", "left")


def audience_size_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bounds on the number of distinct emails in each audience using a cardinality sketch."""
    email_hashes = (
        read_table(spark, data_dir, "fan_contacts")
        .filter("opted_in AND contains(email, '@')")
        .select("account_id", xxhash64(normalize_email(col("email"))).alias("address"))
    )
    members = read_table(spark, data_dir, "group_members").filter("removed_at IS NULL")
    return estimate_distinct_bounds(
        members.join(email_hashes, "account_id"), ["group_name"], "address"
    )


def distinct_keys_first_seen(
    spark: SparkSession, data_dir: str, *, batch_size: int = 25
) -> DataFrame:
    """Number the accounts with ticket changes by first occurrence and assign them to lookup batches."""
    accounts = (
        read_table(spark, data_dir, "ticket_updates")
        .filter("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(F.min("change_id").alias("first_change_id"), count("*").alias("n_changes"))
    )
    ordered = with_row_number(accounts, ["first_change_id"], "seen_order")
    return ordered.withColumn("batch_no", batch_number("seen_order", batch_size))


def daily_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten daily web metrics per site and channel from the raw hits.

    A session is engaged if it lasts over ten seconds, has a purchase or has at least two page views.
    Active users have an engaged session, and new users first visited the site that day. Hits with a
    null `visitor_id` count toward event metrics only.
    """
    hits = read_table(spark, data_dir, "web_hits").withColumn(
        "report_date", to_date("hit_at")
    )
    group_cols = ["property_id", "report_date", "channel"]
    metrics = {
        "page_views": expr("if(event_name = 'page_view', 1, 0)"),
        "conversions": expr("if(event_name = 'purchase', 1, 0)"),
        "event_count": lit(1),
        "event_value": col("event_value"),
    }
    # Resent hits are exact duplicate rows, so distinct() is enough to deduplicate them.
    visitor_metrics = (
        sessionize(
            hits.distinct(),
            [*group_cols, "visitor_id"],
            "hit_at",
            SESSION_GAP_MINUTES,
            **metrics,
        )
        .groupBy(*group_cols, "visitor_id")
        .agg(
            count("visitor_id").alias("sessions"),
            expr(
                f"count(visitor_id) FILTER (WHERE {ENGAGED_SESSION_CONDITION}) AS engaged_sessions"
            ),
            expr("sum(nvl2(visitor_id, length_micros, 0)) AS micros"),
            *(F.sum(name).alias(name) for name in metrics),
        )
    )
    first_visits = build_lookup_table(
        hits, ["property_id", "visitor_id"], first_day=F.min("report_date")
    )
    sum_cols = (
        "sessions",
        "page_views",
        "conversions",
        "engaged_sessions",
        "event_count",
    )
    return (
        visitor_metrics.join(first_visits, ["property_id", "visitor_id"], "left")
        .groupBy(*group_cols)
        .agg(
            expr("count_if(engaged_sessions > 0) AS active_users"),
            expr("count_if(first_day = report_date) AS new_users"),
            count("visitor_id").alias("total_users"),
            *(F.sum(name).alias(name) for name in sum_cols),
            sum_money("event_value").alias("event_value"),
            expr(
                "double(sum(cast(micros AS decimal(18,0)))) / 1e6 AS engagement_seconds"
            ),
        )
    )


def traffic_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's distinct visitors per day and over a rolling 28-day window ending that day."""
    hits = read_table(spark, data_dir, "web_hits").withColumn(
        "report_date", to_date("hit_at")
    )
    estimates = approx_rolling_distinct(
        hits, ["property_id"], "report_date", "visitor_id", n_days=28
    )
    return estimates.withColumnsRenamed(
        {"that_day": "users_1d", "trailing": "users_28d"}
    )
