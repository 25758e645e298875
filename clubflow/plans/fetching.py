"""Plan the next API pulls. The resulting DataFrames are the input to a `Fetcher`."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    max_by,
    sequence,
    struct,
    to_json,
    when,
)

from clubflow.operators.chains import COMPLETE, LOOP
from clubflow.operators.columns import union_by_name
from clubflow.operators.joins import null_safe_join, build_lookup_table
from clubflow.plans.page_reports import backfill_window_plan
from clubflow.plans.service_extracts import (
    SKIPPED_FORM_NAMES,
    get_known_orders,
    get_listed_forms,
)
from clubflow.sources.api.catalogue import FEEDS
from clubflow.sources.api.feed import DAY_SEPARATOR
from clubflow.sources.api.landing import LANDED_SCHEMA
from clubflow.sources.api.paging import PolledReport
from clubflow.sources.api.pulls import get_pull_states, report_runs
from clubflow.sources.tables import table_path

_PULL_KEY = ["source", "request_key", "day"]


def outstanding_pulls(
    spark: SparkSession,
    data_dir: str,
    *,
    skip_forms: Collection[str] = SKIPPED_FORM_NAMES,
) -> DataFrame:
    """Return the pulls that are incomplete, or that the stored pages require but are missing.

    `reason` is the first match among 'missing_day', 'unfinished_order', 'unfinished_form',
    'missing_file', 'pending_report', 'looping_chain' and 'failed_pull'. `params` is the JSON of the pull's
    latest request parameters or, if it was never requested, the latest for its key. Landing the result in
    the same page table completes all pulls except pagination loops, which need manual intervention.
    """
    pages = spark.read.schema(LANDED_SCHEMA).parquet(
        table_path(data_dir, "vendor_pages")
    )
    stored_sources = (
        pages.select("source").filter(col("source").isin(list(FEEDS))).distinct()
    )
    feeds = [FEEDS[source] for (source,) in sorted(stored_sources.collect())]
    report_feeds = [feed for feed in feeds if isinstance(feed.paging, PolledReport)]

    def build_required_pulls(keys: DataFrame, source: str, reason: str) -> DataFrame:
        labels = {"source": lit(source), "reason": lit(reason)}
        return keys.select("request_key").dropna().withColumns(labels)

    missing_days = backfill_window_plan(spark, data_dir).selectExpr(
        "source", "request_key", "day AS request_date", "'missing_day' AS reason"
    )
    candidates = [
        pages.select(
            "source",
            "request_key",
            "request_date",
            "page_id",
            to_json("params").alias("params"),
        ),
        missing_days,
        build_required_pulls(
            get_known_orders(pages), "shop_order_products", "unfinished_order"
        ),
        build_required_pulls(
            get_listed_forms(pages, skip_forms), "form_submissions", "unfinished_form"
        ),
    ]
    for feed in report_feeds:
        urls = report_runs(pages, feed).withColumnRenamed("file_url", "request_key")
        candidates.append(
            build_required_pulls(urls, f"{feed.service}_files", "missing_file")
        )
    candidates = union_by_name(candidates).withColumn(
        "day", when(_is_daily(), col("request_date"))
    )

    reason = coalesce(
        F.min("reason"),
        when(
            col("source").isin([feed.source for feed in report_feeds]), "pending_report"
        ),
        when(F.max("state") == LOOP, "looping_chain").otherwise("failed_pull"),
    )
    pulls = (
        union_by_name(
            [
                candidates.filter(col("source").isin(list(FEEDS))),
                get_pull_states(pages, feeds),
            ]
        )
        .groupBy(_PULL_KEY)
        .agg(
            F.max("request_date").alias("request_date"),
            reason.alias("reason"),
            max_by(struct("params"), "page_id").alias("asked"),
            F.max("state").alias("state"),
        )
        .filter(~col("state").eqNullSafe(COMPLETE))
    )
    fallback_params = build_lookup_table(
        pages.dropna(subset="params"),
        _PULL_KEY[:2],
        usual=max_by(to_json("params"), "page_id"),
    )
    return null_safe_join(pulls, fallback_params, _PULL_KEY[:2], "left").selectExpr(
        "source",
        "request_key",
        "request_date",
        "reason",
        "if(asked IS NULL, usual, asked.params) AS params",
    )


def daily_pulls(keys: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Generate one pull per `source`, `request_key` and day in an inclusive date range.

    For feeds that identify pulls by key alone, the date is appended to `request_key`.
    """
    if end_date < start_date:
        raise ValueError("the range ends before it starts")
    pulls = keys.withColumn(
        "request_date", explode(sequence(lit(start_date), lit(end_date)))
    )
    date_suffix = when(~_is_daily(), col("request_date"))
    return pulls.withColumn(
        "request_key", concat_ws(DAY_SEPARATOR, "request_key", date_suffix)
    )


def _is_daily() -> Column:
    return col("source").isin([source for source, feed in FEEDS.items() if feed.daily])
