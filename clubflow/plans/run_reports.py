"""Health and latency reports for past loads and deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    percentile_approx,
    row_number,
    sort_array,
    struct,
    to_date,
    when,
)

from clubflow.operators.joins import null_safe_join
from clubflow.operators.statistics import compute_exact_summary
from clubflow.sources.tables import read_table

_HAS_FINITE_DURATION = "abs(elapsed_seconds) < double('inf')"


def load_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's freshness, row count and load failures from the audit log."""
    return summarize_load_health(read_table(spark, data_dir, "load_audit"))


def summarize_load_health(audit_log: DataFrame) -> DataFrame:
    table_keys = ["table_schema", "table_name"]
    loads = audit_log.filter(
        "operation IN ('write', 'append', 'copy') AND table_name IS NOT NULL"
    ).withColumn("place", struct("processed_date", "log_id"))
    latest_successes = loads.groupBy(*table_keys).agg(
        expr("max(place) FILTER (WHERE is_successful) AS last_success"),
        expr(
            "max(place) FILTER (WHERE is_successful AND operation = 'write') AS last_write"
        ),
    )
    return (
        null_safe_join(loads, latest_successes, table_keys)
        .groupBy(*table_keys)
        .agg(
            expr("count(*) AS n_loads"),
            expr("count_if(NOT is_successful) AS n_failed"),
            expr("max(last_success.processed_date) AS last_success_at"),
            expr(
                "count_if(last_success IS NULL OR place > last_success) AS failures_since_success"
            ),
            expr(
                "sum(nvl(num_rows, 0)) FILTER (WHERE is_successful AND place >= last_write)"
                " AS rows_since_write"
            ),
            expr("max_by(error, place) FILTER (WHERE NOT is_successful) AS last_error"),
        )
    )


def delivery_reject_summary(
    spark: SparkSession, data_dir: str, *, n_examples: int = 5
) -> DataFrame:
    """Count failed and unprocessed records per delivery job, with distinct errors and example IDs."""
    receipts = read_table(spark, data_dir, "delivery_receipts")
    # Deduplicate errors in a distributed pre-aggregation, so `collect_list` holds only distinct values.
    error = expr(
        "if(outcome = 'failed' AND error_text != '', error_text, NULL) AS error"
    )
    totals = (
        receipts.groupBy("job_id", "outcome", error)
        .count()
        .groupBy("job_id")
        .agg(
            expr("sum(count) AS n_records"),
            expr("sum(if(outcome = 'failed', count, 0)) AS n_failed"),
            expr("sum(if(outcome = 'unprocessed', count, 0)) AS n_unprocessed"),
            expr("array_join(sort_array(collect_list(error)), ' | ') AS errors"),
        )
    )

    def build_preview(outcome: str) -> Column:
        ids = sort_array(
            collect_list(when(col("outcome") == outcome, col("receipt_id")))
        )
        return array_join(ids.cast("array<string>"), ",").alias(f"{outcome}_preview")

    # Spark applies the rank limit in each task before the shuffle, so a large job does not cause skew.
    rank = row_number().over(
        Window.partitionBy("job_id", "outcome").orderBy("receipt_id")
    )
    examples = (
        receipts.filter("outcome IN ('failed', 'unprocessed')")
        .select("job_id", "outcome", "receipt_id", rank.alias("rank"))
        .filter(col("rank") <= n_examples)
        .groupBy("job_id")
        .agg(build_preview("failed"), build_preview("unprocessed"))
    )
    return totals.join(examples, "job_id", "left").fillna("")


def delivery_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact minimum, median, mean, maximum and total request latency per destination."""
    latencies = read_table(spark, data_dir, "delivery_receipts").selectExpr(
        "destination", f"if({_HAS_FINITE_DURATION}, elapsed_seconds, NULL) AS seconds"
    )
    return compute_exact_summary(latencies, ["destination"], "seconds").selectExpr(
        "destination",
        "count AS n_timed",
        *(f"{stat} * 1000 AS {stat}_ms" for stat in ("min", "median", "mean", "max")),
        "sum AS total_seconds",
    )


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 request latency per destination and day, within 0.01% rank error."""
    return (
        read_table(spark, data_dir, "delivery_receipts")
        .filter(_HAS_FINITE_DURATION)
        .groupBy("destination", to_date("sent_at").alias("sent_date"))
        .agg(
            count("*").alias("n_timed"),
            percentile_approx("elapsed_seconds", [0.5, 0.95, 0.99], 10_000).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "destination",
            "sent_date",
            "n_timed",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p95_seconds",
            "quantiles[2] AS p99_seconds",
        )
    )
