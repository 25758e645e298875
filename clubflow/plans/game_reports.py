"""Home game reports covering timelines, admissions and revenue."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, when

from clubflow.functions.times import TIME_12H_FORMAT, format_time, add_minutes
from clubflow.functions.values import MONEY, sum_money
from clubflow.operators.merge import get_latest_per_key
from clubflow.operators.nested import parse_json_records
from clubflow.plans.service_extracts import PAID_STATUS_FILTER
from clubflow.sources.api.catalogue import FEEDS
from clubflow.sources.api.pulls import extract_all_records
from clubflow.sources.tables import read_table

# Offset of each milestone from the game's advertised start time, in minutes.
MILESTONE_OFFSET_MINUTES = {
    "start_time": 0,
    "doors_time": -45,
    "puck_drop": 15,
    "last_turnstile": 105,
}


def milestone_time(name: str) -> Column:
    return add_minutes(col("event_datetime"), MILESTONE_OFFSET_MINUTES[name])


def admissions(scans: DataFrame) -> DataFrame:
    return scans.filter("scan_result = 'admitted' AND scanned_at IS NOT NULL").drop(
        "scan_result"
    )


def game_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's day of week and milestone times, formatted for display to staff and fans."""
    return read_table(spark, data_dir, "game_schedule").select(
        "product_id",
        "productcode",
        "full_opponent",
        "event_datetime",
        format_time(col("event_datetime"), "EEEE").alias("day_of_week"),
        *(
            format_time(milestone_time(name), TIME_12H_FORMAT).alias(name)
            for name in MILESTONE_OFFSET_MINUTES
        ),
    )


def game_entry_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate admissions by game, gate and entry phase to support staff planning."""
    games = read_table(spark, data_dir, "game_schedule").filter(
        "event_datetime IS NOT NULL"
    )
    scanned_at = col("scanned_at")
    phase = (
        when(scanned_at < milestone_time("doors_time"), "before_doors")
        .when(scanned_at < milestone_time("puck_drop"), "pregame")
        .when(scanned_at <= milestone_time("last_turnstile"), "in_game")
        .otherwise("after_close")
    )
    # Overlapping loads produce exact duplicate rows, so distinct() is enough to deduplicate scans.
    return (
        admissions(read_table(spark, data_dir, "gate_scans"))
        .distinct()
        .join(games, "productcode")
        .groupBy("product_id", "gate", phase.alias("phase"))
        .agg(
            count("*").alias("n_scans"),
            count_distinct("sale_id").alias("n_tickets"),
            F.min(scanned_at).alias("first_scan"),
        )
        .withColumn(
            "share",
            col("n_scans") / F.sum("n_scans").over(Window.partitionBy("product_id")),
        )
    )


def game_day_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's ticket, raffle and concession revenue, attendance and spend per attendee.

    Each source is aggregated per game before it is joined to the schedule.
    """
    tickets = (
        read_table(spark, data_dir, "ticket_ledger")
        .groupBy("product_id")
        .agg(sum_money("total_price").alias("ticket_revenue"))
    )
    attendance = (
        read_table(spark, data_dir, "gate_scans")
        .filter("scan_result = 'admitted'")
        .groupBy("productcode")
        .agg(count_distinct("sale_id").alias("attendance"))
    )
    measures = ["ticket_revenue", "attendance", "raffle_revenue", "concession_revenue"]
    return (
        read_table(spark, data_dir, "game_schedule")
        .join(tickets, "product_id", "left")
        .join(attendance, "productcode", "left")
        .join(
            _arena_revenue_by_product(read_table(spark, data_dir, "vendor_pages")),
            "productcode",
            "left",
        )
        .selectExpr("product_id", *(f"nvl({name}, 0) AS {name}" for name in measures))
        .withColumn(
            "spend_per_head",
            expr("try_divide(double(raffle_revenue + concession_revenue), attendance)"),
        )
    )


def _arena_revenue_by_product(pages: DataFrame) -> DataFrame:
    """Sum raffle and concession revenue by `productcode`, using the latest version of each sale."""
    fields = {
        "id": "bigint",
        "amount": MONEY,
        "event": "string",
        "total": MONEY,
        "event_code": "string",
        "payment_status": "int",
    }
    records = extract_all_records(
        pages, [FEEDS["raffle_sales"], FEEDS["concession_orders"]]
    )
    sales = (
        parse_json_records(records, fields)
        .filter("id IS NOT NULL")
        .withColumn("is_raffle", col("source") == "raffle_sales")
        .selectExpr(
            "is_raffle",
            "id",
            "page_id",
            "record_no",
            "if(is_raffle, get_json_object(event, '$.code'), event_code) AS productcode",
            f"CASE WHEN is_raffle THEN amount WHEN {PAID_STATUS_FILTER} THEN total END AS paid",
        )
    )
    return (
        get_latest_per_key(sales, ["is_raffle", "id"], ["page_id", "record_no"])
        .groupBy("productcode")
        .agg(
            sum_money(expr("if(is_raffle, paid, NULL)")).alias("raffle_revenue"),
            sum_money(expr("if(is_raffle, NULL, paid)")).alias("concession_revenue"),
        )
    )
