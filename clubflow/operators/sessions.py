"""Sessionization of visitor events by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag

from clubflow.functions.times import ntz_to_epoch_micros


def sessionize(
    events_df: DataFrame,
    visitor_keys: Sequence[str],
    time_col: str,
    gap_minutes: int,
    **sums: Column,
) -> DataFrame:
    """Return one row per visitor session, splitting on gaps longer than `gap_minutes`.

    Each row contains the `visitor_keys` columns, the session's `length_micros` and the named sums.

    Events are pre-aggregated into time buckets as wide as the gap, so a bucket never spans sessions.
    This limits window input to one row per bucket: at most 48 per visitor per day for a 30-minute gap.
    """
    gap_micros = gap_minutes * 60_000_000
    buckets_df = (
        events_df.withColumn("_at", ntz_to_epoch_micros(col(time_col)))
        .groupBy(*visitor_keys, expr(f"_at - pmod(_at, {gap_micros}) AS _slot"))
        .agg(
            F.min("_at").alias("_first"),
            F.max("_at").alias("_last"),
            *(F.sum(amount).alias(name) for name, amount in sums.items()),
        )
    )
    visitor_window = Window.partitionBy(*visitor_keys).orderBy("_slot")
    return (
        buckets_df.withColumn(
            "_after_gap", col("_first") - lag("_last").over(visitor_window) > gap_micros
        )
        .withColumn("_session", count_if("_after_gap").over(visitor_window))
        .groupBy(*visitor_keys, "_session")
        .agg(
            (F.max("_last") - F.min("_first")).alias("length_micros"),
            *(F.sum(name).alias(name) for name in sums),
        )
        .drop("_session")
    )
