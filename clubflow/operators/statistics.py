"""Aggregations that keep per-task memory bounded on heavily skewed groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from clubflow.operators.joins import null_safe_join
from clubflow.operators.ordering import with_running_total
from clubflow.storage import materialize

# Approximate quantiles have a relative rank error of at most 1 / accuracy; the band allows 10x that.
_QUANTILE_ACCURACY = 10_000
_MEDIAN_BAND = (0.499, 0.501)

# A theta sketch is exact up to 2**15 distinct values and has a standard error of 0.55% above that.
SKETCH_BITS = 15
# Eight standard errors at this sketch size.
SKETCH_MARGIN = 0.045


def compute_exact_summary(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Compute `count`, `min`, exact `median`, `mean`, `max` and `sum` of non-null values per group.

    Spark's built-in median buffers all of a group's values in one task. Instead, the first pass
    finds a narrow quantile band guaranteed to contain the median, and the second counts the values
    below the band and ranks only those within it.
    """
    low, high = _MEDIAN_BAND
    band_expr = (
        f"percentile_approx({value_col}, array({low}, {high}), {_QUANTILE_ACCURACY})"
    )
    summary_df = materialize(
        df.groupBy(*group_by).agg(
            count(value_col).alias("count"),
            F.min(value_col).alias("min"),
            avg(value_col).alias("mean"),
            F.max(value_col).alias("max"),
            F.sum(value_col).alias("sum"),
            # Use the full range for small groups, where the band could miss a middle value.
            expr(
                f"if(count({value_col}) > {_QUANTILE_ACCURACY}, {band_expr},"
                f" array(min({value_col}), max({value_col}))) AS _band"
            ),
        )
    )
    histogram_df = (
        null_safe_join(df, summary_df.select(*group_by, "count", "_band"), group_by)
        .filter(f"{value_col} <= _band[1]")
        .groupBy(*group_by, "count", expr(f"greatest({value_col}, _band[0]) AS _value"))
        .agg(count("*").alias("_copies"))
    )
    medians_df = (
        with_running_total(histogram_df, col("_copies"), ["_value"], "_rank", group_by)
        .filter("_rank >= (count + 1) div 2 AND _rank - _copies < count div 2 + 1")
        .groupBy(*group_by)
        .agg(avg("_value").alias("median"))
    )
    return null_safe_join(summary_df.drop("_band"), medians_df, group_by, "left")


def approx_rolling_distinct(
    df: DataFrame, group_by: Sequence[str], date_col: str, value_col: str, n_days: int
) -> DataFrame:
    """Estimate daily (`that_day`) and rolling (`trailing`) distinct counts per group and day with data.

    Each day is sketched once, and only the sketches are exploded across the `n_days` window. A sketch
    union keeps the smallest hashes, so estimates do not depend on row order or duplicates.
    """
    daily_sketches_df = df.groupBy(*group_by, date_col).agg(
        theta_sketch_agg(value_col, SKETCH_BITS).alias("_sketch")
    )
    is_current_day = col("_age") == 0
    return (
        daily_sketches_df.withColumn("_age", explode(sequence(lit(0), lit(n_days - 1))))
        .groupBy(*group_by, date_add(date_col, "_age").alias(date_col))
        .agg(
            bool_or(is_current_day).alias("_has_rows"),
            theta_union_agg(when(is_current_day, col("_sketch")), SKETCH_BITS).alias(
                "_own"
            ),
            theta_union_agg("_sketch", SKETCH_BITS).alias("_all"),
        )
        .filter("_has_rows")
        .select(
            *group_by,
            date_col,
            theta_sketch_estimate("_own").alias("that_day"),
            theta_sketch_estimate("_all").alias("trailing"),
        )
    )


def estimate_distinct_bounds(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Estimate a `lower_bound` and `upper_bound` on each group's distinct count.

    The bounds are equal while the sketch is exact, and otherwise eight standard errors either side.
    """
    margin_expr = (
        f"if(_estimate < {2**SKETCH_BITS * (1 - SKETCH_MARGIN)}, 0D, {SKETCH_MARGIN}D)"
    )
    return (
        df.groupBy(*group_by)
        .agg(
            theta_sketch_estimate(theta_sketch_agg(value_col, SKETCH_BITS)).alias(
                "_estimate"
            )
        )
        .selectExpr(
            *group_by,
            f"floor(_estimate * (1 - {margin_expr})) AS lower_bound",
            f"ceil(_estimate * (1 + {margin_expr})) AS upper_bound",
        )
    )
