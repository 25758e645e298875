"""Join helpers for handling null keys and data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct

# About 50 MB as a hash table, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 1_000_000


def build_lookup_table(
    rows: DataFrame, keys: Sequence[str], **values: Column
) -> DataFrame:
    """Return one row per key with the given aggregates, for joining to a larger table.

    Adaptive query execution (AQE) splits skewed partitions only when both sides of the join read
    directly from a shuffle, which a plain aggregation on the join key prevents. Grouping by a struct
    of the keys forces a separate shuffle for the join, at the cost of reshuffling one row per key.
    """
    key_struct = struct(*keys).alias("_key")
    if values:
        grouped_df = rows.groupBy(key_struct).agg(
            *(value.alias(name) for name, value in values.items())
        )
    else:
        grouped_df = rows.select(key_struct).distinct()
    return grouped_df.select("_key.*", *values)


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), conditions, how
    ).drop(*right_aliases.values())


def inner_join_no_left_broadcast(
    left_df: DataFrame, right_df: DataFrame, key: str
) -> DataFrame:
    """Inner join without broadcasting the left side, for rows that are small but expensive to expand.

    Broadcasting them would limit the expansion's parallelism to the narrow right side's few partitions.
    """
    return left_df.join(right_df, key, "left_semi").join(right_df, key, "left")


def broadcast_if_small(
    rows: DataFrame, n_rows: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if `n_rows` is at most `max_rows`. Assumes a few numeric columns per row.

    Broadcasting avoids shuffling the other side of the join and does not affect the result.
    """
    return broadcast(rows) if n_rows <= max_rows else rows
