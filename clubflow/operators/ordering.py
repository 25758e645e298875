"""Row numbers and running totals for tables or groups that are too large for a single task.

A window function would shuffle an entire group to one task. These operators range-partition and
sort the rows, compute results within each partition, and exchange only one offset per partition.
Range boundaries are sampled and can change on recomputation, so partitions are materialized first.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
)

from clubflow.operators.joins import null_safe_join
from clubflow.storage import materialize

SortKeys = Sequence[Column | str]

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_PARTITION_ROW_MASK = 2**33 - 1


def range_partition(df: DataFrame, order_by: SortKeys) -> DataFrame:
    """Repartition by range, letting ties span partitions to avoid skew from duplicate rows."""
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
    )


def with_row_number(
    df: DataFrame,
    order_by: SortKeys,
    output_col: str = "position",
    total: str | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers and, if `total` is given, a row count column of that name."""
    partitioned_df = materialize(
        range_partition(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_slice": spark_partition_id(),
                output_col: monotonically_increasing_id().bitwiseAND(
                    _PARTITION_ROW_MASK
                )
                + 1,
            }
        )
    )
    offset, n_rows = _compute_partition_offsets(partitioned_df, count("*"))
    total_cols = {total: lit(n_rows).cast("bigint")} if total else {}
    return partitioned_df.withColumns(
        {output_col: col(output_col) + offset, **total_cols}
    ).drop("_slice")


def with_group_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortKeys,
    output_col: str = "position",
) -> DataFrame:
    """Add 1-based row numbers within each group. Null keys form their own group."""
    return with_running_total(df, lit(1), order_by, output_col, group_by)


def with_running_total(
    df: DataFrame,
    amount: Column,
    order_by: SortKeys,
    output_col: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of `amount`, a non-null integer, including the current row."""
    partition_keys = ["_slice", *group_by]
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned_df = materialize(
        range_partition(df, [*group_by, *order_by])
        .withColumn("_slice", spark_partition_id())
        .withColumn(output_col, F.sum(amount).over(running_window))
    )
    if not group_by:
        offset, _ = _compute_partition_offsets(partitioned_df, F.sum(amount))
        return partitioned_df.withColumn(output_col, col(output_col) + offset).drop(
            "_slice"
        )

    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so at most one row per partition remains.
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(F.sum(amount).alias("_amount"))
        .select(
            *partition_keys, F.sum("_amount").over(preceding_window).alias("_carried")
        )
        .filter(col("_carried").isNotNull())
    )
    return (
        null_safe_join(partitioned_df, broadcast(offsets_df), partition_keys, "left")
        .withColumn(output_col, col(output_col) + coalesce("_carried", lit(0)))
        .drop("_slice", "_carried")
    )


def _compute_partition_offsets(
    partitioned_df: DataFrame, size_agg: Column
) -> tuple[Column, int]:
    """Return the total size of preceding partitions and of all partitions. Collects one row each."""
    sizes = dict(partitioned_df.groupBy("_slice").agg(size_agg).collect())
    offsets = [
        0,
        *accumulate(sizes.get(n, 0) for n in range(max(sizes, default=0) + 1)),
    ]
    offsets_array = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
    return get(offsets_array, "_slice"), offsets[-1]
