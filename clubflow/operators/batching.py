"""Split ordered rows into batches that fit the size limits of downstream systems."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct

from clubflow.operators.ordering import (
    SortKeys,
    with_group_row_number,
    with_row_number,
    with_running_total,
)


def assign_batches(
    df: DataFrame,
    batch_size: int,
    order_by: SortKeys,
    group_by: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Add 1-based `batch_no` and `row_no` columns for consecutive batches of `batch_size` rows.

    Only the last batch in a group can be smaller, and no batch is empty. Without `group_by`, pass a
    column name as `total` to also add the total row count.
    """
    if batch_size < 1:
        raise ValueError("a batch holds at least one row")
    if group_by:
        numbered_df = with_group_row_number(df, group_by, order_by, "_position")
    else:
        numbered_df = with_row_number(df, order_by, "_position", total)
    return numbered_df.withColumns(
        {
            "batch_no": batch_number("_position", batch_size),
            "row_no": expr(f"cast((_position - 1) % {batch_size:d} + 1 as int)"),
        }
    ).drop("_position")


def batch_number(position_col: str, batch_size: int) -> Column:
    """Return the 1-based batch number for a 1-based row position."""
    return expr(f"({position_col} - 1) div {batch_size:d} + 1")


def split_even_parts(
    df: DataFrame,
    order_by: SortKeys,
    max_single_part_rows: int = 300_000,
    n_parts: int = 6,
) -> DataFrame:
    """Add 1-based `part_no` and `row_no` columns.

    Input with at most `max_single_part_rows` rows stays in one part. Larger input is split into
    `n_parts` equal parts, with the remainder going to the last part.
    """
    rows_per_part = f"greatest(_total div {n_parts:d}, 1)"
    part_index = (
        f"if(_total <= {max_single_part_rows:d}, 0,"
        f" least((_position - 1) div {rows_per_part}, {n_parts - 1:d}))"
    )
    return (
        with_row_number(df, order_by, "_position", total="_total")
        .withColumns(
            {
                "part_no": expr(f"cast({part_index} + 1 as int)"),
                "row_no": expr(f"_position - {part_index} * {rows_per_part}"),
            }
        )
        .drop("_position", "_total")
    )


def assign_byte_batches(
    df: DataFrame, size_col: str, max_bytes: int, order_by: SortKeys
) -> DataFrame:
    """Add a 1-based `batch_no` such that `size_col` sums to at most `max_bytes` per batch.

    Greedy packing would require a sequential pass. Instead, records are bucketed by starting byte
    offset, which tasks can compute in parallel from a running total. Buckets are 1/8 smaller than
    `max_bytes`, leaving headroom for a record that crosses a bucket boundary. A record that overflows
    this headroom gets its own batch, as does any record larger than `max_bytes`.
    """
    if max_bytes < 1:
        raise ValueError("the cap must be positive")
    bucket_size = max_bytes - max_bytes // 8
    bucket = f"((_end - {size_col}) div {bucket_size:d})"
    bucketed_df = (
        with_running_total(df, col(size_col), order_by, "_end")
        .withColumn(
            "_slot",
            expr(
                f"2 * {bucket} + int(_end > {bucket} * {bucket_size:d} + {max_bytes:d})"
            ),
        )
        .drop("_end")
    )
    batch_numbers_df = with_row_number(
        bucketed_df.select("_slot").distinct(), ["_slot"], "batch_no"
    )
    return bucketed_df.join(batch_numbers_df, "_slot").drop("_slot")


def collect_in_order(item: Column, position_col: str = "row_no") -> Column:
    """Aggregate items into an array sorted by `position_col`. Use only on groups of bounded size."""
    return sort_array(collect_list(struct(position_col, item.alias("item"))))["item"]
