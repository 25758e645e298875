"""Deduplication, upsert and incremental load helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from clubflow.functions.names import quoted
from clubflow.operators.joins import build_lookup_table


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key. Nulls sort lowest.

    Implemented as an aggregation, so each task shuffles one row per key regardless of the number
    of duplicates, and streaming queries keep one row of state per key.
    """
    non_key_cols = [quoted(name) for name in df.columns if name not in keys]
    latest = max_by(struct(*non_key_cols), struct(*order_by)).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(latest)
        .select(
            *(
                name if name in keys else f"_latest.{quoted(name)}"
                for name in df.columns
            )
        )
    )


def delete_matching_keys(
    target_df: DataFrame, staged_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key is not in `staged_df`. Null keys never match."""
    unmatched_df = target_df.join(
        build_lookup_table(staged_df, keys), list(keys), "left_anti"
    )
    return unmatched_df.select(*map(quoted, target_df.columns))


def filter_new_rows(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose monotonically increasing `key` is not in `existing_df`.

    Optimized for wide tables where most rows already exist: the minimum new key is computed from the
    key column alone, then pushed down as a filter so the scan can skip files with only lower keys.
    """
    min_new_key = (
        delete_matching_keys(df.select(key), existing_df, [key])
        .agg(F.min(key))
        .first()[0]
    )
    is_recent = col(key) >= lit(min_new_key)
    return delete_matching_keys(
        df.filter(is_recent), existing_df.filter(is_recent), [key]
    )


def upsert(
    target_df: DataFrame,
    staged_df: DataFrame,
    keys: Sequence[str],
    tombstone: Column | None = None,
) -> DataFrame:
    """Delete target rows that match a staged key, then insert the staged rows, including duplicates.

    Staged rows where `tombstone` is true delete their matches but are not inserted.
    """
    return delete_matching_keys(target_df, staged_df, keys).union(
        get_rows_to_insert(staged_df, target_df, tombstone)
    )


def get_rows_to_insert(
    staged_df: DataFrame, target_df: DataFrame, tombstone: Column | None
) -> DataFrame:
    """Return the staged rows that are not tombstones, conformed to the target schema."""
    inserts_df = (
        staged_df
        if tombstone is None
        else staged_df.filter(~tombstone.eqNullSafe(True))
    )
    return inserts_df.to(target_df.schema.toNullable())


def filter_since_watermark(
    source_df: DataFrame,
    target_df: DataFrame,
    group_col: str,
    watermark_col: str,
    id_col: str,
) -> DataFrame:
    """Return source rows at or after their group's watermark (added as `mark`) that are not in the target.

    The watermark is the group's maximum `watermark_col` value in the target. The comparison is inclusive
    because late rows can arrive with that same value; already loaded rows are excluded by `id_col`.
    """
    watermarks_df = build_lookup_table(
        target_df, [group_col], mark=F.max(watermark_col)
    )
    recent_df = source_df.join(watermarks_df, group_col, "left").filter(
        col("mark").isNull() | (col(watermark_col) >= col("mark"))
    )
    return delete_matching_keys(recent_df, target_df, [id_col])
