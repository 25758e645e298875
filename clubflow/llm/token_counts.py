"""Exact token totals, quantiles and truncation losses, computed from a histogram of document lengths.

A corpus of T tokens has at most about sqrt(2T) distinct document lengths, so the histogram stays
small and can be reused for any context limit.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    try_divide,
    when,
)

from clubflow.storage import materialize_with_metrics

_LENGTHS_PER_BUCKET = 4096


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Return one row per distinct `n_tokens`, with its document count `n_docs` and these aggregates:

    - `longer_docs`, `longer_tokens`: the number of longer documents and their total tokens;
    - `truncated_tokens`: the tokens remaining if every document is truncated to this length;
    - `total_docs`, `total_tokens`, and `quantile`, the fraction of documents at or below this length.

    Duplicate rows are counted, and a null length is treated as 0. Empty input produces empty output.
    """
    length = col("n_tokens")
    n_docs = col("n_docs")
    counts = lengths.groupBy(coalesce(length, lit(0)).cast("bigint").alias("n_tokens"))
    counts, totals = materialize_with_metrics(
        counts.agg(count("*").alias("n_docs")),
        docs=F.sum(n_docs),
        tokens=F.sum(length * n_docs),
    )
    total_docs, total_tokens = (
        lit(totals[name] or 0).cast("bigint") for name in ("docs", "tokens")
    )

    # Compute suffix sums in two levels: within each length bucket, then across the per-bucket totals.
    counts = counts.withColumns(
        {"band": floor(length / _LENGTHS_PER_BUCKET), "tokens": length * n_docs}
    )
    bucket_window = Window.partitionBy("band").orderBy(length.desc())
    global_window = Window.orderBy(desc("band"))
    bucket_offsets = (
        counts.groupBy("band")
        .agg(F.sum(n_docs).alias("n_docs"), F.sum("tokens").alias("tokens"))
        .select(
            "band",
            (F.sum(n_docs).over(global_window) - n_docs).alias("docs_above"),
            (F.sum("tokens").over(global_window) - col("tokens")).alias("tokens_above"),
        )
    )
    suffix_sums = counts.join(bucket_offsets, "band").select(
        length,
        n_docs,
        (col("docs_above") + F.sum(n_docs).over(bucket_window) - n_docs).alias(
            "longer_docs"
        ),
        (
            col("tokens_above") + F.sum("tokens").over(bucket_window) - col("tokens")
        ).alias("longer_tokens"),
    )
    return suffix_sums.withColumns(
        {
            "truncated_tokens": total_tokens
            - col("longer_tokens")
            + length * col("longer_docs"),
            "total_docs": total_docs,
            "total_tokens": total_tokens,
            "quantile": try_divide(total_docs - col("longer_docs"), total_docs),
        }
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (`share`), return the smallest `n_tokens` whose cumulative fraction reaches it."""
    exact_probabilities = array(
        *(lit(Decimal(str(p))) for p in set(probabilities))
    ).cast("array<decimal(16,15)>")
    return (
        histogram.withColumn("share", explode(exact_probabilities))
        .filter(
            col("total_docs") - col("longer_docs") >= col("share") * col("total_docs")
        )
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `cut_docs` (truncated documents), `kept_tokens` and `lost_tokens` for each `context_limit`."""
    length = col("n_tokens")
    n_docs = col("n_docs")
    limit = col("context_limit")
    # Suffix sums decrease with length, so the max selects the sum at the first length above the limit.
    docs_over_limit = F.max(
        when(length > limit, col("longer_docs") + n_docs).otherwise(0)
    )
    tokens_before_truncation = F.max(
        when(length > limit, col("longer_tokens") + length * n_docs).otherwise(0)
    )
    lost_tokens = tokens_before_truncation - limit * docs_over_limit
    return (
        histogram.withColumn(
            "context_limit", explode(lit(sorted(set(limits))).cast("array<bigint>"))
        )
        .groupBy(limit)
        .agg(
            docs_over_limit.alias("cut_docs"),
            (F.max("total_tokens") - lost_tokens).alias("kept_tokens"),
            lost_tokens.alias("lost_tokens"),
        )
    )
