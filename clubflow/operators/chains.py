"""Traverse chains of linked rows, such as API pages connected by pagination tokens.

Short chains are traversed in parallel, each within a single task. A chain too long for one task is first
contracted by merging runs of links that are consecutive in ID order, then ranked by pointer jumping,
which takes O(log n) joins for n runs.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    lag,
    last,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from clubflow.operators.joins import null_safe_join
from clubflow.operators.ordering import range_partition
from clubflow.storage import materialize, materialize_with_metrics

COMPLETE = "complete"
BROKEN = "broken"
LOOP = "loop"
MAX_LINKS_PER_TASK = 100_000


def follow_chains(
    links_df: DataFrame,
    chain_keys: Sequence[str],
    id_col: str,
    max_links: int = MAX_LINKS_PER_TASK,
) -> DataFrame:
    """Return the links reachable from the start of each chain, with a 1-based `step` column.

    Each link has a `token` that is unique within its chain, plus `is_first` and `is_last` flags. Unless
    `is_last` is set, it points to the link whose token matches its `next_token`; null is a valid token.
    Values in `id_col` must be unique across all chains.

    The `ending` column records how the chain terminated: `complete` if it reached a last link, `broken`
    if a `next_token` had no match, or `loop` if a cycle was detected.
    """
    long_chains_df = (
        links_df.groupBy(*chain_keys)
        .count()
        .filter(col("count") > max_links)
        .drop("count")
    )
    if long_chains_df.isEmpty():
        return _traverse_in_tasks(links_df, chain_keys)
    long_chains_df = materialize(long_chains_df)
    short_result_df = _traverse_in_tasks(
        null_safe_join(links_df, long_chains_df, chain_keys, "left_anti"), chain_keys
    )
    long_links_df = null_safe_join(links_df, long_chains_df, chain_keys, "left_semi")
    return short_result_df.unionByName(
        _traverse_by_pointer_jumping(long_links_df, chain_keys, id_col)
    )


def _walk(links: list[dict]) -> dict:
    """Traverse one chain and return the link indices in visit order, along with the termination status."""
    index_by_token = {link["token"]: index for index, link in enumerate(links)}
    visited: dict[int, None] = {}
    index = next((index for index, link in enumerate(links) if link["is_first"]), None)
    while index is not None and index not in visited:
        visited[index] = None
        if links[index]["is_last"]:
            return {"places": list(visited), "ending": COMPLETE}
        index = index_by_token.get(links[index]["next_token"])
    return {"places": list(visited), "ending": BROKEN if index is None else LOOP}


def _traverse_in_tasks(links_df: DataFrame, chain_keys: Sequence[str]) -> DataFrame:
    @arrow_udf("struct<places: array<int>, ending: string>")
    def walk_chains(chains: pa.Array) -> pa.Array:
        result_type = pa.struct(
            [("places", pa.list_(pa.int32())), ("ending", pa.string())]
        )
        return pa.array([_walk(chain.as_py()) for chain in chains], result_type)

    non_key_cols = [name for name in links_df.columns if name not in chain_keys]
    pointers = expr(
        "transform(_links, link -> struct(link.token, link.next_token, link.is_first, link.is_last))"
    )
    return (
        links_df.groupBy(*chain_keys)
        .agg(collect_list(struct(*non_key_cols)).alias("_links"))
        .withColumn("_walk", walk_chains(pointers))
        .selectExpr(
            *chain_keys,
            "_walk.ending",
            "posexplode(transform(_walk.places, place -> _links[place])) AS (_before, _link)",
        )
        .selectExpr(*chain_keys, "_link.*", "bigint(_before + 1) AS step", "ending")
    )


def _traverse_by_pointer_jumping(
    links_df: DataFrame, chain_keys: Sequence[str], id_col: str
) -> DataFrame:
    successors_df = links_df.select(
        *chain_keys, col("token").alias("next_token"), col(id_col).alias("_successor")
    )
    linked_df = materialize(
        null_safe_join(
            links_df, successors_df, [*chain_keys, "next_token"], "left"
        ).withColumn("_successor", when(~col("is_last"), col("_successor")))
    )
    runs_df = _with_runs(linked_df, chain_keys, id_col)
    heads_df = runs_df.groupBy(col("_head").alias("id")).agg(
        max_by("_successor", "_offset").alias("ahead"),
        count("*").alias("span"),
        expr("max(if(is_first, 1L, NULL)) AS step"),
    )
    reached_df = runs_df.join(
        _propagate_step_numbers(heads_df).withColumnRenamed("id", "_head"), "_head"
    ).withColumn("step", col("step") + col("_offset"))
    end_status = (
        when(col("is_last"), COMPLETE)
        .when(col("_successor").isNull(), BROKEN)
        .otherwise(LOOP)
    )
    end_status_df = reached_df.groupBy(*chain_keys).agg(
        max_by(end_status, "step").alias("ending")
    )
    return null_safe_join(
        reached_df.drop("_successor", "_head", "_offset"), end_status_df, chain_keys
    )


def _with_runs(
    linked_df: DataFrame, chain_keys: Sequence[str], id_col: str
) -> DataFrame:
    """Add `_head`, the ID of the first link in each run, and `_offset`, the link's distance from it.

    A link continues a run if the previous link in ID order is its only predecessor. IDs usually
    increase along a chain, which keeps the number of runs low, but correctness does not depend on it.
    """
    merge_points_df = (
        linked_df.groupBy(col("_successor").alias(id_col)).count().filter("count > 1")
    )
    window = Window.partitionBy("_slice").orderBy(*chain_keys, id_col)
    continues_run = (lag("_successor").over(window) == col(id_col)) & expr(
        "count IS NULL AND NOT is_first"
    )
    run_start = when(
        ~continues_run.eqNullSafe(True),
        struct(id_col, row_number().over(window).alias("row")),
    )
    return materialize(
        range_partition(
            linked_df.join(merge_points_df, id_col, "left"), [*chain_keys, id_col]
        )
        .withColumn("_slice", spark_partition_id())
        .withColumn("_start", run_start)
        .withColumn("_start", last("_start", ignorenulls=True).over(window))
        .select(
            *linked_df.columns,
            col("_start")[id_col].alias("_head"),
            (row_number().over(window) - col("_start.row")).alias("_offset"),
        )
    )


def _propagate_step_numbers(state_df: DataFrame) -> DataFrame:
    """Propagate known `step` numbers until an iteration reaches no new runs.

    `ahead` points to the run `span` links downstream. Each iteration doubles the number of runs it skips.
    """
    n_reached = None
    while True:
        state_df, metrics = materialize_with_metrics(state_df, n_reached=count("step"))
        if metrics["n_reached"] == n_reached:
            return state_df.filter("step IS NOT NULL").select("id", "step")
        n_reached = metrics["n_reached"]
        step_updates_df = (
            state_df.filter("step IS NOT NULL AND ahead IS NOT NULL")
            .groupBy(col("ahead").alias("id"))
            .agg(expr("min(step + span) AS arrival"))
        )
        next_hops_df = state_df.selectExpr(
            "id AS ahead", "ahead AS further", "span AS further_span"
        )
        advanced_df = state_df.join(next_hops_df, "ahead").selectExpr(
            "id", "further AS ahead", "span + further_span AS span", "step"
        )
        # Runs pointing past the end of the chain bypass the self-join, where their null key would cause skew.
        state_df = (
            advanced_df.unionByName(state_df.filter("ahead IS NULL"))
            .join(step_updates_df, "id", "left")
            .selectExpr("id", "ahead", "span", "coalesce(step, arrival) AS step")
        )
