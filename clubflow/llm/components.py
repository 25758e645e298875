"""Connected components over documents, without enumerating all pairs within a group."""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from clubflow.operators.joins import build_lookup_table
from clubflow.storage import materialize, materialize_with_metrics
from clubflow.tasks import map_partitions

# Takes a tile's rows and returns a predicate: (row index, candidate indices) -> mask of adjacent candidates.
EdgePredicateFactory = Callable[[list[dict]], Callable[[int, np.ndarray], np.ndarray]]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each document's `component_id`, the minimum id reachable over (`doc_id`, `other_id`) edges.

    Component roots (the minimum ids themselves) are omitted. Each iteration applies pointer jumping: a
    document is repointed to its minimum neighbour's minimum neighbour, and its other edges are rewired with
    it. The edge count never grows, and a chain converges in a number of iterations logarithmic in its length.
    """
    high, low = col("high"), col("low")
    endpoints = greatest("doc_id", "other_id").alias("high"), least(
        "doc_id", "other_id"
    ).alias("low")
    edges = materialize(edges_df.select(*endpoints).filter(high != low).distinct())
    while True:
        parents = build_lookup_table(edges, ["high"], parent=F.min(low))
        joined = edges.join(parents, "high").join(
            parents.toDF("low", "next_low"), "low", "left"
        )
        new_src = when(low == col("parent"), high).otherwise(col("parent"))
        new_dst = coalesce("next_low", low)
        rewired = joined.select(
            greatest(new_src, new_dst).alias("high"),
            least(new_src, new_dst).alias("low"),
            ((new_src != high) | (new_dst != low)).alias("moved"),
        )
        rewired = (
            rewired.filter(high != low)
            .groupBy(high, low)
            .agg(F.max("moved").alias("moved"))
        )
        edges, metrics = materialize_with_metrics(rewired, n_moved=count_if("moved"))
        edges = edges.drop("moved")
        if not metrics["n_moved"]:
            return edges.toDF("doc_id", "component_id")


def build_spanning_edges(
    members: DataFrame, predicate_factory: EdgePredicateFactory
) -> DataFrame:
    """Return edges (`doc_id`, `other_id`) that connect every pair in a group satisfying the edge predicate.

    `members` has `group`, `doc_id`, `centrality`, `load` and any columns the predicate reads; it is scanned
    more than once. The loads in a block sum to about 1, and a task compares at most two blocks at a time.

    Larger groups are hash-partitioned into blocks, and the group's most central member (the hub) is
    replicated to each block. Members connected to the hub within their block need no pairwise comparison,
    so a group of duplicates is resolved in linear time. Only the remaining, unresolved members are then
    compared against every block of the group.
    """
    n_blocks = least(ceil(F.sum("load")), count("*"))
    hub_id = F.max(struct("centrality", "doc_id")).doc_id
    groups = members.groupBy("group").agg(
        n_blocks.alias("n_blocks"), hub_id.alias("hub_id")
    )
    large_groups = materialize(groups.filter(col("n_blocks") > 1))

    assigned_block = array(coalesce(_block_id("n_blocks"), lit(0)))
    blocks = when(col("doc_id") == col("hub_id"), _all_block_ids("n_blocks")).otherwise(
        assigned_block
    )
    tiled_members = members.join(large_groups, "group", "left").withColumn(
        "tile", explode(blocks)
    )
    is_unresolved = col("other_id") != col("hub_id")
    first_pass, metrics = materialize_with_metrics(
        _compute_tile_components(
            tiled_members.withColumn("label", col("doc_id")), predicate_factory
        ),
        n_strays=count_if(is_unresolved),
    )
    edges = first_pass.select("doc_id", "other_id").filter(
        col("doc_id") != col("other_id")
    )
    if not metrics["n_strays"]:
        return edges

    labels = (
        first_pass.filter(is_unresolved)
        .groupBy("group", "doc_id")
        .agg(F.min("other_id").alias("stray_label"))
    )
    unresolved = members.join(labels, ["group", "doc_id"], "left_semi")
    unresolved_groups = materialize(
        unresolved.groupBy("group")
        .agg(n_blocks.alias("n_rows"))
        .join(large_groups, "group")
    )
    grid = (
        members.join(unresolved_groups, "group")
        .join(labels, ["group", "doc_id"], "left")
        .withColumn("label", coalesce("stray_label", "hub_id"))
    )
    # Tiles form a grid. Every member is replicated down one column; unresolved members also across one row.
    width = col("n_blocks")
    column_tiles = transform(
        _all_block_ids("n_rows"), lambda row: row * width + _block_id("n_blocks")
    )
    row_tiles = transform(
        _all_block_ids("n_blocks"), lambda block: _block_id("n_rows") * width + block
    )
    tiles = when(col("stray_label").isNull(), column_tiles).otherwise(
        array_union(column_tiles, row_tiles)
    )
    second_pass = _compute_tile_components(
        grid.withColumn("tile", explode(tiles)), predicate_factory, every_label=False
    )
    return edges.union(second_pass.select("doc_id", "other_id"))


def _block_id(n_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(n_blocks_col))


def _all_block_ids(n_blocks_col: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(n_blocks_col) - 1)


def _compute_tile_components(
    tiled_members: DataFrame,
    predicate_factory: EdgePredicateFactory,
    every_label: bool = True,
) -> DataFrame:
    """Map each label to the root of its component within the tile, preferring the hub as the root.

    With `every_label`, also emit a self-edge for each root in groups that have a hub.
    """

    def label_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for (group, _, hub_id), tile in groupby(
            rows, itemgetter("group", "tile", "hub_id")
        ):
            tile = sorted(
                tile, key=lambda member: (member["label"] != hub_id, member["label"])
            )
            labels = [member["label"] for member in tile]
            roots = (
                _find_component_roots(np.array(labels), predicate_factory(tile))
                if len(tile) > 1
                else {labels[0]: labels[0]}
            )
            for label, root in roots.items():
                if label != root or (every_label and hub_id is not None):
                    yield group, hub_id, label, root

    tiles = tiled_members.repartition("group", "tile").sortWithinPartitions(
        "group", "tile"
    )
    return map_partitions(
        tiles,
        label_partition,
        "group bigint, hub_id bigint, doc_id bigint, other_id bigint",
    )


def _find_component_roots(
    labels: np.ndarray, edge_predicate: Callable[[int, np.ndarray], np.ndarray]
) -> dict[int, int]:
    """Map each label to the first label in its component. Members with equal labels are already connected.

    Each member is compared only with unvisited members, so a tile of duplicates needs one predicate call.
    """
    roots, unvisited = {}, np.arange(len(labels))
    while len(unvisited):
        root = int(labels[unvisited[0]])
        is_connected = labels[unvisited] == root
        stack = []
        while True:
            roots.update(dict.fromkeys(labels[unvisited[is_connected]].tolist(), root))
            stack += unvisited[is_connected].tolist()
            unvisited = unvisited[~is_connected]
            if not (stack and len(unvisited)):
                break
            is_connected = edge_predicate(stack.pop(), unvisited)
            if is_connected.any() and not is_connected.all():
                is_connected = np.isin(
                    labels[unvisited], labels[unvisited[is_connected]]
                )
    return roots
