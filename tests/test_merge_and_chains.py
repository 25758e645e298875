import random

import pytest
from pyspark.sql.functions import col

from clubflow.operators.chains import follow_chains
from clubflow.operators.merge import (
    delete_matching_keys,
    get_latest_per_key,
    filter_since_watermark,
    upsert,
)
from clubflow.session import session_settings
from tests.helpers import (
    bag,
    make_df,
    disable_partition_coalescing,
    get_query_plan,
    values,
)


def test_upsert_with_tombstones_duplicates_and_null_keys(spark):
    target_df = make_df(
        spark, "v string, k int", [("a", 1), ("b", 2), ("b2", 2), ("c", 3), ("n", None)]
    )
    changes = [
        (2, "B", False),
        (3, "C", True),
        (4, "D", False),
        (4, "D2", None),
        (5, "E", True),
        (None, "N", False),
    ]
    staged_df = make_df(spark, "k int, v string, gone boolean", changes)
    merged_df = upsert(target_df, staged_df, ["k"], col("gone"))
    assert bag(merged_df) == bag(
        [("a", 1), ("B", 2), ("D", 4), ("D2", 4), ("n", None), ("N", None)]
    )
    assert bag(upsert(merged_df, staged_df, ["k"], col("gone"))) == bag(
        merged_df
    ) + bag([("N", None)])


def test_latest_per_key_preserves_null_values_and_sorts_nulls_as_oldest(spark):
    df = make_df(
        spark,
        "k int, at int, n int, v string",
        [(1, 5, 1, "x"), (1, 5, 2, None), (1, None, 9, "y")],
    )
    assert bag(get_latest_per_key(df, ["k"], ["at", "n"])) == bag([(1, 5, 2, None)])


def test_rows_at_watermark_are_kept_unless_already_loaded(spark):
    schema = "id int, game string, at int"
    target_df = make_df(spark, schema, [(1, "a", 10), (2, "b", None), (3, None, 99)])
    source_df = make_df(
        spark,
        schema,
        [
            (1, "a", 10),
            (4, "a", 10),
            (5, "a", 9),
            (6, "a", None),
            (7, "b", None),
            (8, None, 1),
        ],
    )
    assert values(
        filter_since_watermark(source_df, target_df, "game", "at", "id"), "id"
    ) == [4, 7, 8]


def test_delete_uses_skew_join_when_staged_keys_cannot_be_broadcast(spark, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    target_df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, NULL, id) AS k", "id AS v"
    )
    with session_settings(spark, skew_join_conf):
        remaining_df = delete_matching_keys(
            target_df, spark.range(2000).selectExpr("id % 1000 AS k"), ["k"]
        )
        assert remaining_df.toArrow().num_rows == 300_000 - 334
        assert "skew=true" in get_query_plan(remaining_df, capsys)


def generate_random_chains(shuffled):
    """Return (chain, id, token, next_token, is_first, is_last) links, including broken, cyclic and unreachable ones."""
    rng, links = random.Random(7), []
    for chain_index, length in enumerate(
        [1, 1, 1, 2, 3, 4, 5, 8, 9, 16, 17, 40, 40, 40, 6]
    ):
        chain = f"chain {chain_index}" if chain_index else None
        tokens = [None, *(f"t{n}" for n in range(1, length))]
        final_token = ["end", "nowhere", rng.choice(tokens)][chain_index % 3]
        for token, next_token in zip(tokens, [*tokens[1:], final_token]):
            links.append(
                (
                    chain,
                    token,
                    next_token,
                    token is None and length != 6,
                    next_token == "end",
                )
            )
        links.append((chain, "stray", rng.choice(tokens), False, False))
    if shuffled:
        rng.shuffle(links)
    return [(chain, link_id, *rest) for link_id, (chain, *rest) in enumerate(links)]


def walk_chains_sequentially(links):
    links_by_token = {(link[0], link[2]): link for link in links}
    for link in [link for link in links if link[4]]:
        path = []
        while link and link not in path:
            path.append(link)
            link = None if link[5] else links_by_token.get((link[0], link[3]))
        end_state = "complete" if path[-1][5] else "loop" if link else "broken"
        yield from (
            (visited_link[1], step, end_state)
            for step, visited_link in enumerate(path, start=1)
        )


@pytest.mark.parametrize(
    "max_links", [1000, 9, 0], ids=["in tasks", "mixed", "by doubling"]
)
@pytest.mark.parametrize("shuffled", [True, False], ids=["any ids", "rising ids"])
def test_follow_chains_matches_sequential_traversal(spark, max_links, shuffled):
    links = generate_random_chains(shuffled)
    schema = "chain string, link bigint, token string, next_token string, is_first boolean, is_last boolean"
    with disable_partition_coalescing(spark):
        path_df = follow_chains(
            make_df(spark, schema, links), ["chain"], "link", max_links
        )
    expected = bag(walk_chains_sequentially(links))
    assert {end_state for _, _, end_state in expected} == {"complete", "broken", "loop"}
    assert bag(path_df.select("link", "step", "ending")) == expected
