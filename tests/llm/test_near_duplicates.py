from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clubflow.llm.components import connected_components, build_spanning_edges
from clubflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from clubflow.llm.tables import join_side
from clubflow.session import session_settings
from tests.helpers import bag, make_df, get_query_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    replace_random_words,
    documents,
    generate_text,
    split_on_whitespace,
)


def shingles(text):
    words = split_on_whitespace(ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def test_groups_match_brute_force_pairwise_comparison(spark):
    base_text = generate_text(1, 150)
    boilerplate = generate_text(2, 70)
    chain_words = generate_text(3, 400).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "one one",
        *(replace_random_words(base_text, seed, seed % 5) for seed in range(70)),
        *(
            f"{boilerplate} {generate_text(seed // 2, 14)} {seed}"
            for seed in range(100, 130)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
        # One pair exactly at the 85% Jaccard similarity threshold, and one just below it.
        *(generate_text(4, n_words) for n_words in (21, 24)),
        *(generate_text(5, n_words) for n_words in (88, 103)),
        generate_text(6, 100_000),
        replace_random_words(generate_text(6, 100_000), 0, 900).upper(),
    ]
    doc_ids = Random(0).sample(range(-500, 500), len(texts))
    shingle_sets = dict(zip(doc_ids, map(shingles, texts)))

    def is_similar(left_id, right_id):
        n_common = len(shingle_sets[left_id] & shingle_sets[right_id])
        return n_common and 100 * n_common >= 85 * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - n_common
        )

    labels = find_connected_components(
        doc_ids, [pair for pair in combinations(doc_ids, 2) if is_similar(*pair)]
    )
    docs = documents(spark, zip(doc_ids, texts), "component_id", "signature")
    groups_df = near_duplicate_groups(
        docs, SimilarityConfig(similarity=0.85, block_docs=16, block_shingles=50_000)
    )
    assert bag(groups_df) == bag(
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], labels[doc_id] == doc_id, 1)
        for doc_id in doc_ids
    )


def test_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 50)
    rows = [
        (5, text),
        (5, text),
        (5, "short"),
        (9, replace_random_words(text, 1, 3)),
        (None, other_text),
        (7, other_text),
        (1, None),
        (42, None),
        (None, None),
        *[(None, generate_text(3, 50))] * 2,
        *((11, generate_text(4, n_words)) for n_words in (99, 100, 98)),
    ]
    conflicting_columns = ["kept", "own_id", "n_rows", "rank"]
    deduplicated_df = drop_near_duplicates(documents(spark, rows, *conflicting_columns))
    assert deduplicated_df.columns == ["doc_id", "text", *conflicting_columns]
    assert bag(deduplicated_df.drop(*conflicting_columns)) == bag(
        [
            (5, text),
            (5, "short"),
            (7, other_text),
            (None, generate_text(3, 50)),
            (11, generate_text(4, 100)),
        ]
        + [(1, None), (42, None), (None, None)]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_min_collisions_is_derived_from_miss_rate():
    assert (
        SimilarityConfig(
            similarity=0.5, n_coordinates=10, miss_rate=11 / 1024
        ).min_collisions()
        == 2
    )
    assert SimilarityConfig(similarity=1.0).min_collisions() == 96
    with pytest.raises(ValueError, match="too few"):
        SimilarityConfig(similarity=0.1).min_collisions()


def test_connected_components_of_path_and_star_graphs(spark):
    rng = Random(1)
    shuffled_nodes = rng.sample(range(100, 160), 60)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((999, leaf) for leaf in range(200, 230)),
    ]
    labels = find_connected_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        make_df(spark, "doc_id bigint, other_id bigint", [*edges, (7, 7), (0, 1)])
    )
    assert bag(components_df) == bag(
        (node, label) for node, label in labels.items() if node != label
    )


def test_large_group_yields_spanning_tree_from_small_tiles(spark):
    def make_match_all_predicate(tile):
        assert len(tile) < 200
        return lambda node, candidates: np.ones(len(candidates), bool)

    constant_columns = {
        "group": lit(1).cast("bigint"),
        "centrality": lit(0.0),
        "load": lit(0.01),
    }
    members_df = spark.range(5000).toDF("doc_id").withColumns(constant_columns)
    assert build_spanning_edges(members_df, make_match_all_predicate).count() == 4999


def test_join_side_is_broadcast_only_within_threshold(spark, capsys):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans = [
            get_query_plan(
                spark.range(9).join(join_side(spark.range(5), threshold), "id"), capsys
            )
            for threshold in (5, 4)
        ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]
