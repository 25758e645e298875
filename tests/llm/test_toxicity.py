from itertools import combinations
from random import Random

import numpy as np
import pytest

from clubflow.llm.factorization import FactorizationMachine, SparseBinaryMatrix
from clubflow.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.helpers import bag, make_df
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, records

# Synthetic insults and groups. Each insult is toxic with only one group, so a linear model cannot fit the labels.
INSULTS = ["grumbly", "snarkish"]
GROUPS = ["elves", "dwarves"]


def example(seed):
    insult_idx = Random(seed).randrange(2)
    group_idx = Random(-seed - 1).randrange(3) % 2
    text = f"{generate_text(seed, 6, 40)} {INSULTS[insult_idx].title()}, {generate_text(-seed, 6, 40)} {GROUPS[group_idx]}!"
    return text, insult_idx == group_idx


@pytest.fixture(scope="module")
def corpus(spark):
    examples = [example(doc_id) for doc_id in range(500)]
    docs = documents(
        spark,
        [(doc_id, text) for doc_id, (text, _) in enumerate(examples)],
        "toxic",
        "score",
    )
    labels = [(doc_id, int(toxic)) for doc_id, (_, toxic) in enumerate(examples[:400])]
    edge_case_labels = [(None, 1), (450, None), (9999, 1), labels[0]]
    ground_truth = [toxic for _, toxic in examples]
    return (
        docs,
        make_df(spark, "doc_id bigint, toxic int", labels + edge_case_labels),
        ground_truth,
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity(*corpus[:2])


def compute_holdout_accuracy(corpus, model):
    docs, _, ground_truth = corpus
    scores = records(score_toxicity(docs.filter("doc_id >= 400"), model))
    return np.mean(
        [(row["score"] >= 0.5) == ground_truth[row["doc_id"]] for row in scores]
    )


def test_latent_factors_learn_interactions_missed_by_linear_model(corpus, model):
    assert compute_holdout_accuracy(corpus, model) >= 0.97
    assert (
        compute_holdout_accuracy(corpus, fit_toxicity(*corpus[:2], n_factors=0)) < 0.85
    )


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(0.3, rng.normal(size=5), rng.normal(size=(2, 5)))
    active_features = [0, 2, 3]
    interaction_sum = sum(
        fm.factors[:, i] @ fm.factors[:, j] for i, j in combinations(active_features, 2)
    )
    logits = np.array([0.3 + fm.weights[active_features].sum() + interaction_sum, 0.3])
    features = SparseBinaryMatrix(np.zeros(3, int), np.array(active_features), 2, 5)
    assert fm.probabilities(features) == pytest.approx(1 / (1 + np.exp(-logits)))


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    long_toxic_text = "filler " * 400_000 + "grumbly elves"
    clean_text = "grumbly dwarves"
    docs = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, clean_text),
            (7, clean_text),
            (7, clean_text),
            (8, long_toxic_text),
        ],
        "score",
    )
    scores = records(score_toxicity(docs, model))
    assert len(scores) == 10 and all(0 <= row["score"] <= 1 for row in scores)
    filtered_df = drop_toxic(docs.filter("doc_id IS NULL OR doc_id >= 7"), model)
    assert bag(filtered_df) == bag(
        [
            (None, clean_text, "score"),
            (7, clean_text, "score"),
            (7, clean_text, "score"),
        ]
    )


def test_model_fitted_without_labels_drops_no_rows(spark, corpus):
    docs, labels, _ = corpus
    untrained_model = fit_toxicity(docs.limit(0), labels.limit(0))
    assert drop_toxic(docs, untrained_model).count() == 500
    assert score_toxicity(docs.limit(0), untrained_model).count() == 0
