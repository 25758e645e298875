import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from clubflow.llm.language_model import (
    LanguageModelConfig,
    score_documents,
    train_language_model,
)
from clubflow.llm.log_bilinear import LogBilinear
from tests.helpers import bag
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    records,
    split_on_whitespace,
)


def counting(seed, n_words=400):
    """Generate a cyclic word sequence in which each word is determined by the previous one."""
    return " ".join(f"N{(seed + offset) % 40}" for offset in range(n_words))


def tokenize_text(text):
    return [*split_on_whitespace(ascii_lower(text)), None]


TRAINING_DOCS = [
    *enumerate(map(counting, range(600))),
    *((None, text) for text in EDGE_CASE_TEXTS),
    (1, "rare " + "x" * 50),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, TRAINING_DOCS, "token", "count"),
        LanguageModelConfig(own_classes=20),
    )


@pytest.mark.parametrize("max_common", [1, 1000, 2**21])
def test_counts_and_base_score_are_exact_for_any_max_common(spark, model, max_common):
    counts = Counter(
        token for _, text in TRAINING_DOCS for token in tokenize_text(text)
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    smoothed_total = counts.total() + len(counts) + 1

    def compute_expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokenize_text(text)]
        base_score = math.fsum(
            math.log10((n + 1) / smoothed_total) for n in token_counts
        )
        return doc_id, len(token_counts), np.count_nonzero(token_counts), base_score

    mixed_text = "RARE n1 unseen n1 " + "x" * 50
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, mixed_text),
        (7, mixed_text),
        (7, mixed_text),
        (7, "n2"),
        (8, counting(0, 100_000)),
    ]
    scored_df = score_documents(
        documents(spark, rows, "score", "row"), model, max_common
    )
    assert bag(scored_df.drop("score")) == bag(
        compute_expected_row(*row) for row in rows
    )


def test_held_out_text_scores_higher_than_shuffled_text(spark, model):
    text = counting(7, 333)
    shuffled_text = " ".join(Random(0).sample(text.split(), 333))
    ordered_row, shuffled_row = records(
        score_documents(
            documents(spark, [(1, text), (2, shuffled_text)]), model
        ).orderBy("doc_id")
    )
    assert ordered_row["base_score"] == pytest.approx(shuffled_row["base_score"])
    assert (
        shuffled_row["score"] < ordered_row["base_score"] < 2 * ordered_row["score"] < 0
    )


def test_probabilities_sum_to_one(model):
    n_classes = len(model.classes)
    counts = model.counts.toArrow().combine_chunks()
    contexts = np.repeat([[3], [0], [n_classes]], n_classes, axis=1)
    prob_per_count = (
        np.exp(model.network.log_probabilities(contexts, np.arange(n_classes)))
        / model.class_masses
    )
    in_vocab_prob = prob_per_count[model.classes.of(counts["token"].chunk(0))] @ (
        counts["count"].to_numpy() + 1
    )
    assert in_vocab_prob + prob_per_count[
        len(model.classes.own) :
    ].sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = LogBilinear.untrained(np.full(3, 1 / 3), n_before=2, n_dimensions=2)
    network.parameters = rng.normal(size=network.parameters.shape)
    contexts = np.array([[0, 3], [3, 3]])
    targets = np.array([1, 2])
    noise = np.array([0, 1, 1])

    def compute_loss(parameters):
        inputs = parameters[:4]
        outputs = parameters[4:7]
        context_weights = parameters[7:].reshape(2, 3, 3)
        predicted = (
            inputs[contexts[0]] @ context_weights[0]
            + inputs[contexts[1]] @ context_weights[1]
        )
        logits = predicted[:, :2] @ outputs[:, :2].T + outputs[:, 2] - math.log(3)
        return (
            np.logaddexp(0, -logits[[0, 1], targets]).sum()
            + np.logaddexp(0, logits[:, noise]).sum()
        )

    steps = 1e-6 * np.eye(network.parameters.size).reshape(
        -1, *network.parameters.shape
    )
    numerical_grad = [
        (
            compute_loss(network.parameters + step)
            - compute_loss(network.parameters - step)
        )
        / 2e-6
        for step in steps
    ]
    assert network.gradient(contexts, targets, noise).ravel() == pytest.approx(
        numerical_grad, abs=1e-6
    )


def test_model_trained_on_empty_corpus(spark):
    empty_df = documents(spark, [])
    empty_model = train_language_model(empty_df)
    (row,) = records(score_documents(documents(spark, [(1, "word")]), empty_model))
    assert (row["n_known"], row["base_score"]) == (0, 0)
    assert row["score"] == pytest.approx(-2 * math.log10(128), abs=0.02)
    assert score_documents(empty_df, empty_model).count() == 0
