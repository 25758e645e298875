"""Score documents with a class-based log-bilinear language model trained on the corpus itself.

Texts are split on ASCII whitespace, with A to Z lower-cased, and an end-of-sequence (EOS) token is appended.
Each token belongs to a class: the most frequent tokens get a dedicated class, and the rest are hashed into
shared classes by their last two characters. The network predicts a token's class from the preceding classes.
Within a class, token probabilities come from add-one smoothed counts, with one extra slot for
out-of-vocabulary tokens. Probabilities are therefore exactly normalized over a vocabulary of any size, at
the cost of a softmax over a few hundred classes.

Both the counts and the network use all training documents. Documents are hashed into shards, one per
training round. In each round, every task trains a model replica on its partition and Spark averages the
parameters. The weights, but not the counts, depend slightly on how the input is partitioned.

A null or empty text yields only the EOS token. Texts are not truncated. Every row is counted and scored,
even if its id is null or duplicated. A model trained on an empty corpus has an empty vocabulary and a
uniform class distribution.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from clubflow.llm.batches import (
    RecordBatchIterator,
    Words,
    map_arrow_batches,
    map_texts,
    hash_strings,
    iter_text_slices,
)
from clubflow.llm.log_bilinear import LogBilinear
from clubflow.operators.joins import build_lookup_table
from clubflow.storage import materialize, materialize_with_metrics

# Texts are split on whitespace, so a space cannot collide with a real token.
EOS_TOKEN = " "
_MAX_COMMON_BYTES = 32
_INITIAL_LEARNING_RATE = 0.15


@dataclass(frozen=True)
class LanguageModelConfig:
    """Hyperparameters: `n_before` is the context length; the top `own_classes` tokens get a dedicated class."""

    n_before: int = 3
    n_dimensions: int = 15
    own_classes: int = 128
    shared_classes: int = 128
    n_lots: int = 4


@dataclass(frozen=True)
class TokenClasses:
    own: list[str]
    n_shared: int

    def __len__(self) -> int:
        return len(self.own) + self.n_shared

    def of(self, tokens: pa.Array) -> np.ndarray:
        suffixes = pc.utf8_slice_codeunits(tokens, -2).dictionary_encode()
        shared_ids = (
            hash_strings(suffixes.dictionary) % np.uint64(self.n_shared)
        ).astype(np.int64)
        dedicated_ids = (
            pc.index_in(tokens, pa.array(self.own, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(
            dedicated_ids >= 0,
            dedicated_ids,
            len(self.own) + shared_ids[suffixes.indices.to_numpy()],
        )

    def sequences(
        self, tokens: Words, context_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context class ids and the target class id for each token."""
        class_ids = self.of(tokens.vocabulary)[tokens.codes]
        contexts = np.full((context_length, len(class_ids)), len(self))
        for distance, context in enumerate(contexts, start=1):
            same_text = tokens.owners[distance:] == tokens.owners[:-distance]
            np.copyto(context[distance:], class_ids[:-distance], where=same_text)
        return contexts, class_ids


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    `counts` is a materialized table of `token` and `count`. `class_masses` holds the total add-one smoothed
    count of each class.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    classes: TokenClasses
    class_masses: np.ndarray
    network: LogBilinear


def train_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    texts = docs.select("doc_id", "text")
    counts, metrics = materialize_with_metrics(
        _count_tokens(texts), tokens=F.sum("count"), distinct=count("*")
    )
    top_tokens = counts.orderBy(desc("count"), "token").limit(config.own_classes)
    classes = TokenClasses(
        [row.token for row in top_tokens.collect()], config.shared_classes
    )
    masses = _compute_class_masses(counts, classes)
    network = LogBilinear.untrained(
        masses / masses.sum(), config.n_before, config.n_dimensions
    )
    for round_index in range(config.n_lots):
        shard = texts.filter(
            pmod(xxhash64("doc_id"), lit(config.n_lots)) == round_index
        )
        network = _train_round(shard, classes, network, round_index)
    return LanguageModel(
        counts, metrics["tokens"] or 0, metrics["distinct"], classes, masses, network
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, max_broadcast_tokens: int = 2**21
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens) and two log10 probabilities.

    `score` comes from the full model and `base_score` from the add-one smoothed unigram counts alone. Counts
    are broadcast for short tokens with a relative frequency of at least 1 / `max_broadcast_tokens`, which
    bounds the broadcast to that many rows. All other tokens are looked up with a join, so hot keys from the
    training data do not skew it.
    """
    is_short = octet_length("token") <= _MAX_COMMON_BYTES
    is_common = is_short & (col("count") >= model.n_tokens / max_broadcast_tokens)
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        model.counts.filter(is_common).toArrow().combine_chunks()
    )
    classes = model.classes
    network = model.network
    log_masses = np.log10(model.class_masses)

    def compute_partial_scores(texts: pa.Array) -> dict[str, object]:
        tokens = _tokenize(texts)
        contexts, class_ids = classes.sequences(tokens, network.n_before)
        class_scores = (
            network.log_probabilities(contexts, class_ids) / math.log(10)
            - log_masses[class_ids]
        )
        lookup_indices = pc.index_in(
            tokens.vocabulary, broadcast_counts.value["token"].combine_chunks()
        )
        counts = (
            broadcast_counts.value["count"]
            .take(lookup_indices)
            .fill_null(0)
            .to_numpy()[tokens.codes]
        )
        is_rare = counts == 0
        offsets = np.searchsorted(
            tokens.owners[is_rare], np.arange(len(texts) + 1)
        ).astype(np.int32)
        return {
            "n_tokens": tokens.counts(),
            "n_common": tokens.totals(~is_rare),
            "common_weight": tokens.totals(np.log10(counts + 1)),
            "class_weight": tokens.totals(class_scores),
            "rare": pa.ListArray.from_arrays(
                offsets, tokens.vocabulary.take(tokens.codes[is_rare])
            ),
        }

    schema = """
        n_tokens bigint, n_common bigint, common_weight double, class_weight double, rare array<string>"""
    partial_scores = map_texts(
        docs.select("doc_id", "text"), compute_partial_scores, schema
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    rare_tokens = partial_scores.select("row", explode("rare").alias("token"))
    rare_counts = rare_tokens.join(model.counts.filter(~is_common), "token")
    rare_scores = build_lookup_table(
        rare_counts,
        ["row"],
        n_rare=count("*"),
        rare_weight=F.sum(log10(col("count") + 1)),
    )
    log_count_sum = col("common_weight") + coalesce("rare_weight", lit(0))
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_common") + coalesce("n_rare", lit(0))).alias("n_known"),
        (
            log_count_sum
            - col("n_tokens") * math.log10(model.n_tokens + model.n_distinct + 1)
        ).alias("base_score"),
        (log_count_sum + col("class_weight")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> Words:
    words = Words.of(pc.ascii_lower(texts))
    end_offsets = np.cumsum(words.counts())
    return Words(
        pa.concat_arrays([words.vocabulary, pa.array([EOS_TOKEN])]),
        np.insert(words.codes, end_offsets, len(words.vocabulary)),
        np.insert(words.owners, end_offsets, np.arange(len(texts))),
        len(texts),
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: RecordBatchIterator) -> RecordBatchIterator:
        for _, batch in iter_text_slices(batches):
            tokens = _tokenize(batch)
            yield pa.record_batch(
                [tokens.vocabulary, np.bincount(tokens.codes)], ["token", "count"]
            )

    partial_counts = map_arrow_batches(
        texts.select("text"), count_partition, "token string, count bigint"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _compute_class_masses(counts: DataFrame, classes: TokenClasses) -> np.ndarray:
    tokens = counts.withColumnRenamed("token", "text")
    classified = map_texts(
        tokens, lambda batch: {"symbol": classes.of(batch)}, "symbol bigint"
    )
    masses = np.repeat([0.0, 1.0], [len(classes.own), classes.n_shared])
    for class_id, mass in (
        classified.groupBy("symbol").agg(F.sum(col("count") + 1)).collect()
    ):
        masses[class_id] += mass
    return masses


def _train_round(
    texts: DataFrame,
    classes: TokenClasses,
    initial_network: LogBilinear,
    round_index: int,
) -> LogBilinear:
    """Train one replica per partition and average the parameters, weighted by each replica's token count."""
    value_cols = [
        f"value_{column}" for column in range(initial_network.parameters.shape[1])
    ]

    def train_partition(batches: RecordBatchIterator) -> RecordBatchIterator:
        network = replace(initial_network, parameters=initial_network.parameters.copy())
        squared_grad_sums = np.zeros_like(initial_network.parameters)
        rng = np.random.default_rng([round_index, TaskContext.get().partitionId()])
        n_seen = 0
        for _, batch in iter_text_slices(batches):
            contexts, class_ids = classes.sequences(_tokenize(batch), network.n_before)
            network.train(
                contexts,
                class_ids,
                _INITIAL_LEARNING_RATE / (1 + round_index),
                squared_grad_sums,
                rng,
            )
            n_seen += len(class_ids)
        if n_seen:
            row_indices = np.arange(len(network.parameters))
            values = network.parameters.T.astype(np.float64, order="C")
            yield pa.record_batch(
                [row_indices, np.full_like(row_indices, n_seen), *values],
                ["place", "n_seen", *value_cols],
            )

    schema = ", ".join(
        ["place bigint", "n_seen bigint", *(f"{name} double" for name in value_cols)]
    )
    weighted_means = (
        F.sum(col(name) * col("n_seen")) / F.sum("n_seen") for name in value_cols
    )
    rows = (
        map_arrow_batches(texts.select("text"), train_partition, schema)
        .groupBy("place")
        .agg(*weighted_means)
        .collect()
    )
    return (
        replace(
            initial_network, parameters=np.array(sorted(rows), np.float32)[:, 1:].copy()
        )
        if rows
        else initial_network
    )
