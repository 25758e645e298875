"""Toxicity scoring with a factorization machine over hashed terms.

Terms are a text's lowercased alphanumeric tokens and their prefixes, which generalize to unseen
inflections. Each term has a weight and a latent vector, and each pair of terms in a text contributes the
dot product of their vectors, so a pair can be toxic even when neither term is toxic alone.

Scores depend only on the text. Null and empty texts have no terms and get the model's base rate. Texts are
not truncated, and each row is scored independently, even if its id is null or duplicated.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    pmod,
    size,
    xxhash64,
)

from clubflow.llm.batches import (
    RecordBatchIterator,
    Words,
    distinct,
    filter_texts,
    map_arrow_batches,
    map_texts,
    hash_strings,
    iter_text_slices,
)
from clubflow.llm.factorization import (
    FactorizationMachine,
    SparseBinaryMatrix,
    fit_factorization_machine,
)
from clubflow.storage import materialize_with_metrics

_TERM_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
_STEM_LENGTHS = (4, 5, 6, 7)
_HASH_BITS = 40


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. `terms` holds the sorted hashes of the terms used as features."""

    terms: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.machine.probabilities(_build_feature_matrix(texts, self.terms))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_terms: int = 2048,
    max_nonzeros: int = 2_000_000,
    n_factors: int = 4,
) -> ToxicityModel:
    """Train on a bounded sample of `labels` (`doc_id`, `toxic` as 0 or 1), selected by hashing the id.

    Spark counts all terms in at most `max_examples` documents and selects the top `max_terms` by
    chi-squared score. The factorization machine is fitted on a subsample of those documents whose
    feature matrix has about `max_nonzeros` nonzero entries at most.

    Labels with a null in either column, or with no matching document, are ignored. An id with conflicting
    labels is treated as toxic. With no labels, every text scores just under 0.5.
    """
    valid_labels = labels.select("doc_id", "toxic").dropna()
    # Downsample first to keep the sort small regardless of the number of labels.
    sample = (
        valid_labels.filter(_in_sample(2 * max_examples, valid_labels.count()))
        .groupBy("doc_id")
        .agg((F.max("toxic").cast("int") > 0).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    sample, label_counts = materialize_with_metrics(
        sample, n_all=count("*"), n_toxic=count_if("toxic")
    )
    examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    terms = _select_terms_by_chi_squared(
        examples, (label_counts["n_toxic"] + 1) / (label_counts["n_all"] + 2), max_terms
    )
    return ToxicityModel(
        terms,
        fit_factorization_machine(
            *_build_training_matrix(examples, terms, max_nonzeros), n_factors
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability from 0 to 1 that it is toxic."""
    texts = docs.select("doc_id", "text")
    return map_texts(
        texts, lambda batch: {"score": model.scores(batch)}, "score double"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with all their columns. Does not shuffle."""
    return filter_texts(docs, lambda texts: model.scores(texts) < threshold)


def _in_sample(sample_size: int, population_size: int | None, seed: int = 0) -> Column:
    """Build a predicate that hash-samples `sample_size / population_size` of the ids, capped at 100%."""
    return pmod(F.hash("doc_id", lit(seed)), lit(2**30)) < 2**30 * sample_size / (
        population_size or 1
    )


def _hash_terms(
    texts: pa.Array, allowed_terms: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, term hash) pairs as two parallel arrays."""
    words = Words.of(texts)
    tokens = Words.of_lists(
        pc.split_pattern_regex(pc.utf8_lower(words.vocabulary), _TERM_SEPARATOR_PATTERN)
    )
    variant_hashes = [hash_strings(tokens.vocabulary)]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            tokens.vocabulary, 0, length
        ).dictionary_encode()
        # Invert the hash bits to distinguish a stem from a whole word with the same spelling.
        variant_hashes.append(~hash_strings(stems.dictionary)[stems.indices.to_numpy()])
    terms = (
        (np.stack(variant_hashes, axis=1) >> np.uint64(64 - _HASH_BITS))
        .astype(np.int64)[tokens.codes]
        .ravel()
    )
    word_codes = np.repeat(tokens.owners, len(variant_hashes))
    if allowed_terms is not None:
        is_allowed = pc.is_in(pa.array(terms), pa.array(allowed_terms)).to_numpy(
            zero_copy_only=False
        )
        terms = terms[is_allowed]
        word_codes = word_codes[is_allowed]
    offsets = np.searchsorted(word_codes, np.arange(len(words.vocabulary) + 1))
    terms_by_word = pa.LargeListArray.from_arrays(offsets, terms).take(words.codes)
    text_indices = np.repeat(words.owners, terms_by_word.value_lengths().to_numpy())
    packed_pairs = distinct(
        text_indices << _HASH_BITS | terms_by_word.flatten().to_numpy()
    )
    return packed_pairs >> _HASH_BITS, packed_pairs & (2**_HASH_BITS - 1)


def _build_feature_matrix(texts: pa.Array, terms: np.ndarray) -> SparseBinaryMatrix:
    text_indices, matched_terms = _hash_terms(texts, terms)
    return SparseBinaryMatrix(
        text_indices, np.searchsorted(terms, matched_terms), len(texts), len(terms)
    )


def _select_terms_by_chi_squared(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> np.ndarray:
    """Select the top terms by the chi-squared statistic of observed versus expected toxic document counts."""

    def count_terms(batches: RecordBatchIterator) -> RecordBatchIterator:
        for chunk, texts in iter_text_slices(batches):
            text_indices, terms = _hash_terms(texts)
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[text_indices]
            encoded = pa.array(terms).dictionary_encode()
            codes, n_terms = encoded.indices.to_numpy(), len(encoded.dictionary)
            counts = [
                np.bincount(subset, minlength=n_terms)
                for subset in (codes, codes[is_toxic])
            ]
            yield pa.record_batch(
                [encoded.dictionary, *counts], ["term", "n_all", "n_toxic"]
            )

    expected = col("n_all") * toxic_rate
    top_terms = (
        map_arrow_batches(
            examples, count_terms, "term bigint, n_all bigint, n_toxic bigint"
        )
        .groupBy("term")
        .agg(F.sum("n_all").alias("n_all"), F.sum("n_toxic").alias("n_toxic"))
        .filter(col("n_all") > 1)
        .orderBy(((col("n_toxic") - expected) ** 2 / expected).desc(), "term")
        .limit(max_terms)
    )
    return np.sort(np.array([row.term for row in top_terms.collect()], np.int64))


def _build_training_matrix(
    examples: DataFrame, terms: np.ndarray, max_nonzeros: int
) -> tuple[SparseBinaryMatrix, np.ndarray]:
    def extract_features(texts: pa.Array) -> dict[str, pa.Array]:
        matrix = _build_feature_matrix(texts, terms)
        offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return {
            "features": pa.ListArray.from_arrays(
                offsets, matrix.columns.astype(np.int32)
            )
        }

    featurized, metrics = materialize_with_metrics(
        map_texts(examples, extract_features, "features array<int>").distinct(),
        cells=F.sum(size("features") + 1),
    )
    table = (
        featurized.filter(_in_sample(max_nonzeros, metrics["cells"], seed=1))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_lists = table["features"].combine_chunks()
    row_indices = np.repeat(
        np.arange(len(table)), feature_lists.value_lengths().to_numpy()
    )
    column_indices = feature_lists.flatten().to_numpy().astype(np.int64)
    return (
        SparseBinaryMatrix(row_indices, column_indices, len(table), len(terms)),
        table["toxic"].to_numpy(),
    )
