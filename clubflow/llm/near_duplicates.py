"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each representative is indexed under every (coordinate, value) of its signature. Two documents that
   collide in at least T of K coordinates must share one of the K - T + 1 shortest posting lists of each
   (its prefix). Only those lists are merged; collisions in longer lists are read from the signatures.
3. Pairs with at least T collisions form candidate clusters, whose edges are verified on the full sets.

A document's shingle set contains its distinct n-grams of `shingle_words` words, as 64-bit hashes. Text
is split on ASCII whitespace, with A to Z lowercased. A shorter text produces a single shingle; a null
text or one without words produces an empty set and never matches. Texts are not truncated, other columns
are ignored, and empty input produces empty output.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    length,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clubflow.llm.batches import (
    Words,
    distinct,
    map_texts,
    extend_rolling_hashes,
    splitmix64,
    hash_strings,
)
from clubflow.llm.components import connected_components, build_spanning_edges
from clubflow.llm.tables import join_side
from clubflow.operators.joins import build_lookup_table
from clubflow.storage import materialize, generate_unique_name


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching thresholds and per-task block sizes for near-duplicate detection.

    Two documents match if the Jaccard similarity of their shingle sets is at least `similarity`.
    `miss_rate` bounds the false negative rate at that threshold; more similar pairs are missed far less often.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    n_coordinates: int = 96
    miss_rate: float = 1e-8
    block_docs: int = 200
    block_shingles: int = 250_000

    def min_collisions(self) -> int:
        """Return the match threshold T: the highest collision count that stays within `miss_rate`."""
        n = self.n_coordinates
        p = self.similarity
        miss_probability = 0.0
        for collisions in range(n + 1):
            miss_probability += (
                math.comb(n, collisions) * p**collisions * (1 - p) ** (n - collisions)
            )
            if miss_probability > self.miss_rate:
                break
        if not collisions:
            raise ValueError(
                f"{n} coordinates are too few for a similarity of {self.similarity}"
            )
        return collisions


def near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `n_rows` (input row count) per document.

    `component_id` is the smallest id in the connected component, and that document is the one kept. Rows
    with a null id are dropped. Rows sharing an id are one document, represented by the largest shingle set.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text").filter(
        col("doc_id").isNotNull()
    )
    sketch_schema = (
        "n_shingles bigint, fingerprint binary, signature array<bigint>, summary binary"
    )
    sketches = materialize(map_texts(texts, partial(_sketch, likeness), sketch_schema))

    documents = (
        sketches.groupBy("doc_id")
        .agg(
            F.max(struct("n_shingles", "fingerprint")).alias("largest"),
            count("*").alias("n_rows"),
        )
        .select("doc_id", "largest.*", "n_rows")
    )
    first_ids = build_lookup_table(documents, ["fingerprint"], first_id=F.min("doc_id"))
    documents = materialize(documents.join(first_ids, "fingerprint"))
    representatives = documents.filter(
        (col("doc_id") == col("first_id")) & (col("n_shingles") > 0)
    )
    unique_sketches = sketches.join(
        representatives, ["doc_id", "fingerprint"], "left_semi"
    )
    unique_sketches = materialize(
        unique_sketches.dropDuplicates(["doc_id", "fingerprint"])
    )

    prefixes = materialize(_build_prefixes(unique_sketches, likeness))
    clusters = _find_candidate_clusters(prefixes, likeness)
    components = _verify_candidate_clusters(
        texts, prefixes.join(clusters, "doc_id"), likeness
    )

    representative_id = when(
        col("n_shingles") > 0, coalesce("component_id", "first_id")
    )
    component_id = coalesce(representative_id, "doc_id")
    return documents.join(
        components.withColumnRenamed("doc_id", "first_id"), "first_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, with all its columns: smallest id first, then longest text.

    Each row is compared by its own text. Rows with a null or duplicate id use a 64-bit hash of id and text
    as a surrogate key. Null ids sort last, and rows with the same id and text are deduplicated.
    """
    key = generate_unique_name("key")
    doc_id = col("doc_id")
    id_counts = docs.groupBy(doc_id).agg(count("*").alias("n_rows"))
    duplicate_ids = join_side(
        id_counts.filter(col("n_rows") > 1).select(doc_id.alias(key))
    )
    surrogate_key = when(
        doc_id.isNull() | col(key).isNotNull(), xxhash64(doc_id, "text", isnull("text"))
    )
    keyed_docs = docs.join(duplicate_ids, doc_id == col(key), "left").withColumn(
        key, coalesce(surrogate_key, doc_id)
    )

    texts = keyed_docs.select(col(key).alias("doc_id"), doc_id.alias("own_id"), "text")
    groups = _select_representatives(near_duplicate_groups(texts, likeness), texts)
    duplicates = materialize(
        groups.filter(~col("kept") | (col("n_rows") > 1)).select(doc_id, "kept")
    )

    def join_on_key(ids: DataFrame, how: str) -> DataFrame:
        lookup = join_side(ids.select(doc_id))
        return keyed_docs.join(lookup, keyed_docs[key] == lookup["doc_id"], how)

    deduplicated = join_on_key(duplicates, "left_anti")
    kept_duplicates = duplicates.filter("kept")
    if not kept_duplicates.isEmpty():
        deduplicated = deduplicated.union(
            join_on_key(kept_duplicates, "left_semi").dropDuplicates([key])
        )
    return deduplicated.drop(key)


def _select_representatives(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Recompute `kept` for each group from the original ids, since surrogate key order is arbitrary."""
    doc_id = col("doc_id")
    original_id = col("own_id")

    def build_sort_key(id_col: Column, text_length: Column) -> Column:
        fields = {
            "nameless": id_col.isNull(),
            "own_id": id_col.cast("bigint"),
            "brevity": -text_length,
        }
        return struct(*(value.alias(name) for name, value in fields.items()), doc_id)

    sort_key = build_sort_key(original_id, coalesce(length("text"), lit(0))).alias(
        "rank"
    )
    surrogate_ranks = materialize(
        texts.filter(~original_id.eqNullSafe(doc_id))
        .select(doc_id, sort_key)
        .distinct()
    )
    if surrogate_ranks.isEmpty():
        return groups
    ranked = materialize(groups.join(surrogate_ranks, "doc_id", "left"))
    representative_id = F.min(coalesce("rank", build_sort_key(doc_id, lit(0)))).doc_id
    first_ids = build_lookup_table(ranked, ["component_id"], first_id=representative_id)
    return ranked.join(first_ids, "component_id").withColumn(
        "kept", doc_id == col("first_id")
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    word_counts = words.counts()
    # Zero-pad between texts so that a text shorter than `width` still produces one full shingle.
    word_hashes = np.zeros(len(words.codes) + width * (len(texts) + 1), np.uint64)
    word_hashes[np.arange(len(words.codes)) + width * words.owners] = hash_strings(
        words.vocabulary
    )[words.codes]
    hashes = word_hashes[:-width]
    for offset in range(1, width):
        hashes = extend_rolling_hashes(hashes, word_hashes[offset : offset - width])
    hashes = splitmix64(hashes)
    starts = np.cumsum(word_counts + width) - word_counts - width
    n_shingles = np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        distinct(hashes[start : start + n])
        for start, n in zip(starts.tolist(), n_shingles.tolist())
    ]


def _compute_fingerprints(shingle_sets: list[np.ndarray]) -> list[bytes]:
    return [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets]


def _sketch(likeness: SimilarityConfig, texts: pa.Array) -> dict[str, object]:
    """Compute MinHash sketches. `summary` (one byte per coordinate) is cheap to shuffle and never undercounts collisions."""
    shingle_sets = _build_shingle_sets(texts, likeness.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    is_nonempty = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[is_nonempty]
    permuted = np.empty_like(shingles)
    signatures = np.zeros((len(shingle_sets), likeness.n_coordinates), np.uint64)
    for coordinate, multiplier in enumerate(
        splitmix64(np.arange(likeness.n_coordinates)) | np.uint64(1)
    ):
        np.multiply(shingles, multiplier, out=permuted)
        signatures[is_nonempty, coordinate] = np.minimum.reduceat(permuted, starts)
    offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * likeness.n_coordinates
    return {
        "n_shingles": sizes,
        "fingerprint": _compute_fingerprints(shingle_sets),
        "signature": pa.ListArray.from_arrays(
            offsets, signatures.view(np.int64).ravel()
        ),
        "summary": [row.tobytes() for row in splitmix64(signatures).astype(np.uint8)],
    }


def _build_prefixes(sketches: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return documents with enough collisions to have a match, each with its `prefix` of posting lists.

    Singleton lists sort first and cannot contain a match, so they count toward the prefix but are omitted.
    """
    min_collisions = likeness.min_collisions()
    postings = sketches.select(
        "doc_id", posexplode("signature").alias("coordinate", "value")
    ).select("doc_id", xxhash64("coordinate", "value").alias("list_id"))
    shared_lists = build_lookup_table(postings, ["list_id"], length=count("*")).filter(
        col("length") > 1
    )
    ranked = (
        postings.join(shared_lists, "list_id")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("length", "list_id"))).alias("lists"),
            F.sum(log("length").cast("decimal(9,6)"))
            .cast("double")
            .alias("centrality"),
        )
        .filter(size("lists") >= min_collisions)
    )
    prefix = F.slice(col("lists.list_id"), 1, size("lists") - min_collisions + 1)
    prefixes = ranked.select("doc_id", "centrality", prefix.alias("prefix"))
    return prefixes.join(sketches.drop("signature"), "doc_id")


def _find_candidate_clusters(
    prefixes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Assign a cluster `group` to each document that meets the collision threshold with another."""
    load = lit(1 / likeness.block_docs).alias("load")
    postings = prefixes.select(
        explode("prefix").alias("group"), "doc_id", "centrality", "summary", load
    )
    edges = build_spanning_edges(
        postings, partial(_make_collision_predicate, likeness.min_collisions())
    )
    clusters = connected_components(edges).withColumnRenamed("component_id", "group")
    return clusters.union(
        clusters.select(col("group").alias("doc_id"), "group").distinct()
    )


def _verify_candidate_clusters(
    texts: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Verify exact Jaccard similarity. Shingle sets are larger than the texts, so only candidates' are rebuilt."""

    def compute_shingle_columns(batch: pa.Array) -> dict[str, object]:
        shingle_sets = _build_shingle_sets(batch, likeness.shingle_words)
        return {
            "fingerprint": _compute_fingerprints(shingle_sets),
            "shingles": [shingles.tobytes() for shingles in shingle_sets],
        }

    load = greatest(
        lit(1 / likeness.block_docs), col("n_shingles") / likeness.block_shingles
    )
    candidates = materialize(
        candidates.withColumn("load", load).drop("prefix", "n_shingles")
    )
    candidate_texts = texts.join(
        join_side(candidates.select("doc_id")), "doc_id", "left_semi"
    ).distinct()
    candidate_shingles = map_texts(
        candidate_texts, compute_shingle_columns, "fingerprint binary, shingles binary"
    )
    members = materialize(
        candidates.join(candidate_shingles, ["doc_id", "fingerprint"]).drop(
            "fingerprint"
        )
    )
    make_predicate = partial(
        _make_jaccard_predicate,
        likeness.min_collisions(),
        Fraction(str(likeness.similarity)),
    )
    return connected_components(build_spanning_edges(members, make_predicate))


def _make_collision_predicate(
    needed: int, tile: list[dict]
) -> Callable[[int, np.ndarray], np.ndarray]:
    summaries = np.frombuffer(
        b"".join(member["summary"] for member in tile), np.uint8
    ).reshape(len(tile), -1)
    return (
        lambda index, other_indices: (summaries[other_indices] == summaries[index]).sum(
            axis=1
        )
        >= needed
    )


def _make_jaccard_predicate(
    needed: int, least: Fraction, tile: list[dict]
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a Jaccard threshold predicate using bitsets, with one bit per shingle shared within the tile."""
    has_enough_collisions = _make_collision_predicate(needed, tile)
    numerator, denominator = least.limit_denominator(10**6).as_integer_ratio()
    sizes = np.array([len(member["shingles"]) // 8 for member in tile])
    shingles = np.frombuffer(b"".join(member["shingles"] for member in tile), np.uint64)
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    bitsets = np.zeros((len(tile), is_shared.sum() // 64 + 1), np.uint64)
    member_indices = np.repeat(np.arange(len(tile)), sizes)[is_shared[codes]]
    bit_positions = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    np.bitwise_or.at(
        bitsets,
        (member_indices, bit_positions // 64),
        np.uint64(1) << (bit_positions % 64).astype(np.uint64),
    )

    def is_similar(index: int, other_indices: np.ndarray) -> np.ndarray:
        is_match = has_enough_collisions(index, other_indices)
        candidates = other_indices[is_match]
        n_common = np.bitwise_count(bitsets[candidates] & bitsets[index]).sum(
            axis=1, dtype=np.int64
        )
        is_match[is_match] = denominator * n_common >= numerator * (
            sizes[index] + sizes[candidates] - n_common
        )
        return is_match

    return is_similar
