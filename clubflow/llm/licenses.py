"""Detect license notices using MinHash LSH over overlapping windows in Spark SQL.

Every segment of P consecutive template shingles (P = `piece_shingles`) is indexed by its MinHash bands.
Texts are split into windows of 2P - 1 shingles with stride P, so any copy of a segment lies entirely within
a window and has a Jaccard similarity of about 0.5 with it. The number of bands is derived from that
similarity and the target false negative rate. Templates shorter than a segment are indexed by individual
shingle, which has no false negatives. Each band collision is verified by comparing the template's shingles,
as strings, with that region of the text.

Words are lower-cased runs of letters and digits, so line breaks and comment markers are ignored. Null and
empty texts have no notices. Texts are not truncated. Each row is evaluated on its own text, even if its id
is null or duplicated. Overlapping matches are ranked by highest containment, then longest template, then
license name.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from random import Random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from clubflow.llm.license_notices import COMMON_NOTICES
from clubflow.llm.probing import (
    ROW_KEY,
    select_keyed_texts,
    places,
    broadcast_join_in_blocks,
    shingle_hash,
    split_words,
)
from clubflow.llm.tables import join_side
from clubflow.operators.joins import null_safe_join
from clubflow.storage import materialize, materialize_with_metrics

NoticeTemplates = Mapping[str, Sequence[str]]

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
# Hashes and multipliers are limited to 31 bits so that their products cannot overflow.
_HASH_MASK = 2**31 - 1


@dataclass(frozen=True)
class LshConfig:
    """MinHash LSH settings for notice matching.

    A notice matches if at least the `min_containment` fraction of its template's distinct shingles is
    present. `miss_rate` is the false negative rate for a copy with one intact segment; it is far lower for
    longer copies. With the defaults, edits that preserve 80% of the shingles always leave a segment intact.
    """

    min_containment: float = 0.8
    shingle_words: int = 3
    piece_shingles: int = 4
    band_rows: int = 2
    miss_rate: float = 1e-4

    @property
    def window_shingles(self) -> int:
        return 2 * self.piece_shingles - 1

    def n_bands(self) -> int:
        collision_prob = (self.piece_shingles / self.window_shingles) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )


def find_license_matches(
    docs: DataFrame,
    notices: NoticeTemplates = COMMON_NOTICES,
    config: LshConfig = LshConfig(),
) -> DataFrame:
    """Return one row per match: `doc_id`, `license`, `containment`, the zero-based `first_word`, and `n_words`.

    `notices` maps each license to its templates. Every template must have at least `shingle_words` words.
    """
    return _match_notices(docs, notices, config).drop("text_hash")


def scan_licenses(
    docs: DataFrame,
    notices: NoticeTemplates = COMMON_NOTICES,
    config: LshConfig = LshConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, sorted `licenses`, `n_notices` and `best_containment` (null if no match)."""
    match_summary = (
        _match_notices(docs, notices, config)
        .groupBy(ROW_KEY)
        .agg(
            sort_array(collect_set("license")).alias("licenses"),
            count("*").alias("n_notices"),
            F.max("containment").alias("best_containment"),
        )
    )
    return null_safe_join(
        select_keyed_texts(docs).drop("text"), match_summary, ROW_KEY, "left"
    ).select(
        "doc_id",
        coalesce("licenses", array()).alias("licenses"),
        coalesce("n_notices", lit(0)).alias("n_notices"),
        "best_containment",
    )


def _match_notices(
    docs: DataFrame, notices: NoticeTemplates, config: LshConfig
) -> DataFrame:
    texts = select_keyed_texts(docs)
    templates = _build_templates(docs.sparkSession, notices, config)
    candidates = materialize(_find_candidates(texts, templates, config))
    return _resolve_overlapping_matches(
        _verify_candidates(texts, candidates, templates, config), config
    )


def _split_words(text_col: str) -> Column:
    return split_words(lower(text_col), _WORD_SEPARATOR_PATTERN)


def _build_shingles(words_col: str, width: int) -> Column:
    starts = places(size(words_col) - width + 1)
    return transform(
        starts, lambda start: array_join(F.slice(words_col, start + 1, width), " ")
    )


def _build_templates(
    spark: SparkSession, notices: NoticeTemplates, config: LshConfig
) -> DataFrame:
    license_texts = sorted(
        {(name, text) for name, texts in notices.items() for text in texts}
    )
    rows = [
        struct(lit(template_id), lit(name), lit(text))
        for template_id, (name, text) in enumerate(license_texts)
    ]
    templates, metrics = materialize_with_metrics(
        spark.range(1, numPartitions=1)
        .select(
            inline(
                array(*rows).cast(
                    "array<struct<template: int, license: string, text: string>>"
                )
            )
        )
        .select("template", "license", _split_words("text").alias("words")),
        n_too_short=count_if(size("words") < config.shingle_words),
    )
    if metrics["n_too_short"]:
        raise ValueError(f"every template needs at least {config.shingle_words} words")
    return templates


def _build_lsh_bands(config: LshConfig, first: int, last: int) -> list[Column]:
    """Build the LSH bands for a window's shingles `first` through `last`. A single shingle needs only one."""
    rng, bands = Random(0), []
    for _ in range(config.n_bands() if last > first else 1):
        multipliers = {
            f"row_{row}": rng.randrange(_HASH_MASK) | 1
            for row in range(config.band_rows)
        }
        fields = {"first": first, "last": last, **multipliers}
        bands.append(
            struct(
                *(
                    lit(value).cast("bigint").alias(name)
                    for name, value in fields.items()
                )
            )
        )
    return bands


def _with_band_keys(windows: DataFrame, bands: Column, config: LshConfig) -> DataFrame:
    """Explode the window at `start` in `words` into one row per band, hashing its MinHashes into `band_key`."""
    words = col("words")
    start = col("start")
    offsets = range(config.window_shingles)
    hashes = {
        f"hash_{offset}": shingle_hash(
            words, start + offset, config.shingle_words
        ).bitwiseAND(_HASH_MASK)
        for offset in offsets
    }

    def permute_hash(offset: int, row: int) -> Column:
        value = (col(f"hash_{offset}") * col(f"row_{row}")).bitwiseAND(_HASH_MASK)
        return when(lit(offset).between(col("first"), col("last")), value).otherwise(
            _HASH_MASK
        )

    min_hashes = [
        least(lit(_HASH_MASK), *(permute_hash(offset, row) for offset in offsets))
        for row in range(config.band_rows)
    ]
    return (
        windows.withColumns(hashes)
        .drop("words")
        .select("*", inline(bands))
        .select(
            *windows.drop("words").columns,
            xxhash64("row_0", *min_hashes).alias("band_key"),
        )
    )


def _find_candidates(
    texts: DataFrame, templates: DataFrame, config: LshConfig
) -> DataFrame:
    """Return the candidate `regions` of each text that has a band collision with a template."""
    segment_size = config.piece_shingles
    n_shingles = size("words") - config.shingle_words + 1
    is_short = col("n_shingles") < segment_size
    segments = templates.select(
        "template", "words", n_shingles.alias("n_shingles")
    ).withColumn(
        "start",
        explode(
            places(col("n_shingles") - when(is_short, 0).otherwise(segment_size - 1))
        ),
    )
    short_template_bands = array(_build_lsh_bands(config, 0, 0))
    full_segment_bands = array(_build_lsh_bands(config, 0, segment_size - 1))
    segment_bands = when(is_short, short_template_bands).otherwise(full_segment_bands)
    index = _with_band_keys(segments, segment_bands, config).withColumnRenamed(
        "start", "offset"
    )

    windows = texts.select(*ROW_KEY, _split_words("text").alias("words"))
    windows = windows.withColumn("start", explode(places(n_shingles, segment_size)))
    single_shingle_bands = [
        band
        for offset in range(segment_size)
        for band in _build_lsh_bands(config, offset, offset)
    ]
    window_bands = array(
        *_build_lsh_bands(config, 0, config.window_shingles - 1), *single_shingle_bands
    )
    collisions = broadcast_join_in_blocks(
        _with_band_keys(windows, window_bands, config), index, "band_key", lit(64)
    )

    # Pad the region: a collision locates the template only to within a window, and insertions shift its ends.
    estimated_start = col("start") - col("offset") + pmod("offset", lit(segment_size))
    padding = config.window_shingles + ceil(
        col("n_shingles") * (1 - config.min_containment)
    )
    region = struct(
        "template",
        greatest(estimated_start - padding, lit(0)).cast("int").alias("region_start"),
        (col("n_shingles") + config.shingle_words + 2 * padding)
        .cast("int")
        .alias("region_words"),
    )
    regions = collisions.select(*ROW_KEY, region.alias("region")).distinct()
    return regions.groupBy(ROW_KEY).agg(collect_list("region").alias("regions"))


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, templates: DataFrame, config: LshConfig
) -> DataFrame:
    """Return one row per matching shingle position (`place`) in each region that meets `min_containment`."""
    candidate_texts = null_safe_join(
        texts, join_side(candidates.select(ROW_KEY)), ROW_KEY, "left_semi"
    )
    regions = (
        null_safe_join(candidate_texts.distinct(), candidates, ROW_KEY)
        .select(*ROW_KEY, "regions", _split_words("text").alias("text_words"))
        .select("*", inline("regions"))
        .withColumn(
            "region",
            F.slice("text_words", col("region_start") + 1, col("region_words")),
        )
        .select(*ROW_KEY, "template", "region_start", "region")
    )
    template_shingles = array_distinct(_build_shingles("words", config.shingle_words))
    templates = templates.select(
        "template", "license", template_shingles.alias("expected")
    )
    row_bytes = 64 + 16 * size("expected") + octet_length(array_join("expected", ""))
    region_shingles = col("found")
    shared_shingles = col("common")
    hit_offsets = F.filter(
        places(size(region_shingles)),
        lambda i: array_contains(shared_shingles, region_shingles[i]),
    )
    return (
        broadcast_join_in_blocks(regions, templates, "template", row_bytes)
        .withColumn("found", _build_shingles("region", config.shingle_words))
        .withColumn("common", array_intersect("expected", region_shingles))
        .withColumns(
            {
                "containment": size(shared_shingles) / size("expected"),
                "n_expected": size("expected"),
            }
        )
        .withColumn(
            "step",
            explode(when(col("containment") >= config.min_containment, hit_offsets)),
        )
        .withColumn("place", col("region_start") + col("step"))
        .select(
            *ROW_KEY,
            "template",
            "license",
            "region_start",
            "containment",
            "n_expected",
            "place",
        )
    )


def _resolve_overlapping_matches(hits: DataFrame, config: LshConfig) -> DataFrame:
    """Assign each position to its top-ranked match, and keep matches that retain over half of their shingles."""
    rank_window = Window.partitionBy(*ROW_KEY, "place").orderBy(
        desc("containment"), desc("n_expected"), "template", "region_start"
    )
    span = F.max("place") - F.min("place") + config.shingle_words
    return (
        hits.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") == 1)
        .groupBy(
            *ROW_KEY, "template", "license", "region_start", "containment", "n_expected"
        )
        .agg(
            count("*").alias("n_kept"),
            F.min("place").alias("first_word"),
            span.alias("n_words"),
        )
        .filter(2 * col("n_kept") > col("containment") * col("n_expected"))
        .select(*ROW_KEY, "license", "containment", "first_word", "n_words")
    )
