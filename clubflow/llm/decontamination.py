"""Detect benchmark contamination in a corpus using a prefix-filtered set join in Spark SQL.

Each window of a benchmark item is a set of shingles with their offsets. A substituted word affects at most
`shingle_words` of them, so a passage that matches the window must contain one of the window's
`changes * shingle_words + 1` rarest shingles (its prefix). Only these are joined with the corpus. A shingle
match determines the window's start position; if the window fits in the document there, the candidate is
verified word by word.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Null and empty
texts have no words, in both the corpus and the benchmark, and items with a null id are ignored. Texts are
not truncated. Each corpus row is evaluated on its own text, even if its id is null or duplicated. Items
that share an id are treated as one item.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    md5,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from clubflow.llm.probing import (
    INDEX_BLOCK_BYTES,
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

_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching benchmark windows against the corpus.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. A match may
    have up to `changes` substituted words, capped so that at least one shingle is guaranteed to stay intact.
    """

    window_words: int = 10
    shingle_words: int = 3
    changes: int = 0
    index_block_bytes: int = INDEX_BLOCK_BYTES


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return distinct window matches: `doc_id`, `item_id`, the zero-based `first_word`, and `n_words`."""
    matches, windows = _find_window_matches(docs, benchmark, config)
    passages = matches.join(windows.select("window_id", "item_id"), "window_id")
    return passages.select(
        "doc_id", "item_id", "first_word", col("length").alias("n_words")
    ).distinct()


def contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_hit` (words covered by a match) and sorted matching `item_ids`."""
    matches, windows = _find_window_matches(docs, benchmark, config)
    hit_positions = sequence("first_word", col("first_word") + col("length") - 1)
    hit_counts = (
        matches.select(*ROW_KEY, explode(hit_positions).alias("place"))
        .groupBy(ROW_KEY)
        .agg(count_distinct("place").alias("n_hit"))
    )
    matched_items = (
        matches.join(windows.select("window_id", "item_id"), "window_id")
        .groupBy(ROW_KEY)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    n_words = size(split_words(col("text"), _WORD_SEPARATOR_PATTERN))
    word_counts = select_keyed_texts(docs).select(
        *ROW_KEY, n_words.cast("bigint").alias("n_words")
    )
    return null_safe_join(
        null_safe_join(word_counts, hit_counts, ROW_KEY, "left"),
        matched_items,
        ROW_KEY,
        "left",
    ).select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows that match no benchmark window, preserving all columns."""
    contaminated = join_side(
        _find_window_matches(docs, benchmark, config)[0].select(ROW_KEY).distinct()
    )
    join_condition = docs["doc_id"].eqNullSafe(contaminated["doc_id"]) & (
        xxhash64(docs["text"]) == contaminated["text_hash"]
    )
    return docs.join(contaminated, join_condition, "left_anti")


def _split_words(text_col: str) -> Column:
    return split_words(
        translate(text_col, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        _WORD_SEPARATOR_PATTERN,
    )


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the corpus matches of the distinct windows, and the windows of each benchmark item."""
    windows, metrics = materialize_with_metrics(
        _build_benchmark_windows(benchmark, config), widths=collect_set("width")
    )
    widths = sorted(metrics["widths"]) or [config.shingle_words]
    words = col("words")
    position = col("place")
    length = size("window")
    corpus_shingles = (
        select_keyed_texts(docs)
        .select(*ROW_KEY, _split_words("text").alias("words"))
        .withColumn("width", explode(lit(widths)))
        .withColumn("place", explode(places(size(words) - col("width") + 1)))
        .select(
            *ROW_KEY,
            words,
            position,
            _shingle_key(words, position, widths).alias("shingle")
        )
    )
    prefixes = _select_prefix_shingles(
        windows.drop("item_id").distinct(), corpus_shingles, widths, config
    )
    row_bytes = 128 + 16 * length + octet_length(array_join("window", ""))
    candidates = broadcast_join_in_blocks(
        corpus_shingles, prefixes, "shingle", row_bytes, config.index_block_bytes
    )

    first_word = position - col("offset")
    in_bounds = (size(words) >= length) & first_word.between(0, size(words) - length)
    # Unrolled per word: a higher-order function would break codegen and copy the words for each position.
    n_mismatches = sum(
        when(get(words, first_word + i) != get("window", i), 1).otherwise(0)
        for i in range(config.window_words if config.changes else 0)
    )
    is_exact_match = F.slice(words, greatest(first_word, lit(0)) + 1, length) == col(
        "window"
    )
    matches = candidates.filter(
        in_bounds
        & (n_mismatches <= col("changes") if config.changes else is_exact_match)
    )
    columns = (
        *ROW_KEY,
        "window_id",
        first_word.alias("first_word"),
        length.alias("length"),
    )
    return materialize(matches.select(*columns)), windows


def _build_benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    n_words = size("words")
    n_windows = when(n_words > 0, greatest(n_words - config.window_words + 1, lit(1)))
    return (
        benchmark.filter(col("item_id").isNotNull())
        .select("item_id", _split_words("text").alias("words"))
        .withColumn("start", explode(places(n_windows)))
        .select(
            "item_id",
            F.slice("words", col("start") + 1, config.window_words).alias("window"),
        )
        .distinct()
        .withColumn("window_id", unhex(md5(array_join("window", " "))))
        .withColumn("width", least(size("window"), lit(config.shingle_words)))
    )


def _shingle_key(words: Column, start: Column, widths: list[int]) -> Column:
    """Hash the shingle at `start`. Narrower widths occur only for items shorter than a full shingle."""
    shingle = shingle_hash(words, start, widths[-1])
    for width in widths[:-1]:
        shingle = when(
            col("width") == width, shingle_hash(words, start, width)
        ).otherwise(shingle)
    return shingle


def _select_prefix_shingles(
    windows: DataFrame,
    corpus_shingles: DataFrame,
    widths: list[int],
    config: OverlapConfig,
) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, dropping those absent from the corpus."""
    n_shingles = size("window") - col("width") + 1
    max_changes = least(
        lit(config.changes), ((n_shingles - 1) / col("width")).cast("int")
    )
    shingles = (
        windows.withColumn("changes", max_changes)
        .withColumn("offset", explode(places(n_shingles)))
        .withColumn("shingle", _shingle_key(col("window"), col("offset"), widths))
    )
    shingle_keys = shingles.select("shingle").distinct()
    occurrences = broadcast_join_in_blocks(
        corpus_shingles.select("shingle"),
        shingle_keys,
        "shingle",
        lit(48),
        config.index_block_bytes,
    )
    entry = struct(coalesce("count", lit(0)).alias("count"), "shingle", "offset")
    rarest = F.slice(
        sort_array(collect_list(entry)), 1, col("changes") * col("width") + 1
    )
    return (
        shingles.join(occurrences.groupBy("shingle").count(), "shingle", "left")
        .groupBy("window_id", "window", "width", "changes")
        .agg(rarest.alias("prefix"))
        .select("window_id", "window", "changes", inline("prefix"))
        .filter(col("count") > 0)
        .drop("count")
    )
