"""Text quality rules based on repetition metrics.

N-gram coverage is the fraction of a text's word characters inside a word n-gram that occurs at least
twice in that text, including the first occurrence. Characters in overlapping n-grams are counted once.

Words are split on ASCII whitespace and compared without normalization. A null or empty text has no words,
so all its metrics are 0 and it fails as too short. Texts are not truncated, and each row is evaluated
independently, even if its id is null or duplicated. A metric equal to its threshold passes.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clubflow.llm.batches import (
    Words,
    filter_texts,
    map_texts,
    extend_rolling_hashes,
    splitmix64,
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds; the first two are the base rules. Short n-grams repeat in any long text, so get looser limits."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_coverage: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.6, 5: 0.35, 7: 0.3, 10: 0.25}
    )
    max_line_coverage: float = 0.2
    max_symbols_per_word: float = 0.3
    max_capital_share: float = 0.6


def measure_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's `doc_id`, quality metrics, `kept` flag and `failed_rule` (the first rule it fails).

    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `line_coverage` is their
    fraction of the characters in non-blank lines. `n_repeat_words` counts the words inside repeated
    5-grams.
    """
    metrics_schema = f"""
        n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
        base_failed boolean, kept boolean, failed_rule string, line_coverage double
        {"".join(f", coverage_{n} double" for n in sorted(rules.max_coverage))}"""
    return map_texts(
        docs.select("doc_id", "text"),
        lambda texts: _compute_quality_metrics(texts, rules),
        metrics_schema,
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass every rule, with all their columns. Does not shuffle."""
    return filter_texts(
        docs, lambda texts: _compute_quality_metrics(texts, rules)["kept"]
    )


def _compute_quality_metrics(
    texts: pa.Array, rules: QualityRules
) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    lengths = words.each(pc.utf8_length(words.vocabulary))
    n_words = words.counts()
    word_chars = words.totals(lengths)
    n_symbols = (
        pc.count_substring_regex(texts, _SYMBOL_PATTERN).to_numpy().astype(np.int64)
    )
    uppercase_chars = words.totals(
        lengths * words.each(pc.utf8_is_upper(words.vocabulary))
    )
    n_dup_lines, line_coverage = _measure_duplicate_lines(texts)

    repeat_masks = dict(
        _flag_repeated_ngram_words(words, {_REPEAT_WINDOW, *rules.max_coverage})
    )
    n_repeat_words = words.totals(repeat_masks[_REPEAT_WINDOW])
    coverage = {
        n: words.totals(lengths * repeat_masks[n]) / np.maximum(word_chars, 1)
        for n in rules.max_coverage
    }

    violations = {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * n_repeat_words > rules.max_repeat_percent * n_words,
        "repeated_lines": line_coverage > rules.max_line_coverage,
        **{
            f"repeated_{n}_grams": coverage[n] > limit
            for n, limit in sorted(rules.max_coverage.items())
        },
        "symbols": n_symbols > rules.max_symbols_per_word * n_words,
        "capitals": uppercase_chars > rules.max_capital_share * word_chars,
    }
    violation_matrix = np.array(list(violations.values()))
    passed = ~violation_matrix.any(axis=0)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": violations["too_short"] | violations["repeated_words"],
        "kept": passed,
        "failed_rule": np.where(
            passed,
            None,
            np.array(list(violations), object)[violation_matrix.argmax(axis=0)],
        ),
        "line_coverage": line_coverage,
        **{f"coverage_{n}": fraction for n, fraction in coverage.items()},
    }


def _flag_repeated_ngram_words(
    words: Words, ngram_sizes: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram size with a mask of the words inside an n-gram that repeats within its text.

    An n-gram can only repeat if its prefix does, so only rolling hashes that still repeat are extended.
    """
    word_hashes = splitmix64(words.codes)
    text_ends = np.cumsum(words.counts())
    starts = np.arange(len(word_hashes))
    # Seed each hash with its text's index so that identical n-grams in different texts do not match.
    hashes = splitmix64(~words.owners)
    for n in range(1, max(ngram_sizes) + 1):
        in_bounds = starts + n <= text_ends[words.owners[starts]]
        starts = starts[in_bounds]
        hashes = extend_rolling_hashes(hashes[in_bounds], word_hashes[starts + n - 1])
        if n in ngram_sizes:
            _, codes, counts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            is_repeated = counts[codes] > 1
            starts = starts[is_repeated]
            hashes = hashes[is_repeated]
            repeat_mask = np.zeros(len(word_hashes), bool)
            for offset in range(n):
                repeat_mask[starts + offset] = True
            yield n, repeat_mask


def _measure_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    has_word = lines.each(
        pc.match_substring_regex(lines.vocabulary, _WORD_CHAR_PATTERN)
    )
    lengths = lines.each(pc.utf8_length(lines.vocabulary)) * has_word
    is_duplicate = has_word.copy()
    is_duplicate[
        np.unique(
            lines.owners * len(lines.vocabulary) + lines.codes, return_index=True
        )[1]
    ] = False
    return lines.totals(is_duplicate), lines.totals(
        lengths * is_duplicate
    ) / np.maximum(lines.totals(lengths), 1)
