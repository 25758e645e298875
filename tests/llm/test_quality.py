from collections import Counter

import pytest

from clubflow.llm.quality import QualityRules, drop_low_quality, measure_quality
from tests.helpers import bag, get_query_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    split_on_whitespace,
)


def find_repeated_ngram_positions(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def test_metrics_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(seed, 20 * seed, vocabulary=2 + seed % 7)
            for seed in range(25)
        ),
        "a b c d e",
        "a b c d e",
        "x\n \n \nx\nx\r\n\nX\nx",
        "ü " * 6 + "<b>#1 & 2</b>",
        generate_text(1, 400_000, vocabulary=30),
    ]
    metrics = records(
        measure_quality(documents(spark, enumerate(texts), "n_words", "kept")).orderBy(
            "doc_id"
        )
    )
    assert len(metrics) == len(texts)
    for text, row in zip(texts, metrics):
        words = split_on_whitespace(text)
        lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == sum(
            character in "#*$%&|<>" for character in text or ""
        )
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(find_repeated_ngram_positions(words, 5))
        duplicate_line_chars = sum(map(len, lines)) - sum(map(len, set(lines)))
        assert row["line_coverage"] == pytest.approx(
            duplicate_line_chars / max(sum(map(len, lines)), 1)
        )
        for n in (3, 5, 7, 10):
            repeated_ngram_chars = sum(
                len(words[position])
                for position in find_repeated_ngram_positions(words, n)
            )
            assert row[f"coverage_{n}"] == pytest.approx(
                repeated_ngram_chars / max(row["word_chars"], 1)
            )


def test_each_rule_and_its_threshold(spark):
    ngram = "a b c d e"
    cases = {
        generate_text(1, 10): None,
        generate_text(1, 9): "too_short",
        f"{ngram} {generate_text(2, 40)} {ngram}": None,
        f"{ngram} {generate_text(2, 39)} {ngram}": "repeated_words",
        "\n".join(
            f"{generate_text(seed, 2)}\nsubscribe" for seed in range(9)
        ): "repeated_lines",
        " ".join(
            f"purchase tickets today {number}" for number in range(9)
        ): "repeated_3_grams",
        generate_text(3, 30).replace(" ", " | "): "symbols",
        generate_text(4, 30).upper(): "capitals",
    }
    rows = records(
        measure_quality(documents(spark, enumerate(cases))).orderBy("doc_id")
    )
    assert [row["failed_rule"] for row in rows] == list(cases.values())
    assert [row["kept"] for row in rows] == [rule is None for rule in cases.values()]
    assert [row["doc_id"] for row in rows if row["base_failed"]] == [1, 3]


def test_filter_preserves_passing_rows_without_a_shuffle(spark, capsys):
    valid_text = generate_text(1, 30)
    docs = documents(
        spark,
        [(1, valid_text), (1, valid_text), (None, valid_text), (2, None), (3, "short")],
        "kept",
    )
    assert bag(drop_low_quality(docs)) == bag(
        [(1, valid_text, "kept")] * 2 + [(None, valid_text, "kept")]
    )
    assert drop_low_quality(docs, QualityRules(min_words=0)).count() == 5
    assert "Exchange" not in get_query_plan(drop_low_quality(docs), capsys)
    assert measure_quality(documents(spark, [])).count() == 0
