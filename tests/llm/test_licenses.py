import pytest

from clubflow.llm.license_notices import COMMON_NOTICES
from clubflow.llm.licenses import LshConfig, find_license_matches, scan_licenses
from tests.helpers import bag
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    documents,
    generate_text,
)


def test_detects_each_notice_at_any_offset_without_matching_similar_licenses(spark):
    cases = [
        (name, text, offset)
        for name, texts in COMMON_NOTICES.items()
        for text in texts
        for offset in range(5)
    ]
    rows = [
        (n, f"{generate_text(n, offset)} {text.upper()}. {generate_text(-n, offset)}")
        for n, (_, text, offset) in enumerate(cases)
    ]
    matches_df = find_license_matches(documents(spark, rows)).drop("n_words")
    assert bag(matches_df) == bag(
        (n, name, 1.0, offset) for n, (name, _, offset) in enumerate(cases)
    )


def test_edited_copies_match_with_exact_containment(spark):
    def get_trigrams(text):
        return set(zip(text.split(), text.split()[1:], text.split()[2:]))

    template = generate_text(1, 42)
    texts = [
        f"{generate_text(seed + 9, seed)}\n# {replace_random_words(template, seed, seed % 6)}"
        for seed in range(90)
    ]
    containments = [
        len(get_trigrams(template) & get_trigrams(text)) / 40 for text in texts
    ]
    matches_df = find_license_matches(
        documents(spark, enumerate(texts)), {"made-up": [template]}
    )
    assert bag(matches_df.select("doc_id", "containment")) == bag(
        row for row in enumerate(containments) if row[1] >= 0.8
    )


def test_scan_licenses_handles_edge_cases(spark):
    dual_license_text = "Licensed under the MIT License. Licensed under the Apache License, Version 2.0."
    long_text = (
        f"All rights reserved. {generate_text(1, 150_000)} All\n * rights reserved"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, dual_license_text),
        (7, dual_license_text),
        (7, dual_license_text),
        (7, "licensed under the table"),
        (8, long_text),
    ]
    dual_license_result = ["Apache-2.0", "MIT"], 2, 1.0
    assert bag(scan_licenses(documents(spark, rows, "license", "words"))) == bag(
        [
            *((doc_id, [], 0, None) for doc_id in [*range(len(EDGE_CASE_TEXTS)), 7]),
            *((doc_id, *dual_license_result) for doc_id in (None, 7, 7)),
            (8, ["all-rights-reserved"], 2, 1.0),
        ]
    )
    assert scan_licenses(documents(spark, [])).count() == 0


def test_uses_fewest_bands_that_satisfy_miss_rate():
    band_miss_prob = 1 - (4 / 7) ** 2
    assert (
        band_miss_prob ** LshConfig().n_bands()
        <= 1e-4
        < band_miss_prob ** (LshConfig().n_bands() - 1)
    )


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        find_license_matches(documents(spark, []), {"MIT": ["MIT License"]})
