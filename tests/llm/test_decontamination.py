import re

from clubflow.llm.decontamination import (
    OverlapConfig,
    find_benchmark_matches,
    contamination,
    drop_contaminated,
)
from tests.helpers import bag, make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    replace_random_words,
    documents,
    generate_text,
)


def split_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


def brute_force_search(doc_id, text, items):
    ngram_index = {}
    for item_id, item in items:
        for start in range(
            max(len(split_words(item)) - 9, bool(split_words(item)))
            if item_id is not None
            else 0
        ):
            ngram_index.setdefault(split_words(item)[start : start + 10], set()).add(
                item_id
            )
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for length in {len(ngram) for ngram in ngram_index}:
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(words[start : start + length]):
                matched_positions.update(range(start, start + length))
                matched_item_ids.update(item_ids)
    return doc_id, len(words), len(matched_positions), sorted(matched_item_ids)


def test_contamination_matches_brute_force_search(spark):
    item = generate_text(1, 30)
    items = [
        (10, item),
        (9, item),
        (9, generate_text(2, 12, 2)),
        (3, "Émile"),
        (4, "two words"),
        (5, "a b c d"),
    ]
    items += [(6, None), (7, "?!"), (None, "one"), (8, "la " * 15), (10, item)]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(3, 5)} {item.upper().replace(' ', ', ')}",
        " ".join(item.split()[:9]),
        " ".join(item.split()[20:]),
        replace_random_words(item, 1, 1),
        "two_words words two a b c",
        "la " * 40,
        *(generate_text(seed, 300, 2) for seed in range(10)),
        f"{generate_text(4, 150_000)} a-b-c-d",
    ]
    rows = [
        *enumerate(texts),
        (None, item),
        (None, "clean"),
        (99, item),
        (99, item),
        (99, "clean"),
    ]
    result_df = contamination(
        documents(spark, rows, "words", "n_hit"),
        benchmark(spark, items),
        OverlapConfig(index_block_bytes=4000),
    )
    assert bag(result_df) == bag(brute_force_search(*row, items) for row in rows)


def test_longer_prefixes_match_windows_with_substituted_words(spark):
    item = generate_text(1, 12)
    rows = [
        (seed, f"before {replace_random_words(item, seed, seed % 4)} after")
        for seed in range(40)
    ]
    matches_df = find_benchmark_matches(
        documents(spark, rows),
        benchmark(spark, [(7, item)]),
        OverlapConfig(12, changes=2),
    )
    assert bag(matches_df) == bag(
        (seed, 7, 1, 12) for seed in range(40) if seed % 4 <= 2
    )


def test_drops_only_contaminated_rows(spark):
    item = generate_text(1, 10)
    docs = documents(
        spark,
        [(1, item), (1, "clean"), (None, item), (None, None), (2, "clean")],
        "text_hash",
    )
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, item)]))
    assert bag(clean_df) == bag(
        (*row, "text_hash") for row in [(1, "clean"), (None, None), (2, "clean")]
    )
    assert bag(drop_contaminated(docs, benchmark(spark, []))) == bag(docs)
    assert (
        contamination(documents(spark, []), benchmark(spark, [(1, item)])).count() == 0
    )
