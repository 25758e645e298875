import json
import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from clubflow.llm.byte_pairs import Decoder, Encoder, Vocabulary
from clubflow.llm.token_counts import (
    length_histogram,
    length_quantiles,
    compute_truncation_totals,
)
from clubflow.llm.tokenization import DEFAULT_TOKENIZER_FILE, Tokenizer
from tests.helpers import bag, make_df
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text

EDGE_CASE_FRAGMENTS = [
    "'s",
    "'ll",
    "'",
    " ",
    "  ",
    "\n",
    "\t",
    ".",
    ",",
    "a",
    "aa",
    "the",
    "É",
    "é",
    "1",
    " ",
    "\u0085",
]
EDGE_CASE_FRAGMENTS += [
    "　",
    "\x1c",
    "՘",
    "字",
    "😀",
    "=",
    "-",
    "<|endoftext|>",
    "<|",
    "\x00",
]


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def library(definition):
    return tokenizers.Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def codec(definition):
    return Encoder(Vocabulary(definition)), Decoder(Vocabulary(definition))


def encode_with_reference(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
    )
)
def test_encode_matches_reference_tokenizer(library, codec, texts):
    ids = codec[0].encode(pa.array(texts))
    assert ids.to_pylist() == [encode_with_reference(library, text) for text in texts]
    assert codec[1].decode(ids) == texts


def test_encode_backtracks_correctly_on_concatenated_tokens(library, codec):
    rng = Random(0)
    tokens = sorted(
        token for token in library.get_vocab() if token.isascii() and token.isalpha()
    )
    texts = ["".join(rng.choices(tokens, k=4)) for _ in range(3000)]
    texts += [char * length for char in "a=-. 0\n" for length in range(1, 150)] + [
        "ab" * 30_000
    ]
    assert codec[0].encode(pa.array(texts)).to_pylist() == [
        encode_with_reference(library, text) for text in texts
    ]


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 255) | st.integers(0, 50_300)))
def test_decode_matches_reference_tokenizer(library, codec, ids):
    assert codec[1].decode(pa.array([ids], pa.list_(pa.int32()))) == [
        library.decode(ids, skip_special_tokens=False)
    ]


def test_rejects_unsupported_tokenizer_config(definition):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(
            json.dumps({**json.loads(definition), "normalizer": {"type": "Lowercase"}})
        )


def test_edge_case_rows_round_trip(spark, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
        (8, generate_text(1, 400_000, 500)),
    ]
    docs = documents(spark, rows, "token_ids", "n_tokens")
    tokenizer = Tokenizer(spark)
    expected = [(doc_id, encode_with_reference(library, text)) for doc_id, text in rows]
    assert bag(tokenizer.encode(docs)) == bag(expected)
    assert bag(tokenizer.count(docs)) == bag(
        (doc_id, len(ids)) for doc_id, ids in expected
    )
    invalid_token_rows = [(10, None), (11, [None, -1, 64, 10**6])]
    decoded = tokenizer.decode(
        make_df(
            spark, "doc_id bigint, token_ids array<int>", expected + invalid_token_rows
        )
    )
    assert bag(decoded) == bag(
        [*((doc_id, text or "") for doc_id, text in rows), (10, ""), (11, "a")]
    )
    assert tokenizer.round_trip(documents(spark, [])).count() == 0


def test_length_histogram_quantiles_and_truncation_totals(spark):
    raw_lengths = [None, 0, 3, 3, 3, 7, 4095, 4096, 9000, 3_000_000_000]
    lengths = [length or 0 for length in raw_lengths]
    df = make_df(
        spark,
        "n_tokens bigint, n_docs string",
        [(length, "other") for length in raw_lengths],
    )
    histogram = length_histogram(df)

    def build_expected_row(limit):
        over_limit = [length for length in lengths if length > limit]
        retained_tokens = sum(min(n, limit) for n in lengths)
        totals = 10, sum(lengths), 1 - len(over_limit) / 10
        return (
            limit,
            lengths.count(limit),
            len(over_limit),
            sum(over_limit),
            retained_tokens,
            *totals,
        )

    assert bag(histogram) == bag(map(build_expected_row, set(lengths)))
    quantiles = length_quantiles(histogram, [0, 0.2, 0.3, 0.7, 0.71, 1])
    assert bag(quantiles) == bag(
        [(0, 0), (0.2, 0), (0.3, 3), (0.7, 4095), (0.71, 4096), (1, 3_000_000_000)]
    )
    limits = [0, 3, 5, 8192, 10**10]
    totals = [
        (row[0], row[2], row[4], sum(lengths) - row[4])
        for row in map(build_expected_row, limits)
    ]
    assert bag(compute_truncation_totals(histogram, limits)) == bag(totals)
    assert length_histogram(df.limit(0)).count() == 0
