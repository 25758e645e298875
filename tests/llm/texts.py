"""Synthetic text data and helpers for the text operator tests."""

import re
from random import Random

from pyspark.sql.functions import lit

from tests.helpers import make_df

# Null, empty, blank and short texts, plus whitespace characters that are not word delimiters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Émile ÉMILE émile",
    "a b \x1c c d \x00 😀",
]


def generate_text(seed, n_words, vocabulary=50_000):
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text, seed, n_replacements):
    """Return the text with `n_replacements` randomly chosen words replaced by new ones."""
    words = text.split()
    for index in Random(seed).sample(range(len(words)), n_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows, *extra_columns):
    """Build a DataFrame from (doc_id, text) pairs, filling each extra column with its own name."""
    docs = make_df(spark, "doc_id bigint, text string", list(rows))
    return docs.select("*", *(lit(name).alias(name) for name in extra_columns))


def records(df):
    return df.toArrow().to_pylist()
