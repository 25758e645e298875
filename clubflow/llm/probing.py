"""Helpers for joining every word position in a corpus to an index without shuffling the positions."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    get,
    lit,
    pmod,
    sequence,
    split,
    when,
    xxhash64,
)

from clubflow.storage import materialize_with_metrics

INDEX_BLOCK_BYTES = 128 * 1024**2

# Composite key: the text hash distinguishes rows with a null or duplicate id.
ROW_KEY = ["doc_id", "text_hash"]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")


def broadcast_join_in_blocks(
    positions: DataFrame,
    index: DataFrame,
    key: str,
    row_bytes: Column,
    block_bytes: int = INDEX_BLOCK_BYTES,
) -> DataFrame:
    """Inner join `positions` to `index` on `key`.

    The index is materialized, sized and broadcast in blocks of about `block_bytes`. Each block costs one
    scan of the positions, which is far cheaper than shuffling a row for every word in the corpus.
    """
    materialized, metrics = materialize_with_metrics(index, n_bytes=F.sum(row_bytes))
    n_blocks = math.ceil((metrics["n_bytes"] or 1) / block_bytes)
    blocks = (
        materialized.filter(pmod(F.hash(*materialized.columns), lit(n_blocks)) == n)
        for n in range(n_blocks)
    )
    return reduce(
        DataFrame.union, (positions.join(broadcast(block), key) for block in blocks)
    )


def split_words(text: Column, separator: str) -> Column:
    """Split on the `separator` regex and drop empty strings. This is 3x faster than regex extraction."""
    return array_remove(split(coalesce(text, lit("")), separator), "")


def shingle_hash(words: Column, start: Column, width: int) -> Column:
    """Hash `width` words from the zero-based index `start`, or the remaining words if there are fewer."""
    return xxhash64(*(get(words, start + offset) for offset in range(width)))


def places(n_positions: Column, stride: int = 1) -> Column:
    """Return the indices in [0, `n_positions`) in steps of `stride`, or null if the range is empty."""
    return when(n_positions > 0, sequence(lit(0), n_positions - 1, lit(stride)))
