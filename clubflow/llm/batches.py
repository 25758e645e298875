"""Vectorized text processing with Arrow and NumPy arrays inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use tens of times this much memory.
_SLICE_BYTES = 1024**2
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * _SLICE_BYTES

RecordBatchIterator = Iterator[pa.RecordBatch]


def map_arrow_batches(
    df: DataFrame,
    func: Callable[[RecordBatchIterator], RecordBatchIterator],
    schema: StructType | str,
) -> DataFrame:
    """Apply `mapInArrow` to large text rows while limiting memory overhead outside the JVM heap.

    Spark's default batch holds tens of megabytes of text in both the JVM and the Python worker, so this
    lowers the session's limit unless it is already set. Workers release unused memory after each partition.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def process_batches(batches: RecordBatchIterator) -> RecordBatchIterator:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def slice_batch_by_size(
    batch: pa.RecordBatch, row_sizes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of about 1 MB each. Oversized rows are not split."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(row_sizes, dtype=np.int64) // _SLICE_BYTES, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield size-bounded slices, each paired with its `text` column with nulls replaced by empty strings."""
    for batch in batches:
        for batch_slice in slice_batch_by_size(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        ):
            yield batch_slice, pa.concat_arrays(
                [batch_slice["text"].fill_null("")]
            ).cast(pa.string())


def build_record_batch(
    columns: Mapping[str, object], schema: pa.Schema
) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)


def map_texts(
    docs_df: DataFrame,
    func: Callable[[pa.Array], Mapping[str, object]],
    columns_ddl: str,
) -> DataFrame:
    """Drop `text` and append the columns that `func` computes from it, as declared in `columns_ddl`."""
    schema = StructType(
        [*docs_df.drop("text").schema, *StructType.fromDDL(columns_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: RecordBatchIterator) -> RecordBatchIterator:
        for batch, texts in iter_text_slices(batches):
            yield build_record_batch(
                {**dict(zip(batch.schema.names, batch.columns)), **func(texts)},
                arrow_schema,
            )

    return map_arrow_batches(docs_df, process_batches, schema)


def filter_texts(
    docs_df: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies `predicate`, unchanged."""

    def filter_batches(batches: RecordBatchIterator) -> RecordBatchIterator:
        for batch, texts in iter_text_slices(batches):
            yield batch.filter(pa.array(predicate(texts)))

    return map_arrow_batches(docs_df, filter_batches, docs_df.schema)


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words. Word i is `vocabulary[codes[i]]` and belongs to text `owners[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Build from one list of words per text, dropping empty strings."""
        words = word_lists.flatten()
        is_non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(pa.array(is_non_empty)).dictionary_encode()
        text_indices = np.repeat(
            np.arange(len(word_lists)), word_lists.value_lengths().to_numpy()
        )[is_non_empty]
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices,
            len(word_lists),
        )

    def counts(self) -> np.ndarray:
        return np.bincount(self.owners, minlength=self.n_texts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        sums = np.bincount(self.owners, values, self.n_texts)
        return sums.astype(np.float64 if values.dtype.kind == "f" else np.int64)

    def each(self, vocabulary_values: pa.Array) -> np.ndarray:
        """Expand values computed once per vocabulary entry to one value per word occurrence."""
        return vocabulary_values.to_numpy(zero_copy_only=False)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a pseudorandom bijection on 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def extend_rolling_hashes(
    hashes: np.ndarray, next_word_hashes: np.ndarray
) -> np.ndarray:
    """Extend the polynomial rolling hash of each word sequence by one word."""
    return hashes * np.uint64(0xD1342543DE82EF95) + next_word_hashes


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes this is several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
