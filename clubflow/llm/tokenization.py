"""Encode documents to token IDs and decode token IDs back to text.

Rows are processed independently, including those with null or duplicate document IDs, and no shuffle is
required. Null text is treated as an empty string and produces no tokens. Texts are never truncated or
padded, and no tokens are added; a special token that appears literally in the text is encoded as that token.
"""

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clubflow.llm.batches import (
    RecordBatchIterator,
    map_arrow_batches,
    map_texts,
    slice_batch_by_size,
)
from clubflow.llm.byte_pairs import Decoder, Encoder, Vocabulary

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"


class Tokenizer:
    """Byte-level BPE tokenizer loaded from a file, defaulting to the 50,000-token file in `TOKENIZER_DIR`.

    The file contents are broadcast, so executors do not need a local copy. Each Python worker builds
    its lookup tables once.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        tokenizer_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        tokenizer_json = tokenizer_path.read_text(encoding="utf-8")
        self.n_ids = len(Vocabulary(tokenizer_json).spellings)
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Tokenize each document and return its `doc_id` and `token_ids`."""

        def encode_batch(texts: pa.Array) -> dict:
            return {"token_ids": self._built(Encoder).encode(texts)}

        return map_texts(
            docs_df.select("doc_id", "text"), encode_batch, "token_ids array<int>"
        )

    def count(self, docs_df: DataFrame) -> DataFrame:
        """Count the tokens in each document and return its `doc_id` and `n_tokens`."""

        def count_tokens(texts: pa.Array) -> dict:
            return {"n_tokens": self._built(Encoder).encode(texts).value_lengths()}

        return map_texts(
            docs_df.select("doc_id", "text"), count_tokens, "n_tokens bigint"
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode each row's `token_ids` and return its `doc_id` and `text`.

        A null array decodes to an empty string, null and unknown token IDs are skipped, and invalid
        UTF-8 bytes are replaced with U+FFFD.
        """

        def decode_batches(batches: RecordBatchIterator) -> RecordBatchIterator:
            for batch in batches:
                for chunk in slice_batch_by_size(
                    batch,
                    4 * batch["token_ids"].value_lengths().fill_null(0).to_numpy(),
                ):
                    texts = pa.array(
                        self._built(Decoder).decode(chunk["token_ids"]), pa.string()
                    )
                    yield pa.record_batch([chunk["doc_id"], texts], ["doc_id", "text"])

        schema = StructType([encoded_df.schema["doc_id"]]).add("text", "string")
        return map_arrow_batches(
            encoded_df.select("doc_id", "token_ids"), decode_batches, schema
        )

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Encode and decode each document in one pass, returning `doc_id`, `token_ids` and `decoded`."""

        def round_trip_batch(texts: pa.Array) -> dict:
            token_ids = self._built(Encoder).encode(texts)
            return {
                "token_ids": token_ids,
                "decoded": self._built(Decoder).decode(token_ids),
            }

        return map_texts(
            docs_df.select("doc_id", "text"),
            round_trip_batch,
            "token_ids array<int>, decoded string",
        )

    def _built[Tables](self, codec_cls: type[Tables]) -> Tables:
        # Workers reuse broadcast values across tasks, so this dict also serves as a per-worker cache.
        cache = self._shared.value
        if codec_cls.__name__ not in cache:
            cache[codec_cls.__name__] = codec_cls(Vocabulary(cache["definition"]))
        return cache[codec_cls.__name__]
