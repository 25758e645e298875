"""Byte-level byte-pair encoding (BPE) using backtracking instead of applying merges one by one.

A token sequence is the BPE encoding of a text if and only if every adjacent pair is compatible, meaning
that the pair's concatenated bytes encode to those same two tokens. Each text has exactly one such sequence.
The encoder searches left to right, trying the longest match first and backtracking from dead ends. Each
dead end is visited only once, so encoding takes linear time even for very long words.
"""

import json
import math
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from tokenizers.pre_tokenizers import ByteLevel

# Splits text into the pieces (pre-tokens) that byte-level tokenizers encode independently.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Size limits for the encoding and pair caches, which together use about 60 MB per Python worker.
_MAX_REMEMBERED, _MAX_PAIRS = 340_000, 170_000
_MAX_CACHED_CHARS = 40


class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer, loaded from the `tokenizers` library's JSON format."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _validate_byte_level_config(config)
        token_to_id = config["model"]["vocab"]
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self.merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]

        # The file stores printable bytes as themselves and maps the rest to code points starting at 256.
        non_printable = [
            byte
            for byte in range(256)
            if byte <= 32 or 127 <= byte <= 160 or byte == 173
        ]
        unicode_to_byte = {256 + i: byte for i, byte in enumerate(non_printable)}
        self.spellings = [b""] * (
            max([*token_to_id.values(), *self.special_ids.values()]) + 1
        )
        for token_str, token_id in token_to_id.items():
            if token_str not in self.special_ids:
                self.spellings[token_id] = token_str.translate(unicode_to_byte).encode(
                    "latin-1"
                )
        for content, token_id in self.special_ids.items():
            self.spellings[token_id] = content.encode()


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        or any(regex.search(r"\s", token["content"]) for token in added_tokens)
    ):
        raise ValueError(
            "only byte-level BPE that neither normalizes nor pads its input is supported"
        )


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self._special_ids = vocabulary.special_ids
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._pieces = regex.compile(_PRETOKENIZE_PATTERN)
        self._stops = [
            ord(char) for char in ".," if char not in "".join(self._special_ids)
        ]
        self._size = len(vocabulary.spellings)
        self._lengths = [len(token_bytes) for token_bytes in vocabulary.spellings]
        self._ranks = {}
        # The (rank, left, right) of the merge that produces each token. Single bytes rank before all merges.
        self._origins = [(-1, -1, -1)] * self._size
        reachable = {
            token_id for token_id, length in enumerate(self._lengths) if length == 1
        }
        if len(reachable) < 256:
            raise ValueError("the vocabulary lacks a token for some byte")
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right)
            ):
                reachable.add(merged)
                self._origins[merged] = (rank, left, right)
            self._ranks.setdefault(left * self._size + right, rank)

        token_to_id = {
            vocabulary.spellings[token_id].decode("latin-1"): token_id
            for token_id in reachable
        }
        self._automaton = ahocorasick.Automaton()
        self._next_shorter = [-1] * self._size
        for token_str, token_id in token_to_id.items():
            self._automaton.add_word(token_str, (len(token_str) - 1, token_id))
            prefixes = (token_str[:end] for end in range(len(token_str) - 1, 0, -1))
            self._next_shorter[token_id] = next(
                (token_to_id[prefix] for prefix in prefixes if prefix in token_to_id),
                -1,
            )
        self._automaton.make_automaton()
        self._compatible: dict[int, bool] = {}
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text. Chunks are deduplicated so that each is encoded only once."""
        chunks, first_chunk_indices = _split_into_chunks(texts, self._stops)
        dict_encoded = chunks.dictionary_encode()
        get_cached = self._remembered.get
        unique_chunks = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = pa.array(
            [get_cached(chunk) or self._encode_chunk(chunk) for chunk in unique_chunks],
            pa.large_binary(),
        )
        _, offsets, ids = packed_ids.take(dict_encoded.indices).buffers()
        list_offsets = (
            np.frombuffer(offsets, np.int64, len(chunks) + 1)[first_chunk_indices] // 4
        )
        return pa.ListArray.from_arrays(
            pa.array(list_offsets, pa.int32()),
            np.frombuffer(ids, np.int32, list_offsets[-1]),
        )

    def _encode_chunk(self, chunk: str) -> bytes:
        """Return the chunk's token ids packed as 32-bit integers."""
        if chunk.removeprefix(" ").isalpha() and not self._specials.search(chunk):
            return self._remember(chunk, self._encode_piece(chunk))
        parts = []
        for i, segment in enumerate(self._specials.split(chunk)):
            if i % 2:
                parts.append(array("i", [self._special_ids[segment]]).tobytes())
                continue
            for piece in self._split(segment):
                parts.append(
                    self._remembered.get(piece)
                    or self._remember(piece, self._encode_piece(piece))
                )
        return self._remember(chunk, b"".join(parts))

    def _split(self, text: str) -> list[str]:
        if text.isascii() or text.lstrip().isprintable():
            return self._pieces.findall(text)
        # Whether a newly assigned character is a letter depends on the tokenizer's own Unicode tables.
        return [
            text[start:end]
            for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(
                text
            )
        ]

    def _remember(self, text: str, ids: bytes) -> bytes:
        if len(text) <= _MAX_CACHED_CHARS:
            if len(self._remembered) >= _MAX_REMEMBERED:
                # Frequent words tend to be cached early, so evict the newest entries.
                for _ in range(_MAX_REMEMBERED // 4):
                    self._remembered.popitem()
            self._remembered[text] = ids
        return ids

    def _encode_piece(self, piece: str) -> bytes:
        raw = piece.encode().decode("latin-1")
        longest_match = [-1] * (len(raw) + 1)
        for end_index, (offset, token_id) in self._automaton.iter(raw):
            longest_match[end_index - offset] = token_id

        token_ids = []
        dead_ends = set()
        pos = 0
        token_id = longest_match[0]
        while pos < len(raw):
            if token_id < 0:
                dead_ends.add(pos)
                token_id = token_ids.pop()
                pos -= self._lengths[token_id]
            end = pos + self._lengths[token_id]
            if end not in dead_ends and (
                not token_ids or self._are_compatible(token_ids[-1], token_id)
            ):
                token_ids.append(token_id)
                pos, token_id = end, longest_match[end]
            else:
                token_id = self._next_shorter[token_id]
        return array("i", token_ids).tobytes()

    def _are_compatible(self, left: int, right: int) -> bool:
        """Check whether two adjacent tokens are compatible, caching the result."""
        pair_key = left * self._size + right
        is_compatible = self._compatible.get(pair_key)
        if is_compatible is None:
            if len(self._compatible) >= _MAX_PAIRS:
                self._compatible.clear()
            is_compatible = self._compatible[pair_key] = self._stay_apart(left, right)
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo the merges at the token boundary, latest first, and check that no merge across it applies earlier."""
        rank_limit = math.inf
        while self._ranks.get(left * self._size + right, math.inf) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                # When two merges have the same rank, the leftmost is applied first.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


def _split_into_chunks(
    texts: pa.StringArray, punctuation: list[int]
) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts at guaranteed pre-token boundaries. Return the chunks and each text's first chunk index.

    Splits occur before a space or newline that follows a visible one- or two-byte character, and between a
    lowercase ASCII letter and a `punctuation` byte. Other boundaries are left to the pre-tokenizer pattern.
    """
    _, offsets, data = texts.buffers()
    text_offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    raw = np.frombuffer(data, np.uint8, text_offsets[-1])
    is_visible = (raw > 0x20) & (raw < 0x7F)
    is_visible[1:] |= (raw[:-1] >= 0xC3) & (raw[:-1] <= 0xDF)
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (raw[1:] == ord(" ")) | (raw[1:] == ord("\n"))
    )
    for byte in punctuation:
        is_boundary[1:-1] |= (
            (raw[:-1] >= ord("a")) & (raw[:-1] <= ord("z")) & (raw[1:] == byte)
        )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), data
    )
    return chunks, np.searchsorted(chunk_offsets, text_offsets)


class Decoder:
    """Decodes token ids using a contiguous buffer of all token bytes and a table of their start offsets."""

    def __init__(self, vocabulary: Vocabulary):
        self._bytes = np.frombuffer(b"".join(vocabulary.spellings), np.uint8)
        # The last entry is an empty token used for all out-of-vocabulary ids.
        self._offsets = np.cumsum([0, *map(len, vocabulary.spellings), 0])
        self._lengths = np.diff(self._offsets)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._lengths) - 1
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        lengths = self._lengths[ids]
        output_offsets = np.concatenate([[0], np.cumsum(lengths)])
        byte_indices = np.repeat(self._offsets[ids] - output_offsets[:-1], lengths)
        byte_indices += np.arange(len(byte_indices))
        raw = self._bytes[byte_indices].tobytes()
        ends = output_offsets[
            np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        return [
            raw[start:end].decode(errors="replace")
            for start, end in zip([0, *ends], ends)
        ]
