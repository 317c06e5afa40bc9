"""Byte-level BPE vocabularies and cached tokenization.

Most words in a corpus are repeats, so texts are split into chunks at boundaries that no token spans, and
each distinct chunk is tokenized once per task.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.words import (
    split_at_offsets,
    to_bytes_and_offsets,
    lengths_to_offsets,
)

# The two supported pre-tokenization patterns: one keeps each word's leading space, the other drops all whitespace.
SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# The supported normalizers, as serialized in a tokenizer file.
COMPOSE = {"type": "NFC"}
LOWERCASE = {"type": "Lowercase"}
COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# In UTF-8, every whitespace character starts with a byte up to 0x20 (space) or with one of these four lead bytes.
WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"

MAX_CACHE_BYTES = 24 << 20
CHUNKS_PER_CALL = 256

ID_TYPE = np.dtype("<u4")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, read on the driver and serialized to the executors with each task."""

    definition: str
    word_pattern: str
    lowercase: bool
    special_tokens: tuple[str, ...]

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a ``tokenizers`` JSON file, raising ``ValueError`` if its tokens could span chunk boundaries."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        normalizers = _get_stage_steps(config["normalizer"], "normalizers")
        pattern = _get_word_pattern(
            _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
        )
        allowed_normalizers = (
            [COMPOSE, COLLAPSE_WHITESPACE_NORMALIZER, LOWERCASE]
            if pattern == BARE_WORD_PATTERN
            else []
        )
        if (
            pattern not in (SPACE_PREFIXED_WORD_PATTERN, BARE_WORD_PATTERN)
            or model["type"] != "BPE"
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(step not in allowed_normalizers for step in normalizers)
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            )
            or any(
                token["content"].split() != [token["content"]] for token in added_tokens
            )
        ):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer of a supported kind"
            )
        return cls(
            definition,
            pattern,
            LOWERCASE in normalizers,
            tuple(token["content"] for token in added_tokens),
        )

    def load(self) -> Tokenizer:
        """Load the ``Tokenizer`` with truncation and padding disabled, single-threaded by default."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the library's word cache: it outlives its tokenizer, so a worker would leak one per task.
        tokenizer.model._resize_cache(0)
        return tokenizer

    def safe_cuts(self, data: bytes) -> np.ndarray:
        """Return a mask of the bytes before which the text can be split without changing its tokens.

        A split is safe at a space or line feed that is not followed by whitespace or a special token.
        """
        unsafe_next_bytes = WHITESPACE_LEAD_BYTES + bytes(
            token.encode()[0] for token in self.special_tokens
        )
        word_start_table = bytes(byte not in unsafe_next_bytes for byte in range(256))
        byte_values = np.frombuffer(data, np.uint8)
        precedes_word = np.frombuffer((data + b" ").translate(word_start_table), bool)[
            1:
        ]
        return ((byte_values == ord(" ")) | (byte_values == ord("\n"))) & precedes_word

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the chunks of all texts and the chunk offset at which each text starts."""
        data, offsets = to_bytes_and_offsets(texts)
        is_boundary = np.append(self.safe_cuts(data), True)
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return split_at_offsets(data, boundaries), np.searchsorted(boundaries, offsets)


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _get_word_pattern(steps: list[dict]) -> str | None:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return SPACE_PREFIXED_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    return None


class ChunkCache:
    """Memoize a batch function per chunk, clearing the whole cache when it exceeds ``MAX_CACHE_BYTES``.

    Chunks and values are stored in two Arrow arrays, which use a quarter of the memory of a dictionary.
    """

    def __init__(self, compute: Callable[[list[bytes]], list], value_type: pa.DataType):
        self._compute = compute
        self._value_type = value_type
        self._forget()

    def __call__(self, chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._values.nbytes > MAX_CACHE_BYTES:
            self._forget()
        encoded = chunks.dictionary_encode()
        dictionary_indices = pc.index_in(self._chunks, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dictionary_indices.drop_null().to_numpy()] = np.flatnonzero(
            dictionary_indices.is_valid()
        )
        if len(cache_misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[cache_misses] = len(self._chunks) + np.arange(
                len(cache_misses)
            )
            self._learn(encoded.dictionary.take(cache_misses))
        return self._values.take(cache_indices).take(encoded.indices)

    def _learn(self, chunks: pa.Array) -> None:
        values = pa.array(
            self._compute(chunks.to_numpy(zero_copy_only=False).tolist()),
            self._value_type,
        )
        self._chunks, self._values = pa.concat_arrays(
            [self._chunks, chunks]
        ), pa.concat_arrays([self._values, values])

    def _forget(self) -> None:
        self._chunks, self._values = pa.array([], pa.large_binary()), pa.array(
            [], self._value_type
        )


class Encoder:
    """Encode texts to the same token ids as the ``tokenizers`` library, without adding special tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = vocabulary.load()
        preserves_bytes = (
            vocabulary.word_pattern == SPACE_PREFIXED_WORD_PATTERN
            and not self._tokenizer.model.end_of_word_suffix
        )
        self._memo = ChunkCache(
            self._encode_together if preserves_bytes else self._encode_singly,
            pa.large_binary(),
        )
        token_to_id = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
        self._token_bytes[list(token_to_id.values())] = [
            len(token.encode() if token in vocabulary.special_tokens else token)
            for token in token_to_id
        ]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        chunks, text_offsets = self._vocabulary.chunks(texts)
        if not len(chunks):
            return np.empty(0, ID_TYPE), np.zeros(len(texts), np.int64)
        data, byte_offsets = to_bytes_and_offsets(self._memo(chunks))
        return (
            np.frombuffer(data, ID_TYPE),
            np.diff(byte_offsets[text_offsets]) // ID_TYPE.itemsize,
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_singly(self, chunks: list[bytes]) -> list[bytes]:
        return [
            np.array(ids, ID_TYPE).tobytes()
            for ids in self._ids([chunk.decode() for chunk in chunks])
        ]

    def _encode_together(self, chunks: list[bytes]) -> list[bytes]:
        """Concatenate chunks at safe boundaries to reduce tokenizer calls, then split the ids by byte offset."""
        data = b"".join(chunks)
        chunk_offsets = lengths_to_offsets(list(map(len, chunks)))
        can_concat = self._vocabulary.safe_cuts(data)[chunk_offsets[:-1]] & (
            np.diff(chunk_offsets) > 1
        )
        is_group_start = np.append(~can_concat, True)
        is_group_start[::CHUNKS_PER_CALL] = True
        texts = [
            data[start:end].decode()
            for start, end in pairwise(chunk_offsets[is_group_start].tolist())
        ]
        ids = np.fromiter(chain.from_iterable(self._ids(texts)), ID_TYPE)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), chunk_offsets
        )
        return (
            split_at_offsets(ids, token_offsets * ID_TYPE.itemsize)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
