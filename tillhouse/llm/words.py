"""Vectorized tokenization and hashing of Arrow text batches, without creating a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

Span = tuple[int, int]
"""A half-open range of positions, ``[start, end)``."""

SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

BATCH_BYTES = 1 << 20

SEPARATOR, IN_WORD, ALONE = range(3)

CELL_BYTES = 8
MAX_VECTORIZED_CELLS = 3
CELL_MASKS = np.array([(1 << 8 * n) - 1 for n in range(CELL_BYTES + 1)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_FIRST, MIX_SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def build_byte_classes(separators: bytes, alone: bytes = b"") -> bytes:
    """Build the byte class table for ``Words.split``. Each byte in ``alone`` is treated as a single-byte word."""
    return bytes(
        ALONE if byte in alone else SEPARATOR if byte in separators else IN_WORD
        for byte in range(256)
    )


ASCII_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
WHITESPACE_DELIMITED = build_byte_classes(ASCII_SPACE)
ALPHANUMERIC = build_byte_classes(ASCII_NON_ALPHANUMERIC)


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, each covering at most ``BATCH_BYTES`` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return iter_equal_runs(lengths_to_offsets(sizes)[:-1] // BATCH_BYTES)


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries, len(values)])
        if end > start
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, which must be non-empty and have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_at_offsets(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the given byte offsets into a zero-copy binary array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * MIX_FIRST
    values = (values ^ (values >> 27)) * MIX_SECOND
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine word hashes into a signed 64-bit hash per n-gram, indexed by the position of its first word."""
    ngram_hashes = np.full(max(len(hashes) - ngram_size + 1, 0), ngram_size, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= GOLDEN
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
    return mix_bits(ngram_hashes).view(np.int64)


def find_first_occurrences(hashes: np.ndarray) -> np.ndarray:
    """For each 64-bit hash, return the index of its first occurrence.

    Packing the index into the low bits lets a plain sort group equal hashes in their original order. This is several
    times faster than a hash table, which is only used as a fallback when distinct hashes collide in the high bits.
    """
    first_indices = np.arange(len(hashes))
    index_mask = (1 << len(hashes).bit_length()) - 1
    packed = np.sort(
        (hashes.view(np.uint64) * GOLDEN).view(np.int64) & ~index_mask | first_indices
    )
    duplicates = np.flatnonzero((packed[1:] ^ packed[:-1]) & ~index_mask == 0) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(duplicates, prepend=-1) > 1, duplicates - 1, 0)
    )
    first_indices[packed[duplicates] & index_mask] = packed[run_starts] & index_mask
    if np.array_equal(hashes[first_indices], hashes):
        return first_indices
    return (
        pc.index_in(pa.array(hashes), value_set=pa.array(hashes))
        .to_numpy()
        .astype(np.int64)
    )


def merged(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    result: list[Span] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(end, result[-1][1]))
        else:
            result.append((start, end))
    return result


def to_span_lists(column: pa.Array) -> list[list[Span]]:
    """Convert a ``SPANS`` column to Python lists. Nulls become empty lists."""
    return [
        [(span["start"], span["end"]) for span in spans or ()]
        for spans in column.to_pylist()
    ]


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with ASCII letters lowercased. The words of text ``n`` start at ``bounds[n]``."""

    original: bytes
    lowered: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, byte_classes: bytes) -> "Words":
        """Tokenize ``texts`` using a table from ``build_byte_classes``, which must treat a space as a separator."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        data, offsets = to_bytes_and_offsets(padded)
        classes = np.frombuffer(
            bytes([SEPARATOR]) + data.translate(byte_classes), np.uint8
        )
        prev, curr = classes[:-1], classes[1:]
        is_boundary = (curr != prev) | (curr == ALONE)
        starts = np.flatnonzero(is_boundary & (curr != SEPARATOR))
        ends = np.flatnonzero(is_boundary & (prev != SEPARATOR))
        return cls(
            data,
            data.lower() + bytes(CELL_BYTES),
            offsets,
            starts,
            ends,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def spellings(self) -> pa.Array:
        """Return all lowercased words as a binary array."""
        gaps_and_words = split_at_offsets(
            self.lowered, np.append(0, np.column_stack([self.starts, self.ends]))
        )
        return gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))

    def hashes(self) -> np.ndarray:
        """Return a uint64 hash per word, vectorized over 8-byte chunks. Long words are hashed individually."""
        chunks = np.ndarray(len(self.original), "<u8", self.lowered, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * GOLDEN
        pending = slice(None)
        for offset in range(0, MAX_VECTORIZED_CELLS * CELL_BYTES, CELL_BYTES):
            masks = CELL_MASKS.take(lengths[pending] - offset, mode="clip")
            hashes[pending] = mix_bits(
                hashes[pending] ^ (chunks[self.starts[pending] + offset] & masks)
            )
            pending = np.flatnonzero(lengths > offset + CELL_BYTES)
        for word_index in pending.tolist():
            hashes[word_index] = xxh3_64_intdigest(
                self.lowered[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def without(self, text_index: int, spans: list[Span]) -> bytes:
        """Return one original text with the given word spans and their trailing separators removed.

        ``spans`` must be sorted and disjoint, as returned by ``merged``.
        """
        text_start = self.text_offsets[text_index]
        text_end = self.text_offsets[text_index + 1] - 1
        word_starts = np.append(
            self.starts[self.bounds[text_index] : self.bounds[text_index + 1]], text_end
        )
        offsets = [text_start, *word_starts[np.ravel(spans)], text_end]
        return b"".join(
            self.original[start:end]
            for start, end in zip(offsets[::2], offsets[1::2], strict=True)
        )
