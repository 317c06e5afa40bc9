"""Count tokens by applying BPE merges with a heap and a linked list, without looking up token ids."""

import json
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import apply_text_udf, text_or_empty
from tillhouse.llm.vocabulary import ChunkCache, Vocabulary
from tillhouse.llm.words import lengths_to_offsets

MAX_CACHED_WORDS = 1 << 18
MAX_CACHED_WORD_LENGTH = 32

# Tabs, line breaks and printable Latin letters and symbols, which all Unicode versions treat the same.
PLAIN_LATIN_PATTERN = r"[\t\n\r -~¡-ſ]*"


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, which matches the ``tokenizers`` library's count for the full text.

    ``tokenizer_path`` points to a byte-level BPE file. No BOS or EOS token is added, and a special token that
    appears literally in a text counts as one token. No shuffle is required.

    Null and empty texts have zero bytes and tokens, and invalid UTF-8 bytes are read as U+FFFD. Rows are
    counted independently, regardless of id. Existing output columns are overwritten, and empty input
    returns no rows.
    """
    vocabulary = Vocabulary.read(tokenizer_path)
    n_tokens = apply_text_udf(
        lambda: TokenCounter(vocabulary), pa.int64(), F.make_valid_utf8(text_or_empty())
    )
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("bigint"),
            "n_tokens": n_tokens,
        }
    )


def count_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Count BPE merges, always merging the lowest-ranked adjacent pair first and the leftmost on ties.

    The symbols form a doubly linked list, and a heap tracks mergeable pairs by the index of their left
    symbol. Stale heap entries are skipped when popped, so n symbols take O(n log n) time.
    """
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, pair in enumerate(pairwise(symbols))
        if (rank := get_rank(pair)) is not None
    ]
    heapify(heap)
    # A single sentinel follows the last symbol and, as index -1, also precedes the first.
    nodes: list[str | None] = [*symbols, None]
    next_index = list(range(1, len(nodes)))
    prev_index = list(range(-1, len(symbols)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((nodes[left], nodes[right])) != rank:
            continue
        n_merges += 1
        merged = nodes[left] + nodes[right]
        nodes[left], nodes[right] = merged, None
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        if (rank := get_rank((nodes[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, nodes[after]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-character table. Visible characters map to themselves and the rest to U+0100 onwards."""
    replacements = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(replacements)
        for char in map(chr, range(256))
    ]


class TokenCounter:
    """Count tokens per text, using ``tokenizers`` only to normalize and pre-tokenize text that isn't plain Latin."""

    def __init__(self, vocabulary: Vocabulary):
        model = json.loads(vocabulary.definition)["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        self._symbols = _build_byte_alphabet()
        self._byte_of = {symbol: byte for byte, symbol in enumerate(self._symbols)}

        self._vocabulary = vocabulary
        self._library = vocabulary.load()
        sorted_special_tokens = sorted(vocabulary.special_tokens, key=len, reverse=True)
        self._around_special = regex.compile(
            "|".join(map(regex.escape, sorted_special_tokens)) or "(?!)"
        ).split
        self._is_plain = regex.compile(PLAIN_LATIN_PATTERN).fullmatch
        self._plain_words = regex.compile(vocabulary.word_pattern).findall
        self._in_short_word = lru_cache(MAX_CACHED_WORDS)(self._in_word)
        self._in_chunks = ChunkCache(
            lambda chunks: list(map(self._in_chunk, chunks)), pa.int64()
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunks, text_offsets = self._vocabulary.chunks(texts)
        return pa.array(
            np.diff(
                lengths_to_offsets(self._in_chunks(chunks).to_numpy())[text_offsets]
            )
        )

    def _in_chunk(self, chunk: bytes) -> int:
        parts = self._around_special(chunk.decode())
        n_tokens = len(parts) - 1
        for part in parts:
            for word in self._words(part):
                n_tokens += (
                    self._in_short_word(word)
                    if len(word) <= MAX_CACHED_WORD_LENGTH
                    else self._in_word(word)
                )
        return n_tokens

    def _words(self, text: str) -> list[bytes]:
        if self._is_plain(text):
            return [
                word.encode()
                for word in self._plain_words(
                    text.lower() if self._vocabulary.lowercase else text
                )
            ]
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        return [
            bytes(map(self._byte_of.get, word))
            for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _in_word(self, word: bytes) -> int:
        symbols = [self._symbols[byte] for byte in word]
        symbols[-1] += self._word_end
        return len(symbols) - count_merges(symbols, self._ranks)
