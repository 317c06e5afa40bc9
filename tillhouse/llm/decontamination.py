"""Benchmark decontamination: training texts are streamed through a suffix automaton of the test items."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    SPANS_TYPE,
    apply_text_udf,
    unwrap_documents,
    text_or_empty,
    join_annotations,
    wrap_documents,
)
from tillhouse.llm.suffix_automaton import SuffixAutomaton
from tillhouse.llm.words import ALPHANUMERIC, SPANS, Span, Words, merged, to_span_lists
from tillhouse.llm.workspace import keep
from tillhouse.operators.frames import union_all
from tillhouse.operators.ranking import with_running_totals

CONTAMINATION_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("spans", SPANS),
        ("item_ids", pa.list_(pa.string())),
        ("remainder", pa.binary()),
    ]
)
UNKNOWN_WORD = -1


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    max_coverage: float = 0.5,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove the spans of each document that overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match must be at least
    ``min_words`` long or cover a whole item, and every word in it counts as a hit. ``text`` is replaced by the
    cleaned text, and these columns are added: ``n_words``, ``n_hit``, ``hit_spans`` (zero-based, half-open word
    ranges), ``item_ids`` (the matched items, as sorted strings) and ``rejected`` (the hit ratio exceeds
    ``max_coverage``, so the remainder isn't worth keeping). No rows are dropped.

    Each task builds an automaton over at most ``block_bytes`` of items, plus one item; budget 200 times that much
    memory. A benchmark within that size needs one pass over the documents and no shuffle. A larger one needs
    one pass per block plus a join, and gives the same result.

    Null or empty text has no words, in either table. Items with a null ID still match but aren't listed, and
    duplicate IDs are listed once. Each document is scanned independently, regardless of its ID. Output columns
    replace input columns of the same name. An empty benchmark matches nothing, and empty ``docs`` produces no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    rows = wrap_documents(docs).drop("text")
    text = F.col("row.text").cast("string")
    empty_spans = F.array().cast(SPANS_TYPE)
    empty_ids = F.array().cast("array<string>")

    def match_block(
        block: DataFrame, spans: Column = empty_spans, item_ids: Column = empty_ids
    ) -> Column:
        items = block.toArrow()
        return apply_text_udf(
            lambda: ItemMatcher(items, min_words),
            CONTAMINATION_TYPE,
            text,
            spans,
            item_ids,
        ).alias("found")

    *earlier_blocks, last_block = _split_into_blocks(benchmark, block_bytes)
    if earlier_blocks:
        block_hits = (
            rows.select("key", match_block(block)).filter("found.n_hit > 0")
            for block in earlier_blocks
        )
        hits = union_all(
            keep(df.select("key", "found.spans", "found.item_ids")) for df in block_hits
        )
        doc_hits = hits.groupBy("key").agg(
            *(F.flatten(F.collect_set(c)).alias(c) for c in ("spans", "item_ids"))
        )
        scanned = join_annotations(rows, doc_hits).select(
            "row", match_block(last_block, F.col("spans"), F.col("item_ids"))
        )
    else:
        scanned = rows.select("row", match_block(last_block))
    return unwrap_documents(
        scanned,
        text=F.coalesce(F.col("found.remainder").cast("string"), text),
        n_words=F.col("found.n_words"),
        n_hit=F.col("found.n_hit"),
        hit_spans=F.col("found.spans"),
        item_ids=F.col("found.item_ids"),
        rejected=F.col("found.n_hit") > max_coverage * F.col("found.n_words"),
    )


def _split_into_blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark items and split them into blocks by cumulative byte size."""
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")).cast("bigint")
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        return [items]
    with_offsets = keep(
        with_running_totals(items, [], ["item_id", "text"], size=item_bytes)
    )
    block_starts = range(0, total_bytes, block_bytes)
    block_filters = (
        F.col("size_before").between(start, start + block_bytes - 1)
        for start in block_starts
    )
    return [
        with_offsets.filter(condition).select("item_id", "text")
        for condition in block_filters
    ]


class ItemMatcher:
    """Finds benchmark n-grams in texts. An n-gram is ``min_words`` words of an item, or the whole item if shorter."""

    def __init__(self, items: pa.Table, min_words: int):
        words = Words.split(
            pa.concat_arrays([*items["text"].cast(pa.string()).chunks, pa.array([""])]),
            ALPHANUMERIC,
        )
        encoded = words.spellings().dictionary_encode()
        tokens = encoded.indices.to_pylist()
        sequences = [
            tokens[start:end] for start, end in pairwise(words.bounds[:-1].tolist())
        ]
        self._vocabulary = encoded.dictionary
        self._automaton = automaton = SuffixAutomaton(sequences)
        self._shortest = min(
            [min_words, *(len(sequence) for sequence in sequences if sequence)]
        )

        states = automaton.shortest_first()
        # Map each state to the state that represents the last ``min_words`` words of its substrings.
        suffix_state = list(range(len(automaton.length)))
        for state in states:
            if automaton.length[automaton.link[state]] >= min_words:
                suffix_state[state] = suffix_state[automaton.link[state]]

        # Each n-gram is keyed by (state, length).
        self._items: dict[tuple[int, int], set[str | None]] = defaultdict(set)
        for item_id, sequence in zip(
            items["item_id"].to_pylist(), sequences, strict=True
        ):
            ngram_len = min(len(sequence), min_words)
            for state, match_len in automaton.stream(sequence):
                if match_len >= ngram_len:
                    self._items[suffix_state[state], ngram_len].add(item_id)

        # The n-grams that can end at each state: its own, plus those inherited through suffix links.
        self._endings: list[tuple] = [()] * len(suffix_state)
        for ngram in self._items:
            self._endings[ngram[0]] += (ngram,)
        for state in states:
            self._endings[state] += self._endings[automaton.link[state]]

    def __call__(
        self, texts: pa.Array, earlier_spans: pa.Array, earlier_item_ids: pa.Array
    ) -> pa.Array:
        """Return a ``CONTAMINATION_TYPE`` struct per text, including matches from earlier benchmark blocks."""
        words = Words.split(texts, ALPHANUMERIC)
        spans = to_span_lists(earlier_spans)
        ngrams = defaultdict(set)
        for text_idx, span, ngram in self._occurrences(words):
            spans[text_idx].append(span)
            ngrams[text_idx].add(ngram)
        results = []
        for text_idx, (n_words, item_ids) in enumerate(
            zip(words.counts.tolist(), earlier_item_ids.to_pylist())
        ):
            hit_spans = merged(spans[text_idx])
            item_ids = set(item_ids or ()).union(
                *map(self._items.get, ngrams[text_idx])
            ) - {None}
            remainder = words.without(text_idx, hit_spans) if hit_spans else None
            results.append(
                (
                    n_words,
                    sum(end - start for start, end in hit_spans),
                    hit_spans,
                    sorted(item_ids),
                    remainder,
                )
            )
        return pa.array(results, CONTAMINATION_TYPE)

    def _occurrences(self, words: Words) -> Iterator[tuple[int, Span, tuple[int, int]]]:
        tokens = (
            pc.index_in(words.spellings(), self._vocabulary)
            .fill_null(UNKNOWN_WORD)
            .to_numpy()
        )
        # An unknown word ends any match, so insert one after each text as a separator. Skip runs too short to match.
        tokens = np.insert(tokens, words.bounds[1:], UNKNOWN_WORD)
        text_starts = words.bounds + np.arange(len(words.bounds))
        run_lengths = np.diff(np.flatnonzero(tokens == UNKNOWN_WORD), prepend=-1)
        scan_positions = np.flatnonzero(
            np.repeat(run_lengths > self._shortest, run_lengths)
        )
        text_indices = np.searchsorted(text_starts, scan_positions, "right") - 1
        ends = scan_positions - text_starts[text_indices] + 1
        matches = self._automaton.stream(tokens[scan_positions].tolist())
        for text_idx, end, (state, match_len) in zip(
            text_indices.tolist(), ends.tolist(), matches, strict=True
        ):
            if match_len >= self._shortest:
                for ngram in self._endings[state]:
                    if ngram[1] <= match_len:
                        yield text_idx, (end - ngram[1], end), ngram
