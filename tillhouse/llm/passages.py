"""Executor-side steps of substring deduplication: align excerpts, hash n-grams and remove duplicate spans."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.alignment import EPSILON
from tillhouse.llm.excerpts import ExcerptPairs
from tillhouse.llm.memory import release_memory_after
from tillhouse.llm.words import (
    WHITESPACE_DELIMITED,
    BATCH_BYTES,
    SPANS,
    Words,
    split_at_offsets,
    hash_ngrams,
    to_bytes_and_offsets,
    merged,
    mix_bits,
    iter_batch_slices,
    to_span_lists,
)

REMOVAL_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("spans", SPANS),
        ("remainder", pa.binary()),
    ]
)

WORD_HASH_DTYPE = np.dtype("<u4")

FILTER_SLOTS_PER_WORD = 32


@dataclass(frozen=True)
class PassageRule:
    """Criteria for a duplicate passage: at least ``min_words`` words that match another text exactly or approximately.

    Words are split on ASCII whitespace, lowercased (A to Z only) and compared by hash. Every exact duplicate of
    ``min_words`` words is found. A near-duplicate may have ``1 - min_identity`` of its words substituted, inserted
    or deleted, provided both ends match. It is detected through the seeds that its edits leave intact. Seeds are
    minimizers: the smallest hash in each window of ``seed_window`` consecutive n-grams of ``seed_words`` words.

    By default every 4-gram is a seed, so editing a fifth of the words cannot break them all. Longer or sparser
    seeds are cheaper but miss edited passages; a lower ``min_identity`` requires shorter seeds.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 4
    seed_window: int = 1

    def __post_init__(self):
        if (
            min(self.seed_words, self.seed_window) < 1
            or self.seed_words + self.seed_window - 1 > self.min_words
        ):
            raise ValueError(
                "a window of seeds must be neither empty nor longer than the shortest passage"
            )

    def spared_seeds(self, n_words: int | np.ndarray) -> float | np.ndarray:
        """Return a lower bound on the number of seeds that a passage of ``n_words`` words shares with its source.

        An edit breaks only the seed windows that contain it (Jokinen and Ukkonen, 1991).
        """
        span = self.seed_words + self.seed_window - 1
        return (
            n_words * max(1 - span * (1 - self.min_identity), 0) - (span - 1)
        ) / self.seed_window

    def aligned(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Align excerpt pairs and yield the ``spans`` of duplicate passages and the spans of ``exact`` matches."""
        # Similarity is symmetric, but the source passage may be as short as the number of matching words.
        min_source_words = max(int(self.min_identity * self.min_words), 1)
        for batch in release_memory_after(_coalesce_batches(self._alike(batches))):
            hashes, bounds = decode_word_hashes(batch["excerpt"])
            source_hashes, source_bounds = decode_word_hashes(batch["source_excerpt"])
            rows, _, _ = self._alike_spans(
                source_hashes, source_bounds, hashes, bounds, min_source_words
            )
            if len(rows):
                offsets, starts, ends = (
                    batch[name].to_numpy()[rows] for name in ("offset", "start", "end")
                )
                targets = hashes, bounds[rows] + starts, bounds[rows] + ends
                sources = source_hashes, source_bounds[rows], source_bounds[rows + 1]
                pairs = ExcerptPairs(
                    targets, sources, self.min_words, self.min_identity, self.seed_words
                )
                spans, exact = pairs.passages(offsets + starts)
                columns = [*batch.select(["number", "source"]).take(rows), spans, exact]
                has_match = pc.greater(pc.list_value_length(spans), 0)
                yield pa.record_batch(
                    columns, ["number", "source", "spans", "exact"]
                ).filter(has_match)

    def _alike(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the pairs that may contain a passage, adding its ``start`` and ``end`` word bounds in the excerpt."""
        for batch in (
            full_batch[part]
            for full_batch in batches
            for part in iter_batch_slices(full_batch["source_excerpt"])
        ):
            (hashes, bounds), sources = decode_word_hashes(
                batch["excerpt"]
            ), decode_word_hashes(batch["source_excerpt"])
            rows, starts, ends = self._alike_spans(
                hashes, bounds, *sources, self.min_words
            )
            if len(rows):
                candidates = batch.take(rows).append_column(
                    "start", pa.array(starts - bounds[rows])
                )
                yield candidates.append_column("end", pa.array(ends - bounds[rows]))

    def _alike_spans(
        self,
        hashes: np.ndarray,
        bounds: np.ndarray,
        other_hashes: np.ndarray,
        other_bounds: np.ndarray,
        min_words: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows that may contain a passage of ``min_words``, with start and end offsets into ``hashes``.

        At least ``min_identity`` of a passage's words must occur somewhere in the other excerpt. All excerpts are
        checked at once with a single-hash Bloom filter, so collisions can only cause false positives.
        """

        def get_slots(word_hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
            slot_bounds = other_bounds * FILTER_SLOTS_PER_WORD
            return np.repeat(slot_bounds[:-1], counts) + (
                word_hashes * np.repeat(np.diff(slot_bounds), counts) >> 32
            )

        bloom_filter = np.zeros(len(other_hashes) * FILTER_SLOTS_PER_WORD, bool)
        bloom_filter[get_slots(other_hashes, np.diff(other_bounds))] = True
        # Integer scores keep the prefix sums exact. A penalty at each excerpt boundary stops spans from crossing it.
        scale = 1000
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        scores = bloom_filter[get_slots(hashes, np.diff(bounds))] * scale - int(
            self.min_identity * scale + EPSILON
        )
        end_sums = np.cumsum(scores) - row * (scale * (len(hashes) + 1))
        start_sums = (end_sums - scores)[: max(len(hashes) - min_words + 1, 0)]
        end_sums = end_sums[min_words - 1 :]
        starts = np.flatnonzero(
            np.maximum.accumulate(end_sums[::-1])[::-1] >= start_sums
        )
        ends = np.flatnonzero(end_sums >= np.minimum.accumulate(start_sums)) + min_words
        rows, first_idx = np.unique(row[starts], return_index=True)
        return (
            rows,
            starts[first_idx],
            ends[np.searchsorted(ends, bounds[rows + 1], "right") - 1],
        )

    def open_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the ``hash`` and ``positions`` of each n-gram of ``min_words`` words that may be a missed duplicate.

        These are the n-grams inside a ``doubtful`` span but not inside any ``exact`` span.
        """
        for full_batch in release_memory_after(batches):
            for batch in (
                full_batch[part] for part in iter_batch_slices(full_batch["codes"])
            ):
                word_hashes, bounds = decode_word_hashes(batch["codes"])
                is_unresolved = self._starts_run(
                    batch["doubtful"], bounds
                ) & ~self._starts_run(batch["exact"], bounds)
                starts = np.flatnonzero(is_unresolved)
                text_idx = np.searchsorted(bounds, starts, "right") - 1
                in_unresolved_text = np.repeat(
                    np.bincount(text_idx, minlength=len(batch)) > 0, np.diff(bounds)
                )
                ngrams = hash_ngrams(
                    mix_bits(word_hashes[in_unresolved_text].astype(np.uint64)),
                    self.min_words,
                )
                hashes = ngrams[np.flatnonzero(is_unresolved[in_unresolved_text])]
                yield _occurrences(
                    batch["number"], text_idx, hashes, starts - bounds[text_idx]
                )

    def _starts_run(self, spans: pa.Array, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the words that start an n-gram of ``min_words`` within one of their text's ``spans``."""
        text_idx = np.repeat(
            np.arange(len(spans)), pc.list_value_length(spans).fill_null(0).to_numpy()
        )
        start, end = (
            bounds[text_idx] + edge.to_numpy()
            for edge in pc.list_flatten(spans).flatten()
        )
        start, end = (
            np.maximum(start, bounds[text_idx]),
            np.minimum(end, bounds[text_idx + 1]) - self.min_words + 1,
        )
        opened, closed = (
            np.bincount(edge[start < end], minlength=bounds[-1] + 1)
            for edge in (start, end)
        )
        return np.cumsum(opened - closed)[:-1] > 0


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches until they reach ``BATCH_BYTES``, to amortize the per-batch overhead."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _occurrences(
    text_ids: pa.Array, text_idx: np.ndarray, hashes: np.ndarray, positions: np.ndarray
) -> pa.RecordBatch:
    """Group by text and hash, collecting each group's ``positions`` in ascending order."""
    order = np.lexsort((hashes, text_idx))
    text_idx, hashes = text_idx[order], hashes[order]
    starts = np.flatnonzero(
        (np.diff(text_idx, prepend=-1) != 0) | (np.diff(hashes, prepend=0) != 0)
    )
    grouped = pa.ListArray.from_arrays(
        np.append(starts, len(order)), positions[order].astype(np.int32)
    )
    return pa.record_batch(
        {
            "number": text_ids.take(text_idx[starts]),
            "hash": hashes[starts],
            "positions": grouped,
        }
    )


def encode_word_hashes(texts: pa.Array) -> pa.Array:
    """Encode each text as a binary value with one 32-bit hash per word, so that SQL can slice excerpts from it."""
    words = Words.split(texts, WHITESPACE_DELIMITED)
    return split_at_offsets(
        words.hashes().astype(WORD_HASH_DTYPE), words.bounds * WORD_HASH_DTYPE.itemsize
    ).cast(pa.binary())


def decode_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``encode_word_hashes`` output into a flat hash array and offsets (each text's start, then the end)."""
    data, offsets = to_bytes_and_offsets(texts)
    return np.frombuffer(data, WORD_HASH_DTYPE), offsets // WORD_HASH_DTYPE.itemsize


def cut_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Remove the ``found`` spans, returning ``REMOVAL_RESULT_TYPE``. ``remainder`` is null for a text with no spans."""
    words = Words.split(texts, WHITESPACE_DELIMITED)
    results = []
    for text_idx, (n_words, spans) in enumerate(
        zip(words.counts.tolist(), map(merged, to_span_lists(found)), strict=True)
    ):
        n_removed = sum(end - start for start, end in spans)
        results.append(
            (
                n_words,
                n_removed,
                spans,
                words.without(text_idx, spans) if spans else None,
            )
        )
    return pa.array(results, REMOVAL_RESULT_TYPE)
