"""Executor-side steps of substring deduplication that find the first occurrence of each seed in a corpus.

There are about as many seeds as words, so they are shuffled as arrays, with one row per chunk of texts and hash
bucket. Hashes are deduplicated within each chunk so that frequent seeds do not skew a bucket. The arrays are
packed into binary values, which Spark copies in bulk, whereas it converts and encodes lists element by element.

Each word has a global position that increases through the corpus. Texts and chunks are identified by the global
position of their first word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from tillhouse.llm.memory import release_memory_after
from tillhouse.llm.passages import (
    WORD_HASH_DTYPE,
    PassageRule,
    decode_word_hashes,
    encode_word_hashes,
)
from tillhouse.llm.words import (
    GOLDEN,
    split_at_offsets,
    find_first_occurrences,
    hash_ngrams,
    to_bytes_and_offsets,
    mix_bits,
    lengths_to_offsets,
    iter_batch_slices,
)

Combinations = tuple[np.ndarray, np.ndarray, np.ndarray]
"""Composite hashes of several seeds, with the start and end of the word span that each covers."""

POSITIONS_PER_PARTITION = 1 << 40

TILE_WORDS = 2000
"""Approximate length, in words, of the overlapping tiles used to align a long text."""

ORIGIN_WORDS = 32
"""Adjacent seeds that first occur in the same block of this many words form one piece in composite hashes."""

SEED_TOLERANCE = 1e-3
"""Tolerance for rounding error when comparing seed counts."""

PACKED_DTYPES = {
    "hash": "<i8",
    "offset": "<i4",
    "position": "<i4",
    "source": "<i8",
    "source_position": "<i4",
}


def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group sorted ``key``, ``text`` rows into one row per ``chunk`` with ``key``, ``number`` and ``codes`` lists."""
    chunk_start = TaskContext.get().partitionId() * POSITIONS_PER_PARTITION
    for batch in release_memory_after(batches):
        for part in iter_batch_slices(batch["text"]):
            encoded = encode_word_hashes(batch["text"][part])
            counts = pc.binary_length(encoded).to_numpy() // WORD_HASH_DTYPE.itemsize
            texts = {
                "key": batch["key"][part],
                "number": chunk_start + lengths_to_offsets(counts)[:-1],
                "codes": encoded,
            }
            if non_empty := pa.record_batch(texts).filter(counts > 0):
                list_columns = {
                    name: pa.ListArray.from_arrays([0, len(non_empty)], non_empty[name])
                    for name in texts
                }
                yield pa.record_batch({"chunk": [chunk_start], **list_columns})
            chunk_start += int(counts.sum())


def earlier_occurrences(bucket: pa.Table) -> pa.Table:
    """For each ``chunk``, return the ``offset`` and first occurrence of every seed seen in an earlier chunk."""
    bucket = bucket.sort_by("chunk")
    hashes, offset, position = _unpack_columns(bucket, "hash", "offset", "position")
    chunk = np.repeat(
        bucket["chunk"].to_numpy(),
        pc.binary_length(bucket["hash"]).to_numpy() // hashes.itemsize,
    )
    first_idx = find_first_occurrences(hashes)
    dup_idx = np.flatnonzero(first_idx < np.arange(len(hashes)))
    first_idx = first_idx[dup_idx]
    source = chunk[first_idx] + offset[first_idx] - position[first_idx]
    return pa.table(
        _rows(
            "chunk",
            chunk[dup_idx],
            offset=offset[dup_idx],
            source=source,
            source_position=position[first_idx],
        )
    )


@dataclass(frozen=True)
class SeedGenerator:
    """Generates the seeds for a ``rule`` and hash-partitions them into the given number of ``buckets``."""

    rule: PassageRule
    buckets: int = 1

    def dealt(
        self, bucket_range: range, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each chunk's distinct seeds, grouped by bucket, for the buckets in ``bucket_range``.

        Each seed has a ``hash``, an ``offset`` in its chunk and a ``position`` in its text.
        """
        for chunk, texts in (
            row for batch in batches for row in zip(batch["chunk"], batch["codes"])
        ):
            hashes, offset, position = self._seeds(*decode_word_hashes(texts.values))
            bucket = (hashes & 0x7FFFFFFF) * self.buckets >> 31
            idx = np.flatnonzero(
                (bucket >= bucket_range.start) & (bucket < bucket_range.stop)
            )
            idx = idx[find_first_occurrences(hashes[idx]) == np.arange(len(idx))]
            idx = idx[pc.sort_indices(pa.array(bucket[idx])).to_numpy()]
            rows = _rows(
                "bucket",
                bucket[idx],
                hash=hashes[idx],
                offset=offset[idx],
                position=position[idx],
            )
            yield pa.record_batch(
                {"chunk": pa.repeat(chunk, len(rows["bucket"])), **rows}
            )

    def traced(self, chunk: pa.Table, occurrences: pa.Table) -> pa.Table:
        """Expand a chunk and its ``earlier_occurrences`` into texts with ``clusters``, ``pieces`` and ``doubtful``.

        A seed is ``doubtful`` unless the anchors of all later texts are guaranteed to point directly to it. Clusters
        and pieces are emitted only where repeated seeds reach the minimum density of a duplicate passage.
        """
        text_ids, (word_hashes, bounds) = _flatten_to_numpy(
            chunk["number"]
        ), decode_word_hashes(chunk["codes"][0].values)
        hashes, offset, position = self._seeds(word_hashes, bounds)
        text = np.repeat(np.arange(len(text_ids)), np.diff(bounds))[offset]
        first_idx = find_first_occurrences(hashes)
        source = np.repeat(text_ids, np.diff(bounds))
        source_pos = np.zeros(len(word_hashes), np.int32)
        source_pos[offset] = position
        dup_offsets, *origin = _unpack_columns(
            occurrences, "offset", "source", "source_position"
        )
        source[dup_offsets], source_pos[dup_offsets] = origin
        source = source[offset[first_idx]]
        source_pos = source_pos[offset[first_idx]]

        in_earlier_text = source < text_ids[text]
        is_repeated = in_earlier_text | (source_pos < position)
        is_ambiguous = is_repeated.copy()
        is_ambiguous[first_idx[is_repeated & ~in_earlier_text]] = True
        anchors = text, position, source, source_pos
        starts = self._openings(bounds, offset[is_repeated])
        columns = {
            **{
                name: pc.list_flatten(chunk[name])
                for name in ("key", "number", "codes")
            },
            "clusters": self._near(
                starts,
                bounds,
                **self._clusters(*(values[in_earlier_text] for values in anchors)),
            ),
            "pieces": self._near(
                starts,
                bounds,
                **self._pieces(*(values[is_repeated] for values in anchors)),
            ),
            "doubtful": self._fully_seeded(
                len(text_ids), text[is_ambiguous], position[is_ambiguous]
            ),
        }
        return pa.table(columns)

    def combined(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the composite ``hash``, ``start`` and ``end`` of each combination of nearby ``pieces`` in a text.

        ``is_open`` marks combinations not covered by the ``spans`` found so far. Combinations within ``exact`` spans
        are dropped because they also occur in an earlier text.
        """
        for batch in release_memory_after(batches):
            pieces = _fields(batch["pieces"])
            matched_spans = _fields(batch["spans"])
            exact_spans = _fields(batch["exact"])
            for hashes, start, end in chain(
                self._pairs(**pieces), self._sequences(pieces)
            ):
                columns = {
                    "number": batch["number"].take(start >> 32),
                    "hash": hashes.view(np.int64),
                    "start": start.astype(np.int32),
                    "end": end.astype(np.int32),
                    "is_open": ~_within_spans(matched_spans, start, end),
                }
                yield pa.record_batch(columns).filter(
                    ~_within_spans(exact_spans, start, end)
                )

    def _pairs(
        self,
        source: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        source_start: np.ndarray,
        source_end: np.ndarray,
    ) -> Iterator[Combinations]:
        """Hash each pair of pieces within ``min_words``, with and without their distance, since edits may change it.

        Pairs that continue each other in the same source are skipped because that source is already a candidate.
        """
        origin = _hash_pairs(source, source_start // ORIGIN_WORDS)
        left = np.arange(len(start))
        for step in range(1, len(start)):
            left = left[left + step < len(start)]
            left = left[start[left + step] - end[left] < self.rule.min_words]
            if not len(left):
                return
            gap_diff = (start[left + step] - end[left]) - (
                source_start[left + step] - source_end[left]
            )
            is_discontinuous = (source[left] != source[left + step]) | (gap_diff != 0)
            first = left[is_discontinuous]
            second = left[is_discontinuous] + step
            hashes = _hash_pairs(origin[first], origin[second])
            yield hashes, start[first], end[second]
            yield _hash_pairs(hashes, gap_diff[is_discontinuous]), start[first], end[
                second
            ]

    def _sequences(self, pieces: dict[str, np.ndarray]) -> Iterator[Combinations]:
        """Hash three or more consecutive lines within ``min_words``, for cases where every pair of them is common.

        A line is a span of pieces from one source that is longer than the seeds straddling a line boundary can cover.
        """
        source = pieces["source"]
        start = pieces["start"]
        end = pieces["end"]
        run_starts = np.flatnonzero(
            _run_start_mask(source) | (start - np.roll(end, 1) >= self.rule.min_words)
        )
        source = source[run_starts]
        start = start[run_starts]
        end = np.maximum.reduceat(end, run_starts)
        is_line = end - start > 2 * (self.rule.seed_words - 1)
        source = source[is_line]
        start = start[is_line]
        end = end[is_line]
        hashes = source.astype(np.uint64)
        left = np.arange(len(start))
        for step in range(1, len(start)):
            left = left[left + step < len(start)]
            left = left[start[left + step] - end[left] < self.rule.min_words]
            if not len(left):
                return
            hashes[left] = _hash_pairs(hashes[left], source[left + step])
            if step > 1:
                yield hashes[left], start[left], end[left + step]

    def _seeds(
        self, word_hashes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each seed's hash, offset in ``word_hashes`` and position in its text."""
        length = self.rule.seed_words
        window = self.rule.seed_window
        ngrams = hash_ngrams(mix_bits(word_hashes.astype(np.uint64)), length)
        counts = np.diff(bounds)
        offset = np.flatnonzero(
            np.repeat(bounds[1:], counts) - np.arange(len(word_hashes))
            >= length + window - 1
        )
        if window > 1 and len(offset):
            windows = np.lib.stride_tricks.sliding_window_view(ngrams, window)
            offset = np.unique(offset + windows[offset].argmin(axis=1))
        position = offset - np.repeat(bounds[:-1], counts)[offset]
        return ngrams[offset], offset.astype(np.int32), position.astype(np.int32)

    def _openings(self, bounds: np.ndarray, repeated_offsets: np.ndarray) -> np.ndarray:
        """Return candidate passage starts: offsets followed by enough repeated seeds in the same text.

        A passage of ``2 * min_words`` words has a half that is at least as similar, so only shorter ones are checked.
        """
        rule = self.rule
        counts = np.diff(bounds)
        offsets = np.arange(bounds[-1])
        is_repeated = np.bincount(repeated_offsets, minlength=len(offsets))
        # A penalty at each text boundary stops passages from crossing it.
        penalties = np.repeat(np.arange(len(counts)) * 4 * rule.min_words, counts)
        surplus = np.cumsum(is_repeated) - penalties - rule.spared_seeds(offsets)
        rolling_max = surplus[rule.min_words - rule.seed_words :].copy()
        window = 1
        while window < rule.min_words:
            step = min(window, rule.min_words - window)
            rolling_max[:-step] = np.maximum(rolling_max[:-step], rolling_max[step:])
            window += step
        threshold = (surplus - is_repeated)[: len(rolling_max)] + rule.spared_seeds(
            rule.seed_words
        )
        return np.flatnonzero(rolling_max >= threshold - SEED_TOLERANCE)

    def _near(
        self,
        starts: np.ndarray,
        bounds: np.ndarray,
        text: np.ndarray,
        **fields: np.ndarray,
    ) -> pa.Array:
        """Return each text's spans that, padded by ``min_words``, can fit a passage beginning at one of ``starts``."""
        min_start = bounds[text] + np.maximum(fields["start"] - self.rule.min_words, 0)
        max_start = np.minimum(
            bounds[text] + fields["end"], bounds[text + 1] - self.rule.min_words
        )
        mask = np.searchsorted(starts, max_start, "right") > np.searchsorted(
            starts, min_start
        )
        return _group_by_text(
            len(bounds) - 1,
            text[mask],
            **{name: values[mask] for name, values in fields.items()},
        )

    def _clusters(self, *anchors: np.ndarray) -> dict[str, np.ndarray]:
        """Cluster nearby anchors by text and ``source``, and return each cluster's word span in both."""
        order = np.lexsort((anchors[2], anchors[0]))
        text, pos, source, source_pos = (values[order] for values in anchors)
        has_gap = np.diff(pos, prepend=0) > self.rule.min_words
        run_starts = np.flatnonzero(
            _run_start_mask(text, source, pos // TILE_WORDS) | has_gap
        )
        return self._spanned(run_starts, text, pos, source, source_pos)

    def _pieces(self, *anchors: np.ndarray) -> dict[str, np.ndarray]:
        """Return each text's runs of repeated seeds, split wherever their origin changes."""
        text, pos, source, source_pos = anchors
        has_gap = np.diff(pos, prepend=0) > ORIGIN_WORDS
        run_starts = np.flatnonzero(
            _run_start_mask(text, source, source_pos // ORIGIN_WORDS, pos // TILE_WORDS)
            | has_gap
        )
        return self._spanned(run_starts, *anchors)

    def _spanned(
        self, run_starts: np.ndarray, *anchors: np.ndarray
    ) -> dict[str, np.ndarray]:
        text, pos, source, source_pos = anchors
        return {
            "text": text[run_starts],
            "source": source[run_starts],
            "start": pos[run_starts],
            "end": np.maximum.reduceat(pos, run_starts) + self.rule.seed_words,
            "source_start": np.minimum.reduceat(source_pos, run_starts),
            "source_end": np.maximum.reduceat(source_pos, run_starts)
            + self.rule.seed_words,
        }

    def _fully_seeded(
        self, texts: int, text: np.ndarray, position: np.ndarray
    ) -> pa.Array:
        """Return each text's spans of at least ``min_words`` in which every window contains one of the given seeds."""
        window = self.rule.seed_window
        run_starts = np.flatnonzero(
            _run_start_mask(text) | (np.diff(position, prepend=0) > window)
        )
        start = position[run_starts] - (window - 1)
        end = np.maximum.reduceat(position, run_starts) + (
            self.rule.seed_words + window - 1
        )
        long_enough = end - start >= self.rule.min_words
        return _group_by_text(
            texts,
            text[run_starts][long_enough],
            start=start[long_enough],
            end=end[long_enough],
        )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _fields(spans: pa.Array) -> dict[str, np.ndarray]:
    """Flatten spans to one array per field, packing the row index into the upper 32 bits of ``start`` and ``end``."""
    flat = pc.list_flatten(spans)
    counts = pc.list_value_length(spans).fill_null(0).to_numpy()
    fields = {field.name: flat.field(field.name).to_numpy() for field in flat.type}
    return fields | {
        name: (np.repeat(np.arange(len(spans)), counts) << 32) + fields[name]
        for name in ("start", "end")
    }


def _within_spans(
    spans: dict[str, np.ndarray], start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return whether each interval from ``start`` to ``end`` is fully contained in one of the ``spans``."""
    order = np.argsort(spans["start"])
    max_end = np.maximum.accumulate(np.append(0, spans["end"][order]))
    return max_end[np.searchsorted(spans["start"][order], start, "right")] >= end


def _hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each pair of integers."""
    return mix_bits(
        mix_bits(first.astype(np.uint64) + GOLDEN) + second.astype(np.uint64)
    )


def _run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    return np.logical_or.reduce(
        [np.diff(values, prepend=values[:1] - 1) != 0 for values in columns]
    )


def _rows(key_col: str, keys: np.ndarray, **columns: np.ndarray) -> dict:
    """Build one row per run of equal ``keys``, packing the run's values in each column into a binary value."""
    run_starts = np.flatnonzero(_run_start_mask(keys))
    offsets = np.append(run_starts, len(keys))
    rows = {key_col: keys[run_starts]}
    for name, values in columns.items():
        packed = np.ascontiguousarray(values, PACKED_DTYPES[name])
        rows[name] = split_at_offsets(packed, offsets * packed.itemsize).cast(
            pa.binary()
        )
    return rows


def _unpack_columns(table: pa.Table, *columns: str) -> Iterator[np.ndarray]:
    """Unpack binary columns built by ``_rows``, yielding one flat array per column."""
    for name in columns:
        buffers = (
            to_bytes_and_offsets(chunk)[0] for chunk in table[name].chunks if len(chunk)
        )
        yield np.frombuffer(b"".join(buffers), PACKED_DTYPES[name])


def _group_by_text(texts: int, text: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Group rows sorted by ``text`` index into one list of structs per text. ``texts`` is the number of texts."""
    offsets = np.searchsorted(text, np.arange(texts + 1))
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())
