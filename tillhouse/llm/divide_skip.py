"""T-occurrence search over inverted lists: the DivideSkip algorithm of Li, Lu and Lu (2008)."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

RECORDS_PER_PAGE = 64

PROBE_COST = 0.0085
"""The paper's coefficient for choosing how many posting lists are treated as long."""


class InvertedIndex:
    """Maps each token to a sorted posting list of the records that contain it.

    Each posting is a bitmap over a page of 64 consecutive records. Near-duplicates are adjacent,
    so even a list with thousands of them takes few steps to merge.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        """Build the index from each record's distinct ``tokens``, concatenated, and per-record counts in ``sizes``."""
        self._n_pages = len(sizes) // RECORDS_PER_PAGE + 1
        self._tokens, self._lengths = np.unique(tokens, return_counts=True)
        records = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)[
            np.argsort(tokens, kind="stable")
        ]
        entries = np.repeat(np.arange(len(self._tokens)) * self._n_pages, self._lengths)
        entries += records // RECORDS_PER_PAGE
        offsets = np.flatnonzero(np.append(True, entries[1:] != entries[:-1]))
        self._entries = entries = entries[offsets]
        self._bits = np.bitwise_or.reduceat(
            np.uint64(1) << records % RECORDS_PER_PAGE, offsets
        ).astype("<u8", copy=False)
        self._starts = np.searchsorted(
            self._entries, np.arange(len(self._tokens) + 1) * self._n_pages
        )
        self._pages = (self._entries % self._n_pages).tolist()

    def occurring(
        self, tokens: np.ndarray, min_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the records containing at least ``min_count`` of the distinct ``tokens``, and their match counts.

        Posting lists are split into long and short. A match must occur in at least ``min_count - n_long`` short lists,
        so those are heap-merged to generate candidates. Only candidates are probed in the long lists, by binary search.
        """
        list_ids = _find_positions(self._tokens, tokens)
        results = [np.empty((2, 0), np.int64)]
        if len(list_ids) >= min_count:
            list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
            n_long = min(
                int(min_count / (PROBE_COST * log2(self._lengths[list_ids[0]]) + 1)),
                min_count - 1,
            )
            long_ids = np.sort(list_ids[:n_long])
            short_ids = list_ids[n_long:]
            ranges = zip(
                self._starts[short_ids].tolist(),
                self._starts[short_ids + 1].tolist(),
                strict=True,
            )
            for page, entries in merge_skip(self._pages, ranges, min_count - n_long):
                counts = self._per_record(entries)
                if counts.max() + n_long >= min_count:
                    counts += self._per_record(
                        _find_positions(self._entries, long_ids * self._n_pages + page)
                    )
                    matches = np.flatnonzero(counts >= min_count)
                    results.append(
                        np.stack([page * RECORDS_PER_PAGE + matches, counts[matches]])
                    )
        return tuple(np.hstack(results))

    def _per_record(self, entries: np.ndarray | list[int]) -> np.ndarray:
        """For each record in a page, count the ``entries`` that have its bit set."""
        bits = np.unpackbits(self._bits[entries].view(np.uint8), bitorder="little")
        return bits.reshape(-1, RECORDS_PER_PAGE).sum(axis=0, dtype=np.int32)


def merge_skip(
    values: list[int], ranges: Iterable[tuple[int, int]], min_count: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield each value that occurs in at least ``min_count`` ranges of ``values``, with its positions.

    Each range must be sorted and non-empty. If the smallest value misses the threshold, no value below the head of
    the ``min_count``-th list can meet it, so all preceding lists skip ahead to that head.
    """
    heap = [(values[start], start, end) for start, end in ranges]
    heapify(heap)
    while len(heap) >= min_count:
        smallest, popped = heap[0][0], []
        while heap and heap[0][0] == smallest:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            yield smallest, [position for _, position, _ in popped]
            target = smallest + 1
        else:
            popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, position, end in popped:
            if (position := bisect_left(values, target, position, end)) < end:
                heappush(heap, (values[position], position, end))


def _find_positions(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the indices of ``targets`` in a sorted, non-empty array, omitting any that are missing."""
    positions = np.searchsorted(sorted_values, targets)
    return positions[sorted_values.take(positions, mode="clip") == targets]
