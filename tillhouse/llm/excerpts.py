"""Vectorized passage alignment for batches of text/source excerpt pairs.

Most exact matches are only a line or a phrase, and each takes hundreds of steps to rule out a surrounding
passage. The pairs are therefore concatenated so that each step runs on all their matches as an array operation.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa

from tillhouse.llm.alignment import EPSILON, Aligner, Match, max_edits_per_word
from tillhouse.llm.words import (
    SPANS,
    Span,
    find_first_occurrences,
    hash_ngrams,
    mix_bits,
    lengths_to_offsets,
    iter_equal_runs,
)

Excerpts = tuple[np.ndarray, np.ndarray, np.ndarray]
"""Word codes, and the start and end offsets of each excerpt within them."""

ExtensionLimits = tuple[np.ndarray, np.ndarray]
"""Number of words available beyond one end of each match, in the text excerpt and in the source excerpt."""

ANCHOR_SPACING = 16
"""Words between anchors within an exact match. Sparse anchors suffice for chaining, as matches are fully extended."""

LOOSE_END_EDITS = 2
"""Maximum excess of edits over matching words at the end of a passage. Beyond that, words match only by chance."""

MATCH_BATCH_SIZE = 1024
MAX_STRIDE = 32
UNREACHED = -(2**30)
FENCE, SOURCE_FENCE = -1, -2


class ExcerptPairs:
    """A batch of text/source excerpt pairs. An anchor maps a seed n-gram to its first occurrence in the source."""

    def __init__(
        self,
        texts: Excerpts,
        sources: Excerpts,
        min_words: int,
        min_identity: float,
        seed_words: int,
    ):
        self._text, self._pair, self._bounds = _pad_with_sentinels(*texts, FENCE)
        self._source, _, self._source_bounds = _pad_with_sentinels(
            *sources, SOURCE_FENCE
        )
        self._min_words = min_words
        self._min_identity = min_identity
        self._edits_per_word = max_edits_per_word(min_identity)
        seeds = hash_ngrams(
            mix_bits(np.append(self._source, self._text).view(np.uint64)), seed_words
        )
        first_pos = find_first_occurrences(seeds)[len(self._source) :]
        self._here = np.flatnonzero(first_pos < len(self._source))
        self._there = first_pos[self._here]
        self._opens_match = (np.diff(self._here, prepend=-1) != 1) | (
            np.diff(self._there, prepend=-1) != 1
        )

    def passages(self, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Return each excerpt's covered ``SPANS`` and its exact passages, both shifted by the excerpt's offset."""
        matches = self._exact_matches()
        covered = np.zeros(len(self._text), bool)
        exact = matches[matches[:, 1] - matches[:, 0] >= self._min_words, :2]
        full_matches = exact[
            (self._text[exact[:, 0] - 1] == FENCE) & (self._text[exact[:, 1]] == FENCE)
        ]
        for start, end in full_matches.tolist():
            covered[start:end] = True
        for candidates in (self._chained(~covered), matches):
            self._cover(covered, candidates)
        covered_spans = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2)
        return self._per_pair(covered_spans, offsets), self._per_pair(exact, offsets)

    def _cover(self, covered: np.ndarray, matches: np.ndarray) -> None:
        """Mark the passage around each match in ``covered``, skipping matches already covered by earlier ones.

        Pairs are processed round-robin, so in a pair with many matches most are covered before they are tried.
        """
        pair = self._pair[matches[:, 0]]
        matches = matches[
            np.argsort(
                np.arange(len(pair)) - np.searchsorted(pair, pair), kind="stable"
            )
        ]
        while len(matches):
            uncovered = lengths_to_offsets(~covered)
            batch, matches = np.split(
                matches[uncovered[matches[:, 1]] > uncovered[matches[:, 0]]],
                [MATCH_BATCH_SIZE],
            )
            for match, left_exts, right_exts in (
                self._with_firm_ends(batch) if len(batch) else ()
            ):
                if not covered[match.start : match.end].all():
                    covered[slice(*self._stretched(match, left_exts, right_exts))] = (
                        True
                    )

    def _exact_matches(self) -> np.ndarray:
        """Return the maximal exact ``Match`` around each anchor, regardless of its chain, grouped by diagonal."""
        pos = self._here[self._opens_match]
        src_pos = self._there[self._opens_match]
        start = pos - self._agreeing(pos - 1, src_pos - 1, -1)
        end = pos + self._agreeing(pos, src_pos, 1)
        diagonal = (self._pair[pos] << 32) + src_pos - pos
        _, unique_idx = np.unique(
            (find_first_occurrences(diagonal) << 32) + start, return_index=True
        )
        return np.column_stack(
            [start, end, start + src_pos - pos, end + src_pos - pos, np.zeros_like(pos)]
        )[unique_idx]

    def _chained(self, is_uncovered: np.ndarray) -> np.ndarray:
        """Chain the anchors at uncovered words and return every ``Match`` of at least ``min_words`` words."""
        pair, matches = self._pair[self._here], []
        pos = self._here - self._bounds[pair]
        src_pos = self._there - self._source_bounds[pair]
        mask = (self._opens_match | (pos % ANCHOR_SPACING == 0)) & is_uncovered[
            self._here
        ]
        pair = pair[mask]
        anchors = list(zip(pos[mask].tolist(), src_pos[mask].tolist(), strict=True))
        bounds = self._bounds.tolist()
        src_bounds = self._source_bounds.tolist()
        for run in iter_equal_runs(pair):
            pair_id = int(pair[run.start])
            offset, src_offset = bounds[pair_id], src_bounds[pair_id]
            text = self._text[offset : bounds[pair_id + 1] - 1].tolist()
            source = self._source[src_offset : src_bounds[pair_id + 1] - 1].tolist()
            for start, end, *src_span, edits in Aligner(
                text, source, self._min_identity
            ).passages(anchors[run]):
                if end - start >= self._min_words:
                    matches.append(
                        (
                            offset + start,
                            offset + end,
                            *(src_offset + idx for idx in src_span),
                            edits,
                        )
                    )
        return np.array(matches, np.int64).reshape(-1, len(Match._fields))

    def _with_firm_ends(
        self, matches: np.ndarray
    ) -> Iterator[tuple[Match, np.ndarray, np.ndarray]]:
        """Yield each match that ``_firm_ends`` can extend to ``min_words``, with its left and right extensions.

        A passage of twice that length has a half with at least the same identity, so its edit budget is enough.
        Exact matches that are already long enough are not extended. Edits are also capped at what the identity
        threshold would allow if all remaining words matched.
        """
        start, end, src_start, src_end, edits = matches.T
        pair = self._pair[start]
        n_words = np.minimum(np.diff(self._bounds)[pair] - 1, 2 * self._min_words)
        max_edits = (
            2 * n_words * self._edits_per_word / (1 - self._edits_per_word)
        ).astype(int)
        max_edits[(edits == 0) & (end - start >= self._min_words)] = -1
        left_limits = start - self._bounds[pair], src_start - self._source_bounds[pair]
        right_limits = (
            self._bounds[pair + 1] - 1 - end,
            self._source_bounds[pair + 1] - 1 - src_end,
        )
        budget = (
            self._edits_per_word
            * (end - start + src_end - src_start + 2 * np.minimum(*right_limits))
            - edits
        )
        max_left_edits = self._affordable(
            budget + self._edits_per_word * 2 * np.minimum(*left_limits), max_edits
        )
        lefts, left_idx = self._firm_ends(
            start - 1, src_start - 1, left_limits, max_left_edits, -1
        )
        left_gain = self._edits_per_word * (lefts[:, 0] + lefts[:, 1]) - lefts[:, 2]
        max_right_edits = self._affordable(
            budget + np.maximum.reduceat(left_gain, left_idx[:-1]), max_edits
        )
        rights, right_idx = self._firm_ends(
            end, src_end, right_limits, max_right_edits, 1
        )
        left = np.maximum.reduceat(lefts[:, 0], left_idx[:-1])
        right = np.maximum.reduceat(rights[:, 0], right_idx[:-1])
        for i in np.flatnonzero(end - start + left + right >= self._min_words).tolist():
            extensions = (
                lefts[left_idx[i] : left_idx[i + 1]],
                rights[right_idx[i] : right_idx[i + 1]],
            )
            yield Match(*matches[i].tolist()), *extensions

    def _affordable(self, budget: np.ndarray, max_edits: np.ndarray) -> np.ndarray:
        """Return the number of edits that ``budget`` allows, capped at ``max_edits``. Each edit may add a word."""
        return np.minimum(
            max_edits,
            np.floor(budget / (1 - self._edits_per_word) + EPSILON).astype(int),
        )

    def _stretched(
        self, match: Match, left_exts: np.ndarray, right_exts: np.ndarray
    ) -> Span:
        """Return the longest extended span within the edit budget, or an empty span if none has ``min_words``."""
        start, end, src_start, src_end, edits = match
        n_words = end - start + src_end - src_start
        spans = (
            (start - i, end + k)
            for (i, j, left_edits), (k, m, right_edits) in product(
                left_exts.tolist(), right_exts.tolist()
            )
            if end - start + i + k >= self._min_words
            and self._edits_per_word * (n_words + i + j + k + m)
            >= edits + left_edits + right_edits
        )
        return max(spans, key=lambda span: span[1] - span[0], default=(0, 0))

    def _firm_ends(
        self,
        pos: np.ndarray,
        src_pos: np.ndarray,
        limits: ExtensionLimits,
        max_edits: np.ndarray,
        step: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate extensions from each position, and the row offsets that group them by position.

        Each row holds the text length, source length and edit count; a position's first extension is empty. Tracks
        the furthest-reaching point on each diagonal for 0, 1, 2 ... edits, following Ukkonen (1985).
        """
        # A valid extension has at most LOOSE_END_EDITS more edits than matching words.
        max_edits = np.minimum(max_edits, np.minimum(*limits) + LOOSE_END_EDITS)
        searches = np.array(
            [np.arange(len(pos)), pos, src_pos, *limits, max_edits], np.int32
        )
        frontier = np.zeros((1, len(pos)), np.int32)
        advance = np.add if step > 0 else np.subtract
        candidates = [np.column_stack([searches[0], *frontier, *frontier, *frontier])]
        for edits in range(max_edits.max() + 1):
            if not (active := searches[-1] >= edits).all():
                searches = searches.compress(active, axis=1)
                frontier = frontier.compress(active, axis=1)
            ids, start, src_start, limit, src_limit, _ = searches
            src_frontier = (
                frontier + np.arange(-edits, edits + 1, dtype=np.int32)[:, None]
            )
            text_idx = advance(start, frontier).ravel()
            src_idx = advance(src_start, src_frontier).ravel()
            cells = np.flatnonzero(self._same(text_idx, src_idx))
            n_matched = 1 + self._agreeing(
                text_idx[cells] + step, src_idx[cells] + step, step
            )
            lengths = frontier.take(cells) + n_matched
            src_lengths = src_frontier.take(cells) + n_matched
            frontier.put(cells, lengths)
            src_frontier.put(cells, src_lengths)
            candidates.append(
                np.column_stack(
                    [
                        ids[cells % len(ids)],
                        lengths,
                        src_lengths,
                        np.full(len(cells), edits),
                    ]
                )
            )
            frontier = _advance_diagonals(
                frontier, frontier < limit, src_frontier < src_limit
            )

        extensions = np.concatenate(candidates)
        score = extensions[:, 1:3].max(axis=1) - 2 * extensions[:, 3]
        order = np.flatnonzero(score >= -LOOSE_END_EDITS)
        order = order[np.argsort(extensions[order, 0], kind="stable")]
        score = (extensions[order, 0] << 32) + score[order]
        extensions = extensions[
            order[score >= np.maximum.accumulate(score) - LOOSE_END_EDITS]
        ]
        return extensions[:, 1:], np.searchsorted(
            extensions[:, 0], np.arange(len(pos) + 1)
        )

    def _agreeing(self, pos: np.ndarray, src_pos: np.ndarray, step: int) -> np.ndarray:
        """Count the consecutive matching words from each position, in the direction of ``step``."""
        lengths = np.zeros(len(pos), np.int32)
        active = np.arange(len(pos))
        stride = 2
        while len(active):
            offsets = step * (lengths[active] + np.arange(stride)[:, None])
            is_equal = self._same(pos[active] + offsets, src_pos[active] + offsets)
            all_equal = is_equal.all(axis=0)
            lengths[active] += np.where(all_equal, stride, is_equal.argmin(axis=0))
            active = active[all_equal]
            stride = min(4 * stride, MAX_STRIDE)
        return lengths

    def _same(self, pos: np.ndarray, src_pos: np.ndarray) -> np.ndarray:
        return self._text.take(pos, mode="clip") == self._source.take(
            src_pos, mode="clip"
        )

    def _per_pair(self, spans: np.ndarray, offsets: np.ndarray) -> pa.Array:
        pair = self._pair[spans[:, 0]]
        endpoints = (spans.T + offsets[pair] - self._bounds[pair]).astype(np.int32)
        structs = pa.StructArray.from_arrays(
            list(endpoints), fields=list(SPANS.value_type)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(pair, np.arange(len(offsets) + 1)), structs
        )


def _advance_diagonals(
    frontier: np.ndarray, text_has_next: np.ndarray, src_has_next: np.ndarray
) -> np.ndarray:
    """Advance each diagonal (one per row) by a single word insertion, substitution or deletion."""
    next_frontier = np.full((len(frontier) + 2, frontier.shape[1]), UNREACHED, np.int32)
    next_frontier[:-2] = advanced = np.where(text_has_next, frontier + 1, UNREACHED)
    for diagonals, candidates in (
        (next_frontier[1:-1], advanced),
        (next_frontier[2:], frontier),
    ):
        np.maximum(
            diagonals, np.where(src_has_next, candidates, UNREACHED), out=diagonals
        )
    return next_frontier


def _pad_with_sentinels(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, pad: int
) -> tuple[np.ndarray, ...]:
    """Return the concatenated excerpts delimited by ``pad``, each word's pair id and each excerpt's start offset.

    The pair id is encoded in the high bits of each word, so words from different pairs never compare equal.
    """
    bounds = lengths_to_offsets(ends - starts + 1) + 1
    pair = np.append(0, np.repeat(np.arange(len(starts)), np.diff(bounds)))
    words = codes.take(
        np.arange(len(pair)) + (starts - bounds[:-1])[pair], mode="clip"
    ) + (pair << 32)
    words[bounds - 1] = pad
    return words, pair, bounds
