"""Seed-chain-extend alignment for finding approximate matches between two word sequences."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

Anchor = tuple[int, int]
"""Start positions of a shared seed in the text and in the source."""

ANCHOR_SCORE = 80
"""Chain score per anchor. The gap penalty is 1 per word between anchors, counted in both the text and the source."""

X_DROP_EDITS = 6
"""X-drop threshold: an alignment is pruned once its score falls more than this many edits below the best so far."""

EPSILON = 1e-9
"""Floating-point tolerance, so that a match exactly at the allowed edit rate is not rejected."""


class Match(NamedTuple):
    """An alignment of text words ``[start, end)`` to a source span, requiring ``edits`` edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0


class PrefixMaxTree:
    """A Fenwick tree for prefix-maximum queries over (score, anchor index) pairs."""

    NOTHING = (float("-inf"), -1)

    def __init__(self, size: int):
        self._best = [self.NOTHING] * (size + 1)

    def offer(self, position: int, value: tuple[float, int]) -> None:
        """Update the zero-based ``position`` if ``value`` exceeds its current value."""
        node = position + 1
        while node < len(self._best) and self._best[node] < value:
            self._best[node] = value
            node += node & -node

    def before(self, position: int) -> tuple[float, int]:
        """Return the maximum value strictly before ``position``."""
        best = self.NOTHING
        while position:
            if self._best[position] > best:
                best = self._best[position]
            position &= position - 1
        return best


def collinear_chains(anchors: list[Anchor]) -> Iterator[list[Anchor]]:
    """Group anchors sorted by text position into chains that also ascend in the source, highest score first.

    The gap penalty is the sum of the text and source distances, so it separates into one term per endpoint. The best
    predecessor is then a prefix maximum over source positions, which takes O(n log n) time for n anchors.
    """
    if anchors and all(
        b < d and (c - a) + (d - b) < ANCHOR_SCORE
        for (a, b), (c, d) in pairwise(anchors)
    ):
        yield anchors
        return
    rank = {
        source_pos: n
        for n, source_pos in enumerate(
            sorted({source_pos for _, source_pos in anchors})
        )
    }
    tree = PrefixMaxTree(len(rank))
    scores = []
    predecessors = []
    for anchor_idx, (text_pos, source_pos) in enumerate(anchors):
        best, predecessor = tree.before(rank[source_pos])
        prefix_score = best - text_pos - source_pos
        scores.append(ANCHOR_SCORE + max(prefix_score, 0))
        predecessors.append(predecessor if prefix_score > 0 else -1)
        tree.offer(rank[source_pos], (scores[-1] + text_pos + source_pos, anchor_idx))

    visited = {-1}
    for anchor_idx in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while anchor_idx not in visited:
            visited.add(anchor_idx)
            chain.append(anchors[anchor_idx])
            anchor_idx = predecessors[anchor_idx]
        if chain:
            yield chain[::-1]


def max_edits_per_word(min_identity: float) -> float:
    """Return the edit budget per word, counting words in both the text span and the source span."""
    return (1 - min_identity) / 2 + EPSILON


class Aligner:
    """Aligns a text with a source, allowing edits to ``1 - min_identity`` of the words."""

    def __init__(self, text: list[int], source: list[int], min_identity: float):
        self._text, self._source = text, source
        self._edits_per_word = max_edits_per_word(min_identity)

    def passages(self, anchors: list[Anchor]) -> Iterator[Match]:
        """Yield matches of any length along each chain, skipping anchors covered by a higher-scoring chain."""
        aligned = bytearray(len(self._text))
        for chain in collinear_chains(anchors):
            if unaligned := [anchor for anchor in chain if not aligned[anchor[0]]]:
                for match in map(
                    self._extended, self._bridged(self._exact_runs(unaligned))
                ):
                    aligned[match.start : match.end] = b"\1" * (match.end - match.start)
                    yield match

    def _exact_runs(self, chain: list[Anchor]) -> list[Match]:
        """Extend each anchor in both directions while the words match, without overlapping the previous run."""
        text, source, runs = self._text, self._source, []
        end = source_end = 0
        for text_pos, source_pos in chain:
            if text_pos >= end and source_pos >= source_end:
                while (
                    text_pos > end
                    and source_pos > source_end
                    and text[text_pos - 1] == source[source_pos - 1]
                ):
                    text_pos = text_pos - 1
                    source_pos = source_pos - 1
                end = _first_mismatch(text, source, text_pos, source_pos)
                source_end = source_pos + end - text_pos
                runs.append(Match(text_pos, end, source_pos, source_end))
        return runs

    def _bridged(self, runs: list[Match]) -> list[Match]:
        """Merge adjacent runs when the gap between them aligns and the result stays within the edit budget."""
        matches = runs[:1]
        for run in runs[1:]:
            last = matches[-1]
            text_gap = self._text[last.end : run.start]
            source_gap = self._source[last.source_end : run.source_start]
            edits = last.edits + self._walked(text_gap, source_gap, to_the_ends=True)[2]
            if (
                self._slack(
                    run.end - last.start, run.source_end - last.source_start, edits
                )
                >= 0
            ):
                matches[-1] = Match(
                    last.start, run.end, last.source_start, run.source_end, edits
                )
            else:
                matches.append(run)
        return matches

    def _extended(self, match: Match) -> Match:
        """Extend a match in both directions to maximize its remaining edit budget."""
        start, end, source_start, source_end, edits = match
        bwd = self._best_prefixes(
            self._text[:start][::-1], self._source[:source_start][::-1]
        )
        fwd = self._best_prefixes(self._text[end:], self._source[source_end:])
        return Match(
            start - bwd[0],
            end + fwd[0],
            source_start - bwd[1],
            source_end + fwd[1],
            edits + bwd[2] + fwd[2],
        )

    def _best_prefixes(
        self, text: list[int], source: list[int]
    ) -> tuple[int, int, int]:
        if text[:1] != source[:1] and not self._may_repay_an_edit(text, set(source)):
            return 0, 0, 0
        return self._walked(text, source, to_the_ends=False)

    def _may_repay_an_edit(self, text: list[int], source_vocab: set[int]) -> bool:
        """Return whether a prefix with at least one edit could fit the edit budget before it is pruned.

        Each word missing from ``source_vocab`` counts as one edit.
        """
        n_unknown = 0
        for text_len, word in enumerate(text, 1):
            n_unknown += word not in source_vocab
            slack = self._slack(text_len, text_len + (not n_unknown), n_unknown or 1)
            if not -X_DROP_EDITS - 1 <= slack < 0:
                return slack >= 0
        return False

    def _slack(self, text_len: int, source_len: int, edits: float) -> float:
        return self._edits_per_word * (text_len + source_len) - edits

    def _walked(
        self, text: list[int], source: list[int], to_the_ends: bool
    ) -> tuple[int, int, float]:
        """Align two sequences and return the aligned text length, source length and edit count.

        Aligns the full sequences if ``to_the_ends`` is set, otherwise the prefixes with the most edit budget left.
        The longest prefixes at edit distance 0, 1, 2 ... are found per diagonal, following Ukkonen (1985).
        A full alignment that is pruned has an infinite edit count.
        """
        frontier = {0: 0}
        edits = 0
        best_slack = 0.0
        best_prefixes = (0, 0, 0)
        text_len = len(text)
        source_len = len(source)
        edit_rate = self._edits_per_word
        # Each word of length difference between the prefixes costs one edit.
        while frontier and (
            to_the_ends
            or edit_rate * (2 * min(text_len, source_len) + edits) - edits > best_slack
        ):
            next_frontier: dict[int, int] = {}
            for diagonal, text_pos in frontier.items():
                source_pos = text_pos + diagonal
                while (
                    text_pos < text_len
                    and source_pos < source_len
                    and text[text_pos] == source[source_pos]
                ):
                    text_pos = text_pos + 1
                    source_pos = source_pos + 1
                slack = edit_rate * (text_pos + source_pos) - edits
                if slack > best_slack:
                    best_slack = slack
                    best_prefixes = (text_pos, source_pos, edits)
                if slack >= best_slack - X_DROP_EDITS:
                    if (
                        to_the_ends
                        and text_pos == text_len
                        and source_pos == source_len
                    ):
                        return text_pos, source_pos, edits
                    if (
                        text_pos < text_len
                        and next_frontier.get(diagonal - 1, -1) <= text_pos
                    ):
                        next_frontier[diagonal - 1] = text_pos + 1
                    if (
                        text_pos < text_len
                        and source_pos < source_len
                        and next_frontier.get(diagonal, -1) <= text_pos
                    ):
                        next_frontier[diagonal] = text_pos + 1
                    if (
                        source_pos < source_len
                        and next_frontier.get(diagonal + 1, -1) < text_pos
                    ):
                        next_frontier[diagonal + 1] = text_pos
            frontier, edits = next_frontier, edits + 1
        return (text_len, source_len, float("inf")) if to_the_ends else best_prefixes


def _first_mismatch(
    text: list[int], source: list[int], text_pos: int, source_pos: int
) -> int:
    """Return the first index in ``text``, from ``text_pos`` on, where it differs from ``source`` or either ends."""
    offset = source_pos - text_pos
    end = min(len(text), len(source) - offset)
    while text_pos < end and text[text_pos] == source[text_pos + offset]:
        text_pos += 1
    return text_pos
