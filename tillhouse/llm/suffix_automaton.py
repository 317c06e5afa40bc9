"""A generalised suffix automaton that accepts every substring of multiple sequences."""

from collections.abc import Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """Suffix automaton built online, following Blumer et al. (1985), with fewer than two states per token.

    Each state represents the substrings with the same set of end positions. They are suffixes of one another: the
    longest has ``length[state]`` tokens, and its longest suffix outside the state belongs to ``link[state]``.
    """

    def __init__(self, sequences: Iterable[list[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self.link: list[int] = [-1]
        self.length: list[int] = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def shortest_first(self) -> list[int]:
        """Return the non-root states sorted by length, so each comes after its suffix link target."""
        return sorted(range(1, len(self.length)), key=self.length.__getitem__)

    def stream(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        transitions = self._moves
        link = self.link
        length = self.length
        state, match_length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = link[state]
                match_length = length[state]
            if token in transitions[state]:
                state = transitions[state][token]
                match_length = match_length + 1
            yield state, match_length

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self._moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _extend(self, last_state: int, token: int) -> int:
        if token in self._moves[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add_state(self.length[last_state] + 1, ROOT, {})
        state = last_state
        while state >= ROOT and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self.link[state]
        if state >= ROOT:
            self.link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning if necessary."""
        target = self._moves[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            self.length[state] + 1, self.link[target], dict(self._moves[target])
        )
        self.link[target] = clone
        while state >= ROOT and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self.link[state]
        return clone
