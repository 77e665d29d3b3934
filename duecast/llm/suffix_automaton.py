"""A generalised suffix automaton that recognises every substring of a set of sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """An automaton in which each state represents the substrings with the same end positions.

    ``length[state]`` is the length of the longest such substring. ``link[state]`` is the suffix
    link: the state of the longest suffix that also occurs elsewhere. ``ends[state]`` lists the end
    positions as (sequence index, end offset).
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for sequence_index, sequence in enumerate(sequences):
            for position, state, _ in self.matching_statistics(enumerate(sequence)):
                while state:
                    self.ends[state].append((sequence_index, position + 1))
                    state = self.link[state]

    def matching_statistics(
        self, stream: Iterable[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (position, state, length) for the longest match ending at each (position, symbol).

        A gap in the stream's positions resets the match.
        """
        transitions, suffix_links = self.moves, self.link
        state = length = next_position = 0
        for position, symbol in stream:
            if position != next_position:
                state = length = 0
            while state and symbol not in transitions[state]:
                state = suffix_links[state]
                length = self.length[state]
            state = transitions[state].get(symbol, 0)
            length = length + 1 if state else 0
            next_position = position + 1
            yield position, state, length

    def occurrences(
        self, state: int, length: int, shortest: int
    ) -> dict[tuple[int, int], int]:
        """Find occurrences of a match's suffixes that are at least ``shortest`` symbols long.

        Returns a mapping from each end position to the length of the longest suffix ending there.
        """
        match_lengths: dict[tuple[int, int], int] = {}
        while length >= shortest:
            for end_position in self.ends[state]:
                match_lengths.setdefault(end_position, length)
            state = self.link[state]
            length = self.length[state]
        return match_lengths

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.moves[last]:
            return self._exact_successor(last, symbol)
        new_state = self._add_state(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the successor of length ``length[state] + 1``, cloning the target if longer."""
        target = self.moves[state][symbol]
        length = self.length[state] + 1
        if self.length[target] == length:
            return target
        clone = self._add_state(length, self.link[target], dict(self.moves[target]))
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.length.append(length)
        self.link.append(suffix_link)
        self.moves.append(transitions)
        return len(self.moves) - 1
