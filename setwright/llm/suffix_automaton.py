"""A generalized suffix automaton over multiple token sequences (Blumer et al., 1985 and 1987)."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognizes every substring of the given token sequences, using at most two states per token.

    A state represents substrings with the same set of end positions. ``_longest`` is the length of its longest
    substring, and ``_link`` is its suffix link: the state of the longest suffix with a larger set of end positions.
    """

    def __init__(self, sequences: Sequence[Sequence[int]], min_length: int):
        self._min_length = min_length
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)
        self._ends: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for sequence_index, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._moves[state][token]
                for suffix in self._long_suffixes(state):
                    self._ends[suffix].append((sequence_index, end))

    def matching_statistics(
        self, tokens: Iterable[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (position, state, length) for the longest match ending at each (position, token) of a stream.

        Matches below the minimum length are omitted. A skipped position is treated as a token found in no sequence.
        """
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        state = length = expected_position = 0
        for position, token in tokens:
            if position != expected_position:
                state = length = 0
            expected_position = position + 1
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(token, 0)
            length = length + 1 if state else 0
            if length >= self._min_length:
                yield position, state, length

    def occurrences(self, state: int, length: int) -> dict[tuple[int, int], int]:
        """Map (sequence index, end) to the length of the match's longest suffix there, if at least ``min_length``."""
        match_lengths: dict[tuple[int, int], int] = {}
        for suffix in self._long_suffixes(state):
            for occurrence in self._ends[suffix]:
                match_lengths.setdefault(occurrence, min(length, self._longest[suffix]))
        return match_lengths

    def _long_suffixes(self, state: int) -> Iterator[int]:
        while state and self._longest[state] >= self._min_length:
            yield state
            state = self._link[state]

    def _extend(self, state: int, token: int) -> int:
        if token in self._moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state(self._longest[state] + 1, 0, {})
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            self._longest[state] + 1, self._link[target], dict(self._moves[target])
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        self._moves.append(transitions)
        return len(self._moves) - 1
