"""Generalized suffix automaton that indexes all substrings of token sequences in linear space."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Automaton whose states group substrings with the same end positions (Blumer et al., 1985).

    Attributes:
        moves: Transitions from token to next state, for each state. State 0 is the empty string.
        longest: Length of the longest substring in each state.
        link: Suffix link of each state, pointing to the state of its longest suffix with more end
            positions; -1 for state 0.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.longest = [0]
        self.link = [-1]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

    def matching_statistics(
        self, tokens: Iterable[int], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` for the longest match ending at each token.

        End offsets are exclusive. Matches shorter than ``min_length`` are skipped.
        """
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        state = length = 0
        for end, token in enumerate(tokens, 1):
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if state := transitions[state].get(token, 0):
                length += 1
                if length >= min_length:
                    yield end, length, state

    def suffix_state(self, state: int, length: int) -> int:
        """Return the state for the last ``length`` (>= 1) tokens of a substring in ``state``."""
        while self.longest[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exact_target(last, token)
        new_state = self._add({}, self.longest[last] + 1, 0)
        while last >= 0 and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exact_target(last, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Return the transition's target state, cloning it if it also holds longer substrings."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.longest[state] + 1, self.link[target]
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add(
        self, transitions: dict[int, int], max_length: int, suffix_link: int
    ) -> int:
        self.moves.append(transitions)
        self.longest.append(max_length)
        self.link.append(suffix_link)
        return len(self.moves) - 1
