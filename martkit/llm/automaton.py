"""Suffix automaton: a compact state machine that matches exactly the substrings of its inputs."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """A generalised suffix automaton with at most two states per input symbol.

    A state represents substrings with the same end positions. ``lengths[state]`` is the length of
    the longest, and the suffix link ``links[state]`` points to the state of their longest suffix
    that also ends at other positions.
    """

    def __init__(self) -> None:
        self.edges: list[dict[Hashable, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]

    def add(self, sequence: Iterable[Hashable]) -> list[int]:
        """Add a sequence and return, for each prefix, the state whose longest string is that prefix."""
        states = [ROOT]
        for symbol in sequence:
            states.append(self._extend(states[-1], symbol))
        return states[1:]

    def longest_matches(
        self, sequence: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol."""
        edges = self.edges
        links = self.links
        lengths = self.lengths
        state, length = ROOT, 0
        for symbol in sequence:
            while state != ROOT and symbol not in edges[state]:
                state = links[state]
                length = lengths[state]
            if symbol in edges[state]:
                state, length = edges[state][symbol], length + 1
            yield state, length

    def _extend(self, state: int, symbol: Hashable) -> int:
        if symbol in self.edges[state]:
            return self._one_longer(state, symbol)
        new_state = self._new_state(self.lengths[state] + 1, {}, ROOT)
        while state >= ROOT and symbol not in self.edges[state]:
            self.edges[state][symbol] = new_state
            state = self.links[state]
        if state >= ROOT:
            self.links[new_state] = self._one_longer(state, symbol)
        return new_state

    def _one_longer(self, state: int, symbol: Hashable) -> int:
        """Follow a transition, cloning the target state if it also represents longer strings."""
        target = self.edges[state][symbol]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._new_state(length, dict(self.edges[target]), self.links[target])
        self.links[target] = clone
        while state >= ROOT and self.edges[state].get(symbol) == target:
            self.edges[state][symbol] = clone
            state = self.links[state]
        return clone

    def _new_state(self, length: int, edges: dict[Hashable, int], link: int) -> int:
        self.lengths.append(length)
        self.edges.append(edges)
        self.links.append(link)
        return len(self.links) - 1
