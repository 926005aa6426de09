"""A suffix automaton over word sequences that counts how often each part occurs."""

from __future__ import annotations

import numpy as np


class SuffixAutomaton:
    """All parts of a set of sequences, each sequence standing for ``weight`` copies of itself.

    Every state stands for parts that end at the same places; ``count`` is the
    number of those places over all copies.
    """

    def __init__(self, sequences: list[list[int]], weights: list[int]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]
        for sequence, weight in zip(sequences, weights):
            last = 0
            for word in sequence:
                last = self._extend(last, word)
                self.count[last] += weight
        for state in np.argsort(-np.array(self.length), kind="stable")[:-1].tolist():
            self.count[self.link[state]] += self.count[state]

    def _add(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.count.append(0)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the shorter parts of ``target`` that are reached from ``state`` a state of their own."""
        copy = self._add(self.length[state] + 1, self.next[target].copy(), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        moves, length = self.next, self.length
        known = moves[last].get(word)
        if known is not None:
            return known if length[known] == length[last] + 1 else self._split(last, word, known)
        new, state = self._add(length[last] + 1, {}, 0), last
        while state >= 0 and word not in moves[state]:
            moves[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = moves[state][word]
            self.link[new] = target if length[target] == length[state] + 1 else self._split(state, word, target)
        return new

    def repeated_windows(self, sequence: list[int], size: int) -> list[bool]:
        """For each run of ``size`` words of a known sequence, whether it occurs more than once in all."""
        state, found = 0, []
        for at, word in enumerate(sequence, 1):
            state = self.next[state][word]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if at >= size:
                found.append(self.count[state] > 1)
        return found
