"""Generalised suffix automaton over multiple word sequences (Blumer et al., 1987)."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple

_ROOT, _NO_STATE = 0, -1


class SuffixAutomaton(NamedTuple):
    """Recognises every word-level substring of its texts, using at most two states per word.

    A state represents the substrings that share the same end positions. Per state, ``edges`` holds
    the transitions by next word, ``link`` the suffix link, ``length`` the length of the longest
    substring, and ``earliest`` the first document that contains its substrings.
    """

    edges: list[dict[Hashable, int]]
    link: list[int]
    length: list[int]
    earliest: list[int]

    @classmethod
    def of(cls, texts: Iterable[tuple[int, Sequence[Hashable]]]) -> SuffixAutomaton:
        """Build an automaton from ``(doc_no, words)`` pairs in linear time."""
        automaton = cls([{}], [_NO_STATE], [0], [0])
        for doc_no, words in sorted(texts, key=itemgetter(0)):
            automaton._add(doc_no, words)
        return automaton

    def matching_statistics(self, words: Sequence[Hashable], before: int) -> list[int]:
        """Return the length of the longest match ending at each word.

        Only documents numbered below ``before`` are matched against.
        """
        edges, link, length, earliest = self
        state, match_length, match_lengths = _ROOT, 0, []
        for word in words:
            while True:
                target = edges[state].get(word)
                if target is not None and earliest[target] < before:
                    state, match_length = target, match_length + 1
                    break
                if state == _ROOT:
                    break
                state = link[state]
                match_length = length[state]
            match_lengths.append(match_length)
        return match_lengths

    def maximal_matches(
        self, words: Sequence[Hashable], before: int, shortest: int
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(start, end)`` for each maximal match of at least ``shortest`` words."""
        match_lengths = [*self.matching_statistics(words, before), 0]
        for end in range(shortest, len(match_lengths)):
            if match_lengths[end] <= match_lengths[end - 1] >= shortest:
                yield end - match_lengths[end - 1], end

    def _add(self, doc_no: int, words: Sequence[Hashable]) -> None:
        """Add a document. Documents arrive in ascending order, so ``earliest`` needs no update."""
        edges, link, length, earliest = self
        last = _ROOT
        for word in words:
            if word in edges[last]:
                last = self._exact_target(last, word)
                continue
            state, new_state = last, len(edges)
            edges.append({})
            link.append(_ROOT)
            length.append(length[last] + 1)
            earliest.append(doc_no)
            while state != _NO_STATE and word not in edges[state]:
                edges[state][word] = new_state
                state = link[state]
            if state != _NO_STATE:
                link[new_state] = self._exact_target(state, word)
            last = new_state

    def _exact_target(self, state: int, word: Hashable) -> int:
        """Return a transition's target state, cloning it if it also holds longer substrings."""
        edges, link, length, earliest = self
        target, clone = edges[state][word], len(edges)
        if length[target] == length[state] + 1:
            return target
        edges.append(edges[target].copy())
        link.append(link[target])
        length.append(length[state] + 1)
        earliest.append(earliest[target])
        link[target] = clone
        while state != _NO_STATE and edges[state].get(word) == target:
            edges[state][word] = clone
            state = link[state]
        return clone
