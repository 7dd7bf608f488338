"""A word-level suffix automaton that tracks where each substring's first occurrence ends."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Per-state transitions, suffix link, longest substring length and first end position.

    Positions can be any integers that increase by one per word within a passage.
    """

    edges: list[dict[bytes, int]]
    links: list[int]
    longest: list[int]
    first_end: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, Sequence[bytes]]]) -> "SuffixAutomaton":
        """Build online (Blumer et al., 1985) from (position, words) pairs sorted by position."""
        edges = [{}]
        links = [-1]
        longest = [0]
        first_end = [0]
        last = 0
        for start, words in passages:
            # The empty word is a sentinel. No text contains it, so matches cannot span passages.
            for position, word in enumerate([*words, b""], start):
                state, last = last, len(edges)
                edges.append({})
                links.append(0)
                longest.append(longest[state] + 1)
                first_end.append(position)
                while (
                    state >= 0
                    and (next_state := edges[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state < 0:
                    continue
                if longest[next_state] == longest[state] + 1:
                    links[last] = next_state
                    continue
                clone = len(edges)
                edges.append(edges[next_state].copy())
                links.append(links[next_state])
                longest.append(longest[state] + 1)
                first_end.append(first_end[next_state])
                links[next_state] = links[last] = clone
                while state >= 0 and edges[state][word] == next_state:
                    edges[state][word] = clone
                    state = links[state]
        return cls(edges, links, longest, first_end)

    def matching_statistics(self, start: int, words: Sequence[bytes]) -> list[int]:
        """Return the length of the longest substring ending at each word that also ends earlier."""
        edges, links, longest, first_end = self
        lengths, state, length = [], 0, 0
        for position, word in enumerate(words, start):
            while True:
                next_state = edges[state].get(word)
                if next_state and first_end[next_state] < position:
                    state, length = next_state, length + 1
                    break
                if not state:
                    break
                state = links[state]
                length = longest[state]
            lengths.append(length)
        return lengths


def maximal_spans(lengths: Sequence[int], min_length: int) -> Iterator[tuple[int, int]]:
    """Yield the right-maximal spans of at least `min_length` words from matching statistics."""
    for stop, (length, next_length) in enumerate(zip(lengths, [*lengths[1:], 0]), 1):
        if next_length <= length >= min_length:
            yield stop - length, stop
