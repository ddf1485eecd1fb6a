"""A word-level generalised suffix automaton that recognises every n-gram of every benchmark item."""

from __future__ import annotations

import sys
from collections.abc import Hashable, Iterator, Sequence

Passage = tuple[Hashable, Sequence[bytes]]


class WindowAutomaton:
    """Matches windows of benchmark items in a stream of words, in amortised constant time per word.

    A window is ``width`` consecutive words of an item, or all words of a shorter item. Each state represents the
    n-grams that share the same end positions in the items. These are all suffixes of the state's longest n-gram,
    and its suffix link points to the state of the next shorter suffix.
    """

    def __init__(self, passages: Sequence[Passage], width: int):
        self._moves: list[dict[bytes, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for _, words in passages:
            state = 0
            for word in words:
                state = self._extend(state, word)

        self._windows: dict[int, dict[int, set]] = {}
        for item_id, words in passages:
            self._mark_windows(item_id, words, min(width, len(words)))

        # For each suffix link chain, precompute the nearest state with a window and the minimum window size.
        self._marked = [0] * len(self._link)
        self._shortest = [sys.maxsize] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            parent = self._link[state]
            self._marked[state] = (
                state if state in self._windows else self._marked[parent]
            )
            self._shortest[state] = min(
                [self._shortest[parent], *self._windows.get(state, ())]
            )

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield (words consumed, state, longest match length) at each position where a window ends."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        min_sizes = self._shortest
        vocabulary = transitions[0]
        state = match_length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = match_length = 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state = transitions[state][word]
            match_length += 1
            if match_length >= min_sizes[state]:
                yield end, state, match_length

    def windows(self, state: int, match_length: int) -> Iterator[tuple[int, set]]:
        """Yield the size and item ids of each window that is a suffix of the given match."""
        state = self._marked[state]
        while state:
            yield from (
                (size, item_ids)
                for size, item_ids in self._windows[state].items()
                if size <= match_length
            )
            state = self._marked[self._link[state]]

    def _extend(self, last_state: int, word: bytes) -> int:
        """Extend the longest n-gram of ``last_state`` with ``word``, and return the resulting state."""
        if word in self._moves[last_state]:
            return self._exact_target(last_state, word)
        new_state = self._add_state({}, 0, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._link) - 1

    def _mark_windows(
        self, item_id: Hashable, words: Sequence[bytes], window_size: int
    ) -> None:
        state = 0
        for end, word in enumerate(words, 1):
            state = self._moves[state][word]
            while self._longest[self._link[state]] >= window_size:
                state = self._link[state]
            if end >= window_size:
                self._windows.setdefault(state, {}).setdefault(window_size, set()).add(
                    item_id
                )
