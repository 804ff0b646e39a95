"""A generalised suffix automaton over word ids that maps windows to the items containing them."""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

ROOT = 0


class SuffixAutomaton:
    """Automaton that accepts every contiguous word sequence of any item (Blumer et al., 1987).

    A window is an n-gram of ``window`` words, or the entire item if it is shorter. The built
    automaton is stored in flat arrays and uses about fifty bytes per input word.
    """

    def __init__(self, items: Sequence[Sequence[int]], window: int):
        self._link = array("i", [ROOT])
        self._length = array("i", [0])
        transitions: list[dict[int, int]] = [{}]
        for words in items:
            state = ROOT
            for word in words:
                state = self._extend(transitions, state, word)
        self._first_move = array("i", accumulate(map(len, transitions), initial=0))
        self._words = array(
            "i", (word for edges in transitions for word in sorted(edges))
        )
        self._targets = array(
            "i", (edges[word] for edges in transitions for word in sorted(edges))
        )
        self._mark_windows(items, window)

    def stream(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and the length of the longest match ending at each word."""
        edge_offsets = self._first_move
        labels = self._words
        suffix_links = self._link
        state = match_length = 0
        for word in words:
            while True:
                end = edge_offsets[state + 1]
                edge = bisect_left(labels, word, edge_offsets[state], end)
                if edge < end and labels[edge] == word:
                    state = self._targets[edge]
                    match_length = match_length + 1
                    break
                if state == ROOT:
                    break
                state = suffix_links[state]
                match_length = self._length[state]
            yield state, match_length

    def find(self, words: Iterable[int]) -> tuple[list[tuple[int, int]], set[int], int]:
        """Return matched window spans, their items, and the longest match length at any of them."""
        spans, matched_states, longest = [], set(), 0
        nearest_marked = self._nearest_marked
        mark_offsets = self._first_mark
        for end, (state, match_length) in enumerate(self.stream(words), 1):
            state = nearest_marked[state]
            while state != ROOT:
                size = self._mark_sizes[mark_offsets[state]]
                if size <= match_length:
                    spans.append((end - size, end))
                    matched_states.add(state)
                    longest = max(longest, match_length)
                state = nearest_marked[self._link[state]]
        item_ids = (
            self._mark_items[mark_offsets[state] : mark_offsets[state + 1]]
            for state in matched_states
        )
        return spans, set().union(*item_ids), longest

    def _extend(
        self, transitions: list[dict[int, int]], last_state: int, word: int
    ) -> int:
        if word in transitions[last_state]:
            return self._exact_target(transitions, last_state, word)
        new_state = self._add_state(transitions, {}, self._length[last_state] + 1, ROOT)
        state = last_state
        while word not in transitions[state]:
            transitions[state][word] = new_state
            if state == ROOT:
                return new_state
            state = self._link[state]
        self._link[new_state] = self._exact_target(transitions, state, word)
        return new_state

    def _exact_target(
        self, transitions: list[dict[int, int]], state: int, word: int
    ) -> int:
        """Return the target for ``word``, cloning it unless it is one longer than ``state``."""
        target = transitions[state][word]
        length = self._length[state] + 1
        if self._length[target] == length:
            return target
        clone = self._add_state(
            transitions, dict(transitions[target]), length, self._link[target]
        )
        self._link[target] = clone
        while transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: list, edges: dict[int, int], length: int, link: int
    ) -> int:
        transitions.append(edges)
        self._length.append(length)
        self._link.append(link)
        return len(transitions) - 1

    def _mark_windows(self, items: Sequence[Sequence[int]], window: int) -> None:
        """Record each window at its state. An entire item is the longest sequence of its state,
        so all windows of a state have the same size."""
        num_states = len(self._link)
        states_by_length = sorted(range(1, num_states), key=self._length.__getitem__)
        window_states = list(range(num_states))
        for state in states_by_length:
            if self._length[self._link[state]] >= window:
                window_states[state] = window_states[self._link[state]]
        marks = sorted(
            {
                (window_states[state], item_id, min(match_length, window))
                for item_id, words in enumerate(items)
                for state, match_length in self.stream(words)
                if match_length >= min(len(words), window)
            }
        )
        counts = [0] * num_states
        for state, _, _ in marks:
            counts[state] += 1
        self._first_mark = array("i", accumulate(counts, initial=0))
        self._mark_items = array("i", (item_id for _, item_id, _ in marks))
        self._mark_sizes = array("i", (size for _, _, size in marks))
        self._nearest_marked = nearest_marked = array("i", [ROOT]) * num_states
        for state in states_by_length:
            nearest_marked[state] = (
                state if counts[state] else nearest_marked[self._link[state]]
            )
