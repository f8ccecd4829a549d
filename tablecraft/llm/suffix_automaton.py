"""A generalised suffix automaton (Blumer et al., 1987) over the words of benchmark items."""

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from tablecraft.llm.words import NOT_ALPHANUMERIC, Words

ROOT = 0


class Match(NamedTuple):
    """An occurrence of ``window`` at words ``[start, end)``, ending a ``length``-word overlap with an item."""

    start: int
    end: int
    window: int
    length: int


def normalized_words(texts: Sequence[bytes]) -> Words:
    """Tokenize texts into runs of ASCII alphanumeric and non-ASCII characters, lowercasing only A-Z."""
    return Words(texts, NOT_ALPHANUMERIC, lower_case=True)


class SuffixAutomaton:
    """Matches any contiguous word sequence from any item and tracks which sequences are windows.

    A window is ``window_size`` consecutive words of an item, or the whole item if it is shorter. Once built,
    the automaton is stored in flat arrays that take about 70 bytes per input word.
    """

    def __init__(self, items: Sequence[bytes], window_size: int):
        words = normalized_words(items)
        dict_encoded = words.array().dictionary_encode()
        self._vocabulary = dict_encoded.dictionary
        tokens = dict_encoded.indices.to_numpy().astype(np.int64)
        self._neighbours = pc.unique(tokens[:-1] << 32 | tokens[1:])
        sequences = [tokens[start:end].tolist() for start, end in pairwise(words.first)]

        edges, self._link, self._length = _build_automaton(sequences)
        self._edge_bounds = _counts_to_offsets(map(len, edges))
        self._edge_tokens = array(
            "i", (token for state in edges for token in sorted(state))
        )
        self._edge_targets = array(
            "i", (state[token] for state in edges for token in sorted(state))
        )
        self._mark_windows(sequences, edges, window_size)

    def matches(self, words: Words) -> Iterator[Match]:
        """Yield every occurrence of a window in ``words``, ordered by end position."""
        tokens = (
            pc.index_in(words.array(), self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        for start, end in self._promising_runs(tokens, words.first):
            state, length = ROOT, 0
            for position, token in enumerate(tokens[start:end].tolist(), start + 1):
                state, length = self._advance(state, length, token)
                suffix = self._nearest_marked[state]
                while suffix != ROOT:
                    for window in range(
                        self._window_bounds[suffix], self._window_bounds[suffix + 1]
                    ):
                        if self._window_widths[window] <= length:
                            yield Match(
                                position - self._window_widths[window],
                                position,
                                window,
                                length,
                            )
                    suffix = self._nearest_marked[self._link[suffix]]

    def items_of(self, window: int) -> Sequence[int]:
        """Return the indices of the items that contain this window."""
        return self._items[self._item_bounds[window] : self._item_bounds[window + 1]]

    def _advance(self, state: int, length: int, token: int) -> tuple[int, int]:
        """Extend the longest match by an in-vocabulary token, following suffix links until an edge matches."""
        while True:
            lo = self._edge_bounds[state]
            hi = self._edge_bounds[state + 1]
            edge = bisect_left(self._edge_tokens, token, lo, hi)
            if edge < hi and self._edge_tokens[edge] == token:
                return self._edge_targets[edge], length + 1
            state = self._link[state]
            length = self._length[state]

    def _promising_runs(
        self, tokens: np.ndarray, text_offsets: np.ndarray
    ) -> Iterable[tuple[int, int]]:
        """Return the candidate ``(start, end)`` token ranges to scan with the automaton.

        No match can span a bigram that is absent from all items, so the tokens are split there into short
        runs. Most are skipped because they are too short for any window starting with one of their words.
        """
        is_boundary = np.ones(len(tokens) + 1, bool)
        bigram_starts = np.flatnonzero((tokens[:-1] | tokens[1:]) >= 0)
        bigrams = tokens[bigram_starts] << 32 | tokens[bigram_starts + 1]
        is_boundary[bigram_starts + 1] = ~pc.is_in(bigrams, self._neighbours).to_numpy(
            zero_copy_only=False
        )
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(tokens))
        runs = np.unique(
            np.searchsorted(
                bounds,
                np.flatnonzero(remaining >= self._narrowest_from[tokens]),
                "right",
            )
        )
        return zip(bounds[runs - 1].tolist(), bounds[runs].tolist())

    def _mark_windows(
        self, sequences: list[list[int]], edges: list[dict[int, int]], window_size: int
    ) -> None:
        """Build an inverted index from each window, keyed by state and width, to the items that contain it."""
        items_by_window: dict[tuple[int, int], list[int]] = defaultdict(list)
        # The last entry is a sentinel for out-of-vocabulary words.
        self._narrowest_from = np.full(
            len(self._vocabulary) + 1, np.iinfo(np.int64).max
        )
        for item_idx, sequence in enumerate(sequences):
            state, width = ROOT, min(window_size, len(sequence))
            np.minimum.at(
                self._narrowest_from, sequence[: len(sequence) - width + 1], width
            )
            for prefix_length, token in enumerate(sequence, 1):
                state = edges[state][token]
                while self._length[self._link[state]] >= width:
                    state = self._link[state]
                if prefix_length >= width and items_by_window[state, width][-1:] != [
                    item_idx
                ]:
                    items_by_window[state, width].append(item_idx)

        windows = sorted(items_by_window)
        window_counts = np.bincount(
            array("i", (state for state, _ in windows)), minlength=len(edges)
        ).tolist()
        self._window_bounds = _counts_to_offsets(window_counts)
        self._window_widths = array("i", (width for _, width in windows))
        self._item_bounds = _counts_to_offsets(
            len(items_by_window[window]) for window in windows
        )
        self._items = array("i", chain.from_iterable(map(items_by_window.get, windows)))
        self._nearest_marked = array("i", [ROOT]) * len(edges)
        for state in sorted(range(1, len(edges)), key=self._length.__getitem__):
            self._nearest_marked[state] = (
                state
                if window_counts[state]
                else self._nearest_marked[self._link[state]]
            )


def _counts_to_offsets(counts: Iterable[int]) -> array:
    return array("i", accumulate(counts, initial=0))


def _build_automaton(
    sequences: list[list[int]],
) -> tuple[list[dict[int, int]], array, array]:
    """Build the automaton and return each state's edges, suffix link and longest string length."""
    edges: list[dict[int, int]] = [{}]
    link, length = array("i", [-1]), array("i", [0])

    def add_state(
        state_edges: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        edges.append(state_edges)
        link.append(suffix_link)
        length.append(max_length)
        return len(edges) - 1

    def get_or_clone_successor(state: int, token: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``token``, cloning one if needed."""
        target = edges[state][token]
        if length[target] == length[state] + 1:
            return target
        link[target] = clone = add_state(
            dict(edges[target]), link[target], length[state] + 1
        )
        while state >= 0 and edges[state].get(token) == target:
            edges[state][token] = clone
            state = link[state]
        return clone

    for sequence in sequences:
        last = ROOT
        for token in sequence:
            if token in edges[last]:
                last = get_or_clone_successor(last, token)
                continue
            state, last = last, add_state({}, ROOT, length[last] + 1)
            while state >= 0 and token not in edges[state]:
                edges[state][token] = last
                state = link[state]
            if state >= 0:
                link[last] = get_or_clone_successor(state, token)
    return edges, link, length
