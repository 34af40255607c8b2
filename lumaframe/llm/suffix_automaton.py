"""A generalised suffix automaton (Blumer et al. 1987) for matching windows of indexed sequences."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from lumaframe.llm.words import sizes_to_offsets

ROOT = 0


class SuffixAutomaton(NamedTuple):
    """Accepts every substring of the indexed sequences. Its flat arrays can be memory-mapped.

    The transitions of state ``s`` start at ``move_bounds[s]`` and are sorted by symbol; its
    windows start at ``window_bounds[s]``. The indices of the sequences containing window ``w``
    start at ``source_bounds[w]`` in ``sources``. ``nearest`` is the first state with a window
    along the suffix links, or the root if there is none.
    """

    link: np.ndarray
    depth: np.ndarray
    nearest: np.ndarray
    move_bounds: np.ndarray
    move_symbols: np.ndarray
    move_targets: np.ndarray
    window_bounds: np.ndarray
    window_lengths: np.ndarray
    source_bounds: np.ndarray
    sources: np.ndarray

    @classmethod
    def of(
        cls, sequences: Sequence[Sequence[int]], window_sizes: Sequence[int]
    ) -> SuffixAutomaton:
        """Build an automaton matching any ``window_sizes[i]``-symbol window of sequence ``i``."""
        builder = _AutomatonBuilder(sequences)
        transitions = (
            edge for edges in builder.moves for edge in sorted(edges.items())
        )
        symbols, targets = np.fromiter(transitions, (np.int32, 2)).T
        outputs = (
            (state, window_size, sequence_id)
            for sequence_id, (sequence, window_size) in enumerate(
                zip(sequences, window_sizes)
            )
            for state in builder.window_states(sequence, window_size)
        )
        outputs = np.unique(np.fromiter(outputs, (np.int32, 3)), axis=0)
        windows, n_sources = np.unique(outputs[:, :2], axis=0, return_counts=True)
        n_windows = np.bincount(windows[:, 0], minlength=len(builder.link))

        nearest = [ROOT] * len(builder.link)
        for state in sorted(range(1, len(builder.link)), key=builder.depth.__getitem__):
            nearest[state] = state if n_windows[state] else nearest[builder.link[state]]
        arrays = [builder.link, builder.depth, nearest]
        arrays += (
            sizes_to_offsets([len(edges) for edges in builder.moves]),
            symbols,
            targets,
        )
        arrays += (
            sizes_to_offsets(n_windows),
            windows[:, 1],
            sizes_to_offsets(n_sources),
            outputs[:, 2],
        )
        return cls(*(np.ascontiguousarray(array, np.int32) for array in arrays))

    def hits(self, symbols: Iterable[int]) -> Iterator[tuple[int, int, int, list[int]]]:
        """Scan ``symbols`` and yield every window match, ordered by end position.

        Each match is a tuple of its start, its end, the length of the longest match ending there,
        and the indices of the sequences that contain the window.
        """
        # Scalar indexing is several times faster on a memoryview than on a NumPy array.
        view = self._make(map(memoryview, self))
        state, match_length = ROOT, 0
        for end, symbol in enumerate(symbols, 1):
            while (target := view._move(state, symbol)) == ROOT and state != ROOT:
                state = view.link[state]
                match_length = view.depth[state]
            state = target
            match_length = 0 if target == ROOT else match_length + 1
            suffix = view.nearest[state]
            while suffix != ROOT:
                for window in range(
                    view.window_bounds[suffix], view.window_bounds[suffix + 1]
                ):
                    if (length := view.window_lengths[window]) <= match_length:
                        lo, hi = view.source_bounds[window : window + 2]
                        yield end - length, end, match_length, view.sources[
                            lo:hi
                        ].tolist()
                suffix = view.nearest[view.link[suffix]]

    def _move(self, state: int, symbol: int) -> int:
        """Return the transition target from ``state`` on ``symbol``, or the root if none exists."""
        end = self.move_bounds[state + 1]
        idx = bisect_left(self.move_symbols, symbol, self.move_bounds[state], end)
        return (
            self.move_targets[idx]
            if idx < end and self.move_symbols[idx] == symbol
            else ROOT
        )


class _AutomatonBuilder:
    """Builds the automaton incrementally, with a dictionary of transitions per state."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.depth = [0]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

    def window_states(self, sequence: Sequence[int], window_size: int) -> Iterator[int]:
        """Yield the state of each substring of length ``window_size`` in an indexed sequence."""
        state = ROOT
        for end, symbol in enumerate(sequence, 1):
            state = self.moves[state][symbol]
            while self.depth[self.link[state]] >= window_size:
                state = self.link[state]
            if end >= window_size:
                yield state

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.moves[last]:
            return self._solid_target(last, symbol)
        state = self._add({}, ROOT, self.depth[last] + 1)
        while last >= 0 and symbol not in self.moves[last]:
            self.moves[last][symbol] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._solid_target(last, symbol)
        return state

    def _solid_target(self, state: int, symbol: int) -> int:
        """Return the target for ``symbol``, cloning it if it also represents longer strings."""
        target = self.moves[state][symbol]
        if self.depth[target] == self.depth[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.link[target], self.depth[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add(self, transitions: dict[int, int], link: int, depth: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.depth.append(depth)
        return len(self.link) - 1
