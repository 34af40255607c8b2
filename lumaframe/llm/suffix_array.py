"""Find substrings repeated across a host's pages using a suffix array of their tokens."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lumaframe.llm.words import offsets_to_segment_ids

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


def suffix_array(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes by their first ``depth`` symbols using prefix doubling.

    Returns the start positions in sorted order and an interval id for each. Suffixes in the same
    interval share a common prefix of at least ``depth`` symbols.
    """
    ranks = symbols.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        next_ranks = np.pad(ranks, (0, step))[step:]
        keys = ranks * (ranks.max(initial=0) + 1) + next_ranks
        starts = np.argsort(keys)
        interval_ids = np.cumsum(np.diff(keys[starts], prepend=-1) != 0)
        prefix_length += step
        if prefix_length >= depth:
            return starts, interval_ids
        ranks[starts] = interval_ids


def token_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range in ``data``, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=[1])
    hashes = (ends - starts).astype(np.uint64) * _HASH_MULTIPLIER
    pending = np.arange(len(starts))
    while len(pending):
        remaining = ends - starts
        hashes[pending] = _combine_hashes(
            hashes[pending], uint64_view[starts] & _BYTE_MASKS[np.minimum(remaining, 8)]
        )
        unfinished = np.flatnonzero(remaining > 8)
        pending = pending[unfinished]
        starts = starts[unfinished] + 8
        ends = ends[unfinished]
    return hashes


@dataclass(frozen=True)
class TokenStream:
    """The concatenated ``tokens`` of several pages, and their substrings of ``length`` tokens.

    Pages start at ``bounds``. Substrings never cross a page boundary, and a longer repeat appears
    as a run of overlapping substrings. Each substring is identified by a 64-bit hash of its token
    hashes, which is stable across streams.
    """

    tokens: np.ndarray
    bounds: np.ndarray
    length: int

    def anchors(self) -> np.ndarray:
        """Return the anchor (minimizer) of every substring occurrence.

        The anchor is the smaller of the substring's hashes without its first or its last token.
        Equal substrings have equal anchors, and about a third of adjacent substrings share one.
        """
        return self._hashes[1][self._fits]

    def count_substrings(self, page_mask: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each distinct substring's hash, anchor and page count within ``page_mask``."""
        symbols = pa.array(self.tokens).dictionary_encode().indices.to_numpy()
        starts, interval_ids = suffix_array(symbols, self.length)
        is_valid = self._fits[starts]
        starts, interval_ids = starts[is_valid], interval_ids[is_valid]
        interval_starts = np.flatnonzero(np.diff(interval_ids, prepend=0))
        pair_keys = np.sort(
            interval_ids * len(page_mask) + self._page[starts], kind="stable"
        )
        is_counted = (np.diff(pair_keys, prepend=-1) != 0) & page_mask[
            pair_keys % len(page_mask)
        ]
        support = np.add.reduceat(is_counted, interval_starts, dtype=np.int64)
        return *(hashes[starts[interval_starts]] for hashes in self._hashes), support

    def count_listed(
        self, substrings: np.ndarray, page_mask: np.ndarray, salts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the pages in ``page_mask`` that contain each of ``substrings``, grouped by salt.

        ``salts`` has one value per token. An occurrence is keyed by its hash XOR the salt of its
        first token.
        """
        starts = np.flatnonzero(
            (self._places_in(substrings, 0) >= 0) & page_mask[self._page]
        )
        salted_hashes, inverse = np.unique(
            (self._substrings ^ salts)[starts], return_inverse=True
        )
        pair_keys = np.unique(inverse * len(page_mask) + self._page[starts])
        return salted_hashes, np.bincount(pair_keys // len(page_mask))

    def look_up(
        self, substrings: np.ndarray, values: np.ndarray, salts: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return the value of the substring starting at each token, or 0 if it is not found."""
        return np.append(values, 0)[self._places_in(substrings, salts)]

    def spread(self, start_values: np.ndarray) -> np.ndarray:
        """Return, for each token, the maximum value among the substrings that cover it."""
        max_values = start_values.copy()
        for lag in range(1, self.length):
            np.maximum(max_values[lag:], start_values[:-lag], out=max_values[lag:])
        return max_values

    def _places_in(self, substrings: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
        indices = pc.index_in(pa.array(self._substrings ^ salts), pa.array(substrings))
        return np.where(self._fits, indices.fill_null(-1).to_numpy(), -1)

    @cached_property
    def _page(self) -> np.ndarray:
        return offsets_to_segment_ids(self.bounds)

    @cached_property
    def _fits(self) -> np.ndarray:
        is_valid_start = np.ones(len(self.tokens) + self.length, bool)
        is_valid_start[self.bounds[1:, None] - np.arange(1, self.length)] = False
        return is_valid_start[: len(self.tokens)]

    @property
    def _substrings(self) -> np.ndarray:
        return self._hashes[0]

    @cached_property
    def _hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash and anchor of the substring starting at each token."""
        n_tokens = len(self.tokens)
        padded = np.pad(self.tokens, (0, self.length))
        prefix_hashes = np.zeros(n_tokens + 1, np.uint64)
        for step in range(self.length - 1):
            _combine_hashes(prefix_hashes, padded[step : step + n_tokens + 1])
        anchors = np.minimum(prefix_hashes[:-1], prefix_hashes[1:]).view(np.int64)
        return (
            _combine_hashes(prefix_hashes[:-1], padded[self.length - 1 : -1]).view(
                np.int64
            ),
            anchors,
        )


def _combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    hashes += values
    hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> 29
    return hashes
