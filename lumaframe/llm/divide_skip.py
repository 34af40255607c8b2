"""T-occurrence search within one block of sets, using DivideSkip (Li, Lu and Lu 2008)."""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np

from lumaframe.llm.words import offsets_to_segment_ids

# Each posting list entry is a bitmap over a page of this many consecutive sets. When many sets are
# similar, a single heap operation or binary search then handles a whole page.
PAGE_SIZE = 64
# Coefficient from the paper that controls how many long lists are excluded from the merge.
MU = 0.0085


class InvertedIndex:
    """Maps each token to a sorted posting list of the sets that contain it."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        page_ids, bit_indices = np.divmod(offsets_to_segment_ids(offsets), PAGE_SIZE)
        self._n_pages = len(offsets) // PAGE_SIZE + 1
        self._tokens, list_ids, self._lengths = np.unique(tokens, False, True, True)
        self._keys, entry_indices = np.unique(
            list_ids * self._n_pages + page_ids, return_inverse=True
        )
        self._pages = (self._keys % self._n_pages).tolist()
        self._members = np.zeros(len(self._keys), "<u8")
        np.bitwise_or.at(
            self._members, entry_indices, np.uint64(1) << bit_indices.astype(np.uint64)
        )

    def search(
        self, query: np.ndarray, min_overlap: int, id_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the sets with IDs below ``id_limit`` that have at least ``min_overlap`` query tokens.

        Returns their IDs and overlap counts. Only the short posting lists are merged. Candidates
        that cannot reach the threshold even by appearing in every long list are pruned, and the
        long lists are probed for the rest.
        """
        indices, is_present = _binary_search(self._tokens, query)
        list_ids = indices[is_present]
        if len(list_ids) < min_overlap:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        list_ids = list_ids[np.argsort(self._lengths[list_ids])]
        n_long = min(
            min_overlap - 1,
            int(min_overlap / (MU * math.log2(self._lengths[list_ids[-1]]) + 1)),
        )
        short_keys, long_keys = np.split(
            list_ids * self._n_pages, [len(list_ids) - n_long]
        )

        ranges = np.searchsorted(
            self._keys,
            np.column_stack([short_keys, short_keys - (-id_limit // PAGE_SIZE)]),
        )
        entries_by_page = dict(
            merge_skip(self._pages, ranges.tolist(), min_overlap - n_long)
        )
        bitmaps = np.zeros((len(short_keys), len(entries_by_page)), self._members.dtype)
        for column, entry_indices in enumerate(entries_by_page.values()):
            bitmaps[: len(entry_indices), column] = self._members[entry_indices]
        counts = _count_bits(bitmaps)
        is_candidate = counts.max(axis=1) >= min_overlap - n_long
        page_ids = np.fromiter(entries_by_page, np.int64)[is_candidate]

        indices, is_present = _binary_search(self._keys, long_keys[:, None] + page_ids)
        counts = counts[is_candidate] + _count_bits(self._members[indices] * is_present)
        set_ids = page_ids[:, None] * PAGE_SIZE + np.arange(PAGE_SIZE)
        is_match = (counts >= min_overlap) & (set_ids < id_limit)
        return set_ids[is_match], counts[is_match].astype(np.int64)


def merge_skip(
    values: list[int], ranges: Iterable[list[int]], need: int
) -> Iterator[tuple[int, list[int]]]:
    """Heap-merge the sorted ``ranges`` of ``values`` to find values in at least ``need`` of them.

    Yields each such value with its positions. When a value misses the threshold, the ``need - 1``
    lists with the smallest heads skip to the next list's head, since no smaller value can qualify.
    """
    heap = [(values[start], start, end) for start, end in ranges if start < end]
    heapq.heapify(heap)
    while len(heap) >= need:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heapq.heappop(heap))
        if len(popped) >= need:
            yield value, [position for _, position, _ in popped]
            target = value + 1
        else:
            popped += [heapq.heappop(heap) for _ in range(need - 1 - len(popped))]
            target = heap[0][0]
        for _, position, end in popped:
            next_position = bisect_left(values, target, position, end)
            if next_position < end:
                heapq.heappush(heap, (values[next_position], next_position, end))


def _binary_search(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an in-bounds index for each target, and a mask of the targets that were found."""
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    """Count the lists containing each set of each page, given a (list, page) bitmap matrix."""
    bits = np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little")
    return bits.sum(axis=0, dtype=np.int32).reshape(-1, PAGE_SIZE)
