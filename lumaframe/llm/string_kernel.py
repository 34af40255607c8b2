"""The gap-weighted subsequence kernel (Lodhi et al. 2002) between short windows of text.

The window slides over the text one byte at a time, so it spans words and needs no tokenization.
Inserting a letter into a word lowers the weight of some of its subsequences but removes few.

Any weighted sum of kernel values against the landmarks is linear in the window's subsequences. It
can therefore be precomputed as a lookup table with one weight per subsequence, which makes the
scoring cost independent of the number of landmarks.
"""

import itertools
from collections.abc import Iterator

import numpy as np

from lumaframe.llm.words import concat_ranges

# Subsequence length in bytes. Up to MAX_GAPS bytes may be skipped, each scaling the weight by DECAY.
SUBSEQUENCE_LENGTH = 4
MAX_GAPS = 2
DECAY = 0.6
# A window contains the subsequences that start in its first STARTS_PER_WINDOW bytes, except those
# that start on a PAD byte.
STARTS_PER_WINDOW = 8
WINDOW_BYTES = STARTS_PER_WINDOW + SUBSEQUENCE_LENGTH + MAX_GAPS - 1
PAD = 0
# Number of hash buckets used to identify subsequences.
NUM_CODES = 1 << 22

_SUBSEQUENCE_OFFSETS = [
    (0, *offsets)
    for offsets in itertools.combinations(
        range(1, SUBSEQUENCE_LENGTH + MAX_GAPS), SUBSEQUENCE_LENGTH - 1
    )
]
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BYTES_PER_CHUNK = 1 << 15
_WINDOWS_PER_CHUNK = 512


class SubsequenceKernel:
    """Compare windows, given as rows of ``WINDOW_BYTES`` bytes, with fixed ``landmarks``."""

    def __init__(self, landmarks: np.ndarray):
        self.landmarks = landmarks
        landmark_idx, codes, weights = extract_subsequences(landmarks)
        order = np.argsort(codes, kind="stable")
        self._landmark = landmark_idx[order]
        self._codes = codes[order]
        self._weights = weights[order]

    def matrix(self, windows: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between the windows and the landmarks."""
        n_landmarks = len(self.landmarks)
        matrix = np.zeros((len(windows), n_landmarks), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_CHUNK):
            chunk = matrix[start : start + _WINDOWS_PER_CHUNK]
            window_idx, codes, weights = extract_subsequences(
                windows[start : start + _WINDOWS_PER_CHUNK]
            )
            left, right = (
                np.searchsorted(self._codes, codes, side) for side in ("left", "right")
            )
            matches = concat_ranges(left, right - left)
            flat_idx = (
                np.repeat(window_idx * n_landmarks, right - left)
                + self._landmark[matches]
            )
            products = np.repeat(weights, right - left) * self._weights[matches]
            chunk[:] = np.bincount(flat_idx, products, chunk.size).reshape(chunk.shape)
        return matrix

    def nystrom_map(self) -> np.ndarray:
        """Return the Nystrom projection from rows of ``matrix`` to approximate kernel features."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.matrix(self.landmarks).astype(np.float64)
        )
        is_stable = eigenvalues > 1e-4
        return (eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])).astype(
            np.float32
        )

    def table(self, coefficients: np.ndarray) -> np.ndarray:
        """Build the table for ``sliding_window_sums`` to compute ``matrix(windows) @ coefficients``."""
        codes, inverse = np.unique(self._codes, return_inverse=True)
        weight_table = np.zeros(NUM_CODES, np.float32)
        weight_table[codes] = np.bincount(
            inverse, self._weights * coefficients[self._landmark]
        )
        return weight_table


def sliding_window_sums(weight_table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return the weighted sum of subsequences for the window at each offset in ``data``."""
    sums = np.empty(len(data) - WINDOW_BYTES + 1, np.float32)
    for start in range(0, len(sums), _BYTES_PER_CHUNK):
        chunk = sums[start : start + _BYTES_PER_CHUNK]
        weighted_codes = iter_subsequence_codes(
            data[start : start + len(chunk) + WINDOW_BYTES - 1]
        )
        position_sums = sum(
            weight_table.take(codes) * weight for codes, weight in weighted_codes
        )
        chunk[:] = sum(
            position_sums[lag : lag + len(chunk)] for lag in range(STARTS_PER_WINDOW)
        )
    return sums


def iter_subsequence_codes(data: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Yield each gap pattern's hash codes at every start along the last axis, and its weight.

    Subsequences that start on padding get code 0, which has zero weight in every lookup table.
    """
    byte_values = data.astype(np.uint32)
    n_starts = data.shape[-1] - (WINDOW_BYTES - STARTS_PER_WINDOW)
    multipliers = (byte_values[..., :n_starts] != PAD) * _HASH_MULTIPLIER
    for offsets in _SUBSEQUENCE_OFFSETS:
        codes = byte_values[..., :n_starts].copy()
        for offset in offsets[1:]:
            codes <<= 8
            codes |= byte_values[..., offset : offset + n_starts]
        codes *= multipliers
        codes >>= 33 - NUM_CODES.bit_length()
        yield codes, DECAY ** (offsets[-1] + 1 - SUBSEQUENCE_LENGTH)


def extract_subsequences(
    windows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window index, hash code and weight of every subsequence in ``windows``."""
    codes, weights = map(np.array, zip(*iter_subsequence_codes(windows)))
    window_idx, pattern_idx, starts = np.nonzero(codes.swapaxes(0, 1))
    return window_idx, codes[pattern_idx, window_idx, starts], weights[pattern_idx]
