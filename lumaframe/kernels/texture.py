"""The 13 co-occurrence texture features of Haralick, Shanmugam and Dinstein (1973)."""

import itertools

import numpy as np

GRAY_LEVELS = 256
# Offsets (dy, dx, dc) to half of a voxel's 26 neighbours; the other half gives the same pairs.
DIRECTIONS = [
    offset for offset in itertools.product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def haralick(volumes: np.ndarray, direction: tuple[int, int, int]) -> np.ndarray:
    """Compute features from each 8-bit volume's symmetric co-occurrence matrix in one direction.

    The matrix is sparse for small images, so only its non-zero entries are processed.
    """
    n_volumes = len(volumes)
    dims = volumes.shape[1:]
    reference, neighbour = (
        volumes[
            (
                ...,
                *(
                    slice(max(s * d, 0), n + min(s * d, 0))
                    for d, n in zip(direction, dims)
                ),
            )
        ]
        .reshape(n_volumes, -1)
        .astype(np.uint16)
        for s in (-1, 1)
    )
    pair_keys = np.sort(
        np.minimum(reference, neighbour) * GRAY_LEVELS
        + np.maximum(reference, neighbour),
        axis=1,
    )
    is_run_start = np.ones(pair_keys.shape, bool)
    is_run_start[:, 1:] = pair_keys[:, 1:] != pair_keys[:, :-1]
    run_starts = np.flatnonzero(is_run_start)
    volume_ids = np.repeat(np.arange(n_volumes), is_run_start.sum(axis=1))
    unique_keys = pair_keys.take(run_starts)
    low, high = unique_keys >> 8, unique_keys & 255
    pair_counts = np.diff(run_starts, append=pair_keys.size)
    probs = pair_counts / pair_keys.shape[1]

    def compute_histogram(values: np.ndarray, n_bins: int) -> np.ndarray:
        return np.bincount(
            volume_ids * n_bins + values, probs, n_volumes * n_bins
        ).reshape(n_volumes, n_bins)

    p_marginal = (
        compute_histogram(low, GRAY_LEVELS) + compute_histogram(high, GRAY_LEVELS)
    ) / 2
    p_sum = compute_histogram(low + high, 2 * GRAY_LEVELS)
    p_diff = compute_histogram(high - low, GRAY_LEVELS)
    # An off-diagonal probability is split over two symmetric entries: half the energy, one more bit of entropy.
    energy = np.bincount(
        volume_ids, probs * probs * np.where(low == high, 1, 0.5), n_volumes
    )
    entropy_by_count = _entropy_terms(
        np.arange(pair_keys.shape[1] + 1) / pair_keys.shape[1]
    )
    entropy = np.bincount(volume_ids, entropy_by_count[pair_counts], n_volumes) + (
        1 - p_diff[:, 0]
    )

    (_, variance), (sum_mean, sum_variance) = _mean_and_variance(
        p_marginal
    ), _mean_and_variance(p_sum)
    marginal_entropy, sum_entropy, diff_entropy = (
        _entropy_terms(p).sum(1) for p in (p_marginal, p_sum, p_diff)
    )
    contrast = p_diff @ np.arange(GRAY_LEVELS) ** 2
    is_constant = variance == 0
    mutual_info = (2 * marginal_entropy - entropy).clip(min=0)
    return np.column_stack(
        [
            energy,
            contrast,
            1 - contrast / (2 * variance + is_constant),
            variance,
            p_diff @ (1 / (1 + np.arange(GRAY_LEVELS) ** 2)),
            sum_mean,
            sum_variance,
            sum_entropy,
            entropy,
            _mean_and_variance(p_diff)[1],
            diff_entropy,
            0.0 - mutual_info / (marginal_entropy + is_constant),
            np.sqrt(1 - np.exp(-2 * mutual_info)),
        ]
    )


def _mean_and_variance(distributions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.arange(distributions.shape[1])
    mean = distributions @ values
    return mean, (distributions * (values - mean[:, None]) ** 2).sum(axis=1)


def _entropy_terms(probs: np.ndarray) -> np.ndarray:
    return 0.0 - probs * np.log2(probs, out=np.zeros_like(probs), where=probs > 0)
