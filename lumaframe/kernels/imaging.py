"""Geometric, intensity and noise operations on ``(images, height, width, channels)`` batches."""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The increment and the two multipliers of the SplitMix64 generator (Steele et al., 2014).
_SPLITMIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def random_uint32(seeds: np.ndarray, count: int, stream: int = 0) -> np.ndarray:
    """Generate ``count`` uniform 32-bit integers per 64-bit seed. Streams are independent."""
    increment, multiplier1, multiplier2 = (np.uint64(value) for value in _SPLITMIX)
    counters = np.arange(1, (count + 1) // 2 + 1, dtype=np.uint64) + np.uint64(
        stream << 32
    )
    state = seeds.astype(np.uint64)[:, None] + counters * increment
    state ^= state >> np.uint64(30)
    state *= multiplier1
    state ^= state >> np.uint64(27)
    state *= multiplier2
    state ^= state >> np.uint64(31)
    return state.view(np.uint32)[:, :count]


def keep_mask(
    seeds: np.ndarray, shape: tuple, keep_prob: float, stream: int = 0
) -> np.ndarray:
    """Generate one mask per seed whose entries are true with probability ``keep_prob``."""
    samples = random_uint32(seeds, math.prod(shape), stream)
    return (samples < round(keep_prob * 2**32)).reshape(len(seeds), *shape)


def random_pool_bounds(
    seeds: np.ndarray, input_size: int, ratio: float, stream: int = 0
) -> np.ndarray:
    """Generate per-seed bounds for ``int(input_size / ratio)`` shuffled regions of near-equal size."""
    num_regions = int(input_size / ratio)
    step, remainder = divmod(input_size, num_regions)
    steps = step + (
        random_uint32(seeds, num_regions, stream).argsort(axis=1, kind="stable")
        < remainder
    )
    return np.pad(steps.cumsum(axis=1), ((0, 0), (1, 0))).astype(np.int32)


def standardize(images: np.ndarray, dtype=np.float64) -> tuple[np.ndarray, ...]:
    """Scale each image to zero mean and unit variance, and also return its original mean and std.

    The divisor is at least ``1 / sqrt(values per image)``, so a constant image becomes all zeros.
    """
    values = images.reshape(len(images), -1).astype(dtype)
    mean = values.mean(axis=1)
    values -= mean[:, None]
    std = np.sqrt(np.einsum("ij,ij->i", values, values) / values.shape[1])
    values /= np.maximum(std, values.shape[1] ** -0.5)[:, None]
    return values.reshape(images.shape), mean, std


def crop(
    images: np.ndarray, top: np.ndarray, left: np.ndarray, size: tuple
) -> np.ndarray:
    """Crop each image to ``size`` using per-image ``top`` and ``left`` offsets."""
    windows = sliding_window_view(images, (*size, images.shape[3]), axis=(1, 2, 3))
    return windows[np.arange(len(images)), top, left, 0]


def rotate(images: np.ndarray, degrees: np.ndarray) -> np.ndarray:
    """Rotate each image about its centre, using nearest-neighbour sampling and edge padding."""
    batch_size, height, width, channels = images.shape
    centre_y = (height - 1) / 2
    centre_x = (width - 1) / 2
    y = np.arange(height)[:, None] - centre_y
    x = np.arange(width) - centre_x
    angle = np.radians(degrees)[:, None, None]
    cos, sin = np.cos(angle), np.sin(angle)
    rows = (
        np.floor(centre_y + y * cos - x * sin + 0.5).clip(0, height - 1).astype(np.intp)
    )
    columns = (
        np.floor(centre_x + y * sin + x * cos + 0.5).clip(0, width - 1).astype(np.intp)
    )
    source_indices = (
        np.arange(batch_size)[:, None, None] * height + rows
    ) * width + columns
    return images.reshape(-1, channels).take(source_indices, axis=0)


def max_pool_regions(
    images: np.ndarray, row_bounds: np.ndarray, col_bounds: np.ndarray
) -> np.ndarray:
    """Max-pool the regions between consecutive per-image bounds, inclusive at both ends."""
    image_indices = np.arange(len(images))[:, None]
    for bounds in (row_bounds, col_bounds):
        starts = bounds[:, :-1]
        ends = np.minimum(bounds[:, 1:], images.shape[1] - 1)
        pooled = images[image_indices, starts]
        for offset in range(1, (ends - starts).max() + 1):
            np.maximum(
                pooled,
                images[image_indices, np.minimum(starts + offset, ends)],
                out=pooled,
            )
        images = np.ascontiguousarray(pooled.swapaxes(1, 2))
    return images


def window_indices(spatial_shape: tuple, size: int, stride: int) -> list[tuple]:
    """Return one index per position in a square sliding window, selecting it across all windows."""
    slices = [
        [slice(i, dim - size + i + 1, stride) for i in range(size)]
        for dim in spatial_shape
    ]
    return [(slice(None), rows, columns) for rows in slices[0] for columns in slices[1]]


def same_padding(spatial_shape: tuple, size: int, stride: int) -> list[tuple[int, int]]:
    """Compute SAME padding for ``ceil(dim / stride)`` windows. Any extra pixel goes at the end."""
    totals = [max(size - 1 - (dim - 1) % stride, 0) for dim in spatial_shape]
    return [(0, 0), *[(total // 2, total - total // 2) for total in totals], (0, 0)]


def pool_windows(
    images: np.ndarray, size: int, stride: int, padded: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum and mean of each window. Padding is excluded from both."""
    padding = same_padding(images.shape[1:3], size, stride) if padded else 0
    edge_padded = np.pad(images, padding, mode="edge")
    zero_padded = np.pad(images, padding)
    valid_mask = np.pad(np.ones((1, *images.shape[1:]), np.float32), padding)
    taps = window_indices(edge_padded.shape[1:3], size, stride)
    sums = sum(zero_padded[tap].astype(np.float32) for tap in taps)
    return np.maximum.reduce([edge_padded[tap] for tap in taps]), sums / sum(
        valid_mask[t] for t in taps
    )
