"""3x3 convolutions for inference, using Winograd's minimal filtering (Lavin and Gray, 2016).

A 4x4 output tile takes 36 multiplications per channel pair, versus 144 for direct convolution. The
results differ only by rounding. The transform overhead is only worthwhile in wide layers.
"""

import functools
from collections.abc import Callable

import numpy as np

from lumaframe.kernels.layers import ACTIVATIONS, Conv, Layer

TILE_SIZE = 4
MIN_CHANNELS = 64
# Tiles per matrix multiplication: enough to amortise reading the filters, few enough to fit in cache.
_TILES_PER_CHUNK = 128

# 1-D transform matrices for the interpolation points 0, 1, -1, 2, -2 and infinity.
_INPUT_TRANSFORM = [
    [4, 0, -5, 0, 1, 0],
    [0, -4, -4, 1, 1, 0],
    [0, 4, -4, -1, 1, 0],
    [0, -2, -1, 2, 1, 0],
    [0, 2, -1, -2, 1, 0],
    [0, 4, 0, -5, 0, 1],
]
_FILTER_TRANSFORM = np.divide(
    [[6, 0, 0], [-4, -4, -4], [-4, 4, -4], [1, 2, 4], [1, -2, 4], [0, 0, 24]], 24
)
_OUTPUT_TRANSFORM = [
    [1, 1, 1, 1, 1, 0],
    [0, 1, -1, 2, -2, 0],
    [0, 1, 1, 4, 4, 0],
    [0, 1, -1, 8, -8, 1],
]


def supports_layer(layer: Layer, shape: tuple) -> bool:
    """Check for a wide, size-preserving 3x3 convolution whose input divides evenly into tiles."""
    if not isinstance(layer, Conv) or (layer.size, layer.stride, layer.padded) != (
        3,
        1,
        True,
    ):
        return False
    return (
        min(shape[2], layer.units) >= MIN_CHANNELS
        and shape[0] % TILE_SIZE == shape[1] % TILE_SIZE == 0
    )


def build_convolution(layer: Conv, params: dict) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that applies the layer and its activation to a batch. Filters are precomputed."""
    weights, (activate, _) = params["weights"], ACTIVATIONS[layer.activation]
    input_transform, filter_transform, output_transform = (
        np.kron(m, m).astype(weights.dtype)
        for m in (_INPUT_TRANSFORM, _FILTER_TRANSFORM, _OUTPUT_TRANSFORM)
    )
    n_points = len(input_transform)
    filters = (filter_transform @ weights.reshape(9, -1)).reshape(
        n_points, -1, layer.units
    )

    def convolve(x: np.ndarray) -> np.ndarray:
        n_images, height, width, channels = x.shape
        indices = _tile_indices(height, width)
        grid = (height // TILE_SIZE, width // TILE_SIZE)
        y = np.empty(
            (n_images, grid[0], TILE_SIZE, grid[1], TILE_SIZE, layer.units),
            weights.dtype,
        )
        chunk_size = max(1, _TILES_PER_CHUNK // indices.shape[1])
        for start in range(0, n_images, chunk_size):
            chunk = x[start : start + chunk_size].transpose(1, 2, 0, 3)
            padded = np.zeros((height + 2, width + 2, *chunk.shape[2:]), weights.dtype)
            padded[1:-1, 1:-1] = chunk
            tiles = (
                padded.reshape(-1, *chunk.shape[2:])
                .take(indices, axis=0)
                .reshape(n_points, -1)
            )
            products = (input_transform @ tiles).reshape(
                n_points, -1, channels
            ) @ filters
            z = output_transform @ products.reshape(n_points, -1)
            z = z.reshape(TILE_SIZE, TILE_SIZE, *grid, -1, layer.units)
            z += params["bias"]
            y[start : start + chunk_size] = activate(z).transpose(4, 2, 0, 3, 1, 5)
        return y.reshape(n_images, height, width, layer.units)

    return convolve


@functools.cache
def _tile_indices(height: int, width: int) -> np.ndarray:
    """Return flat indices into the padded feature map, with one column per 6x6 input tile."""
    indices = np.arange((height + 2) * (width + 2)).reshape(height + 2, width + 2)
    windows = np.lib.stride_tricks.sliding_window_view(
        indices, (TILE_SIZE + 2, TILE_SIZE + 2)
    )[::TILE_SIZE, ::TILE_SIZE]
    return np.ascontiguousarray(windows.reshape(-1, (TILE_SIZE + 2) ** 2).T)
