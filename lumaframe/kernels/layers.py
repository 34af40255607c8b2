"""Image classifier layers that operate on one task's shard of a batch.

``layout(shape)`` returns a layer's output shape and parameter shapes.
``forward(x, params, context)`` computes its pre-activation output for a batch of feature maps.
"""

import functools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lumaframe.kernels.imaging import (
    keep_mask,
    random_pool_bounds,
    same_padding,
    window_indices,
)


def _elu(z: np.ndarray) -> np.ndarray:
    negative_part = np.minimum(z, 0)
    np.exp(negative_part, out=negative_part)
    negative_part -= 1
    return np.maximum(z, negative_part, out=negative_part)


# Maps each name to (activation, derivative as a function of the activation's output).
ACTIVATIONS = {
    "none": (lambda z: z, lambda y: 1),
    "relu": (lambda z: np.maximum(z, 0), lambda y: y > 0),
    "relu6": (lambda z: z.clip(0, 6), lambda y: (y > 0) & (y < 6)),
    "elu": (_elu, lambda y: np.minimum(y, 0) + 1),
    "falling_sigmoid": (lambda z: 0.5 - 0.5 * np.tanh(z / 2), lambda y: y * (y - 1)),
}


class PassContext(NamedTuple):
    """Context for one pass: a ``shared`` seed and, in training only, per-example seeds in ``rows``.

    ``over_batch`` all-reduces this shard's partial sums into sums over the full batch.
    """

    shared: int = 0
    rows: np.ndarray | None = None
    layer: int = 0
    over_batch: Callable[[np.ndarray], np.ndarray] = np.asarray


class LayerOutput(NamedTuple):
    """A layer's output and the backward functions that compute its input and parameter gradients.

    Both functions take the output gradient. Dense layers also return their flattened ``inputs``.
    """

    output: np.ndarray
    input_gradient: Callable[[np.ndarray], np.ndarray]
    param_gradients: Callable[[np.ndarray], dict] = lambda dy: {}
    inputs: np.ndarray | None = None


@dataclass(frozen=True)
class Conv:
    """2-D cross-correlation with square filters, stored as ``(size, size, in_channels, units)``."""

    units: int
    size: int = 3
    stride: int = 1
    padded: bool = True
    activation: str = "none"
    kind = "conv"

    def layout(self, shape: tuple) -> tuple[tuple, dict]:
        min_side = 1 if self.padded else self.size
        sides = [(side - min_side) // self.stride + 1 for side in shape[:2]]
        filter_shape = (self.size, self.size, shape[2], self.units)
        return (*sides, self.units), {"weights": filter_shape, "bias": (self.units,)}

    def forward(self, x: np.ndarray, params: dict, context: PassContext) -> LayerOutput:
        filters = params["weights"]
        output_shape = self.layout(x.shape[1:])[0]
        input_map, output_map = _conv_index_maps(
            x.shape[1:3], self.size, self.stride, self.padded
        )
        patches = _gather(x, input_map)
        y = (patches @ filters.reshape(-1, self.units)).reshape(len(x), -1)
        y += np.tile(params["bias"], len(input_map))

        def input_gradient(dy):
            batch_size, channels = len(x), x.shape[3]
            filters_t = filters.swapaxes(2, 3).reshape(-1, self.units, channels)
            if self.stride == 1:
                return (
                    _gather(dy, output_map) @ filters_t.reshape(-1, channels)
                ).reshape(x.shape)
            dx = np.zeros(
                (batch_size, len(output_map), channels), np.result_type(dy, filters)
            )
            for positions, taps, phase_map in _stride_phases(
                x.shape[1:3], self.size, self.stride, self.padded
            ):
                phase_dx = _gather(dy, phase_map) @ filters_t[taps].reshape(
                    -1, channels
                )
                dx[:, positions] = phase_dx.reshape(batch_size, -1, channels)
            return dx.reshape(x.shape)

        def param_gradients(dy):
            flat_dy = dy.reshape(-1, self.units)
            bias_grad = np.ones(len(flat_dy), flat_dy.dtype) @ flat_dy
            return {
                "weights": (patches.T @ flat_dy).reshape(filters.shape),
                "bias": bias_grad,
            }

        return LayerOutput(
            y.reshape(len(x), *output_shape), input_gradient, param_gradients
        )


@dataclass(frozen=True)
class Dense:
    """Fully connected layer. The input is flattened in (height, width, channels) order."""

    units: int
    activation: str = "none"
    kind = "dense"

    def layout(self, shape: tuple) -> tuple[tuple, dict]:
        weight_shape = (math.prod(shape), self.units)
        return (1, 1, self.units), {"weights": weight_shape, "bias": (self.units,)}

    def forward(self, x: np.ndarray, params: dict, context: PassContext) -> LayerOutput:
        flat_x = x.reshape(len(x), -1)
        weights = params["weights"]
        return LayerOutput(
            (flat_x @ weights + params["bias"])[:, None, None],
            lambda dy: (dy[:, 0, 0] @ weights.T).reshape(x.shape),
            lambda dy: {
                "weights": flat_x.T @ dy[:, 0, 0],
                "bias": dy[:, 0, 0].sum(axis=0),
            },
            flat_x,
        )


@dataclass(frozen=True)
class MaxPool:
    size: int = 2
    stride: int = 2
    activation: str = "none"
    kind = "maxpool"

    def layout(self, shape: tuple) -> tuple[tuple, dict]:
        return (
            *[(side - self.size) // self.stride + 1 for side in shape[:2]],
            shape[2],
        ), {}

    def forward(self, x: np.ndarray, params: dict, context: PassContext) -> LayerOutput:
        return _max_pool(x, window_indices(x.shape[1:3], self.size, self.stride))


@dataclass(frozen=True)
class FractionalPool:
    """Fractional max pooling (Graham, 2014) over overlapping regions, resampled on every pass."""

    ratio: float = 1.25
    activation: str = "none"
    kind = "fractional_pool"

    def layout(self, shape: tuple) -> tuple[tuple, dict]:
        return (*[int(side / self.ratio) for side in shape[:2]], shape[2]), {}

    def forward(self, x: np.ndarray, params: dict, context: PassContext) -> LayerOutput:
        row_pool = self._along(1, x, context)
        col_pool = self._along(2, row_pool.output, context)
        return LayerOutput(
            col_pool.output,
            lambda dy: row_pool.input_gradient(col_pool.input_gradient(dy)),
        )

    def _along(self, axis: int, x: np.ndarray, context: PassContext) -> LayerOutput:
        indices = _random_region_indices(
            context.shared, x.shape[axis], self.ratio, 2 * context.layer + axis
        )
        # The last region extends one position past the feature map, where clipping repeats the last
        # value. This padding position never receives a gradient, and it keeps the indices unique,
        # which the scatter in the backward pass requires.
        candidates = [x.take(idx, axis, mode="clip") for idx in indices]
        leading_slices = (slice(None),) * axis
        padded_shape = [n + (i == axis) for i, n in enumerate(x.shape)]
        pooled = _max_pool_candidates(
            candidates, [(*leading_slices, idx) for idx in indices], padded_shape
        )
        return LayerOutput(
            pooled.output,
            lambda dy: pooled.input_gradient(dy)[(*leading_slices, slice(-1))],
        )


@dataclass(frozen=True)
class GlobalAveragePool:
    activation: str = "none"
    kind = "meanpool"

    def layout(self, shape: tuple) -> tuple[tuple, dict]:
        return (1, 1, shape[2]), {}

    def forward(self, x: np.ndarray, params: dict, context: PassContext) -> LayerOutput:
        means = x.mean(axis=(1, 2), keepdims=True)
        num_positions = x.shape[1] * x.shape[2]
        return LayerOutput(
            means, lambda dy: np.broadcast_to(dy / num_positions, x.shape)
        )


@dataclass(frozen=True)
class Dropout:
    """Inverted dropout. Masks are seeded per example, so sharding a batch doesn't change them."""

    rate: float
    activation: str = "none"
    kind = "dropout"

    def layout(self, shape: tuple) -> tuple[tuple, dict]:
        return shape, {}

    def forward(self, x: np.ndarray, params: dict, context: PassContext) -> LayerOutput:
        if context.rows is None or not self.rate:
            return LayerOutput(x, lambda dy: dy)
        mask = keep_mask(
            context.rows, x.shape[1:], 1 - self.rate, context.layer
        ).astype(x.dtype)
        mask /= 1 - self.rate
        return LayerOutput(x * mask, lambda dy: dy * mask)


@dataclass(frozen=True)
class BatchNorm:
    """Batch normalisation using batch statistics in training and stored statistics at inference.

    The ``mean`` and ``variance`` entries of the parameter gradients are not gradients: they hold
    the batch statistics multiplied by the number of examples in the shard.
    """

    per_position: bool
    epsilon: float
    activation: str = "none"
    kind = "batchnorm"

    def layout(self, shape: tuple) -> tuple[tuple, dict]:
        names = ("scale", "shift", "mean", "variance")
        return shape, dict.fromkeys(
            names, tuple(shape) if self.per_position else (shape[2],)
        )

    def forward(self, x: np.ndarray, params: dict, context: PassContext) -> LayerOutput:
        def reduce_sum(values):
            summed = values.sum(axis=0)
            return summed if self.per_position else summed.sum(axis=(0, 1))

        count, mean, variance = (
            x.size // params["mean"].size,
            params["mean"],
            params["variance"],
        )
        if context.rows is not None:
            local_mean = reduce_sum(x) / count
            sum_sq_dev = reduce_sum(np.square(x - local_mean))
            local_mean = local_mean.astype(np.float64)
            sums = count * np.stack(
                [
                    np.ones_like(local_mean),
                    local_mean,
                    local_mean * local_mean + sum_sq_dev / count,
                ]
            )
            counts, sum_x, sum_x_sq = context.over_batch(sums)
            count, mean = float(counts.flat[0]), (sum_x / counts).astype(x.dtype)
            variance = (
                (sum_x_sq / counts - (sum_x / counts) ** 2).clip(min=0).astype(x.dtype)
            )
        std = np.sqrt(variance + self.epsilon)
        x_hat = (x - mean) / std

        def input_gradient(dy):
            sum_dy, sum_dy_x_hat = context.over_batch(
                np.stack([reduce_sum(dy), reduce_sum(dy * x_hat)])
            )
            moments_grad = (sum_dy + x_hat * sum_dy_x_hat) / count
            return (dy - moments_grad) * (params["scale"] / std)

        def param_gradients(dy):
            moments = {"mean": len(x) * mean, "variance": len(x) * variance}
            return {"scale": reduce_sum(dy * x_hat), "shift": reduce_sum(dy)} | moments

        return LayerOutput(
            x_hat * params["scale"] + params["shift"], input_gradient, param_gradients
        )


Layer = (
    Conv | Dense | MaxPool | FractionalPool | GlobalAveragePool | Dropout | BatchNorm
)


@functools.cache
def _conv_index_maps(
    sides: tuple, size: int, stride: int, padded: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return output-to-input and input-to-output index maps per filter tap, with -1 for no match."""
    positions = np.arange(math.prod(sides)).reshape(1, *sides, 1)
    positions = np.pad(
        positions,
        same_padding(sides, size, stride) if padded else 0,
        constant_values=-1,
    )
    taps = window_indices(positions.shape[1:3], size, stride)
    input_map = np.column_stack([positions[tap].ravel() for tap in taps])
    output_map = np.full((math.prod(sides) + 1, size * size), -1)
    output_map[input_map, np.arange(size * size)] = np.arange(len(input_map))[:, None]
    return input_map, output_map[:-1]


@functools.cache
def _stride_phases(
    sides: tuple, size: int, stride: int, padded: bool
) -> list[tuple[np.ndarray, ...]]:
    """Return each stride offset's input positions, the taps that read them and their output indices."""
    output_map = _conv_index_maps(sides, size, stride, padded)[1]
    phases = []
    for top, left in np.ndindex(stride, stride):
        positions = (
            np.arange(len(output_map)).reshape(sides)[top::stride, left::stride].ravel()
        )
        if len(taps := np.flatnonzero((output_map[positions] >= 0).any(axis=0))):
            phases.append((positions, taps, output_map[np.ix_(positions, taps)]))
    return phases


def _gather(maps: np.ndarray, wiring: np.ndarray) -> np.ndarray:
    """Build an im2col matrix with one row per image and row of ``wiring``. Index -1 gives zeros."""
    batch_size, channels = len(maps), maps.shape[3]
    zeros = np.zeros((batch_size, 1, channels), maps.dtype)
    padded_maps = np.concatenate(
        [maps.reshape(batch_size, -1, channels), zeros], axis=1
    )
    return padded_maps.take(wiring, axis=1).reshape(batch_size * len(wiring), -1)


@functools.lru_cache(maxsize=1024)
def _random_region_indices(
    seed: int, side: int, ratio: float, stream: int
) -> list[np.ndarray]:
    """Return one index array per offset into the random regions, clamped to each region's end."""
    bounds = random_pool_bounds(np.array([seed]), side, ratio, stream)[0]
    offsets = range(np.diff(bounds).max() + 1)
    return [np.minimum(bounds[:-1] + offset, bounds[1:]) for offset in offsets]


def _max_pool(x: np.ndarray, taps: list[tuple]) -> LayerOutput:
    """Take the element-wise maximum over all ``x[tap]``. On ties, the first tap gets the gradient."""
    return _max_pool_candidates(
        [np.ascontiguousarray(x[tap]) for tap in taps], taps, x.shape
    )


def _max_pool_candidates(
    candidates: list[np.ndarray], taps: list[tuple], shape: Sequence[int]
) -> LayerOutput:
    y = functools.reduce(np.maximum, candidates)

    def input_gradient(dy):
        dx = np.zeros(shape, y.dtype)
        for tap, candidate in zip(taps, candidates):
            tap_grad = dy * (candidate == y)
            dx[tap] += tap_grad
            dy = dy - tap_grad
        return dx

    return LayerOutput(y, input_gradient)
