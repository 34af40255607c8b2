"""Weight initialization schemes."""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from lumaframe.kernels.layers import BatchNorm
from lumaframe.kernels.network import Network
from lumaframe.training.blocks import Block, split_into_blocks

# Initial bias for ReLU logits. A logit that is zero for all images has no gradient and stays dead.
_RECTIFIED_LOGIT = 8.0


@dataclass(frozen=True)
class WeightInitializer:
    """Initializes float32 weights by ``scheme``: he, xavier, truncated, orthogonal or mirrored.

    The truncated scheme samples a normal distribution with standard deviation ``gain``, truncated
    at two standard deviations.

    The mirrored scheme (Balduzzi et al., 2017) pairs every unit with its negation, so that a deep
    network is initially linear and plain gradient descent makes progress immediately.

    Pixels and sigmoid outputs are centred on 0.5. Biases cancel that offset, and independent
    outputs start at the uniform class prior, so the first updates aren't spent learning either.

    A tall matrix is split into row chunks, each sampled by a separate task. Chunks with orthonormal
    columns, scaled by the square root of their fraction of the rows, stack into a matrix with
    orthonormal columns.
    """

    network: Network
    scheme: str
    seed: int
    gain: float = 1.0

    def groups(self, blocks: Sequence[Block]) -> list[list[Block]]:
        """Group blocks for sampling: all unsplit layers first, then one group per row chunk."""
        groups = [[]]
        for layer_no, layer_blocks in _group_blocks_by_layer(blocks):
            if all(block.is_whole for block in layer_blocks):
                groups[0] += layer_blocks
                continue
            groups.append([])
            (inputs, units), channels = (
                layer_blocks[0].param.shape,
                self.network.shapes[layer_no][2],
            )
            for block in layer_blocks:
                groups[-1].append(block)
                start = groups[-1][0].rows.start
                end = block.rows.stop
                # A bias that cancels an input offset depends on all rows, so they stay together.
                can_split = block.param.name == "weights" and not self._resting(
                    layer_no
                )
                if (
                    can_split
                    and end % channels == 0
                    and min(end - start, inputs - end) >= 4 * units
                ):
                    groups.append([])
        return groups

    def draw(
        self, group_index: int, group: Sequence[Block]
    ) -> Iterator[tuple[Block, np.ndarray]]:
        """Yield each block in the group with its flattened initial weights."""
        rng = np.random.default_rng(
            [self.seed, group_index] if group_index else self.seed
        )
        for layer_no, blocks in _group_blocks_by_layer(group):
            num_rows = sum(
                block.shape[0] for block in blocks if block.param == blocks[0].param
            )
            tensors = self._layer(
                rng, layer_no, (num_rows, *blocks[0].shape[1:]), blocks[0].param.shape
            )
            for block in blocks:
                start = block.rows.start - blocks[0].rows.start * (
                    block.param == blocks[0].param
                )
                yield block, tensors[block.param.name][
                    start : start + block.shape[0]
                ].ravel()

    def _layer(
        self,
        rng: np.random.Generator,
        layer_no: int,
        chunk_shape: tuple,
        full_shape: tuple,
    ) -> dict:
        network = self.network
        layer = self.network.layers[layer_no]
        if isinstance(layer, BatchNorm):
            defaults = {"scale": 1, "shift": 0, "mean": 0, "variance": 1}
            return {
                name: np.full(full_shape, value, np.float32)
                for name, value in defaults.items()
            }
        weights = np.empty(chunk_shape, np.float32)
        input_offset = self._resting(layer_no)
        is_last = layer_no == len(network.layers) - 1
        if self.scheme == "mirrored":
            by_channel = weights.reshape(-1, network.shapes[layer_no][2], layer.units)
            by_channel[:] = _sample_mirrored_weights(
                rng, by_channel.shape, self._incoming(layer_no), is_last
            )
            weights *= 4 if input_offset else 1
        else:
            weights[:] = _sample_weights(rng, chunk_shape, self.scheme)
        fan_out = layer.units * (self.scheme == "xavier")
        fan_ratio = (
            1
            if self.scheme == "truncated"
            else (chunk_shape[0] + fan_out) / (full_shape[0] + fan_out)
        )
        weights *= self.gain * math.sqrt(fan_ratio)

        bias = -input_offset * weights.reshape(-1, layer.units).sum(axis=0)
        if is_last and network.head == "falling_sigmoid":
            bias += math.log(layer.units - 1)
        if is_last and layer.activation == "relu":
            bias += _RECTIFIED_LOGIT
        return {"weights": weights, "bias": bias}

    def _incoming(self, layer_no: int) -> str | None:
        """Return the activation of the nearest preceding layer with weights, if any."""
        weighted = [
            layer for layer in self.network.layers[:layer_no] if hasattr(layer, "units")
        ]
        return weighted[-1].activation if weighted else None

    def _resting(self, layer_no: int) -> float:
        if input_activation := self._incoming(layer_no):
            return 0.5 * (input_activation == "falling_sigmoid")
        return 0.5 * self.network.scaling.startswith("div")


def initialize_weights(
    network: Network, scheme: str, seed: int, gain: float = 1.0
) -> np.ndarray:
    """Return all initial weights as one flat vector. The network must fit in memory."""
    initializer = WeightInitializer(network, scheme, seed, gain)
    vector = np.zeros(network.size, np.float32)
    for group_index, group in enumerate(initializer.groups(split_into_blocks(network))):
        for block, values in initializer.draw(group_index, group):
            vector[block.span] = values
    return vector


def _group_blocks_by_layer(
    blocks: Sequence[Block],
) -> Iterator[tuple[int, list[Block]]]:
    for layer_no, layer_blocks in itertools.groupby(
        blocks, lambda block: block.param.layer_no
    ):
        yield layer_no, list(layer_blocks)


def _sample_weights(rng: np.random.Generator, shape: tuple, scheme: str) -> np.ndarray:
    inputs, units = math.prod(shape[:-1]), shape[-1]
    matrix = rng.standard_normal((inputs, units), np.float32)
    if scheme == "orthogonal" and inputs >= 4 * units:
        # Equivalent to the SVD below. Tall matrices are well-conditioned enough for this fast path.
        eigvals, eigvecs = np.linalg.eigh(matrix.T @ matrix)
        return (matrix @ (eigvecs / np.sqrt(eigvals) @ eigvecs.T)).reshape(shape)
    if scheme == "orthogonal":
        u, _, vh = np.linalg.svd(matrix, full_matrices=False)
        return (u @ vh).reshape(shape)
    if scheme == "truncated":
        while (out_of_range := np.abs(matrix) > 2).any():
            matrix[out_of_range] = rng.standard_normal(out_of_range.sum())
        return matrix.reshape(shape)
    fan = {"he": inputs, "xavier": inputs + units * math.prod(shape[:-2])}[scheme]
    return (matrix * math.sqrt(2 / fan)).reshape(shape)


def _sample_mirrored_weights(
    rng: np.random.Generator, shape: tuple, input_activation: str | None, is_last: bool
) -> np.ndarray:
    *window, inputs, units = shape
    base_shape = (
        *window,
        inputs // 2 if input_activation else inputs,
        units if is_last else units // 2,
    )
    weights = _sample_weights(rng, base_shape, "orthogonal")
    weights *= max(1, math.sqrt(base_shape[-1] / math.prod(base_shape[:-1])))
    if input_activation:
        # f(z) - f(-z) is z for ReLU, but 2z for an activation with slope 1 on both sides.
        weights = np.concatenate([weights, -weights], axis=-2) / (
            1 if "relu" in input_activation else 2
        )
    if not is_last:
        weights = np.concatenate([weights, -weights], axis=-1)
    # With an odd unit count, the unpaired unit duplicates its neighbour and gets zero initial
    # weights in the next layer.
    weights = weights.take(range(units), axis=-1, mode="clip")
    return np.pad(
        weights, [(0, target - actual) for target, actual in zip(shape, weights.shape)]
    )
