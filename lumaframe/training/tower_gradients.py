"""Serialization of the gradients that towers exchange at each step, as flat float arrays.

A dense layer's weight gradient is the product of its inputs and its output gradients, each with one
row per example. For a large layer and a small batch, these factors are far smaller than their
product, so they are sent instead and each receiver reconstructs only the rows that it updates.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lumaframe.kernels.network import Network, ParamSpec

# Header size in float32 elements: the tower ID and its three metrics, stored as four doubles.
_HEADER_FLOATS = 8


class TowerGradient(NamedTuple):
    """One tower's metrics and gradients.

    ``tally`` holds the summed loss, correct prediction count and example count. ``parts`` holds
    each parameter's gradient or gradient factors.
    """

    tower: int
    tally: np.ndarray
    parts: dict[int, np.ndarray]


@dataclass(frozen=True)
class GradientCodec:
    """Encodes and decodes gradients, sending those of ``factored`` layers' weights as factors."""

    network: Network
    factored: frozenset[int]

    def pack(self, gradients: Iterable[tuple]) -> np.ndarray:
        """Serialize a task's (tower ID, metrics, gradient, factors) tuples into one message."""
        chunks = [np.zeros(0, np.float32)]
        for tower, metrics, grad, factors in gradients:
            chunks.append(np.array([tower, *metrics], np.float64).view(np.float32))
            for param in self.network.params:
                part = (
                    factors[param.layer_no]
                    if self._is_factored(param)
                    else grad[param.span]
                )
                chunks.append(part.ravel())
        return np.concatenate(chunks)

    def unpack(self, messages: Iterable[np.ndarray]) -> list[TowerGradient]:
        """Deserialize messages into zero-copy views of each tower's gradients, sorted by tower."""
        gradients = (
            gradient for message in messages for gradient in self._towers(message)
        )
        return sorted(gradients, key=lambda gradient: gradient.tower)

    def add_up(
        self, gradients: list[TowerGradient], param: ParamSpec, span: slice
    ) -> np.ndarray:
        """Sum the towers' gradients for a ``span`` of the flat weights within ``param``."""
        start = span.start - param.span.start
        end = span.stop - param.span.start
        total = np.zeros(end - start)
        for gradient in gradients:
            part = gradient.parts[param.span.start]
            is_factored = self._is_factored(param)
            total += (
                self._product(part, param, start, end)
                if is_factored
                else part[start:end]
            )
        return total

    def _towers(self, message: np.ndarray) -> Iterator[TowerGradient]:
        while len(message):
            header = message[:_HEADER_FLOATS].view(np.float64)
            message = message[_HEADER_FLOATS:]
            parts, num_examples = {}, int(header[-1])
            for param in self.network.params:
                factored_length = num_examples * sum(param.shape)
                length = (
                    factored_length
                    if self._is_factored(param)
                    else math.prod(param.shape)
                )
                parts[param.span.start], message = message[:length], message[length:]
            yield TowerGradient(int(header[0]), header[1:], parts)

    def _product(
        self, factors: np.ndarray, param: ParamSpec, start: int, end: int
    ) -> np.ndarray:
        """Rebuild a gradient slice from its factors, summing passes in the tower's own order."""
        (inputs, units), rows_per_pass = param.shape, self.network.rows_per_pass
        factors, rows = factors.reshape(-1, inputs + units), slice(
            start // units, -(-end // units)
        )
        passes = (
            factors[i : i + rows_per_pass]
            for i in range(0, len(factors), rows_per_pass)
        )
        product, *remaining = (part[:, rows].T @ part[:, inputs:] for part in passes)
        return sum(remaining, product).ravel()[start % units :][: end - start]

    def _is_factored(self, param: ParamSpec) -> bool:
        return param.name == "weights" and param.layer_no in self.factored
