"""Network weights sharded into blocks, with one file per block and slot for independent task I/O."""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lumaframe.kernels.layers import Dense
from lumaframe.kernels.network import Network, ParamSpec
from lumaframe.location import Location
from lumaframe.training.updates import State

WEIGHTS_PER_BLOCK = 1 << 21


class Block(NamedTuple):
    """A contiguous range of ``rows`` along a parameter's first axis."""

    number: int
    param: ParamSpec
    rows: slice

    @property
    def shape(self) -> tuple[int, ...]:
        return (self.rows.stop - self.rows.start, *self.param.shape[1:])

    @property
    def is_whole(self) -> bool:
        return self.shape == self.param.shape

    @property
    def span(self) -> slice:
        """The block's slice of the network's flat weight vector."""
        offset = self.param.span.start + self.rows.start * math.prod(self.shape[1:])
        return slice(offset, offset + math.prod(self.shape))

    def label(self, network: Network) -> str:
        """Return the block's name in checkpoints, e.g. ``conv0/weights`` or ``dense9/rows960/weights``."""
        label = network.label(self.param)
        return (
            label if self.is_whole else label.replace("/", f"/rows{self.rows.start}/")
        )


def split_into_blocks(
    network: Network, block_weights: int = WEIGHTS_PER_BLOCK
) -> list[Block]:
    """Return one block per parameter, splitting dense weight matrices further by row.

    Where possible, the channels of one spatial position stay in the same block.
    """
    blocks = []
    for param in network.params:
        block_rows = num_rows = param.shape[0]
        if (
            isinstance(network.layers[param.layer_no], Dense)
            and param.name == "weights"
        ):
            channels = network.shapes[param.layer_no][2]
            block_rows = max(1, block_weights // param.shape[1])
            block_rows = block_rows // channels * channels or block_rows
        for offset in range(0, num_rows, block_rows):
            blocks.append(
                Block(
                    len(blocks),
                    param,
                    slice(offset, min(offset + block_rows, num_rows)),
                )
            )
    return blocks


@dataclass(frozen=True)
class BlockFiles:
    """A handle to a run's state files at one ``step``. Serialisable, so it can be sent to tasks."""

    folder: Location
    step: int
    slots: tuple[str, ...]
    blocks: Sequence[Block]
    dtype: np.dtype

    def read(self, block: Block, slot: str) -> np.ndarray:
        return np.frombuffer(
            (self.folder / f"{slot}-{block.number}").read_buffer(), self.dtype
        )

    def write(self, block: Block, slot: str, values: np.ndarray) -> None:
        content = pa.py_buffer(np.ascontiguousarray(values, self.dtype))
        (self.folder / f"{slot}-{block.number}").write_bytes(content)

    def read_state(self, block: Block) -> State:
        tensors = np.stack([self.read(block, slot) for slot in self.slots])
        return State(self.step, self.slots, tensors)

    def write_state(self, block: Block, tensors: np.ndarray) -> None:
        for slot, values in zip(self.slots, tensors):
            self.write(block, slot, values)


class LazyWeights:
    """A proxy for a model's flat weight vector that loads each block on first access."""

    def __init__(self, files: BlockFiles, slot: str):
        self._files = files
        self._slot = slot
        self._opened = {}
        self.dtype = files.dtype

    def __getitem__(self, span: slice) -> "np.ndarray | RowBlocks":
        """Return the parameter stored at ``span``."""
        if span.start not in self._opened:
            param_blocks = (
                block for block in self._files.blocks if block.param.span == span
            )
            parts = [
                self._files.read(block, self._slot).reshape(block.shape)
                for block in param_blocks
            ]
            self._opened[span.start] = parts[0] if len(parts) == 1 else RowBlocks(parts)
        return self._opened[span.start]

    def collect(self) -> np.ndarray:
        """Load the full flat weight vector. The model must fit in memory."""
        return np.concatenate(
            [self._files.read(block, self._slot) for block in self._files.blocks]
        )


@dataclass(frozen=True)
class RowBlocks:
    """A row-partitioned matrix, or its transpose, multiplied blockwise without being concatenated."""

    parts: list[np.ndarray]
    transposed: bool = False

    # Make NumPy defer ``array @ blocks`` to ``__rmatmul__``.
    __array_ufunc__ = None

    @property
    def T(self) -> "RowBlocks":
        return RowBlocks(self.parts, not self.transposed)

    def reshape(self, shape: tuple[int, int]) -> "RowBlocks":
        return self

    def __rmatmul__(self, left: np.ndarray) -> np.ndarray:
        if self.transposed:
            return np.hstack([left @ part.T for part in self.parts])
        end_offsets = itertools.accumulate(map(len, self.parts))
        return sum(
            left[:, end - len(part) : end] @ part
            for part, end in zip(self.parts, end_offsets)
        )
