"""Weights and optimiser state, sharded in shared storage and processed only by executor tasks.

Each step's state is derived from the previous one and written to a new folder. Task retries are
therefore idempotent, and losing an executor loses no state. The driver holds only the folder
paths, so a model can be far larger than driver memory.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import SparkSession

from lumaframe.batches import Batches, map_batches
from lumaframe.kernels.network import Model, Network
from lumaframe.runtime import ScratchFolder, get_total_cores
from lumaframe.training.blocks import Block, BlockFiles, LazyWeights, split_into_blocks
from lumaframe.training.recipes import Recipe
from lumaframe.training.run_folder import RunFolder
from lumaframe.training.starts import WeightInitializer
from lumaframe.training.updates import State

# Optional slot that stores a step's mean gradient.
GRADIENT = "gradient"
# Below this many weights, task launch overhead exceeds the cost of the update.
MIN_TASK_WEIGHTS = 1 << 17


class ShardedState:
    """The current training state of a run, stored in ``files``.

    The files are deleted by ``release``, or on exiting a ``with`` block.
    """

    def __init__(
        self,
        spark: SparkSession,
        network: Network,
        slots: tuple[str, ...],
        step: int,
        block_weights: int,
        dtype: DTypeLike = np.float32,
    ):
        self._spark = spark
        self._network = network
        self._block_weights = block_weights
        self._scratch = ScratchFolder(spark)
        blocks = split_into_blocks(network, block_weights)
        self.files = BlockFiles(
            self._scratch.folder, step, slots, blocks, np.dtype(dtype)
        )

    def __enter__(self) -> ShardedState:
        return self

    def __exit__(self, *_) -> None:
        self.release()

    @classmethod
    def new(cls, spark: SparkSession, recipe: Recipe) -> ShardedState:
        """Create the state for a new run, initializing the weights on the executors."""
        state = cls(spark, recipe.network, recipe.rule.slots, 0, recipe.block_weights)
        files = state.files
        initializer = WeightInitializer(
            recipe.network, recipe.start, recipe.seed, recipe.gain
        )
        groups = initializer.groups(files.blocks)

        def initialize_group(group_index: int) -> None:
            for block, weights in initializer.draw(group_index, groups[group_index]):
                files.write_state(block, recipe.rule.start(weights).tensors)

        _map_in_tasks(spark, initialize_group, range(len(groups)), tasks=len(groups))
        return state

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        recipe: Recipe,
        step: int,
        reader: Callable[[Block], np.ndarray],
    ) -> ShardedState:
        """Restore a run's state from its checkpoint at ``step``."""
        state = cls(
            spark, recipe.network, recipe.rule.slots, step, recipe.block_weights
        )
        state.fill(reader)
        return state

    def fill(self, reader: Callable[[Block], np.ndarray]) -> None:
        """Load every checkpoint block on the executors. ``reader`` returns one row per slot."""
        files = self.files
        self.for_each_block(lambda block: files.write_state(block, reader(block)))

    def save(self, run: RunFolder, notes: dict) -> None:
        """Write a checkpoint from the executors, block by block."""
        files = self.files
        with run.saving(
            self._network, files.slots, self.step, notes, self._block_weights
        ) as write:
            self.for_each_block(
                lambda block: write(block, files.read_state(block).tensors)
            )

    @property
    def step(self) -> int:
        return self.files.step

    @property
    def tasks(self) -> int:
        """Number of tasks the blocks are distributed across. Each processes one block at a time."""
        tasks_by_size = math.ceil(self._network.size / MIN_TASK_WEIGHTS)
        return min(
            len(self.files.blocks), get_total_cores(self._spark), max(2, tasks_by_size)
        )

    @contextmanager
    def advancing(self, steps: int = 1) -> Iterator[BlockFiles]:
        """Yield staging files for the state ``steps`` ahead, and make them current on success."""
        scratch = ScratchFolder(self._spark)
        next_files = replace(self.files, folder=scratch.folder, step=self.step + steps)
        try:
            yield next_files
            self.files, self._scratch, scratch = next_files, scratch, self._scratch
        finally:
            scratch.remove()

    def model(self, averaged: bool = True) -> Model:
        """Return a lazily loaded model for use in tasks, valid until the next step.

        Uses the moving-average weights if requested and available.
        """
        slot = "averaged" if averaged and "averaged" in self.files.slots else "raw"
        return Model(self._network, LazyWeights(self.files, slot), self.step)

    def for_each_block(self, func: Callable[[Block], Sequence[float] | None]) -> list:
        """Apply ``func`` to every block on the executors and collect its small numeric results."""
        return _map_in_tasks(self._spark, func, self.files.blocks, self.tasks)

    def histograms(self, slot: str, bins: int) -> Iterator[dict]:
        """Yield one histogram per parameter: ``base_name``, ``low``, ``high`` and ``counts``."""
        files = self.files
        bounds = self.for_each_block(
            lambda block: np.quantile(files.read(block, slot), [0, 1])
        )
        grouped = itertools.groupby(
            files.blocks, lambda block: self._network.label(block.param)
        )
        block_ids_by_param = {
            name: [block.number for block in blocks] for name, blocks in grouped
        }
        ranges = np.array(bounds)
        for block_ids in block_ids_by_param.values():
            ranges[block_ids] = np.histogram_bin_edges(ranges[block_ids], bins=1)

        def compute_bin_counts(block: Block) -> np.ndarray:
            values = files.read(block, slot).astype(np.float64)
            return np.histogram(values, bins, tuple(ranges[block.number]))[0]

        counts = np.array(self.for_each_block(compute_bin_counts), np.int64)
        for name, block_ids in block_ids_by_param.items():
            low, high = ranges[block_ids[0]]
            yield {
                "base_name": name,
                "low": low,
                "high": high,
                "counts": counts[block_ids].sum(axis=0),
            }

    def collect(self) -> State:
        """Collect a copy of the full state to the driver. The model must fit in memory."""
        tensors = [LazyWeights(self.files, slot).collect() for slot in self.files.slots]
        return State(self.step, self.files.slots, np.stack(tensors))

    def release(self) -> None:
        self._scratch.remove()


def _map_in_tasks(
    spark: SparkSession, func: Callable, items: Sequence, tasks: int
) -> list:
    """Apply ``func`` to the items, assigned to tasks round-robin, and return results in order."""

    def process_partition(batches: Batches) -> Batches:
        for task_id in (
            row_id for batch in batches for row_id in batch["id"].to_pylist()
        ):
            for index in range(task_id, len(items), tasks):
                result = func(items[index])
                values = None if result is None else np.asarray(result, np.float64)
                column = pa.array([values], pa.list_(pa.float64()))
                yield pa.record_batch({"number": [index], "figures": column})

    task_ids_df = spark.range(tasks, numPartitions=tasks)
    results_df = map_batches(
        task_ids_df, process_partition, "number bigint, figures array<double>"
    )
    return [values for _, values in sorted(results_df.collect())]
