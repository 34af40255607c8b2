"""Synchronous full-batch gradient descent, with weights updated block by block.

Each step is one Spark query. Tasks aggregate their partition of the examples into a partial
gradient, which is shuffled by weight block. Each block's reducer applies the optimiser and writes
the next state to the shared folder. Images are never shuffled, and only two losses are collected
to the driver.
"""

import functools
import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lumaframe.batches import Batches, iter_chunks, to_ndarray
from lumaframe.kernels.network import Model
from lumaframe.location import Location
from lumaframe.operators.grouping import compute_fingerprint
from lumaframe.operators.reduction import KeyedVectors, sum_by_key
from lumaframe.runtime import cached
from lumaframe.schema import IMAGE_SHAPE
from lumaframe.training.blocks import WEIGHTS_PER_BLOCK, BlockFiles
from lumaframe.training.run_folder import RunFolder
from lumaframe.training.sharded_state import ShardedState
from lumaframe.training.updates import Optimizer

# Sentinel block ID used as the shuffle key for the loss sums and row counts.
_LOSS_BLOCK_ID = -1
_MEAN_LOSS_SCHEMA = pa.schema({"train_loss": pa.float64(), "other_loss": pa.float64()})


def train_full_batch(
    examples: DataFrame,
    initial_model: Model,
    optimizer: Optimizer,
    num_updates: int,
    folder: Location,
    save_every: int = 5,
    block_weights: int = WEIGHTS_PER_BLOCK,
) -> list[list]:
    """Train with full-batch gradient descent and return the learning curve.

    The curve has a (step, train loss, other loss) entry before each update and after the last.
    ``examples`` has ``is_train``, ``label`` and ``pixels``. The curve is empty if there are no
    training rows, and the other loss is None if there are only training rows. Computation uses the
    dtype of ``initial_model``. Training resumes from the latest checkpoint in ``folder``, and fails
    if that checkpoint was created with different initial weights, examples or settings.
    """
    run_folder = RunFolder(folder)
    network = initial_model.network
    step, metadata = run_folder.resume(
        network,
        optimizer.slots,
        settings=f"{optimizer}, from weights {hashlib.sha256(initial_model.weights).hexdigest()}",
        examples=compute_fingerprint(examples, "is_train", "label", "pixels"),
        blocks=str(block_weights),
    )
    curve = metadata.setdefault("curve", [])
    if step > num_updates or examples.filter("is_train").isEmpty():
        return curve[: num_updates + 1]

    state_args = (
        network,
        optimizer.slots,
        step,
        block_weights,
        initial_model.weights.dtype,
    )
    with (
        ShardedState(examples.sparkSession, *state_args) as state,
        cached(examples.select("is_train", "label", "pixels")) as df,
    ):
        if step:
            state.fill(functools.partial(run_folder.read_block, step))
        else:
            for block in state.files.blocks:
                state.files.write_state(
                    block, optimizer.start(initial_model.weights[block.span]).tensors
                )
        while state.step < num_updates:
            with state.advancing() as next_files:
                update_pass = _FullBatchPass(
                    state.model(averaged=False), optimizer, state.files, next_files
                )
                curve.append([state.step, *update_pass.run(df)])
            if state.step % save_every == 0 or state.step == num_updates:
                state.save(run_folder, metadata)
        return [
            *curve,
            [
                num_updates,
                *_FullBatchPass(
                    state.model(averaged=False), optimizer, state.files
                ).run(df),
            ],
        ]


@dataclass(frozen=True)
class _FullBatchPass:
    """One pass over all examples. Updated state is computed and written only if ``after`` is set."""

    model: Model
    rule: Optimizer
    before: BlockFiles
    after: BlockFiles | None = None

    def run(self, examples: DataFrame) -> tuple[float, float | None]:
        """Run the pass and return the pre-update mean losses of training and non-training rows."""
        schema = "train_loss double, other_loss double"
        (losses,) = sum_by_key(
            examples, self._partial_sums, self._finish, schema
        ).collect()
        return tuple(losses)

    def _partial_sums(self, batches: Batches) -> KeyedVectors:
        model = self.model
        losses = np.zeros(2)
        counts = np.zeros(2)
        gradient = np.zeros(model.network.size if self.after else 0)
        for chunk in iter_chunks(batches, model.network.rows_per_pass):
            images = to_ndarray(chunk["pixels"], IMAGE_SHAPE)
            labels = chunk["label"].to_numpy()
            is_train = chunk["is_train"].to_numpy(zero_copy_only=False)
            if self.after:
                losses[0] += model.add_gradient(
                    images[is_train], labels[is_train], gradient
                )[0]
            else:
                losses[0] += self._summed_loss(images[is_train], labels[is_train])
            losses[1] += self._summed_loss(images[~is_train], labels[~is_train])
            counts += is_train.sum(), (~is_train).sum()
        yield _LOSS_BLOCK_ID, np.append(losses, counts)
        if self.after and counts[0]:
            for block in self.before.blocks:
                yield block.number, np.append(gradient[block.span], counts[0])

    def _summed_loss(self, images: np.ndarray, labels: np.ndarray) -> float:
        return (
            self.model.losses(self.model.scores(images), labels)[0].sum()
            if len(labels)
            else 0.0
        )

    def _finish(self, block_id: int, sums: np.ndarray) -> pa.RecordBatch:
        if block_id == _LOSS_BLOCK_ID:
            means = [
                [loss / count if count else None]
                for loss, count in sums.reshape(2, 2).T
            ]
            return pa.record_batch(means, schema=_MEAN_LOSS_SCHEMA)
        block = self.before.blocks[block_id]
        state = self.before.read_state(block)
        self.rule.apply_to(state, sums[:-1] / sums[-1], block.param)
        self.after.write_state(block, state.tensors)
        return pa.RecordBatch.from_pylist([], _MEAN_LOSS_SCHEMA)
