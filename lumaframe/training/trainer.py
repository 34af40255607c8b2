"""Synchronous data-parallel training with one update per batch, applied per parameter block.

The schedule for many steps is joined to the examples once and written out partitioned by span (a
short range of steps). The current span is cached, partitioned by tower (model replica). Each step
is then one two-stage Spark query. The towers read the weights from the shared directory and shuffle
their partial gradients by block; the block tasks sum them, apply the optimiser and write the next
state. Only the metrics are collected to the driver. All randomness is keyed, so work lost with an
executor is recomputed deterministically.

For a small network, query startup takes far longer than a step. When the intermediate state is not
inspected, the towers therefore run a span's steps in one barrier stage, with the same result.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lumaframe.batches import (
    Batches,
    flatten_values,
    map_batches,
    map_groups,
    to_record_batch,
    to_ndarray,
)
from lumaframe.functions.random import KeyedRandom
from lumaframe.kernels.layers import Dense, PassContext
from lumaframe.kernels.network import Model
from lumaframe.location import Location
from lumaframe.operators.augmentation import apply_augmentations, build_draw_columns
from lumaframe.runtime import cached, gang_size, scratch_folder
from lumaframe.schema import IMAGE_SHAPE
from lumaframe.sources.tables import create_overwrite_writer
from lumaframe.training.blocks import Block, BlockFiles, LazyWeights
from lumaframe.training.recipes import Recipe
from lumaframe.training.schedule import BatchSchedule
from lumaframe.training.sharded_state import GRADIENT, ShardedState
from lumaframe.training.tower_gradients import GradientCodec
from lumaframe.training.tower_sums import Exchange, TowerAllReduce
from lumaframe.training.updates import State

# Examples to stage at once, unless the table has more: each staging pass costs a full table scan.
STAGE_ROWS = 250_000
# Examples per span of steps. Bounds the rows held by a task, regardless of table size.
SPAN_ROWS = 16_384
# Broadcast join threshold for the schedule, in rows. Each row holds only a few numbers.
BROADCAST_ROWS = 300_000
# Dense layers with at least this many weights send their gradient as two low-rank factors.
FACTORED_WEIGHTS = 1 << 20
# Maximum number of weights for which every tower can keep the state in memory between steps.
MAX_RESIDENT_WEIGHTS = 1 << 22
# With in-memory state a step takes milliseconds, so factoring pays off from this many weights.
MIN_RESIDENT_FACTORED_WEIGHTS = 1 << 16
# Just below the upper limit of glibc's dynamic mmap threshold.
_MALLOC_WARMUP_BYTES = 31 << 20

# Sentinel block ID for a tower's metrics: loss, correct predictions and example count.
_METRICS_BLOCK_ID = -1


class TrainingDivergedError(FloatingPointError):
    """Raised when the loss becomes NaN."""


@dataclass(frozen=True)
class StepMetrics:
    """Metrics for one step (1-based). Batch loss and accuracy are measured before the update."""

    step: int
    loss: float
    accuracy: float
    examples: int
    is_last: bool

    def due(self, interval: int) -> bool:
        """Return whether this step is a multiple of ``interval`` or the final step."""
        return self.is_last or self.step % interval == 0


def train(
    examples: DataFrame,
    schedule: BatchSchedule,
    state: ShardedState,
    keep_gradient_every: int | None = None,
    inspect_every: int = 1,
) -> Iterator[StepMetrics]:
    """Advance ``state`` to the end of the schedule, yielding metrics after every update.

    ``examples`` must contain the schedule's key columns, ``label`` and ``pixels``. Every
    ``keep_gradient_every`` steps and on the final step, the state also includes the ``GRADIENT``
    slot. A failed step leaves the state unchanged.

    If the caller only reads the state every ``inspect_every`` steps, the steps in between may run,
    and fail, as a unit. Metrics are still yielded for each step, but the state may be ahead of them.
    """
    recipe = schedule.recipe
    if (
        inspect_every > 1
        and not keep_gradient_every
        and _can_keep_state_resident(recipe)
    ):
        yield from _train_in_multi_step_stages(examples, schedule, state, inspect_every)
        return
    for steps, span_df, num_gang_tasks in _iter_cached_step_ranges(
        examples, schedule, state.step, _uses_batch_norm(recipe)
    ):
        for step in steps:
            is_last = step + 1 == schedule.steps
            keep_gradient = bool(keep_gradient_every) and (
                is_last or (step + 1) % keep_gradient_every == 0
            )
            with state.advancing() as next_files:
                update = _SingleStepUpdate(
                    recipe,
                    state.files,
                    next_files,
                    _select_factored_layers(recipe),
                    num_gang_tasks,
                    keep_gradient,
                )
                batch_df = span_df.filter(f"step = {step}")
                metrics = _build_step_metrics(
                    schedule, step, *update.run(batch_df, state.tasks)
                )
            yield metrics


def _train_in_multi_step_stages(
    examples: DataFrame,
    schedule: BatchSchedule,
    state: ShardedState,
    inspect_every: int,
) -> Iterator[StepMetrics]:
    for steps, span_df, num_gang_tasks in _iter_cached_step_ranges(
        examples, schedule, state.step, as_gang=True
    ):
        boundaries = [step for step in steps[1:] if step % inspect_every == 0]
        for start, end in itertools.pairwise([steps.start, *boundaries, steps.stop]):
            with state.advancing(end - start) as next_files:
                step_totals = _MultiStepStage(
                    schedule.recipe, state.files, next_files, num_gang_tasks
                ).run(span_df)
                metrics = [
                    _build_step_metrics(schedule, step, *totals)
                    for step, totals in step_totals
                ]
            yield from metrics


def _build_step_metrics(
    schedule: BatchSchedule,
    step: int,
    loss_sum: float,
    num_correct: float,
    num_examples: float,
    penalty: float,
) -> StepMetrics:
    if math.isnan(loss := loss_sum / num_examples + penalty):
        raise TrainingDivergedError(f"the loss became NaN in step {step + 1}")
    return StepMetrics(
        step + 1,
        loss,
        num_correct / num_examples,
        int(num_examples),
        step + 1 == schedule.steps,
    )


@dataclass(frozen=True)
class _SingleStepUpdate:
    """One training step that reads the state from ``before`` and writes it to ``after``.

    The weight gradient of a ``factored`` layer is the product of its inputs and output gradients,
    which have one row per example. The towers send those rows, about 1% of the product's size, and
    each block computes its own rows of the product. If ``gang`` is greater than 1, that many tasks
    all-reduce their batch sums.
    """

    recipe: Recipe
    before: BlockFiles
    after: BlockFiles
    factored: frozenset[int]
    gang: int
    keep_gradient: bool

    def run(self, batch_df: DataFrame, tasks: int) -> list[float]:
        """Apply the update and return the loss sum, correct count, example count and penalty."""
        schema = "block int, task int, tower int, examples int, vals binary"
        gradients_df = map_batches(
            batch_df, self._run_towers, schema, barrier=self.gang > 1
        )
        by_block = gradients_df.repartitionById(tasks, "task").groupBy("task", "block")
        metrics_df = map_groups(
            by_block, self._update_block, "block bigint, figures array<double>"
        )
        return np.sum(
            [row.figures for row in sorted(metrics_df.collect())], axis=0
        ).tolist()

    def _run_towers(self, batches: Batches) -> Batches:
        batches, all_reduce = list(batches), np.asarray
        if self.gang > 1:
            all_reduce = TowerAllReduce(
                self.after.folder, self.gang, takes_part=bool(batches)
            ).add_up
        blocks = sorted(self.before.blocks, key=lambda block: -math.prod(block.shape))
        for tower, shard in _iter_tower_shards(
            batches, together=_uses_batch_norm(self.recipe)
        ):
            weights = LazyWeights(self.before, "raw")
            metrics, gradient_sum, factors = _compute_shard_gradient(
                self.recipe, weights, shard, all_reduce, self.factored
            )
            yield _build_partial_gradient_batch(
                _METRICS_BLOCK_ID, 0, tower, len(shard), metrics
            )
            for task, block in enumerate(blocks):
                values = gradient_sum[block.span]
                if self._is_factored(block):
                    layer_factors = factors[block.param.layer_no]
                    values = np.hstack(
                        [
                            layer_factors[:, block.rows],
                            layer_factors[:, block.param.shape[0] :],
                        ]
                    )
                yield _build_partial_gradient_batch(
                    block.number, task, tower, len(shard), values
                )

    def _update_block(self, parts: pa.Table) -> pa.Table:
        block_id = parts["block"][0].as_py()
        payloads = parts.sort_by("tower")["vals"]
        if block_id == _METRICS_BLOCK_ID:
            metrics = (
                flatten_values(payloads, np.float64).reshape(len(parts), -1).sum(axis=0)
            )
            return pa.table({"block": [block_id], "figures": [[*metrics, 0.0]]})

        block = self.before.blocks[block_id]
        optimizer = self.recipe.rule
        values = flatten_values(payloads, np.float32)
        num_examples = pc.sum(parts["examples"]).as_py()
        if self._is_factored(block):
            inputs, output_grads = np.hsplit(
                values.reshape(num_examples, -1), [block.shape[0]]
            )
            gradient = (inputs.T @ (output_grads / num_examples)).ravel()
        else:
            gradient_sum = values.reshape(len(parts), -1).sum(axis=0, dtype=np.float64)
            gradient = gradient_sum.astype(np.float32) / num_examples
        state = self.before.read_state(block)
        penalty = optimizer.penalty(state["raw"], block.param)
        optimizer.apply_to(state, gradient, block.param)
        self.after.write_state(block, state.tensors)
        if self.keep_gradient:
            self.after.write(block, GRADIENT, gradient)
        return pa.table({"block": [block_id], "figures": [[0.0, 0.0, 0.0, penalty]]})

    def _is_factored(self, block: Block) -> bool:
        return block.param.name == "weights" and block.param.layer_no in self.factored


@dataclass(frozen=True)
class _MultiStepStage:
    """Runs all steps from state ``before`` to state ``after`` in one stage of ``gang`` tasks.

    In each step the tasks all-gather their towers' gradients, factored for large dense layers.
    Each task applies the optimiser to its own slice of the weights, then all-gathers the result.
    """

    recipe: Recipe
    before: BlockFiles
    after: BlockFiles
    gang: int

    def run(self, span_df: DataFrame) -> list[tuple[int, list[float]]]:
        """Apply the updates and return each step with its totals, as in ``_SingleStepUpdate.run``."""
        steps_df = span_df.filter(
            f"step >= {self.before.step} AND step < {self.after.step}"
        )
        schema = "step bigint, figures array<double>"
        metrics_df = map_batches(
            steps_df, self._run_steps, schema, barrier=self.gang > 1
        )
        # Spark retries a failed barrier stage only if it is followed by a shuffle.
        return sorted(metrics_df.repartition("step").collect())

    def _run_steps(self, batches: Batches) -> Batches:
        _raise_malloc_threshold()
        partition_id = TaskContext.get().partitionId()
        blocks = self.before.blocks
        batches_by_step = _group_batches_by_step(batches)
        num_weights = self.recipe.network.size
        local_slice = slice(
            num_weights * partition_id // self.gang,
            num_weights * (partition_id + 1) // self.gang,
        )
        tensors = np.hstack([self.before.read_state(block).tensors for block in blocks])
        exchange = Exchange(self.after.folder, self.gang)
        steps = range(self.before.step, self.after.step)
        metrics = []
        for step in steps:
            state = State(step, self.before.slots, tensors)
            metrics.append(
                self._take_step(
                    state, batches_by_step.pop(step, []), local_slice, exchange
                )
            )

        state_shards = exchange.gather(tensors[:, local_slice])
        tensors = np.hstack([shard.reshape(len(tensors), -1) for shard in state_shards])
        for block in blocks[partition_id :: self.gang]:
            self.after.write_state(block, tensors[:, block.span])
        if partition_id == 0:
            yield to_record_batch(
                step=np.array(steps, np.int64), figures=np.array(metrics)
            )

    def _take_step(
        self,
        state: State,
        batches: list[pa.RecordBatch],
        local_slice: slice,
        exchange: Exchange,
    ) -> list[float]:
        optimizer = self.recipe.rule
        weights = state["raw"]
        factored = _select_factored_layers(self.recipe, MIN_RESIDENT_FACTORED_WEIGHTS)
        codec = GradientCodec(self.recipe.network, factored)
        local_payload = codec.pack(
            (
                tower,
                *_compute_shard_gradient(
                    self.recipe, weights, shard, factored=factored
                ),
            )
            for tower, shard in _iter_tower_shards(batches, together=False)
        )
        towers = codec.unpack(exchange.gather(local_payload))
        metrics = np.sum([tower.tally for tower in towers], axis=0)

        penalty = sum(
            optimizer.penalty(weights[b.span], b.param) for b in self.before.blocks
        )
        for param in self.recipe.network.params:
            overlap = slice(
                max(param.span.start, local_slice.start),
                min(param.span.stop, local_slice.stop),
            )
            if overlap.start < overlap.stop:
                gradient_sum = codec.add_up(towers, param, overlap)
                optimizer.apply_to(
                    state.part(overlap),
                    gradient_sum.astype(np.float32) / int(metrics[2]),
                    param,
                )
        np.concatenate(exchange.gather(weights[local_slice]), out=weights)
        return [*metrics, penalty]


def _raise_malloc_threshold() -> None:
    """Raise glibc's mmap threshold to avoid page faults on each step's temporary arrays.

    glibc returns freed memory to the OS until a larger block has been freed, so free one up front.
    """
    np.empty(_MALLOC_WARMUP_BYTES, np.uint8)


def _compute_shard_gradient(
    recipe: Recipe,
    weights: np.ndarray | LazyWeights,
    shard: pa.Table,
    over_batch: Callable = np.asarray,
    factored: frozenset[int] = frozenset(),
) -> tuple:
    """Return a shard's metrics, summed gradient and gradient factors for the ``factored`` layers."""
    scalars = shard.drop_columns("pixels")
    columns = {name: scalars[name].to_numpy() for name in scalars.column_names}
    images = apply_augmentations(
        recipe.distortions, to_ndarray(shard["pixels"], IMAGE_SHAPE), columns
    )
    context = PassContext(
        int(columns["batch_seed"][0]), columns["row_seed"], over_batch=over_batch
    )
    model = Model(recipe.network, weights)
    gradient_sum = np.zeros(recipe.network.size, np.float32)
    factors = {layer_no: [] for layer_no in factored}
    metrics = model.add_gradient(
        images, columns["label"], gradient_sum, context, factors
    )
    return (
        metrics,
        gradient_sum,
        {
            layer_no: np.vstack(rows, dtype=np.float32)
            for layer_no, rows in factors.items()
        },
    )


def _iter_cached_step_ranges(
    examples: DataFrame, schedule: BatchSchedule, first: int, as_gang: bool
) -> Iterator[tuple[range, DataFrame, int]]:
    """Yield each remaining span's step range, examples (cached, partitioned by tower) and gang size.

    Towers that all-reduce must run concurrently, so ``as_gang`` caps the partition count at the
    number of tasks that can run at once.
    """
    spark = examples.sparkSession
    recipe = schedule.recipe
    steps_per_span = math.ceil(SPAN_ROWS / recipe.batch_size)
    steps_per_stage = steps_per_span * math.ceil(
        max(STAGE_ROWS, 2 * schedule.population) / SPAN_ROWS
    )
    for start in range(first, schedule.steps, steps_per_stage):
        staged_steps = range(start, min(start + steps_per_stage, schedule.steps))
        with scratch_folder(spark) as folder:
            for span_index, span_df in enumerate(
                _stage(examples, schedule, staged_steps, steps_per_span, folder)
            ):
                num_partitions, num_gang_tasks = recipe.towers, 1
                if as_gang:
                    num_partitions = num_gang_tasks = min(
                        num_partitions, gang_size(spark)
                    )
                partitioned_df = span_df.repartitionById(num_partitions, "tower")
                with cached(
                    partitioned_df.sortWithinPartitions("step", "slot")
                ) as cached_df:
                    yield staged_steps[span_index * steps_per_span :][
                        :steps_per_span
                    ], cached_df, num_gang_tasks


def _stage(
    examples: DataFrame,
    schedule: BatchSchedule,
    steps: range,
    steps_per_span: int,
    folder: Location,
) -> Iterator[DataFrame]:
    """Write the examples for ``steps``, one task per span, and yield each span with random columns."""
    recipe = schedule.recipe
    num_spans = math.ceil(len(steps) / steps_per_span)
    example_rng = KeyedRandom(recipe.seed, ["step", "slot"])
    random_columns = build_draw_columns(recipe.distortions, example_rng) | {
        "row_seed": example_rng.bits("dropout"),
        "batch_seed": KeyedRandom(recipe.seed, ["step"]).bits("pooling"),
    }
    joined_df = (
        schedule.between(steps.start, steps.stop)
        .hint(
            "broadcast" if len(steps) * recipe.batch_size <= BROADCAST_ROWS else "merge"
        )
        .join(examples.select(*schedule.key, "label", "pixels"), schedule.key)
        .drop(*schedule.key)
    )
    with_span_df = joined_df.withColumn(
        "span", expr(f"int((step - {steps.start}) DIV {steps_per_span})")
    )
    create_overwrite_writer(
        with_span_df.repartitionById(num_spans, "span"), ["span"], wide=True
    ).parquet(str(folder))
    for span in range(num_spans):
        span_df = joined_df.sparkSession.read.schema(joined_df.schema).parquet(
            str(folder / f"span={span}")
        )
        yield span_df.withColumns(random_columns)


def _uses_batch_norm(recipe: Recipe) -> bool:
    return bool(recipe.network.spans("mean"))


def _can_keep_state_resident(recipe: Recipe) -> bool:
    is_small = (
        recipe.network.size <= MAX_RESIDENT_WEIGHTS
        and not _select_factored_layers(recipe)
    )
    return is_small and not _uses_batch_norm(recipe)


def _select_factored_layers(
    recipe: Recipe, min_weights: int | None = None
) -> frozenset[int]:
    min_weights = FACTORED_WEIGHTS if min_weights is None else min_weights
    return frozenset(
        param.layer_no
        for param in recipe.network.params
        if isinstance(recipe.network.layers[param.layer_no], Dense)
        and math.prod(param.shape)
        >= max(min_weights, recipe.batch_size * sum(param.shape))
    )


def _group_batches_by_step(batches: Batches) -> dict[int, list[pa.RecordBatch]]:
    """Split a task's record batches wherever ``step`` changes and group the slices by step."""
    batches_by_step = {}
    for batch in batches:
        steps = batch["step"].to_numpy()
        starts = np.flatnonzero(np.diff(steps, prepend=-1)).tolist()
        for start, end in itertools.pairwise([*starts, len(steps)]):
            batches_by_step.setdefault(int(steps[start]), []).append(batch[start:end])
    return batches_by_step


def _iter_tower_shards(
    batches: list[pa.RecordBatch], together: bool
) -> Iterator[tuple[int, pa.Table]]:
    """Yield a task's rows per tower or, if ``together``, as one shard under the lowest tower ID."""
    if batches:
        table = pa.Table.from_batches(batches)
        towers = pc.unique(table["tower"]).to_pylist()
        if together:
            yield min(towers), table
        else:
            yield from (
                (tower, table.filter(pc.equal(table["tower"], tower)))
                for tower in towers
            )


def _build_partial_gradient_batch(
    block: int, task: int, tower: int, examples: int, values: np.ndarray
) -> pa.RecordBatch:
    metadata = {"block": block, "task": task, "tower": tower, "examples": examples}
    columns = {name: np.array([value], np.int32) for name, value in metadata.items()}
    return to_record_batch(**columns, vals=values.reshape(1, -1).view(np.uint8))
