"""Orchestration of a single training run, with checkpointing, evaluation and logging."""

import functools
import time
from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit, try_divide, when

from lumaframe.functions.scores import cross_entropy, predicted_class
from lumaframe.kernels.network import Model
from lumaframe.location import Location
from lumaframe.operators import logs
from lumaframe.operators.evaluation import class_report, compute_confusion_counts
from lumaframe.operators.grouping import compute_fingerprint
from lumaframe.operators.scoring import (
    profile_activations,
    compute_averaged_output,
    compute_network_output,
)
from lumaframe.runtime import materialize, spread
from lumaframe.sources.models import publish_model
from lumaframe.sources.tables import overwrite_table
from lumaframe.sources.text import write_lines
from lumaframe.training.recipes import Recipe
from lumaframe.training.run_folder import RunFolder
from lumaframe.training.schedule import BatchSchedule
from lumaframe.training.sharded_state import GRADIENT, ShardedState
from lumaframe.training.trainer import StepMetrics, train

PREDICTION_FILE = "prediction.txt"
LOSS_SMOOTHING = 0.9


class TrainingRun:
    """Trains ``recipe`` on the examples whose ``role`` is 'fit' and generates predictions.

    ``examples`` has the ``key`` columns, ``label``, ``role`` and ``pixels``. If ``folder`` contains
    a checkpoint, training resumes from it and gives the same result as an uninterrupted run. The
    run may be extended or use a different number of towers, but any change to the training rows
    or other settings is rejected.

    ``notes`` holds metadata that is saved with each checkpoint and restored on resume.
    """

    def __init__(
        self,
        examples: DataFrame,
        key: Sequence[str],
        recipe: Recipe,
        folder: Location,
        score_fit_rows: bool = True,
    ):
        self.examples = examples
        self.key = list(key)
        self.recipe = recipe
        self._fit_rows = examples.filter("role = 'fit'")
        self.schedule = BatchSchedule(self._fit_rows, key, recipe)
        self.folder = RunFolder(folder)
        step, self.notes = self.folder.resume(
            recipe.network,
            recipe.rule.slots,
            settings=repr(
                replace(recipe, steps=0, epochs=min(recipe.epochs, 1), towers=1)
            ),
            examples=compute_fingerprint(self._fit_rows, *key, "label", "pixels"),
        )
        if step > self.schedule.steps:
            raise ValueError(
                f"{folder} holds a run that is past step {self.schedule.steps}"
            )
        spark = examples.sparkSession
        read_block = functools.partial(self.folder.read_block, step)
        if step:
            self._state = ShardedState.load(spark, recipe, step, read_block)
        else:
            self._state = ShardedState.new(spark, recipe)
        self._stored_roles: dict[str, DataFrame] = {}
        self._to_score = (
            examples if score_fit_rows else examples.filter("role != 'fit'")
        )
        self._final_predictions: DataFrame | None = None
        self._seconds_per_step = 0.0
        self._predictions_written_at: int | None = None

    @property
    def step(self) -> int:
        return self._state.step

    def steps(self, summaries_every: int | None = None) -> Iterator[StepMetrics]:
        """Train to completion, yielding each step's metrics and optionally writing summaries."""
        return self._train(summaries_every, inspect_every=1)

    def _train(
        self, summaries_every: int | None, inspect_every: int
    ) -> Iterator[StepMetrics]:
        updates = train(
            self._fit_rows, self.schedule, self._state, summaries_every, inspect_every
        )
        try:
            start_time = time.perf_counter()
            for metrics in updates:
                self._seconds_per_step = time.perf_counter() - start_time
                decayed_loss = LOSS_SMOOTHING * self.notes.get("smoothed_loss", 0.0)
                self.notes["smoothed_loss"] = (
                    decayed_loss + (1 - LOSS_SMOOTHING) * metrics.loss
                )
                if summaries_every and metrics.due(summaries_every):
                    self._write_summaries(metrics)
                yield metrics
                start_time = time.perf_counter()
            self.predictions()
        finally:
            self._state.release()

    def epochs(self) -> Iterator[int]:
        """Train to completion, yielding the 1-based epoch number after each epoch."""
        for metrics in self._train(None, inspect_every=self.schedule.steps_per_epoch):
            if metrics.due(self.schedule.steps_per_epoch):
                yield -(-self.step // self.schedule.steps_per_epoch)

    def predictions(self, role: str | None = None) -> DataFrame:
        """Return examples with current ``logits`` and ``prediction``, optionally filtered by role.

        After training completes, predictions are computed once and saved to the 'predictions'
        table.
        """
        role_filter = col("role") == role if role else lit(True)
        if self.step < self.schedule.steps:
            return self._score(self._in_role(role) if role else self._to_score)
        if self._final_predictions is None:
            scored_df = self._score(self._to_score)
            self._final_predictions = overwrite_table(
                scored_df, self.folder.location, "predictions"
            )
        return self._final_predictions.filter(role_filter)

    def measure(self, role: str) -> tuple[float, float]:
        """Return a role's mean cross-entropy and percent accuracy, or NaNs if it has no rows."""
        accuracy = expr("100 * double(prediction = label)")
        means_df = self.predictions(role).agg(
            avg(cross_entropy("logits", "label")), avg(accuracy)
        )
        return tuple(np.array(means_df.first(), float).tolist())

    def save(self) -> None:
        """Checkpoint the weights and optimiser state from the executors, block by block."""
        self._state.save(self.folder, self.notes)

    def release(self, name: str) -> None:
        """Publish the model to the run's ``saved_models`` table, which has one row per model."""
        network = self.recipe.network
        weights = self._state.model().weights
        publish_model(
            Model(network, weights.collect(), self.step), self.folder.location, name
        )

    def log_holdout_accuracy(self) -> float:
        """Log and return the holdout accuracy as a percentage."""
        _, accuracy = self.measure("holdout")
        self.folder.log(logs.ACCURACY_LINE_FORMAT % (self.step, f"{accuracy:.4f}"))
        return accuracy

    def log_loss(
        self, metrics: StepMetrics, line_format: str = logs.LOSS_LINE_FORMAT
    ) -> None:
        self.folder.log(line_format % (metrics.step, f"{metrics.loss:.4f}"))

    def speed_line(self, metrics: StepMetrics) -> str:
        """Format a log line with the time, step, loss, examples/sec and seconds per tower batch."""
        now = f"{datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S.%f}"
        seconds = self._seconds_per_step
        speed_stats = metrics.examples / seconds, seconds / self.recipe.towers
        return logs.SPEED_LINE_FORMAT % (now, metrics.step, metrics.loss, *speed_stats)

    def write_test_predictions(self, order_by: Sequence[str] = ()) -> None:
        """Write each test example's predicted class as text, sorted by ``order_by`` or the key."""
        if self._predictions_written_at != self.step:
            order_by = order_by or self.key
            predictions_df = materialize(
                self.predictions("test").select(*order_by, "prediction")
            )
            write_lines(
                predictions_df,
                "prediction",
                order_by,
                self.folder.location,
                PREDICTION_FILE,
            )
            self._predictions_written_at = self.step

    def write_class_report(self) -> None:
        """Write the holdout confusion counts, accuracy, precision, recall and F1."""
        confusion = compute_confusion_counts(self.predictions("holdout")).toArrow()
        report_df = class_report(
            self.examples.sparkSession.createDataFrame(confusion), by=[]
        )
        accuracy = when(col("label") == -1, try_divide("correct", "support"))
        self._add_table("confusion_counts", confusion)
        self._add_table(
            "class_report", report_df.withColumn("accuracy", accuracy).toArrow()
        )

    def _write_summaries(self, metrics: StepMetrics) -> None:
        """Write this step's scalar summaries, holdout activation profile and tensor histograms."""
        scalars = {
            "total_loss": metrics.loss,
            "total_loss/smoothed": self.notes["smoothed_loss"],
            "learning_rate": self.recipe.rule.rate_at(self.step - 1),
            "step_seconds": self._seconds_per_step,
        }
        flags = (self.recipe.batch_size // self.recipe.towers, self.recipe.towers)
        flags_type = pa.struct({"batch_size": pa.int32(), "towers": pa.int32()})
        self.folder.add_rows(
            "scalar_summaries",
            self.step,
            tag=list(scalars),
            wall_time=[datetime.now(timezone.utc)] * len(scalars),
            reading=list(scalars.values()),
            flags=pa.array([flags] * len(scalars), flags_type),
        )

        profile_df = profile_activations(
            self._in_role("holdout"), self._state.model(averaged=False)
        )
        self._add_table("activation_profiles", profile_df.toArrow())
        rows = [
            {"kind": kind} | histogram
            for kind, slot in (("weights", "raw"), ("gradient", GRADIENT))
            for histogram in self._state.histograms(slot, bins=10)
        ]
        self._add_table("histograms", pa.Table.from_pylist(rows))

    def _in_role(self, role: str) -> DataFrame:
        """Return a role's examples, materialized on first use to avoid repeated full scans."""
        if role not in self._stored_roles:
            role_df = materialize(self.examples.filter(col("role") == role))
            self._stored_roles[role] = spread(role_df, *self.key)
        return self._stored_roles[role]

    def _add_table(self, name: str, table: pa.Table) -> None:
        self.folder.add_rows(
            name, self.step, **dict(zip(table.column_names, table.columns))
        )

    def _score(self, examples: DataFrame) -> DataFrame:
        model = self._state.model()
        passes = self.recipe.passes
        seed = self.recipe.seed
        logits = (
            compute_averaged_output(model, passes, seed)
            if passes > 1
            else compute_network_output(model)
        )
        scored_df = examples.withColumn("logits", logits).drop("pixels")
        return scored_df.withColumn("prediction", predicted_class("logits"))
