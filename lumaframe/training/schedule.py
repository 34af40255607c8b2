"""Deterministic assignment of examples to training steps and towers.

The schedule depends only on the recipe and the example keys, so it is unaffected by cluster size
or restarts. Each step processes one batch as defined by the recipe, regardless of table size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence

from lumaframe.operators.ordering import with_row_number
from lumaframe.operators.sampling import draw_minibatches, shuffle_per_epoch
from lumaframe.runtime import materialize
from lumaframe.training.recipes import Recipe


class BatchSchedule:
    def __init__(self, examples: DataFrame, key: Sequence[str], recipe: Recipe):
        self.key, self.recipe = list(key), recipe
        is_fixed = recipe.order == "fixed"
        self._keys = materialize(
            examples.select(*key, *(["batch_no", "slot"] if is_fixed else []))
        )
        self.population = self._keys.count()
        if is_fixed and self.population:
            self.steps_per_epoch = self._keys.agg(F.max("batch_no")).first()[0] + 1
        else:
            self.steps_per_epoch = max(
                1, math.ceil(self.population / recipe.batch_size)
            )
        steps = recipe.epochs * self.steps_per_epoch or recipe.steps
        self.steps = steps if self.population else 0

    def between(self, start: int, end: int) -> DataFrame:
        """Return each example's key, ``step``, batch ``slot`` and ``tower`` for the given steps.

        ``start`` is inclusive and ``end`` is exclusive.
        """
        steps = range(start, end)
        if self.recipe.order == "random":
            df = self._independent_batches(steps)
        elif self.recipe.order == "shuffled" and not self.recipe.epochs:
            df = self._unbroken_batches(steps)
        else:
            df = self._batches_by_epoch(steps)
        return df.filter(f"step >= {start} AND step < {end}").selectExpr(
            *self.key, "step", "slot", f"int(slot % {self.recipe.towers}) AS tower"
        )

    def _independent_batches(self, steps: range) -> DataFrame:
        indexed_df = with_row_number(self._keys, self.key)
        size = self.recipe.batch_size
        sampled_df = draw_minibatches(
            indexed_df, self.population, size, steps, self.recipe.seed
        )
        return sampled_df.withColumnRenamed("draw", "step")

    def _unbroken_batches(self, steps: range) -> DataFrame:
        """Build batches from concatenated shuffled epochs, so that every batch is full."""
        size = self.recipe.batch_size
        num_rows = self.population
        epochs = range(
            steps.start * size // num_rows, (steps.stop * size - 1) // num_rows + 1
        )
        df = shuffle_per_epoch(self._keys, self.key, epochs, self.recipe.seed)
        offset = f"(epoch * {num_rows}L + pos)"
        return df.selectExpr(
            "*", f"{offset} DIV {size} AS step", f"int({offset} % {size}) AS slot"
        )

    def _batches_by_epoch(self, steps: range) -> DataFrame:
        """Build batches that do not cross epoch boundaries.

        In a shuffled epoch the partial batch comes first: an update from only a few images is
        noisy, and should not be the last one before the model is evaluated and saved.
        """
        size = self.recipe.batch_size
        steps_per_epoch = self.steps_per_epoch
        epochs = range(
            steps.start // steps_per_epoch, (steps.stop - 1) // steps_per_epoch + 1
        )
        if self.recipe.order == "fixed":
            epoch_numbers = sequence(lit(epochs[0]), lit(epochs[-1]))
            df = self._keys.withColumn("epoch", explode(epoch_numbers))
        else:
            df = shuffle_per_epoch(self._keys, self.key, epochs, self.recipe.seed)
            df = df.withColumn("pos", col("pos") + -self.population % size)
            df = df.selectExpr(
                "*", f"pos DIV {size} AS batch_no", f"int(pos % {size}) AS slot"
            )
        return df.withColumn("step", expr(f"epoch * {steps_per_epoch}L + batch_no"))
