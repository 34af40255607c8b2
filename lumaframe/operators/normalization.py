"""Normalise features using per-batch or dataset-wide statistics."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, zeroifnull

from lumaframe.batches import (
    Batches,
    iter_chunks,
    image_column,
    map_groups,
    to_arrow_array,
    to_ndarray,
)
from lumaframe.functions.arrays import array_literal
from lumaframe.operators.ordering import group_by_batch
from lumaframe.operators.reduction import collect_sum
from lumaframe.schema import IMAGE_SHAPE, Shape


def normalize_batches(
    images_df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str],
    batch_size: int,
    per_channel: bool,
    epsilon: float,
    scale: float = 1.0,
    shift: float = 0.0,
    divisor: float = 256,
    shape: Shape = IMAGE_SHAPE,
) -> DataFrame:
    """Batch-normalise ``pixels / divisor`` over consecutive batches of ``batch_size`` images.

    By default, the mean and variance are computed per pixel position and channel. With
    ``per_channel``, they are computed per channel and also returned as ``means`` and ``variances``.
    """
    key_cols = [*order_cols, *group_cols]

    def normalize_batch(batch: pa.Table) -> pa.Table:
        values = to_ndarray(batch["pixels"], [shape.size]) / divisor
        num_features = shape.channels if per_channel else shape.size
        means = values.mean(axis=0).reshape(-1, num_features).mean(axis=0)
        values -= np.resize(means, shape.size)
        sum_squares = np.einsum("ij,ij->j", values, values)
        variances = sum_squares.reshape(-1, num_features).mean(axis=0) / len(values)
        values *= np.resize(scale / np.sqrt(variances + epsilon), shape.size)

        result = batch.select([*key_cols, "batch_no"])
        if per_channel:
            for name, moment in (("means", means), ("variances", variances)):
                result = result.append_column(
                    name, to_arrow_array(np.tile(moment, (len(batch), 1)))
                )
        return result.append_column(
            "tensor", to_arrow_array((values + shift).astype(np.float32))
        )

    moments_ddl = (
        "means array<double>, variances array<double>, " if per_channel else ""
    )
    schema = f"{images_df.select(*key_cols).schema.toNullable().toDDL()}, batch_no bigint, {moments_ddl}"
    batches = group_by_batch(
        images_df.select(*key_cols, "pixels"), order_cols, batch_size, group_cols
    )
    return map_groups(batches, normalize_batch, f"{schema}tensor array<float>")


def compute_feature_means(df: DataFrame, column: str, length: int) -> np.ndarray:
    """Return the element-wise mean of a binary or numeric array column; zeros for empty input."""

    def compute_sums_and_counts(batches: Batches) -> Iterator[np.ndarray]:
        for chunk in iter_chunks(batches):
            yield np.append(
                to_ndarray(chunk[0], [length]).sum(axis=0, dtype=np.float64), len(chunk)
            )

    total = collect_sum(df.select(column).dropna(), compute_sums_and_counts, length + 1)
    return total[:-1] / max(total[-1], 1)


def center_and_scale(column: str, means: np.ndarray, divisor: float = 1) -> Column:
    """Compute ``(column - means) / divisor`` element-wise."""

    def subtract_means(values: np.ndarray) -> np.ndarray:
        return (values - means) / divisor

    return image_column(subtract_means, "array<double>", means.shape, column)


@dataclass(frozen=True)
class Scaler:
    """Standardises short feature vectors using fitted means and population standard deviations."""

    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, column: str, length: int) -> "Scaler":
        vectors = array_to_vector(col(column).cast("array<double>"))
        summary = Summarizer.metrics("count", "mean", "variance").summary(vectors)
        # Grouping by a constant returns no rows for empty input, where a global aggregate fails.
        summary_rows = df.groupBy(lit("all")).agg(summary.alias("moments")).collect()
        if not summary_rows:
            return cls(np.zeros(length), np.zeros(length))
        count, mean, variance = summary_rows[0].moments
        return cls(mean.toArray(), np.sqrt(variance.toArray() * (count - 1) / count))

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Standardise an in-memory array; the NumPy equivalent of ``transform``."""
        return (values - self.means) / np.where(
            self.deviations > 0, self.deviations, np.inf
        )

    def transform(self, column: Column | str) -> Column:
        """Standardise an array column. Features that were constant during fitting become 0."""
        means = array_literal(self.means.tolist(), "array<double>")
        deviations = array_literal(self.deviations.tolist(), "array<double>")
        return F.transform(
            column,
            lambda value, i: zeroifnull(try_divide(value - means[i], deviations[i])),
        )
