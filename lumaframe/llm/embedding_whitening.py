"""PCA whitening: center embeddings, project them onto principal axes, and scale to unit variance.

Spark computes the centered scatter matrix in two passes. Only that matrix, whose size depends on
the vector dimension rather than the row count, is collected to the driver, where ``jacobi``
computes its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, desc

from lumaframe.batches import (
    Batches,
    arrow_column,
    iter_chunks,
    lengths,
    to_arrow_array,
    to_ndarray,
)
from lumaframe.functions.arrays import all_finite
from lumaframe.llm.jacobi import principal_axes
from lumaframe.operators.reduction import collect_sum
from lumaframe.runtime import share_model

_CHUNK_ROWS = 2_048


@dataclass(frozen=True)
class Moments:
    """The mean (``origin + offset``) and centered ``scatter`` matrix of ``count`` vectors.

    The mean is stored in two parts to avoid losing precision when centering vectors far from zero.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, vector: Column | str, dim: int) -> Moments:
        """Compute the moments of the vectors that have exactly ``dim`` elements, all finite."""
        vectors_df = df.select(vector)

        def compute_partial_sums(batches: Batches) -> Iterator[np.ndarray]:
            for values in _iter_valid_matrices(batches, dim):
                yield np.append(len(values), values.sum(axis=0))

        first_pass = collect_sum(vectors_df, compute_partial_sums, 1 + dim)
        count = int(first_pass[0])
        origin = first_pass[1:] / max(count, 1)

        def compute_partial_scatter(batches: Batches) -> Iterator[np.ndarray]:
            for values in _iter_valid_matrices(batches, dim):
                centered = values - origin
                yield np.append(centered.sum(axis=0), centered.T @ centered)

        second_pass = collect_sum(vectors_df, compute_partial_scatter, dim * (1 + dim))
        offset = second_pass[:dim] / max(count, 1)
        scatter = second_pass[dim:].reshape(dim, dim) - count * np.outer(offset, offset)
        return cls(count, origin, offset, scatter)


@dataclass(frozen=True)
class EmbeddingWhitening:
    """A fitted model: the two-part mean, the top ``components`` as columns, and their ``variances``."""

    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, df: DataFrame, vector: str = "embedding", components: int | None = None
    ) -> EmbeddingWhitening:
        """Fit the model on all valid vectors, using the population covariance.

        A vector is invalid if it is null or empty, has a null, NaN or infinite element, or does not
        have the most common length (ties go to the longer length). Duplicate rows are all counted.
        ``components`` is capped at the rank of the covariance matrix, so an empty input or a single
        distinct vector yields no components. For equal eigenvalues, the components are an arbitrary
        orthonormal basis of the eigenspace. Other columns are ignored.
        """
        if components is not None and components < 1:
            raise ValueError("components must be positive")
        lengths_df = df.filter(all_finite(vector)).select(
            array_size(vector).alias("length")
        )
        mode_row = (
            lengths_df.groupBy("length")
            .count()
            .orderBy(desc("count"), desc("length"))
            .first()
        )
        moments = Moments.of(df, vector, mode_row.length if mode_row else 1)
        eigenvalues, eigenvectors = principal_axes(moments.scatter)
        count = max(moments.count, 1)
        top_eigenpairs = eigenvectors[:, :components], eigenvalues[:components] / count
        return cls(
            moments.origin,
            moments.offset,
            *top_eigenpairs,
            np.trace(moments.scatter) / count,
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, vector: Column | str = "embedding") -> Column:
        """Return the whitened vector, with one element per component, or null for invalid input."""
        origin = self.origin
        offset = self.offset
        matrix = self.components / np.sqrt(self.variances)
        shared_matrix = share_model(SparkSession.active(), matrix, matrix.nbytes)

        def whiten(vectors: pa.Array) -> pa.Array:
            valid_indices, values = _filter_valid_vectors(vectors, len(origin))
            take_indices = np.full(len(vectors), -1)
            take_indices[valid_indices] = np.arange(len(valid_indices))
            whitened = to_arrow_array((values - origin - offset) @ shared_matrix.value)
            return whitened.take(pa.array(take_indices, mask=take_indices < 0))

        return arrow_column(whiten, "array<double>", vector, rows=_CHUNK_ROWS)

    def identity_error(self, df: DataFrame, vector: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity."""
        if not (n_components := len(self.variances)):
            return 0.0
        moments = Moments.of(df, self.transform(vector), n_components)
        return float(
            np.abs(moments.scatter / max(moments.count, 1) - np.eye(n_components)).max()
        )


def _filter_valid_vectors(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and float64 values of the valid vectors. Null elements count as NaN."""
    indices = np.flatnonzero(lengths(vectors) == dim)
    values = to_ndarray(vectors.take(indices), [dim]).astype(np.float64)
    is_finite = np.isfinite(values).all(axis=1)
    return indices[is_finite], values[is_finite]


def _iter_valid_matrices(batches: Batches, dim: int) -> Iterator[np.ndarray]:
    return (
        _filter_valid_vectors(chunk[0], dim)[1]
        for chunk in iter_chunks(batches, _CHUNK_ROWS)
    )
