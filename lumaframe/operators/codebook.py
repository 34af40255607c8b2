"""Visual words: k-means over local descriptors, and bag-of-words vectors per image.

Each row stores its descriptors as an array of numeric arrays, or as float32 values packed into
bytes. A descriptor is valid only if it has the codebook's length and all its values are finite.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from lumaframe.batches import (
    Batches,
    arrow_column,
    iter_chunks,
    flatten_values,
    is_packed,
    lengths,
    map_batches,
    to_record_batch,
    to_arrow_array,
    to_nested_list_array,
    to_ndarray,
)
from lumaframe.kernels.imaging import random_uint32
from lumaframe.location import Location
from lumaframe.operators.reduction import collect_sum
from lumaframe.runtime import cached, get_partition_count
from lumaframe.sources.tables import table_path

CODEBOOK_TABLE = "codebook"
# Number of descriptors cached and compared with the centroids as one block.
BLOCK_ROWS = 2048
# Supported methods for pooling a row's descriptors by word, and their output types.
POOLINGS = {
    "counts": "array<int>",
    "max_distances": "array<double>",
    "sum_distances": "array<double>",
}


class DescriptorBatch(NamedTuple):
    """A chunk's valid descriptors, with each one's row index (``owner``) and position in that row."""

    values: np.ndarray
    owner: np.ndarray
    position: np.ndarray


@dataclass(frozen=True)
class Codebook:
    """K-means codebook with one centroid per visual word.

    After fitting, ``members`` holds each cluster's size and ``cost`` its sum of squared distances.
    """

    centres: np.ndarray
    members: np.ndarray | None = None
    cost: np.ndarray | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, length: int, words: int, max_iter: int = 10, seed: int = 42
    ) -> Codebook:
        """Run k-means on the ``features`` column, initialised from distinct random descriptors."""
        with cached(_pack_blocks(df, length)) as blocks_df:
            initial = cls(_sample_descriptors(blocks_df, length, words, seed))
            return initial._iterate(blocks_df, max_iter)

    def refine(self, df: DataFrame, max_iter: int = 10) -> Codebook:
        """Warm-start k-means on ``features`` from the current centroids, preserving word IDs."""
        with cached(_pack_blocks(df, self.centres.shape[1])) as blocks_df:
            return self._iterate(blocks_df, max_iter)

    @classmethod
    def load(cls, spark: SparkSession, folder: Location | str) -> Codebook:
        table = (
            spark.read.parquet(table_path(folder, CODEBOOK_TABLE))
            .toArrow()
            .sort_by("word")
        )
        centroids = to_ndarray(table["center"], [-1])
        return cls(centroids, table["members"].to_numpy(), table["cost"].to_numpy())

    def save(self, spark: SparkSession, folder: Location) -> DataFrame:
        """Write the fitted codebook as a table with one row per word, and return that table."""
        word_ids = np.arange(len(self.centres), dtype=np.int32)
        batch = to_record_batch(
            word=word_ids, center=self.centres, members=self.members, cost=self.cost
        )
        path = table_path(folder, CODEBOOK_TABLE)
        Location(path).write_arrow(pa.table(batch))
        schema = "word int, center array<double>, members bigint, cost double"
        return spark.read.schema(schema).parquet(path)

    def assignments(self, features: Column | str = "features") -> Column:
        """Return a struct of ``idx``, nearest ``word`` and ``distance`` per valid descriptor."""

        def assign_words(column: pa.Array) -> pa.Array:
            descriptors = _flatten_descriptors(column, self.centres.shape[1])
            word_ids = self.nearest(descriptors.values)
            distances = np.sqrt(self._squared_distances(descriptors.values, word_ids))
            fields = {
                "idx": descriptors.position,
                "word": word_ids.astype(np.int32),
                "distance": distances,
            }
            return to_nested_list_array(
                to_arrow_array(fields),
                np.bincount(descriptors.owner, minlength=len(column)),
            )

        return_type = "array<struct<idx int, word int, distance double>>"
        return arrow_column(assign_words, return_type, features)

    def bags(self, features: Column | str = "features") -> Column:
        """Return a struct of each row's per-word ``counts``, ``max_distances`` and ``sum_distances``."""

        def pool_words(column: pa.Array) -> dict:
            return self._pool(column)

        return_type = ", ".join(
            f"{name} {data_type}" for name, data_type in POOLINGS.items()
        )
        return arrow_column(pool_words, return_type, features, rows=64)

    def bag(self, pooling: str, features: Column | str = "features") -> Column:
        """Return the ``pooling`` field of ``bags``, or null where ``features`` is null."""

        def pool_words(column: pa.Array) -> pa.Array:
            is_null = column.is_null().to_numpy(zero_copy_only=False)
            indices = pa.array(np.arange(len(column)), mask=is_null)
            return to_arrow_array(self._pool(column)[pooling]).take(indices)

        return arrow_column(pool_words, POOLINGS[pooling], features, rows=64)

    def nearest(self, values: np.ndarray) -> np.ndarray:
        """Return each descriptor's nearest word, breaking ties by the lowest word ID.

        A matrix product finds the candidates. For near-ties that rounding error could affect, the
        distances are recomputed directly.
        """
        word_ids, centroids, squared_norms = self._distinct
        scores = values @ (-2 * centroids.T)
        scores += squared_norms
        best = scores.argmin(axis=1)
        tolerance = 1e-11 * (
            np.einsum("ij,ij->i", values, values) + squared_norms.max()
        )
        is_candidate = (
            scores <= (scores[np.arange(len(values)), best] + tolerance)[:, None]
        )
        if np.count_nonzero(is_candidate) > len(values):
            for row in np.flatnonzero(is_candidate.sum(axis=1) > 1):
                best[row] = ((centroids - values[row]) ** 2).sum(axis=1).argmin()
        return word_ids[best]

    @functools.cached_property
    def _distinct(self) -> tuple[np.ndarray, ...]:
        word_ids = np.sort(np.unique(self.centres, axis=0, return_index=True)[1])
        return (
            word_ids,
            self.centres[word_ids],
            (self.centres[word_ids] ** 2).sum(axis=1),
        )

    def _pool(self, column: pa.Array) -> dict:
        descriptors = _flatten_descriptors(column, self.centres.shape[1])
        shape = (len(column), len(self.centres))
        counts = np.zeros(shape, np.int32)
        maxima = np.zeros(shape)
        sums = np.zeros(shape)
        if len(self.centres):
            word_ids = self.nearest(descriptors.values)
            distances = np.sqrt(self._squared_distances(descriptors.values, word_ids))
            flat_indices = descriptors.owner * len(self.centres) + word_ids
            np.add.at(counts.ravel(), flat_indices, np.int32(1))
            np.maximum.at(maxima.ravel(), flat_indices, distances)
            np.add.at(sums.ravel(), flat_indices, distances)
        return {"counts": counts, "max_distances": maxima, "sum_distances": sums}

    def _squared_distances(self, values: np.ndarray, words: np.ndarray) -> np.ndarray:
        residuals = values - self.centres[words]
        return np.einsum("ij,ij->i", residuals, residuals)

    def _iterate(self, blocks_df: DataFrame, max_iter: int) -> Codebook:
        """Run Lloyd's algorithm. Empty clusters keep their previous centroid."""
        if not len(self.centres):
            return Codebook(self.centres, np.zeros(0, np.int64), np.zeros(0))
        current = self
        num_partitions = get_partition_count(blocks_df)
        for remaining in range(max_iter, -1, -1):
            counts, cost, sums = current._tally(blocks_df, num_partitions)
            new_centroids = current.centres.copy()
            non_empty = counts > 0
            new_centroids[non_empty] = sums[non_empty] / counts[non_empty, None]
            if not remaining or np.array_equal(new_centroids, current.centres):
                return Codebook(current.centres, counts.astype(np.int64), cost)
            current = Codebook(new_centroids)

    def _tally(
        self, blocks_df: DataFrame, num_partitions: int
    ) -> tuple[np.ndarray, ...]:
        """Compute each cluster's size, sum of squared distances and descriptor sum in one pass."""
        k, length = self.centres.shape

        def compute_partial_sums(batches: Batches) -> Iterator[np.ndarray]:
            for values in _unpack_blocks(batches, length):
                word_ids = self.nearest(values)
                membership = np.zeros((k, len(values)))
                membership[word_ids, np.arange(len(values))] = 1
                cost = np.bincount(
                    word_ids, self._squared_distances(values, word_ids), k
                )
                counts = np.bincount(word_ids, minlength=k)
                yield np.concatenate([counts, cost, (membership @ values).ravel()])

        total = collect_sum(
            blocks_df, compute_partial_sums, k * (length + 2), partitions=num_partitions
        )
        return total[:k], total[k : 2 * k], total[2 * k :].reshape(k, length)


def _flatten_descriptors(column: pa.Array, length: int) -> DescriptorBatch:
    if is_packed(column):
        counts = lengths(column) // (4 * length)
        values = flatten_values(column, np.float32).reshape(-1, length)
        indices = np.arange(len(values))
    else:
        counts = lengths(column)
        flattened = column.flatten()
        indices = np.flatnonzero(lengths(flattened) == length)
        values = to_ndarray(
            flattened if len(indices) == len(flattened) else flattened.take(indices),
            [length],
        )
    finite_mask = np.isfinite(values).all(axis=1)
    row_indices = np.repeat(np.arange(len(column)), counts)[indices[finite_mask]]
    positions = indices[finite_mask] - (np.cumsum(counts) - counts)[row_indices]
    values = values[finite_mask].astype(np.float64, copy=False)
    return DescriptorBatch(values, row_indices, positions.astype(np.int32))


def _pack_blocks(df: DataFrame, length: int) -> DataFrame:
    """Pack the valid descriptors into binary blocks, downcasting to float32 when lossless."""

    def pack(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            values = _flatten_descriptors(chunk[0], length).values
            for start in range(0, len(values), BLOCK_ROWS):
                block = values[start : start + BLOCK_ROWS]
                with np.errstate(over="ignore"):
                    downcast = block.astype(np.float32)
                block = downcast if np.array_equal(downcast, block) else block
                packed = block.reshape(1, -1).view(np.uint8)
                yield to_record_batch(
                    value_bytes=np.array([block.itemsize], np.int32), block=packed
                )

    return map_batches(df.select("features"), pack, "value_bytes int, block binary")


def _unpack_blocks(batches: Batches, length: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for value_bytes, block in zip(batch["value_bytes"].to_pylist(), batch["block"]):
            values = np.frombuffer(block.as_buffer(), f"<f{value_bytes}")
            yield values.reshape(-1, length).astype(np.float64, copy=False)


def _sample_descriptors(
    blocks_df: DataFrame, length: int, k: int, seed: int
) -> np.ndarray:
    """Sample the ``k`` distinct descriptors with the lowest hashes, regardless of partitioning."""
    multipliers = np.random.default_rng(seed).integers(
        2**63, size=2 * length, dtype=np.uint64
    )

    def sample_partition(batches: Batches) -> Batches:
        min_hashes = np.zeros(0, np.int64)
        samples = np.zeros((0, length))
        for values in _unpack_blocks(batches, length):
            hashes = (
                random_uint32(values.view(np.uint32) @ multipliers, 2)
                .view(np.int64)
                .ravel()
            )
            min_hashes, first_indices = np.unique(
                np.append(min_hashes, hashes), return_index=True
            )
            min_hashes = min_hashes[:k]
            samples = np.concatenate([samples, values])[first_indices[:k]]
        yield to_record_batch(ticket=min_hashes, descriptor=samples)

    candidates_df = map_batches(
        blocks_df, sample_partition, "ticket bigint, descriptor array<double>"
    )
    sample_table = (
        candidates_df.dropDuplicates(["ticket"]).orderBy("ticket").limit(k).toArrow()
    )
    return to_ndarray(sample_table.sort_by("ticket")["descriptor"], [length])
