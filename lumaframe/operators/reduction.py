"""Sum model-sized vectors over a table, such as scatter matrices, cluster totals and gradients.

Each task reduces its rows to partial sums, which are shuffled by key and merged on the executors,
so neither a task nor the driver holds more than one model's worth of them.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from lumaframe.batches import Batches, map_batches, to_record_batch
from lumaframe.runtime import get_shuffle_partitions

# Partial sums up to this combined size are collected directly, without a shuffle.
DIRECT_BYTES = 64 << 20
# Larger ones are split into about this many blocks, to spread the merge across as many reducers.
BLOCKS = 128
MAX_BLOCK_LENGTH = 1 << 15
# Maximum tasks (and so partial sums) per shuffle partition, regardless of the input split count.
TASK_WAVES = 4

KeyedVectors = Iterable[tuple[int, np.ndarray]]
_PARTIALS_SCHEMA = "key bigint, vector binary"


def choose_block_length(length: int) -> int:
    return min(length // BLOCKS + 1, MAX_BLOCK_LENGTH)


def sum_by_key(
    rows: DataFrame,
    partial_fn: Callable[[Batches], KeyedVectors],
    finalize_fn: Callable[[int, np.ndarray], pa.RecordBatch],
    schema: str,
    dtype=np.float64,
    max_tasks: float = math.inf,
) -> DataFrame:
    """Sum the per-task vectors from ``partial_fn`` by key and apply ``finalize_fn`` to each total."""

    def merge_partials(batches: Batches) -> Batches:
        return (
            finalize_fn(key, total)
            for key, total in _sum_consecutive_keys(batches, dtype)
        )

    coalesced_df = rows.coalesce(
        min(max_tasks, TASK_WAVES * get_shuffle_partitions(rows.sparkSession))
    )
    shuffled_df = (
        _compute_partial_sums(coalesced_df, partial_fn, dtype)
        .withColumn("task", spark_partition_id())
        .repartition("key")
        .sortWithinPartitions("key", "task")
    )
    return map_batches(shuffled_df, merge_partials, schema)


def collect_sum(
    rows: DataFrame,
    terms: Callable[[Batches], Iterable[np.ndarray]],
    length: int,
    dtype=np.float64,
    partitions: int | None = None,
) -> np.ndarray:
    """Return the sum of the vectors of ``length`` yielded by ``terms``, or zeros if there are none.

    Pass ``partitions`` if the partition count is known: when it shows that the partial sums are
    small enough, they are collected without a shuffle. Yielded vectors may be modified in place.
    """
    num_tasks = (
        TASK_WAVES * get_shuffle_partitions(rows.sparkSession)
        if partitions is None
        else partitions
    )
    n_bytes = num_tasks * length * np.dtype(dtype).itemsize
    block_length = length if n_bytes <= DIRECT_BYTES else choose_block_length(length)

    def sum_partition(batches: Batches) -> KeyedVectors:
        total = None
        for term in terms(batches):
            total = (
                np.asarray(term, dtype)
                if total is None
                else np.add(total, term, out=total)
            )
        if total is not None:
            yield from (
                (start, total[start : start + block_length])
                for start in range(0, length, block_length)
            )

    coalesced_df = rows.coalesce(num_tasks) if partitions is None else rows
    result = np.zeros(length, dtype)
    for start, total in collect_sums_by_key(
        coalesced_df, sum_partition, n_bytes, dtype
    ).items():
        result[start : start + block_length] = total
    return result


def collect_sums_by_key(
    rows: DataFrame,
    partial_fn: Callable[[Batches], KeyedVectors],
    n_bytes: int,
    dtype=np.float64,
) -> dict[int, np.ndarray]:
    """Collect per-key sums of the vectors from ``partial_fn``, whose combined size is ``n_bytes``."""

    def serialize_total(key: int, total: np.ndarray) -> pa.RecordBatch:
        return _vector_to_record_batch(key, total, dtype)

    if n_bytes <= DIRECT_BYTES:
        vectors_df = _compute_partial_sums(rows, partial_fn, dtype)
    else:
        vectors_df = sum_by_key(
            rows, partial_fn, serialize_total, _PARTIALS_SCHEMA, dtype
        )
    sorted_batches = vectors_df.toArrow().sort_by("key").to_batches()
    return {
        key: total.astype(dtype)
        for key, total in _sum_consecutive_keys(sorted_batches, dtype)
    }


def _compute_partial_sums(
    rows: DataFrame, partial_fn: Callable[[Batches], KeyedVectors], dtype
) -> DataFrame:
    def aggregate_partition(batches: Batches) -> Batches:
        return (
            _vector_to_record_batch(key, vector, dtype)
            for key, vector in partial_fn(batches)
        )

    return map_batches(rows, aggregate_partition, _PARTIALS_SCHEMA)


def _vector_to_record_batch(key: int, vector: np.ndarray, dtype) -> pa.RecordBatch:
    vector_bytes = np.ascontiguousarray(vector, dtype).reshape(1, -1).view(np.uint8)
    return to_record_batch(key=np.array([key], np.int64), vector=vector_bytes)


def _sum_consecutive_keys(
    batches: Iterable[pa.RecordBatch], dtype
) -> Iterator[tuple[int, np.ndarray]]:
    """Sum the vectors of consecutive rows that have the same key."""
    current_key, total = None, None
    for batch in batches:
        for key, vector_bytes in zip(batch["key"].to_pylist(), batch["vector"]):
            vector = np.frombuffer(vector_bytes.as_buffer(), dtype)
            if key == current_key:
                total += vector
                continue
            if current_key is not None:
                yield current_key, total
            current_key = key
            total = vector.astype(np.float64)
    if current_key is not None:
        yield current_key, total
