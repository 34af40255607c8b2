"""The bridge between Spark columns and NumPy: Arrow batches, cut into cache-sized chunks."""

import functools
import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from lumaframe.runtime import set_default_conf, ship_package

CHUNK_ROWS = 256
BATCH_BYTES = 3 << 20

Batches = Iterator[pa.RecordBatch]


def iter_chunks(batches: Iterable, rows: int = CHUNK_ROWS) -> Iterator:
    """Cut Arrow batches or arrays, so that memory use doesn't depend on Spark's batch size."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def flatten_values(
    column: pa.Array | pa.ChunkedArray, packed_type=np.uint8
) -> np.ndarray:
    """All values of a list column, or of a binary column that packs ``packed_type``, in a row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not is_packed(column):
        return column.flatten().to_numpy(zero_copy_only=False)
    offset_type = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, offset_type, column.offset + len(column) + 1)
    return np.frombuffer(data[offsets[column.offset] : offsets[-1]], packed_type)


def is_packed(column: pa.Array) -> bool:
    return pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)


def lengths(column: pa.Array) -> np.ndarray:
    """Bytes or elements per row, 0 for null."""
    measure = pc.binary_length if is_packed(column) else pc.list_value_length
    return measure(column).fill_null(0).to_numpy()


def to_ndarray(column: pa.Array | pa.ChunkedArray, shape: Sequence[int]) -> np.ndarray:
    """View a column of equally long byte strings or number lists as one array, row by row."""
    return flatten_values(column).reshape(len(column), *shape)


def to_arrow_array(values: np.ndarray | pa.Array | dict) -> pa.Array:
    """Convert per-row results: byte stacks to binary, other stacks to lists, dicts to structs."""
    if isinstance(values, pa.Array):
        return values
    if isinstance(values, dict):
        return pa.StructArray.from_arrays(
            [to_arrow_array(v) for v in values.values()], list(values)
        )
    if values.ndim == 1:
        return pa.array(values)
    flat = np.ascontiguousarray(values).reshape(-1)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * math.prod(values.shape[1:])
    if flat.dtype == np.uint8:
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(flat)]
        return pa.Array.from_buffers(pa.binary(), len(values), buffers)
    return pa.ListArray.from_arrays(offsets, pa.array(flat))


def to_record_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        {name: to_arrow_array(values) for name, values in columns.items()}
    )


def to_nested_list_array(vectors: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A list of vectors per row: row ``i`` takes the next ``counts[i]`` of ``vectors``."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, to_arrow_array(vectors))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have Spark hand rows to Python ``BATCH_BYTES`` at a time, unless the session says otherwise.

    By default a batch may hold 64 MB, of which the JVM and Python each keep copies off the heap.
    """
    set_default_conf(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _prepare_session(spark: SparkSession) -> None:
    ship_package(spark)
    limit_arrow_batch_size(spark)


@functools.cache
def _freeze_worker_gc() -> None:
    """Exempt what a worker holds at its first task, mostly libraries, from garbage collection.

    Spark collects after every task. Going through the libraries takes longer than a short task.
    """
    gc.freeze()


def arrow_column(
    compute: Callable, returns: str, *inputs: Column | str, rows: int = CHUNK_ROWS
) -> Column:
    """A column whose values ``compute`` derives from chunks of ``inputs``, as Arrow arrays.

    If its only input is another such column, Spark runs both in one Python worker, and the arrays
    pass from one to the other as they are. Any expression between them costs a further worker.
    """
    is_single = len(inputs) == 1

    def evaluate(arguments: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _freeze_worker_gc()
        for chunk in iter_chunks(arguments, rows):
            yield to_arrow_array(
                compute(chunk) if is_single else compute(*chunk.flatten())
            )

    _prepare_session(SparkSession.active())
    evaluate.__name__ = compute.__name__
    columns = [col(column) if isinstance(column, str) else column for column in inputs]
    arguments = F.struct(*[column.alias(f"_{i}") for i, column in enumerate(columns)])
    return arrow_udf(evaluate, returns)(columns[0] if is_single else arguments)


def image_column(
    compute: Callable,
    returns: str,
    shape: Sequence[int],
    pixels: Column | str,
    *scalars: Column | str,
    rows: int = CHUNK_ROWS,
) -> Column:
    """A column that ``compute(images, *scalars)`` derives from stacks of images.

    ``pixels`` holds bytes or numbers. Rows where it is null or doesn't fill ``shape`` give null.
    """

    def on_stack(images: pa.Array, *others: pa.Array) -> pa.Array:
        fits = lengths(images) == math.prod(shape)
        others = [other.to_numpy(zero_copy_only=False) for other in others]
        if fits.all():
            return compute(to_ndarray(images, shape), *others)
        fitting = to_ndarray(images.filter(fits), shape)
        stack = np.zeros((len(fits), *shape), fitting.dtype)
        stack[fits] = fitting
        return to_arrow_array(compute(stack, *others)).take(
            pa.array(np.arange(len(fits)), mask=~fits)
        )

    on_stack.__name__ = compute.__name__
    return arrow_column(on_stack, returns, pixels, *scalars, rows=rows)


def map_batches(
    rows: DataFrame,
    transform: Callable[[Batches], Batches],
    schema: str,
    barrier: bool = False,
) -> DataFrame:
    """``mapInArrow`` for functions that use this package."""

    def on_batches(batches: Batches) -> Batches:
        _freeze_worker_gc()
        return transform(batches)

    _prepare_session(rows.sparkSession)
    on_batches.__name__ = getattr(transform, "__name__", on_batches.__name__)
    return rows.mapInArrow(on_batches, schema, barrier)


def map_groups(
    groups: GroupedData, transform: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """``applyInArrow`` for functions that use this package. The groups must be of bounded size."""

    def on_group(group: pa.Table) -> pa.Table:
        _freeze_worker_gc()
        return _downcast_large_types(transform(group))

    ship_package(groups.session)
    on_group.__name__ = transform.__name__
    return groups.applyInArrow(on_group, schema)


def map_cogroups(
    groups: GroupedData,
    others: GroupedData,
    transform: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """As ``map_groups``, for a function that also takes the ``others`` with the same key."""

    def on_groups(group: pa.Table, other: pa.Table) -> pa.Table:
        _freeze_worker_gc()
        return _downcast_large_types(transform(group, other))

    ship_package(groups.session)
    on_groups.__name__ = transform.__name__
    return groups.cogroup(others).applyInArrow(on_groups, schema)


def _downcast_large_types(result: pa.Table) -> pa.Table:
    """A session may hand out text with 64-bit offsets, but doesn't accept it back."""
    types = [pa.string() if t == pa.large_string() else t for t in result.schema.types]
    return result.cast(pa.schema(zip(result.column_names, types)))


def expand_struct(rows: DataFrame, struct: Column, *dropped: str) -> DataFrame:
    """Replace the ``dropped`` columns by the fields of ``struct``, which is evaluated once."""
    kept = [name for name in rows.columns if name not in dropped]
    return rows.select(*kept, struct.alias("_fields")).select(*kept, "_fields.*")
