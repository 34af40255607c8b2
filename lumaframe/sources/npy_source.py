"""The ``npy_images`` data source for folders of ``X_<split>*.npy`` arrays, one row per image.

Partitions are planned from the file listing alone. Large files are split into row ranges and small
files are packed into a single task. Each task reads its shard's whitened file if it is valid and
falls back to the raw file otherwise. Filters on ``split`` and ``shard`` prune files, and filters on
``row_no`` prune rows. If the schema omits ``tensor``, only the headers are read.

Writes are transactional. Tasks write to a new folder, and the commit points the ``COMMIT_MARKER``
file at it. A failed job deletes its folder, and the previous export remains current.
"""

import io
import itertools
import math
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lumaframe.batches import CHUNK_ROWS, Batches, to_arrow_array, to_ndarray
from lumaframe.location import Location
from lumaframe.runtime import get_total_cores, ship_package
from lumaframe.schema import IMAGE_SHAPE, SPLITS, Shape

FORMAT_NAME = "npy_images"
COMMIT_MARKER = "_COMMITTED"
KEY_SCHEMA = "shard string, row_no bigint, split string, whitened boolean"
IMAGE_SCHEMA = f"{KEY_SCHEMA}, tensor array<double>"
TENSOR_SCHEMA = "shard string, row_no bigint, tensor array<float>"
# This schema yields one row per file; ``problem`` is null for valid files.
FILE_SCHEMA = "shard string, file_name string, whitened boolean, problem string"
SPLIT_BYTES = 128 << 20

_PUSHDOWN_CONF_KEY = "spark.sql.python.filterPushdown.enabled"
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 1 << 20
_HEADER_BYTES = 4_096
# The [start, end) range matched by each row_no filter, as offsets from the filter value.
_ROW_FILTER_BOUNDS = {
    datasource.EqualTo: (0, 1),
    datasource.GreaterThan: (1, math.inf),
    datasource.GreaterThanOrEqual: (0, math.inf),
    datasource.LessThan: (-math.inf, 0),
    datasource.LessThanOrEqual: (-math.inf, 1),
}


class ArrayFile(NamedTuple):
    location: Location
    size: int

    @property
    def name(self) -> str:
        return self.location.uri.rpartition("/")[2]

    @property
    def whitened(self) -> bool:
        return self.name.endswith("_zca.npy")

    def names(self) -> dict:
        """Return the column values derived from the file name."""
        shard = re.sub(r"(_zca)?\.npy\Z", "", self.name)
        split_match = re.match("X_(train|test)", self.name)
        metadata = {
            "shard": shard,
            "split": split_match and split_match[1],
            "whitened": self.whitened,
        }
        return metadata | {"file_name": self.name}


class NpyHeader(NamedTuple):
    problem: str | None
    shape: tuple[int, ...] = ()
    dtype: np.dtype | None = None
    data_start: int = 0


class ShardPartition(NamedTuple):
    """Slice ``number`` of a shard's ``count`` equal slices, with ``files`` in preference order."""

    files: list[ArrayFile]
    number: int
    count: int


class ArrayFileSource(datasource.DataSource):
    """Accepts the option ``shape`` ("height,width,channels"), plus the reader and writer options."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self) -> str:
        return IMAGE_SCHEMA

    def reader(self, schema: StructType) -> "ArrayReader":
        pushdown_enabled = self.options.get("pushdown") == "true"
        return (FilteredArrayReader if pushdown_enabled else ArrayReader)(
            self.options, schema
        )

    def writer(self, schema: StructType, overwrite: bool) -> "ArrayWriter":
        if not overwrite and (Location(self.options["path"]) / COMMIT_MARKER).exists():
            raise FileExistsError(
                "an export can only be replaced as a whole: use mode overwrite"
            )
        return ArrayWriter(self.options)


class ArrayReader(datasource.DataSourceReader):
    """Reads up to about ``split_bytes`` per partition, or less to reach ``tasks`` partitions."""

    def __init__(self, options: Mapping[str, str], schema: StructType):
        self._folder = Location(options["path"])
        self._shape = _parse_shape_option(options)
        self._split_bytes = int(options.get("split_bytes", SPLIT_BYTES))
        self._tasks = int(options.get("tasks", 1))
        self._schema = to_arrow_schema(schema)
        self._allowed: list[tuple[str, set]] = []
        self._first_row, self._end_row = 0, math.inf

    def partitions(self) -> list[datasource.InputPartition]:
        files_by_shard = defaultdict(list)
        for file in sorted(
            _list_files(self._folder), key=lambda file: not file.whitened
        ):
            if all(file.names()[column] in values for column, values in self._allowed):
                files_by_shard[file.names()["shard"]].append(file)
        reads_tensors = "tensor" in self._schema.names
        sizes = [
            reads_tensors * max(file.size for file in files)
            for files in files_by_shard.values()
        ]
        bytes_per_task = math.ceil(
            (sum(sizes) + _OPEN_COST_BYTES * len(sizes)) / self._tasks
        )
        max_bytes = min(self._split_bytes, bytes_per_task)
        partitions = [[]]
        current_bytes = 0
        for files, size in zip(files_by_shard.values(), sizes):
            num_slices = max(1, math.ceil(size / max_bytes))
            for slice_index in range(num_slices):
                if current_bytes >= max_bytes:
                    partitions.append([])
                    current_bytes = 0
                partitions[-1].append(ShardPartition(files, slice_index, num_slices))
                current_bytes += (
                    max_bytes if num_slices > 1 else size + _OPEN_COST_BYTES
                )
        return [*map(datasource.InputPartition, partitions)]

    def read(self, partition: datasource.InputPartition) -> Batches:
        for shard_slice in partition.value:
            file_headers = (
                (file, _read_header(file, self._shape)) for file in shard_slice.files
            )
            if "problem" in self._schema.names:
                rows = [
                    file.names() | {"problem": header.problem}
                    for file, header in file_headers
                ]
                yield pa.RecordBatch.from_pylist(rows, self._schema)
            elif first_valid := next(
                (pair for pair in file_headers if not pair[1].problem), None
            ):
                num_images = first_valid[1].shape[0]
                start, end = (
                    num_images * n // shard_slice.count
                    for n in (shard_slice.number, shard_slice.number + 1)
                )
                rows = range(max(start, self._first_row), min(end, self._end_row))
                for offset in range(0, len(rows), CHUNK_ROWS):
                    yield self._read_rows(
                        *first_valid, rows[offset : offset + CHUNK_ROWS]
                    )

    def _read_rows(
        self, file: ArrayFile, header: NpyHeader, rows: range
    ) -> pa.RecordBatch:
        columns = {name: [value] * len(rows) for name, value in file.names().items()}
        if "tensor" in self._schema.names:
            stride = self._shape.size * header.dtype.itemsize
            offset = header.data_start + rows.start * stride
            content = file.location.read_bytes(offset, len(rows) * stride)
            images = np.frombuffer(content, header.dtype).reshape(-1, *header.shape[1:])
            if images.shape[1:] != self._shape:
                images = images.transpose(0, 2, 3, 1)
            columns["tensor"] = to_arrow_array(images).cast(
                self._schema.field("tensor").type
            )
        return pa.RecordBatch.from_pydict(columns | {"row_no": rows}, self._schema)


class FilteredArrayReader(ArrayReader):
    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        return [predicate for predicate in filters if not self._adopt(predicate)]

    def _adopt(self, predicate: datasource.Filter) -> bool:
        filter_type, (column, *_) = type(predicate), getattr(
            predicate, "attribute", [None]
        )
        if column in ("split", "shard") and filter_type in (
            datasource.EqualTo,
            datasource.In,
        ):
            values = (
                predicate.value if filter_type is datasource.In else [predicate.value]
            )
            self._allowed.append((column, set(values) - {None}))
            return True
        if column == "row_no" and filter_type in _ROW_FILTER_BOUNDS:
            start, end = (
                predicate.value + offset for offset in _ROW_FILTER_BOUNDS[filter_type]
            )
            self._first_row, self._end_row = max(self._first_row, start), min(
                self._end_row, end
            )
            return True
        return False


@dataclass
class ArrayCommitMessage(datasource.WriterCommitMessage):
    files: list[str]


class ArrayWriter(datasource.DataSourceArrowWriter):
    """Writes rows of ``split``, ``pos`` and ``tensor`` (an array or packed bytes).

    Rows with consecutive positions are written as ``tensor / divisor`` to float64 files of at most
    ``images_per_file`` rows. Each file is named after its first position, so names sort in data
    order. All columns other than ``tensor`` go to a sidecar CSV file with the same stem.
    """

    def __init__(self, options: Mapping[str, str]):
        self._folder = Location(options["path"])
        self._shape = _parse_shape_option(options)
        self._images_per_file = int(options.get("images_per_file", 512))
        self._divisor = float(options.get("divisor", 1))
        self._export = f"export-{uuid.uuid4().hex}"

    def write(self, iterator: Batches) -> ArrayCommitMessage:
        files, pending = [], []
        for batch in itertools.chain.from_iterable(map(self._runs, iterator)):
            if (
                pending
                and len([*self._runs(pa.concat_batches([pending[-1][-1:], batch[:1]]))])
                > 1
            ):
                files.append(self._write_file(pa.concat_batches(pending)))
                pending = []
            pending.append(batch)
        return ArrayCommitMessage(
            [*files, self._write_file(pa.concat_batches(pending))] if pending else []
        )

    def commit(self, messages: list[ArrayCommitMessage]) -> None:
        """Write the commit marker: the export folder on the first line, then the array files."""
        lines = [
            self._export,
            *sorted(file for message in messages for file in message.files),
        ]
        (self._folder / COMMIT_MARKER).write_bytes("\n".join(lines).encode())

    def abort(self, messages: list[ArrayCommitMessage | None]) -> None:
        export_dir = self._folder / self._export
        if export_dir.exists() and get_committed_folder(self._folder) != export_dir:
            file_system, path = export_dir.in_arrow()
            file_system.delete_dir(path)

    def _runs(self, batch: pa.RecordBatch) -> Batches:
        """Slice the batch at output file boundaries."""
        pos = batch["pos"].to_numpy()
        split = batch["split"].to_numpy(zero_copy_only=False)
        is_consecutive = (np.diff(pos) == 1) & (split[1:] == split[:-1])
        boundaries = [
            0,
            *np.flatnonzero(~is_consecutive | (pos[1:] % self._images_per_file == 0))
            + 1,
            len(pos),
        ]
        return (batch[start:end] for start, end in itertools.pairwise(boundaries))

    def _write_file(self, rows: pa.RecordBatch) -> str:
        if (split := rows["split"][0].as_py()) not in SPLITS:
            raise ValueError(f"{split!r} is not a split")
        stem = f"X_{split}_{rows['pos'][0].as_py():012d}"
        partition_dir = f"split={split}"
        npy_buffer = io.BytesIO()
        csv_buffer = io.BytesIO()
        np.save(
            npy_buffer,
            to_ndarray(rows["tensor"], self._shape) / np.float64(self._divisor),
        )
        csv.write_csv(rows.drop_columns("tensor"), csv_buffer)
        for extension, buffer in (("npy", npy_buffer), ("csv", csv_buffer)):
            target = self._folder / self._export / partition_dir / f"{stem}.{extension}"
            target.write_bytes(buffer.getbuffer())
        return f"{partition_dir}/{stem}.npy"


def register(spark: SparkSession) -> None:
    """Register the data source with the session. Paths passed to the source must be full URIs."""
    ship_package(spark)
    # Spark resolves Python data sources via the thread's active session, which new threads lack.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    if (
        not spark._jsparkSession.sessionState()
        .dataSourceManager()
        .dataSourceExists(FORMAT_NAME)
    ):
        spark.dataSource.register(ArrayFileSource)


def read_arrays(
    spark: SparkSession,
    folder: Location | str,
    schema: str = IMAGE_SCHEMA,
    where: Column | str | None = None,
    **options,
) -> DataFrame:
    """Read any of the ``IMAGE_SCHEMA`` columns from a folder of arrays or its current export.

    ``where`` is pushed down to the scan, and passing it enables filter pushdown for the session.
    Downstream filters are not pushed down: Spark caches one plan per loaded Python data source,
    so a filter pushed down for one query would also drop rows from another.
    """
    register(spark)
    reader = spark.read.format(FORMAT_NAME).schema(schema)
    reader.options(pushdown=where is not None, tasks=get_total_cores(spark), **options)
    df = reader.load(str(Location.resolve(spark, folder)))
    if where is None:
        return df
    spark.conf.set(_PUSHDOWN_CONF_KEY, True)
    # Pushdown barrier: this predicate is always true, but the optimizer moves no filter past it.
    return df.where(where).where(monotonically_increasing_id() >= 0)


def write_arrays(rows: DataFrame, folder: Location, **options) -> None:
    """Write ``rows`` as the current export in ``folder``. Previous exports are retained."""
    register(rows.sparkSession)
    rows.write.format(FORMAT_NAME).mode("overwrite").options(**options).save(
        str(folder)
    )


def get_committed_folder(folder: Location) -> Location | None:
    """Return the folder holding the current export's ``split=<split>`` partitions, or None."""
    if not (marker := folder / COMMIT_MARKER).exists():
        return None
    return folder / marker.read_bytes(0, _HEADER_BYTES).decode().partition("\n")[0]


def _list_files(folder: Location) -> Iterator[ArrayFile]:
    export_dir = get_committed_folder(folder)
    if not export_dir and not folder.exists():
        raise FileNotFoundError(str(folder))
    for data_dir in (
        [export_dir / f"split={split}" for split in SPLITS] if export_dir else [folder]
    ):
        for name, size in data_dir.sizes().items():
            if name.startswith("X_") and name.endswith(".npy"):
                yield ArrayFile(data_dir / name, size)


def _read_header(file: ArrayFile, image_shape: Shape) -> NpyHeader:
    buffer = io.BytesIO(file.location.read_bytes(0, _HEADER_BYTES))
    try:
        if np.lib.format.read_magic(buffer) != (1, 0):
            return NpyHeader("not_an_array")
        shape, column_major, dtype = np.lib.format.read_array_header_1_0(buffer)
    except ValueError:
        return NpyHeader(
            "cut_off" if buffer.getvalue().startswith(b"\x93NUMPY") else "not_an_array"
        )
    error_flags = {
        "wrong_type": dtype.str not in ("<f4", "<f8"),
        "column_major": column_major,
        "wrong_shape": shape[1:]
        not in (
            image_shape,
            (image_shape.channels, image_shape.height, image_shape.width),
        ),
        "cut_off": file.size < buffer.tell() + math.prod(shape) * dtype.itemsize,
    }
    return NpyHeader(
        next(filter(error_flags.get, error_flags), None), shape, dtype, buffer.tell()
    )


def _parse_shape_option(options: Mapping[str, str]) -> Shape:
    return (
        Shape(*map(int, options["shape"].split(",")))
        if "shape" in options
        else IMAGE_SHAPE
    )
