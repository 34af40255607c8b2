"""Paths that resolve identically in Spark readers, on the driver and in Python tasks."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from os import PathLike
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# File systems on which a file is visible while it is still being written.
_NON_ATOMIC_WRITE_SCHEMES = {"local", "hdfs"}
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


@dataclass(frozen=True)
class Location:
    """A fully qualified file or folder path that can be serialized to executors."""

    uri: str

    @classmethod
    def resolve(cls, spark: SparkSession, path: str | PathLike | Location) -> Location:
        """Qualify ``path`` against the cluster's default file system, as Spark would."""
        if isinstance(path, Location):
            return path
        file_system, hadoop_path = cls(str(path)).in_hadoop(spark)
        return cls(file_system.makeQualified(hadoop_path).toString())

    def in_hadoop(self, spark: SparkSession) -> tuple:
        """Return the Hadoop ``FileSystem`` and ``Path``. These JVM objects are driver-only."""
        path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

    def __truediv__(self, name: str) -> Location:
        return Location(f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    def exists(self) -> bool:
        file_system, path = self.in_arrow()
        return file_system.get_file_info(path).type != fs.FileType.NotFound

    def names(self) -> list[str]:
        """List the names of the folder's direct children; empty if the folder does not exist."""
        return list(self.sizes())

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each of the folder's direct children, sorted by name."""
        file_system, path = self.in_arrow()
        children = file_system.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
        return dict(sorted((child.base_name, child.size or 0) for child in children))

    def read_bytes(self, offset: int = 0, length: int | None = None) -> bytes:
        file_system, path = self.in_arrow()
        with file_system.open_input_file(path) as file:
            file.seek(offset)
            return file.read(length)

    def read_buffer(self) -> pa.Buffer:
        """Read the whole file. Local files are memory-mapped so tasks on a node share one copy."""
        file_system, path = self.in_arrow()
        is_local = file_system.type_name == "local"
        with (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        ) as file:
            return file.read_buffer()

    def write_bytes(self, content: bytes | pa.Buffer) -> None:
        """Write the file atomically, so that readers never see partial content."""
        self.write_parts([content])

    def write_parts(self, parts: Iterable[bytes | pa.Buffer]) -> None:
        """Like ``write_bytes``, but stream the parts instead of holding them all in memory."""
        file_system, path = self.in_arrow()
        staging_path = path
        if file_system.type_name in _NON_ATOMIC_WRITE_SCHEMES:
            folder = posixpath.dirname(path)
            file_system.create_dir(folder)
            staging_path = f"{folder}/.{uuid.uuid4().hex}.partial"
        with file_system.open_output_stream(staging_path, compression=None) as file:
            for part in parts:
                file.write(part)
        if staging_path != path:
            file_system.move(staging_path, path)

    @property
    def can_append(self) -> bool:
        """Whether the file system supports appends. Object stores do not."""
        return self.in_arrow()[0].type_name in _NON_ATOMIC_WRITE_SCHEMES

    def append_bytes(self, content: bytes) -> None:
        file_system, path = self.in_arrow()
        with file_system.open_append_stream(path, compression=None) as file:
            file.write(content)

    def read_arrow(self) -> pa.Table:
        """Read a single Parquet file that fits in memory, without starting a Spark job."""
        return pq.read_table(pa.BufferReader(self.read_bytes()))

    def write_arrow(self, table: pa.Table) -> None:
        """Write a single Parquet file that fits in memory, without starting a Spark job."""
        sink = pa.BufferOutputStream()
        pq.write_table(table, sink, use_dictionary=False)
        self.write_bytes(sink.getvalue())

    def in_arrow(self) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system and the path within it."""
        scheme, authority = urlsplit(self.uri)[:2]
        path = self.uri.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
        if scheme == "file":
            return fs.LocalFileSystem(), path
        root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        if root_uri not in _filesystem_cache:
            _filesystem_cache[root_uri] = fs.FileSystem.from_uri(root_uri)
        file_system, prefix = _filesystem_cache[root_uri]
        return file_system, prefix.rstrip("/") + path
