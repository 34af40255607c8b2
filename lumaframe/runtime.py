"""Spark runtime helpers: session setup, shared storage, code distribution and parallelism."""

from __future__ import annotations

import functools
import itertools
import os
import pickle
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession

from lumaframe.location import Location

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 1 << 30

Output = str | Path | Location | None

# Applied when not launched by spark-submit. Spark's default heap is too small for tensors.
_STANDALONE_CONF = {"spark.driver.memory": "4g", "spark.ui.enabled": "false"}

_shipped_app_ids: set[str] = set()


def start_session(name: str) -> SparkSession:
    """Get or create the SparkSession for a command launched by Python or spark-submit."""
    builder = SparkSession.builder.appName(name)
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        builder = builder.config(map=_STANDALONE_CONF)
    return builder.getOrCreate()


def set_default_conf(spark: SparkSession, setting: str, value: int) -> None:
    """Set a Spark config value unless the session already sets it explicitly."""
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, value)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the shared folder, which is accessible to all executors and survives executor loss.

    It must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="lumaframe-")
    shared_folder = Location.resolve(spark, folder)
    if not (sc.getCheckpointDir() or "").startswith(shared_folder.uri):
        sc.setCheckpointDir(shared_folder.uri)
    return shared_folder


def resolve_output_folder(
    spark: SparkSession, output: Output, purpose: str
) -> Location:
    """Resolve ``output``, defaulting to a unique path under the shared folder."""
    if output is not None:
        return Location.resolve(spark, output)
    return get_shared_folder(spark) / f"{purpose}-{uuid.uuid4().hex[:12]}"


class ScratchFolder:
    """A randomly named temporary folder under the shared folder."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = resolve_output_folder(spark, None, "scratch")

    @property
    def folder(self) -> Location:
        return self._folder

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the folder's only table. The result is readable until ``remove``."""
        # A row may contain an entire file, so check the Parquet page size from the first row on.
        rows.write.option("parquet.page.size.row.check.min", 1).parquet(
            str(self._folder)
        )
        return self._spark.read.schema(rows.schema).parquet(str(self._folder))

    def remove(self) -> None:
        fs, path = self._folder.in_hadoop(self._spark)
        fs.delete(path, True)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Location]:
    """Yield the location of a ``ScratchFolder`` and delete it on exit."""
    scratch = ScratchFolder(spark)
    try:
        yield scratch.folder
    finally:
        scratch.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, to avoid recomputing them on reuse.

    Like ``checkpoint()``, this truncates the lineage and survives executor loss, but Parquet is
    faster to read and supports column pruning.
    """
    return ScratchFolder(rows.sparkSession).store(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for an iterative job. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_total_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def gang_size(spark: SparkSession) -> int:
    """Return how many tasks Spark can gang-schedule, or 1 under dynamic allocation."""
    jvm_sc = spark.sparkContext._jsc.sc()
    if jvm_sc.conf().getBoolean("spark.dynamicAllocation.enabled", False):
        return 1
    profile = jvm_sc.resourceProfileManager().defaultResourceProfile()
    return max(1, jvm_sc.maxNumConcurrentTasks(profile))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or the core count if that is larger."""
    return max(
        get_total_cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def get_partition_count(scan_df: DataFrame) -> int:
    """Count the partitions of a file scan, checkpoint or cache. Other plans may run shuffles."""
    return scan_df.rdd.getNumPartitions()


def choose_partition_count(scan_df: DataFrame) -> int:
    """Choose a partition count for ``scan_df``: one per input split, and at least one per core."""
    return max(get_total_cores(scan_df.sparkSession), get_partition_count(scan_df))


def spread(scan_df: DataFrame, *key: str) -> DataFrame:
    """Repartition a scan across all cores if it has too few splits; otherwise return it as is."""
    num_cores = get_total_cores(scan_df.sparkSession)
    return (
        scan_df
        if 2 * get_partition_count(scan_df) > num_cores
        else scan_df.repartition(num_cores, *key)
    )


def fits_broadcast(scan_df: DataFrame) -> bool:
    """Return whether the scan's estimated size is within Spark's auto-broadcast join threshold."""
    threshold = (
        scan_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parent
    if package_dir.is_dir():
        zip_path = (
            Path(SparkFiles.getRootDirectory())
            / f"lumaframe-{uuid.uuid4().hex[:12]}.zip"
        )
        with zipfile.ZipFile(zip_path, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        sc.addPyFile(str(zip_path))
    _shipped_app_ids.add(sc.applicationId)


class FileBackedModel:
    """A broadcast substitute that gives tasks zero-copy reads of the model's arrays in ``file``."""

    def __init__(self, model: Any, file: Location):
        buffers: list[pickle.PickleBuffer] = []
        self._outline = pickle.dumps(model, protocol=5, buffer_callback=buffers.append)
        self._bounds = [
            0,
            *itertools.accumulate(buffer.raw().nbytes for buffer in buffers),
        ]
        self._file = file
        file.write_parts(buffer.raw() for buffer in buffers)

    @functools.cached_property
    def value(self) -> Any:
        content = self._file.read_buffer()
        buffers = [
            content[start:end] for start, end in itertools.pairwise(self._bounds)
        ]
        return pickle.loads(self._outline, buffers=buffers)

    def destroy(self) -> None:
        self._file.write_bytes(b"")


def share_model(
    spark: SparkSession, model: Any, n_bytes: int
) -> Broadcast | FileBackedModel:
    """Expose a model to tasks as ``.value``, by broadcast or, if too large, a shared file."""
    if n_bytes <= MAX_BROADCAST_BYTES:
        return spark.sparkContext.broadcast(model)
    return FileBackedModel(
        model, get_shared_folder(spark) / f"model-{uuid.uuid4().hex}"
    )
