"""A log-structured store of tensors keyed by run and step, with a checkpoint index.

Each load writes a segment of tensors, sorted by step and run, and a segment of index rows.
Compaction is size-tiered: ``FAN_IN`` segments with similar load counts are merged into one, so
read and write amplification grow logarithmically with the number of loads.

A segment is partitioned by step unless that would create too many small partitions. In that case
its files hold ranges of steps, and readers rely on Parquet statistics for data skipping.
"""

import json
import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    zeroifnull,
)

from lumaframe.location import Location
from lumaframe.operators.checkpoints import TENSOR_KEY, get_completed_tensors
from lumaframe.operators.grouping import with_group_min_max
from lumaframe.runtime import get_total_cores, materialize, choose_partition_count
from lumaframe.sources.versioned import VersionedTable

FAN_IN = 4
VALUES_PER_TASK = 1 << 25
# Partition a segment by step only if that creates at most this many folders per write task.
FOLDERS_PER_TASK = 12

_CHECKPOINT_KEY = ["run_id", "step"]
_TENSOR_SCHEMA = (
    "run_id bigint, step bigint, param string, slot string, saved_at timestamp, "
    "shape array<int>, vals array<float>, n_values bigint"
)
_INDEX_SCHEMA = (
    "run_id bigint, step bigint, checkpoint_path string, tensors bigint, n_values bigint, "
    "saved_at timestamp"
)


class CheckpointStore:
    """Stores the latest version of each tensor, regardless of how loads are batched or ordered.

    A load or compaction writes a new segment and then publishes the list of active segments.
    Readers see no change until then, so an interrupted operation is safe to retry. Concurrent
    writers are not supported.

    Superseded segments are deleted if this instance wrote them, so materialize any DataFrame read
    from the store before modifying it. Segments from earlier sessions may still have readers, so
    they are only reported by ``obsolete``.
    """

    def __init__(self, spark: SparkSession, folder: Location):
        self._spark = spark
        self._layouts = folder / "layouts"
        self._tensors = VersionedTable(
            spark, folder / "tensors", _TENSOR_SCHEMA, TENSOR_KEY, mixed_layouts=True
        )
        self._index = VersionedTable(
            spark, folder / "index", _INDEX_SCHEMA, _CHECKPOINT_KEY
        )
        self._own_folders: dict[int, list[Location]] = {}

    def segments(self) -> dict[int, int]:
        """Return a mapping of active segment versions to their load counts, oldest first."""
        if not (versions := self._index.versions()):
            return {}
        return dict(json.loads((self._layouts / f"{versions[-1]}.json").read_bytes()))

    def obsolete(self) -> list[Location]:
        """Return the superseded folders, which new readers ignore and the owner may delete."""
        obsolete_versions = sorted(set(self._index.versions()) - self.segments().keys())
        return [
            folder
            for version in obsolete_versions
            for folder in self._folders_of(version)
            if folder.exists()
        ]

    def tensors(self) -> DataFrame:
        """Return one row per run, step, param and slot."""
        return self._tensors.read([*self.segments()])

    def index(self) -> DataFrame:
        """Return one row per checkpoint; ``is_latest`` flags each run's highest step."""
        index_df = self._index.read([*self.segments()])
        max_cols = {"_newest": col("step")}
        max_step_df = with_group_min_max(
            index_df, ["run_id"], ["step"], highest=max_cols
        )
        return max_step_df.withColumn("is_latest", col("step") == col("_newest")).drop(
            "_newest"
        )

    def restore(self, checkpoints_df: DataFrame | None = None) -> DataFrame:
        """Return the tensors for the given index rows, by default each run's latest checkpoint.

        Spark prunes the scan to the partitions of those steps, or to the range that they span.
        """
        selected_df = (
            self.index().filter("is_latest")
            if checkpoints_df is None
            else checkpoints_df
        )
        return self._tensors.read(
            [*self.segments()], _make_checkpoint_filter(selected_df)
        )

    def merge(self, load_df: DataFrame) -> None:
        """Upsert the finished rows of a ``checkpoint_tensors`` load.

        The upsert reads only the existing checkpoints that this load affects.
        """
        segments = self.segments()
        version = self._index.next_version()
        incoming_df = get_completed_tensors(load_df).withColumn(
            "n_values", zeroifnull(array_size("vals")).cast("bigint")
        )
        if segments:
            affected_filter = _make_checkpoint_filter(load_df.filter("finished"))
            existing_df = self._tensors.read([*segments], affected_filter)
            stored_at_df = existing_df.select(
                *TENSOR_KEY, col("saved_at").alias("_stored_at")
            )
            incoming_df = incoming_df.join(stored_at_df, TENSOR_KEY, "left")
            incoming_df = incoming_df.filter(
                "_stored_at IS NULL OR saved_at > _stored_at"
            )
        num_steps = load_df.filter("finished").select("step").distinct().count()
        staged_df = self._stage(
            incoming_df.drop("_stored_at"),
            version,
            choose_partition_count(load_df),
            num_steps,
        )

        affected_df = (
            self._tensors.read([*segments, version], affected_filter)
            if segments
            else staged_df
        )
        index_df = affected_df.groupBy(*_CHECKPOINT_KEY).agg(
            concat("run_id", lit("/model.ckpt-"), "step").alias("checkpoint_path"),
            count("*").alias("tensors"),
            F.sum("n_values").alias("n_values"),
            F.max("saved_at").alias("saved_at"),
        )
        self._index.stage(index_df, version)
        self._publish(segments | {version: 1})
        while versions_to_compact := _select_segments_to_compact(self.segments()):
            self._combine(versions_to_compact)

    def compact(self, keep: int | None = None) -> None:
        """Compact all segments into one, retaining each run's ``keep`` highest steps if given."""
        if keep is not None and keep < 1:
            raise ValueError("at least one checkpoint of each run must be kept")
        if segments := self.segments():
            self._combine([*segments], keep)

    def _combine(self, latest_versions: list[int], keep: int | None = None) -> None:
        """Compact the latest segments into one, dropping superseded and expired tensors."""
        segments = self.segments()
        version = self._index.next_version()
        index_df = self._index.read(latest_versions)
        if keep:
            step_rank = row_number().over(
                Window.partitionBy("run_id").orderBy(desc("step"))
            )
            index_df = (
                index_df.withColumn("_age", step_rank)
                .filter(col("_age") <= keep)
                .drop("_age")
            )
        index_df = self._index.stage(index_df, version)
        num_values, num_steps = index_df.agg(
            F.sum("n_values"), count_distinct("step")
        ).first()
        num_tasks = math.ceil((num_values or 0) / VALUES_PER_TASK)
        retained_df = (
            self._tensors.read(latest_versions, _make_checkpoint_filter(index_df))
            if keep
            else self._tensors.read(latest_versions)
        )
        self._stage(
            retained_df,
            version,
            max(get_total_cores(self._spark), num_tasks),
            num_steps,
        )
        num_loads = sum(segments.pop(old_version) for old_version in latest_versions)
        self._publish(segments | {version: num_loads})

    def _stage(
        self, tensors_df: DataFrame, version: int, tasks: int, steps: int
    ) -> DataFrame:
        """Stage a range-partitioned segment, which splits skewed steps and enables run skipping."""
        sort_cols = ["step", "run_id", "param", "slot"]
        sorted_df = tensors_df.repartitionByRange(
            tasks, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        partition_by = ["step"] if steps <= FOLDERS_PER_TASK * tasks else []
        return replace(self._tensors, partition_by=partition_by).stage(
            sorted_df, version
        )

    def _publish(self, segments: dict[int, int]) -> None:
        version = max(segments)
        (self._layouts / f"{version}.json").write_bytes(
            json.dumps([*segments.items()]).encode()
        )
        self._index.publish(version)
        self._own_folders[version] = self._folders_of(version)
        for obsolete_version in self._own_folders.keys() - segments.keys():
            for folder in self._own_folders.pop(obsolete_version):
                fs, path = folder.in_hadoop(self._spark)
                fs.delete(path, True)

    def _folders_of(self, version: int) -> list[Location]:
        return [
            table.folder / f"version={version}"
            for table in (self._tensors, self._index)
        ]


def _select_segments_to_compact(segments: dict[int, int]) -> list[int]:
    """Return the latest ``FAN_IN`` segments if their load counts are in the same size tier."""
    latest_versions = [*segments][-FAN_IN:]
    tiers = {
        int(math.log(segments[version] + 0.5, FAN_IN)) for version in latest_versions
    }
    return latest_versions if len(latest_versions) == FAN_IN and len(tiers) == 1 else []


def _make_checkpoint_filter(
    checkpoints_df: DataFrame,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the given runs and steps.

    There are few distinct steps even with many checkpoints, so Spark can broadcast them for dynamic
    partition pruning. It does so only if the broadcast side has a filter of its own. The range
    predicate lets scans of unpartitioned segments skip row groups outside the step range.
    """
    keys_df = materialize(checkpoints_df.select(*_CHECKPOINT_KEY).distinct())
    steps_df = materialize(keys_df.groupBy("step").count()).filter("count > 0")
    in_range = col("step").between(*steps_df.agg(F.min("step"), F.max("step")).first())

    def filter_checkpoints(df: DataFrame) -> DataFrame:
        return (
            df.filter(in_range)
            .join(steps_df, "step", "semi")
            .join(keys_df, _CHECKPOINT_KEY, "semi")
        )

    return filter_checkpoints
