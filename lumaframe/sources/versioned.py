"""Versioned Parquet tables with idempotent writes, so a batch can be safely replayed."""

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lumaframe.location import Location
from lumaframe.operators.grouping import get_latest_per_key
from lumaframe.sources.tables import create_empty_df, create_overwrite_writer

_COMMIT_MARKER = "_published"
# Write a full snapshot every this many upserts, so readers can skip all earlier versions.
SNAPSHOT_EVERY = 50


@dataclass(frozen=True)
class VersionedTable:
    """A table of ``version=<n>`` directories, each visible to readers only once published.

    With a ``key``, writes are upserts and reads return the latest row for each key. Without one,
    writes are appends. With ``mixed_layouts``, each version is scanned separately, so versions
    can be partitioned differently.
    """

    spark: SparkSession
    folder: Location
    schema: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    wide: bool = False
    mixed_layouts: bool = False

    def versions(self) -> list[int]:
        """Return the published versions in ascending order."""
        return sorted(
            int(name)
            for name in (self.folder / _COMMIT_MARKER).names()
            if name.isdigit()
        )

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def stage(self, df: DataFrame, version: int) -> DataFrame:
        """Write a version, overwriting any previous attempt, and return the written rows."""
        path = str(self.folder / f"version={version}")
        create_overwrite_writer(df, self.partition_by, self.wide).parquet(path)
        return self.read_version(version)

    def publish(self, version: int) -> None:
        (self.folder / _COMMIT_MARKER / str(version)).write_bytes(b"")

    def commit(self, df: DataFrame, version: int) -> None:
        """Write a version and publish it."""
        if self._is_snapshot(version):
            existing_df = self.read(
                self._needed([v for v in self.versions() if v < version])
            )
            combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(
                df.withColumn("is_new", lit(True))
            )
            df = get_latest_per_key(combined_df, self.key, "is_new").drop("is_new")
        self.stage(df, version)
        self.publish(version)

    def read_version(self, version: int) -> DataFrame:
        path = str(self.folder / f"version={version}")
        return self.spark.read.schema(self.schema).parquet(path).select(self._columns)

    def read(
        self,
        versions: Sequence[int] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the table from the given ``versions``, or from the published ones by default.

        ``key_filter`` filters rows by key before versions are merged, so only matches are shuffled.
        """
        versions = self._needed(self.versions()) if versions is None else versions
        if not versions:
            return create_empty_df(self.spark, self.schema)
        if len(versions) == 1:
            return key_filter(self.read_version(versions[0]))
        versioned_df = key_filter(self._read_loads(versions))
        current_df = (
            get_latest_per_key(versioned_df, self.key, "version")
            if self.key
            else versioned_df
        )
        return current_df.select(self._columns)

    def _read_loads(self, versions: Sequence[int]) -> DataFrame:
        if self.mixed_layouts:
            version_dfs = (
                self.read_version(v).withColumn("version", lit(v)) for v in versions
            )
            return functools.reduce(lambda acc, df: acc.union(df), version_dfs)
        paths = [str(self.folder / f"version={version}") for version in versions]
        reader = self.spark.read.schema(f"{self.schema}, version bigint")
        return reader.option("basePath", str(self.folder)).parquet(*paths)

    def _is_snapshot(self, version: int) -> bool:
        return bool(self.key) and version > 0 and version % SNAPSHOT_EVERY == 0

    def _needed(self, versions: Sequence[int]) -> list[int]:
        last_snapshot = max(filter(self._is_snapshot, versions), default=0)
        return [version for version in versions if version >= last_snapshot]

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names
