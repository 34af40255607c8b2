"""An ``image_files`` table bucketed by file name, so lookups avoid shuffling the image bytes.

The files are shuffled once, when the store is built. Subsequent joins on ``file_name`` shuffle
only the other side of the join.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lumaframe.location import Location
from lumaframe.operators.grouping import BUCKETED
from lumaframe.runtime import choose_partition_count
from lumaframe.schema import TABLE_SCHEMAS

_BUCKET_COUNT_FILE = "_buckets"


def build_image_store(
    files_df: DataFrame, folder: Location, num_buckets: int | None = None
) -> DataFrame:
    """Write ``files_df`` to ``folder`` as a bucketed table, by default one bucket per input split."""
    spark = files_df.sparkSession
    num_buckets = num_buckets or choose_partition_count(files_df)
    writer = files_df.repartition(num_buckets, "file_name").write.bucketBy(
        num_buckets, "file_name"
    )
    with _temporary_table_name(spark) as table_name:
        writer.sortBy("file_name").saveAsTable(
            table_name, "parquet", "overwrite", path=str(folder)
        )
    (folder / _BUCKET_COUNT_FILE).write_bytes(str(num_buckets).encode())
    return open_image_store(spark, folder)


def open_image_store(spark: SparkSession, folder: Location) -> DataFrame:
    """Read a completed store. The folder holds all of its metadata, so any session can open it."""
    num_buckets = int((folder / _BUCKET_COUNT_FILE).read_bytes())
    escaped_path = str(folder).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({TABLE_SCHEMAS['image_files']}) USING parquet "
            f"CLUSTERED BY (file_name) SORTED BY (file_name) INTO {num_buckets} BUCKETS "
            f"LOCATION '{escaped_path}'"
        )
        return spark.table(table_name).withMetadata(
            "file_name", {BUCKETED: num_buckets}
        )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables, but the entry is only needed temporarily.
    """
    table_name = f"lumaframe_images_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
