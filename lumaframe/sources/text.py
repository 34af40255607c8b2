"""Read and write text files where line order matters: id lists, labels and predictions."""

import logging
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    url_decode,
)

from lumaframe.location import Location
from lumaframe.operators.ordering import with_row_number
from lumaframe.runtime import get_partition_count
from lumaframe.sources.tables import create_empty_df, create_overwrite_writer

# Spark pads part file numbers to five digits, so larger numbers would sort out of order.
MAX_PARTS = 99_999

log = logging.getLogger("lumaframe")


def read_lists(spark: SparkSession, paths: Mapping[int, str]) -> DataFrame:
    """Read several lists in one scan as ``list_id``, zero-based ``line_no`` and ``line_text``.

    A list is a text file, or the files in a folder or glob sorted by name. Large files are still
    read as multiple input splits, which are ordered by byte offset within each file.
    """
    files = [
        (uri, list_id)
        for list_id, path in paths.items()
        for uri in _resolve_file_paths(spark, path)
    ]
    if not files:
        return create_empty_df(
            spark, "list_id bigint, line_no bigint, line_text string"
        )
    list_ids_df = spark.createDataFrame(
        pa.table(list(zip(*files)), ["_file", "list_id"])
    )
    uri_col = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    lines_df = spark.read.text(list(dict(files))).select(
        uri_col.alias("_file"),
        col("_metadata.file_block_start").alias("_start"),
        monotonically_increasing_id().alias("_place"),
        col("value").alias("line_text"),
    )
    joined_df = lines_df.join(list_ids_df, "_file")
    numbered_df = with_row_number(
        joined_df, ["_place"], ["list_id"], "line_no", struct("_file", "_start")
    )
    return numbered_df.select("list_id", "line_no", "line_text")


def _resolve_file_paths(spark: SparkSession, path: str) -> list[str]:
    """Expand a path or glob into fully qualified file paths."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    if not (matches := file_system.globStatus(pattern)):
        raise FileNotFoundError(path)
    entries = (
        entry for match in matches for entry in file_system.listStatus(match.getPath())
    )
    return [entry.getPath().toString() for entry in entries if entry.isFile()]


def write_lines(
    df: DataFrame, column: str, order_by: Sequence[str], folder: Location, name: str
) -> None:
    """Overwrite the text output ``name`` in ``folder`` with one line per row, blank for nulls.

    Large outputs are written as multiple part files whose names sort in line order. ``df`` is
    evaluated twice, so it should be read from storage or materialized.
    """
    num_partitions = min(max(1, get_partition_count(df)), MAX_PARTS)
    sorted_df = df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )
    lines_df = sorted_df.select(coalesce(col(column).cast("string"), lit("")))
    create_overwrite_writer(lines_df).text(str(folder / name))


def write_report(folder: Location, name: str, *lines: str) -> None:
    """Log a job's summary lines and write them to the file ``name``."""
    for line in lines:
        log.info(line)
    (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
