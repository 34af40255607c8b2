"""Read Parquet tables with their declared schemas and write job outputs."""

from collections.abc import Sequence
from os import PathLike

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

from lumaframe.location import Location
from lumaframe.runtime import get_total_cores, set_default_conf
from lumaframe.schema import SPLITS, TABLE_SCHEMAS

# Readers decode up to 4096 rows of a row group at once, which is hundreds of megabytes for tensors.
WIDE_ROW_GROUP_ROWS = 256
BATCH_BYTES_PER_CORE = 256 << 20
PAGE_SIZE_CONFIG_KEYS = ("parquet.dictionary.page.size", "parquet.page.size")


def table_path(folder: str | PathLike | Location, name: str) -> str:
    """Return the path of table ``name``, which may be a single file or a folder of part files."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def scan_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def create_file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a reader that processes backlogs in bounded micro-batches, regardless of file age."""
    batch_bytes = get_total_cores(spark) * BATCH_BYTES_PER_CORE
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )


def read_table_stream(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream the table from existing and newly arriving Parquet files at ``path``."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    return create_file_stream_reader(spark, TABLE_SCHEMAS[name]).parquet(
        f"{parent}{separator}{{{basename}}}"
    )


def configure_dictionary_page_size(spark: SparkSession, n_bytes: int) -> None:
    """Set the session's Parquet dictionary and data page sizes to ``n_bytes``, unless already set.

    By default, writers fall back to plain encoding once the dictionary reaches 1 MB. The data page
    size is raised too, because they also fall back if the dictionary saves no space on the first page.
    """
    for config_key in PAGE_SIZE_CONFIG_KEYS:
        if spark.sparkContext._jsc.hadoopConfiguration().get(config_key) is None:
            set_default_conf(spark, config_key, n_bytes)


def create_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str] = (), wide: bool = False
) -> DataFrameWriter:
    """Create a writer that replaces the whole output, even if dynamic partition overwrite is on.

    Set ``wide`` to use smaller row groups for rows with thousands of values each.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if wide:
        writer = writer.option("parquet.block.row.count.limit", WIDE_ROW_GROUP_ROWS)
    return writer.partitionBy(*partition_by)


def overwrite_table(
    df: DataFrame,
    folder: Location,
    name: str,
    partition_by: Sequence[str] = (),
    wide: bool = False,
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` as the table ``name`` in ``folder`` and read it back.

    A rerun overwrites that table and leaves the rest of the folder unchanged.
    """
    path = table_path(folder, name)
    create_overwrite_writer(df, partition_by, wide).parquet(
        path, compression=compression
    )
    quoted_columns = ["`" + column.replace("`", "``") + "`" for column in df.columns]
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*quoted_columns)


def write_split_tables(tensors_df: DataFrame, folder: Location, name: str) -> DataFrame:
    """Write wide rows to ``train_<name>`` and ``test_<name>``, and return the union of both tables.

    Unlike a partitioned write, this needs no sort, so rows keep their order and never spill.
    """
    split_dfs = {
        f"{split}_{name}": tensors_df.filter(tensors_df["split"] == split)
        for split in SPLITS
    }
    train_df, test_df = (
        overwrite_table(df, folder, table_name, wide=True, compression="zstd")
        for table_name, df in split_dfs.items()
    )
    return train_df.unionByName(test_df)


def read_completed_splits(
    spark: SparkSession, folder: Location, name: str
) -> DataFrame | None:
    """Read the output of ``write_split_tables``, or return None if it is missing or incomplete."""
    paths = [table_path(folder, f"{split}_{name}") for split in SPLITS]
    is_complete = all((Location(path) / "_SUCCESS").exists() for path in paths)
    return spark.read.parquet(*paths) if is_complete else None
