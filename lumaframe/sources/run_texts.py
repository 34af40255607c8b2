"""Read and write one ordered text output per training run, for any number of runs of any length.

An output folder contains ``runs/<run_id>/part-<number>.txt`` files and a Parquet index that maps
each line to its key. Tasks read and write the text files directly, because with Spark's
partitioned text writer the driver would commit and list each run's folder sequentially.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    expr,
    format_string,
    posexplode,
    sort_array,
    struct,
)

from lumaframe.batches import Batches, arrow_column, iter_chunks, map_batches
from lumaframe.location import Location
from lumaframe.operators.ordering import with_row_number
from lumaframe.runtime import materialize, spread
from lumaframe.sources.tables import create_overwrite_writer

LINES_PER_FILE = 20_000


def write_run_texts(
    lines_df: DataFrame, order_by: Sequence[str], folder: Location, name: str
) -> None:
    """Overwrite the output ``name`` with each run's ``line_text`` values, sorted by ``order_by``.

    The index stores each line's first ``order_by`` column. ``lines_df`` is evaluated more than once.
    """
    output_dir = folder / name
    sorted_lines = sort_array(collect_list(struct("line_no", order_by[0], "line_text")))
    files_df = materialize(
        with_row_number(lines_df, order_by, ["run_id"], "line_no")
        .withColumn("part", expr(f"line_no DIV {LINES_PER_FILE}"))
        .groupBy("run_id", "part")
        .agg(
            format_string("runs/%d/part-%09d.txt", "run_id", "part").alias("file_name"),
            F.min("line_no").alias("first_line_no"),
            sorted_lines[order_by[0]].alias(order_by[0]),
            array_join(sorted_lines["line_text"], "\n").alias("text"),
        )
    )

    def write_files(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            for file in chunk.to_pylist():
                (output_dir / file["file_name"]).write_bytes(
                    f"{file['text']}\n".encode()
                )
            yield chunk.select(["file_name"])

    create_overwrite_writer(files_df.drop("part", "text")).parquet(str(output_dir))
    contents_df = spread(files_df.select("file_name", "text"), "file_name")
    map_batches(contents_df, write_files, "file_name string").count()


def read_run_texts(
    spark: SparkSession, folder: Location, name: str, key: str
) -> DataFrame:
    """Read one row per line, with ``run_id``, ``line_no``, the indexed ``key`` and ``line_text``."""
    output_dir = folder / name

    def read_files(file_names: pa.Array) -> pa.Array:
        texts = (
            (output_dir / file_name).read_bytes().decode()
            for file_name in file_names.to_pylist()
        )
        return pa.array(
            [text.split("\n")[:-1] for text in texts], pa.list_(pa.string())
        )

    schema = (
        f"run_id bigint, file_name string, first_line_no bigint, {key} array<bigint>"
    )
    index_df = spread(
        spark.read.schema(schema).parquet(str(output_dir / "part-*")), "file_name"
    )
    exploded_lines = posexplode(
        arrow_column(read_files, "array<string>", "file_name", rows=32)
    )
    return index_df.select("*", exploded_lines.alias("place", "line_text")).selectExpr(
        "run_id",
        "first_line_no + place AS line_no",
        f"{key}[place] AS {key}",
        "line_text",
    )
