"""Resolve job inputs from a folder of Parquet tables, raw files, or a mix of both."""

from __future__ import annotations

import fnmatch
from collections.abc import Sequence
from dataclasses import dataclass
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    regexp_extract,
    shiftleft,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from lumaframe.functions.text import parse_label
from lumaframe.location import Location
from lumaframe.operators.images import decode_images
from lumaframe.operators.lists import join_file_bytes, join_labels
from lumaframe.operators.ordering import with_row_number
from lumaframe.runtime import materialize, spread
from lumaframe.schema import LINE_KEY
from lumaframe.sources import array_files, npy_source
from lumaframe.sources.image_store import open_image_store
from lumaframe.sources.tables import (
    create_file_stream_reader,
    scan_table,
    table_path,
    read_table_stream,
)
from lumaframe.sources.text import read_lists

# Records built from manifest lines have the id ``list_id << LINE_BITS | line_no``.
LINE_BITS = 40


@dataclass(frozen=True)
class Inputs:
    """Input paths for a job. Explicitly configured files override the corresponding table.

    ``tables``: a folder of ``<name>.parquet`` tables with the schemas in ``lumaframe.schema``.
    ``train_lists``, ``test_lists``: text files with one image id per line.
    ``train_labels``, ``test_labels``: for each of those lists, a file with one class per line.
    ``images``: a folder of ``<id>.png`` files.
    ``image_store``: the bucketed store of image files that ``look_up_listed_images`` builds.
    ``arrays``: a folder of ``X_<split>*.npy`` files, or an export. Labels are joined from the label
    files above by position in the split, falling back to ``y_<split>*.txt`` sidecar files.
    ``models``: a ``saved_models`` table, such as the one in a training run's folder.
    ``whitened``: a ``whitened_records`` table, which takes precedence over raw pixels in training.
    """

    tables: str | None = None
    train_lists: Sequence[str] = ()
    train_labels: Sequence[str] = ()
    test_lists: Sequence[str] = ()
    test_labels: Sequence[str] = ()
    images: str | None = None
    image_store: str | None = None
    arrays: str | None = None
    models: str | None = None
    whitened: str | None = None

    def __post_init__(self):
        for list_paths, label_paths in (
            (self.train_lists, self.train_labels),
            (self.test_lists, self.test_labels),
        ):
            if isinstance(list_paths, str) or isinstance(label_paths, str):
                raise TypeError("give id lists and label files as lists of paths")
            if list_paths and len(label_paths) > len(list_paths):
                raise ValueError("there are more label files than id lists")

    @classmethod
    def of(cls, source: Source) -> Inputs:
        return source if isinstance(source, Inputs) else cls(tables=str(source))

    def path(self, name: str) -> str:
        """Return the path of the Parquet table ``name``."""
        override_path = {
            "saved_models": self.models,
            "whitened_records": self.whitened,
        }.get(name)
        if override_path is None and self.tables is None:
            raise ValueError(
                f"this job needs the table {name!r} or the files that stand for it"
            )
        return str(override_path or table_path(self.tables, name))


Source = Inputs | str | PathLike | Location


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read the input table ``name`` from Parquet, or build it from the files that override it."""
    inputs = Inputs.of(source)
    has_lists = bool(inputs.train_lists or inputs.test_lists)
    if name == "manifest_lines" and has_lists:
        return _read_numbered_lists(spark, inputs.train_lists, inputs.test_lists)
    if name == "label_lines" and has_lists:
        first_test_list_id = len(inputs.train_lists)
        paths = [
            *enumerate(inputs.train_labels),
            *enumerate(inputs.test_labels, first_test_list_id),
        ]
        return materialize(read_lists(spark, dict(paths)))
    if name == "image_files" and inputs.images:
        return _as_image_files(spark.read.format("binaryFile").load(inputs.images))
    if name == "image_files" and inputs.image_store:
        return open_image_store(spark, Location.resolve(spark, inputs.image_store))
    if name == "image_records" and has_lists:
        return materialize(_read_manifest_records(spark, inputs))
    if name == "whitened_records" and inputs.arrays and not inputs.whitened:
        return _read_array_records(spark, inputs)
    if name == "tensor_files" and inputs.arrays:
        return array_files.scan_array_folder(spark, inputs.arrays)
    if (
        name == "tensor_labels"
        and inputs.arrays
        and (inputs.train_labels or not inputs.tables)
    ):
        return _read_array_label_lines(spark, inputs).selectExpr(
            "shard", "row_no AS line_no", "line_text"
        )
    return scan_table(spark, inputs.path(name), name)


def select_shard_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ``file_name`` to load per shard, or null and its two files' validation errors."""
    if folder := Inputs.of(source).arrays:
        file_metadata_df = npy_source.read_arrays(spark, folder, npy_source.FILE_SCHEMA)
    else:
        file_metadata_df = array_files.describe_array_files(
            read_table(spark, source, "tensor_files")
        )
    return array_files.choose_array_files(file_metadata_df)


def read_shard_images(
    spark: SparkSession,
    source: Source,
    selected_files_df: DataFrame,
    schema: str = npy_source.IMAGE_SCHEMA,
    split: str | None = None,
) -> DataFrame:
    """Read one ``schema`` row per image from ``select_shard_files``, optionally for one split."""
    split_filter = None if split is None else col("split") == split
    if folder := Inputs.of(source).arrays:
        return npy_source.read_arrays(spark, folder, schema, split_filter)
    files_df = spread(read_table(spark, source, "tensor_files"), "file_name")
    images_df = array_files.load_selected_images(files_df, selected_files_df)
    columns = [
        col(field.name).cast(field.dataType) for field in StructType.fromDDL(schema)
    ]
    return (images_df if split is None else images_df.filter(split_filter)).select(
        columns
    )


def read_prepared_records(spark: SparkSession, source: Source) -> DataFrame | None:
    """Read precomputed tensors as a ``whitened_records`` table, or return None if there are none."""
    inputs = Inputs.of(source)
    name = "whitened_records"
    table_exists = (
        inputs.tables
        and Location.resolve(spark, table_path(inputs.tables, name)).exists()
    )
    has_tensors = inputs.whitened or inputs.arrays or table_exists
    return read_table(spark, inputs, name) if has_tensors else None


def stream_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read the input table ``name`` as a stream with an explicit schema."""
    inputs = Inputs.of(source)
    if name == "image_files" and inputs.images:
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return _as_image_files(
            create_file_stream_reader(spark, schema)
            .format("binaryFile")
            .load(inputs.images)
        )
    return read_table_stream(spark, inputs.path(name), name)


def _as_image_files(binary_files_df: DataFrame) -> DataFrame:
    return binary_files_df.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("modified_at"),
        col("content").alias("file_bytes"),
    )


def _read_manifest_records(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build an ``image_records`` table with one record per manifest line."""
    manifest_df, labels_df, files_df = (
        read_table(spark, inputs, name)
        for name in ("manifest_lines", "label_lines", "image_files")
    )
    decoded_df = decode_images(
        join_file_bytes(join_labels(manifest_df, labels_df, how="left"), files_df)
    )
    return decoded_df.select(
        (shiftleft("list_id", LINE_BITS) + col("line_no")).alias("record_id"),
        "split",
        "label",
        "height",
        "width",
        when(isnotnull("pixels"), 3).alias("channels"),
        "pixels",
    )


def _read_array_records(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read images from array files, preferring whitened ones, and join labels by position."""
    images_df = npy_source.read_arrays(spark, inputs.arrays, npy_source.TENSOR_SCHEMA)
    return images_df.join(
        _read_array_label_lines(spark, inputs), ["shard", "row_no"]
    ).select(
        expr(f"shiftleft(bigint(split = 'test'), {LINE_BITS}) + pos").alias(
            "record_id"
        ),
        "split",
        parse_label("line_text").alias("label"),
        col("tensor").alias("whitened"),
    )


def _read_array_label_lines(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each image's ``pos`` in its split and label ``line_text``, without loading tensors."""
    # Order files by the number in their names.
    file_no = zeroifnull(regexp_extract("shard", "[0-9]+", 0).try_cast("bigint"))
    keys_df = materialize(
        npy_source.read_arrays(spark, inputs.arrays, npy_source.KEY_SCHEMA)
    ).withColumns({"file_no": file_no, "name_hash": xxhash64("shard")})
    numbered_df = with_row_number(
        keys_df, ["file_no", "name_hash", "row_no"], ["split"]
    )
    if not (inputs.train_labels or inputs.test_labels):
        labels_df = _read_sidecar_labels(spark, Location.resolve(spark, inputs.arrays))
        return materialize(numbered_df.join(labels_df, ["shard", "row_no"], "left"))
    if (
        invalid_shard := select_shard_files(spark, inputs)
        .filter("file_name IS NULL")
        .first()
    ):
        raise ValueError(
            f"without the unusable shard {invalid_shard.shard}, labels would not line up"
        )
    lines_df = _read_numbered_lists(spark, inputs.train_labels, inputs.test_labels)
    labels_df = with_row_number(lines_df, LINE_KEY, ["split"])
    return materialize(numbered_df.join(labels_df, ["split", "pos"], "left"))


def _read_sidecar_labels(spark: SparkSession, folder: Location) -> DataFrame:
    """Read each ``y_<name>.txt`` file as the labels for shard ``X_<name>``."""
    file_names = dict(enumerate(fnmatch.filter(folder.names(), "y_*.txt")))
    lines_df = read_lists(
        spark, {list_id: str(folder / name) for list_id, name in file_names.items()}
    )
    shards = [
        (list_id, f"X{name[1:].removesuffix('.txt')}")
        for list_id, name in file_names.items()
    ]
    joined_df = lines_df.join(
        spark.createDataFrame(shards, "list_id bigint, shard string"), "list_id"
    )
    return joined_df.selectExpr("shard", "line_no AS row_no", "line_text")


def _read_numbered_lists(
    spark: SparkSession, train_paths: Sequence[str], test_paths: Sequence[str]
) -> DataFrame:
    """Read lines from text files, assigning ``list_id`` to train files first, then test files."""
    lines_df = read_lists(spark, dict(enumerate([*train_paths, *test_paths])))
    split_col = (
        when(col("list_id") < len(train_paths), "train")
        .otherwise("test")
        .alias("split")
    )
    return materialize(lines_df.select(*LINE_KEY, split_col, "line_text"))
