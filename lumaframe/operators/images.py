"""Decode image files and validate image records against the shape expected for training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    length,
    lit,
    raise_error,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from lumaframe.batches import Batches, iter_chunks, map_batches
from lumaframe.functions.scores import is_valid_label
from lumaframe.kernels import png
from lumaframe.schema import NUM_CLASSES, IMAGE_SHAPE, Shape


def decode_images(files_df: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with ``height``, ``width`` and RGB ``pixels``, null for invalid PNGs.

    Implemented as a batch map instead of a UDF, because Spark would re-evaluate a UDF for every
    filter on its result.
    """

    def decode_pngs(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            images = png.decode_all(chunk["file_bytes"].to_pylist())
            is_corrupt = np.array([image is None for image in images])
            sizes = np.array(
                [(0, 0) if image is None else image.shape[:2] for image in images],
                np.int32,
            )
            pixels = [None if image is None else image.tobytes() for image in images]
            yield (
                chunk.drop_columns("file_bytes")
                .append_column("height", pa.array(sizes[:, 0], mask=is_corrupt))
                .append_column("width", pa.array(sizes[:, 1], mask=is_corrupt))
                .append_column("pixels", pa.array(pixels, pa.binary()))
            )

    schema = StructType(
        [field for field in files_df.schema if field.name != "file_bytes"]
    )
    schema = (
        schema.add("height", "integer").add("width", "integer").add("pixels", "binary")
    )
    return map_batches(files_df, decode_pngs, schema)


def decode_to_shape(files_df: DataFrame, shape: Shape = IMAGE_SHAPE) -> DataFrame:
    """Replace ``file_bytes`` with ``pixels`` of the given shape and a ``status``.

    The status is ok, corrupt or wrong_size, unless the row already has one. Only ok rows have
    pixels.
    """
    size_matches = (col("height") == shape.height) & (col("width") == shape.width)
    status = (
        when(isnull("pixels"), "corrupt")
        .when(size_matches, "ok")
        .otherwise("wrong_size")
    )
    if "status" in files_df.columns:
        status = coalesce("status", status)
    output_cols = {"status": status, "pixels": when(size_matches, col("pixels"))}
    return decode_images(files_df).withColumns(output_cols).drop("height", "width")


def has_shape(shape: Shape = IMAGE_SHAPE) -> Column:
    return expr(
        " AND ".join(f"{name} = {size}" for name, size in shape._asdict().items())
    )


def filter_valid_records(
    records_df: DataFrame, shape: Shape = IMAGE_SHAPE
) -> DataFrame:
    """Keep records whose dimensions and byte length match ``shape``, dropping the shape columns."""
    valid_df = records_df.filter(has_shape(shape) & (length("pixels") == shape.size))
    return valid_df.drop(*shape._fields)


def is_trainable(num_classes: int = NUM_CLASSES) -> Column:
    """Return a predicate matching rows in the train split that have a valid label."""
    return (col("split") == "train") & is_valid_label("label", num_classes)


def record_status(shape: Shape = IMAGE_SHAPE, num_classes: int = NUM_CLASSES) -> Column:
    """Return a record's first validation error, or 'ok'. Only test records may lack a label."""
    label_ok = coalesce(is_valid_label("label", num_classes), col("split") != "train")
    return (
        when(zeroifnull(length("pixels")) == 0, "no_pixels")
        .when(~has_shape(shape).eqNullSafe(True), "wrong_shape")
        .when(length("pixels") != shape.size, "wrong_length")
        .when(~label_ok, "bad_label")
        .otherwise("ok")
    )


def reshape_records(records_df: DataFrame, shape: Shape) -> DataFrame:
    """Reshape records, e.g. to one flat row. The query fails if the element counts differ."""
    is_compatible = isnull("pixels") | (expr("height * width * channels") == shape.size)
    size_error = raise_error(lit(f"a record cannot take the shape {tuple(shape)}"))
    shape_cols = {
        name: when(is_compatible, size).otherwise(size_error)
        for name, size in shape._asdict().items()
    }
    return records_df.withColumns(shape_cols)
