"""Parse and join manifests (image id lists), their label files and the images they reference.

A manifest and its label file are aligned only by line number, so no operator here drops an invalid
line before the two are joined.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from lumaframe.functions.text import image_id, image_uri, parse_label
from lumaframe.operators.grouping import lookup_join, prefilter_by_keys
from lumaframe.operators.images import decode_to_shape
from lumaframe.schema import LINE_KEY


def parse_manifest_ids(manifest_df: DataFrame) -> DataFrame:
    """Return each manifest line with its ``split`` and ``image_id`` (null for a blank line)."""
    return manifest_df.select(
        *LINE_KEY, "split", image_id("line_text").alias("image_id")
    )


def parse_label_lines(label_lines_df: DataFrame) -> DataFrame:
    """Return each label line with its ``label`` (null if it is not a valid class)."""
    return label_lines_df.select(*LINE_KEY, parse_label("line_text").alias("label"))


def join_labels(
    manifest_df: DataFrame, label_lines_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join manifest lines to label lines on ``LINE_KEY``."""
    return parse_manifest_ids(manifest_df).join(
        parse_label_lines(label_lines_df), LINE_KEY, how
    )


def get_distinct_ids(manifest_df: DataFrame) -> DataFrame:
    """Return each distinct image id with its ``file_name`` and occurrence count, ``mentions``."""
    ids_df = parse_manifest_ids(manifest_df).filter(isnotnull("image_id"))
    grouped = ids_df.groupBy(image_uri("image_id").alias("file_name"), "image_id")
    return grouped.agg(count("*").alias("mentions"))


def join_file_bytes(
    lines_df: DataFrame, files_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each line's ``file_bytes``, and a ``status`` of blank or missing if it has no file."""
    lookup_df = files_df.select("file_name", "file_bytes")
    if how == "left":
        lookup_df = prefilter_by_keys(lookup_df, _with_file_name(lines_df), "file_name")
    joined_df = _join_files(lines_df, lookup_df, how)
    status = when(isnull("image_id"), "blank").when(isnull("found"), "missing")
    return joined_df.withColumn("status", status).drop("found")


def decode_manifest_images(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add each line's ``pixels`` and ``status``: ok, blank, missing, corrupt or wrong_size."""
    return decode_to_shape(join_file_bytes(lines_df, files_df))


def get_labelled_images(
    manifest_df: DataFrame, label_lines_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    """Return lines with a valid label and a decodable image of the right size, with ``pixels``."""
    labelled_df = join_labels(manifest_df, label_lines_df).filter(isnotnull("label"))
    decoded_df = decode_to_shape(join_file_bytes(labelled_df, files_df, how="inner"))
    return decoded_df.filter("status = 'ok'").drop("status")


def audit_manifests(
    manifest_df: DataFrame, label_lines_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    """Return line counts, data quality error counts and a ``ready`` flag for each manifest."""
    ids_df = parse_manifest_ids(manifest_df).withColumn("has_id", lit(True))
    labels_df = parse_label_lines(label_lines_df).withColumn("has_label", lit(True))
    lines_df = _join_files(ids_df, files_df.select("file_name"), "left").join(
        labels_df, LINE_KEY, "full"
    )
    error_conditions = {
        "unpaired": "has_id IS NULL OR has_label IS NULL",
        "blank_ids": "has_id AND image_id IS NULL",
        "missing_files": "image_id IS NOT NULL AND found IS NULL",
        "bad_labels": "has_label AND label IS NULL",
    }
    counts_df = lines_df.groupBy("list_id").agg(
        count("has_id").alias("n_ids"),
        count("has_label").alias("n_labels"),
        *[
            count_if(expr(condition)).alias(name)
            for name, condition in error_conditions.items()
        ],
    )
    return counts_df.withColumn("ready", greatest(*error_conditions) == 0)


def _with_file_name(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("file_name", image_uri("image_id"))


def _join_files(lines_df: DataFrame, files_df: DataFrame, how: str) -> DataFrame:
    """Join each line to its file and add a ``found`` flag, which is null for unmatched lines."""
    lookup_df = files_df.withColumn("found", lit(True))
    return lookup_join(
        _with_file_name(lines_df), lookup_df, "file_name", LINE_KEY, how
    ).drop("file_name")
