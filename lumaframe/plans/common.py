"""Input readers shared by several jobs."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from lumaframe.operators import lists
from lumaframe.operators.images import is_trainable, filter_valid_records
from lumaframe.operators.splits import is_after_leading_fraction, role
from lumaframe.runtime import materialize, spread
from lumaframe.schema import LINE_KEY
from lumaframe.sources.inputs import Source, read_table


def read_valid_images(spark: SparkSession, source: Source) -> DataFrame:
    """Read the valid image records, partitioned across cores for per-image processing."""
    return filter_valid_records(
        spread(read_table(spark, source, "image_records"), "record_id")
    )


def read_trainable_records(spark: SparkSession, source: Source) -> DataFrame:
    """Read the valid train records that have a valid class label."""
    return filter_valid_records(read_table(spark, source, "image_records")).filter(
        is_trainable()
    )


def read_labelled_lines(spark: SparkSession, source: Source, *splits: str) -> DataFrame:
    """Read the manifest lines in ``splits`` that have a class label and a valid image.

    Images are decoded on every action, so use this when only a single pass is needed.
    """
    # Partition both sides: Spark may broadcast either, and the other then determines the parallelism.
    manifest = spread(read_table(spark, source, "manifest_lines"), *LINE_KEY)
    files = spread(read_table(spark, source, "image_files"), "file_name")
    filtered_manifest = manifest.filter(manifest["split"].isin(*splits))
    return lists.get_labelled_images(
        filtered_manifest, read_table(spark, source, "label_lines"), files
    )


def materialize_labelled_lines(
    spark: SparkSession, source: Source, *splits: str
) -> DataFrame:
    """Materialise ``read_labelled_lines`` so that images are decoded once for multiple passes."""
    return materialize(read_labelled_lines(spark, source, *splits))


def split_train_lines_by_position(spark: SparkSession, source: Source) -> DataFrame:
    """Return the labelled train lines with a ``role``: holdout for the last 10%, otherwise fit."""
    lines = materialize_labelled_lines(spark, source, "train")
    is_held_out = is_after_leading_fraction(lines, LINE_KEY, Fraction(9, 10))
    return spread(lines, *LINE_KEY).withColumn("role", role(is_held_out))
