"""Jobs that convert, augment or normalise valid image records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from lumaframe.batches import expand_struct
from lumaframe.functions.pixels import GREY_ROUNDED, GREY_TRUNCATED, grey, standardized
from lumaframe.functions.random import KeyedRandom
from lumaframe.operators.augmentation import (
    Brightness,
    Contrast,
    Crop,
    Flip,
    Rotate,
    Shift,
    augment,
    build_draw_columns,
    apply_dropout,
    replicate_rows,
)
from lumaframe.operators.images import filter_valid_records
from lumaframe.operators.normalization import normalize_batches
from lumaframe.plans.common import read_valid_images
from lumaframe.schema import IMAGE_SHAPE
from lumaframe.sources.inputs import Source, read_table


def convert_to_grey(spark: SparkSession, source: Source) -> DataFrame:
    """Convert images to 8-bit greyscale with both channel weightings used by descriptor jobs."""
    images = read_valid_images(spark, source).select("record_id", "pixels")
    grey_struct = grey(
        "pixels", grey_rounded=GREY_ROUNDED, grey_truncated=GREY_TRUNCATED
    )
    return expand_struct(images, grey_struct, "pixels")


def standardize_images(spark: SparkSession, source: Source) -> DataFrame:
    """Standardise each image independently to zero mean and unit standard deviation."""
    images = read_valid_images(spark, source).select("record_id", "pixels")
    return expand_struct(images, standardized("pixels"), "pixels")


def augment_shift_flip(
    spark: SparkSession,
    source: Source,
    copies: int = 2,
    max_shift: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Generate randomly shifted and flipped copies of the train images."""
    images = replicate_rows(_read_train_images(spark, source), copies)
    rng = KeyedRandom(seed, ["record_id", "copy_no"])
    return augment(
        images.select("record_id", "copy_no", "label", "pixels"),
        [Shift(max_shift), Flip()],
        rng,
    )


def augment_crop_flip(
    spark: SparkSession,
    source: Source,
    size: int = 24,
    max_offset: int = 7,
    seed: int = 42,
) -> DataFrame:
    """Randomly crop and flip the train images, and centre-crop all other images."""
    augmentations = [Crop(size, max_offset), Flip()]
    random_params = build_draw_columns(augmentations, KeyedRandom(seed, ["record_id"]))
    top = (IMAGE_SHAPE.height - size) // 2
    left = (IMAGE_SHAPE.width - size) // 2
    center_params = {"crop_y": top, "crop_x": left, "flipped": False}
    is_train = F.col("split") == "train"
    params = {
        name: when(is_train, col).otherwise(center_params[name])
        for name, col in random_params.items()
    }
    return augment(read_valid_images(spark, source), augmentations, params)


def augment_brightness_contrast(
    spark: SparkSession, source: Source, seed: int = 42
) -> DataFrame:
    """Randomly flip the train images, jitter brightness and contrast, and standardise them."""
    augmentations = [Flip(), Brightness(63), Contrast(0.2, 1.8)]
    rng = KeyedRandom(seed, ["record_id"])
    return augment(
        _read_train_images(spark, source), augmentations, rng, standardize=True
    )


def augment_rotate_flip(
    spark: SparkSession, source: Source, max_degrees: float = 15.0, seed: int = 42
) -> DataFrame:
    """Apply a random rotation and random horizontal and vertical flips to the train images."""
    augmentations = [Rotate(max_degrees), Flip("flip_x"), Flip("flip_y", vertical=True)]
    return augment(
        _read_train_images(spark, source),
        augmentations,
        KeyedRandom(seed, ["record_id"]),
    )


def dropout_input_pixels(
    spark: SparkSession, source: Source, keep: float = 0.8, seed: int = 42
) -> DataFrame:
    """Apply inverted dropout to the scaled train images, with keep probability ``keep``."""
    return apply_dropout(
        _read_train_images(spark, source), keep, KeyedRandom(seed, ["record_id"])
    )


def batch_normalize_positions(
    spark: SparkSession, source: Source, size: int = 100
) -> DataFrame:
    """Normalise each pixel position and channel across the images in a batch."""
    records = filter_valid_records(read_table(spark, source, "image_records"))
    return normalize_batches(
        records, ["record_id"], ["split"], size, per_channel=False, epsilon=1e-6
    )


def batch_normalize_channels(
    spark: SparkSession, source: Source, size: int = 150
) -> DataFrame:
    """Normalise each colour channel across all pixels in a batch."""
    records = filter_valid_records(read_table(spark, source, "image_records"))
    return normalize_batches(
        records, ["record_id"], ["split"], size, per_channel=True, epsilon=1e-3
    )


def _read_train_images(spark: SparkSession, source: Source) -> DataFrame:
    return read_valid_images(spark, source).filter("split = 'train'").drop("split")
