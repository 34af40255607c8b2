"""Jobs that split, sample and batch the trainable records."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lumaframe.functions.random import KeyedRandom
from lumaframe.operators import sampling
from lumaframe.operators.ordering import with_row_number
from lumaframe.operators.splits import (
    is_after_batch_fraction,
    assign_batches,
    exact_sample,
    role,
)
from lumaframe.plans.common import read_trainable_records
from lumaframe.runtime import materialize
from lumaframe.sources.inputs import Source, read_table


def split_stratified(spark: SparkSession, source: Source, seed: int = 42) -> DataFrame:
    """Hold out a random 10% of the records, rounded up, stratified by class."""
    keys = _read_trainable_keys(spark, source)
    holdout = exact_sample(keys, KeyedRandom(seed, ["record_id"]), stratify_by="label")
    return keys.withColumns(
        {
            "class_size": holdout.stratum_size,
            "class_quota": holdout.quota,
            "role": role(holdout.chosen),
        }
    )


def split_random_holdout(
    spark: SparkSession, source: Source, seed: int = 42
) -> DataFrame:
    """Hold out a random 10% of the records, rounded up, without stratification."""
    keys = _read_trainable_keys(spark, source)
    holdout = exact_sample(keys, KeyedRandom(seed, ["record_id"]))
    return keys.withColumns(
        {"holdout_size": holdout.quota, "role": role(holdout.chosen)}
    )


def split_by_position(spark: SparkSession, source: Source) -> DataFrame:
    """Assign two splits in record order: the last 10% as holdout, and the last 33% as validation."""
    keys = _read_trainable_keys(spark, source)
    count, pos = keys.count(), col("pos")
    return with_row_number(keys, ["record_id"]).withColumns(
        {
            "holdout_role": role(pos >= 9 * count // 10),
            "validation_role": role(pos >= 67 * count // 100, "validation"),
        }
    )


def split_within_batches(
    spark: SparkSession, source: Source, size: int = 100, seed: int = 123
) -> DataFrame:
    """Split each consecutive batch into 90% fit and 10% holdout, both by position and at random."""
    random_order = [KeyedRandom(seed, ["record_id"]).bits("holdout"), "slot"]
    return assign_batches(
        _read_trainable_keys(spark, source), ["record_id"], size
    ).select(
        "record_id",
        "batch_no",
        "slot",
        role(is_after_batch_fraction(["slot"], Fraction(9, 10))).alias("ordered_role"),
        role(is_after_batch_fraction(random_order, Fraction(9, 10))).alias(
            "random_role"
        ),
    )


def sample_minibatches(
    spark: SparkSession,
    source: Source,
    size: int = 100,
    steps: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Sample ``size`` distinct records for each step; defaults to one step per ten records."""
    keys = _read_trainable_keys(spark, source)
    count = keys.count()
    step_range = range(math.ceil(count / 10) if steps is None else steps)
    minibatches = sampling.draw_minibatches(
        with_row_number(keys, ["record_id"]), count, size, step_range, seed
    )
    return minibatches.select(col("draw").alias("step"), "slot", "record_id", "label")


def shuffle_epochs(
    spark: SparkSession,
    source: Source,
    epochs: int = 100,
    size: int = 50,
    seed: int = 42,
) -> DataFrame:
    """Randomly reorder all records for each epoch and assign them to batches of ``size``."""
    keys = _read_trainable_keys(spark, source)
    shuffled_df = sampling.shuffle_per_epoch(keys, ["record_id"], range(epochs), seed)
    return shuffled_df.selectExpr(
        "epoch", "record_id", "label", "pos", f"pos DIV {size} AS batch_no"
    )


def pack_training_batches(
    spark: SparkSession, source: Source, size: int = 100
) -> DataFrame:
    """Pack the records into consecutive batches of concatenated bytes and one-hot targets."""
    return sampling.pack_batches(read_trainable_records(spark, source), size)


def count_label_domain(spark: SparkSession, source: Source) -> DataFrame:
    """List the declared classes and any other observed labels, with counts by split."""
    return sampling.build_label_domain(
        read_table(spark, source, "image_records")
    ).select("label", "label_rank", "declared", "n_train", "n_test")


def _read_trainable_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Read only the ids and labels, materialised so that validation scans the pixels just once."""
    return materialize(
        read_trainable_records(spark, source).select("record_id", "label")
    )
