"""Sample and order training examples: random minibatches, epoch shuffling and packed batches."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
)

from lumaframe.batches import arrow_column
from lumaframe.functions.random import KeyedRandom, leading_bits
from lumaframe.functions.scores import one_hot
from lumaframe.operators.ordering import (
    RANGE_COLUMN,
    group_by_batch,
    with_row_number,
    choose_range_count,
)
from lumaframe.schema import NUM_CLASSES


def draw_minibatches(
    indexed_df: DataFrame, num_rows: int, batch_size: int, draws: range, seed: int
) -> DataFrame:
    """Sample ``batch_size`` rows without replacement for each ``draw``, numbered by ``slot``.

    ``indexed_df`` must have ``pos`` from 0 to ``num_rows - 1``. Positions are sampled first and
    then joined to it, so the cost scales with the output size rather than draws times rows.
    """
    batch_size = min(batch_size, num_rows)

    def sample_positions(draw_ids: pa.Array) -> np.ndarray:
        rngs = (
            np.random.default_rng([seed, draw_id]) for draw_id in draw_ids.to_pylist()
        )
        return np.stack(
            [rng.choice(num_rows, batch_size, replace=False) for rng in rngs]
        )

    positions = arrow_column(sample_positions, "array<bigint>", "id")
    positions_df = indexed_df.sparkSession.range(draws.start, draws.stop).select(
        col("id").alias("draw"), posexplode(positions).alias("slot", "pos")
    )
    # Force a sort-merge join: Spark estimates one row per draw and could wrongly broadcast them.
    return positions_df.join(indexed_df.hint("merge"), "pos").drop("pos")


def shuffle_per_epoch(
    df: DataFrame, key_cols: Sequence[str], epochs: range, seed: int
) -> DataFrame:
    """Repeat each row once per ``epoch``, with ``pos`` as its index in that epoch's permutation."""
    random_key = KeyedRandom(seed, ["epoch", *key_cols]).bits("epoch order")
    exploded_df = df.withColumn(
        "epoch", explode(sequence(lit(epochs.start), lit(epochs.stop - 1)))
    ).withColumn("_draw", random_key)
    # The random keys are uniform, so their leading bits give balanced ranges without sampling.
    num_bits = max(2, (choose_range_count(df.sparkSession) // len(epochs)).bit_length())
    ranges = leading_bits("_draw", num_bits)
    return with_row_number(
        exploded_df, ["_draw", *key_cols], ["epoch"], ranges=ranges
    ).drop("_draw")


def pack_batches(
    records_df: DataFrame, batch_size: int, num_classes: int = NUM_CLASSES
) -> DataFrame:
    """Pack each consecutive batch into one row of ids, concatenated pixels and one-hot targets."""
    examples_df = records_df.select("record_id", "label", "pixels")
    batches = group_by_batch(examples_df, ["record_id"], batch_size)
    sorted_examples = sort_array(
        collect_list(struct("record_id", one_hot("label", num_classes).alias("target")))
    )
    return batches.agg(
        count("*").cast("int").alias("examples"),
        sorted_examples["record_id"].alias("record_ids"),
        expr("listagg(pixels) WITHIN GROUP (ORDER BY record_id)").alias("pixels"),
        sorted_examples["target"].alias("targets"),
    ).drop(RANGE_COLUMN)


def build_label_domain(
    records_df: DataFrame, num_classes: int = NUM_CLASSES
) -> DataFrame:
    """Return all declared classes and observed labels, with their rank and per-split counts."""
    declared_df = records_df.sparkSession.range(num_classes).select(
        col("id").cast("int").alias("label")
    )
    labels_df = records_df.select("label", "split").unionByName(
        declared_df, allowMissingColumns=True
    )
    label_counts = labels_df.filter(isnotnull("label")).groupBy("label")
    label_counts = label_counts.agg(
        col("label").between(0, num_classes - 1).alias("declared"),
        count_if(col("split") == "train").alias("n_train"),
        count_if(col("split") == "test").alias("n_test"),
    )
    # Using the upper 16 bits of the 32-bit label bounds both the range count and labels per range.
    return with_row_number(
        label_counts, ["label"], name="label_rank", ranges=shiftright("label", 16)
    )
