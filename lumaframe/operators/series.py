"""Operators on the metric series of training runs. A series may be too large for a single task."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    isnan,
    isnotnull,
    lit,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from lumaframe.batches import Batches, map_batches, map_groups
from lumaframe.functions.arrays import is_finite
from lumaframe.operators.grouping import (
    get_latest_per_key,
    with_group_min_max,
    join_group_values,
)
from lumaframe.operators.ordering import RANGE_COLUMN, KeyRanges

SERIES_KEY = ["run_id", "tag"]
POINT_KEY = [*SERIES_KEY, "step"]
_SEGMENT_KEY = [RANGE_COLUMN, *SERIES_KEY]


def get_latest_points(summaries: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest point per run, tag and step, dropping it if its reading is null.

    A restarted run logs the same steps again, and the later reading supersedes the earlier one.
    """
    points = summaries.select(*POINT_KEY, "wall_time", "reading", *extra_cols)
    return get_latest_per_key(points, POINT_KEY, "wall_time").filter(
        isnotnull("reading")
    )


def downsample_series(points: DataFrame, interval: int, offset: int = 0) -> DataFrame:
    """Keep each series' last point and those where ``step + offset`` is a multiple of ``interval``."""
    sampled_df = points.filter((col("step") + offset) % interval == 0)
    last_points = get_latest_per_key(points, SERIES_KEY, "step")
    flagged_df = sampled_df.withColumn("is_last", lit(False)).unionByName(
        last_points.withColumn("is_last", lit(True))
    )
    return get_latest_per_key(flagged_df, POINT_KEY, "is_last")


def detect_divergence(losses: DataFrame) -> DataFrame:
    """Return each diverged run's first NaN loss, NaN count and last finite point before divergence."""
    is_nan = isnan("reading")
    first_nan = {"first_nan_step": when(is_nan, col("step"))}
    annotated_df = with_group_min_max(losses, ["run_id"], ["step"], lowest=first_nan)
    good_step = when(is_finite("reading") & expr("step < first_nan_step"), col("step"))
    return (
        annotated_df.filter(isnotnull("first_nan_step"))
        .groupBy("run_id", "first_nan_step")
        .agg(
            expr("max(if(step = first_nan_step, wall_time, null))").alias(
                "diverged_at"
            ),
            count_if(is_nan).alias("nan_points"),
            F.max(good_step).alias("last_good_step"),
            max_by("reading", good_step).alias("last_good_loss"),
        )
    )


def compute_throughput(durations: DataFrame) -> DataFrame:
    """Compute each run's throughput over steps with a valid duration, ``batch_size`` and ``towers``."""
    valid_df = durations.filter(is_finite("reading")).filter(
        "reading > 0 AND batch_size > 0 AND towers > 0"
    )
    total_examples = expr("sum(bigint(batch_size) * towers)")
    return valid_df.groupBy("run_id").agg(
        count("*").alias("timed_steps"),
        total_examples.alias("examples"),
        F.sum("reading").alias("total_seconds"),
        (total_examples / F.sum("reading")).alias("examples_per_sec"),
        expr("avg(reading / towers)").alias("sec_per_batch"),
    )


def smooth_series(
    points: DataFrame, decay: float, ranges: KeyRanges | None = None
) -> DataFrame:
    """Add ``smoothed``, the exponential moving average (EMA) of each series.

    The recurrence ``s = decay * s + (1 - decay) * reading`` starts from 0. It is linear, so each
    range of steps reduces to one factor and one addend applied to ``s``. These give the exact
    initial value of every range, which lets the ranges be processed in parallel.
    """
    ranges = ranges or KeyRanges.sample(points, ["step"], SERIES_KEY)
    segmented_df = ranges.assign(points.select(*POINT_KEY, "reading")).repartition(
        *_SEGMENT_KEY
    )
    # Safe to broadcast: only a series crossing a range boundary has a carry-in, so at most one per range.
    carry_in_df = broadcast(_compute_carry_in(segmented_df, decay))
    is_first = row_number().over(Window.partitionBy(*_SEGMENT_KEY).orderBy("step")) == 1
    initialized_df = (
        join_group_values(segmented_df, carry_in_df, _SEGMENT_KEY)
        .withColumn("start", when(is_first, zeroifnull("carried")))
        .sortWithinPartitions(*_SEGMENT_KEY, "step")
        .select(*POINT_KEY, "reading", "start")
    )
    schema = "run_id bigint, tag string, step bigint, reading double, smoothed double"
    return map_batches(
        initialized_df, lambda batches: _apply_ema(batches, decay), schema
    )


def summarize_run_status(summaries: DataFrame) -> DataFrame:
    """Summarise each run's progress, latest loss, best accuracy and first NaN step.

    Supports batch and streaming input. Every aggregate is a minimum or maximum, so duplicate and
    late rows need no special handling.
    """
    is_loss = expr("tag = 'total_loss' AND reading IS NOT NULL")
    is_accuracy = expr("tag = 'test_accuracy'") & is_finite("reading")
    latest = F.max(when(is_loss, struct("step", "wall_time", "reading")))
    return summaries.groupBy("run_id").agg(
        F.max("wall_time").alias("last_seen"),
        latest["step"].alias("latest_step"),
        latest["reading"].alias("latest_loss"),
        F.max(when(is_accuracy, col("reading"))).alias("best_accuracy"),
        F.min(when(is_loss & isnan("reading"), col("step"))).alias("first_nan_step"),
    )


def _compute_carry_in(segmented_df: DataFrame, decay: float) -> DataFrame:
    """Compute ``carried``, the initial EMA value of every segment of a series except the first."""
    lag = row_number().over(Window.partitionBy(*_SEGMENT_KEY).orderBy(desc("step"))) - 1
    coefficients_df = (
        segmented_df.withColumn(
            "share", (1 - decay) * F.pow(decay, lag) * col("reading")
        )
        .groupBy(*_SEGMENT_KEY)
        .agg(F.pow(decay, count("*")).alias("factor"), F.sum("share").alias("addend"))
    )
    segment_count = count("*").over(Window.partitionBy(*SERIES_KEY))
    multi_segment_series = (
        coefficients_df.withColumn("pieces", segment_count)
        .filter("pieces > 1")
        .groupBy(*SERIES_KEY)
    )

    def carry_forward(segments: pa.Table) -> pa.Table:
        segments = segments.sort_by(RANGE_COLUMN)
        coefficients = zip(
            segments["factor"].to_pylist(), segments["addend"].to_pylist()
        )
        *carry_in, _ = itertools.accumulate(
            coefficients, lambda acc, x: acc * x[0] + x[1], initial=0.0
        )
        return segments.select(_SEGMENT_KEY).append_column("carried", [carry_in])[1:]

    schema = f"run_id bigint, tag string, {RANGE_COLUMN} int, carried double"
    return map_groups(multi_segment_series, carry_forward, schema)


def _apply_ema(batches: Batches, decay: float) -> Batches:
    """Compute the EMA of sorted readings, resetting the state to ``start`` wherever it is not null."""
    previous_ema = 0.0
    for batch in batches:
        factors = np.where(batch["start"].is_valid(), 0.0, decay)
        values = (1 - decay) * batch["reading"].to_numpy()
        values += decay * batch["start"].fill_null(0.0).to_numpy()
        values[0] += factors[0] * previous_ema
        # Prefix scan: each iteration doubles the number of points accumulated into each value.
        for stride in (1 << bit for bit in range((len(values) - 1).bit_length())):
            values[stride:] += factors[stride:] * values[:-stride]
            factors[stride:] = factors[stride:] * factors[:-stride]
        previous_ema = values[-1]
        yield batch.drop_columns("start").append_column("smoothed", pa.array(values))
