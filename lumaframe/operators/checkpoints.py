"""Operators on checkpoint tensors, keyed by run, step, param and slot, with possible duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log1p,
    min_by,
    percentile_approx,
    struct,
    when,
)

from lumaframe.functions.arrays import all_finite, is_finite, sum_of_squares
from lumaframe.operators.grouping import (
    get_latest_per_key,
    sum_weighted_arrays,
    with_group_min_max,
)
from lumaframe.operators.ordering import with_prefix_sum
from lumaframe.runtime import materialize

TENSOR_KEY = ["run_id", "step", "param", "slot"]
PARAM_KEY = ["run_id", "param"]


def get_completed_tensors(checkpoints_df: DataFrame) -> DataFrame:
    """Return the latest saved version of each tensor in a finished checkpoint."""
    return get_latest_per_key(
        checkpoints_df.filter("finished").drop("finished"), TENSOR_KEY, "saved_at"
    )


def get_latest_tensors(checkpoints_df: DataFrame) -> DataFrame:
    """Return the tensors from each run's highest finished step.

    Older steps are dropped by a partial aggregate, so most of the weights are never shuffled.
    """
    finished_df = checkpoints_df.filter("finished").drop("finished")
    candidates_df = get_latest_per_key(
        finished_df, [*PARAM_KEY, "slot"], "step", "saved_at"
    )
    max_cols = {"_newest": col("step")}
    max_step_df = with_group_min_max(
        candidates_df, ["run_id"], ["param", "slot"], highest=max_cols
    )
    return max_step_df.filter("step = _newest").drop("_newest")


def get_first_finite_weights(checkpoints_df: DataFrame) -> DataFrame:
    """Return the ``step`` and ``vals`` of the earliest finite raw weights per run and param."""
    raw_df = get_completed_tensors(
        checkpoints_df.filter("slot = 'raw'").drop("shape")
    ).filter(all_finite("vals"))
    earliest_aggs = F.min("step").alias("step"), min_by("vals", "step").alias("vals")
    return raw_df.groupBy(*PARAM_KEY).agg(*earliest_aggs)


def select_inference_weights(tensors_df: DataFrame) -> DataFrame:
    """Select each param's averaged weights, or else its raw ones. Expects one checkpoint per run."""
    weights_df = tensors_df.filter("slot IN ('averaged', 'raw') AND vals IS NOT NULL")
    flagged_df = weights_df.withColumn("_preferred", col("slot") == "averaged")
    return get_latest_per_key(flagged_df, PARAM_KEY, "_preferred").drop("_preferred")


def compute_l2_penalty(tensors_df: DataFrame, weight_decay: float) -> DataFrame:
    """Compute ``weight_decay / 2`` times the sum of squared raw weights for each checkpoint.

    Biases are not penalised. The ``penalty`` is null if a weight is NaN or infinite.
    """
    is_penalised = expr("slot = 'raw' AND endswith(param, '/weights')")
    squared_norm = F.sum(when(is_penalised, sum_of_squares("vals")).otherwise(0.0))
    penalty = when(is_finite(squared_norm), squared_norm * (weight_decay / 2))
    return tensors_df.groupBy("run_id", "step").agg(penalty.alias("penalty"))


def compute_ema_weights(checkpoints_df: DataFrame, max_decay: float) -> DataFrame:
    """Compute the exponential moving average (EMA) of valid raw snapshots per run and param.

    Snapshots are applied in step order with decay ``d = min(max_decay, (1 + step) / (10 + step))``.
    Unrolled, a snapshot's coefficient in the final average is ``1 - d`` times all later ``d``. The
    coefficients depend only on the snapshot keys, which reduces the recurrence to a weighted sum.
    """
    raw_df = checkpoints_df.filter("slot = 'raw'").drop("shape")
    valid_length = when(all_finite("vals"), array_size("vals"))
    valid_df = get_completed_tensors(
        raw_df.withColumn("length", valid_length).drop("vals")
    ).dropna()
    min_cols = {"first": struct("step", "length")}
    snapshots_df = materialize(
        with_group_min_max(valid_df, PARAM_KEY, ["step"], lowest=min_cols)
        .filter("length = first.length")
        .selectExpr(*PARAM_KEY, "step", "-step AS age", "step = first.step AS is_first")
    )

    alpha = greatest(lit(1 - max_decay), 9 / (col("step") + 10.0))
    decay_df = with_prefix_sum(
        snapshots_df, log1p(-alpha), ["age"], PARAM_KEY, "log_decay"
    )
    coefficient = when(col("is_first"), 1.0).otherwise(alpha) * exp("log_decay")
    coefficients_df = decay_df.select(*PARAM_KEY, "step", coefficient.alias("share"))

    snapshot_key = [*PARAM_KEY, "step"]
    values_df = get_latest_per_key(raw_df.filter("finished"), snapshot_key, "saved_at")
    weighted_df = values_df.select(*snapshot_key, "vals").join(
        coefficients_df, snapshot_key
    )
    sums_df = sum_weighted_arrays(
        weighted_df,
        PARAM_KEY,
        "vals",
        "share",
        snapshots=count("*"),
        last_step=F.max("step"),
    )
    return sums_df.select(
        *PARAM_KEY, "snapshots", "last_step", col("total").alias("averaged")
    )


def compute_value_percentiles(
    tensors_df: DataFrame,
    by: Sequence[str],
    percents: Sequence[int],
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles of finite ``vals`` per group, with relative rank error ``1 / accuracy``."""
    values_df = tensors_df.select(*by, explode("vals").alias("value")).filter(
        is_finite("value")
    )
    fractions = [percent / 100 for percent in percents]
    percentiles_df = values_df.groupBy(*by).agg(
        count("*").alias("n_values"),
        percentile_approx(col("value").cast("double"), fractions, accuracy).alias(
            "estimate"
        ),
    )
    pairs = arrays_zip(lit(list(percents)).alias("percent"), "estimate")
    return percentiles_df.select(*by, "n_values", inline(pairs)).select(
        *by, "percent", "n_values", "estimate"
    )
