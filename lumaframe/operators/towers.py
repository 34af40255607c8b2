"""Aggregate and summarise the per-step tensors from the towers of a data-parallel run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    bool_and,
    col,
    count,
    expr,
    isnotnull,
    lit,
    posexplode_outer,
    when,
)

from lumaframe.functions.arrays import all_finite, is_finite, count_occurrences
from lumaframe.functions.text import strip_tower_scope
from lumaframe.operators.grouping import sum_weighted_arrays, with_group_min_max

TOWER_KEY = ["run_id", "step", "kind", "tensor_name"]
POOLED_KEY = ["run_id", "step", "kind", "base_name"]


def average_across_towers(tensors: DataFrame) -> DataFrame:
    """Compute the element-wise mean of each tensor across towers, weighted by example count.

    ``status`` is ``mismatch`` if lengths differ between towers, ``not_finite`` if any value is null,
    NaN or infinite, and ``ok`` otherwise. ``mean_vals`` is null unless the status is ``ok``.
    """
    valid_df = _deduplicate_tower_tensors(
        tensors.filter("n_examples > 0 AND array_size(vals) > 0")
    )
    annotated_df = valid_df.select(
        *POOLED_KEY,
        "n_examples",
        "vals",
        array_size("vals").alias("length"),
        all_finite("vals").alias("finite"),
    )
    sums_df = sum_weighted_arrays(
        annotated_df,
        POOLED_KEY,
        "vals",
        "n_examples",
        towers=count("*").cast("int"),
        examples=F.sum("n_examples"),
        alike=F.min("length") == F.max("length"),
        finite=bool_and("finite"),
    )
    return sums_df.selectExpr(
        *POOLED_KEY,
        "towers",
        "examples",
        "CASE WHEN NOT alike THEN 'mismatch' WHEN finite THEN 'ok' ELSE 'not_finite' END AS status",
        "if(alike AND finite, transform(total, v -> v / examples), null) AS mean_vals",
    )


def histograms(tensors: DataFrame, bins: int = 10) -> DataFrame:
    """Compute the range and equal-width histogram of each tensor's finite values across towers."""
    finite_values = when(all_finite("vals"), col("vals")).otherwise(
        F.filter("vals", is_finite)
    )
    finite_df = _deduplicate_tower_tensors(
        tensors.filter("array_size(vals) > 0").drop("n_examples")
    ).withColumns({"length": array_size("vals"), "vals": finite_values})
    # Adding 0.0 normalises negative zero to zero.
    with_bounds_df = with_group_min_max(
        finite_df,
        POOLED_KEY,
        ["tensor_name"],
        lowest={"low": array_min("vals").cast("double") + 0.0},
        highest={"high": array_max("vals").cast("double") + 0.0},
    )
    bin_expr = f"if(high = low, 0, least({bins - 1}, int({bins} * (value - low) / (high - low))))"
    # Count each row's dropped values once: on its first element, or on the null row that
    # posexplode_outer emits for an empty array.
    binned_df = (
        with_bounds_df.filter(isnotnull("low"))
        .withColumn("dropped", expr("length - array_size(vals)"))
        .select("*", posexplode_outer("vals").alias("i", "value"))
        .withColumn("bin", expr(f"if(value IS NULL, -1, {bin_expr})"))
    )
    return binned_df.groupBy(*POOLED_KEY).agg(
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        expr(f"array({', '.join(f'count_if(bin = {n})' for n in range(bins))})").alias(
            "counts"
        ),
        expr("sum(if(i > 0, 0, dropped))").alias("skipped"),
    )


def compute_sparsity(tensors: DataFrame) -> DataFrame:
    """Compute the fraction of each tensor's non-null values that are exactly zero, across towers."""
    counts_df = tensors.filter("array_size(vals) > 0").select(
        *TOWER_KEY,
        array_size(array_compact("vals")).alias("n_values"),
        count_occurrences("vals", lit(0).cast("float")).alias("n_zeros"),
    )
    grouped = _deduplicate_tower_tensors(counts_df).groupBy(*POOLED_KEY)
    totals_df = grouped.agg(
        F.sum("n_values").alias("n_values"), F.sum("n_zeros").alias("n_zeros")
    )
    return totals_df.filter("n_values > 0").withColumn(
        "sparsity", expr("n_zeros / n_values")
    )


def _deduplicate_tower_tensors(tensors: DataFrame) -> DataFrame:
    """Drop duplicate rows and add ``base_name``, the tensor name without its tower scope."""
    return tensors.dropDuplicates(TOWER_KEY).withColumn(
        "base_name", strip_tower_scope("tensor_name")
    )
