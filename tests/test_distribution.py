"""Tests for the distributed ordering and grouping operators on heavily skewed data."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from lumaframe import runtime
from lumaframe.cli import JOBS
from lumaframe.operators import grouping, ordering, reduction
from lumaframe.operators.series import smooth_series
from tests.support.tables import collect_rows, is_close, sql_settings

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with half its rows in group 0 and keys hashed over the 64-bit range."""
    return spark.range(NUM_ROWS).selectExpr(
        "if(id % 2 = 0, 0, id % 499) AS g", "xxhash64(id) AS k", "id"
    )


@pytest.mark.parametrize("by", [[], ["g"]])
def test_row_numbers_and_prefix_sums_match_window_functions(skewed, by):
    preceding_window = (
        Window.partitionBy(*by).orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_df = ordering.with_row_number(skewed, ["k"], by).withColumn(
        "plain", count("*").over(preceding_window)
    )
    assert numbered_df.filter("pos = plain").count() == NUM_ROWS
    summed_df = ordering.with_prefix_sum(skewed, col("id"), ["k"], by, "total")
    summed_df = summed_df.withColumn(
        "plain", zeroifnull(F.sum("id").over(preceding_window))
    )
    assert summed_df.filter("total = plain").count() == NUM_ROWS


def test_skewed_group_is_split_into_small_key_ranges(skewed):
    ranged_df = ordering.KeyRanges.sample(skewed, ["k"], ["g"]).assign(skewed)
    range_sizes_df = ranged_df.groupBy(ordering.RANGE_COLUMN).count()
    assert range_sizes_df.agg(F.max("count")).first()[0] < NUM_ROWS / 8


@pytest.mark.parametrize("by", [[], ["g"]])
def test_group_by_batch_matches_row_number_batching(skewed, by):
    batches_df = ordering.group_by_batch(skewed, ["k"], 7, by).agg(
        F.sum("id").alias("ids")
    )
    pos = row_number().over(Window.partitionBy(*by).orderBy("k")) - 1
    numbered_df = skewed.withColumn("batch_no", floor(pos / 7))
    expected_df = numbered_df.groupBy(*by, "batch_no").agg(F.sum("id"))
    assert sorted(batches_df.select(*by, "batch_no", "ids").collect()) == sorted(
        expected_df.collect()
    )


def test_bucket_by_position_allows_empty_buckets(spark):
    df = spark.range(0, 20, 10)
    bucket = ordering.bucket_by_position(df, ["id"], lambda n: [1, 1, n])
    assert sorted(df.select("id", bucket).collect()) == [(0, 0), (10, 2)]


def test_group_min_max_is_added_to_every_row(skewed):
    result_df = grouping.with_group_min_max(
        skewed, ["g"], ["id"], {"low": col("k")}, {"high": col("k")}
    )
    window = Window.partitionBy("g")
    is_correct = (col("low") == F.min("k").over(window)) & (
        col("high") == F.max("k").over(window)
    )
    assert result_df.withColumn("right", is_correct).filter("right").count() == NUM_ROWS


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_spreads_hot_and_null_keys_across_partitions(spark, skewed, how):
    df = skewed.withColumn("g", expr("if(id % 5 = 1, null, g)"))
    lookup_df = spark.range(400).selectExpr("id AS g", "-id AS value")
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
    }
    with sql_settings(spark, **settings):
        joined_df = grouping.lookup_join(df, lookup_df, "g", ["id"], how)
        assert collect_rows(joined_df, "id") == collect_rows(
            df.join(lookup_df, "g", how), "id"
        )
        partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
        assert partition_sizes_df.agg(F.max("count") / F.sum("count")).first()[0] < 0.25


@pytest.mark.parametrize("decay", [0.0, 0.9, 0.9999])
def test_smoothing_carries_state_across_range_boundaries(spark, decay):
    series_df = spark.range(20_000).selectExpr(
        "1L AS run_id",
        "'loss' AS tag",
        "id * id AS step",
        "if(id = 5, 1e300, sin(id)) AS reading",
    )
    expected = 0.0
    for row in collect_rows(smooth_series(series_df, decay), "step"):
        expected = decay * expected + (1 - decay) * row["reading"]
        assert is_close(row["smoothed"], expected)


def test_large_partial_sums_are_reduced_on_executors(spark, monkeypatch):
    monkeypatch.setattr(reduction, "DIRECT_BYTES", 0)
    monkeypatch.setattr(reduction, "BLOCKS", 15)

    def compute_partial_sums(batches):
        return (batch["id"].to_numpy().sum() * np.arange(100) for batch in batches)

    assert reduction.collect_sum(
        spark.range(0, 1000, 1, 50), compute_partial_sums, 100
    ).tolist() == [499_500 * n for n in range(100)]


def test_model_too_large_to_broadcast_is_read_from_file(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 10)
    shared_model = runtime.share_model(spark, np.arange(3.0), 24)
    assert isinstance(shared_model, runtime.FileBackedModel)
    total = reduction.collect_sum(
        spark.range(5),
        lambda batches: (len(b) * shared_model.value for b in batches),
        3,
    )
    assert total.tolist() == [0, 5, 10]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert runtime.resolve_output_folder(spark, None, "job").uri.startswith(
        f"file:{checkpoint_dir}/job-"
    )
    assert spark.sparkContext.getCheckpointDir().startswith(f"file:{checkpoint_dir}/")
