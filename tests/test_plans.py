"""Check that the physical plans scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from lumaframe.cli import JOBS
from tests.support.tables import sql_settings


@pytest.fixture
def plan_of(spark, tiny, capsys):
    """Return a function that explains a job as if its tables were too large to broadcast or to need repartitioning."""

    def explain(job: str) -> str:
        large_table_conf = {
            "autoBroadcastJoinThreshold": "-1",
            "files.maxPartitionBytes": "200",
        }
        with sql_settings(spark, **large_table_conf):
            JOBS[job](spark, tiny).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle in the plan."""
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)


@pytest.mark.parametrize(
    "job",
    [
        "split_by_position",
        "sample_minibatches",
        "shuffle_epochs",
        "count_label_domain",
        "run_accuracy",
        "classification_report",
        "smooth_losses",
        "average_checkpoint_weights",
        "tensor_histograms",
    ],
)
def test_plan_has_no_single_partition_cross_join_or_row_udf(plan_of, job):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|BatchEvalPython", plan_of(job)
    )


@pytest.mark.parametrize(
    "job",
    ["augment_brightness_contrast", "convert_to_grey", "pool_visual_words"],
)
def test_per_image_jobs_use_one_arrow_udf_and_no_shuffle(plan_of, job):
    plan = plan_of(job)
    assert (
        not get_shuffle_columns(plan)
        and len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1
    )


@pytest.mark.parametrize(
    ("job", "carries_pixels"),
    [
        ("batch_normalize_positions", [True]),
        ("pack_training_batches", [True]),
        ("shard_gradients", [False, False]),
    ],
)
def test_pixels_are_shuffled_at_most_once(plan_of, job, carries_pixels):
    assert [
        "pixels" in columns for columns in get_shuffle_columns(plan_of(job))
    ] == carries_pixels


def test_preview_applies_partial_window_limit_before_shuffle(plan_of):
    assert "row_number(), 20, Partial" in plan_of("preview_predictions")


@pytest.mark.parametrize(
    ("job", "once"),
    [("classify_surf_words", "describe_densely")],
)
def test_expensive_file_processing_appears_in_only_one_write_plan(
    spark, tiny, monkeypatch, job, once
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    JOBS[job](spark, tiny)
    (plan,) = [plan for plan in plans if once in plan or "file_bytes" in plan]
    assert once in plan and " ASC " not in plan
