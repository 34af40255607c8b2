"""Tests for running multiple training steps in a single stage between epoch boundaries."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from lumaframe.batches import map_batches
from lumaframe.kernels.layers import Dense, Dropout
from lumaframe.kernels.network import Network
from lumaframe.location import Location
from lumaframe.training import recipes, trainer
from lumaframe.training.run import TrainingRun
from lumaframe.training.schedule import BatchSchedule
from lumaframe.training.sharded_state import ShardedState
from lumaframe.training.tower_sums import Exchange
from lumaframe.training.updates import Optimizer


def examples(spark, count: int):
    pixels_expr = "unhex(repeat(sha2(string(id), 256), 96)) AS pixels"
    return spark.range(count).selectExpr(
        "id", "int(id % 10) AS label", "'fit' AS role", pixels_expr
    )


def run_training(
    spark, recipe: recipes.Recipe, inspect_every: int
) -> tuple[list, bytes]:
    examples_df = examples(spark, 11)
    with ShardedState.new(spark, recipe) as state:
        step_results = list(
            trainer.train(
                examples_df,
                BatchSchedule(examples_df, ["id"], recipe),
                state,
                None,
                inspect_every,
            )
        )
        return step_results, state.collect().tensors.tobytes()


def count_training_jobs(
    spark, recipe: recipes.Recipe, num_examples: int, folder
) -> int:
    run = TrainingRun(
        examples(spark, num_examples), ["id"], recipe, Location.resolve(spark, folder)
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", str(folder))
    try:
        assert [(epoch, run.step) for epoch in run.epochs()] == [
            (1, num_examples // recipe.batch_size)
        ]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(str(folder)))


def test_epoch_runs_far_fewer_spark_jobs_than_steps(spark, tmp_path):
    recipe = recipes.LENET_TRIAL.adjusted(batch_size=8, epochs=1, order="shuffled")
    assert count_training_jobs(spark, recipe, 800, tmp_path) < 30


def test_wide_net_trial_epoch_runs_far_fewer_spark_jobs_than_steps(spark, tmp_path):
    recipe = recipes.WIDE_NET_TRIAL.adjusted(batch_size=5)
    assert count_training_jobs(spark, recipe, 500, tmp_path) < 30


@pytest.mark.parametrize("gang", [1, 3])
def test_multi_step_stages_match_single_steps_despite_task_failure(
    spark, tmp_path, monkeypatch, gang
):
    failure_marker = tmp_path / "failed"

    @dataclass(frozen=True)
    class FailOnceDropout(Dropout):
        def forward(self, x, params, noise):
            if TaskContext.get().partitionId() == 1 and not failure_marker.exists():
                failure_marker.touch()
                raise OSError("made-up failure")
            return super().forward(x, params, noise)

    gang = min(gang, trainer.gang_size(spark))
    monkeypatch.setattr(trainer, "gang_size", lambda _: gang)
    monkeypatch.setattr(trainer, "SPAN_ROWS", 20)
    network = Network((Dense(4, "elu"), FailOnceDropout(0.2), Dense(10)))
    optimizer = Optimizer("adam", 0.001, weight_decay=0.01, average_decay=0.9)
    recipe = recipes.Recipe(network, optimizer, 5, epochs=2, order="shuffled", towers=4)
    multi_step_result = run_training(spark, recipe, inspect_every=3)
    assert failure_marker.exists() == (gang > 1)
    failure_marker.touch()
    assert multi_step_result == run_training(spark, recipe, inspect_every=1)


def test_exchange_retains_only_last_round_files(spark, tmp_path):
    folder = Location.resolve(spark, tmp_path)

    def run_gather_rounds(batches):
        (task_id,), exchange = [batch["id"][0].as_py() for batch in batches], Exchange(
            folder, 2
        )
        sums = [
            np.concatenate(exchange.gather(np.full(task_id, round_no))).sum()
            for round_no in range(9)
        ]
        yield pa.record_batch({"sums": [sums]})

    result_df = map_batches(
        spark.range(2, numPartitions=2), run_gather_rounds, "sums array<bigint>", True
    )
    assert [row.sums for row in result_df.collect()] == [list(range(9))] * 2
    assert sorted(file.name for file in tmp_path.glob("*/*")) == ["8-0", "8-1"]
