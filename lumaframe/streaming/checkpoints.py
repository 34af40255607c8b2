"""Streaming queries over the model checkpoints a trainer publishes to a ``saved_models`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from lumaframe.functions.scores import predicted_class
from lumaframe.location import Location
from lumaframe.operators.scoring import compute_network_output, compute_precision_at_one
from lumaframe.schema import LINE_KEY
from lumaframe.sources.models import (
    get_completed_checkpoints,
    load_latest_model,
    load_models,
)
from lumaframe.sources.text import write_lines
from lumaframe.sources.versioned import VersionedTable
from lumaframe.streaming.triggers import start
from lumaframe.training.run import PREDICTION_FILE

# Maximum number of checkpoints held in memory and evaluated in one pass over the holdout set.
MODELS_PER_PASS = 8


def get_evaluation_table(spark: SparkSession, folder: Location) -> VersionedTable:
    """Return the precision@1 table, keyed by step. Re-evaluating a step replaces its row."""
    schema = "step bigint, examples bigint, hits bigint, precision_at_1 double"
    return VersionedTable(spark, folder / "evaluations", schema, key=["step"])


def start_evaluation(
    saved_models_df: DataFrame,
    model_name: str,
    holdout_df: DataFrame,
    folder: Location,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Evaluate each completed checkpoint of ``model_name`` on ``holdout_df`` as it arrives."""
    table = get_evaluation_table(holdout_df.sparkSession, folder)

    def evaluate_batch(batch_df: DataFrame, batch_id: int) -> None:
        steps = sorted(row.step for row in batch_df.select("step").collect())
        for offset in range(0, len(steps), MODELS_PER_PASS):
            chunk_df = batch_df.filter(
                col("step").isin(steps[offset : offset + MODELS_PER_PASS])
            )
            table.commit(
                compute_precision_at_one(holdout_df, load_models(chunk_df)),
                table.next_version(),
            )

    completed_df = get_completed_checkpoints(saved_models_df, model_name)
    return start(
        completed_df.writeStream.foreachBatch(evaluate_batch), folder, poll_seconds
    )


def start_predictions(
    saved_models_df: DataFrame,
    model_name: str,
    lines_df: DataFrame,
    positions_df: DataFrame,
    folder: Location,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Refresh the predictions for ``lines_df`` using the latest checkpoint of ``model_name``.

    ``lines_df`` has a ``pixels`` column, null where there is nothing to predict, and
    ``positions_df`` has each line's ``pos``. A step is published only after its text output is
    complete. From then on, older checkpoints are skipped.
    """
    table = _get_predictions_table(lines_df.sparkSession, folder)

    def predict_batch(batch_df: DataFrame, batch_id: int) -> None:
        model = load_latest_model(batch_df, model_name)
        if model is None or model.step < table.next_version():
            return
        scored_df = lines_df.withColumn("logits", compute_network_output(model)).select(
            *LINE_KEY,
            lit(model.step).cast("bigint").alias("step"),
            predicted_class("logits").alias("prediction"),
        )
        staged_df = table.stage(positions_df.join(scored_df, LINE_KEY), model.step)
        write_lines(staged_df, "prediction", ["pos"], folder, PREDICTION_FILE)
        table.publish(model.step)

    return start(
        saved_models_df.writeStream.foreachBatch(predict_batch), folder, poll_seconds
    )


def read_current_predictions(spark: SparkSession, folder: Location) -> DataFrame:
    table = _get_predictions_table(spark, folder)
    return table.read(table.versions()[-1:])


def _get_predictions_table(spark: SparkSession, folder: Location) -> VersionedTable:
    schema = "list_id bigint, line_no bigint, pos bigint, step bigint, prediction int"
    return VersionedTable(spark, folder / "predictions", schema)
