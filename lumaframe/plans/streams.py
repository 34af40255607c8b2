"""Structured Streaming jobs.

Each job processes the available input and returns its result table. With ``once=False`` it keeps
polling every ``poll_seconds`` until it is stopped. When restarted with the same ``output``, it
resumes where it left off.
"""

from pyspark.sql import DataFrame, SparkSession

from lumaframe.operators import lists
from lumaframe.operators.ordering import with_row_number
from lumaframe.plans.common import split_train_lines_by_position
from lumaframe.runtime import Output, materialize, resolve_output_folder, spread
from lumaframe.schema import LINE_KEY
from lumaframe.sources.inputs import Source, read_table, stream_table
from lumaframe.sources.models import load_latest_model
from lumaframe.streaming import checkpoints, images, monitor
from lumaframe.streaming.triggers import POLL_SECONDS


def stream_image_scoring(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model_name: str = "elu",
    once: bool = True,
    poll_seconds: float = POLL_SECONDS,
) -> DataFrame:
    """Decode and classify incoming image files. Invalid files get a status but no prediction."""
    model = load_latest_model(read_table(spark, source, "saved_models"), model_name)
    if model is None:
        raise LookupError(f"there is no finished model named {model_name!r}")
    folder = resolve_output_folder(spark, output, "stream-scoring")
    file_stream = stream_table(spark, source, "image_files")
    images.start_scoring(
        file_stream, model, folder, None if once else poll_seconds
    ).awaitTermination()
    return images.read_scored_files(spark, folder)


def stream_labelled_examples(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    once: bool = True,
    poll_seconds: float = POLL_SECONDS,
) -> DataFrame:
    """Append a labelled, standardised example for each manifest line as its image file arrives."""
    folder = resolve_output_folder(spark, output, "stream-examples")
    labelled_lines = lists.join_labels(
        read_table(spark, source, "manifest_lines"),
        read_table(spark, source, "label_lines"),
    )
    file_stream = stream_table(spark, source, "image_files")
    query = images.start_example_ingestion(
        file_stream, labelled_lines, folder, None if once else poll_seconds
    )
    query.awaitTermination()
    return images.get_examples_table(spark, folder).read()


def stream_checkpoint_evaluation(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model_name: str = "allconv",
    once: bool = True,
    poll_seconds: float = POLL_SECONDS,
) -> DataFrame:
    """Evaluate each new checkpoint's precision on the last 10% of the train manifest."""
    folder = resolve_output_folder(spark, output, "stream-evaluation")
    holdout = materialize(
        split_train_lines_by_position(spark, source).filter("role = 'holdout'")
    )
    model_stream = stream_table(spark, source, "saved_models")
    checkpoints.start_evaluation(
        model_stream, model_name, holdout, folder, None if once else poll_seconds
    ).awaitTermination()
    return checkpoints.get_evaluation_table(spark, folder).read()


def stream_checkpoint_predictions(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model_name: str = "allconv",
    once: bool = True,
    poll_seconds: float = POLL_SECONDS,
) -> DataFrame:
    """Maintain a text file of the latest checkpoint's predictions for the test manifest."""
    folder = resolve_output_folder(spark, output, "stream-predictions")
    test_ids = lists.parse_manifest_ids(
        read_table(spark, source, "manifest_lines")
    ).filter("split = 'test'")
    decoded = lists.decode_manifest_images(
        test_ids, read_table(spark, source, "image_files")
    )
    positions = materialize(with_row_number(test_ids.select(LINE_KEY), LINE_KEY))
    test_images = spread(materialize(decoded), *LINE_KEY)
    model_stream = stream_table(spark, source, "saved_models")
    checkpoints.start_predictions(
        model_stream,
        model_name,
        test_images,
        positions,
        folder,
        None if once else poll_seconds,
    ).awaitTermination()
    return checkpoints.read_current_predictions(spark, folder)


def stream_run_monitor(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    once: bool = True,
    poll_seconds: float = POLL_SECONDS,
) -> DataFrame:
    """Maintain one status row per training run: progress, latest loss, best accuracy, NaN alert."""
    folder = resolve_output_folder(spark, output, "stream-monitor")
    summary_stream = stream_table(spark, source, "scalar_summaries")
    monitor.start_monitor(
        summary_stream, folder, None if once else poll_seconds
    ).awaitTermination()
    return monitor.get_status_table(spark, folder).read()
