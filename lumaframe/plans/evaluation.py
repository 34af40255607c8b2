"""Jobs that evaluate training runs from the class scores they produced for image records.

Only rows with ten finite logits are used, and duplicate rows are counted once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from lumaframe.functions.scores import (
    binary_cross_entropy,
    count_higher_scores,
    cross_entropy,
)
from lumaframe.operators import evaluation
from lumaframe.operators.checkpoints import get_latest_tensors, compute_l2_penalty
from lumaframe.operators.grouping import lookup_join
from lumaframe.operators.ordering import limit_per_group
from lumaframe.runtime import Output, materialize, resolve_output_folder
from lumaframe.sources.inputs import Source, read_table
from lumaframe.sources.run_texts import read_run_texts, write_run_texts


def average_prediction_passes(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each record's class from its probabilities averaged over a run's stochastic passes."""
    scores = evaluation.filter_valid_scores(read_table(spark, source, "class_scores"))
    return evaluation.average_passes(scores, evaluation.SCORE_KEY)


def run_accuracy(
    spark: SparkSession, source: Source, batch_size: int = 100
) -> DataFrame:
    """Compute each run's accuracy and error, plus the mean per-batch percentage trainers report."""
    predictions = materialize(_read_labelled_predictions(spark, source))
    return evaluation.compute_batch_accuracy(
        predictions, ["record_id"], ["run_id"], batch_size
    )


def precision_at_k(spark: SparkSession, source: Source, max_k: int = 5) -> DataFrame:
    """Compute how often the true class is among each run's top ``k`` scores; ties count as hits."""
    ranked_df = _compute_metrics(
        spark, source, ahead=count_higher_scores("logits", "label")
    )
    return evaluation.compute_top_k_precision(ranked_df, ["run_id"], max_k)


def confusion_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Count each run's records by true and predicted class."""
    return evaluation.compute_confusion_counts(
        _read_labelled_predictions(spark, source), ["run_id"]
    )


def classification_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each run's per-class precision, recall and F1, with macro averages under label -1."""
    return evaluation.class_report(confusion_matrix(spark, source), ["run_id"])


def cross_entropy_losses(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each run's mean softmax cross-entropy and mean per-class binary cross-entropy."""
    losses = {
        "cross_entropy": cross_entropy("logits", "label"),
        "binary_cross_entropy": binary_cross_entropy("logits", "label"),
    }
    mean_losses = [avg(name).alias(name) for name in losses]
    by_run = _compute_metrics(spark, source, **losses).groupBy("run_id")
    return by_run.agg(F.count("*").alias("examples"), *mean_losses)


def regularized_loss(
    spark: SparkSession, source: Source, weight_decay: float = 0.001
) -> DataFrame:
    """Compute each run's cross-entropy plus the weight-decay penalty of its latest checkpoint."""
    losses = _compute_metrics(spark, source, loss=cross_entropy("logits", "label"))
    mean_losses = losses.groupBy("run_id").agg(avg("loss").alias("cross_entropy"))
    latest_tensors = get_latest_tensors(read_table(spark, source, "checkpoint_tensors"))
    return mean_losses.join(
        compute_l2_penalty(latest_tensors, weight_decay), "run_id"
    ).selectExpr(
        "run_id",
        "step",
        "cross_entropy",
        "penalty",
        "cross_entropy + penalty AS total_loss",
    )


def preview_predictions(
    spark: SparkSession, source: Source, count: int = 20
) -> DataFrame:
    """Return each run's first ``count`` predictions in record order, with labels where available."""
    scores = read_table(spark, source, "class_scores")
    labels = read_table(spark, source, "image_records").select("record_id", "label")
    preview_df = limit_per_group(
        evaluation.get_first_pass_predictions(scores), ["record_id"], ["run_id"], count
    )
    labelled_df = lookup_join(
        preview_df, labels, "record_id", ["run_id"], "left", count_in=scores
    )
    return labelled_df.select("run_id", "pos", "record_id", "prediction", "label")


def write_prediction_files(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write each run's predictions as text, one digit per line in record order, and read them back."""
    folder = resolve_output_folder(spark, output, "prediction-files")
    scores = read_table(spark, source, "class_scores")
    predictions = materialize(evaluation.get_first_pass_predictions(scores))
    lines = predictions.withColumn("line_text", col("prediction").cast("string"))
    write_run_texts(lines, ["record_id"], folder, "predictions")
    return read_run_texts(spark, folder, "predictions", "record_id")


def _read_labelled_predictions(spark: SparkSession, source: Source) -> DataFrame:
    return evaluation.get_labelled_predictions(
        read_table(spark, source, "class_scores"),
        read_table(spark, source, "image_records"),
    )


def _compute_metrics(
    spark: SparkSession, source: Source, **measures: Column
) -> DataFrame:
    scores = read_table(spark, source, "class_scores")
    records = read_table(spark, source, "image_records")
    return evaluation.compute_record_metrics(scores, records, **measures)
