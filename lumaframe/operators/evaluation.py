"""Classification metrics from class scores or predictions, grouped by the ``by`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    sequence,
    try_divide,
)

from lumaframe.functions.arrays import is_vector
from lumaframe.functions.scores import is_valid_label, predicted_class, softmax
from lumaframe.operators.grouping import lookup_join
from lumaframe.operators.splits import assign_batches
from lumaframe.runtime import fits_broadcast
from lumaframe.schema import NUM_CLASSES

SCORE_KEY = ["run_id", "record_id"]


def filter_valid_scores(
    class_scores: DataFrame, num_classes: int = NUM_CLASSES
) -> DataFrame:
    """Keep the rows with one finite logit per class. Does not deduplicate."""
    return class_scores.filter(is_vector("logits", num_classes))


def get_first_pass_predictions(class_scores: DataFrame) -> DataFrame:
    """Return the ``prediction`` from the first scoring pass for each run and record."""
    scores_df = filter_valid_scores(class_scores).filter("pass_no = 0")
    return scores_df.select(
        *SCORE_KEY, predicted_class("logits").alias("prediction")
    ).distinct()


def compute_record_metrics(
    class_scores: DataFrame, records_df: DataFrame, **metrics: Column
) -> DataFrame:
    """Evaluate ``metrics`` on first-pass ``logits`` and ``label`` per run and labelled record."""
    labels_df = records_df.filter(is_valid_label("label")).select("record_id", "label")
    first_pass_df = class_scores.filter("pass_no = 0")
    scores_df = filter_valid_scores(first_pass_df)
    columns = [*SCORE_KEY, *[metric.alias(name) for name, metric in metrics.items()]]
    # Deduplicate at the first shuffle. A broadcast join needs none, so the logits are dropped first.
    if fits_broadcast(labels_df):
        return (
            scores_df.join(labels_df, "record_id")
            .select(columns)
            .dropDuplicates(SCORE_KEY)
        )
    deduped_df = scores_df.dropDuplicates(SCORE_KEY)
    return lookup_join(
        deduped_df, labels_df, "record_id", ["run_id"], count_in=first_pass_df
    ).select(columns)


def get_labelled_predictions(
    class_scores: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Return the ``label`` and first-pass ``prediction`` for each run and labelled record."""
    predictions_df = class_scores.withColumn("prediction", predicted_class("logits"))
    output_cols = {name: col(name) for name in ("label", "prediction")}
    return compute_record_metrics(predictions_df, records_df, **output_cols)


def average_passes(
    scores_df: DataFrame, key_cols: Sequence[str], num_classes: int = NUM_CLASSES
) -> DataFrame:
    """Average softmax ``probabilities`` across passes per key, and add their ``prediction``."""
    prob_cols = [f"p{i}" for i in range(num_classes)]
    passes_df = (
        scores_df.select(
            *key_cols, "pass_no", softmax("logits", num_classes).alias("p")
        )
        .selectExpr(
            *key_cols,
            "pass_no",
            *[f"p[{i}] AS {name}" for i, name in enumerate(prob_cols)],
        )
        .dropDuplicates([*key_cols, "pass_no"])
    )
    means_df = passes_df.groupBy(*key_cols).agg(
        count("*").cast("int").alias("passes"),
        expr(f"array({', '.join(f'avg({name})' for name in prob_cols)})").alias(
            "probabilities"
        ),
    )
    return means_df.withColumn("prediction", predicted_class("probabilities"))


def accuracy(predictions_df: DataFrame) -> float:
    """Return the fraction of correct predictions among validly labelled rows, or NaN if none."""
    is_correct = expr("double(prediction = label)")
    fraction = (
        predictions_df.filter(is_valid_label("label")).agg(avg(is_correct)).first()[0]
    )
    return float("nan") if fraction is None else fraction


def compute_batch_accuracy(
    predictions_df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str],
    batch_size: int,
) -> DataFrame:
    """Compute accuracy, error rate and unweighted mean batch accuracy (in percent) per group."""
    batches_df = (
        assign_batches(predictions_df, order_by, batch_size, by)
        .groupBy(*by, "batch_no")
        .agg(
            count("*").alias("size"), expr("count_if(prediction = label)").alias("hits")
        )
    )
    group_accuracy = F.sum("hits") / F.sum("size")
    return batches_df.groupBy(*by).agg(
        F.sum("size").alias("examples"),
        F.sum("hits").alias("correct"),
        group_accuracy.alias("accuracy"),
        (1 - group_accuracy).alias("error_rate"),
        count("*").alias("batches"),
        expr("100 * avg(hits / size)").alias("batch_mean_percent"),
    )


def compute_top_k_precision(
    ranked_df: DataFrame, by: Sequence[str], max_k: int
) -> DataFrame:
    """Compute the fraction of rows with ``ahead < k`` per group, for each ``k`` up to ``max_k``."""
    k_values = range(1, max_k + 1)
    per_k_sql = ", ".join(
        f"struct({k} AS k, count_if(ahead < {k}) AS hits)" for k in k_values
    )
    counts_df = ranked_df.groupBy(*by).agg(
        count("*").alias("examples"), expr(f"array({per_k_sql})").alias("per_k")
    )
    return counts_df.select(*by, "examples", inline("per_k")).select(
        *by,
        "k",
        "examples",
        "hits",
        try_divide("hits", "examples").alias("precision_at_k"),
    )


def compute_confusion_counts(
    predictions_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``examples`` for each observed pair of ``label`` and ``prediction``."""
    return predictions_df.groupBy(*by, "label", "prediction").agg(
        count("*").alias("examples")
    )


def class_report(
    confusion_df: DataFrame, by: Sequence[str], num_classes: int = NUM_CLASSES
) -> DataFrame:
    """Compute per-class precision, recall and F1 from confusion counts; null where undefined.

    The summary row (label -1) holds the total counts and the macro average of the non-null metrics.
    """
    per_class_df = (
        confusion_df.withColumn(
            "class", explode(sequence(lit(0), lit(num_classes - 1)))
        )
        .groupBy(*by, "class")
        .agg(
            expr("sum(if(label = class, examples, 0))").alias("support"),
            expr("sum(if(prediction = class, examples, 0))").alias("predicted"),
            expr("sum(if(label = class AND prediction = class, examples, 0))").alias(
                "correct"
            ),
        )
    )
    grouped = per_class_df.groupingSets([[*by, "class"], list(by)], *by, "class")
    return grouped.agg(
        coalesce("class", lit(-1)).alias("label"),
        *[F.sum(name).alias(name) for name in ("support", "predicted", "correct")],
        expr("avg(try_divide(correct, predicted))").alias("class_precision"),
        expr("avg(try_divide(correct, support))").alias("class_recall"),
        expr("avg(try_divide(2 * correct, support + predicted))").alias("f1"),
    ).drop("class")
