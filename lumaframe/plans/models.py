"""Jobs that run a released model: scoring, evaluation, profiling and fine-tuning."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lumaframe.functions.scores import is_valid_label, predicted_class, softmax
from lumaframe.location import Location
from lumaframe.operators import scoring
from lumaframe.operators.images import is_trainable
from lumaframe.operators.ordering import bucket_by_position
from lumaframe.plans.common import (
    read_valid_images,
    split_train_lines_by_position,
    read_trainable_records,
)
from lumaframe.runtime import Output, resolve_output_folder
from lumaframe.sources.inputs import Source, read_table
from lumaframe.sources.models import load_latest_model
from lumaframe.sources.tables import create_empty_df, overwrite_table, table_path
from lumaframe.streaming.checkpoints import get_evaluation_table
from lumaframe.training.full_batch import train_full_batch
from lumaframe.training.updates import Optimizer

_SCORES_SCHEMA = (
    "record_id bigint, split string, label int, logits array<double>, "
    "probabilities array<double>, prediction int"
)
_LEARNING_CURVE_SCHEMA = pa.schema(
    {"step": pa.int32(), "train_loss": pa.float64(), "test_loss": pa.float64()}
)


def score_image_records(
    spark: SparkSession, source: Source, output: Output = None, model_name: str = "elu"
) -> DataFrame:
    """Write the logits, class probabilities and predicted class of every valid record."""
    model = load_latest_model(read_table(spark, source, "saved_models"), model_name)
    if model is None:
        return create_empty_df(spark, _SCORES_SCHEMA)
    scores = (
        read_valid_images(spark, source)
        .select(
            "record_id",
            "split",
            "label",
            scoring.compute_network_output(model).alias("logits"),
        )
        .withColumns(
            {
                "probabilities": softmax("logits"),
                "prediction": predicted_class("logits"),
            }
        )
    )
    return overwrite_table(
        scores, resolve_output_folder(spark, output, "scores"), "scores"
    )


def evaluate_latest_checkpoint(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model_name: str = "allconv",
) -> DataFrame:
    """Evaluate the latest complete checkpoint on the last 10% of the train list and log the result.

    The evaluator may run before any checkpoint exists, in which case the result is empty.
    """
    evaluation_table = get_evaluation_table(
        spark, resolve_output_folder(spark, output, "evaluation")
    )
    model = load_latest_model(read_table(spark, source, "saved_models"), model_name)
    if model is None:
        return evaluation_table.read(versions=[])
    holdout = split_train_lines_by_position(spark, source).filter("role = 'holdout'")
    version = evaluation_table.next_version()
    evaluation_table.commit(scoring.compute_precision_at_one(holdout, [model]), version)
    return evaluation_table.read_version(version)


def profile_layer_activations(
    spark: SparkSession, source: Source, model_name: str = "allconv"
) -> DataFrame:
    """Summarise each layer's outputs over all valid records to find dead or exploding layers."""
    model = load_latest_model(read_table(spark, source, "saved_models"), model_name)
    if model is None:
        return create_empty_df(spark, scoring.PROFILE_SCHEMA)
    return scoring.profile_activations(read_valid_images(spark, source), model)


def shard_gradients(
    spark: SparkSession, source: Source, model_name: str = "allconv", shards: int = 4
) -> DataFrame:
    """Compute loss and gradients on equal contiguous shards of the trainable records, and overall."""
    model = load_latest_model(read_table(spark, source, "saved_models"), model_name)
    if model is None:
        return create_empty_df(spark, scoring.GRADIENT_SCHEMA)
    shard = bucket_by_position(
        read_trainable_records(spark, source),
        ["record_id"],
        lambda count: [-(-shard_id * count // shards) for shard_id in range(1, shards)],
    )
    examples = read_valid_images(spark, source).filter(is_trainable())
    return scoring.compute_gradients_by_shard(examples, shard, model)


def descend_with_adam(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model_name: str = "mlp",
    updates: int = 20,
    rate: float = 0.0002,
) -> DataFrame:
    """Fine-tune a released model on the train split with full-batch Adam and write its learning curve.

    Training is deterministic, so the curve is reproducible across clusters and restarts.
    """
    model = load_latest_model(read_table(spark, source, "saved_models"), model_name)
    labelled_df = read_valid_images(spark, source).filter(is_valid_label("label"))
    examples = labelled_df.withColumn("is_train", col("split") == "train")
    optimizer = Optimizer("adam", rate, energy_decay=0.99)
    folder = resolve_output_folder(spark, output, "descent")
    curve = (
        train_full_batch(examples, model, optimizer, updates, folder) if model else []
    )
    points = [dict(zip(_LEARNING_CURVE_SCHEMA.names, point)) for point in curve]
    path = table_path(folder, "learning_curve")
    Location(path).write_arrow(pa.Table.from_pylist(points, _LEARNING_CURVE_SCHEMA))
    return spark.read.parquet(path)
