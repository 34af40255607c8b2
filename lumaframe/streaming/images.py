"""Stateless streaming queries over image files. With no watermark, late files are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, broadcast, isnotnull
from pyspark.sql.streaming import StreamingQuery

from lumaframe.functions.pixels import standardized
from lumaframe.functions.scores import predicted_class, softmax
from lumaframe.functions.text import image_uri
from lumaframe.kernels.network import Model
from lumaframe.location import Location
from lumaframe.operators.grouping import find_hot_keys, salted_join
from lumaframe.operators.images import decode_to_shape
from lumaframe.operators.scoring import compute_network_output
from lumaframe.runtime import cached, materialize, spread
from lumaframe.schema import LINE_KEY
from lumaframe.sources.versioned import VersionedTable
from lumaframe.streaming.triggers import start

# Broadcast a micro-batch's file names only if it has at most this many valid files.
MAX_BROADCAST_NAMES = 500_000

_SCORES_SCHEMA = "file_name string, status string, prediction int, confidence double"
_EXAMPLES_SCHEMA = "list_id bigint, line_no bigint, split string, image_id string, label int, tensor array<float>"


def start_scoring(
    files_df: DataFrame,
    model: Model,
    folder: Location,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Decode and classify incoming files, appending each exactly once to the ``scored_files`` table.

    Files are scored without a shuffle, unless a micro-batch has too few input splits and needs
    repartitioning first.
    """
    logits = compute_network_output(model)
    scores_table = _get_scores_table(files_df.sparkSession, folder)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        input_df = spread(batch_df.select("file_name", "file_bytes"), "file_name")
        decoded_df = decode_to_shape(input_df).withColumn("logits", logits)
        prediction = predicted_class("logits").alias("prediction")
        confidence = array_max(softmax("logits")).alias("confidence")
        scores_table.commit(
            decoded_df.select("file_name", "status", prediction, confidence), batch_id
        )

    return start(files_df.writeStream.foreachBatch(score_batch), folder, poll_seconds)


def read_scored_files(spark: SparkSession, folder: Location) -> DataFrame:
    return _get_scores_table(spark, folder).read()


def _get_scores_table(spark: SparkSession, folder: Location) -> VersionedTable:
    return VersionedTable(spark, folder / "scored_files", _SCORES_SCHEMA)


def start_example_ingestion(
    files_df: DataFrame,
    pairs_df: DataFrame,
    folder: Location,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Join incoming files to labelled lines and write one standardised example per match.

    Files that cannot be decoded or have the wrong size go to the ``rejected_files`` table. The
    labelled pairs are materialised once, when the stream starts. Micro-batches within
    ``MAX_BROADCAST_NAMES`` shuffle only the pairs that reference their files.
    """
    labelled_df = pairs_df.filter(isnotnull("label"))
    keyed_df = materialize(labelled_df.withColumn("file_name", image_uri("image_id")))
    hot_keys = find_hot_keys(keyed_df, "file_name")
    examples_table = get_examples_table(files_df.sparkSession, folder)
    rejected_table = get_rejected_files_table(files_df.sparkSession, folder)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        input_df = spread(batch_df.select("file_name", "file_bytes"), "file_name")
        with cached(decode_to_shape(input_df)) as decoded_df:
            rejected_table.commit(
                decoded_df.filter("status != 'ok'").drop("pixels"), batch_id
            )
            valid_df, candidates_df = decoded_df.filter("status = 'ok'"), keyed_df
            if valid_df.count() <= MAX_BROADCAST_NAMES:
                candidates_df = keyed_df.join(
                    broadcast(valid_df.select("file_name")), "file_name", "semi"
                )
            joined_df = salted_join(
                candidates_df, valid_df, "file_name", LINE_KEY, hot_keys
            )
            tensor = standardized("pixels")["tensor"].alias("tensor")
            examples_table.commit(joined_df.select(*pairs_df.columns, tensor), batch_id)

    return start(files_df.writeStream.foreachBatch(ingest_batch), folder, poll_seconds)


def get_examples_table(spark: SparkSession, folder: Location) -> VersionedTable:
    return VersionedTable(
        spark, folder / "examples", _EXAMPLES_SCHEMA, partition_by=["split"], wide=True
    )


def get_rejected_files_table(spark: SparkSession, folder: Location) -> VersionedTable:
    return VersionedTable(
        spark, folder / "rejected_files", "file_name string, status string"
    )
