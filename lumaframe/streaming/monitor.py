"""Live status of each training run, aggregated from a stream of metric summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lumaframe.location import Location
from lumaframe.operators.series import summarize_run_status
from lumaframe.sources.versioned import VersionedTable
from lumaframe.streaming.triggers import start

_STATUS_SCHEMA = (
    "run_id bigint, last_seen timestamp, latest_step bigint, latest_loss double, "
    "best_accuracy double, first_nan_step bigint"
)


def get_status_table(spark: SparkSession, folder: Location) -> VersionedTable:
    return VersionedTable(spark, folder / "run_status", _STATUS_SCHEMA, key=["run_id"])


def start_monitor(
    summaries_df: DataFrame, folder: Location, poll_seconds: float | None = None
) -> StreamingQuery:
    """Upsert the status of every run that appears in a micro-batch.

    The state is one small row per run. There is no watermark, because late rows must not be dropped.
    """
    table = get_status_table(summaries_df.sparkSession, folder)
    writer = (
        summarize_run_status(summaries_df)
        .writeStream.outputMode("update")
        .foreachBatch(table.commit)
    )
    return start(writer, folder, poll_seconds)
