"""Jobs that process the metric series and text logs of training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lumaframe.functions.arrays import is_finite
from lumaframe.operators import logs, series
from lumaframe.operators.ordering import KeyRanges
from lumaframe.runtime import Output, materialize, resolve_output_folder
from lumaframe.sources.inputs import Source, read_table
from lumaframe.sources.run_texts import read_run_texts, write_run_texts
from lumaframe.sources.tables import overwrite_table


def thin_metric_series(
    spark: SparkSession, source: Source, every: int = 100
) -> DataFrame:
    """Downsample each series to the steps that are multiples of ``every``, plus its last point."""
    points = series.get_latest_points(read_table(spark, source, "scalar_summaries"))
    return series.downsample_series(points, every)


def find_diverged_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Find the runs whose total loss became NaN, and the last good step to roll back to."""
    losses = read_table(spark, source, "scalar_summaries").filter("tag = 'total_loss'")
    return series.detect_divergence(series.get_latest_points(losses))


def training_throughput(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each run's examples per second and seconds per batch from its logged step times."""
    durations = read_table(spark, source, "scalar_summaries").filter(
        "tag = 'step_seconds'"
    )
    return series.compute_throughput(
        series.get_latest_points(durations, "flags.batch_size", "flags.towers")
    )


def smooth_losses(spark: SparkSession, source: Source, decay: float = 0.9) -> DataFrame:
    """Add an exponential moving average of the finite losses, per run and tower."""
    losses = read_table(spark, source, "scalar_summaries").filter(
        col("tag").endswith("loss")
    )
    points = series.get_latest_points(losses).filter(is_finite("reading"))
    # Sample before deduplication: the range boundaries are just as good and need no extra shuffle.
    ranges = KeyRanges.sample(losses, ["step"], series.SERIES_KEY)
    return series.smooth_series(points, decay, ranges)


def write_training_logs(
    spark: SparkSession, source: Source, output: Output = None, every: int = 100
) -> DataFrame:
    """Write a log of each run's accuracy and loss at intervals of ``every`` steps, and read it back."""
    folder = resolve_output_folder(spark, output, "training-logs")
    summaries = read_table(spark, source, "scalar_summaries")
    sampled_df = summaries.filter(
        f"tag IN ('test_accuracy', 'total_loss') AND step % {every} = 0"
    )
    lines = series.get_latest_points(sampled_df).select(
        "run_id",
        "step",
        expr("int(tag = 'total_loss')").alias("place_in_step"),
        logs.format_accuracy_log_line().alias("line_text"),
    )
    write_run_texts(materialize(lines), ["step", "place_in_step"], folder, "logs")
    return read_run_texts(spark, folder, "logs", "step")


def parse_training_logs(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Parse accuracy, loss and throughput log lines into typed columns.

    Lines that match no known format go to the ``rejected`` partition of the ``parsed_lines`` table.
    """
    lines = read_table(spark, source, "log_lines").distinct()
    routed_df = logs.parse_log_lines(lines).withColumns(
        {
            "route": expr("if(parsed, 'parsed', 'rejected')"),
            "line_text": expr("if(parsed, null, line_text)"),
        }
    )
    folder = resolve_output_folder(spark, output, "parsed-logs")
    written_df = overwrite_table(
        routed_df.drop("parsed"), folder, "parsed_lines", ["route"]
    )
    return written_df.filter("route = 'parsed'").drop("route", "line_text")
