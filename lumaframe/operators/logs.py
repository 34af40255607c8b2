"""Format metric points as training log lines, and parse log lines into typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    printf,
    split,
    translate,
    when,
)

from lumaframe.functions.text import format_fixed_point, trim_whitespace

# The four supported log line formats.
ACCURACY_LINE_FORMAT = "iteration %d test accuracy: %s%%"
TRAINING_LOSS_LINE_FORMAT = "iteration %d training loss: %s"
LOSS_LINE_FORMAT = "iteration %d loss: %s"
SPEED_LINE_FORMAT = "%s: step %d, loss = %.2f (%.1f examples/sec; %.3f sec/batch)"

_STEP_PATTERN = "[0-9]{1,18}"
_NUMBER_PATTERN = r"(?:-?[0-9]++\.[0-9]++|nan|-?inf)"
_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3])(?::[0-5][0-9]){2}(?:\.[0-9]{6})?"
_LOG_LINE_PATTERN = (
    rf"\A(?:iteration {_STEP_PATTERN} (?:test accuracy: {_NUMBER_PATTERN}%|(?:training )?loss: {_NUMBER_PATTERN})"
    rf"|{_TIMESTAMP_PATTERN}: step {_STEP_PATTERN}, loss = {_NUMBER_PATTERN} \({_NUMBER_PATTERN} examples/sec; {_NUMBER_PATTERN} sec/batch\))\z"
)


def format_accuracy_log_line() -> Column:
    """Format a metric point as an accuracy line if tagged test_accuracy, else as a training loss."""
    line_format = when(col("tag") == "test_accuracy", ACCURACY_LINE_FORMAT).otherwise(
        TRAINING_LOSS_LINE_FORMAT
    )
    return printf(line_format, "step", format_fixed_point("reading", 4))


def parse_log_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``parsed`` flag and the fields of ``line_text``, which are null for unknown formats."""
    # Once a line matches the pattern, its tokens are at fixed positions.
    text = trim_whitespace("line_text")
    tokens = when(text.rlike(_LOG_LINE_PATTERN), split(translate(text, ",(%", ""), " "))
    is_speed = "words[2] = 'step'"
    is_accuracy = "words[2] = 'test'"
    timestamp = "try_cast(words[0] || ' ' || btrim(words[1], ':') || 'Z' AS timestamp)"
    is_valid = f"words IS NOT NULL AND (NOT {is_speed} OR {timestamp} IS NOT NULL)"
    last_value = "double(element_at(words, -1))"
    # Exploding a single-element array stops Spark from re-evaluating the regex for every field.
    return (
        lines_df.withColumn("words", explode(array(tokens)))
        .withColumn("words", explode(expr(f"array(if({is_valid}, words, null))")))
        .selectExpr(
            *lines_df.columns,
            "words IS NOT NULL AS parsed",
            f"bigint(if({is_speed}, words[3], words[1])) AS step",
            f"if({is_accuracy}, {last_value}, null) AS accuracy_percent",
            f"if({is_speed}, double(words[6]), if({is_accuracy}, null, {last_value})) AS loss",
            f"if({is_speed}, double(words[7]), null) AS examples_per_sec",
            f"if({is_speed}, double(words[9]), null) AS sec_per_batch",
            f"if({is_speed}, {timestamp}, null) AS logged_at",
        )
    )
