"""Parse and format the ids, labels, URIs and names used in list files, logs and checkpoints."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
)

from lumaframe.batches import arrow_column

WHITESPACE_CHARS = " \t\r\n"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(WHITESPACE_CHARS))


def image_id(line: Column | str) -> Column:
    """Return the id on a list file line, or null if blank. Ids stay strings to keep leading zeros."""
    return nullif(trim_whitespace(line), lit(""))


def image_uri(identifier: Column | str, template: str = "{}.png") -> Column:
    """Substitute the id for ``{}`` in ``template``. A null id gives null."""
    prefix, suffix = template.split("{}")
    return concat(lit(prefix), identifier, lit(suffix))


def parse_label(line: Column | str) -> Column:
    """Parse a class label: one ASCII digit, optionally followed by ``.0``. Return null if invalid."""
    return regexp_extract(trim_whitespace(line), r"\A([0-9])(?:\.0)?\z", 1).try_cast(
        "int"
    )


def strip_tower_scope(name: Column | str) -> Column:
    """Remove ``tower_N/`` scopes from a tensor or metric name."""
    return regexp_replace(name, "tower_[0-9]+/", "")


def checkpoint_step(path: Column | str) -> Column:
    """Parse the step number after the last hyphen of a checkpoint path."""
    return substring_index(path, "-", -1).try_cast("bigint")


def format_fixed_point(number: Column | str, decimals: int) -> Column:
    """Format a double like C's ``printf``, including ``nan`` and ``inf``.

    The JVM's formatters stop after 17 significant digits, so they would misprint the very large
    losses of a diverging run.
    """

    def format_numbers(numbers: pa.Array) -> pa.Array:
        formatted = [
            None if x is None else f"{x:.{decimals}f}" for x in numbers.to_pylist()
        ]
        return pa.array(formatted, pa.string())

    return arrow_column(format_numbers, "string", number, rows=10_000)
