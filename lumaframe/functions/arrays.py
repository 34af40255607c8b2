"""Checks and counts on numeric arrays. Lambdas are avoided where possible, as they lack codegen."""

import json
import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_remove,
    array_size,
    coalesce,
    from_json,
    lit,
)


def array_literal(value: list, data_type: str) -> Column:
    """Build one literal from a long or nested list; ``lit`` would call the JVM for every element."""
    return from_json(lit(json.dumps(value)), data_type)


def is_finite(number: Column | str) -> Column:
    """Return true if the value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def all_finite(values: Column | str) -> Column:
    """Return true for a non-empty array with no null, NaN or infinite elements, otherwise false."""
    # array_contains returns null, not false, when there is no match and the array contains a null.
    no_missing = ~array_contains(values, lit(math.nan).cast("float"))
    is_bounded = is_finite(array_max(values)) & is_finite(array_min(values))
    return (no_missing & is_bounded).eqNullSafe(True)


def is_vector(values: Column | str, length: int) -> Column:
    """Return true for an array of exactly ``length`` finite numbers."""
    return (array_size(values) == length) & all_finite(values)


def count_occurrences(values: Column | str, element) -> Column:
    """Count the elements equal to ``element``. Negative zero equals zero."""
    return array_size(values) - array_size(array_remove(values, element))


def sum_of_squares(values: Column | str) -> Column:
    """Compute the sum of squares in double precision. Null arrays and elements count as zero."""

    def add_square(acc: Column, value: Column) -> Column:
        return acc + coalesce(value.cast("double") * value, lit(0.0))

    return coalesce(aggregate(values, lit(0.0), add_square), lit(0.0))
