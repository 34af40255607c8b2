"""Exact, reproducible splits of a table into fit and holdout sets."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    expr,
    get,
    lit,
    row_number,
    shiftleft,
    when,
)

from lumaframe.functions.arrays import array_literal
from lumaframe.functions.random import KeyedRandom, leading_bits
from lumaframe.operators.ordering import with_row_number, bucket_by_position
from lumaframe.runtime import cached
from lumaframe.schema import NUM_CLASSES

HOLDOUT_FRACTION = Fraction(1, 10)
# Each stratum's random values are counted in a histogram of 2 ** BUCKET_BITS ordered buckets.
BUCKET_BITS = 12


@dataclass(frozen=True)
class Sample:
    """A random sample of rows. ``chosen`` is a row-level predicate that needs no shuffle."""

    chosen: Column
    stratum_size: Column
    quota: Column
    population: int
    size: int


def role(is_held_out: Column, name: str = "holdout") -> Column:
    return when(is_held_out, name).otherwise("fit")


def allocate_quotas(sizes: Mapping[int, int], total: int) -> dict[int, int]:
    """Allocate ``total`` in proportion to ``sizes`` by largest remainder; ties go to lower strata."""
    population = sum(sizes.values())
    shares = {
        stratum: divmod(total * size, population) for stratum, size in sizes.items()
    }
    unallocated = total - sum(quotient for quotient, _ in shares.values())
    rounded_up = sorted(shares, key=lambda stratum: (-shares[stratum][1], stratum))[
        :unallocated
    ]
    return {
        stratum: quotient + (stratum in rounded_up)
        for stratum, (quotient, _) in shares.items()
    }


def exact_sample(
    df: DataFrame,
    rng: KeyedRandom,
    fraction: Fraction = HOLDOUT_FRACTION,
    stratify_by: str | None = None,
    num_classes: int = NUM_CLASSES,
    purpose: str = "holdout",
) -> Sample:
    """Randomly sample exactly ``ceil(fraction * n)`` rows, preserving class proportions if stratified.

    The rows with the lowest random values are selected. A histogram of those values locates the
    bucket containing each stratum's cutoff, so only that bucket has to be ranked.
    ``stratify_by`` must hold classes from 0 to ``num_classes - 1``, which bounds the histogram size.
    """
    stratum = col(stratify_by).cast("int") if stratify_by else lit(0)
    random_bits = rng.bits(purpose)
    sort_key = array(random_bits, *[col(name).cast("bigint") for name in rng.key])
    bucket = shiftleft(stratum, BUCKET_BITS) + leading_bits(random_bits, BUCKET_BITS)

    with cached(
        df.select(bucket.alias("cell"), sort_key.alias("ticket"))
    ) as sort_keys_df:
        histogram = sort_keys_df.groupBy("cell").count().toArrow().sort_by("cell")
        bucket_counts = dict(
            zip(histogram["cell"].to_pylist(), histogram["count"].to_pylist())
        )
        stratum_sizes = Counter()
        for bucket_id, count in bucket_counts.items():
            stratum_sizes[bucket_id >> BUCKET_BITS] += count
        quotas = allocate_quotas(stratum_sizes, ceil(fraction * stratum_sizes.total()))
        cutoffs = _find_stratum_cutoffs(sort_keys_df, bucket_counts, quotas)

    def lookup_by_stratum(values: Mapping, element_type: str) -> Column:
        lookup = [values.get(stratum_id) for stratum_id in range(num_classes)]
        return get(array_literal(lookup, f"array<{element_type}>"), stratum)

    return Sample(
        chosen=(sort_key <= lookup_by_stratum(cutoffs, "array<bigint>")).eqNullSafe(
            True
        ),
        stratum_size=lookup_by_stratum(stratum_sizes, "bigint"),
        quota=lookup_by_stratum(quotas, "bigint"),
        population=stratum_sizes.total(),
        size=sum(quotas.values()),
    )


def is_after_leading_fraction(
    df: DataFrame, order_by: Sequence[str], fraction: Fraction
) -> Column:
    """Flag the rows after the first ``floor(fraction * n)`` when sorted by ``order_by``."""
    return bucket_by_position(df, order_by, lambda n: [floor(fraction * n)]) > 0


def assign_batches(
    df: DataFrame,
    order_by: Sequence[str],
    batch_size: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``batch_no`` and ``slot`` for consecutive batches of ``batch_size``; the last may be partial."""
    batch_cols = {
        "batch_no": expr(f"pos DIV {batch_size}"),
        "slot": expr(f"int(pos % {batch_size})"),
    }
    return (
        with_row_number(df, order_by, partition_by).withColumns(batch_cols).drop("pos")
    )


def is_after_batch_fraction(
    order_by: Sequence[Column | str], fraction: Fraction
) -> Column:
    """Flag the rows after the first ``floor(fraction * size)`` of their batch, sorted by ``order_by``."""
    batch_window = Window.partitionBy("batch_no")
    rank = row_number().over(batch_window.orderBy(*order_by))
    return (
        rank * fraction.denominator
        > F.count("*").over(batch_window) * fraction.numerator
    )


def _find_stratum_cutoffs(
    sort_keys_df: DataFrame, bucket_counts: Mapping[int, int], quotas: Mapping[int, int]
) -> dict[int, list[int]]:
    """Return the highest sort key within the quota for each stratum with a non-zero quota."""
    cutoff_rank_by_bucket = {}
    remaining_quotas = dict(quotas)
    for bucket_id, count in bucket_counts.items():
        if 0 < remaining_quotas[bucket_id >> BUCKET_BITS] <= count:
            cutoff_rank_by_bucket[bucket_id] = remaining_quotas[
                bucket_id >> BUCKET_BITS
            ]
        remaining_quotas[bucket_id >> BUCKET_BITS] -= count

    cutoff_positions = array_literal(
        list(cutoff_rank_by_bucket.items()), "array<array<int>>"
    )
    cutoffs_df = (
        sort_keys_df.filter(col("cell").isin(list(cutoff_rank_by_bucket)))
        .withColumn(
            "rank", row_number().over(Window.partitionBy("cell").orderBy("ticket"))
        )
        .filter(array_contains(cutoff_positions, array("cell", "rank")))
    )
    return {row.cell >> BUCKET_BITS: row.ticket for row in cutoffs_df.collect()}
