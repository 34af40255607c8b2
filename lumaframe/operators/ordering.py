"""Row numbers and prefix sums over ordered rows, without a window over a whole table or group.

Rows are split into many contiguous key ranges of similar size. A window numbers each range
independently, and the sizes of the preceding ranges give its offset. A skewed group that holds a
third of the table is therefore spread over a third of the ranges.

Throughout, ``order_cols`` are non-null integer columns that uniquely identify a row within its
``group_cols`` group. The input is scanned more than once, so materialise it first if it is
expensive to compute.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count,
    count_if,
    get,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from lumaframe.functions.arrays import array_literal
from lumaframe.operators.grouping import join_group_values
from lumaframe.runtime import get_total_cores, materialize, get_shuffle_partitions

RANGE_COLUMN = "_range"
RANGES_PER_PARTITION = 8
ROWS_PER_RANGE = 50_000
MAX_RANGES = 1 << 15


def choose_range_count(spark: SparkSession, num_rows: int | None = None) -> int:
    """Return the number of key ranges, which bounds everything this module collects or broadcasts."""
    max_ranges = min(RANGES_PER_PARTITION * get_shuffle_partitions(spark), MAX_RANGES)
    if num_rows is None:
        return max_ranges
    return min(
        max_ranges,
        max(RANGES_PER_PARTITION * get_total_cores(spark), num_rows // ROWS_PER_RANGE),
    )


@dataclass(frozen=True)
class KeyRanges:
    """Sorted range boundaries (``cuts``) on ``key``, held as literals to be stable across retries."""

    key: Column
    cuts: list[list[int]]

    @classmethod
    def sample(
        cls, df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = ()
    ) -> KeyRanges:
        """Choose range boundaries by sampling keys from ``df``.

        Each hash bucket contributes the key with the smallest hash, which gives a fixed-size
        uniform sample in a single pass.
        """
        spark = df.sparkSession
        key_exprs = _sort_key(order_cols, group_cols)
        key_hash = xxhash64(*key_exprs)
        buckets_df = df.groupBy(
            pmod(key_hash, choose_range_count(spark)).alias("slot")
        ).agg(
            array(*[min_by(expr, key_hash) for expr in key_exprs]).alias("key"),
            count("*").alias("rows"),
        )
        samples = sorted(buckets_df.collect())
        num_boundaries = choose_range_count(spark, sum(row.rows for row in samples)) - 1
        return cls(
            array(*key_exprs), sorted(row.key for row in samples[:num_boundaries])
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``RANGE_COLUMN``, the number of boundaries less than or equal to the row's key.

        The binary search is unrolled into one column per level, so it runs as generated code.
        """
        level_exprs, node = [], "0"
        for bit in reversed(range(len(self.cuts).bit_length())):
            boundaries = f"from_json('{self.cuts[2**bit - 1 :: 2 * 2**bit]}', 'array<array<bigint>>')"
            level_exprs.append(
                f"2 * {node} + if(get({boundaries}, {node}) <= _key, 1, 0) AS _node{bit}"
            )
            node = f"_node{bit}"
        ranged_df = df.withColumn("_key", self.key).selectExpr(
            "*", *level_exprs, f"{node} AS {RANGE_COLUMN}"
        )
        return ranged_df.select(*df.columns, RANGE_COLUMN)

    def sort(self, df: DataFrame) -> DataFrame:
        """Sort rows across partitions, without the sampling pass that ``orderBy`` needs."""
        num_ranges = len(self.cuts) + 1
        num_partitions = math.ceil(num_ranges / RANGES_PER_PARTITION)
        partition_id = F.expr(
            f"int({RANGE_COLUMN} * {num_partitions}L DIV {num_ranges})"
        )
        partitioned_df = self.assign(df).repartitionById(num_partitions, partition_id)
        return partitioned_df.sortWithinPartitions(self.key).drop(RANGE_COLUMN)


def with_row_number(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    name: str = "pos",
    ranges: Column | None = None,
) -> DataFrame:
    """Add column ``name`` with the zero-based, consecutive row number within each group."""
    return with_prefix_sum(df, lit(1), order_cols, group_cols, name, ranges)


def with_prefix_sum(
    df: DataFrame,
    value: Column,
    order_cols: Sequence[str],
    group_cols: Sequence[str],
    name: str,
    ranges: Column | None = None,
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over the preceding rows of the group.

    If the key distribution is known, pass ``ranges`` to skip the sampling pass. It must be
    non-decreasing in ``order_cols`` and have bounded cardinality.
    """
    if ranges is None:
        ranged_df = KeyRanges.sample(df, order_cols, group_cols).assign(df)
    else:
        ranged_df = df.withColumn(RANGE_COLUMN, ranges)
    frame = (Window.unboundedPreceding, -1)
    preceding_ranges = (
        Window.partitionBy(*group_cols).orderBy(RANGE_COLUMN).rowsBetween(*frame)
    )
    preceding_rows = (
        Window.partitionBy(RANGE_COLUMN, *group_cols)
        .orderBy(*order_cols)
        .rowsBetween(*frame)
    )

    totals_df = ranged_df.groupBy(*group_cols, RANGE_COLUMN).agg(
        F.sum(value).alias("total")
    )
    if group_cols:
        offsets_df = totals_df.select(
            *group_cols,
            RANGE_COLUMN,
            F.sum("total").over(preceding_ranges).alias("_offset"),
        )
    else:
        offsets_df = _compute_range_offsets(totals_df)
    # Only a group that spans a range boundary has an offset, so there is at most one per range.
    broadcast_offsets_df = broadcast(offsets_df.filter("_offset IS NOT NULL"))
    prefix_sum = zeroifnull("_offset") + zeroifnull(F.sum(value).over(preceding_rows))
    joined_df = join_group_values(
        ranged_df, broadcast_offsets_df, [*group_cols, RANGE_COLUMN]
    )
    return joined_df.select(*df.columns, prefix_sum.alias(name))


def bucket_by_position(
    df: DataFrame, order_cols: Sequence[str], get_starts: Callable[[int], Sequence[int]]
) -> Column:
    """Return each row's zero-based bucket index, based on its position in the ordered table.

    ``get_starts(n)`` returns the few ascending positions at which a new bucket begins in a table
    of ``n`` rows. Only the keys are shuffled; full rows are just compared with the boundaries.
    """
    keys_df = materialize(df.select(*order_cols))
    start_positions = list(get_starts(keys_df.count()))
    sort_key = array(*_sort_key(order_cols, ()))
    boundaries_df = (
        with_row_number(keys_df, order_cols)
        .filter(col("pos").isin(start_positions))
        .select("pos", sort_key)
    )
    key_by_pos = dict(boundaries_df.collect())
    boundaries = [
        array_literal(key_by_pos[pos], "array<bigint>")
        for pos in start_positions
        if pos in key_by_pos
    ]
    return sum(((boundary <= sort_key).cast("int") for boundary in boundaries), lit(0))


def group_by_batch(
    df: DataFrame,
    order_cols: Sequence[str],
    batch_size: int,
    group_cols: Sequence[str] = (),
    positions_df: DataFrame | None = None,
) -> GroupedData:
    """Apply ``repartition_by_batch`` and group the result by batch."""
    return repartition_by_batch(
        df, order_cols, batch_size, group_cols, positions_df
    ).groupBy(RANGE_COLUMN, *group_cols, "batch_no")


def repartition_by_batch(
    df: DataFrame,
    order_cols: Sequence[str],
    batch_size: int,
    group_cols: Sequence[str] = (),
    positions_df: DataFrame | None = None,
) -> DataFrame:
    """Repartition wide rows into consecutive batches of ``batch_size``, shuffling them only once.

    The keys are numbered first, unless ``positions_df`` is provided, so that range boundaries can
    be aligned with batch boundaries. The output includes ``pos`` and ``batch_no``, both zero-based
    within each group.
    """
    keys_df = (
        materialize(df.select(*group_cols, *order_cols))
        if positions_df is None
        else positions_df
    )
    positions_df = (
        with_row_number(keys_df, order_cols, group_cols)
        if positions_df is None
        else positions_df
    )
    num_rows = keys_df.count()
    num_ranges = choose_range_count(df.sparkSession, num_rows)
    range_size = batch_size * max(1, math.ceil(num_rows / batch_size / num_ranges))
    sort_key = array(*_sort_key(order_cols, group_cols))
    boundaries_df = positions_df.filter(f"pos > 0 AND pos % {range_size} = 0").select(
        sort_key.alias("key"), "pos"
    )
    boundaries = sorted(boundaries_df.collect())

    # Groups that begin inside a range start at 0; only the group at its lower bound has an offset.
    range_starts = [None] + [[boundary.key[0], boundary.pos] for boundary in boundaries]
    range_start = get(
        array_literal(range_starts, "array<array<bigint>>"), col(RANGE_COLUMN)
    )
    offset = (
        when(range_start[0] == xxhash64(*group_cols), range_start[1])
        if group_cols
        else range_start[1]
    )
    pos_in_range = (
        F.row_number().over(
            Window.partitionBy(RANGE_COLUMN, *group_cols).orderBy(*order_cols)
        )
        - 1
    )
    return (
        KeyRanges(sort_key, [boundary.key for boundary in boundaries])
        .assign(df)
        .repartitionById(
            min(len(boundaries) + 1, num_ranges // RANGES_PER_PARTITION), RANGE_COLUMN
        )
        .withColumn("pos", zeroifnull(offset) + pos_in_range)
        .withColumn("batch_no", F.expr(f"pos DIV {batch_size}"))
        .sortWithinPartitions(RANGE_COLUMN, *group_cols, *order_cols)
    )


def limit_per_group(
    df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str], limit: int
) -> DataFrame:
    """Return each group's first ``limit`` rows with ``pos``. The limit applies before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    limited_df = df.withColumn("pos", row_number).filter(col("pos") <= limit)
    return limited_df.withColumn("pos", col("pos") - 1)


def with_concatenated_positions(
    df: DataFrame, order_cols: Sequence[str], part_col: str, part_names: Sequence[str]
) -> DataFrame:
    """Number rows as if the parts were concatenated in the order of ``part_names``.

    Adds a global ``pos`` and a per-part ``<part_col>_pos``, so filtering on ``part_col`` recovers
    the individual parts.
    """
    part_pos_col = f"{part_col}_pos"
    part_sizes = df.agg(
        *[count_if(col(part_col) == name) for name in part_names]
    ).first()
    offsets = array_literal([0, *itertools.accumulate(part_sizes)], "array<bigint>")
    offset = get(
        offsets, (array_position(lit(list(part_names)), col(part_col)) - 1).cast("int")
    )
    return with_row_number(df, order_cols, [part_col], part_pos_col).withColumn(
        "pos", offset + col(part_pos_col)
    )


def _sort_key(order_cols: Sequence[str], group_cols: Sequence[str]) -> list[Column]:
    """Build an integer sort key that keeps each group contiguous and sorted, in any group order."""
    return ([xxhash64(*group_cols)] if group_cols else []) + [
        col(name).cast("bigint") for name in order_cols
    ]


def _compute_range_offsets(totals_df: DataFrame) -> DataFrame:
    """Compute offsets on the driver for an ungrouped table, which has one total per range."""
    totals_table = totals_df.toArrow().sort_by(RANGE_COLUMN)
    totals = totals_table["total"].to_numpy()
    offsets_table = totals_table.select([RANGE_COLUMN]).append_column(
        "_offset", [totals.cumsum() - totals]
    )
    return totals_df.sparkSession.createDataFrame(offsets_table)
