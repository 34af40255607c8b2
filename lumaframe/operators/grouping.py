"""Skew-resistant joins and aggregations, for tables where one group holds many of the rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lumaframe.runtime import fits_broadcast, get_shuffle_partitions

# Number of array elements summed in one aggregation buffer.
ARRAY_CHUNK_SIZE = 16
# Keys with more rows than this are salted. Any key outside the top MAX_HOT_KEYS holds under 0.5%
# of the table, which a regular join with adaptive skew handling can cope with.
HOT_KEY_ROWS = 1_000
MAX_HOT_KEYS = 200
# Column metadata key indicating that the table is bucketed by that column.
BUCKETED = "buckets"


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_cols: str
) -> DataFrame:
    """Deduplicate by ``key_cols``, keeping the row with the highest ``order_cols``.

    Uses an aggregate instead of a window so that duplicates are combined before the shuffle.
    """
    ordering = struct(*order_cols) if len(order_cols) > 1 else order_cols[0]
    value_cols = [name for name in df.columns if name not in key_cols]
    return df.groupBy(*key_cols).agg(
        *[max_by(name, ordering).alias(name) for name in value_cols]
    )


def compute_fingerprint(df: DataFrame, *columns: str) -> str:
    """Return a short fingerprint of the values in ``columns``, independent of row order."""
    hash_sum = F.sum(xxhash64(*columns).cast("decimal(38, 0)"))
    return "{} rows, hash {}".format(*df.agg(count("*"), hash_sum).first())


def join_group_values(
    df: DataFrame, values_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Left join ``values_df``, which must have at most one row per key.

    The join is null-safe, so Spark adds no null filter to either side and can reuse a shuffle
    that both sides derive from.
    """
    right_keys = {name: f"_their_{name}" for name in key_cols}
    condition = expr(
        " AND ".join(f"{left} <=> {right}" for left, right in right_keys.items())
    )
    return df.join(values_df.withColumnsRenamed(right_keys), condition, "left").drop(
        *right_keys.values()
    )


def prefilter_by_keys(lookup_df: DataFrame, df: DataFrame, join_key: str) -> DataFrame:
    """Filter a large ``lookup_df`` to the keys in ``df`` so a left join need not shuffle all of it.

    Returns ``lookup_df`` unchanged if it can be broadcast itself, or if the keys of ``df`` cannot.
    """
    keys_df = df.select(join_key)
    if fits_broadcast(lookup_df) or not fits_broadcast(keys_df):
        return lookup_df
    return lookup_df.join(broadcast(keys_df), join_key, "left_semi")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join a possibly skewed ``df`` to a ``lookup_df`` with unique keys.

    If ``lookup_df`` is too large to broadcast, hot keys are detected first; pass ``count_in`` if
    it is a cheaper source of the same keys. Rows with hot keys are salted by the hash of
    ``salt_cols``, and their matching lookup rows are replicated once per salt. For a ``BUCKETED``
    lookup table, only those few matching rows are shuffled.
    """
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, join_key, how)
    hot_hashes = find_hot_keys(df if count_in is None else count_in, join_key)
    if BUCKETED not in lookup_df.schema[join_key].metadata:
        return salted_join(df, lookup_df, join_key, salt_cols, hot_hashes, how)
    # Build the hash table on the narrow side so the lookup table is streamed without a sort.
    is_hot = xxhash64(join_key).isin(hot_hashes)
    non_hot_df = df.filter(~is_hot).hint("shuffle_hash").join(lookup_df, join_key, how)
    hot_df = salted_join(
        df.filter(is_hot),
        lookup_df.filter(is_hot),
        join_key,
        salt_cols,
        hot_hashes,
        how,
    )
    return non_hot_df.unionByName(hot_df) if hot_hashes else non_hot_df


def find_hot_keys(df: DataFrame, key_col: str) -> list[int]:
    """Return the hashes of the most frequent keys that have more than ``HOT_KEY_ROWS`` rows."""
    counts_df = (
        df.groupBy(xxhash64(key_col).alias("tag"))
        .count()
        .filter(f"count > {HOT_KEY_ROWS}")
    )
    return [
        row.tag
        for row in counts_df.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
    ]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_cols: Sequence[str],
    hot_hashes: Sequence[int],
    how: str = "inner",
) -> DataFrame:
    """Join like ``lookup_join``, using ``hot_hashes`` precomputed by ``find_hot_keys``."""
    if not hot_hashes:
        return df.join(lookup_df, join_key, how)
    num_salts = when(xxhash64(join_key).isin(hot_hashes), _salt_count(df)).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(*salt_cols), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [join_key, "_salt"], how).drop(
        "_salt"
    )


def with_group_min_max(
    df: DataFrame,
    group_cols: Sequence[str],
    salt_cols: Sequence[str],
    lowest: Mapping[str, Column] | None = None,
    highest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the per-group minima of ``lowest`` and maxima of ``highest`` to every row.

    Groups are salted by the hash of ``salt_cols``. The window runs over only one partial aggregate
    per salt, and the result is joined back on the salted key.
    """
    agg_specs = [(name, F.min, value) for name, value in (lowest or {}).items()]
    agg_specs += [(name, F.max, value) for name, value in (highest or {}).items()]
    salted_df = df.withColumn("_salt", pmod(xxhash64(*salt_cols), _salt_count(df)))
    salted_key = [*group_cols, "_salt"]
    window = Window.partitionBy(*group_cols)

    partial_aggs = [agg_fn(value).alias(name) for name, agg_fn, value in agg_specs]
    partial_df = salted_df.groupBy(*salted_key).agg(*partial_aggs)
    merged_df = partial_df.withColumns(
        {name: agg_fn(name).over(window) for name, agg_fn, _ in agg_specs}
    )
    return join_group_values(salted_df, merged_df, salted_key).drop("_salt")


def sum_weighted_arrays(
    df: DataFrame,
    group_cols: Sequence[str],
    array_col: str,
    weight_col: str,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute ``total``, the weighted element-wise sum of ``array_col`` for each group.

    Arrays must be non-empty. They are split into chunks of ``ARRAY_CHUNK_SIZE`` elements and summed
    with regular partial aggregation, so a group's rows are never collected in one place.
    ``extra_aggs`` are additional aggregates over the group's other columns.
    """
    chunk_starts = f"sequence(1, size({array_col}), {ARRAY_CHUNK_SIZE})"
    chunks_df = df.selectExpr(
        *[name for name in df.columns if name != array_col],
        f"posexplode(transform({chunk_starts}, s -> slice({array_col}, s, {ARRAY_CHUNK_SIZE}))) AS (_piece, _lanes)",
    )
    element_sums = ", ".join(
        f"sum(double(get(_lanes, {i})) * {weight_col})" for i in range(ARRAY_CHUNK_SIZE)
    )
    chunk_sums_df = chunks_df.groupBy(*group_cols, "_piece").agg(
        expr(f"slice(array({element_sums}), 1, max(size(_lanes)))").alias("_lanes"),
        *[agg.alias(name) for name, agg in extra_aggs.items()],
    )
    sorted_chunks = sort_array(collect_list(struct("_piece", "_lanes")))
    # Every row has a first chunk, so that chunk's extra aggregates cover the whole group.
    return chunk_sums_df.groupBy(*group_cols).agg(
        flatten(sorted_chunks["_lanes"]).alias("total"),
        *[min_by(name, "_piece").alias(name) for name in extra_aggs],
    )


def _salt_count(df: DataFrame) -> int:
    return 4 * get_shuffle_partitions(df.sparkSession)
