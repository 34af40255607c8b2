"""Mix sources according to target weights, preserving the overall proportions in every shard.

Each source's documents are concatenated in a seeded order and split into fixed-size blocks. The
Sainte-Lague method apportions blocks among sources, first for the whole mixture and then per shard.
A seeded permutation selects the blocks that fill each source's quotas. Texts are read only to
compute their size: shuffles carry a few numbers per document and per block, with no hot keys.
"""

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_count,
    zeroifnull,
)

from lumaframe.batches import Batches, map_batches, to_record_batch
from lumaframe.functions.random import KeyedRandom, leading_bits
from lumaframe.llm.apportionment import capped_shares, sainte_lague
from lumaframe.llm.columns import text_or_empty
from lumaframe.operators.grouping import join_group_values
from lumaframe.operators.ordering import choose_range_count, with_prefix_sum
from lumaframe.runtime import materialize, get_shuffle_partitions

# Sources are listed in a weights mapping, so their count is bounded. Exceeding it raises an error.
MAX_SOURCES = 100_000

_PLAN_SCHEMA = pa.schema(
    {"source": pa.string(), "target": pa.float64()}
    | dict.fromkeys(
        ["source_no", "source_size", "n_blocks", "stride", "shift"], pa.int64()
    )
)


@dataclass(frozen=True)
class Mixture:
    """The token spans, shard quotas and per-document statistics of a mixture.

    ``pieces``: ``shard``, ``source``, ``turn`` (the block's index among those sampled from its
    source), ``epoch``, ``doc_id``, and the ``start`` and ``length`` of the sampled token span.
    ``quotas``: the number of ``blocks`` per ``shard`` and ``source``, omitting zero counts.
    ``documents``: each input row's ``doc_id``, ``source``, ``size``, ``source_size``, its source's
    ``target``, and the number of tokens ``taken`` from it, including repeats.
    """

    pieces: DataFrame
    quotas: DataFrame
    documents: DataFrame
    block_tokens: int


def word_count(text: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return regexp_count(text_or_empty(text), lit(r"[^\x20\x09-\x0D]+"))


def list_sources(docs: DataFrame) -> list[str | None]:
    """Return the distinct values of ``source``, sorted by code point with null last."""
    return [
        name
        for (name,) in _collect_by_source(
            docs.select(col("source").cast("string")).distinct()
        )
    ]


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    budget: int | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    block_tokens: int = 2_048,
    min_blocks: int = 50_000,
    shard_blocks: int = 4_096,
    seed: int = 42,
) -> Mixture:
    """Sample ``budget`` tokens (default: the corpus size) from the sources according to ``weights``.

    ``size`` gives a document's token count and defaults to its word count. A token is sampled at
    most ``max_epochs`` times, and repeats only after a full epoch over its source. Any shortfall is
    redistributed to the other sources. Each source deviates from its target by less than
    ``max_epochs + 2`` blocks. To keep that error small relative to any budget, the block size is
    reduced from ``block_tokens`` until ``min_blocks`` blocks fit.

    Null is treated as a regular source, and sources without a weight are not sampled. A null or
    empty text has size 0 and is never sampled; a long text spans several blocks. Duplicate rows and
    rows with a null id count as separate documents. Apportionment ties go to the first source in
    code point order. The result depends only on the rows and the seed. Other columns are ignored,
    and empty input returns no rows.
    """
    if min(max_epochs, block_tokens, min_blocks, shard_blocks) < 1:
        raise ValueError("epochs and sizes must be positive")
    if min([budget or 0, *weights.values()]) < 0:
        raise ValueError("the budget and the weights must not be negative")
    spark = docs.sparkSession
    size_expr = word_count() if size is None else size
    token_count = greatest(size_expr, lit(0)).cast("bigint").alias("size")
    row_no = monotonically_increasing_id().alias("row_no")
    doc_sizes_df = materialize(
        docs.select(row_no, "doc_id", col("source").cast("string"), token_count)
    )

    totals = _collect_by_source(
        doc_sizes_df.groupBy("source").agg(F.sum("size"), count("*"))
    )
    names, sizes, row_counts = (
        [total[field] for total in totals] for field in range(3)
    )
    source_weights = [Fraction(weights.get(name, 0)) for name in names]
    caps = [max_epochs * source_size for source_size in sizes]
    targets = capped_shares(
        sum(sizes) if budget is None else budget, source_weights, caps
    )
    block_size = max(1, min(block_tokens, sum(targets) // min_blocks))
    plan_df = broadcast(_build_plan(spark, names, sizes, targets, block_size, seed))

    quotas_df = _compute_shard_quotas(
        spark, _allocate_blocks(targets, sizes, max_epochs, block_size), shard_blocks
    )
    quotas_df = quotas_df.join(plan_df, "source_no")
    planned_df = join_group_values(doc_sizes_df, plan_df, ["source"])
    spans_df = _split_into_blocks(planned_df, sum(row_counts), block_size, seed)
    pieces_df = (
        _select_blocks(quotas_df).hint("merge").join(spans_df, ["source_no", "block"])
    )
    sampled_tokens_df = pieces_df.groupBy("row_no").agg(F.sum("length").alias("taken"))
    doc_stats_df = planned_df.join(sampled_tokens_df, "row_no", "left").withColumn(
        "taken", zeroifnull("taken")
    )
    return Mixture(
        pieces_df.select(
            "shard", "source", "turn", "epoch", "doc_id", "start", "length"
        ),
        quotas_df.select("shard", "source", "blocks"),
        doc_stats_df.select(
            "doc_id", "source", "size", "source_size", "target", "taken"
        ),
        block_size,
    )


def _collect_by_source(df: DataFrame) -> list[tuple]:
    rows = df.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources")
    return sorted(rows, key=lambda row: (row[0] is None, row[0]))


def _allocate_blocks(
    targets: list[Fraction], sizes: list[int], max_epochs: int, block_size: int
) -> list[int]:
    """Return the block count per source. Capped sources use all blocks; the rest are apportioned."""
    at_cap = [target == max_epochs * size for target, size in zip(targets, sizes)]
    weights = [0 if is_capped else target for is_capped, target in zip(at_cap, targets)]
    allocations = sainte_lague(weights, round(Fraction(sum(weights), block_size)))
    block_caps = [max_epochs * -(-size // block_size) for size in sizes]
    return [
        cap if is_capped else min(n, cap)
        for is_capped, n, cap in zip(at_cap, allocations, block_caps)
    ]


def _build_plan(
    spark: SparkSession,
    names: Sequence[str | None],
    sizes: Sequence[int],
    targets: Sequence[Fraction],
    block_size: int,
    seed: int,
) -> DataFrame:
    """Build one row per source, with a ``stride`` and ``shift`` that permute its blocks."""
    rows = []
    for source_no, (name, size, target) in enumerate(zip(names, sizes, targets)):
        n_blocks = max(1, -(-size // block_size))
        rng = random.Random(repr((seed, name)))
        stride = rng.randint(1, min(n_blocks, 2**62 // n_blocks))
        while math.gcd(stride, n_blocks) > 1:
            stride += 1
        values = (
            name,
            float(target),
            source_no,
            size,
            n_blocks,
            stride,
            rng.randrange(n_blocks),
        )
        rows.append(dict(zip(_PLAN_SCHEMA.names, values)))
    return spark.createDataFrame(pa.Table.from_pylist(rows, _PLAN_SCHEMA))


def _compute_shard_quotas(
    spark: SparkSession, block_counts: list[int], shard_blocks: int
) -> DataFrame:
    """Return each source's ``blocks`` per ``shard`` and its block count in all ``earlier`` shards.

    A shard's quota is the difference between the cumulative apportionments at its end and at its
    start, so each shard can be computed independently by any task.
    """
    total_blocks = sum(block_counts)

    def apportion_shards(batches: Batches) -> Batches:
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            boundaries = (
                min(total_blocks, n * shard_blocks) for n in (shard, shard + 1)
            )
            before, after = (
                np.array(sainte_lague(block_counts, boundary), np.int64)
                for boundary in boundaries
            )
            active_sources = np.flatnonzero(after > before)
            yield to_record_batch(
                shard=np.full(len(active_sources), shard),
                source_no=active_sources,
                earlier=before[active_sources],
                blocks=(after - before)[active_sources],
            )

    n_shards = -(-total_blocks // shard_blocks)
    shards_df = spark.range(
        n_shards, numPartitions=max(1, min(n_shards, get_shuffle_partitions(spark)))
    )
    schema = "shard bigint, source_no bigint, earlier bigint, blocks bigint"
    return map_batches(shards_df, apportion_shards, schema)


def _select_blocks(quotas_df: DataFrame) -> DataFrame:
    exploded_df = quotas_df.selectExpr(
        "*", "explode(sequence(earlier, earlier + blocks - 1)) AS turn"
    )
    return exploded_df.selectExpr(
        "shard",
        "source",
        "source_no",
        "turn",
        "int(turn DIV n_blocks) AS epoch",
        "(turn % n_blocks * stride + shift) % n_blocks AS block",
    )


def _split_into_blocks(
    planned_df: DataFrame, n_rows: int, block_size: int, seed: int
) -> DataFrame:
    """Return the ``start`` and ``length`` of each document's span in every ``block`` it overlaps."""
    sort_key = KeyedRandom(seed, ["doc_id", "size"]).bits("order").alias("draw")
    non_empty_df = planned_df.filter("size > 0").select(
        "row_no", "doc_id", "source_no", "size", sort_key
    )
    range_id = leading_bits(
        "draw", choose_range_count(planned_df.sparkSession, n_rows).bit_length()
    )
    offsets_df = with_prefix_sum(
        non_empty_df, col("size"), ["draw", "row_no"], ["source_no"], "pos", range_id
    )
    block_expr = f"explode(sequence(pos DIV {block_size}, (pos + size - 1) DIV {block_size})) AS block"
    return offsets_df.selectExpr("*", block_expr).selectExpr(
        "row_no",
        "doc_id",
        "source_no",
        "block",
        f"greatest(block * {block_size} - pos, 0) AS start",
        f"least((block + 1) * {block_size} - pos, size) - start AS length",
    )
