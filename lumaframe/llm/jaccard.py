"""Exact Jaccard similarity self-join of documents on word shingles, using T-occurrence search.

A text with ``n`` shingles can only match a text that shares ``T = ceil(threshold * n)`` of them,
and therefore at least one of its ``n - T + 1`` rarest (its prefix). The join has four steps:

1. Remove exact duplicates and count each shingle's frequency across all distinct texts. A text
   whose prefix shingles are all unique to it cannot match, which prunes most texts.
2. Collapse equivalent texts: those of equal size that differ only in their unique shingles, such as
   a template with a serial number. Partition the rest into blocks of bounded size, clustered by
   similarity and ordered by size. Two blocks form a candidate pair only if they share a prefix
   shingle, so boilerplate generates no candidates, and only if they pass the size and positional
   filters (Xiao et al. 2008), so template variants just below the threshold are never compared.
3. For each block pair, use DivideSkip to find the texts that reach ``T`` and their exact overlap.
   Each task emits only a spanning forest and link counts, never the matching pairs.
4. Merge the forests into connected components.

Counting links requires searching every candidate block pair. Finding components does not: a few
pairs per block connect a dense cluster of near-duplicates, whose other pairs can then be skipped.
"""

import math
from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from lumaframe.batches import map_groups
from lumaframe.llm.columns import (
    broadcast_if_small,
    content_hash,
    row_key,
    text_or_empty,
)
from lumaframe.llm.components import connected_components
from lumaframe.llm.divide_skip import InvertedIndex
from lumaframe.llm.shingles import shingle_sets
from lumaframe.llm.words import sizes_to_offsets, buffer_to_arrow, to_utf8_buffer
from lumaframe.operators.grouping import lookup_join
from lumaframe.runtime import get_total_cores, materialize, get_shuffle_partitions

SHARD_BYTES = 4 << 20
BLOCK_SHINGLES = 1 << 17
# Clusters with at least this many blocks are first searched for dense components, by comparing each
# block with a few others.
LARGE_CLUSTER_BLOCKS = 4
# Per-row overhead in a shard, excluding the text.
_ROW_BYTES = 64
_PROFILE_SCHEMA = (
    "node bigint, digest binary, first_id bigint, copies bigint, size bigint, "
    "n_shared bigint, shared_hash binary, rare array<bigint>, text string"
)
_SIZE_FILTER = "one.smallest <= other.furthest AND other.smallest <= one.furthest"
_BLOCK_PAIR_COLUMNS = ["one.block", "one.guest", "other.block", "other.guest"]
# Sentinel for a block pair's ``guest`` column: select all texts in the block instead of one node.
_ALL_TEXTS = -1


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    shard_bytes: int = SHARD_BYTES,
    block_shingles: int = BLOCK_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the connected component), ``n_links`` (to other rows, including exact duplicates), ``kept``
    (whether the document represents its component) and ``row_key``. Shingles are compared by 64-bit
    hash. ``shard_bytes`` and ``block_shingles`` bound per-task memory and do not affect the result.
    If ``count_links`` is false, ``is_linked`` replaces ``n_links``. The components are the same,
    but the cost is no longer quadratic in the size of a dense cluster of near-duplicates.

    Null texts and texts without words have no links. A text shorter than one shingle is treated as
    a single shingle, and long texts are not truncated. Rows are matched on text only, so duplicate
    rows link to each other. ``component_id`` is null only if the component has no non-null id.
    Other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    share = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    texts = texts.withColumn("digest", content_hash(col("text")))
    row_bytes = (octet_length("text") + _ROW_BYTES).alias("bytes")
    members = materialize(texts.select("doc_id", "digest", row_bytes))

    shards, n_shards = _shard_texts(texts, members, shard_bytes)
    profiles = materialize(_build_profiles(shards, n_shards, shingle_words, share))
    representatives = materialize(_collapse_equivalent_texts(profiles, share))

    def search_pairs(blocks: DataFrame, block_pairs: DataFrame) -> DataFrame:
        return materialize(
            _search(
                _expand_block_pairs(blocks, block_pairs), profiles, shingle_words, share
            )
        )

    blocks = _assign_blocks(_assign_clusters(representatives, share), block_shingles)
    if count_links or blocks.filter(col("parts") >= LARGE_CLUSTER_BLOCKS).isEmpty():
        links = search_pairs(blocks, _find_candidate_block_pairs(blocks))
    else:
        links = _find_spanning_edges(blocks, block_shingles, search_pairs)
    components = materialize(_assign_components(profiles, representatives, links))

    has_words = col("size") > 0
    is_canonical = col("leads") & col("doc_id").eqNullSafe(col("first_id"))
    n_links = when(has_words, col("links") + col("copies") - 1).otherwise(0)
    return lookup_join(members, components, "digest", ["doc_id"]).select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(has_words, col("component_id"))
        .otherwise(col("doc_id"))
        .alias("component_id"),
        n_links.alias("n_links") if count_links else (n_links > 0).alias("is_linked"),
        (is_canonical | ~has_words).alias("kept"),
        struct("doc_id", "digest").alias("row_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all its columns, per connected component found by ``jaccard_join``.

    Keeps a single copy of the row with the smallest id. Texts without words are always kept.
    """
    linked = jaccard_join(docs, shingle_words, threshold, count_links=False).filter(
        "is_linked"
    )
    duplicate_keys = materialize(
        linked.groupBy("row_key", "kept").count().filter("count > 1 OR NOT kept")
    )
    duplicate_keys = broadcast_if_small(duplicate_keys, _ROW_BYTES)
    rows = docs.select(struct("*").alias("row"), row_key().alias("row_key"))
    deduplicated = rows.join(
        duplicate_keys.filter("kept"), "row_key", "left_semi"
    ).dropDuplicates(["row_key"])
    return (
        rows.join(duplicate_keys, "row_key", "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def _shard_texts(
    texts: DataFrame, members: DataFrame, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Partition texts into shards of about ``shard_bytes``, the only shuffle of the full corpus.

    Exact duplicates share a shard. To avoid skew, large groups are reduced to one row and a count.
    """
    groups = members.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
        F.sum("bytes").alias("all"),
    )
    hot_keys = materialize(
        groups.filter((col("copies") > 1) & (col("all") > shard_bytes // 16))
    )
    total_bytes = members.agg(F.sum("bytes")).first()[0] or 0
    n_shards = max(
        get_total_cores(texts.sparkSession), math.ceil(total_bytes / shard_bytes)
    )
    shard = pmod(xxhash64("digest"), n_shards).alias("shard")
    filtered = texts.join(
        broadcast_if_small(hot_keys, _ROW_BYTES), "digest", "left"
    ).filter("copies IS NULL OR doc_id <=> first_id")
    shards = filtered.select(shard, "digest", "doc_id", "copies", "text")
    return shards.repartition("shard"), n_shards


def _deduplicate_shard(shard: pa.Table) -> pa.RecordBatch:
    numbered = shard.drop_columns("text").append_column("row", [np.arange(len(shard))])
    aggregations = [
        ("row", "min"),
        ("row", "count"),
        ("doc_id", "min"),
        ("copies", "max"),
    ]
    groups = (
        numbered.group_by("digest", use_threads=False)
        .aggregate(aggregations)
        .sort_by("digest")
    )
    columns = {
        "digest": groups["digest"].cast(pa.binary()),
        "first_id": groups["doc_id_min"],
        "copies": pc.coalesce(groups["copies_max"], groups["row_count"]),
        "text": shard["text"].take(groups["row_min"]).cast(pa.string()),
    }
    return pa.record_batch(
        {name: column.combine_chunks() for name, column in columns.items()}
    )


def _build_profiles(
    shards: DataFrame, n_shards: int, width: int, share: Fraction
) -> DataFrame:
    """Return one row per distinct text, with its non-unique prefix shingles in ``rare``.

    Each shard sends its shingle counts to hash-range buckets, packed as bytes with one entry per
    distinct shingle. It receives one byte per shingle: the log-scaled global frequency, or 0 if no
    other text has it. Within a bucket, shingles are keyed by the low 32 bits of their hash. A
    collision inflates both shingles' frequencies equally for all texts, so no links are lost.
    """
    n_buckets = max(get_total_cores(shards.sparkSession), n_shards // 2)

    def count_shingles(shard: pa.Table) -> pa.Table:
        shingles, _ = shingle_sets(_deduplicate_shard(shard)["text"], width)
        shingles, counts = np.unique(shingles, return_counts=True)
        buckets, sizes = np.unique(
            (shingles >> 32) * n_buckets >> 32, return_counts=True
        )
        low_bits = shingles.astype(np.uint32)
        counts = np.minimum(counts, 255).astype(np.uint8)
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(buckets)),
                "bucket": buckets.astype(np.int64),
                "tails": buffer_to_arrow(
                    low_bits.view(np.uint8), 4 * sizes_to_offsets(sizes), pa.binary()
                ),
                "counts": buffer_to_arrow(counts, sizes_to_offsets(sizes), pa.binary()),
            }
        )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        low_bits, _ = to_utf8_buffer(bucket["tails"].combine_chunks())
        counts, offsets = to_utf8_buffer(bucket["counts"].combine_chunks())
        shingle_ids = np.unique(low_bits.view(np.uint32), return_inverse=True)[1]
        log_freqs = np.ceil(4 * np.log2(np.bincount(shingle_ids, counts))).astype(
            np.uint8
        )
        packed = buffer_to_arrow(log_freqs[shingle_ids], offsets, pa.binary())
        return bucket.select(["shard", "bucket"]).append_column("levels", packed)

    def profile_shard(shard: pa.Table, shard_freqs: pa.Table) -> pa.Table:
        texts = _deduplicate_shard(shard)
        shingles, offsets = shingle_sets(texts["text"], width)
        log_freqs, _ = to_utf8_buffer(
            shard_freqs.sort_by("bucket")["levels"].combine_chunks()
        )
        log_freqs = log_freqs[np.unique(shingles, return_inverse=True)[1]]
        sizes = np.diff(offsets)
        n_unique = np.diff(sizes_to_offsets(log_freqs == 0)[offsets])
        prefix_lengths = np.minimum(sizes, sizes - _min_overlap(sizes, share) + 1)

        prefixes = [None] * len(texts)
        hashes = [None] * len(texts)
        is_candidate = n_unique < prefix_lengths
        for row in np.flatnonzero(is_candidate):
            row_slice = slice(offsets[row], offsets[row + 1])
            by_frequency = shingles[row_slice][
                np.argsort(log_freqs[row_slice], kind="stable")
            ]
            prefixes[row] = by_frequency[n_unique[row] : prefix_lengths[row]].view(
                np.int64
            )
            hashes[row] = xxhash.xxh3_128_digest(
                by_frequency[n_unique[row] :], int(sizes[row])
            )
        return pa.table(
            {
                "node": (shard["shard"][0].as_py() << 32) + np.arange(len(texts)),
                **{name: texts[name] for name in ("digest", "first_id", "copies")},
                "size": sizes,
                "n_shared": sizes - n_unique,
                "shared_hash": pa.array(hashes, pa.binary()),
                "rare": pa.array(prefixes, pa.list_(pa.int64())),
                "text": texts["text"].take(
                    pa.array(np.arange(len(texts)), mask=~is_candidate)
                ),
            }
        )

    key_schema = "shard bigint, bucket bigint"
    partial_counts = map_groups(
        shards.groupBy("shard"),
        count_shingles,
        f"{key_schema}, tails binary, counts binary",
    )
    frequencies = map_groups(
        partial_counts.groupBy("bucket"), merge_counts, f"{key_schema}, levels binary"
    )
    return (
        shards.groupBy("shard")
        .cogroup(frequencies.groupBy("shard"))
        .applyInArrow(profile_shard, _PROFILE_SCHEMA)
    )


def _collapse_equivalent_texts(profiles: DataFrame, share: Fraction) -> DataFrame:
    """Collapse candidate texts with the same size and shared shingles into a single ``node``.

    Such texts have identical links to all other texts. ``weight`` is their total row count. If
    ``mutual`` is true they all link to each other; otherwise no two of them do.
    """
    overlap = col("n_shared")
    union = expr("2 * size - n_shared")
    is_mutual = overlap * share.denominator >= union * share.numerator
    grouped = profiles.filter("rare IS NOT NULL").groupBy(
        "shared_hash", "size", "n_shared", "rare"
    )
    return grouped.agg(
        F.min("node").alias("node"),
        F.sum("copies").alias("weight"),
        is_mutual.alias("mutual"),
    )


def _assign_clusters(representatives: DataFrame, share: Fraction) -> DataFrame:
    """Set each candidate's cluster id (``home``) to the smallest node within two prefix-shingle hops.

    This packs near-duplicates into few blocks. The assignment does not affect which links are found.

    Each shingle in ``rare`` also gets a ``reach``, the maximum size of a matching text. If it is the
    rarest shingle two texts share, only it and later shingles can overlap, which gives that bound.
    """
    max_size_sum = f"(n_shared - place) * {share.numerator + share.denominator} DIV {share.numerator}"
    posting = f"named_struct('shingle', shingle, 'reach', {max_size_sum} - size)"
    prefix_postings = expr(f"transform(rare, (shingle, place) -> {posting})")
    singletons = representatives.withColumns(
        {"home": col("node"), "rare": prefix_postings}
    )
    return _propagate_min_cluster(_propagate_min_cluster(singletons))


def _assign_blocks(clusters: DataFrame, block_shingles: int) -> DataFrame:
    """Range-partition each cluster by text size into ``parts`` blocks of about ``block_shingles``.

    Only the per-size totals are sorted. Texts of equal size are hashed across that size's range.
    """
    cluster_window = Window.partitionBy("home")
    size_totals = clusters.groupBy("home", "size").agg(F.sum("size").alias("length"))
    start = F.sum("length").over(cluster_window.orderBy("size")) - col("length")
    n_parts = ceil(F.sum("length").over(cluster_window) / block_shingles)
    size_ranges = materialize(
        size_totals.withColumns({"start": start, "parts": n_parts}).filter("parts > 1")
    )
    part = expr(
        f"zeroifnull((start + pmod(xxhash64(node), length)) DIV {block_shingles})"
    )
    assigned = clusters.join(
        broadcast_if_small(size_ranges, _ROW_BYTES), ["home", "size"], "left"
    )
    assigned = assigned.withColumn("part", part).drop("start", "length")
    return assigned.withColumn("block", xxhash64("home", "part"))


def _propagate_min_cluster(clusters: DataFrame) -> DataFrame:
    """Assign each text the smallest cluster id (``home``) in its posting lists.

    Postings that cannot produce a match are pruned, and texts with none left are dropped.
    """
    text_columns = ["node", "size", "weight"]
    list_stats = materialize(
        _summarize_posting_lists(clusters)
        .filter("n > 1 AND smallest <= furthest")
        .drop("n", "guest")
    )
    postings = clusters.select(*text_columns, inline("rare"))
    shared_postings = lookup_join(postings, list_stats, "shingle", ["node"])
    candidates = shared_postings.filter("smallest <= reach AND size <= furthest")
    prefix_postings = collect_list(struct("shingle", "reach"))
    return materialize(
        candidates.groupBy(*text_columns).agg(
            F.min("first").alias("home"), prefix_postings.alias("rare")
        )
    )


def _summarize_posting_lists(texts: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate each shingle's text count, minimum cluster id, minimum size and maximum reach.

    A single-text list stores its node in ``guest``, so an isolated pair doesn't shuffle two blocks.
    """
    postings = texts.select("*", inline("rare"))
    return postings.groupBy("shingle", *group_columns).agg(
        count("*").alias("n"),
        when(count("*") == 1, F.min("node")).otherwise(_ALL_TEXTS).alias("guest"),
        F.min("home").alias("first"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("furthest"),
    )


def _find_candidate_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return block pairs that may match on a prefix shingle, including duplicates and self-pairs.

    The smaller text of a match always has ``size <= reach``, so the left side of the join only
    needs the posting lists that can satisfy this (``hosts``).
    """
    list_stats = _summarize_posting_lists(blocks, "block").withColumn(
        "hosts", expr("smallest <= furthest")
    )
    pairs = (
        list_stats.filter("hosts")
        .alias("one")
        .join(list_stats.alias("other"), "shingle")
    )
    symmetry_filter = "one.block < other.block OR NOT other.hosts OR one.block = other.block AND one.n > 1"
    return (
        pairs.filter(_SIZE_FILTER).filter(symmetry_filter).select(_BLOCK_PAIR_COLUMNS)
    )


def _expand_block_pairs(blocks: DataFrame, block_pairs: DataFrame) -> DataFrame:
    """Return one row per text per block pair (``one``, ``other``). No text pair is compared twice."""
    pair_sides = block_pairs.toDF("a", "of_a", "b", "of_b").selectExpr(
        "least(a, b) AS one",
        "greatest(a, b) AS other",
        "stack(2, a, of_a, b, of_b) AS (block, guest)",
    )
    node_selector = explode(array("node", lit(_ALL_TEXTS))).alias("guest")
    texts = blocks.select("block", "node", "weight", node_selector)
    return (
        pair_sides.distinct().join(texts, ["block", "guest"]).drop("guest").distinct()
    )


def _find_spanning_edges(
    blocks: DataFrame,
    block_shingles: int,
    search_pairs: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Return enough edges to connect every component. Link counts only indicate that links exist.

    The blocks of each large cluster are first compared along the edges of a tree. Each resulting
    component larger than one block is considered dense and becomes its own cluster, with a negative
    id. All candidate pairs are then searched, except the redundant ones within a dense component.
    """
    large_clusters = blocks.filter(col("parts") >= LARGE_CLUSTER_BLOCKS)
    # A binomial tree is shallow, and most of its edges connect blocks with similar text sizes.
    parent = xxhash64("home", expr("part & (part - 1)"))
    tree_edges = (
        large_clusters.select("block", parent).toDF("child", "block").distinct()
    )
    # A cluster with a few long texts can leave some of its blocks empty.
    tree = tree_edges.join(
        large_clusters.select("block").distinct(), "block", "left_semi"
    )
    tree = tree.select("child", lit(_ALL_TEXTS), "block", lit(_ALL_TEXTS))
    labels = connected_components(
        search_pairs(large_clusters, tree).select("node", "root")
    )
    labelled = blocks.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )
    is_dense = ((F.sum("size") > block_shingles) & (count("*") > 1)).alias("is_crowd")
    dense_components = materialize(
        labelled.groupBy("label").agg(is_dense).filter("is_crowd")
    )
    clusters = lookup_join(
        labelled, dense_components, "label", ["node"], "left"
    ).selectExpr(
        "node", "size", "weight", "rare", "if(is_crowd, -1 - label, home) AS home"
    )
    blocks = _assign_blocks(materialize(clusters), block_shingles)
    block_pairs = _find_candidate_block_pairs(blocks.filter("home >= 0")).union(
        _find_large_cluster_pairs(blocks)
    )
    internal_edges = blocks.filter("home < 0").selectExpr(
        "node", "-1 - home AS root", "1L AS links"
    )
    return search_pairs(blocks, block_pairs).union(internal_edges)


def _find_large_cluster_pairs(blocks: DataFrame) -> DataFrame:
    """Pair the blocks of each dense component with candidate blocks outside it.

    Joining to the components first and their blocks second avoids a self-join within a component.
    """
    list_stats = _summarize_posting_lists(blocks, "home", "block")
    dense_lists = list_stats.filter("home < 0").withColumnRenamed("home", "crowd")
    candidates = list_stats.join(
        dense_lists.select("shingle", "crowd").distinct(), "shingle"
    )
    external_lists = candidates.filter("home > crowd").alias("one")
    pairs = external_lists.join(dense_lists.alias("other"), ["shingle", "crowd"])
    return pairs.filter(_SIZE_FILTER).select(_BLOCK_PAIR_COLUMNS)


def _search(
    seats: DataFrame, profiles: DataFrame, width: int, share: Fraction
) -> DataFrame:
    """Return each linked ``node`` per block pair, with its spanning tree ``root`` and link count."""

    def search_block_pair(block_pair: pa.Table) -> pa.Table:
        block_pair = block_pair.sort_by([("block", "ascending"), ("node", "ascending")])
        nodes = block_pair["node"].to_numpy()
        weights = block_pair["weight"].to_numpy()
        shingles, offsets = shingle_sets(block_pair["text"].combine_chunks(), width)
        sizes, n = np.diff(offsets), len(block_pair)
        n_indexed = pc.sum(pc.equal(block_pair["block"], block_pair["one"])).as_py()
        index = InvertedIndex(shingles[: offsets[n_indexed]], offsets[: n_indexed + 1])

        roots, links = np.arange(n), np.zeros(n, np.int64)
        for row in range(1 if n_indexed == n else n_indexed, n):
            query = shingles[offsets[row] : offsets[row + 1]]
            min_overlap = _min_overlap(len(query), share)
            candidates, overlaps = index.search(query, min_overlap, min(row, n_indexed))
            unions = sizes[candidates] + len(query) - overlaps
            matches = candidates[
                overlaps * share.denominator >= unions * share.numerator
            ]
            if len(matches):
                links[matches] += weights[row]
                links[row] += weights[matches].sum()
                roots[row] = roots[matches].min()
                if roots[matches].max() > roots[row]:
                    roots[np.isin(roots, roots[matches])] = roots[row]
        return pa.table({"node": nodes, "root": nodes[roots], "links": links}).filter(
            links > 0
        )

    texts = profiles.filter("text IS NOT NULL").select("node", "text")
    # Fix the partition count, since Spark would size this compute-heavy stage by its small input.
    partitioned = seats.join(texts, "node").repartition(
        get_shuffle_partitions(seats.sparkSession), "one", "other"
    )
    block_pairs = partitioned.groupBy("one", "other")
    return map_groups(
        block_pairs, search_block_pair, "node bigint, root bigint, links bigint"
    )


def _assign_components(
    profiles: DataFrame, representatives: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each distinct text's link count, ``component_id`` and canonical flag (``leads``)."""
    linked = materialize(
        representatives.join(
            links.groupBy("node").agg(F.sum("links").alias("outward")), "node", "left"
        )
        .join(connected_components(links.select("node", "root")), "node", "left")
        .filter("outward > 0 OR mutual")
        .selectExpr(
            "shared_hash",
            "weight",
            "mutual",
            "outward",
            "coalesce(label, node) AS label",
        )
    )
    joined = lookup_join(
        profiles.drop("rare", "text"), linked, "shared_hash", ["node"], "left"
    )
    texts = materialize(
        joined.selectExpr(
            *["node", "digest", "first_id", "copies", "size"],
            "zeroifnull(outward) + if(mutual, weight - copies, 0) AS links",
            "coalesce(label, node) AS label",
        )
    )
    sort_key = struct(isnull("first_id").alias("has_no_id"), "first_id", "digest")
    min_keys = (
        texts.filter("links > 0").groupBy("label").agg(F.min(sort_key).alias("first"))
    )
    canonical_key = coalesce("first", sort_key)
    return lookup_join(texts, min_keys, "label", ["node"], "left").select(
        *["digest", "first_id", "copies", "size", "links"],
        canonical_key["first_id"].alias("component_id"),
        (canonical_key["digest"] == col("digest")).alias("leads"),
    )


def _min_overlap(sizes: np.ndarray | int, share: Fraction) -> np.ndarray | int:
    return -(-sizes * share.numerator // share.denominator)
