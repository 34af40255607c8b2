"""Bin-pack documents into fixed-capacity training sequences, splitting only oversized documents."""

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from lumaframe.batches import Batches, limit_arrow_batch_size, map_batches, map_groups
from lumaframe.llm.bin_packing import best_fit_decreasing, lower_bound
from lumaframe.llm.columns import text_or_empty, unpack_row
from lumaframe.llm.tokenizing import TextEncoder, to_binary_array
from lumaframe.llm.words import sizes_to_offsets, offsets_to_segment_ids
from lumaframe.runtime import materialize

PARTITION_PIECES = 100_000

_PLACEMENT_SCHEMA = (
    "number bigint, length bigint, sequence_id bigint, offset bigint, is_full boolean, "
    "partition bigint, n_sequences bigint, lower_bound bigint"
)


@dataclass(frozen=True)
class Packing:
    """The ``pieces`` with their placements, and each partition's optimality gap per attempt.

    ``certificates`` has ``attempt``, ``partition``, ``n_sequences`` and ``lower_bound``. If the
    last two are equal, that partition's packing is optimal.
    """

    pieces: DataFrame
    certificates: DataFrame


def split_documents(docs: DataFrame, encoder: TextEncoder, capacity: int) -> DataFrame:
    """Tokenize documents and split those longer than ``capacity`` into pieces of that length.

    The remainder goes in the first piece. Returns ``doc_id``, ``piece`` (0-based), ``start`` (the
    token offset in the document), ``length`` and ``ids``. A null or empty text yields one piece
    containing only the end token. Each row is split independently, even if its id is null or
    duplicated. Other columns are ignored, and empty input returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def split_batches(batches: Batches) -> Batches:
        for doc_ids, token_ids, doc_offsets in broadcast_encoder.value.encode_batches(
            batches
        ):
            piece_offsets = sizes_to_offsets(-(-np.diff(doc_offsets) // capacity))
            doc_idx = offsets_to_segment_ids(piece_offsets)
            piece_idx = np.arange(piece_offsets[-1])
            split_points = np.append(
                0,
                doc_offsets[doc_idx + 1]
                - (piece_offsets[doc_idx + 1] - piece_idx - 1) * capacity,
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_idx),
                    "piece": (piece_idx - piece_offsets[doc_idx]).astype(np.int32),
                    "start": split_points[:-1] - doc_offsets[doc_idx],
                    "length": np.diff(split_points),
                    "ids": to_binary_array(token_ids, split_points),
                }
            )

    texts_df = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(texts_df, split_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = PARTITION_PIECES,
    exchanges: int = 3,
) -> Packing:
    """Assign each row a ``sequence_id`` and an ``offset``, based only on its ``length``.

    Pieces are hash-partitioned, and each partition is packed with best-fit decreasing. Full
    sequences and partitions that reach their lower bound are final. The remaining sequences are
    reshuffled and repacked up to ``exchanges`` times, stopping early when a round brings no
    improvement. A new packing is accepted only if it uses fewer sequences.

    Other columns are preserved, and the two new columns replace any with the same name. Duplicate
    rows are packed like any others, and empty input returns no rows. Raises ``ValueError`` if a
    length is null or outside the range 1 to ``capacity``.
    """
    row_id = monotonically_increasing_id().alias("number")
    length = col("length").cast("bigint")
    indexed_df = materialize(pieces.select(row_id, length, struct("*").alias("row")))
    n_pieces, n_valid = indexed_df.agg(
        count("*"), count_if(length.between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )

    # Start with one sequence per piece.
    pending_df = indexed_df.select(
        "number", "length", col("number").alias("sequence_id")
    )
    n_open_sequences = n_pieces
    final_dfs = []
    certificates = []
    is_open = ~col("is_full") & (col("n_sequences") > col("lower_bound"))
    is_first_piece = col("offset") == 0
    for attempt in range(exchanges + 1):
        n_partitions = max(1, math.ceil(n_pieces / partition_pieces))
        packed_df = materialize(_repack(pending_df, capacity, n_partitions, attempt))
        partition_stats_df = packed_df.select(
            "partition", "n_sequences", "lower_bound"
        ).distinct()
        certificates.append(
            partition_stats_df.select(lit(attempt).alias("attempt"), "*")
        )
        sequences_before = n_open_sequences
        sequences_after, n_open_sequences, n_pieces = packed_df.agg(
            count_if(is_first_piece),
            count_if(is_first_piece & is_open),
            count_if(is_open),
        ).first()
        no_improvement = attempt > 0 and sequences_after == sequences_before
        if attempt == exchanges or n_partitions == 1 or n_pieces == 0 or no_improvement:
            final_dfs.append(packed_df)
            break
        final_dfs.append(packed_df.filter(~is_open))
        pending_df = packed_df.filter(is_open).select("number", "length", "sequence_id")

    placements_df = functools.reduce(DataFrame.union, final_dfs).select(
        "number", "sequence_id", "offset"
    )
    joined_df = indexed_df.join(placements_df, "number")
    return Packing(
        unpack_row(joined_df, sequence_id=col("sequence_id"), offset=col("offset")),
        functools.reduce(DataFrame.union, certificates),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: ``n_tokens``, ``ids`` and ``segments``.

    ``segments`` holds each piece's ``offset``, ``length`` and ``doc_id``, for attention masks.
    """
    segment = struct("offset", "length", "doc_id").alias("segment")
    sorted_pieces = sort_array(collect_list(struct(segment, "ids")))
    token_ids = aggregate(sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
    return packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        token_ids.alias("ids"),
        sorted_pieces["segment"].alias("segments"),
    )


def _repack(
    pending_df: DataFrame, capacity: int, n_partitions: int, seed: int
) -> DataFrame:
    """Hash-partition pieces by ``sequence_id`` and repack each partition."""

    def pack_partition(group: pa.Table) -> pa.Table:
        group = group.sort_by("number")
        row_ids = group["number"].to_numpy()
        lengths = group["length"].to_numpy()
        old_bins = np.unique(group["sequence_id"].to_numpy(), return_inverse=True)[1]
        bins = min(old_bins, best_fit_decreasing(lengths, capacity), key=np.max)

        order = np.argsort(bins, kind="stable")
        row_ids = row_ids[order]
        lengths = lengths[order]
        bins = bins[order]
        bin_offsets = sizes_to_offsets(np.bincount(bins))
        token_offsets = sizes_to_offsets(lengths)
        return pa.table(
            {
                "number": row_ids,
                "length": lengths,
                "sequence_id": row_ids[bin_offsets[bins]],
                "offset": token_offsets[:-1] - token_offsets[bin_offsets[bins]],
                "is_full": np.diff(token_offsets[bin_offsets])[bins] == capacity,
                "partition": group["partition"],
                "n_sequences": np.full(len(bins), len(bin_offsets) - 1),
                "lower_bound": np.full(len(bins), lower_bound(lengths, capacity)),
            }
        )

    partitioned_df = pending_df.withColumn(
        "partition", pmod(xxhash64("sequence_id", lit(seed)), n_partitions)
    )
    return map_groups(
        partitioned_df.groupBy("partition"), pack_partition, _PLACEMENT_SCHEMA
    )
