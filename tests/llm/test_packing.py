import functools
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumaframe.llm import jobs
from lumaframe.llm.bin_packing import best_fit_decreasing, lower_bound
from lumaframe.llm.packing import assemble_sequences, split_documents, pack_pieces
from lumaframe.llm.tokenizing import TextEncoder
from tests.llm.support import EDGE_CASE_DOCUMENTS, bag, documents, with_clashing_columns
from tests.support.tables import read_rows, collect_rows

TOKENIZER_FILE = "byte_bpe_50k.json"


@functools.cache
def fewest_bins(lengths: tuple, rooms: tuple, capacity: int) -> int:
    if not lengths:
        return len(rooms)
    options = [(*rooms, capacity - lengths[0])]
    options += [
        (*rooms[:i], free - lengths[0], *rooms[i + 1 :]) for i, free in enumerate(rooms)
    ]
    return min(
        fewest_bins(lengths[1:], tuple(sorted(o)), capacity)
        for o in options
        if min(o) >= 0
    )


def count_sequences(pieces: list[dict], capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def expected_pieces(doc_id: int, ids: list[int], capacity: int) -> list[tuple]:
    boundaries = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
    return [
        (doc_id, piece, start, end - start, np.array(ids[start:end], "<u4").tobytes())
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
    ]


@given(st.data(), st.integers(1, 40))
@settings(max_examples=300, deadline=None, database=None)
def test_best_fit_matches_reference_and_lower_bound_is_valid(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=8))
    loads = np.bincount(best_fit_decreasing(np.array(lengths), capacity), lengths)
    expected_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in expected_loads if load + length <= capacity), default=0
        )
        if best_load:
            expected_loads.remove(best_load)
        expected_loads.append(best_load + length)
    assert sorted(loads) == sorted(expected_loads)
    bound = lower_bound(np.array(lengths), capacity)
    assert (
        math.ceil(sum(lengths) / capacity)
        <= bound
        <= fewest_bins(tuple(lengths), (), capacity)
    )


@pytest.mark.parametrize(
    ("lengths", "bins"), [([34] * 30, 15), ([51] * 9, 9), ([70, 35] * 4, 6)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert lower_bound(np.array(lengths), 100) == bins > math.ceil(sum(lengths) / 100)


def test_exchanging_pieces_between_partitions_reduces_sequence_count(spark):
    lengths = np.random.default_rng(0).integers(20, 65, 3_000).tolist()
    pieces_df = with_clashing_columns(
        spark.createDataFrame(enumerate(lengths), "id int, length int")
    )
    baseline = pack_pieces(pieces_df, 100, partition_pieces=150, exchanges=0)
    packing = pack_pieces(pieces_df, 100, partition_pieces=150)
    rows = collect_rows(packing.pieces, "id")
    assert [(row["length"], row["number"]) for row in rows] == [
        (n, "number") for n in lengths
    ]
    assert count_sequences(rows, 100) < count_sequences(
        collect_rows(baseline.pieces), 100
    )

    certificates = collect_rows(packing.certificates)
    first_attempt_count = sum(
        cert["n_sequences"] for cert in certificates if cert["attempt"] == 0
    )
    assert first_attempt_count == count_sequences(collect_rows(baseline.pieces), 100)
    assert all(cert["lower_bound"] <= cert["n_sequences"] for cert in certificates)


def test_edge_case_documents_round_trip_through_sequences(spark, plain_ids):
    rows = [*EDGE_CASE_DOCUMENTS, *[(n, " a" * n) for n in (62, 63, 64, 127, 128)]]
    pieces_df = split_documents(
        documents(spark, rows), TextEncoder.from_file(TOKENIZER_FILE, 0), 64
    )
    packed_df = pack_pieces(pieces_df, 64).pieces
    expected = [
        p
        for n, text in rows
        for p in expected_pieces(n, [*plain_ids(TOKENIZER_FILE, text), 0], 64)
    ]
    assert bag(packed_df, *pieces_df.columns) == Counter(expected)

    sequences = {
        row["sequence_id"]: row for row in collect_rows(assemble_sequences(packed_df))
    }
    assert len(sequences) == count_sequences(collect_rows(packed_df), 64)
    for piece in collect_rows(packed_df):
        ids = sequences[piece["sequence_id"]]["ids"]
        assert ids[4 * piece["offset"] :].startswith(piece["ids"])


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert jobs.build_packing_plan(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(0,), (5,), (11,), (None,)], "length int"), 10
        )


def test_pack_documents_job_is_near_optimal(spark, small, plain_ids):
    result_df = jobs.pack_documents(spark, small)
    expected = [
        (*piece, zlib.crc32(ids))
        for row in read_rows(small, "documents")
        for *piece, ids in expected_pieces(
            row["doc_id"], [*plain_ids(TOKENIZER_FILE, row["text"]), 0], 2048
        )
    ]
    assert bag(result_df, "doc_id", "piece", "start", "length", "ids_crc32") == Counter(
        expected
    )
    min_sequences = math.ceil(sum(piece[3] for piece in expected) / 2048)
    assert count_sequences(collect_rows(result_df), 2048) <= 1.005 * min_sequences
