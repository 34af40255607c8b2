"""Bit-sliced Bloom signatures and exact term frequencies for a block of documents.

Each document has a Bloom filter of its terms. The filters of 64 similarly sized documents are
stored transposed: one 64-bit slice per filter position, with one bit per document. ANDing a term's
slices matches all documents that contain it, plus a few false positives (Goodwin et al. 2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lumaframe.llm.words import (
    Words,
    sizes_to_offsets,
    offsets_to_segment_ids,
    hash_words,
)

LANES = 64
BITS_PER_KEY = 10
PROBES = 4
# Term frequency thresholds. A term is added to the signature once for each level it reaches.
LEVELS = (1, 2, 4)

BLOCK_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, terms array<string>, holders array<int>, "
    "distinct array<int>, entries binary, counts binary, widths array<int>, slices binary"
)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class SignatureBlock:
    """A block of indexed documents, sorted by ascending ``distinct`` term count.

    ``entries`` lists each document's terms as indices into ``terms``, and ``counts`` holds the
    corresponding term frequencies. Documents are grouped into bands of ``LANES``, and ``widths``
    gives the number of ``slices`` in each band.
    """

    doc_ids: pa.Array
    lengths: np.ndarray
    terms: pa.Array
    distinct: np.ndarray
    entries: np.ndarray
    counts: np.ndarray
    widths: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, doc_ids: pa.Array, words: Words) -> SignatureBlock:
        """Build a block, skipping documents without ``words``. At least one must have words."""
        encoded = words.strings.dictionary_encode()
        n_docs = len(doc_ids)
        doc_term_keys = (
            offsets_to_segment_ids(words.bounds).astype(np.int64) << 32
            | encoded.indices.to_numpy()
        )
        doc_term_keys, counts = np.unique(doc_term_keys, return_counts=True)
        n_distinct = np.bincount(doc_term_keys >> 32, minlength=n_docs)
        doc_order = np.argsort(n_distinct, kind="stable")[
            np.count_nonzero(n_distinct == 0) :
        ]
        doc_ranks = np.zeros(n_docs, np.uint16)
        doc_ranks[doc_order] = np.arange(len(doc_order))
        entry_order = np.argsort(doc_ranks[doc_term_keys >> 32], kind="stable")
        entries = (doc_term_keys & 0xFFFFFFFF)[entry_order]
        counts = counts[entry_order]

        doc_idx = offsets_to_segment_ids(sizes_to_offsets(n_distinct[doc_order]))
        hashes = hash_words(encoded.dictionary)[entries]
        signatures = _sign(doc_idx, hashes, counts)
        lengths = np.diff(words.bounds)[doc_order]
        metadata = (
            doc_ids.take(doc_order),
            lengths,
            encoded.dictionary,
            n_distinct[doc_order],
        )
        return cls(*metadata, entries, counts, *signatures)

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> SignatureBlock:
        doc_ids = row["doc_ids"].values
        terms = row["terms"].values
        lengths, n_distinct, widths = (
            row[name].values.to_numpy() for name in ("lengths", "distinct", "widths")
        )
        entries, counts = (
            _unpack(row[name], n_distinct.sum()) for name in ("entries", "counts")
        )
        slices = _unpack(row["slices"], widths.sum())
        return cls(doc_ids, lengths, terms, n_distinct, entries, counts, widths, slices)

    def to_row(self) -> pa.RecordBatch:
        """Serialize to one ``BLOCK_SCHEMA`` row. ``holders`` is each term's document frequency."""
        return pa.record_batch(
            {
                "doc_ids": _to_single_row_list(self.doc_ids),
                "lengths": _to_single_row_list(pa.array(self.lengths)),
                "terms": _to_single_row_list(self.terms),
                "holders": _to_single_row_list(
                    pa.array(np.bincount(self.entries), pa.int32())
                ),
                "distinct": _to_single_row_list(pa.array(self.distinct, pa.int32())),
                "entries": _pack(self.entries),
                "counts": _pack(self.counts),
                "widths": _to_single_row_list(pa.array(self.widths, pa.int32())),
                "slices": pa.array([self.slices.tobytes()]),
            }
        )

    def may_reach(self, hashes: np.ndarray) -> np.ndarray:
        """Return a (level, term, document) mask: 1 if the term frequency may reach the level."""
        band_offsets = sizes_to_offsets(self.widths)[:-1]
        matches = ~np.uint64(0)
        level_matches = []
        for level in LEVELS:
            for position in _filter_positions(hashes[:, None], level, self.widths):
                matches = matches & self.slices[band_offsets + position]
            level_matches.append(matches)
        packed = np.stack(level_matches).view(np.uint8)
        return np.unpackbits(packed, axis=2, count=len(self.lengths), bitorder="little")

    def places_of(self, terms: pa.Array) -> np.ndarray:
        """Return the index of each of the distinct ``terms`` in ``self.terms``, or -1 if absent."""
        # Arrow rehashes the value set on every call, so it must be the smaller side.
        matches = pc.index_in(self.terms, value_set=terms)
        term_ids = np.full(len(terms), -1)
        term_ids[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        return term_ids

    def counts_at(self, doc_idx: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Return the exact term frequency for each pair of document index and term index."""
        keys = doc_idx.astype(np.int64) << 32 | places
        positions = np.searchsorted(self._cells, keys).clip(max=len(self._cells) - 1)
        return np.where(
            self._cells[positions] == keys, self.counts[positions], 0
        ).astype(np.int64)

    @cached_property
    def highest_counts(self) -> np.ndarray:
        """The maximum possible term frequency for each level and document."""
        max_counts = np.maximum.reduceat(
            self.counts, sizes_to_offsets(self.distinct)[:-1]
        ).astype(np.int64)
        return np.stack(
            [*(np.minimum(max_counts, level - 1) for level in LEVELS[1:]), max_counts]
        )

    @cached_property
    def _cells(self) -> np.ndarray:
        return (
            offsets_to_segment_ids(sizes_to_offsets(self.distinct)).astype(np.int64)
            << 32
            | self.entries
        )


def _sign(
    doc_idx: np.ndarray, hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the band widths and bit slices, sizing each band for its document with most keys."""
    key_counts = np.bincount(doc_idx, np.searchsorted(LEVELS, counts, "right")).astype(
        np.int64
    )
    widths = BITS_PER_KEY * np.maximum.reduceat(
        key_counts, np.arange(0, len(key_counts), LANES)
    )
    band, lane = np.divmod(np.arange(len(key_counts)), LANES)
    first_bit = sizes_to_offsets(widths)[band] * LANES + lane
    bits = np.zeros(widths.sum() * LANES, bool)
    for level in LEVELS:
        doc_idx, hashes, counts = (
            column[counts >= level] for column in (doc_idx, hashes, counts)
        )
        bit_offsets = first_bit[doc_idx]
        for position in _filter_positions(hashes, level, widths[band][doc_idx]):
            bits[bit_offsets + position * LANES] = True
    return widths, np.packbits(bits, bitorder="little").view("<u8")


def _filter_positions(
    hashes: np.ndarray, level: int, widths: np.ndarray
) -> list[np.ndarray]:
    """Compute the terms' Bloom filter positions for one level using double hashing."""
    mixed = hashes * np.uint64(pow(_HASH_MULTIPLIER, level, 1 << 64))
    start = (mixed >> 32).astype(np.uint32)
    stride = mixed.astype(np.uint32)
    return [
        (start + stride * probe).astype(np.int64) * widths >> 32
        for probe in range(PROBES)
    ]


def _to_single_row_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _pack(values: np.ndarray) -> pa.Array:
    return pa.array(
        [values.astype(f"<u{np.min_scalar_type(values.max()).itemsize}").tobytes()]
    )


def _unpack(packed: pa.Scalar, count: int) -> np.ndarray:
    buffer = packed.as_buffer()
    return np.frombuffer(buffer, f"<u{len(buffer) // count}")
