"""Exact BM25 ranking over an index of bit-sliced Bloom signatures.

The signatures have no false negatives, so weighted sums of their slices give an upper bound on
every document's score. Each task computes exact scores for all documents whose bound reaches its
current top-k threshold. Texts and postings are never shuffled, only each task's top rows per query.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    floor,
    inline,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from lumaframe.batches import Batches, iter_chunks, limit_arrow_batch_size, map_batches
from lumaframe.llm.columns import broadcast_if_small, text_or_empty
from lumaframe.llm.signatures import BLOCK_SCHEMA, SignatureBlock
from lumaframe.llm.words import (
    ASCII_SYMBOLS,
    CHUNK_BYTES,
    sizes_to_offsets,
    byte_lengths,
    offsets_to_segment_ids,
    concat_ranges,
    iter_chunk_slices,
    split_words,
    apply_text_udf,
    hash_words,
)
from lumaframe.location import Location
from lumaframe.operators.reduction import TASK_WAVES
from lumaframe.runtime import materialize, get_shuffle_partitions
from lumaframe.sources.tables import create_overwrite_writer, table_path

INDEX_TABLE = "signature_index"
BLOCK_DOCUMENTS = 2_048
# Approximate size of the weighted query terms broadcast for one pass over the index.
PASS_BYTES = 16 << 20
# Keep row groups small: readers decode a whole row group at once, and each block is a few MB.
_BLOCKS_PER_ROW_GROUP = 2
_QUERIES_PER_CHUNK = 256
_TERMS_PER_CHUNK = 256
_LOOKUPS_PER_CHUNK = 1 << 18

_HITS_SCHEMA = "query bigint, doc_id bigint, score bigint"
_RANKING_SORT_KEYS = [
    ("query", "ascending"),
    ("score", "descending"),
    ("doc_id", "ascending"),
]


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores don't depend on summation order.

    A term's IDF weight is ``floor(1000 * ln((2N + 2) / (2 df + 1)))``. ``k1`` is given in tenths
    and ``b`` in percent. ``n_documents`` counts the documents with at least one term, and
    ``n_terms`` is their total length.
    """

    n_documents: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def damping(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return each document's length norm, ``k1 * (1 - b + b * dl / avgdl)``, times 1000."""
        scale = self.b_percent * self.n_documents
        relative_lengths = np.array(
            [scale * length // self.n_terms for length in doc_lengths.tolist()]
        )
        return self.k1_tenths * (100 - self.b_percent + relative_lengths)

    @staticmethod
    def gain(term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency in millionths, non-decreasing in ``term_freqs``."""
        return (
            1_000_000_000
            * term_freqs
            // np.maximum(1000 * term_freqs + length_norms, 1)
        )


@dataclass(frozen=True)
class Queries:
    """Weighted query terms in CSR layout.

    The entries of query ``i`` start at ``bounds[i]``. Each is an index into ``terms`` and has a
    corresponding weight.
    """

    numbers: np.ndarray
    bounds: np.ndarray
    terms: pa.Array
    entries: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, weighted_terms: pa.Table) -> Queries:
        """Build from a table with ``query``, ``term`` and ``weight`` columns."""
        rows = weighted_terms.sort_by("query")
        query_ids, sizes = np.unique(rows["query"].to_numpy(), return_counts=True)
        encoded = rows["term"].combine_chunks().dictionary_encode()
        term_ids = encoded.indices.to_numpy()
        weights = rows["weight"].to_numpy()
        return cls(
            query_ids, sizes_to_offsets(sizes), encoded.dictionary, term_ids, weights
        )


class TopKCollector:
    """Collect the ``top`` documents per query across the blocks processed by one task."""

    def __init__(self, queries: Queries, bm25: Bm25, top: int):
        self._queries = queries
        self._formula = bm25
        self._top = top
        self._hashes = hash_words(queries.terms)[queries.entries]
        self._owners = offsets_to_segment_ids(queries.bounds)
        self._bars = np.ones(len(queries.numbers), np.int64)
        self._best = pa.table(
            dict.fromkeys(["query", "doc_id", "score"], np.zeros(0, np.int64))
        )
        self.n_rescored = 0

    def add(self, block: SignatureBlock) -> None:
        term_ids = block.places_of(self._queries.terms)
        length_norms = self._formula.damping(block.lengths)
        for start in range(0, len(self._bars), _QUERIES_PER_CHUNK):
            query_slice = slice(start, min(start + _QUERIES_PER_CHUNK, len(self._bars)))
            max_scores = self.upper_bounds(block, query_slice, length_norms)
            # Score the highest upper bounds first to raise the threshold and prune more of the rest.
            top_mask = np.zeros(max_scores.shape, bool)
            k = min(self._top, max_scores.shape[1])
            np.put_along_axis(
                top_mask, np.argpartition(-max_scores, k - 1)[:, :k], True, axis=1
            )
            for mask in (top_mask, ~top_mask):
                query_idx, doc_idx = np.nonzero(
                    mask & (max_scores >= self._bars[query_slice, None])
                )
                scores = self._exact_scores(
                    block, term_ids, length_norms, start + query_idx, doc_idx
                )
                self._admit(start + query_idx, block.doc_ids.take(doc_idx), scores)
                self.n_rescored += len(doc_idx)

    def upper_bounds(
        self, block: SignatureBlock, query_slice: slice, length_norms: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on every document's score for each query in ``query_slice``."""
        gain_deltas = np.diff(
            self._formula.gain(block.highest_counts, length_norms), axis=0, prepend=0
        )
        max_scores = np.zeros(
            (query_slice.stop - query_slice.start, len(length_norms)), np.int64
        )
        entry_start, entry_end = self._queries.bounds[
            [query_slice.start, query_slice.stop]
        ]
        for start in range(entry_start, entry_end, _TERMS_PER_CHUNK):
            chunk = slice(start, min(start + _TERMS_PER_CHUNK, entry_end))
            rows = np.unique(query_idx := self._owners[chunk])
            weights = np.where(
                query_idx == rows[:, None], self._queries.weights[chunk], 0.0
            )
            # The values are integers far below 2 ** 53, so the float64 product is exact.
            sums = weights @ block.may_reach(self._hashes[chunk]).astype(np.float64)
            max_scores[rows - query_slice.start] += (
                sums.astype(np.int64) * gain_deltas[:, None]
            ).sum(axis=0)
        return max_scores

    def hits(self) -> pa.Table:
        query_ids = self._queries.numbers[self._best["query"].to_numpy()]
        return self._best.set_column(0, "query", pa.array(query_ids))

    def _exact_scores(
        self,
        block: SignatureBlock,
        term_ids: np.ndarray,
        length_norms: np.ndarray,
        query_idx: np.ndarray,
        doc_idx: np.ndarray,
    ) -> np.ndarray:
        queries = self._queries
        scores = np.zeros(len(doc_idx), np.int64)
        sizes = queries.bounds[query_idx + 1] - queries.bounds[query_idx]
        for chunk in iter_chunk_slices(sizes, _LOOKUPS_PER_CHUNK):
            entry_idx = concat_ranges(queries.bounds[query_idx[chunk]], sizes[chunk])
            entry_docs = np.repeat(doc_idx[chunk], sizes[chunk])
            term_freqs = block.counts_at(
                entry_docs, term_ids[queries.entries[entry_idx]]
            )
            term_scores = queries.weights[entry_idx] * self._formula.gain(
                term_freqs, length_norms[entry_docs]
            )
            scores[chunk] = np.add.reduceat(
                term_scores, sizes_to_offsets(sizes[chunk])[:-1]
            )
        return scores

    def _admit(
        self, query_idx: np.ndarray, doc_ids: pa.Array, scores: np.ndarray
    ) -> None:
        scored = pa.table({"query": query_idx, "doc_id": doc_ids, "score": scores})
        candidates = scored.filter(scores >= self._bars[query_idx])
        if len(candidates):
            merged = pa.concat_tables([self._best, candidates]).sort_by(
                _RANKING_SORT_KEYS
            )
            query = merged["query"].to_numpy()
            score = merged["score"].to_numpy()
            rank = np.arange(1, len(query) + 1) - np.searchsorted(query, query)
            self._bars[query[rank == self._top]] = score[rank == self._top]
            self._best = merged.filter(rank <= self._top)


@dataclass(frozen=True)
class SignatureIndex:
    """A persisted table with one ``SignatureBlock`` per row, reusable across searches."""

    blocks: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: Location) -> SignatureIndex:
        """Index the full texts in one pass without a shuffle, and write the index to ``folder``.

        Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
        Null texts and texts without terms are excluded from the corpus. Duplicate rows are indexed
        as separate documents, ids may be null, and other columns are ignored.
        """

        def build_blocks(batches: Batches) -> Batches:
            for batch in iter_chunks(batches, BLOCK_DOCUMENTS):
                for chunk in iter_chunk_slices(
                    byte_lengths(batch["text"]), CHUNK_BYTES
                ):
                    words = split_words(batch["text"][chunk], ASCII_SYMBOLS)
                    if len(words.strings):
                        yield SignatureBlock.of(batch["doc_id"][chunk], words).to_row()

        limit_arrow_batch_size(docs.sparkSession)
        texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        writer = create_overwrite_writer(map_batches(texts, build_blocks, BLOCK_SCHEMA))
        writer.option("parquet.block.row.count.limit", _BLOCKS_PER_ROW_GROUP)
        writer.option("parquet.enable.dictionary#terms.list.element", False)
        writer.parquet(table_path(folder, INDEX_TABLE))
        return cls.load(docs.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: Location | str) -> SignatureIndex:
        return cls(
            spark.read.schema(BLOCK_SCHEMA).parquet(table_path(folder, INDEX_TABLE))
        )

    def search(
        self,
        items: DataFrame,
        top: int = 20,
        k1_tenths: int = 12,
        b_percent: int = 75,
        pass_bytes: int = PASS_BYTES,
    ) -> DataFrame:
        """Return the ``top`` documents per item as ``item_id``, ``rank``, ``doc_id``, ``score``.

        A query term counts once per occurrence in the item's ``text``. Only positive scores are
        returned, so an item whose text is null, empty or out of vocabulary has no rows. Ties are
        broken by ascending ``doc_id``, nulls last. Items are deduplicated on ``item_id`` and
        ``text``; each remaining item is ranked separately, even if its id is null or not unique.
        Long items are not truncated, other columns are ignored, and either table may be empty.
        ``pass_bytes`` limits the broadcast size and does not affect the results.
        """
        if top < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
            raise ValueError(
                "top must be positive, k1 not negative, and b from 0 to 100 percent"
            )
        doc_lengths = self.blocks.select(explode("lengths").alias("length"))
        bm25 = Bm25(
            *doc_lengths.agg(count("*"), F.sum("length")).first(), k1_tenths, b_percent
        )
        distinct_items = items.select(
            "item_id", text_or_empty().alias("text")
        ).distinct()
        with_query_ids = distinct_items.withColumn(
            "query", monotonically_increasing_id()
        )
        terms = apply_text_udf(_term_lists, "array<string>", col("text")).alias("terms")
        queries = materialize(with_query_ids.select("item_id", "query", terms))
        weighted_terms = materialize(self._weighted_terms(queries, bm25.n_documents))

        n_bytes = weighted_terms.agg(F.sum(octet_length("term") + 24)).first()[0] or 1
        n_passes = math.ceil(n_bytes / pass_bytes)
        pass_id = pmod(xxhash64("query"), n_passes)
        query_batches = (weighted_terms.filter(pass_id == i) for i in range(n_passes))
        hits_per_pass = [
            self._best_per_task(batch, bm25, top) for batch in query_batches
        ]
        rank_window = Window.partitionBy("query").orderBy(
            desc("score"), asc_nulls_last("doc_id")
        )
        hits = functools.reduce(DataFrame.union, hits_per_pass)
        top_hits = hits.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= top
        )
        return top_hits.join(queries, "query").select(
            "item_id", "rank", "doc_id", "score"
        )

    def _weighted_terms(self, queries: DataFrame, n_documents: int) -> DataFrame:
        """Sum the IDF ``weight`` per ``query`` and ``term``, dropping terms that cannot score."""
        query_terms = queries.select("query", explode("terms").alias("term"))
        term_filter = broadcast_if_small(
            query_terms.select("term"), octet_length("term") + 24
        )
        block_freqs = self.blocks.select(inline(arrays_zip("terms", "holders"))).toDF(
            "term", "df"
        )
        doc_freqs = (
            block_freqs.join(term_filter, "term", "semi")
            .groupBy("term")
            .agg(F.sum("df").alias("df"))
        )
        idf = floor(1000 * log((2.0 * n_documents + 2) / (2.0 * col("df") + 1)))
        term_idfs = doc_freqs.select("term", idf.alias("rarity")).filter("rarity > 0")
        return (
            query_terms.join(term_idfs, "term")
            .groupBy("query", "term")
            .agg(F.sum("rarity").alias("weight"))
        )

    def _best_per_task(
        self, weighted_terms: DataFrame, bm25: Bm25, top: int
    ) -> DataFrame:
        spark = weighted_terms.sparkSession
        broadcast_queries = spark.sparkContext.broadcast(
            Queries.of(weighted_terms.toArrow())
        )

        def rank_blocks(batches: Batches) -> Batches:
            collector = TopKCollector(broadcast_queries.value, bm25, top)
            for batch in batches:
                for row in batch.to_struct_array():
                    collector.add(SignatureBlock.from_row(row))
            yield from collector.hits().to_batches()

        limit_arrow_batch_size(spark)
        # Coalesce because longer tasks reach higher score thresholds and rescore fewer rows.
        blocks = self.blocks.drop("holders").coalesce(
            TASK_WAVES * get_shuffle_partitions(spark)
        )
        hits = materialize(map_batches(blocks, rank_blocks, _HITS_SCHEMA))
        broadcast_queries.destroy()
        return hits


def _term_lists(texts: pa.Array) -> pa.Array:
    words = split_words(texts, ASCII_SYMBOLS)
    return pa.ListArray.from_arrays(words.bounds.astype(np.int32), words.strings)
