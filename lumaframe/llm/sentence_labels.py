"""Derive sentence-level labels from a bounded sample of labelled texts of any length.

A cue is a word, stem or bigram that is significantly overrepresented in toxic texts after
correcting for multiple testing. A sentence from a toxic text is labelled toxic if it contains a
cue, and a sentence from a clean text is labelled clean if it contains none. All other sentences
are dropped, which keeps mislabelled texts from adding label noise.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    log,
    split,
)

from lumaframe.batches import (
    Batches,
    limit_arrow_batch_size,
    map_batches,
    to_record_batch,
    to_arrow_array,
    expand_struct,
)
from lumaframe.functions.arrays import array_literal
from lumaframe.llm.columns import broadcast_if_small, text_or_empty
from lumaframe.llm.learning import sample_per_label
from lumaframe.llm.passages import Passages
from lumaframe.llm.words import (
    CHUNK_BYTES,
    byte_lengths,
    iter_chunk_slices,
    apply_text_udf,
)
from lumaframe.runtime import cached, get_total_cores, materialize

# A text with more than this percentage of its characters repeated from earlier texts is a
# near-duplicate and is not independent evidence.
NEAR_DUPLICATE_PERCENT = 30

_SENTENCE_END_PATTERN = r"(?<=\p{L}{2}[.!?])\s+|\n"


def sample_texts(docs: DataFrame, labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` texts per label and drop near-duplicates.

    Returns ``doc_id``, ``toxic``, ``text`` and ``weight``, the number of labelled texts that each
    row represents. Sampling is done on the ids, so only the sampled texts are shuffled.
    """
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    doc_labels = matched_labels.groupBy("doc_id").agg(
        (F.max(col("toxic").cast("int")) > 0).alias("toxic")
    )
    sample = materialize(sample_per_label(doc_labels, "toxic", "doc_id", sample_size))
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sampled_texts = texts.join(broadcast_if_small(sample, row_bytes=32), "doc_id")
    by_id = sampled_texts.repartition(
        get_total_cores(docs.sparkSession), "doc_id"
    ).groupBy("doc_id", "toxic")
    weight = greatest(F.max("population") / sample_size, lit(1.0)).alias("weight")
    return _drop_near_duplicate_texts(
        materialize(by_id.agg(F.min("text").alias("text"), weight))
    )


def label_sentences(texts: DataFrame, max_cues: int) -> DataFrame:
    """Return every ``sentence`` that can be labelled, with a ``cue`` and ``witness`` if toxic.

    Cues are numbered by descending strength, with ties broken by hash. The witness is the window
    at the first occurrence of the sentence's strongest cue. Rare insults are significant only among
    texts that contain no common cue, so those texts are searched in a second pass.
    """
    common_cues = _find_cues(texts, np.zeros(0, np.int64), max_cues)
    cues = pa.array(
        np.append(
            common_cues, _find_cues(texts, common_cues, max_cues - len(common_cues))
        )
    )

    def find_cue_windows(sentences: pa.Array) -> dict:
        passages = Passages.of(sentences)
        sentence_ids, hashes, starts = passages.cues()
        cue_ids = pc.index_in(pa.array(hashes), cues)
        matches = pc.indices_nonzero(cue_ids.is_valid()).to_numpy()
        matches = matches[np.lexsort((starts[matches], cue_ids.drop_null().to_numpy()))]
        matched_ids, first_idx = np.unique(sentence_ids[matches], return_index=True)
        rows = pc.index_in(
            pa.array(range(len(sentences)), pa.int32()), pa.array(matched_ids)
        )
        windows = to_arrow_array(passages.windows(starts[matches[first_idx]]))
        return {
            "cue": cue_ids.take(matches[first_idx]).take(rows),
            "witness": windows.take(rows),
        }

    sentences = texts.select("toxic", _explode_sentences().alias("sentence"))
    cue_match = apply_text_udf(
        find_cue_windows, "cue int, witness binary", col("sentence")
    )
    return materialize(expand_struct(sentences, cue_match)).filter(
        "toxic = (cue IS NOT NULL)"
    )


def _explode_sentences() -> Column:
    return explode(split("text", _SENTENCE_END_PATTERN))


def _drop_near_duplicate_texts(texts: DataFrame) -> DataFrame:
    """A sentence belongs to the text with the smallest id. A text must own most of its own."""
    sentences = texts.select("doc_id", _explode_sentences().alias("sentence"))
    hashed = sentences.selectExpr(
        "doc_id", "xxhash64(sentence) AS hash", "length(sentence) AS size"
    )
    first_seen = hashed.groupBy("hash", "size").agg(F.min("doc_id").alias("doc_id"))
    required_sizes = hashed.distinct().withColumn(
        "size", col("size") * (100 - NEAR_DUPLICATE_PERCENT)
    )
    signed_sizes = first_seen.withColumn("size", col("size") * -100).unionByName(
        required_sizes
    )
    duplicates = (
        signed_sizes.groupBy("doc_id")
        .agg(F.sum("size").alias("lack"))
        .filter("lack > 0")
    )
    duplicate_ids = array_literal(
        [str(row.doc_id) for row in duplicates.collect()], "array<string>"
    )
    return texts.filter(~array_contains(duplicate_ids, col("doc_id").cast("string")))


def _find_cues(texts: DataFrame, known_cues: np.ndarray, limit: int) -> np.ndarray:
    """Return the hashes of the strongest cues among texts that contain none of ``known_cues``."""

    def count_cues(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in iter_chunk_slices(byte_lengths(batch["text"]), CHUNK_BYTES):
                yield _count_cues(batch[chunk], known_cues)

    limit_arrow_batch_size(texts.sparkSession)
    schema = "hash bigint, n_toxic double, n bigint, surplus double"
    sums = [F.sum(name).alias(name) for name in ("n_toxic", "n", "surplus")]
    n_partitions = get_total_cores(texts.sparkSession)
    by_hash = (
        map_batches(texts, count_cues, schema)
        .repartition(n_partitions, "hash")
        .groupBy("hash")
    )
    with cached(by_hash.agg(*sums).filter("n > 1")) as counts:
        histogram = counts.groupBy("n").agg(F.count("*"), F.sum("n_toxic")).toArrow()
        doc_freqs, candidate_counts, toxic_counts = (
            column.to_numpy() for column in histogram.columns
        )
        base_rate = float(toxic_counts.sum() / max(doc_freqs @ candidate_counts, 1))
        if not 0 < base_rate < 1:
            return known_cues[:0]
        # Multiple-testing correction (Tarone 1990): only candidates that occur in at least k texts
        # can occur in k toxic ones, so only those count as tests.
        n_tests = np.bincount(doc_freqs, candidate_counts)[::-1].cumsum()[::-1]
        threshold = log(
            array_literal(n_tests.tolist(), "array<double>")[col("n_toxic").cast("int")]
        )
        overrepresented = counts.filter(f"surplus > 0 AND n_toxic > n * {base_rate}D")
        cues = overrepresented.withColumn(
            "surprise", _chernoff_score(base_rate)
        ).filter(col("surprise") > threshold)
        top_cues = cues.orderBy(desc("surprise"), "hash").limit(limit).collect()
    return np.array([row["hash"] for row in top_cues], np.int64)


def _count_cues(texts: pa.RecordBatch, known_cues: np.ndarray) -> pa.RecordBatch:
    text_ids, hashes, _ = Passages.of(texts["text"]).cues()
    encoded = pa.array(hashes).dictionary_encode()
    candidates = encoded.dictionary.to_numpy()
    pair_keys = np.sort(
        encoded.indices.to_numpy().astype(np.int64) * len(texts) + text_ids
    )
    candidate_idx, text_idx = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(texts)
    )
    has_no_known_cue = ~np.isin(
        text_idx, text_idx[np.isin(candidates, known_cues)[candidate_idx]]
    )
    candidate_idx, text_idx = (
        candidate_idx[has_no_known_cue],
        text_idx[has_no_known_cue],
    )

    is_toxic = texts["toxic"].to_numpy(zero_copy_only=False)
    signed_weights = texts["weight"].to_numpy() * np.where(is_toxic, 1, -1)
    bin_weights = {
        "n_toxic": is_toxic[text_idx],
        "n": None,
        "surplus": signed_weights[text_idx],
    }
    counts = {
        name: np.bincount(candidate_idx, weights, len(candidates))
        for name, weights in bin_weights.items()
    }
    counts |= {name: counts[name].astype(np.float64) for name in ("n_toxic", "surplus")}
    return to_record_batch(hash=candidates, **counts).filter(counts["n"] > 0)


def _chernoff_score(base_rate: float) -> Column:
    """Return the negative log of the Chernoff bound on P(Binomial(n, base_rate) >= n_toxic)."""
    outcomes = [("n_toxic", base_rate), ("(n - n_toxic)", 1 - base_rate)]
    return sum(
        expr(f"{count} * ln(greatest({count}, 1) / n / {prob}D)")
        for count, prob in outcomes
    )
