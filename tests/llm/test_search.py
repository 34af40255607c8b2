import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lumaframe.llm import signatures
from lumaframe.llm.search import Bm25, Queries, TopKCollector, SignatureIndex
from lumaframe.llm.signatures import LEVELS, SignatureBlock
from lumaframe.llm.words import ASCII_SYMBOLS, split_words, hash_words
from lumaframe.location import Location
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    bag,
    documents,
    lower_a_to_z,
    with_clashing_columns,
)

EDGE_CASE_ITEMS = [
    (100, None),
    (101, ""),
    (102, "unheard-of"),
    (103, "ÄPFEL äpfel 日本語"),
    (104, LONG_TEXT),
    (105, "Word, word: ID!"),
    (105, "Word, word: ID!"),
    (105, "one"),
    (None, "the id"),
]


def random_skewed_text(rng: random.Random, n_words: int) -> str:
    return " ".join(f"w{int(5_000 ** rng.random())}" for _ in range(n_words))


def term_counts(text: str | None) -> Counter:
    return Counter(re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower_a_to_z(text)))


def reference_bm25_scores(
    texts: list[str | None], query: str | None, b: int = 75
) -> list[int]:
    docs = [term_counts(text) for text in texts]
    n_docs = sum(map(bool, docs))
    n_terms = sum(doc.total() for doc in docs)
    doc_freqs = Counter(term for doc in docs for term in doc)
    query_counts = term_counts(query)

    def score(doc: Counter) -> int:
        norm = 100 - b + b * doc.total() * n_docs // n_terms
        return sum(
            query_counts[term]
            * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * doc[term] // (1000 * doc[term] + 12 * norm))
            for term in query_counts.keys() & doc.keys()
        )

    return [score(doc) for doc in docs]


def brute_force_search(rows: list[tuple], items: list[tuple], top: int) -> Counter:
    expected = Counter()
    for item_id, query in set(items):
        scores = reference_bm25_scores([text for _, text in rows], query)
        hits = [
            (doc_id, score) for (doc_id, _), score in zip(rows, scores) if score > 0
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        expected.update((item_id, rank, *hit) for rank, hit in enumerate(hits[:top], 1))
    return expected


def create_items_df(spark, rows: list[tuple]):
    return with_clashing_columns(
        spark.createDataFrame(rows, "item_id bigint, text string")
    )


def build_signature_block(texts: list[str], first_id: int = 0) -> SignatureBlock:
    ids = pa.array(range(first_id, first_id + len(texts)))
    block = SignatureBlock.of(ids, split_words(pa.array(texts), ASCII_SYMBOLS))
    return SignatureBlock.from_row(block.to_row().to_struct_array()[0])


def build_ranking(
    texts: list[str], queries: list[str], top: int
) -> tuple[TopKCollector, Bm25]:
    doc_freqs = Counter(term for text in texts for term in term_counts(text))
    idf = {
        t: int(1000 * math.log((len(texts) + 1) / (n + 0.5)))
        for t, n in doc_freqs.items()
    }
    term_weights = [
        {"query": query_index, "term": term, "weight": count * idf.get(term, 1)}
        for query_index, query in enumerate(queries)
        for term, count in term_counts(query).items()
    ]
    bm25 = Bm25(len(texts), sum(term_counts(text).total() for text in texts), 12, 75)
    return (
        TopKCollector(Queries.of(pa.Table.from_pylist(term_weights)), bm25, top),
        bm25,
    )


def test_single_and_multi_pass_search_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    rows = [(n, random_skewed_text(rng, rng.randint(1, 150))) for n in range(300)]
    # A third of the rows have duplicate text, so tied scores span the top-k cutoff for some queries.
    rows += [(1_000 - n, rows[0][1]) for n in range(150)] + [
        (None, rows[1][1]),
        *EDGE_CASE_DOCUMENTS,
    ]
    rng.shuffle(rows)
    items = [(n, random_skewed_text(rng, 1 + 3 * n)) for n in range(8)]
    items += [(50, dict(rows)[0]), (51, dict(rows)[1]), *EDGE_CASE_ITEMS]
    index = SignatureIndex.build(
        documents(spark, rows), Location.resolve(spark, tmp_path)
    )
    assert bag(index.search(create_items_df(spark, items))) == brute_force_search(
        rows, items, 20
    )

    reloaded = SignatureIndex.load(spark, str(tmp_path))
    multi_pass_df = reloaded.search(
        create_items_df(spark, items), top=3, pass_bytes=60_000
    )
    assert bag(multi_pass_df) == brute_force_search(rows, items, 3)


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a")]), ([(1, None), (2, "...")], [(1, "a")]), ([(1, "a")], [])],
)
def test_search_returns_no_rows_without_terms_or_items(spark, tmp_path, rows, items):
    index = SignatureIndex.build(
        documents(spark, rows), Location.resolve(spark, tmp_path)
    )
    assert index.search(create_items_df(spark, items)).collect() == []


def test_signatures_have_no_false_negatives_and_few_false_positives():
    rng = random.Random(2)
    texts = [random_skewed_text(rng, int(2_000 ** rng.random())) for _ in range(200)]
    block = build_signature_block(texts)
    terms = [f"w{n}" for n in range(1, 600)]
    docs = [term_counts(texts[n]) for n in block.doc_ids.to_pylist()]
    counts = np.array([[doc[term] for doc in docs] for term in terms])
    for level, matches in zip(LEVELS, block.may_reach(hash_words(pa.array(terms)))):
        assert matches[counts >= level].all() and matches[counts < level].mean() < 0.02


@pytest.mark.parametrize(("bits_per_key", "most_rescored"), [(10, 0.1), (1, 1)])
def test_upper_bounds_hold_and_prune_most_documents_unless_filters_are_saturated(
    monkeypatch, bits_per_key, most_rescored
):
    monkeypatch.setattr(signatures, "BITS_PER_KEY", bits_per_key)
    rng = random.Random(3)
    texts = [random_skewed_text(rng, rng.randint(5, 200)) for _ in range(1_200)]
    queries = [random_skewed_text(rng, 25) for _ in range(6)]
    scores = np.array([reference_bm25_scores(texts, query) for query in queries])
    collector, bm25 = build_ranking(texts, queries, top=5)
    for start in range(0, len(texts), 400):
        block = build_signature_block(texts[start : start + 400], start)
        bounds = collector.upper_bounds(block, slice(0, 6), bm25.damping(block.lengths))
        assert (bounds >= scores[:, block.doc_ids.to_numpy()]).all()
        collector.add(block)
    expected_ids = np.argsort(-scores, kind="stable")[:, :5]
    assert collector.hits()["doc_id"].to_pylist() == expected_ids.ravel().tolist()
    assert collector.n_rescored <= most_rescored * scores.size
