import itertools
import random
from collections import Counter

import numpy as np
import pytest

from lumaframe.llm import jaccard, jobs
from lumaframe.llm.components import connected_components
from lumaframe.llm.divide_skip import InvertedIndex, merge_skip
from lumaframe.llm.jaccard import drop_near_duplicates, jaccard_join
from lumaframe.llm.words import sizes_to_offsets
from lumaframe.runtime import get_shared_folder
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    bag,
    documents,
    random_text,
)
from tests.support.tables import read_rows, sql_settings

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def brute_force_components(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> Counter:
    shingles = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles.append(
            {b" ".join(words[start : start + shingle_size]) for start in starts}
        )
    components = [{n} for n in range(len(rows))]
    link_counts = Counter()
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts.update([a, b])
            if components[a] is not components[b]:
                for member in (merged := components[a] | components[b]):
                    components[member] = merged
    component_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (row[0], len(shingles[n]), component_ids[n], link_counts[n])
        for n, row in enumerate(rows)
    )


def make_corpus() -> list[tuple]:
    """Build a corpus that exercises the similarity join.

    It contains dense clusters, a chain of overlapping texts, templates, heavily
    duplicated documents and passages, texts with a tiny vocabulary, and edge cases.
    """
    rng = random.Random(3)

    def perturb(text: str) -> str:
        words = text.split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = random_text(rng, 1, 30)
        return " ".join(words)

    base = random_text(rng, 100)
    passage = random_text(rng, 50)
    chain = random_text(rng, 220).split()
    texts = [perturb(base) for _ in range(150)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 120, 4)]
    texts += [f"{passage} {random_text(rng, rng.randrange(12))}" for _ in range(100)]
    texts += [f"{' '.join(chain[:size])} no{n}" for size in (8, 60) for n in range(20)]
    texts += [
        " ".join(chain[:20]),
        *[f"{' '.join(chain[:20])} no{n // 2}" for n in range(6)],
    ]
    texts += [random_text(rng, rng.randrange(1, 30), 2) for _ in range(80)]
    texts += [base.upper().replace(" ", "\t\n")] * 200 + [
        LONG_TEXT[50:],
        "ONE",
        "one\xa0",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_DOCUMENTS, (None, base)]


@pytest.mark.parametrize(
    ("width", "percent", "limits"),
    [
        (3, 90, {"shard_bytes": 20_000, "block_shingles": 3_000}),
        (5, 80, {}),
        (1, 100, {}),
    ],
)
def test_matches_brute_force(spark, width, percent, limits):
    rows = make_corpus()
    with sql_settings(spark, autoBroadcastJoinThreshold="-1" if limits else "10m"):
        result = jaccard_join(documents(spark, rows), width, percent / 100, **limits)
        assert bag(result, *RESULT_COLUMNS) == brute_force_components(
            rows, width, percent
        )


@pytest.fixture
def seats(monkeypatch) -> list[int]:
    """Record how many text rows each ``_search`` call sends to its comparison tasks."""
    counts, original_search = [], jaccard._search

    def search_spy(candidates_df, *args):
        counts.append(candidates_df.count())
        return original_search(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_search", search_spy)
    return counts


def test_dense_clusters_skip_internal_comparisons_without_losing_links(spark, seats):
    """Add two dense clusters bridged by one text, plus a disconnected third, to the standard corpus."""
    rng = random.Random(6)
    words = random_text(rng, 160).split()
    affixes = [f"end{n}" for n in range(18)]
    texts = [
        " ".join([first, *words[start : start + 100], last])
        for start in (0, 16, 36)
        for first, last in itertools.product(affixes, repeat=2)
    ]
    rows = make_corpus() + list(
        enumerate([*texts, " ".join(words[8:108])], start=20_000)
    )
    expected = Counter(
        (*row[:3], row[3] > 0) for row in brute_force_components(rows, 5, 80).elements()
    )
    assert len({row[2] for row in expected if row[0] in range(20_000, 30_000)}) == 2

    result = jaccard_join(
        documents(spark, rows), block_shingles=1_000, count_links=False
    )
    assert bag(result, *RESULT_COLUMNS[:3], "is_linked") == expected
    # A cluster spans 32 blocks. Comparing all block pairs would replicate each text 32 times.
    assert len(seats) == 2 and sum(seats) < 8 * len(texts)


@pytest.mark.parametrize("with_template", [False, True])
def test_below_threshold_variants_are_not_compared_pairwise(
    spark, seats, with_template
):
    """Use variants that match their template but not each other, with no two equivalent."""
    rng = random.Random(7)
    template = random_text(rng, 100)
    affixes = [
        " ".join(f"aside{n}word{k}" for k in range(9 + n % 4)) for n in range(401)
    ]
    texts = [
        f"{prefix} {template} {suffix}"
        for prefix, suffix in itertools.pairwise(affixes)
    ]
    rows = list(enumerate(texts + [template] * with_template))
    expected = brute_force_components(rows, 5, 80)
    assert sum(n_links for *_, n_links in expected) == 2 * len(texts) * with_template

    assert (
        bag(jaccard_join(documents(spark, rows), block_shingles=1_000), *RESULT_COLUMNS)
        == expected
    )
    # The variants span 47 blocks. Comparing all block pairs would replicate each text 47 times.
    assert sum(seats) < 6 * len(texts)


def test_job_matches_brute_force_on_sample_documents(spark, tiny):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(tiny, "documents")]
    expected = brute_force_components(rows, 3, 90)
    assert bag(jobs.link_near_duplicates(spark, tiny, count_links=True)) == expected
    expected_without_counts = Counter(
        (*row, n_links > 0) for *row, n_links in expected.elements()
    )
    assert bag(jobs.link_near_duplicates(spark, tiny)) == expected_without_counts


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    words = random_text(random.Random(4), 14).split()
    at_threshold = " ".join(words[:12])
    below_threshold = " ".join(words[3:])
    expected_rows = [
        (1, at_threshold),
        (3, below_threshold),
        (4, ""),
        (5, ""),
        (6, None),
        (7, "twice"),
        (8, "alone"),
    ]
    duplicate_rows = [
        (2, " ".join(words)),
        (None, at_threshold),
        (7, "twice"),
        (8, "Twice"),
    ]
    docs = documents(spark, expected_rows + duplicate_rows)
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert bag(result, "doc_id", "text") == Counter(expected_rows)


def test_empty_input_and_invalid_threshold(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(spark, []), threshold=0)


@pytest.mark.parametrize("seed", range(5))
def test_index_search_and_merge_skip_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    token_sets = [
        np.unique(rng.zipf(1.3, rng.integers(1, 40)) + n // 50) for n in range(400)
    ]
    offsets = sizes_to_offsets([len(tokens) for tokens in token_sets])
    index = InvertedIndex(np.concatenate(token_sets), offsets)
    for query in token_sets[::7]:
        min_overlap, id_limit = int(rng.integers(1, len(query) + 1)), int(
            rng.integers(0, 401)
        )
        counts = [
            (n, len(np.intersect1d(query, tokens)))
            for n, tokens in enumerate(token_sets[:id_limit])
        ]
        expected = [(n, count) for n, count in counts if count >= min_overlap]
        assert list(zip(*index.search(query, min_overlap, id_limit))) == expected

    values = np.concatenate(token_sets).tolist()
    merged = dict(merge_skip(values, itertools.pairwise(offsets.tolist()), need=5))
    frequent = {value: n for value, n in Counter(values).items() if n >= 5}
    assert {value: len(positions) for value, positions in merged.items()} == frequent


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(5).sample(range(100), 100)
    edges = [
        *itertools.pairwise(path),
        *[(999, n) for n in range(200, 260)],
        (5000, 5000),
    ]
    n_stored_before = len(get_shared_folder(spark).names())
    labels = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 260), 999], 200
    )
    assert sorted(labels.collect()) == sorted(expected.items())
    assert len(get_shared_folder(spark).names()) == n_stored_before + 1
