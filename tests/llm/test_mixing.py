import itertools
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumaframe.llm import jobs
from lumaframe.llm.apportionment import capped_shares, sainte_lague
from lumaframe.llm.mixing import mix_sources, list_sources
from tests.llm.support import EDGE_CASE_DOCUMENTS, bag, documents, random_text
from tests.support.tables import read_rows, collect_rows

WEIGHTS = {"hot": 2, "books": 5, "tiny": 4, "blank": 3, None: 1.5, "absent": 9}
SETTINGS = {"budget": 12_000, "block_tokens": 16, "min_blocks": 1, "shard_blocks": 50}


def reference_apportionment(weights: list[int], total: int) -> list[int]:
    allocations = [0] * len(weights)
    for _ in range(total if any(weights) else 0):
        quotients = [
            Fraction(weight, 2 * allocated + 1)
            for weight, allocated in zip(weights, allocations)
        ]
        allocations[quotients.index(max(quotients))] += 1
    return allocations


def reference_capped_allocation(total: int, weights: dict, caps: dict) -> dict:
    """Allocate ``total`` by weight, capping shares and redistributing the excess until none exceeds its cap."""
    shares = dict.fromkeys(weights, 0)
    uncapped = {name for name in weights if weights[name]}
    while uncapped:
        remaining = total - sum(shares[name] for name in weights.keys() - uncapped)
        unit = remaining / sum(Fraction(weights[name]) for name in uncapped)
        shares |= {
            name: min(caps[name], unit * Fraction(weights[name])) for name in uncapped
        }
        if not (
            over_cap := {
                name for name in uncapped if unit * Fraction(weights[name]) > caps[name]
            }
        ):
            break
        uncapped -= over_cap
    return shares


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(4)
    sources = (
        ["hot"] * 150 + ["books"] * 90 + ["tiny"] * 2 + [None] * 60 + ["unwanted"] * 20
    )
    generated_rows = [
        (n, random_text(rng, rng.randint(1, 70)), source)
        for n, source in enumerate(sources)
    ]
    return [*generated_rows, (500, " ", "blank"), (501, None, "books")]


@given(st.lists(st.integers(0, 12), max_size=7), st.integers(0, 60))
@settings(max_examples=500, deadline=None, database=None)
def test_sainte_lague_allocates_by_highest_quotient(weights, total):
    assert sainte_lague(weights, total) == reference_apportionment(weights, total)
    assert sainte_lague(weights, sum(weights) * 10**15) == [
        weight * 10**15 for weight in weights
    ]


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 40)), max_size=7),
    st.integers(0, 150),
)
@settings(max_examples=300, deadline=None, database=None)
def test_capped_shares_redistributes_excess(weight_cap_pairs, total):
    weights, caps = ([pair[field] for pair in weight_cap_pairs] for field in (0, 1))
    expected = reference_capped_allocation(
        total, dict(enumerate(weights)), dict(enumerate(caps))
    )
    assert capped_shares(total, weights, caps) == list(expected.values())


def test_pieces_fill_shard_quotas_evenly_and_sum_to_targets(spark, rows):
    mixture = mix_sources(documents(spark, rows, "source string"), WEIGHTS, **SETTINGS)
    pieces = collect_rows(mixture.pieces)
    report = collect_rows(mixture.documents, "doc_id")
    token_counts, block_sizes = Counter(), Counter()
    for piece in pieces:
        token_counts.update(
            (piece["doc_id"], piece["start"] + n) for n in range(piece["length"])
        )
        block_sizes[piece["shard"], piece["source"], piece["turn"]] += piece["length"]

    counts_by_source = defaultdict(list)
    for (doc_id, text, source), row in zip(rows, report, strict=True):
        counts = [token_counts.pop((doc_id, n), 0) for n in range(count_words(text))]
        assert (row["size"], row["taken"]) == (len(counts), sum(counts))
        counts_by_source[source] += counts
    assert not token_counts

    weights = {source: WEIGHTS.get(source, 0) for source in counts_by_source}
    targets = reference_capped_allocation(
        12_000, weights, {name: 3 * len(counts_by_source[name]) for name in weights}
    )
    assert {row["source"]: row["target"] for row in report} == pytest.approx(targets)
    assert all(
        abs(sum(counts_by_source[name]) - targets[name]) < 4 * 16 for name in targets
    )
    repeats = {name: set(counts) for name, counts in counts_by_source.items() if counts}
    assert repeats == {
        "hot": {0, 1},
        "books": {2, 3},
        "tiny": {3},
        None: {0, 1},
        "unwanted": {0},
    }

    # Only a source's last block can be partial, and it is sampled at most once per epoch.
    assert max(block_sizes.values()) == 16
    assert (
        max(
            Counter(
                source for (_, source, _), n in block_sizes.items() if n < 16
            ).values()
        )
        <= 3
    )
    quotas = {(shard, source): n for shard, source, n in mixture.quotas.collect()}
    assert quotas == Counter((shard, source) for shard, source, _ in block_sizes)
    block_counts = Counter(source for _, source, _ in block_sizes)
    for shard in range(len(block_sizes) // 50):
        shard_quotas = {
            source: quotas.get((shard, source), 0) for source in block_counts
        }
        assert sum(shard_quotas.values()) == 50
        assert all(
            abs(shard_quotas[source] - 50 * block_counts[source] / len(block_sizes)) < 2
            for source in block_counts
        )


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark, rows):
    docs = documents(spark, rows, "source string")
    baseline = bag(mix_sources(docs, WEIGHTS, **SETTINGS).pieces)
    reordered_docs = documents(spark, rows[::-1], "source string").repartition(7)
    assert bag(mix_sources(reordered_docs, WEIGHTS, **SETTINGS).pieces) == baseline
    assert bag(mix_sources(docs, WEIGHTS, seed=1, **SETTINGS).pieces) != baseline


def test_edge_case_rows_are_treated_as_separate_documents(spark):
    rows = [(*row, "é" if row[0] == 9006 else "Z") for row in EDGE_CASE_DOCUMENTS] + [
        (1, "a b", None)
    ]
    docs = documents(spark, rows, "source string")
    assert list_sources(docs) == ["Z", "é", None]
    mixture = mix_sources(
        docs, dict.fromkeys(list_sources(docs), 1), 10**9, max_epochs=2
    )
    expected = Counter(
        (n, count_words(text), 2 * count_words(text)) for n, text, _ in rows
    )
    assert bag(mixture.documents, "doc_id", "size", "taken") == expected


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, "", None)]])
def test_samples_nothing_when_input_has_no_words(spark, rows):
    mixture = mix_sources(documents(spark, rows, "source string"), {"a": 1, None: 1})
    assert bag(mixture.documents) == Counter(
        (n, source, 0, 0, 0.0, 0) for n, _, source in rows
    )
    assert mixture.pieces.isEmpty() and mixture.quotas.isEmpty()


def test_job_meets_every_source_target(spark, small):
    docs = {row["doc_id"]: row for row in read_rows(small, "documents")}
    sizes, sampled_by_source = Counter(), Counter()
    for doc in docs.values():
        sizes[doc["source"]] += count_words(doc["text"])
    weights = dict(zip(sorted(sizes), itertools.cycle([5, 2, 1])))
    targets = reference_capped_allocation(
        sizes.total(), weights, {name: 3 * size for name, size in sizes.items()}
    )

    for doc_id, *stats, n_sampled in jobs.mix_documents(spark, small).collect():
        doc = docs.pop(doc_id)
        source = doc["source"]
        assert stats == [
            count_words(doc["text"]),
            sizes[source],
            float(targets[source]),
        ]
        assert 0 <= n_sampled <= 3 * stats[0]
        sampled_by_source[source] += n_sampled
    assert not docs and sampled_by_source == pytest.approx(targets, rel=0.002)
