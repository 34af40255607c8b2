import hashlib
import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumaframe.llm import jobs
from lumaframe.llm.decontamination import decontaminate
from lumaframe.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    bag,
    documents,
    lower_a_to_z,
    get_executed_plan,
    random_text,
    with_clashing_columns,
)
from tests.support.tables import read_rows

SYMBOL_LISTS = st.lists(st.integers(0, 2), max_size=14)


def create_benchmark_df(spark, items: list[tuple]):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_a_to_z(text))


def brute_force_decontaminate(
    rows: list[tuple], items: list[tuple], length: int, coverage: float
) -> Counter:
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        ngram_size = min(length, math.ceil(coverage * len(words)))
        for start in range(len(words) - ngram_size + 1 if words else 0):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    result = Counter()
    for doc_id, text in rows:
        words, matched_positions, matched_ids = split_words(text), set(), set()
        for ngram_size in set(map(len, ngram_index)):
            for start in range(len(words) - ngram_size + 1):
                if (ngram := tuple(words[start : start + ngram_size])) in ngram_index:
                    matched_positions.update(range(start, start + ngram_size))
                    matched_ids |= ngram_index[ngram] - {None}
        clean_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in matched_positions
        )
        result[
            doc_id,
            len(words),
            len(matched_positions),
            tuple(sorted(map(str, matched_ids))),
            clean_words,
        ] += 1
    return result


@given(
    st.lists(st.tuples(SYMBOL_LISTS, st.integers(1, 5)), max_size=4),
    st.lists(st.integers(0, 3)),
)
@settings(max_examples=500, deadline=None, database=None)
def test_automaton_finds_all_windows_and_longest_match(items, stream):
    def contains_slice(sequence: list[int], start: int, end: int) -> bool:
        return start >= 0 and bytes(stream[start:end]) in bytes(sequence)

    def get_longest_match_length(end: int) -> int:
        return max(
            n
            for n in range(15)
            for sequence, _ in items
            if contains_slice(sequence, end - n, end)
        )

    expected = {
        (end - window, end, get_longest_match_length(end), i)
        for end in range(len(stream) + 1)
        for i, (sequence, window) in enumerate(items)
        if contains_slice(sequence, end - window, end)
    }
    automaton = SuffixAutomaton.of(
        [item[0] for item in items], [item[1] for item in items]
    )
    assert {
        (*hit, i) for *hit, item_indices in automaton.hits(stream) for i in item_indices
    } == expected


@pytest.mark.parametrize(
    ("length", "coverage", "limits"),
    [(10, 1, (10**6, 1)), (10, 1, (300, 1)), (10, 1, (100, 4)), (7, 0.5, (10**6, 1))],
)
def test_matches_brute_force(spark, length, coverage, limits):
    rng = random.Random(6)
    items = [(n, random_text(rng, rng.randrange(6, 25), 3)) for n in range(12)]
    items += [
        (20, LONG_TEXT[-70:]),
        (21, "Äpfel, UND"),
        (22, None),
        (23, "?!"),
        (None, "largest"),
    ]
    items += [items[0], (0, "Word for word.")]
    rows = [(n, random_text(rng, rng.randrange(200), 3 + n % 2)) for n in range(150)]
    rows += [(200, "word for"), (201, "word"), *EDGE_CASE_DOCUMENTS]
    result = decontaminate(
        documents(spark, rows),
        create_benchmark_df(spark, items),
        length,
        coverage,
        *limits,
    )
    assert brute_force_decontaminate(rows, items, length, coverage) == Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            tuple(row.item_ids),
            tuple(split_words(row.clean_text)),
        )
        for row in result.collect()
    )


def test_removes_only_matched_spans_without_shuffle(spark):
    texts = [(1, "Café: WHAT is\ntwo-plus two? Four."), (2, "What is it?"), (3, None)]
    docs_df = documents(spark, texts)
    benchmark_df = create_benchmark_df(spark, [(7, "So what is two plus two")])
    result = decontaminate(docs_df, benchmark_df, min_length=3)
    assert (
        "Exchange" not in get_executed_plan(result)
        and get_executed_plan(result).count("ArrowEvalPython") == 1
    )
    assert result.columns[: len(docs_df.columns)] == docs_df.columns
    rows = sorted(result.collect())
    assert [row.clean_text for row in rows] == ["Café: ? Four.", "What is it?", None]
    assert [row.spans for row in rows] == [[(1, 6, 5, ["7"])], [], []]


def test_multiple_automata_are_built_on_executors_and_applied_in_one_pass(
    spark, monkeypatch
):
    words = random_text(random.Random(2), 400).split()
    items = [(n, " ".join(words[n : n + 12])) for n in range(0, 380, 7)]
    docs_df = documents(
        spark, [(1, " ".join(words[5:300])), (2, " ".join(words[::-1]))]
    )
    single_automaton_rows = sorted(
        decontaminate(docs_df, create_benchmark_df(spark, items)).collect()
    )

    monkeypatch.setattr(
        SuffixAutomaton, "of", lambda *_: pytest.fail("built outside a task")
    )
    multi_automaton_df = decontaminate(
        docs_df, create_benchmark_df(spark, items), automaton_bytes=300
    )
    assert (
        "Exchange" not in get_executed_plan(multi_automaton_df)
        and get_executed_plan(multi_automaton_df).count("ArrowEvalPython") == 1
    )
    assert sorted(multi_automaton_df.collect()) == single_automaton_rows
    assert [len(row.spans) for row in single_automaton_rows] == [1, 0]


def test_overlap_job_and_digests_match_brute_force_on_sample_data(spark, small):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small, "documents")]
    items = [(row["item_id"], row["text"]) for row in read_rows(small, "benchmark")]
    expected = Counter(
        (
            *counts,
            len(matched_ids),
            hashlib.sha256(",".join(matched_ids).encode()).hexdigest(),
            counts[2] > 0,
        )
        for *counts, matched_ids, _ in brute_force_decontaminate(
            rows, items, 10, 1
        ).elements()
    )
    assert any(contaminated for *_, contaminated in expected)
    assert bag(jobs.find_benchmark_overlap(spark, small)) == expected


def test_handles_empty_documents_or_benchmark(spark):
    assert decontaminate(
        documents(spark, []), create_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    row = decontaminate(
        documents(spark, [(1, "a b")]), create_benchmark_df(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids) == (2, 0, [])
    punctuation_only_df = create_benchmark_df(spark, [(1, "?")])
    assert (
        decontaminate(documents(spark, [(1, "a b")]), punctuation_only_df).first()
        == row
    )
