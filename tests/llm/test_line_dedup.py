import hashlib
import random
from collections import Counter

import pytest

from lumaframe.llm import columns, jobs
from lumaframe.llm.line_dedup import drop_repeated_lines
from tests.llm.support import (
    CLASHING_NAMES,
    EDGE_CASE_DOCUMENTS,
    bag,
    documents,
    lower_a_to_z,
)
from tests.support.tables import read_rows, sql_settings

RESULT_COLUMNS = ["doc_id", "n_lines", "n_dropped", "kept_text"]


def reference_line_dedup(
    rows: list[tuple], min_documents: int, min_length: int
) -> Counter:
    def normalize(line: str) -> str:
        return lower_a_to_z(line).strip(" \t\n\v\f\r")

    doc_ids_by_line = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line.setdefault(normalize(line), set()).update({doc_id} - {None})
    canonical_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents and len(line) >= min_length
    }
    result = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if canonical_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        result[
            doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)
        ] += 1
    return result


@pytest.mark.parametrize("by_broadcast", [True, False])
def test_matches_brute_force(spark, monkeypatch, by_broadcast):
    rng = random.Random(1)
    line_pool = [
        "Hot line",
        " hOT LINE\r",
        "\vhot line\f",
        "hot line\xa0",
        "ÉÉÉÉÉ",
        "ééééé",
        "🙂🙂🙂🙂",
        "",
    ]
    line_pool += [f"rare line {n}" for n in range(200)]
    weights = [400, 5, 5, 5, 5, 5, 5, 20] + [0.2] * 200
    rows = [
        (n, "\n".join(rng.choices(line_pool, weights, k=rng.randrange(9))))
        for n in range(900)
    ]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        rows[7],
        rows[7],
        (7, "hot line\nown"),
        (None, "x\nHOT LINE"),
    ]
    if not by_broadcast:
        monkeypatch.setattr(columns, "MAX_BROADCAST_BYTES", 0)
    with sql_settings(
        spark, autoBroadcastJoinThreshold="10m" if by_broadcast else "-1"
    ):
        result = drop_repeated_lines(
            documents(spark, rows), min_documents=3, min_length=5
        )
        assert bag(result, *RESULT_COLUMNS) == reference_line_dedup(rows, 3, 5)
    assert all(result.first()[name] == name for name in CLASHING_NAMES)


def test_repeats_within_a_document_count_once(spark):
    line = "x" * 40
    rows = [(n, f"{line}\n{line}\n{'y' * 39}") for n in range(4)]
    assert bag(drop_repeated_lines(documents(spark, rows * 2)), "n_dropped") == {
        (0,): 8
    }
    result_at_threshold = drop_repeated_lines(
        documents(spark, [*rows, (-1, f"{line}\n{'y' * 39}")])
    )
    assert dict(bag(result_at_threshold, "doc_id", "n_dropped").keys()) == {
        -1: 1,
        0: 2,
        1: 2,
        2: 2,
        3: 0,
    }


def test_handles_document_with_many_lines(spark):
    rows = [(0, "shared\nown\n" * 50_000), (1, "shared")]
    result = drop_repeated_lines(documents(spark, rows), min_documents=2, min_length=5)
    assert bag(result, *RESULT_COLUMNS) == reference_line_dedup(rows, 2, 5)


def test_job_counts_and_digests_match_reference_on_sample_documents(spark, small):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small, "documents")]
    expected = Counter(
        (*counts, hashlib.sha256(kept_text.encode()).hexdigest())
        for *counts, kept_text in reference_line_dedup(rows, 5, 40).elements()
    )
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert bag(jobs.dedup_lines(spark, small)) == expected


def test_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()
