import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import length

from lumaframe.llm.columns import ascii_lower
from lumaframe.llm.exact_dedup import find_exact_duplicates
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    bag,
    documents,
    lower_a_to_z,
    get_executed_plan,
)
from tests.support.tables import sql_settings

ROWS = [
    (1, "Same"),
    (5, "sAME"),
    (3, "same"),
    (2, "same "),
    (7, "Éa"),
    (8, "éa"),
    (9, "ÉA"),
]
ROWS += [(None, "same"), *EDGE_CASE_DOCUMENTS]


def reference_exact_dedup(rows: list[tuple], select_id, normalize) -> Counter:
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(normalize(text), []).append(doc_id)
    result = Counter()
    for content, ids in groups.items():
        canonical_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(content.encode()).hexdigest()
        result.update(
            (doc_id, canonical_id, len(ids), doc_id == canonical_id, digest)
            for doc_id in ids
        )
    return result


def test_defaults_compare_raw_text_and_keep_smallest_id(spark):
    result = find_exact_duplicates(documents(spark, ROWS))
    assert bag(result) == reference_exact_dedup(ROWS, min, lambda text: text or "")


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    def weak_hash(text):
        return length(text)

    result = find_exact_duplicates(
        documents(spark, ROWS), "largest", ascii_lower, weak_hash
    )
    assert bag(result) == reference_exact_dedup(ROWS, max, lower_a_to_z)


def test_skewed_duplicate_group_is_salted(spark):
    rows = [(n, "Hot" if n % 3 == 0 else f"text {n // 2}") for n in range(6_000)]
    with sql_settings(spark, autoBroadcastJoinThreshold="-1"):
        result = find_exact_duplicates(documents(spark, rows), "largest", ascii_lower)
        assert "_salt" in get_executed_plan(
            result
        ) and "Python" not in get_executed_plan(result)
        assert bag(result) == reference_exact_dedup(rows, max, lower_a_to_z)


def test_empty_input_and_invalid_keep_option(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="keep must be"):
        find_exact_duplicates(documents(spark, []), keep="first")
