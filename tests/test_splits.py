import math
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from lumaframe.cli import JOBS
from lumaframe.functions.random import KeyedRandom
from lumaframe.operators.splits import allocate_quotas, exact_sample
from lumaframe.plans import splits
from tests.support import naive
from tests.support.tables import assert_same_rows, read_rows, collect_rows, write_part


def labels_by_id(source: str) -> dict[int, int]:
    return {
        record["record_id"]: record["label"]
        for record in naive.trainable_records(source)
    }


def group_rows_by(rows: list[dict], column: str) -> dict[int, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def test_allocate_quotas_uses_largest_remainder():
    assert allocate_quotas({0: 5, 1: 5, 2: 5}, 2) == {0: 1, 1: 1, 2: 0}
    assert allocate_quotas({3: 14, 7: 17}, 4) == {3: 2, 7: 2}
    assert allocate_quotas({0: 10**12, 1: 1}, 10**11 + 1) == {0: 10**11 + 1, 1: 0}


def test_stratified_holdout_meets_every_quota(spark, source):
    labels = labels_by_id(source)
    rows = collect_rows(splits.split_stratified(spark, source))
    assert (
        len(rows) == len(labels)
        and {row["record_id"]: row["label"] for row in rows} == labels
    )
    class_sizes = Counter(labels.values())
    holdout_size = math.ceil(len(labels) / 10)
    quotas = {
        label: holdout_size * size // len(labels) for label, size in class_sizes.items()
    }
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(holdout_size * class_sizes[label] % len(labels)), label),
    )
    for label in by_remainder[: holdout_size - sum(quotas.values())]:
        quotas[label] += 1
    for label, class_rows in group_rows_by(rows, "label").items():
        assert {(row["class_size"], row["class_quota"]) for row in class_rows} == {
            (class_sizes[label], quotas[label])
        }
        assert sum(row["role"] == "holdout" for row in class_rows) == quotas[label]


def test_random_holdout_has_exact_size(spark, source):
    rows = collect_rows(splits.split_random_holdout(spark, source))
    holdout_size = math.ceil(len(labels_by_id(source)) / 10)
    assert Counter(row["role"] for row in rows) == {
        "holdout": holdout_size,
        "fit": len(labels_by_id(source)) - holdout_size,
    }
    assert {row["holdout_size"] for row in rows} == {holdout_size}


def test_sample_is_exact_and_uniform_with_many_rows_per_bucket(spark):
    df = spark.range(200_001).selectExpr(
        "id", "int(if(id % 3 = 0, 9, id % 2)) AS label"
    )
    sample = exact_sample(
        df, KeyedRandom(1, ["id"]), Fraction(1, 3), stratify_by="label"
    )
    sampled_df = df.filter(sample.chosen)
    assert dict(sampled_df.groupBy("label").count().collect()) == {
        0: 22223,
        1: 22222,
        9: 22222,
    }
    assert sampled_df.selectExpr("avg(id)").first()[0] == pytest.approx(
        100_000, rel=0.01
    )


def test_each_batch_assigns_ninety_percent_to_training(spark, source):
    rows = collect_rows(splits.split_within_batches(spark, source), "record_id")
    assert [(r["record_id"], r["batch_no"], r["slot"]) for r in rows] == [
        (record_id, *divmod(pos, 100))
        for pos, record_id in enumerate(labels_by_id(source))
    ]
    for batch in group_rows_by(rows, "batch_no").values():
        fit_size = 9 * len(batch) // 10
        expected_roles = ["fit"] * fit_size + ["holdout"] * (len(batch) - fit_size)
        random_roles = [row["random_role"] for row in batch]
        assert (
            [row["ordered_role"] for row in batch]
            == sorted(random_roles)
            == expected_roles
            != random_roles
        )


def test_minibatches_contain_distinct_records(spark, source):
    labels = labels_by_id(source)
    batches_by_step = group_rows_by(
        collect_rows(splits.sample_minibatches(spark, source), "step", "slot"), "step"
    )
    assert list(batches_by_step) == list(range(math.ceil(len(labels) / 10)))
    for batch in batches_by_step.values():
        assert [row["slot"] for row in batch] == list(range(min(100, len(labels))))
        assert len({row["record_id"] for row in batch}) == len(batch)
        assert all(labels[row["record_id"]] == row["label"] for row in batch)
    samples = [
        tuple(row["record_id"] for row in batch) for batch in batches_by_step.values()
    ]
    assert len(set(samples)) == len(samples) and set().union(*samples) == labels.keys()


def test_epochs_are_independent_permutations(spark, odd):
    labels = labels_by_id(odd)
    rows = collect_rows(splits.shuffle_epochs(spark, odd), "epoch", "record_id")
    assert [(r["epoch"], r["record_id"], r["label"]) for r in rows] == [
        (epoch, *record) for epoch in range(100) for record in labels.items()
    ]
    assert all(row["batch_no"] == row["pos"] // 50 for row in rows)
    positions = np.array([row["pos"] for row in rows]).reshape(100, -1)
    assert (np.sort(positions) == np.arange(len(labels))).all()
    correlations = np.corrcoef(np.vstack([positions, np.arange(len(labels))]))
    assert np.abs(correlations - np.eye(101)).max() < 0.35


@pytest.mark.parametrize(
    "job",
    [
        "split_stratified",
        "split_random_holdout",
        "split_within_batches",
        "sample_minibatches",
        "shuffle_epochs",
        "augment_shift_flip",
        "augment_rotate_flip",
        "dropout_input_pixels",
    ],
)
def test_random_jobs_depend_on_seed_but_not_row_order(spark, tiny, tmp_path, job):
    records = read_rows(tiny, "image_records")[::-1]
    for part in range(7):
        write_part(
            tmp_path / "image_records.parquet" / f"{part}.parquet",
            "image_records",
            records[part::7],
        )
    expected_df = JOBS[job](spark, tiny)
    assert_same_rows(JOBS[job](spark, tmp_path), collect_rows(expected_df))
    assert not JOBS[job](spark, tiny, seed=1).exceptAll(expected_df).isEmpty()
