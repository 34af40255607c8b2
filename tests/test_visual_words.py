import math
from collections import Counter

import numpy as np
import pytest

from lumaframe.operators import classifiers
from lumaframe.operators.codebook import Codebook
from lumaframe.operators.kernel_svm import fit_kernel_svm
from lumaframe.plans import visual_words
from tests.support import naive
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_rows,
    is_close,
    write_tables,
)

CLASSIFIERS = [
    (visual_words.fit_logistic_on_words, 0.4, 0.7),
    (visual_words.fit_kernel_svm_on_words, 0.3, 0.65),
    (visual_words.fit_linear_svm_on_words, 0.35, 0.65),
    (visual_words.fit_forest_on_words, 0.2, 0.45),
    (visual_words.fit_boosted_stumps_on_words, 0.35, 0.65),
]


def accuracy(rows: list[dict]) -> float:
    return np.mean(
        [row["prediction"] == row["label"] for row in rows if row["label"] in range(10)]
    )


def assert_usage_stats_match(words: list[dict], descriptors: np.ndarray) -> None:
    assignments, sq_distances = naive.nearest(
        descriptors, np.array([word["center"] for word in words])
    )
    assert [word["word"] for word in words] == list(range(len(words)))
    cluster_sizes = np.bincount(assignments, minlength=len(words))
    assert [word["members"] for word in words] == cluster_sizes.tolist()
    assert is_close(
        [word["cost"] for word in words],
        np.bincount(assignments, sq_distances, len(words)),
        1e-6,
    )


def test_fitted_codebook_has_low_cost_and_can_be_loaded(spark, small, tmp_path):
    words = collect_rows(
        visual_words.fit_visual_codebook(spark, small, tmp_path), "word"
    )
    descriptors = naive.valid_descriptors(small, "train")
    assert len(words) == 100
    assert_usage_stats_match(words, descriptors)
    total_sum_of_squares = descriptors.var(axis=0).sum() * len(descriptors)
    assert sum(word["cost"] for word in words) <= 0.42 * total_sum_of_squares
    assert Codebook.load(spark, str(tmp_path)).centres.tolist() == [
        word["center"] for word in words
    ]


def test_refinement_matches_reference_lloyd_iterations(spark, source, tmp_path):
    descriptors = naive.valid_descriptors(source, "train")
    centroids = naive.checkpoints(source, "dictionary")[-1]["layers"][0]["weights"]
    for _ in range(10):
        assignments, _ = naive.nearest(descriptors, centroids)
        for word in set(assignments):
            centroids[word] = descriptors[assignments == word].mean(axis=0)
    words = collect_rows(
        visual_words.refine_visual_codebook(spark, source, tmp_path), "word"
    )
    assert is_close([word["center"] for word in words], centroids)
    assert_usage_stats_match(words, descriptors)
    assert len(naive.checkpoints(tmp_path, "dictionary")) == 2


def test_codebook_size_is_capped_by_distinct_descriptors(spark):
    descriptors_df = spark.createDataFrame(
        [([[1.0, 1.0], [5.0, 0.1]],)] * 9 + [(None,)], "features array<array<double>>"
    )
    codebook = Codebook.fit(descriptors_df, length=2, words=10)
    assert is_close(sorted(codebook.centres.tolist()), [[1.0, 1.0], [5.0, 0.1]])
    assert codebook.members.tolist() == [9, 9]


def test_pooling_with_tie_matches_hand_computed_values(spark):
    codebook = Codebook(np.array([[0.0, 0], [10, 0], [0, 50]]))
    descriptors_df = spark.createDataFrame(
        [([[3.0, 4.0], [5.0, 0.0], [10.0, 2.0]],)], "features array<array<double>>"
    )
    assert tuple(descriptors_df.select(codebook.bags()).first()[0]) == (
        [2, 1, 0],
        [5, 2, 0],
        [10, 2, 0],
    )


def test_nearest_word_is_exact_for_large_coordinates():
    centroids = 1e9 + np.array([[0.0], [1.0], [2.0], [1.0]])
    assert Codebook(centroids).nearest(
        1e9 + np.array([[0.5], [0.6], [1.6]])
    ).tolist() == [0, 1, 2]


@pytest.mark.parametrize(("job", "on_small", "on_medium"), CLASSIFIERS)
def test_word_classifiers_reach_minimum_accuracy(
    spark, small, medium, tmp_path, job, on_small, on_medium
):
    for tables, min_accuracy in ((small, on_small), (medium, on_medium)):
        rows = collect_rows(job(spark, tables, tmp_path), "set_id")
        test_sets = [
            s for s in read_rows(tables, "descriptor_sets") if s["split"] == "test"
        ]
        assert [(row["set_id"], row["label"]) for row in rows] == sorted(
            (s["set_id"], s["label"]) for s in test_sets
        )
        assert accuracy(rows) >= min_accuracy
        assert f"{accuracy(rows):.4f}" in (tmp_path / "report.txt").read_text()


@pytest.mark.parametrize("job", [job for job, *_ in CLASSIFIERS])
def test_word_classifiers_predict_only_training_classes(spark, odd, job):
    assert {row["prediction"] for row in collect_rows(job(spark, odd))} == {1, 4, 8}


@pytest.mark.parametrize("job", [job for job, *_ in CLASSIFIERS])
def test_word_classifiers_do_not_leak_test_data(spark, small, tmp_path, job):
    original_sets = read_rows(small, "descriptor_sets")
    test_sets = [s for s in original_sets if s["split"] == "test"]
    changed_ids = {s["set_id"] for s in test_sets[::2]}
    modified_sets = [
        (
            s | {"features": original_sets[0]["features"]}
            if s["set_id"] in changed_ids
            else s
        )
        for s in original_sets
    ]
    modified_sets = [
        s | {"label": 3.0} if s["split"] == "test" else s for s in modified_sets
    ]
    models = {"saved_models": read_rows(small, "saved_models")}
    before_df, after_df = (
        job(spark, write_tables(tmp_path / name, descriptor_sets=rows, **models)).drop(
            "label"
        )
        for name, rows in (("before", original_sets), ("after", modified_sets))
    )
    unchanged_filter = f"set_id NOT IN {tuple(changed_ids)}"
    assert_same_rows(
        after_df.filter(unchanged_filter),
        collect_rows(before_df.filter(unchanged_filter)),
    )


@pytest.mark.parametrize("name", ["classify_sift_words", "classify_surf_words"])
def test_pipelines_do_not_leak_evaluation_images(spark, small, tmp_path, name):
    job = getattr(visual_words, name)
    before = collect_rows(job(spark, small), "list_id", "line_no")
    id_counts = Counter(line["image_id"] for line in naive.list_lines(small))
    eval_ids = [row["image_id"] for row in before if row.get("role") != "fit"]
    source_id, *replaced_ids = [
        image_id for image_id in eval_ids if id_counts[image_id] == 1
    ][::2]

    files = {file["file_name"]: file for file in read_rows(small, "image_files")}
    for image_id in replaced_ids:
        files[f"{image_id}.png"]["file_bytes"] = files[f"{source_id}.png"]["file_bytes"]
    line_tables = {
        table: read_rows(small, table) for table in ("manifest_lines", "label_lines")
    }
    tables = write_tables(tmp_path, **line_tables, image_files=files.values())
    pairs = zip(
        before, collect_rows(job(spark, tables), "list_id", "line_no"), strict=True
    )
    changed_ids = {
        new["image_id"] for old, new in pairs if old["prediction"] != new["prediction"]
    }
    assert set() < changed_ids <= set(replaced_ids)


def test_random_forest_trains_across_multiple_partitions(spark, medium, monkeypatch):
    monkeypatch.setattr(classifiers, "ROWS_PER_PARTITION", 300)
    assert (
        accuracy(collect_rows(visual_words.fit_forest_on_words(spark, medium))) >= 0.45
    )


def test_single_class_training_data_gives_constant_prediction(spark):
    df = spark.createDataFrame(
        [(6, [1.0]), (6, [2.0])], "label int, features array<double>"
    )
    predictions_df = classifiers.fit_logistic(df).transform(df)
    assert [row.prediction for row in predictions_df.collect()] == [6, 6]


def test_kernel_svm_separates_concentric_classes(spark):
    points = np.random.default_rng(3).normal(size=(600, 2))
    labelled = [(int(np.hypot(*point) > 1.1), point.tolist()) for point in points]
    train_df, test_df = (
        spark.createDataFrame(labelled[n::2], "label int, features array<double>")
        for n in (0, 1)
    )
    assert (
        accuracy(
            collect_rows(fit_kernel_svm(train_df, 2, gamma=0.5).transform(test_df))
        )
        > 0.92
    )


def test_sift_pipeline_classifies_test_split(spark, medium, tmp_path):
    rows = collect_rows(visual_words.classify_sift_words(spark, medium, tmp_path))
    assert is_close(
        [row["test_error"] for row in rows], np.full(len(rows), 1 - accuracy(rows))
    )
    assert accuracy(rows) >= 0.3
    assert Codebook.load(spark, str(tmp_path)).centres.shape == (100, 128)


def test_surf_pipeline_classifies_holdout_split(spark, medium):
    rows = collect_rows(visual_words.classify_surf_words(spark, medium))
    holdout = [row for row in rows if row["role"] == "holdout"]
    assert len(holdout) == math.ceil(len(rows) / 10)
    assert accuracy(holdout) >= 0.25


@pytest.mark.parametrize(
    ("job", "split"),
    [
        (visual_words.classify_sift_words, "test"),
        (visual_words.classify_surf_words, "train"),
    ],
)
def test_every_valid_pair_is_classified(spark, odd, job, split):
    rows = collect_rows(job(spark, odd), "list_id", "line_no")
    columns = (
        "list_id",
        "line_no",
        "image_id",
        "label",
    )
    assert [naive.select_fields(row, *columns) for row in rows] == [
        naive.select_fields(p, *columns) for p in naive.valid_pairs(odd, split)
    ]
    assert all(row["prediction"] in range(10) for row in rows)
