import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.errors import PySparkException

from lumaframe.location import Location
from lumaframe.plans import training, trials
from lumaframe.runtime import get_partition_count
from lumaframe.sources.inputs import Inputs, read_table
from lumaframe.sources.npy_source import KEY_SCHEMA, read_arrays, write_arrays
from lumaframe.training import recipes
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_rows,
    read_text_lines,
    write_tables,
)

SHAPE = "2,4,3"


def unpack(tables_dir: str, folder) -> Inputs:
    folder.mkdir()
    for file in read_rows(tables_dir, "tensor_files"):
        (folder / file["file_name"]).write_bytes(file["file_bytes"] or b"")
    return Inputs(arrays=str(folder))


def create_numbered_images_df(spark, count: int, value_expr: str = "id"):
    tensor_expr = f"array_repeat(double({value_expr}), 24) AS tensor"
    return spark.range(count, numPartitions=3).selectExpr(
        "'train' AS split", "id AS pos", tensor_expr
    )


def test_large_file_is_split_and_filters_are_pushed_down(spark, tmp_path):
    images = np.random.default_rng(1).random((50, 3, 2, 4), np.float32)
    np.save(tmp_path / "X_train.npy", images)
    full_df = read_arrays(spark, str(tmp_path), shape=SHAPE, split_bytes=400)
    assert (
        get_partition_count(full_df) == 13 and full_df.filter("row_no < 5").count() == 5
    )
    expected = images.transpose(0, 2, 3, 1).reshape(50, -1)
    assert np.array_equal(
        [row["tensor"] for row in collect_rows(full_df, "row_no")], expected
    )

    # Opening this directory as a file would fail, so the filter must prune it.
    (tmp_path / "X_test.npy").mkdir()
    predicate = "split = 'train' AND row_no > 9 AND row_no <= 30 AND NOT whitened"
    filtered_df = read_arrays(
        spark, str(tmp_path), where=predicate, shape=SHAPE, split_bytes=400
    )
    assert np.array_equal(
        [row["tensor"] for row in collect_rows(filtered_df, "row_no")], expected[10:31]
    )
    assert (
        filtered_df.filter("row_no < 12")
        .union(filtered_df.filter("row_no > 27"))
        .count()
        == 5
    )
    with pytest.raises(PySparkException, match="X_test.npy"):
        read_arrays(spark, str(tmp_path), KEY_SCHEMA, shape=SHAPE).collect()


def test_trainers_read_array_files_without_copying_images(spark, tmp_path):
    np.save(tmp_path / "X_train.npy", np.zeros((3, 3, 32, 32), np.float32))
    (tmp_path / "y_train.txt").write_text("4\nnone\n")
    records_df = read_table(spark, Inputs(arrays=str(tmp_path)), "whitened_records")
    assert [row["label"] for row in collect_rows(records_df, "record_id")] == [
        4,
        None,
        None,
    ]
    file_schemas = [spark.read.parquet(file).dtypes for file in records_df.inputFiles()]
    assert not any(
        "array" in dtype or dtype == "binary"
        for columns in file_schemas
        for _, dtype in columns
    )


def test_only_successful_export_replaces_previous_export(spark, tmp_path):
    def read_exported_values() -> list[float]:
        rows = collect_rows(read_arrays(spark, folder, shape=SHAPE), "shard", "row_no")
        return [row["tensor"][0] for row in rows]

    folder = Location.resolve(spark, tmp_path)
    options = {"shape": SHAPE, "images_per_file": 100}
    write_arrays(create_numbered_images_df(spark, 500), folder, **options)
    (first_export,) = tmp_path.glob("export-*")
    sizes = [len(np.load(file)) for file in sorted(first_export.glob("*/*.npy"))]
    assert sizes == [100, 66, 34, 100, 33, 67, 100]
    failing_df = create_numbered_images_df(
        spark, 900, "if(id = 899, raise_error('made-up failure'), -id)"
    )
    with pytest.raises(Exception, match="made-up failure"):
        write_arrays(failing_df.coalesce(1), folder, **options)
    assert read_exported_values() == list(range(500)) and list(
        tmp_path.glob("export-*")
    ) == [first_export]

    write_arrays(create_numbered_images_df(spark, 7), folder, divisor=2, **options)
    assert read_exported_values() == [n / 2 for n in range(7)]


def test_export_works_from_another_thread(spark, tmp_path):
    folder = Location.resolve(spark, tmp_path)
    with ThreadPoolExecutor() as pool:
        pool.submit(
            write_arrays, create_numbered_images_df(spark, 4), folder, shape=SHAPE
        ).result()
    assert read_arrays(spark, folder, KEY_SCHEMA, shape=SHAPE).count() == 4


def test_training_from_table_matches_training_from_folder(spark, small, tmp_path):
    inputs = unpack(small, tmp_path / "arrays")
    labels_by_shard = defaultdict(dict)
    for row in read_rows(small, "tensor_labels"):
        labels_by_shard[row["shard"]][row["line_no"]] = (row["line_text"] or "").strip(
            " \t\r\n"
        )
    for shard, label_lines in labels_by_shard.items():
        content = "".join(
            f"{label_lines.get(n, '')}\n" for n in range(max(label_lines) + 1)
        )
        (tmp_path / "arrays" / f"y{shard[1:]}.txt").write_text(content)

    recipe = recipes.CONVNET_TRIAL.adjusted(steps=2, towers=2)
    sort_keys = ("shard", "row_no")
    rows = collect_rows(
        training.train_from_array_files(spark, small, tmp_path / "a", recipe),
        *sort_keys,
    )
    assert_same_rows(
        training.train_from_array_files(spark, inputs, tmp_path / "b", recipe), rows
    )
    assert len({(tmp_path / run / "accuracy.txt").read_text() for run in "ab"}) == 1

    label_by_text = {f"{n}{suffix}": n for n in range(10) for suffix in ("", ".0")}
    for row in rows:
        assert row["label"] == label_by_text.get(
            labels_by_shard[row["shard"]].get(row["row_no"])
        )
        train_roles = ["unlabelled"] if row["label"] is None else ["fit", "holdout"]
        assert row["role"] in (["test"] if row["split"] == "test" else train_roles)
        assert (row["prediction"] is not None) == (row["role"] in ("test", "holdout"))
    role_counts = Counter(row["role"] for row in rows)
    assert role_counts["holdout"] == math.ceil(
        (role_counts["fit"] + role_counts["holdout"]) / 10
    )
    test_predictions = [str(row["prediction"]) for row in rows if row["role"] == "test"]
    assert read_text_lines(tmp_path / "a" / "prediction.txt") == test_predictions


def test_predictions_are_null_without_labels(spark, small, tmp_path):
    tables_dir = write_tables(
        tmp_path, tensor_files=read_rows(small, "tensor_files"), tensor_labels=[]
    )
    rows = collect_rows(
        trials.train_from_array_files(spark, tables_dir, output=tmp_path)
    )
    assert {row["role"] for row in rows} == {"test", "unlabelled"}
    assert {row["prediction"] for row in rows} == {None}
    assert read_text_lines(tmp_path / "prediction.txt") == [
        "" for row in rows if row["role"] == "test"
    ]


def test_trial_on_array_files_reaches_minimum_accuracy(spark, medium):
    evaluated_rows = trials.train_from_array_files(spark, medium).dropna().collect()
    assert np.mean([row.prediction == row.label for row in evaluated_rows]) >= 0.25
