import io
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumaframe.kernels import png
from lumaframe.location import Location
from lumaframe.sources import array_files
from lumaframe.sources.inputs import Inputs, read_table
from lumaframe.sources.text import read_lists
from tests.support.awkward import encode_png
from tests.support.tables import collect_rows, sql_settings


@settings(deadline=None, max_examples=60, database=None)
@given(
    shape=st.tuples(st.integers(1, 9), st.integers(1, 9), st.integers(1, 4)),
    filters=st.lists(st.integers(0, 4), min_size=1, max_size=4),
    levels=st.sampled_from([2, 256]),
)
def test_png_round_trips_and_truncated_files_decode_to_none(shape, filters, levels):
    values = np.random.default_rng(sum(shape)).integers(
        0, levels, shape, dtype=np.uint8
    )
    content = encode_png(values, filters)
    *truncated, complete = png.decode_all(
        [content[:length] for length in range(len(content) + 1)]
    )
    assert all(image is None for image in truncated)
    assert np.array_equal(
        complete, values[..., [0, 1, 2] if shape[2] > 2 else [0, 0, 0]]
    )


@pytest.fixture
def plain_files(tmp_path: Path) -> Inputs:
    (tmp_path / "images").mkdir()
    for name, pixel_value in (("007", 10), ("a b", 20)):
        (tmp_path / "images" / f"{name}.png").write_bytes(
            encode_png(np.full((32, 32, 3), pixel_value, np.uint8))
        )
    file_contents = {
        "train": b"007\r\n\r\na b\r\ngone",
        "labels": b"1\n2\n3\n",
        "test": b"007\n",
    }
    for name, content in file_contents.items():
        (tmp_path / f"{name}.txt").write_bytes(content)
    train, labels, test = ([str(tmp_path / f"{name}.txt")] for name in file_contents)
    return Inputs(
        train_lists=train,
        train_labels=labels,
        test_lists=test,
        images=str(tmp_path / "images"),
    )


def test_inputs_reject_extra_label_files_and_bare_string_paths():
    with pytest.raises(ValueError, match="more label files"):
        Inputs(train_lists=["a.txt"], train_labels=["b.txt", "c.txt"])
    with pytest.raises(TypeError):
        Inputs(train_lists="a.txt")


def test_manifest_line_order_is_preserved_across_input_splits(spark, tmp_path):
    ids = [f"{n * 7919 % 10007:05d}" for n in range(5000)]
    (tmp_path / "ids.txt").write_text("\n".join(ids))
    with sql_settings(spark, **{"files.maxPartitionBytes": "1000"}):
        lines_df = read_table(
            spark, Inputs(train_lists=[str(tmp_path / "ids.txt")]), "manifest_lines"
        )
    assert [
        (row["line_no"], row["line_text"]) for row in collect_rows(lines_df, "line_no")
    ] == list(enumerate(ids))


def test_file_whitened_in_chunks_produces_single_output_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(array_files, "IMAGES_PER_PIECE", 2)
    images = np.random.default_rng(2).random((23, 3, 32, 32))
    images[[4, 5, 11], 0, 0, 0] = np.nan
    np.save(tmp_path / "X_train.npy", images)
    files_df = read_table(spark, Inputs(arrays=str(tmp_path)), "tensor_files")
    folder = Location.resolve(spark, tmp_path / "out")
    metadata_df = array_files.describe_array_files(files_df)
    rows = collect_rows(
        array_files.write_whitened_copies(metadata_df, np.negative, folder), "row_no"
    )

    valid_indices = [n for n in range(23) if n not in (4, 5, 11)]
    assert [(row["file_name"], row["row_no"]) for row in rows] == [
        ("X_train.npy", n) for n in valid_indices
    ]
    (whitened_file,) = (tmp_path / "out" / "arrays").iterdir()
    assert whitened_file.name == "X_train_zca.npy" and np.load(whitened_file).shape == (
        20,
        3,
        32,
        32,
    )
    assert np.array_equal(
        np.load(whitened_file).ravel(),
        -images[valid_indices].transpose(0, 2, 3, 1).ravel(),
    )


def test_spark_job_count_is_independent_of_manifest_count(spark, tmp_path):
    def count_spark_jobs(num_lists: int) -> int:
        paths = {n: tmp_path / f"list +%20 {n % 399}.txt" for n in range(num_lists)}
        for path in paths.values():
            path.write_text(f"{path.name}\n\nlast")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"{num_lists} lists")
        assert sorted(read_lists(spark, paths).collect()) == [
            (n, *line)
            for n, path in paths.items()
            for line in enumerate([path.name, "", "last"])
        ]
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"{num_lists} lists")
        )

    # Raise the threshold so Spark does not launch an extra job for parallel file listing.
    with sql_settings(
        spark, **{"sources.parallelPartitionDiscovery.threshold": "1000"}
    ):
        assert count_spark_jobs(4) == count_spark_jobs(400) > 0
