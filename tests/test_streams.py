"""Check that streaming jobs match their batch results regardless of input batching and restarts."""

import time
from pathlib import Path

import pytest

from lumaframe.location import Location
from lumaframe.operators.series import summarize_run_status
from lumaframe.plans import streams
from lumaframe.sources.inputs import Inputs, read_table, stream_table
from lumaframe.streaming import images, monitor
from tests.support import naive
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_rows,
    read_text_lines,
    write_part,
    write_tables,
)

STATIC_TABLES = ("manifest_lines", "label_lines", "image_files", "saved_models")


def run_incrementally(
    spark, job, source: str, table: str, batches: list[list], tmp_path: Path
):
    """Write each batch as a new input file, restarting the job after each one."""
    static_tables = {
        name: read_rows(source, name) for name in STATIC_TABLES if name != table
    }
    input_dir = write_tables(tmp_path / "in", **static_tables)
    for batch_no, rows in enumerate([*batches, []]):
        write_part(
            Path(input_dir) / f"{table}.parquet" / f"{batch_no}.parquet", table, rows
        )
        result_df = job(spark, input_dir, tmp_path / "out")
    return result_df


def split_in_half(source: str, table: str) -> list[list]:
    rows = read_rows(source, table)
    return [rows[::2], rows[1::2]]


def expected_scores(source: str) -> list[dict]:
    model = naive.checkpoints(source, "elu")[-1]
    expected = []
    for file in read_rows(source, "image_files"):
        image = naive.decode_png(file["file_bytes"])
        row = {"file_name": file["file_name"], "status": naive.file_status(image)}
        row |= {"prediction": None, "confidence": None}
        if row["status"] == "ok":
            logits = naive.logits(model, image)
            row |= {
                "prediction": int(logits.argmax()),
                "confidence": naive.softmax(logits).max(),
            }
        expected.append(row)
    return expected


def test_image_scoring(spark, source, tmp_path):
    batches = split_in_half(source, "image_files")
    result_df = run_incrementally(
        spark, streams.stream_image_scoring, source, "image_files", batches, tmp_path
    )
    assert_same_rows(result_df, expected_scores(source))


def test_image_scoring_from_image_folder(spark, odd, tmp_path):
    files = {f["file_name"]: f["file_bytes"] for f in read_rows(odd, "image_files")}
    names = ["001.png", "grey alpha.png", "cut.png", "wide.png"]
    for name in names:
        (tmp_path / name).write_bytes(files[name])
    result_df = streams.stream_image_scoring(
        spark, Inputs(tables=odd, images=str(tmp_path))
    )
    assert_same_rows(
        result_df, [row for row in expected_scores(odd) if row["file_name"] in names]
    )


def test_labelled_examples(spark, source, tmp_path):
    batches = split_in_half(source, "image_files")
    result_df = run_incrementally(
        spark,
        streams.stream_labelled_examples,
        source,
        "image_files",
        batches,
        tmp_path,
    )
    columns = ("list_id", "line_no", "split", "image_id", "label")
    expected = [
        naive.select_fields(pair, *columns)
        | {"tensor": naive.standardize(pair["image"])}
        for pair in naive.valid_pairs(source, "train", "test")
    ]
    assert_same_rows(result_df, expected, 1e-5)
    rejected_df = images.get_rejected_files_table(
        spark, Location.resolve(spark, tmp_path / "out")
    ).read()
    expected_rejected = [
        naive.select_fields(row, "file_name", "status")
        for row in expected_scores(source)
        if row["status"] != "ok"
    ]
    assert_same_rows(rejected_df, expected_rejected)


def split_latest_checkpoint_first(source: str) -> list[list]:
    rows = read_rows(source, "saved_models")
    latest_checkpoint = naive.checkpoints(source, "allconv")[-1]
    return [
        [
            row
            for row in rows
            if (row["model_path"] == latest_checkpoint["model_path"]) == is_latest
        ]
        for is_latest in (True, False)
    ]


def test_evaluation_curve_includes_late_checkpoints(spark, source, tmp_path):
    job = streams.stream_checkpoint_evaluation
    batches = split_latest_checkpoint_first(source)
    result_df = run_incrementally(
        spark, job, source, "saved_models", [*batches, batches[0]], tmp_path
    )
    expected = [
        naive.holdout_precision(source, model)
        for model in naive.checkpoints(source, "allconv")
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("direction", [1, -1])
def test_predictions_use_latest_checkpoint(spark, odd, tmp_path, direction):
    job = streams.stream_checkpoint_predictions
    batches = split_latest_checkpoint_first(odd)[::direction]
    result_df = run_incrementally(spark, job, odd, "saved_models", batches, tmp_path)
    model = naive.checkpoints(odd, "allconv")[-1]
    expected = []
    for pos, line in enumerate(
        line for line in naive.list_lines(odd) if line["split"] == "test"
    ):
        is_valid = line["status"] == "ok"
        prediction = (
            int(naive.logits(model, line["image"]).argmax()) if is_valid else None
        )
        expected.append(
            naive.select_fields(line, "list_id", "line_no")
            | {"pos": pos, "step": model["step"], "prediction": prediction}
        )
    assert_same_rows(result_df, expected)
    expected_lines = [
        "" if row["prediction"] is None else str(row["prediction"]) for row in expected
    ]
    assert read_text_lines(tmp_path / "out" / "prediction.txt") == expected_lines


def test_run_monitor_preserves_state_across_restarts(spark, odd, tmp_path):
    batches = split_in_half(odd, "scalar_summaries")
    result_df = run_incrementally(
        spark, streams.stream_run_monitor, odd, "scalar_summaries", batches, tmp_path
    )
    assert_same_rows(
        result_df,
        collect_rows(summarize_run_status(read_table(spark, odd, "scalar_summaries"))),
    )


def test_batch_failing_after_write_is_replayed_without_duplicates(
    spark, odd, tmp_path, monkeypatch
):
    table_cls = type(monitor.get_status_table(spark, Location.resolve(spark, tmp_path)))
    original_publish = table_cls.publish

    def publish_then_fail(table, version):
        original_publish(table, version)
        if table.partition_by:
            raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(table_cls, "publish", publish_then_fail)
        streams.stream_labelled_examples(spark, odd, tmp_path)
    examples_df = streams.stream_labelled_examples(spark, odd, tmp_path)
    assert examples_df.count() == len(naive.valid_pairs(odd, "train", "test"))


def test_polling_stream_picks_up_new_files(spark, odd, tmp_path):
    first_batch, second_batch = split_in_half(odd, "scalar_summaries")
    table_dir = tmp_path / "in" / "scalar_summaries.parquet"
    write_part(table_dir / "0.parquet", "scalar_summaries", first_batch)
    write_part(tmp_path / "1.parquet", "scalar_summaries", second_batch)
    output_dir = Location.resolve(spark, tmp_path / "out")
    query = monitor.start_monitor(
        stream_table(spark, tmp_path / "in", "scalar_summaries"), output_dir, 0.2
    )
    try:
        query.processAllAvailable()
        (table_dir / "1.parquet").hardlink_to(tmp_path / "1.parquet")
        time.sleep(0.5)
        query.processAllAvailable()
    finally:
        query.stop()
    expected = collect_rows(
        summarize_run_status(read_table(spark, odd, "scalar_summaries"))
    )
    assert_same_rows(monitor.get_status_table(spark, output_dir).read(), expected)
