"""Test the files written by training-run jobs, and results that cannot be expressed in SQL."""

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from lumaframe.functions import scores
from lumaframe.location import Location
from lumaframe.operators.checkpoints import get_completed_tensors
from lumaframe.plans import evaluation, monitoring, tensors
from lumaframe.sources.checkpoint_store import CheckpointStore
from lumaframe.sources.inputs import read_table
from lumaframe.sources.versioned import VersionedTable
from tests.support.awkward import HOT_RUN_ID
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_rows,
    is_close,
    read_text_lines,
)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (evaluation.write_prediction_files, "predictions"),
        (monitoring.write_training_logs, "logs"),
    ],
)
def test_rerun_overwrites_per_run_text_files(
    spark, tiny, odd, tmp_path, monkeypatch, job, name
):
    monkeypatch.setattr("lumaframe.sources.run_texts.LINES_PER_FILE", 17)
    (tmp_path / "notes.txt").write_text("mine")
    job(spark, tiny, tmp_path)
    rows = collect_rows(job(spark, odd, tmp_path), "line_no")
    run_ids = {row["run_id"] for row in rows}
    runs_dir = tmp_path / name / "runs"
    assert {int(path.name) for path in runs_dir.iterdir()} == run_ids
    for run_id in run_ids:
        run_lines = [
            (row["line_no"], row["line_text"])
            for row in rows
            if row["run_id"] == run_id
        ]
        assert run_lines == list(enumerate(read_text_lines(runs_dir / str(run_id))))
    assert len(list((runs_dir / str(HOT_RUN_ID)).iterdir())) > 10
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_unparsed_lines_are_routed_to_rejected(spark, odd, tmp_path):
    parsed_keys = {
        (row["run_id"], row["line_no"])
        for row in collect_rows(monitoring.parse_training_logs(spark, odd, tmp_path))
    }
    lines = {
        (r["run_id"], r["line_no"]): r["line_text"] for r in read_rows(odd, "log_lines")
    }
    rejected = [
        row for row in read_rows(tmp_path, "parsed_lines") if row["route"] == "rejected"
    ]
    assert {(r["run_id"], r["line_no"]): r["line_text"] for r in rejected} == {
        k: v for k, v in lines.items() if k not in parsed_keys
    }


def test_store_merge_is_atomic_idempotent_and_independent_of_batching(
    spark, odd, tmp_path, monkeypatch
):
    tensors_df = read_table(spark, odd, "checkpoint_tensors")
    loads = [
        tensors_df.filter(pmod(xxhash64("saved_at", "param"), 3) == part)
        for part in range(3)
    ]
    store = CheckpointStore(spark, Location.resolve(spark, tmp_path))
    store.merge(loads[2])
    index_before = collect_rows(store.index())
    count_before = store.tensors().count()

    def failing_publish(table, version):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "publish", failing_publish)
        store.merge(loads[0])
    assert_same_rows(store.index(), index_before)
    assert store.tensors().count() == count_before

    for part in (1, 0, 2):
        store.merge(loads[part])
    assert_same_rows(
        store.index(), collect_rows(tensors.merge_checkpoint_store(spark, odd))
    )
    assert_same_rows(
        store.tensors().drop("n_values"),
        collect_rows(get_completed_tensors(tensors_df)),
    )


def test_upserts_are_compacted_into_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lumaframe.sources.versioned.SNAPSHOT_EVERY", 2)
    table = VersionedTable(
        spark, Location.resolve(spark, tmp_path), "id bigint, v int", ["id"]
    )
    for version in (0, 1, 2, 2, 3):
        table.commit(
            spark.range(version, version + 2).withColumn("v", lit(version)), version
        )
    assert sorted(table.read().collect()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "version=2",
        "version=3",
    }


def test_score_functions_match_hand_computed_values(spark):
    scores_df = spark.sql("SELECT array(1F, 3F, 3F) AS z, 2 AS label").select(
        scores.softmax("z", 3),
        scores.sigmoid("z", 3, falling=True),
        scores.predicted_class("z"),
        scores.count_higher_scores("z", "label", 3),
        scores.cross_entropy("z", "label", 3),
        scores.one_hot("label", 3),
    )
    probabilities = [[0.063379, 0.468311, 0.468311], [0.268941, 0.047426, 0.047426]]
    assert is_close(
        list(scores_df.first()), [*probabilities, 1, 0, 0.758624, [0.0, 0.0, 1.0]], 1e-6
    )


def test_weight_percentiles_are_within_one_percent_rank_error(spark, source):
    tensor_rows = sorted(
        read_rows(source, "checkpoint_tensors"), key=lambda row: row["saved_at"]
    )
    raw_rows = [row for row in tensor_rows if row["finished"] and row["slot"] == "raw"]
    values_by_key = defaultdict(list)
    for row in {(r["run_id"], r["param"], r["step"]): r for r in raw_rows}.values():
        finite_values = [
            v for v in row["vals"] or [] if v is not None and math.isfinite(v)
        ]
        values_by_key[row["run_id"], row["param"]] += finite_values

    rows = collect_rows(
        tensors.weight_quantiles(spark, source), "run_id", "param", "percent"
    )
    assert [(row["run_id"], row["param"], row["percent"]) for row in rows] == [
        (*key, percent)
        for key in sorted(values_by_key)
        if values_by_key[key]
        for percent in (1, 25, 50, 75, 99)
    ]
    for row in rows:
        values, quantile = (
            values_by_key[row["run_id"], row["param"]],
            row["percent"] / 100,
        )
        assert row["n_values"] == len(values) and min(values) <= row["estimate"] <= max(
            values
        )
        assert (
            sum(v < row["estimate"] for v in values)
            <= (quantile + 0.01) * len(values) + 1
        )
        assert (
            sum(v <= row["estimate"] for v in values)
            >= (quantile - 0.01) * len(values) - 1
        )
