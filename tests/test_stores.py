import dataclasses

import pytest
from pyspark.sql.functions import pmod, xxhash64

from lumaframe.location import Location
from lumaframe.plans import get_reference_sql, tensors
from lumaframe.sources import checkpoint_store
from lumaframe.sources.checkpoint_store import CheckpointStore
from lumaframe.sources.inputs import Inputs, read_table
from lumaframe.sources.versioned import VersionedTable
from tests.support.awkward import timestamp_at
from tests.support.plans import executed_nodes
from tests.support.tables import assert_same_rows, collect_rows, write_tables
from tests.test_against_sql import run_sql


def create_tensors_df(spark, folder, rows: list[tuple]):
    """Write and read back one tensor per (run_id, step, time) tuple, using the time as its value."""
    tensor_rows = [
        (run_id, step, "w", "raw", timestamp_at(time), True, [1], [float(time)])
        for run_id, step, time in rows
    ]
    return read_table(
        spark,
        write_tables(folder, checkpoint_tensors=tensor_rows),
        "checkpoint_tensors",
    )


def list_tensor_folders(path) -> set[str]:
    return {folder.name for folder in (path / "tensors").iterdir()}


def test_segment_count_grows_logarithmically_with_loads():
    segments, rewritten_loads = {}, 0
    for num_loads in range(1, 1_025):
        segments[max(segments, default=-1) + 1] = 1
        while to_compact := checkpoint_store._select_segments_to_compact(segments):
            segments[to_compact[-1] + 1] = merged_loads = sum(
                map(segments.pop, to_compact)
            )
            rewritten_loads += merged_loads
        assert (
            sum(segments.values()) == num_loads
            and len(segments) <= 3 * (num_loads.bit_length() + 1) // 2
        )
    assert rewritten_loads == 5 * 1_024


def test_tiered_compaction_keeps_latest_saved_tensor(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(checkpoint_store, "FAN_IN", 2)
    store = CheckpointStore(spark, Location.resolve(spark, tmp_path))
    for step, (time, loads_per_segment) in enumerate(
        [(3, [1]), (9, [2]), (1, [2, 1]), (5, [4])], 1
    ):
        store.merge(
            create_tensors_df(
                spark, tmp_path / f"in{step}", [(1, 0, time), (1, step, time)]
            )
        )
        scanned_folders = {file.split("/")[-3] for file in store.tensors().inputFiles()}
        assert [*store.segments().values()] == loads_per_segment
        assert scanned_folders == list_tensor_folders(tmp_path) and len(
            scanned_folders
        ) == len(loads_per_segment)
    assert [row["vals"] for row in collect_rows(store.tensors(), "step")] == [
        [9],
        [3],
        [9],
        [1],
        [5],
    ]


def test_restore_prunes_partitions_to_requested_steps(spark, tmp_path):
    store = CheckpointStore(spark, Location.resolve(spark, tmp_path))
    rows = [
        (run_id, step, step)
        for run_id, num_steps in ((1, 12), (2, 7))
        for step in range(num_steps)
    ]
    store.merge(create_tensors_df(spark, tmp_path / "in", rows))
    step_3_df = store.index().filter("checkpoint_path = '2/model.ckpt-3'")
    for requested_df, expected in ((None, [(1, 11), (2, 6)]), (step_3_df, [(2, 3)])):
        restored_df = store.restore(requested_df)
        assert sorted(row[:2] for row in restored_df.collect()) == expected
        scans = [
            node for node in executed_nodes(restored_df) if node.name.startswith("Scan")
        ]
        files = [
            file
            for _, n in expected
            for file in tmp_path.glob(f"tensors/*/step={n}/part*")
        ]
        assert [
            scan.metric("numFiles") for scan in scans if "vals" in scan.columns
        ] == [len(files)]


def test_many_small_steps_share_files_and_compact_with_partitioned_segment(
    spark, tmp_path
):
    store = CheckpointStore(spark, Location.resolve(spark, tmp_path))
    num_steps = 40 * spark.sparkContext.defaultParallelism
    store.merge(
        create_tensors_df(spark, tmp_path / "few", [(0, 1, 9), (0, 3, 9), (1, 6, 1)])
    )
    store.merge(
        create_tensors_df(
            spark, tmp_path / "many", [(n // 4, n, 5) for n in range(num_steps)]
        )
    )
    assert len(list(tmp_path.glob("tensors/*/step=*"))) == 3
    store.compact(keep=2)
    assert len(store.tensors().inputFiles()) <= spark.sparkContext.defaultParallelism
    retained = [
        (row["step"], row["vals"]) for row in collect_rows(store.tensors(), "step")
    ]
    assert retained == [
        (n, [9 if n == 3 else 5]) for n in range(num_steps) if n % 4 >= 2
    ]


def test_load_with_many_steps_writes_few_files_and_is_idempotent(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    create_tensors_df(
        spark, tmp_path / "in", [(1, step, 0) for step in range(20 * parallelism)]
    )
    for _ in range(2):
        index_rows = collect_rows(
            tensors.merge_checkpoint_store(spark, tmp_path / "in", tmp_path), "step"
        )
        assert [row["is_latest"] for row in index_rows] == [False] * (
            20 * parallelism - 1
        ) + [True]
        assert len(list((tmp_path / "tensors").rglob("part-*"))) <= parallelism + 1


def test_restore_from_shared_files_skips_other_step_ranges(spark, tmp_path):
    store = CheckpointStore(spark, Location.resolve(spark, tmp_path))
    parallelism = spark.sparkContext.defaultParallelism
    store.merge(
        create_tensors_df(
            spark, tmp_path / "in", [(1, n, n) for n in range(20 * parallelism)]
        )
    )
    assert len(store.tensors().inputFiles()) <= parallelism
    restored_df = store.restore(store.index().filter("step = 7"))
    assert [(row.step, row.vals) for row in restored_df.collect()] == [(7, [7])]
    scans = [
        node for node in executed_nodes(restored_df) if node.name.startswith("Scan")
    ]
    assert (
        0
        < sum(scan.metric("numOutputRows") for scan in scans if "vals" in scan.columns)
        < 30
    )


def test_compaction_is_atomic_and_marks_other_sessions_folders_obsolete_without_deleting(
    spark, odd, tmp_path, monkeypatch
):
    tensors_df = read_table(spark, odd, "checkpoint_tensors")
    loads = [
        tensors_df.filter(pmod(xxhash64("saved_at", "param"), 2) == n) for n in range(2)
    ]
    store = CheckpointStore(spark, Location.resolve(spark, tmp_path))
    store.merge(loads[1])
    rows_before = collect_rows(store.tensors())

    def failing_publish(table, version):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "publish", failing_publish)
        store.compact(keep=1)
    assert_same_rows(store.tensors(), rows_before)

    store.compact(keep=5)
    store.merge(loads[0])
    folders_before = list_tensor_folders(tmp_path)
    expected = run_sql(get_reference_sql("compact_checkpoint_store"), odd)
    assert_same_rows(
        tensors.compact_checkpoint_store(spark, Inputs(), tmp_path), expected
    )
    retained_keys = {(row["run_id"], row["step"]) for row in expected}
    assert sorted(row[:2] for row in store.index().collect()) == sorted(retained_keys)
    obsolete_folders = {
        line.rpartition("/")[2]
        for line in (tmp_path / "obsolete.txt").read_text().split()
    }
    assert folders_before == obsolete_folders == {
        "version=1",
        "version=2",
    } and folders_before < list_tensor_folders(tmp_path)
