"""File-based all-reduce and all-gather for towers that share a batch in one barrier stage.

Batch normalisation needs sums over the full batch mid-pass, twice per normalised layer. Spark
launches the stage's tasks together and retries all of them if one fails. Its built-in ``allGather``
takes a second per call and goes through the driver, so the sums are exchanged through shared
storage instead. Retries are idempotent: a rerun stage finds the same sums that it would write.
"""

import itertools
import time
import uuid

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext, TaskContext

from lumaframe.location import Location

TIMEOUT_SECONDS = 1_800

_INITIAL_BACKOFF_SECONDS = 0.0005


class TowerAllReduce:
    """Per-task all-reduce handle. Tasks without examples opt out and are not waited for."""

    def __init__(self, folder: Location, tasks: int, takes_part: bool):
        self._folder = folder / "sums"
        self._own = TaskContext.get().partitionId()
        self._turns = itertools.count()
        self._peers = range(tasks)
        active_flags = self._gather(np.array([takes_part]))
        self._peers = [
            peer for peer, (is_active,) in zip(self._peers, active_flags) if is_active
        ]

    def add_up(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` across towers in a fixed order, so that all get an identical result."""
        return sum(self._gather(values))

    def _gather(self, values: np.ndarray) -> list[np.ndarray]:
        round_no = next(self._turns)
        (self._folder / f"{round_no}-{self._own}").write_bytes(values.tobytes())
        buffers = (
            _wait_for_file(self._folder / f"{round_no}-{peer}") for peer in self._peers
        )
        return [
            np.frombuffer(buffer, values.dtype).reshape(values.shape)
            for buffer in buffers
        ]


class Exchange:
    """Per-task handle for repeated all-gather rounds of model-sized arrays.

    Each task deletes its own files once all tasks have consumed them, so every stage attempt uses
    a separate folder.
    """

    def __init__(self, folder: Location, tasks: int):
        attempt_id = uuid.uuid4().hex
        if tasks > 1:
            attempt_id = BarrierTaskContext.get().allGather(attempt_id)[0]
        self._folder = folder / f"exchange-{attempt_id}"
        self._own = TaskContext.get().partitionId()
        self._tasks = tasks
        self._turns = itertools.count()

    def gather(self, values: np.ndarray) -> list[np.ndarray]:
        """Return every task's flattened ``values`` in task order, valid until the next call."""
        round_no = next(self._turns)
        payload = np.ascontiguousarray(values).view(np.uint8)
        self._file(round_no, self._own).write_bytes(pa.py_buffer(payload))
        buffers = [
            _wait_for_file(self._file(round_no, task_id))
            for task_id in range(self._tasks)
        ]
        if round_no:
            file_system, path = self._file(round_no - 1, self._own).in_arrow()
            file_system.delete_file(path)
        return [np.frombuffer(buffer, values.dtype) for buffer in buffers]

    def _file(self, round_no: int, task_id: int) -> Location:
        return self._folder / f"{round_no}-{task_id}"


def _wait_for_file(file: Location) -> pa.Buffer:
    start_time = time.monotonic()
    while not file.exists():
        if (elapsed := time.monotonic() - start_time) > TIMEOUT_SECONDS:
            raise TimeoutError(f"no tower has written {file}")
        time.sleep(_INITIAL_BACKOFF_SECONDS + elapsed / 16)
    return file.read_buffer()
