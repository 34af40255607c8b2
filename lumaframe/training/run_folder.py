"""Storage for a training run's checkpoints, text log and summary tables.

The tables use the standard schemas, so monitoring jobs can read the folder directly.
Each checkpoint is a partition of ``checkpoint_tensors``, with one file per weight block.
"""

import json
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from lumaframe.batches import flatten_values, to_arrow_array
from lumaframe.kernels.network import Model, Network
from lumaframe.location import Location
from lumaframe.sources.tables import table_path
from lumaframe.sources.text import log
from lumaframe.sources.text_log import TextLog
from lumaframe.training.blocks import Block, split_into_blocks
from lumaframe.training.updates import State

LOG_FILE = "accuracy.txt"
CHECKPOINT_TABLE = "checkpoint_tensors"

_METADATA_FILE = "_about.json"


class Checkpoint(NamedTuple):
    """A saved training state. ``notes`` holds any additional metadata needed to resume."""

    network: Network
    state: State
    notes: dict

    def model(self, averaged: bool = True) -> Model:
        """Return the model with moving-average weights if requested and available, else raw."""
        slot = "averaged" if averaged and "averaged" in self.state.slots else "raw"
        return Model(self.network, self.state[slot], self.state.step)


class RunFolder:
    def __init__(self, location: Location):
        self.location = location
        self.run_id = zlib.crc32(location.uri.encode())
        self._checkpoints = Location(table_path(location, CHECKPOINT_TABLE))
        self._log = TextLog(location / LOG_FILE)

    def saved_steps(self) -> list[int]:
        """List the committed checkpoint steps. A ``step=`` partition only appears once complete."""
        names = self._checkpoints.names()
        return sorted(
            int(name.removeprefix("step="))
            for name in names
            if name.startswith("step=")
        )

    def latest(self) -> Checkpoint | None:
        """Load the latest committed checkpoint into memory, or return None if there is none."""
        if not (steps := self.saved_steps()):
            return None
        network, metadata = self._about(steps[-1])
        blocks = split_into_blocks(network, metadata["block_weights"])
        tensors = np.hstack([self.read_block(steps[-1], block) for block in blocks])
        return Checkpoint(
            network,
            State(steps[-1], tuple(metadata["slots"]), tensors),
            metadata["notes"],
        )

    def read_block(self, step: int, block: Block) -> np.ndarray:
        """Read a checkpoint block as an array with one row per slot. Safe to call on executors."""
        table = (
            self._checkpoints / f"step={step}" / _block_file_name(block)
        ).read_arrow()
        return flatten_values(table["vals"]).reshape(len(table), -1)

    def resume(
        self, network: Network, slots: tuple[str, ...], **identity: str
    ) -> tuple[int, dict]:
        """Truncate the log to the latest checkpoint and return its step (0 if none) and notes.

        ``identity`` describes any other inputs that affect the weights. It is saved with each
        checkpoint, and a checkpoint whose values do not match is rejected.
        """
        step = max(self.saved_steps(), default=0)
        notes = {"identity": identity}
        if step:
            saved_network, metadata = self._about(step)
            if (saved_network, tuple(metadata["slots"])) != (network, slots):
                raise ValueError(
                    f"{self.location} holds a run of another network or optimiser"
                )
            notes = metadata["notes"]
        for name, value in identity.items():
            if notes["identity"].get(name) != value:
                raise ValueError(f"{self.location} holds a run with other {name}")
        self._log.cut(notes.get("logged_bytes", 0))
        return step, notes

    @contextmanager
    def saving(
        self,
        network: Network,
        slots: tuple[str, ...],
        step: int,
        notes: dict,
        block_weights: int,
    ) -> Iterator[Callable[[Block, np.ndarray], None]]:
        """Yield a block writer for tasks to call, then commit the checkpoint on successful exit."""
        staging_dir = self._checkpoints / f"_draft-{uuid.uuid4().hex}"
        run_id = self.run_id
        now = datetime.now(timezone.utc)

        def write_block(block: Block, tensors: np.ndarray) -> None:
            shape = pa.scalar(block.shape, pa.list_(pa.int32()))
            constants = {
                "run_id": run_id,
                "param": block.label(network),
                "saved_at": now,
            }
            constants |= {"finished": True, "shape": shape}
            columns = {
                name: pa.repeat(value, len(slots)) for name, value in constants.items()
            }
            table = pa.table(columns | {"slot": slots, "vals": to_arrow_array(tensors)})
            (staging_dir / _block_file_name(block)).write_arrow(table)

        yield write_block
        metadata = {
            "network": network.describe(),
            "slots": slots,
            "block_weights": block_weights,
        }
        metadata["notes"] = notes | {"logged_bytes": self._log.size}
        (staging_dir / _METADATA_FILE).write_bytes(json.dumps(metadata).encode())
        file_system, source = staging_dir.in_hadoop(SparkSession.active())
        _, target = (self._checkpoints / f"step={step}").in_hadoop(
            SparkSession.active()
        )
        if file_system.exists(target) or not file_system.rename(source, target):
            raise OSError(
                f"the checkpoint of step {step} cannot be published in {self.location}"
            )

    def add_rows(self, table: str, step: int, **columns) -> None:
        """Write one step's rows to a table. Rerunning a step overwrites its previous rows."""
        num_rows = len(next(iter(columns.values())))
        keys = {
            "run_id": np.full(num_rows, self.run_id),
            "step": np.full(num_rows, step),
        }
        file = Location(table_path(self.location, table)) / f"step-{step:012d}.parquet"
        file.write_arrow(pa.table(keys | columns))

    def log(self, *lines: str) -> None:
        """Append to the run's text log."""
        for line in lines:
            log.info(line)
        self._log.append(*lines)

    def _about(self, step: int) -> tuple[Network, dict]:
        metadata = json.loads(
            (self._checkpoints / f"step={step}" / _METADATA_FILE).read_bytes()
        )
        return Network.from_description(metadata["network"]), metadata


def _block_file_name(block: Block) -> str:
    return f"block-{block.number:06d}.parquet"
