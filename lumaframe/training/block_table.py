"""A table of weights and optimiser state for many runs, updated from stored gradients.

Each row is one block of one tensor. Updates are element-wise, so the blocks of a tensor can be
updated in parallel by different tasks. Each task streams gradients in step order and processes
one block at a time, regardless of model size or run length.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, flatten, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lumaframe.batches import Batches, flatten_values, lengths, map_batches
from lumaframe.location import Location
from lumaframe.operators.checkpoints import PARAM_KEY
from lumaframe.operators.grouping import lookup_join
from lumaframe.runtime import materialize
from lumaframe.sources.versioned import VersionedTable
from lumaframe.training.updates import State, Optimizer

BLOCK_KEY = [*PARAM_KEY, "block"]
VALUES_PER_BLOCK = 4_096

_BLOCKS_PER_BATCH = 256
# ``updates`` counts the gradients applied, ``last_step`` is the latest applied step and ``next_step``
# is the earliest step still accepted. ``length`` is the tensor size, ``block_values`` the block size.
_BLOCK_SCHEMA = (
    "run_id bigint, param string, block int, length int, block_values int, updates bigint, "
    "last_step bigint, next_step bigint"
)


class BlockTable:
    """A checkpoint table with one row per ``BLOCK_KEY`` and one array column per optimiser slot.

    Each update upserts only the changed blocks and becomes visible once all of them are written.
    """

    def __init__(self, spark: SparkSession, folder: Location, rule: Optimizer):
        settings_file = folder / "rule.txt"
        if settings_file.exists() and settings_file.read_bytes().decode() != repr(rule):
            raise ValueError(
                f"{folder} holds weights that were updated by another rule"
            )
        settings_file.write_bytes(repr(rule).encode())
        self._rule = rule
        self._schema = ", ".join(
            [_BLOCK_SCHEMA, *(f"{slot} array<double>" for slot in rule.slots)]
        )
        self._table = VersionedTable(
            spark, folder / "blocks", self._schema, BLOCK_KEY, wide=True
        )

    def blocks(self) -> DataFrame:
        return self._table.read()

    def tensors(self) -> DataFrame:
        """Return ``updates``, ``last_step`` and each slot's concatenated blocks per run and param."""
        sorted_blocks = sort_array(collect_list(struct("block", *self._rule.slots)))
        return (
            self.blocks()
            .groupBy(*PARAM_KEY)
            .agg(
                *[F.max(name).alias(name) for name in ("updates", "last_step")],
                *[
                    flatten(sorted_blocks[slot]).alias(slot)
                    for slot in self._rule.slots
                ],
            )
        )

    def advance(
        self,
        initial_df: DataFrame,
        gradients_df: DataFrame,
        block_size: int = VALUES_PER_BLOCK,
    ) -> None:
        """Insert the new tensors from ``initial_df`` and apply all pending gradients.

        Both inputs have ``run_id``, ``param``, ``step`` and ``vals``. Each tensor must have one
        initial row and at most one gradient per step. A gradient is pending if it matches the
        tensor's length and its step is at or after the initial step and after every step already
        applied, so no gradient is applied twice.
        """
        stored_df = self.blocks()
        new_df = initial_df.join(
            stored_df.where("block = 0"), PARAM_KEY, "left_anti"
        ).selectExpr(
            *PARAM_KEY,
            "array_size(vals) AS length",
            f"{block_size} AS block_values",
            "0L AS updates",
            "step AS next_step",
            "vals",
        )
        new_df = materialize(new_df)
        meta_cols = [*PARAM_KEY, "length", "block_values", "next_step"]
        meta_df = _with_tensor_key(
            stored_df.where("block = 0")
            .select(meta_cols)
            .union(new_df.select(meta_cols))
        )
        keyed_gradients_df = _with_tensor_key(materialize(gradients_df))
        matched_df = lookup_join(
            keyed_gradients_df, meta_df.drop(*PARAM_KEY), "tensor", ["step"]
        )
        pending_df = matched_df.where("array_size(vals) = length AND step >= next_step")

        # A block's state row has a null step, so it sorts before the block's gradients.
        df = stored_df.unionByName(
            _split_tensors_into_blocks(new_df), allowMissingColumns=True
        )
        df = df.unionByName(
            _split_tensors_into_blocks(pending_df.drop("tensor")),
            allowMissingColumns=True,
        )
        sorted_df = df.repartition(*BLOCK_KEY).sortWithinPartitions(*BLOCK_KEY, "step")
        rule = self._rule
        schema = to_arrow_schema(StructType.fromDDL(self._schema))

        def apply_gradients(batches: Batches) -> Batches:
            changed_blocks = _apply_block_updates(_iter_records(batches), rule)
            while chunk := list(itertools.islice(changed_blocks, _BLOCKS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, schema)

        changes_df = map_batches(sorted_df, apply_gradients, self._schema)
        self._table.commit(changes_df, self._table.next_version())


def _with_tensor_key(tensors_df: DataFrame) -> DataFrame:
    return tensors_df.withColumn("tensor", struct(*PARAM_KEY))


def _split_tensors_into_blocks(tensors_df: DataFrame) -> DataFrame:
    """Explode ``vals`` into one row per ``block``."""
    slices_expr = "transform(sequence(1, length, block_values), n -> slice(vals, n, block_values))"
    other_cols = tensors_df.drop("vals").columns
    blocks_df = tensors_df.selectExpr(
        *other_cols, f"posexplode({slices_expr}) AS (block, vals)"
    )
    return blocks_df.withColumn("vals", col("vals").cast("array<double>"))


def _iter_records(batches: Batches) -> Iterator[dict]:
    """Yield each row as a dict, with list columns converted to NumPy arrays."""

    def to_values(column: pa.Array) -> list:
        if pa.types.is_list(column.type):
            return np.split(flatten_values(column), np.cumsum(lengths(column))[:-1])
        return column.to_pylist()

    for batch in batches:
        yield from (
            dict(zip(batch.schema.names, row))
            for row in zip(*map(to_values, batch.columns))
        )


def _apply_block_updates(records: Iterator[dict], rule: Optimizer) -> Iterator[dict]:
    for _, rows in itertools.groupby(
        records, lambda row: [row[name] for name in BLOCK_KEY]
    ):
        block = next(rows)
        if is_new := len(block["vals"]):
            state = rule.start(block["vals"])
        else:
            state = State(
                block["updates"], rule.slots, np.stack([block[s] for s in rule.slots])
            )
        for gradient in rows:
            rule.apply_to(state, gradient["vals"])
            block |= {"last_step": gradient["step"], "next_step": gradient["step"] + 1}
        if is_new or state.step > block["updates"]:
            # Adding 0.0 normalises -0.0 to 0.0.
            yield block | {"updates": state.step} | dict(
                zip(rule.slots, state.tensors + 0.0)
            )
