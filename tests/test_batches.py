import gc
import weakref

import numpy as np
import pyarrow as pa
import pytest

from lumaframe.batches import map_batches

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def default_batches(spark):
    """Yield the session with the Arrow batch byte limit unset."""
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    yield spark
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)


def test_worker_gc_frees_task_objects_without_scanning_imported_modules(spark):
    def probe_gc(batches):
        class Cycle:
            def __init__(self):
                self.itself = self

        for _ in batches:
            cycle_ref = weakref.ref(Cycle())
            gc.collect()
            scans_numpy = any(obj is vars(np) for obj in gc.get_objects())
            yield pa.record_batch(
                {"freed": [cycle_ref() is None], "scans_numpy": [scans_numpy]}
            )

    input_df = spark.range(32, numPartitions=32)
    result_df = map_batches(input_df, probe_gc, "freed boolean, scans_numpy boolean")
    assert result_df.collect() == [(True, False)] * 32


def test_arrow_batch_bytes_are_capped_for_wide_rows(default_batches):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    wide_df = default_batches.range(70, numPartitions=1).selectExpr(
        "rpad(string(id), 300000) AS wide"
    )
    sizes = [
        row.n_bytes
        for row in map_batches(wide_df, get_batch_sizes, "n_bytes bigint").collect()
    ]
    assert sum(sizes) >= 70 * 300_000 and max(sizes) < 4 << 20
