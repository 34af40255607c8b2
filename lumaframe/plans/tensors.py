"""Jobs that process checkpoint weights and per-tower tensors from training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lumaframe.location import Location
from lumaframe.operators import checkpoints, towers
from lumaframe.runtime import Output, resolve_output_folder
from lumaframe.sources.checkpoint_store import CheckpointStore
from lumaframe.sources.inputs import Inputs, Source, read_table
from lumaframe.sources.text import write_report
from lumaframe.training.block_table import VALUES_PER_BLOCK, BlockTable
from lumaframe.training.recipes import CONVNET


def merge_checkpoint_store(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Upsert completed tensors into the checkpoint store in ``output`` and return its index."""
    store = CheckpointStore(
        spark, resolve_output_folder(spark, output, "checkpoint-store")
    )
    store.merge(read_table(spark, source, "checkpoint_tensors"))
    return store.index().select(
        "run_id",
        "step",
        "checkpoint_path",
        "tensors",
        "n_values",
        "saved_at",
        "is_latest",
    )


def compact_checkpoint_store(
    spark: SparkSession, source: Source, output: Output = None, keep: int = 5
) -> DataFrame:
    """Compact the store in ``output`` to each run's ``keep`` highest steps and return its tensors.

    Checkpoints from any input tables are merged first. ``obsolete.txt`` lists the folders from
    earlier sessions that the store no longer needs; delete them once there are no active readers.
    """
    folder = resolve_output_folder(spark, output, "checkpoint-store")
    store = _open_updated_store(spark, source, folder)
    store.compact(keep)
    write_report(folder, "obsolete.txt", *map(str, store.obsolete()))
    return store.tensors().drop("n_values")


def restore_from_checkpoint_store(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Return each run's latest weights from the store in ``output``, using its index.

    Moving averages are preferred. Checkpoints from any input tables are merged first.
    """
    store = _open_updated_store(
        spark, source, resolve_output_folder(spark, output, "checkpoint-store")
    )
    weights = checkpoints.select_inference_weights(store.restore())
    return weights.select("run_id", "param", "step", "slot", "shape", "vals")


def restore_latest_checkpoints(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run's latest completed weights for inference, preferring moving averages."""
    latest_tensors = checkpoints.get_latest_tensors(
        read_table(spark, source, "checkpoint_tensors")
    )
    weights = checkpoints.select_inference_weights(latest_tensors)
    return weights.select("run_id", "param", "step", "slot", "shape", "vals")


def average_checkpoint_weights(
    spark: SparkSession, source: Source, max_decay: float = 0.9999
) -> DataFrame:
    """Compute the exponential moving average of each run's raw weights over its checkpoints."""
    tensors = read_table(spark, source, "checkpoint_tensors")
    return checkpoints.compute_ema_weights(tensors, max_decay)


def weight_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate percentiles of raw weights per run and parameter, across checkpoints."""
    raw_weights = read_table(spark, source, "checkpoint_tensors").filter("slot = 'raw'")
    return checkpoints.compute_value_percentiles(
        checkpoints.get_completed_tensors(raw_weights),
        checkpoints.PARAM_KEY,
        percents=[1, 25, 50, 75, 99],
    )


def average_tower_gradients(spark: SparkSession, source: Source) -> DataFrame:
    """Average each step's gradients and losses across towers, weighted by example count."""
    tensors = read_table(spark, source, "tower_tensors").filter(
        "kind IN ('gradient', 'loss')"
    )
    return towers.average_across_towers(tensors)


def apply_tower_gradients(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    until_step: int | None = None,
    block_values: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Apply tower-averaged gradients to each run's earliest finite weights using Adam.

    Weights, moments and update counts are persisted in ``output``, in blocks of ``block_values``.
    Subsequent calls resume from that state with later steps, so no gradient is applied twice.
    Gradients with non-finite values or a mismatched length are skipped.
    """
    table = BlockTable(
        spark, resolve_output_folder(spark, output, "weight-blocks"), CONVNET.rule
    )
    initial_weights = checkpoints.get_first_finite_weights(
        read_table(spark, source, "checkpoint_tensors")
    )
    tower_gradients = read_table(spark, source, "tower_tensors").filter(
        "kind = 'gradient'"
    )
    if until_step is not None:
        tower_gradients = tower_gradients.filter(col("step") <= until_step)
    mean_gradients = towers.average_across_towers(tower_gradients).filter(
        "status = 'ok'"
    )
    gradients = mean_gradients.selectExpr(
        "run_id", "base_name AS param", "step", "mean_vals AS vals"
    )
    table.advance(initial_weights, gradients, block_values)
    return table.tensors().withColumnRenamed("raw", "weights")


def tensor_histograms(spark: SparkSession, source: Source, bins: int = 10) -> DataFrame:
    """Compute activation and gradient histograms per step and layer, across all towers."""
    tensors = read_table(spark, source, "tower_tensors").filter(
        "kind IN ('activation', 'gradient')"
    )
    return towers.histograms(tensors, bins)


def activation_sparsity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraction of zero activations per layer and step. Near 1 indicates dead units."""
    activations = read_table(spark, source, "tower_tensors").filter(
        "kind = 'activation'"
    )
    return towers.compute_sparsity(activations).selectExpr(
        "run_id", "step", "base_name AS layer", "n_values", "n_zeros", "sparsity"
    )


def _open_updated_store(
    spark: SparkSession, source: Source, folder: Location
) -> CheckpointStore:
    store = CheckpointStore(spark, folder)
    if Inputs.of(source).tables:
        store.merge(read_table(spark, source, "checkpoint_tensors"))
    return store
