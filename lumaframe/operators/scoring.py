"""Run a network over a table of images: features, scores, activation profiles and gradients."""

import math
from collections import defaultdict
from collections.abc import Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    get,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
)

from lumaframe.batches import (
    Batches,
    iter_chunks,
    image_column,
    map_batches,
    to_record_batch,
    to_nested_list_array,
    to_ndarray,
)
from lumaframe.functions.arrays import array_literal
from lumaframe.functions.scores import count_higher_scores
from lumaframe.kernels.layers import PassContext
from lumaframe.kernels.network import Model, log_softmax
from lumaframe.operators.reduction import KeyedVectors, choose_block_length, sum_by_key
from lumaframe.runtime import share_model
from lumaframe.schema import IMAGE_SHAPE, Shape

PROFILE_SCHEMA = (
    "layer_no int, kind string, n_values bigint, sparsity double, mean double, deviation double, "
    "largest double"
)
GRADIENT_SCHEMA = (
    "shard int, layer_no int, examples bigint, loss double, weight_gradient array<double>, "
    "bias_gradient array<double>"
)
_GRADIENT_BLOCK_SCHEMA = (
    "shard bigint, layer_no bigint, part string, block bigint, examples bigint, loss double, "
    "means array<double>"
)


def compute_network_output(
    model: Model,
    pixels: Column | str = "pixels",
    element_type: str = "double",
    shape: Shape = IMAGE_SHAPE,
) -> Column:
    """Return the last layer's output flattened in pixel order: logits, or a partial model's features.

    Dropout is disabled and normalisation uses stored moments, so each image is scored independently.
    """
    shared_model = _broadcast_if_needed(model)
    dtype = {"double": np.float64, "float": np.float32}[element_type]

    def run_network(images: np.ndarray) -> np.ndarray:
        return shared_model.value.scores(images).astype(dtype, copy=False)

    batch_size = model.network.rows_per_pass
    return image_column(
        run_network, f"array<{element_type}>", shape, pixels, rows=batch_size
    )


def compute_averaged_output(model: Model, num_passes: int, seed: int) -> Column:
    """Return the log of the mean class probabilities, resampling the pooling regions on each pass."""
    shared_model = _broadcast_if_needed(model)
    seeds = np.random.default_rng(seed).integers(2**63, size=num_passes).tolist()

    def run_passes(images: np.ndarray) -> np.ndarray:
        pass_scores = shared_model.value.scores_by_pass(
            images, [PassContext(s) for s in seeds]
        )
        log_probs = [log_softmax(scores) for scores in pass_scores]
        return np.logaddexp.reduce(log_probs, dtype=np.float64) - math.log(num_passes)

    batch_size = model.network.rows_per_pass
    return image_column(
        run_passes, "array<double>", IMAGE_SHAPE, "pixels", rows=batch_size
    )


def compute_precision_at_one(examples: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute precision@1 per model ``step``, scoring all models in a single pass over the data.

    An example counts as a hit when no logit exceeds that of its label.
    """
    shared_models = share_model(
        examples.sparkSession, models, sum(m.weights.nbytes for m in models)
    )

    def run_networks(images: np.ndarray) -> pa.Array:
        logits = np.stack(
            [model.scores(images) for model in shared_models.value], axis=1, dtype=float
        )
        return to_nested_list_array(
            np.concatenate(logits), np.full(len(images), logits.shape[1])
        )

    batch_size = min(model.network.rows_per_pass for model in models)
    outputs = image_column(
        run_networks, "array<array<double>>", IMAGE_SHAPE, "pixels", rows=batch_size
    )
    steps = array_literal([model.step for model in models], "array<bigint>")
    hits = count_if(count_higher_scores("logits", "label") == 0)
    return (
        examples.select("label", posexplode(outputs).alias("model_no", "logits"))
        .withColumn("step", get(steps, "model_no"))
        .groupBy("step")
        .agg(F.count("*").alias("examples"), hits.alias("hits"))
        .withColumn("precision_at_1", expr("hits / examples"))
    )


def profile_activations(images: DataFrame, model: Model) -> DataFrame:
    """Compute the count, sparsity, mean, standard deviation and maximum of each layer's outputs."""
    shared_model = _broadcast_if_needed(model)
    network = model.network

    def compute_partial_stats(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, network.rows_per_pass):
            outputs = [
                y.ravel()
                for y in shared_model.value.activations(
                    to_ndarray(chunk[0], IMAGE_SHAPE)
                )
            ]
            yield to_record_batch(
                layer_no=np.arange(len(outputs), dtype=np.int32),
                n=np.array([y.size for y in outputs]),
                zeros=np.array([np.count_nonzero(y == 0) for y in outputs]),
                total=np.array([y.sum() for y in outputs], np.float64),
                squares=np.array([y @ y for y in outputs], np.float64),
                largest=np.array([y.max() for y in outputs], np.float64),
            )

    schema = "layer_no int, n bigint, zeros bigint, total double, squares double, largest double"
    layer_kinds = lit([layer.kind for layer in network.layers])
    variance = expr("greatest(sum(squares) / sum(n) - pow(sum(total) / sum(n), 2), 0D)")
    return (
        map_batches(images.select("pixels"), compute_partial_stats, schema)
        .groupBy("layer_no")
        .agg(
            get(layer_kinds, "layer_no").alias("kind"),
            F.sum("n").alias("n_values"),
            expr("sum(zeros) / sum(n)").alias("sparsity"),
            expr("sum(total) / sum(n)").alias("mean"),
            sqrt(variance).alias("deviation"),
            F.max("largest").alias("largest"),
        )
    )


def compute_gradients_by_shard(
    examples: DataFrame, shard: Column, model: Model
) -> DataFrame:
    """Compute the mean loss and its gradient per ``shard`` and layer; shard -1 covers all rows.

    Shards are logical: each can span any number of tasks, so the images are never shuffled.
    """
    shared_model = _broadcast_if_needed(model)
    num_params = model.network.size
    block_length = choose_block_length(num_params)
    blocks = [
        (param, slice(start, min(start + block_length, param.span.stop)))
        for param in model.network.params
        for start in range(param.span.start, param.span.stop, block_length)
    ]

    def compute_partial_gradients(batches: Batches) -> KeyedVectors:
        totals = defaultdict(lambda: np.zeros(num_params + 3))
        for chunk in iter_chunks(batches, 1024):
            images = to_ndarray(chunk["pixels"], IMAGE_SHAPE)
            labels = chunk["label"].to_numpy()
            shard_ids = chunk["shard"].to_numpy()
            for shard_id in np.unique(shard_ids):
                mask = shard_ids == shard_id
                total = totals[int(shard_id)]
                total[num_params:] += shared_model.value.add_gradient(
                    images[mask], labels[mask], total[:num_params]
                )
        if totals:
            totals[-1] = sum(totals.values())
        for shard_id, total in totals.items():
            for block_no, (_, span) in enumerate(blocks):
                yield shard_id * len(blocks) + block_no, np.append(
                    total[span], total[num_params:]
                )

    def compute_block_means(key: int, total: np.ndarray) -> pa.RecordBatch:
        (shard_id, block_no), (loss, _, count) = divmod(key, len(blocks)), total[-3:]
        param = blocks[block_no][0]
        row = {
            "shard": shard_id,
            "layer_no": param.layer_no,
            "part": param.name,
            "block": block_no,
        }
        row |= {
            "examples": int(count),
            "loss": loss / count,
            "means": total[:-3] / count,
        }
        return pa.RecordBatch.from_pylist([row])

    def assemble_gradient(param_name: str) -> Column:
        param_blocks = collect_list(
            when(col("part") == param_name, struct("block", "means"))
        )
        return flatten(sort_array(param_blocks)["means"])

    sharded_df = examples.select(shard.alias("shard"), "label", "pixels")
    return (
        sum_by_key(
            sharded_df,
            compute_partial_gradients,
            compute_block_means,
            _GRADIENT_BLOCK_SCHEMA,
        )
        .groupBy(*[col(name).cast("int").alias(name) for name in ("shard", "layer_no")])
        .agg(
            F.max("examples").alias("examples"),
            F.max("loss").alias("loss"),
            assemble_gradient("weights").alias("weight_gradient"),
            assemble_gradient("bias").alias("bias_gradient"),
        )
    )


def _broadcast_if_needed(model: Model):
    """Share the model with executors, unless its weights are in files that tasks read directly."""
    if not isinstance(model.weights, np.ndarray):
        return SimpleNamespace(value=model)
    return share_model(SparkSession.active(), model, model.weights.nbytes)
