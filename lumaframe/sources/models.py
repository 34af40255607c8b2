"""Serialize networks and codebooks to a ``saved_models`` table and load them back."""

from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from lumaframe.functions.text import checkpoint_step
from lumaframe.kernels.layers import Conv, Dense, Dropout, GlobalAveragePool, MaxPool
from lumaframe.kernels.network import Model, Network
from lumaframe.location import Location
from lumaframe.schema import IMAGE_SHAPE
from lumaframe.sources.tables import table_path

_LAYER_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "stride": pa.int32(),
        "activation": pa.string(),
        "shape": pa.list_(pa.int32()),
        "weights": pa.list_(pa.float32()),
        "bias": pa.list_(pa.float32()),
    }
)


def get_completed_checkpoints(saved_models_df: DataFrame, name: str) -> DataFrame:
    """Return the fully written checkpoints of one model, with a ``step`` column."""
    completed_df = saved_models_df.filter((col("model") == name) & col("finished"))
    return completed_df.withColumn("step", checkpoint_step("model_path")).filter(
        "step IS NOT NULL"
    )


def load_models(checkpoints_df: DataFrame) -> list[Model]:
    """Collect ``get_completed_checkpoints`` rows as models. The caller must limit the row count."""
    table = checkpoints_df.select("step", "scaling", "layers").toArrow()
    return [
        _to_model(step.as_py(), scaling.as_py(), layers.values)
        for step, scaling, layers in zip(*table.columns)
    ]


def load_latest_model(saved_models_df: DataFrame, name: str) -> Model | None:
    """Load the completed checkpoint with the highest step, or return None if there is none."""
    return next(iter(load_models(_get_latest_checkpoint(saved_models_df, name))), None)


def load_latest_codebook(
    saved_models_df: DataFrame, name: str = "dictionary"
) -> tuple[np.ndarray, int]:
    """Return the latest completed codebook (one centroid per row) and its step."""
    table = (
        _get_latest_checkpoint(saved_models_df, name)
        .select("step", col("layers")[0].alias("layer"))
        .toArrow()
    )
    if not len(table):
        raise LookupError(f"there is no finished codebook named {name!r}")
    layer = table["layer"][0]
    centroids = layer["weights"].values.to_numpy().reshape(layer["shape"].as_py())
    return centroids.astype(np.float64), table["step"][0].as_py()


def publish_model(model: Model, folder: Location, name: str) -> None:
    """Add the model to the folder's ``saved_models`` table, making it available to evaluators."""
    if model.network.head != "softmax" or model.network.shape != IMAGE_SHAPE:
        raise ValueError(
            "a released model must take whole images and end in softmax logits"
        )
    layers = []
    for layer, params in zip(model.network.layers, model.network.unpack(model.weights)):
        if isinstance(layer, Dropout):
            continue
        layer_config = {
            "kind": layer.kind,
            "stride": getattr(layer, "stride", 1),
            "activation": layer.activation,
            "shape": params["weights"].shape if "weights" in params else None,
        }
        if _to_layer(**layer_config) != layer:
            raise ValueError(f"a released model cannot describe {layer}")
        tensors = {
            param_name: values.astype(np.float32).ravel()
            for param_name, values in params.items()
        }
        layers.append(layer_config | tensors)
    _publish(folder, name, model.step, model.network.scaling, layers)


def publish_codebook(
    centroids: np.ndarray, folder: Location, step: int, name="dictionary"
) -> None:
    """Add the codebook to the folder's ``saved_models`` table."""
    layer_config = {
        "kind": "centres",
        "stride": 1,
        "activation": "none",
        "shape": centroids.shape,
    }
    _publish(
        folder,
        name,
        step,
        None,
        [layer_config | {"weights": centroids.astype(np.float32).ravel()}],
    )


def _publish(
    folder: Location, name: str, step: int, scaling: str | None, layers: list
) -> None:
    row = {
        "model_path": [f"models/{name}/model.ckpt-{step}"],
        "model": [name],
        "saved_at": [datetime.now(timezone.utc)],
        "finished": [True],
        "scaling": pa.array([scaling], pa.string()),
        "layers": pa.array([layers], pa.list_(_LAYER_TYPE)),
    }
    table_dir = Location(table_path(folder, "saved_models"))
    (table_dir / f"{name}-{step}.parquet").write_arrow(pa.table(row))


def _get_latest_checkpoint(saved_models_df: DataFrame, name: str) -> DataFrame:
    return (
        get_completed_checkpoints(saved_models_df, name).orderBy(desc("step")).limit(1)
    )


def _to_layer(kind: str, stride: int, activation: str, shape):
    match kind:
        case "conv":
            return Conv(shape[3], size=shape[0], stride=stride, activation=activation)
        case "dense":
            return Dense(shape[1], activation=activation)
        case "maxpool":
            return MaxPool(activation=activation)
        case "meanpool":
            return GlobalAveragePool(activation=activation)
    raise ValueError(f"unknown kind of layer: {kind!r}")


def _to_model(
    step: int, scaling: str | None, serialized_layers: pa.StructArray
) -> Model:
    fields = ("kind", "stride", "activation", "shape")
    layers = tuple(
        _to_layer(*(layer[field].as_py() for field in fields))
        for layer in serialized_layers
    )
    tensors = [
        layer[param_name]
        for layer in serialized_layers
        for param_name in ("weights", "bias")
    ]
    weights = np.concatenate(
        [tensor.values.to_numpy() for tensor in tensors if tensor.is_valid]
    )
    return Model(Network(layers, scaling or "none"), weights.astype(np.float64), step)
