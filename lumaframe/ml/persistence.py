"""Save and load support for this package's stages in ``Pipeline`` and ``PipelineModel``.

Each stage is saved as a directory with standard Spark ML metadata. Fitted stages also store their
arrays as Parquet and their MLlib models in the native format. Nothing is pickled.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)

from lumaframe.location import Location


def make_param(name: str, doc: str, type_converter: Callable) -> Param:
    return Param(Params._dummy(), name, doc, type_converter)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage configured by keyword arguments. ``stage["name"]`` returns a param's value."""

    defaults: Mapping[str, object] = {}

    def __init__(self, **settings):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**settings)

    def __getitem__(self, name: str):
        return self.getOrDefault(name)


class FittedStage(Stage, Model):
    """Base model whose state consists of named ``arrays`` and MLlib sub-models (``parts``)."""

    def __init__(self, parts: Sequence[Model] = (), **arrays: np.ndarray):
        super().__init__()
        self.parts = list(parts)
        self.arrays = {name: np.asarray(a) for name, a in arrays.items()}

    def write(self) -> DefaultParamsWriter:
        return _FittedStageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _FittedStageReader(cls)


class _FittedStageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        stage = self.instance
        folder = Location.resolve(self.sparkSession, path)
        for name, array in stage.arrays.items():
            (folder / f"{name}.parquet").write_arrow(pa.table({"value": array.ravel()}))
        _parallel_map(
            lambda i: stage.parts[i].save(f"{folder}/part{i}"), range(len(stage.parts))
        )
        # Write the metadata last so that a partially saved stage cannot be loaded.
        shapes = {name: array.shape for name, array in stage.arrays.items()}
        extra_metadata = {"arrays": shapes, "parts": len(stage.parts)}
        self.saveMetadata(stage, path, self.sparkSession, extra_metadata)


class _FittedStageReader(DefaultParamsReader):
    def load(self, path: str) -> FittedStage:
        spark = self.sparkSession
        metadata = self.loadMetadata(path, spark)
        folder = Location.resolve(spark, path)
        arrays = {
            name: (folder / f"{name}.parquet")
            .read_arrow()["value"]
            .to_numpy()
            .reshape(shape)
            for name, shape in metadata["arrays"].items()
        }
        part_paths = [f"{folder}/part{i}" for i in range(metadata["parts"])]
        parts = _parallel_map(
            lambda part_path: self.loadParamsInstance(part_path, spark), part_paths
        )
        stage = self.cls(parts, **arrays)._resetUid(metadata["uid"])
        self.getAndSetParams(stage, metadata)
        return stage


def _parallel_map(func: Callable, items: Iterable) -> list:
    """Map ``func`` over ``items`` in a thread pool.

    Saving or loading an MLlib model runs several small Spark jobs that mostly wait.
    """
    with ThreadPoolExecutor() as executor:
        return list(executor.map(func, items))
