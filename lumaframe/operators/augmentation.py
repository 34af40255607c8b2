"""Random image augmentations that are exactly reproducible for a given seed.

Each augmentation defines its random draws as columns and applies them to a batch of images. Spark
computes the draws from each row's key, and all augmentations then run in a single Arrow pass.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, sequence

from lumaframe.batches import image_column, expand_struct
from lumaframe.functions.random import KeyedRandom
from lumaframe.kernels import imaging
from lumaframe.schema import IMAGE_SHAPE, Shape

RandomDraws = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Shift:
    """Translate with zero padding: output pixel ``(y, x)`` is input pixel ``(y + dy, x + dx)``."""

    limit: int = 5

    def draws(self, rng: KeyedRandom) -> dict[str, Column]:
        return {
            name: rng.integer(name, -self.limit, self.limit) for name in ("dy", "dx")
        }

    def apply(self, images: np.ndarray, draws: RandomDraws) -> np.ndarray:
        padding = (self.limit, self.limit)
        padded = np.pad(images, ((0, 0), padding, padding, (0, 0)))
        top = draws["dy"] + self.limit
        left = draws["dx"] + self.limit
        return imaging.crop(padded, top, left, images.shape[1:3])


@dataclass(frozen=True)
class Crop:
    """Crop a square at a random offset of up to ``max_offset`` from the top-left corner."""

    size: int = 24
    max_offset: int = 7

    def draws(self, rng: KeyedRandom) -> dict[str, Column]:
        return {
            name: rng.integer(name, 0, self.max_offset) for name in ("crop_y", "crop_x")
        }

    def apply(self, images: np.ndarray, draws: RandomDraws) -> np.ndarray:
        return imaging.crop(
            images, draws["crop_y"], draws["crop_x"], (self.size, self.size)
        )


@dataclass(frozen=True)
class Flip:
    """Randomly flip horizontally, or vertically if ``vertical``. ``name`` is the draw's column."""

    name: str = "flipped"
    vertical: bool = False
    probability: float = 0.5

    def draws(self, rng: KeyedRandom) -> dict[str, Column]:
        return {self.name: rng.chance(self.name, self.probability)}

    def apply(self, images: np.ndarray, draws: RandomDraws) -> np.ndarray:
        flip_mask = draws[self.name]
        result = images.copy()
        result[flip_mask] = np.flip(images[flip_mask], axis=1 if self.vertical else 2)
        return result


@dataclass(frozen=True)
class Rotate:
    """Rotate about the centre by up to ``max_degrees`` in either direction."""

    max_degrees: float = 15

    def draws(self, rng: KeyedRandom) -> dict[str, Column]:
        return {"angle": rng.uniform("angle", -self.max_degrees, self.max_degrees)}

    def apply(self, images: np.ndarray, draws: RandomDraws) -> np.ndarray:
        return imaging.rotate(images, draws["angle"])


@dataclass(frozen=True)
class Brightness:
    """Add a per-image offset between ``-max_delta`` and ``max_delta``, without clipping."""

    max_delta: float = 63

    def draws(self, rng: KeyedRandom) -> dict[str, Column]:
        return {"delta": rng.uniform("delta", -self.max_delta, self.max_delta)}

    def apply(self, images: np.ndarray, draws: RandomDraws) -> np.ndarray:
        return images + draws["delta"][:, None, None, None]


@dataclass(frozen=True)
class Contrast:
    """Scale each channel about its own mean by a per-image factor."""

    lower: float = 0.2
    upper: float = 1.8

    def draws(self, rng: KeyedRandom) -> dict[str, Column]:
        return {"factor": rng.uniform("factor", self.lower, self.upper)}

    def apply(self, images: np.ndarray, draws: RandomDraws) -> np.ndarray:
        channels = np.moveaxis(images, 3, 1).astype(np.float64, order="C")
        means = channels.mean(axis=(2, 3), keepdims=True)
        return np.moveaxis(
            (channels - means) * draws["factor"][:, None, None, None] + means, 1, 3
        )


Augmentation = Shift | Crop | Flip | Rotate | Brightness | Contrast


def build_draw_columns(
    augmentations: Sequence[Augmentation], rng: KeyedRandom
) -> dict[str, Column]:
    """Return the random draw columns for all ``augmentations``, keyed by name."""
    return {
        name: draw for step in augmentations for name, draw in step.draws(rng).items()
    }


def apply_augmentations(
    augmentations: Sequence[Augmentation], images: np.ndarray, draws: RandomDraws
) -> np.ndarray:
    for step in augmentations:
        images = step.apply(images, draws)
    return images


def replicate_rows(images_df: DataFrame, num_copies: int) -> DataFrame:
    """Replicate each row. Include ``copy_no`` in the random key to augment copies differently."""
    return images_df.withColumn(
        "copy_no", explode(sequence(lit(0), lit(num_copies - 1)))
    )


def augment(
    images_df: DataFrame,
    augmentations: Sequence[Augmentation],
    draws: KeyedRandom | Mapping[str, Column],
    standardize: bool = False,
    shape: Shape = IMAGE_SHAPE,
) -> DataFrame:
    """Apply ``augmentations`` to ``pixels`` in order, and add the random draws as columns.

    ``draws`` is either a random generator or explicit draw columns. With ``standardize``,
    ``pixels`` is replaced by the augmented image's ``mean``, ``deviation`` and standardised
    ``tensor``.
    """
    draw_cols = dict(
        build_draw_columns(augmentations, draws)
        if isinstance(draws, KeyedRandom)
        else draws
    )
    draw_names = list(draw_cols)
    if standardize:
        return_type = "mean double, deviation double, tensor array<float>"
    elif any(isinstance(step, Brightness | Contrast) for step in augmentations):
        return_type = "pixels array<double>"
    else:
        return_type = f"pixels {images_df.schema['pixels'].dataType.simpleString()}"

    def augment_images(images: np.ndarray, *draw_values: np.ndarray) -> dict:
        augmented = apply_augmentations(
            augmentations, images, dict(zip(draw_names, draw_values))
        )
        if not standardize:
            return {"pixels": augmented}
        tensor, mean, stddev = imaging.standardize(augmented)
        return {"mean": mean, "deviation": stddev, "tensor": tensor.astype(np.float32)}

    result = image_column(
        augment_images, return_type, shape, "pixels", *draw_names, rows=64
    )
    return expand_struct(images_df.withColumns(draw_cols), result, "pixels")


def apply_dropout(
    images_df: DataFrame,
    keep_prob: float,
    rng: KeyedRandom,
    divisor: float = 256,
    shape: Shape = IMAGE_SHAPE,
) -> DataFrame:
    """Replace ``pixels`` with a random mask ``kept`` and the masked, rescaled ``tensor``.

    Retained values are divided by ``keep_prob`` (inverted dropout) to preserve expected values.
    """

    def mask_images(images: np.ndarray, seeds: np.ndarray) -> dict:
        mask = imaging.keep_mask(seeds, images.shape[1:], keep_prob)
        return {
            "kept": mask,
            "tensor": (images * mask / (divisor * keep_prob)).astype(np.float32),
        }

    return_type = "kept array<boolean>, tensor array<float>"
    result = image_column(
        mask_images, return_type, shape, "pixels", rng.bits("dropout"), rows=64
    )
    return expand_struct(images_df, result, "pixels")
