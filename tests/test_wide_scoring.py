import tracemalloc

import numpy as np
import pytest

from lumaframe.kernels.layers import (
    BatchNorm,
    Conv,
    Dense,
    Dropout,
    FractionalPool,
    MaxPool,
    PassContext,
)
from lumaframe.kernels.network import Model, Network
from lumaframe.schema import Shape
from lumaframe.training import recipes

MIXED_LAYER_NETWORK = Network(
    (
        Conv(64, activation="relu"),
        Conv(72, activation="elu"),
        BatchNorm(False, 1.0),
        FractionalPool(2.0),
        Dropout(0.5),
        Conv(64),
        MaxPool(),
        Conv(64, activation="relu"),
        Dense(10),
    ),
    head="falling_sigmoid",
    shape=Shape(8, 24, 3),
)


def with_random_weights(network: Network, dtype) -> Model:
    weights = np.random.default_rng(1).random(network.size, dtype)
    return Model(network, (weights - 0.5) / 10)


def random_images(count: int) -> np.ndarray:
    return np.random.default_rng(2).integers(0, 256, (count, 32, 32, 3), np.uint8)


@pytest.mark.parametrize("count", [1, 37])
def test_wide_layer_scores_match_direct_convolution(count):
    model = with_random_weights(MIXED_LAYER_NETWORK, np.float64)
    images = random_images(count)
    context = PassContext(7)
    assert MIXED_LAYER_NETWORK.wide_convolutions == [1, 5]
    expected = -model.activations(images, context)[-1].reshape(count, -1)
    np.testing.assert_allclose(
        model.scores(images, context), expected, rtol=0, atol=1e-12
    )


def test_convnet_scores_full_batch_within_memory_limit():
    model = with_random_weights(recipes.CONVNET.network, np.float32)
    images = random_images(model.network.rows_per_pass)
    tracemalloc.start()
    try:
        scores = model.scores(images)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 128 << 20
    expected = model.activations(images[-8:])[-1].reshape(8, -1)
    np.testing.assert_allclose(
        scores[-8:], expected, rtol=0, atol=1e-4 * np.abs(expected).max()
    )
