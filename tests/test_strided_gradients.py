import numpy as np
import pytest

from lumaframe.kernels import layers


@pytest.mark.parametrize("padded", [True, False])
@pytest.mark.parametrize(("size", "stride"), [(3, 2), (2, 2), (1, 2), (3, 3)])
def test_strided_conv_gradient_is_exact_and_skips_unused_taps(
    monkeypatch, size, stride, padded
):
    rng = np.random.default_rng(0)
    layer = layers.Conv(4, size, stride, padded)
    x = rng.normal(size=(2, 9, 8, 3))
    params = {"weights": rng.normal(size=(size, size, 3, 4)), "bias": np.zeros(4)}
    result = layer.forward(x, params, layers.PassContext())
    dy = rng.normal(size=result.output.shape)
    tap_counts = []
    original_gather = layers._gather

    def gather_spy(feature_maps, indices):
        tap_counts.append(indices.size)
        return original_gather(feature_maps, indices)

    monkeypatch.setattr(layers, "_gather", gather_spy)
    assert np.vdot(result.input_gradient(dy), x) == pytest.approx(
        np.vdot(dy, result.output), 1e-10
    )
    assert sum(tap_counts) <= 9 * 8 * size**2 / 3
