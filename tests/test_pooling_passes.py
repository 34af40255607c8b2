import numpy as np

from lumaframe.kernels.layers import Conv, PassContext
from lumaframe.kernels.network import Model
from lumaframe.training.recipes import FRACTIONAL_NET_TRIAL


def test_multi_pass_scoring_reuses_first_convolution_and_matches_separate_passes(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    network = FRACTIONAL_NET_TRIAL.network
    model = Model(network, rng.standard_normal(network.size, np.float32) / 10)
    images = rng.integers(256, size=(3, 32, 32, 3))
    contexts = [PassContext(n) for n in range(10)]
    expected = [model.scores(images, context) for context in contexts]
    called_layers, original_forward = [], Conv.forward

    def forward_spy(layer, x, params, context):
        called_layers.append(context.layer)
        return original_forward(layer, x, params, context)

    monkeypatch.setattr(Conv, "forward", forward_spy)
    assert np.array_equal(model.scores_by_pass(images, contexts), expected)
    assert (called_layers.count(0), called_layers.count(2)) == (1, 10)
