from types import SimpleNamespace

import numpy as np
import pytest

from lumaframe.batches import to_record_batch
from lumaframe.kernels.layers import Dense
from lumaframe.kernels.network import Model, Network
from lumaframe.training import recipes, trainer
from lumaframe.training.tower_gradients import GradientCodec


def test_wide_net_trial_tower_payload_is_smaller_than_full_gradient():
    recipe = recipes.WIDE_NET_TRIAL
    payload_sizes = []
    zeros = np.zeros(10, np.int64)
    state = recipe.rule.start(np.zeros(recipe.network.size, np.float32))
    pixels = np.zeros((10, 3072), np.uint8)
    shard = to_record_batch(
        pixels=pixels, label=zeros, tower=zeros, row_seed=zeros, batch_seed=zeros
    )

    def fake_gather(values):
        payload_sizes.append(values.nbytes)
        return [values.copy()]

    stage = trainer._MultiStepStage(recipe, SimpleNamespace(blocks=[]), None, gang=1)
    stage._take_step(
        state, [shard], slice(0, len(state["raw"])), SimpleNamespace(gather=fake_gather)
    )
    assert payload_sizes[0] < state["raw"].nbytes / 8


@pytest.mark.parametrize(
    "span", [slice(0, 3072 * 24), slice(29, 50_003), slice(30, 31)]
)
def test_factors_sum_to_full_gradient_for_any_span_and_batch_split(span):
    network = Network((Dense(24, "elu"), Dense(10)))
    rng = np.random.default_rng(3)
    model = Model(network, rng.normal(0, 0.01, network.size).astype(np.float32))
    codec = GradientCodec(network, frozenset([0]))
    expected_grad = 0
    tower_results = []
    for tower, num_rows in ((2, 1), (0, network.rows_per_pass + 3), (1, 7)):
        images = rng.integers(256, size=(num_rows, 32, 32, 3), dtype=np.uint8)
        labels = rng.integers(10, size=num_rows)
        factors = {0: []}
        full_grad, unfactored_grad = np.zeros((2, network.size), np.float32)
        model.add_gradient(images, labels, full_grad)
        metrics = model.add_gradient(images, labels, unfactored_grad, factors=factors)
        tower_results.append(
            (tower, metrics, unfactored_grad, {0: np.vstack(factors[0])})
        )
        expected_grad += full_grad.astype(np.float64)

    towers = codec.unpack(
        codec.pack(task_results)
        for task_results in (tower_results[:2], [], tower_results[2:])
    )
    assert [tower.tally[2] for tower in towers] == [network.rows_per_pass + 3, 7, 1]
    weights, *other_params = network.params
    assert codec.add_up(towers, weights, span) == pytest.approx(
        expected_grad[span], abs=1e-6
    )
    for param in other_params:
        assert np.array_equal(
            codec.add_up(towers, param, param.span), expected_grad[param.span]
        )
