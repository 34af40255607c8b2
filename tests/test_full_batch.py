import numpy as np
import pytest

from lumaframe.kernels.layers import Dense
from lumaframe.kernels.network import Model, Network
from lumaframe.location import Location
from lumaframe.runtime import get_shared_folder
from lumaframe.training.blocks import BlockFiles
from lumaframe.training.full_batch import train_full_batch
from lumaframe.training.run_folder import RunFolder
from lumaframe.training.updates import Optimizer

NETWORK = Network((Dense(6, activation="elu"), Dense(10)))
OPTIMIZER = Optimizer("adam", 0.001, weight_decay=0.01)

_RNG = np.random.default_rng(3)
INITIAL_MODEL = Model(NETWORK, _RNG.normal(0, 0.02, NETWORK.size))
IMAGES = _RNG.integers(0, 256, (30, 32, 32, 3), np.uint8)
LABELS = np.arange(30) % 10


def examples(spark, n_train: int):
    """Return five partitions of six rows each.

    Only the first ``n_train`` rows are training rows, so trailing partitions may have none.
    """
    rows = [(n < n_train, int(LABELS[n]), IMAGES[n].tobytes()) for n in range(30)]
    rdd = spark.sparkContext.parallelize(rows, 5)
    return spark.createDataFrame(rdd, "is_train boolean, label int, pixels binary")


def reference_full_batch_training(n_train: int, n_updates: int):
    state = OPTIMIZER.start(INITIAL_MODEL.weights)
    curve = []
    while True:
        model = Model(NETWORK, state["raw"])
        gradient = np.zeros(NETWORK.size)
        losses, _ = model.losses(model.scores(IMAGES), LABELS)
        curve.append([state.step, losses[:n_train].mean(), losses[n_train:].mean()])
        if state.step == n_updates:
            return curve, state
        model.add_gradient(IMAGES[:n_train], LABELS[:n_train], gradient)
        OPTIMIZER.apply(state, gradient / n_train, NETWORK)


def test_training_matches_reference_without_reading_blocks_on_driver(
    spark, tmp_path, monkeypatch
):
    for cls, method_name in (BlockFiles, "read"), (Location, "read_arrow"):
        monkeypatch.setattr(
            cls, method_name, lambda *_: pytest.fail("the application read a block")
        )
    folder = Location.resolve(spark, tmp_path)
    scratch_before = get_shared_folder(spark).names()
    train_full_batch(
        examples(spark, 20), INITIAL_MODEL, OPTIMIZER, 1, folder, block_weights=5_000
    )
    curve = train_full_batch(
        examples(spark, 20), INITIAL_MODEL, OPTIMIZER, 3, folder, block_weights=5_000
    )
    monkeypatch.undo()

    expected_curve, expected_state = reference_full_batch_training(20, 3)
    np.testing.assert_allclose(curve, expected_curve, rtol=1e-10)
    np.testing.assert_allclose(
        RunFolder(folder).latest().state.tensors, expected_state.tensors
    )
    assert len(list(tmp_path.glob("checkpoint_tensors.parquet/step=3/block-*"))) == 7
    assert get_shared_folder(spark).names() == scratch_before
    assert (
        train_full_batch(
            examples(spark, 20),
            INITIAL_MODEL,
            OPTIMIZER,
            2,
            folder,
            block_weights=5_000,
        )
        == curve[:3]
    )
    with pytest.raises(ValueError, match="other blocks"):
        train_full_batch(examples(spark, 20), INITIAL_MODEL, OPTIMIZER, 4, folder)


def test_either_split_may_be_empty(spark, tmp_path):
    folder = Location.resolve(spark, tmp_path)
    assert (
        train_full_batch(examples(spark, 0), INITIAL_MODEL, OPTIMIZER, 2, folder) == []
    )
    ((step, train_loss, test_loss),) = train_full_batch(
        examples(spark, 30), INITIAL_MODEL, OPTIMIZER, 0, folder
    )
    assert (step, test_loss) == (0, None) and train_loss > 0
