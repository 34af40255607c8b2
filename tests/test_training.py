import inspect
import math
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from lumaframe import runtime
from lumaframe.batches import to_ndarray
from lumaframe.kernels.layers import (
    BatchNorm,
    Conv,
    Dense,
    Dropout,
    FractionalPool,
    GlobalAveragePool,
    MaxPool,
    PassContext,
)
from lumaframe.kernels.network import Model, Network
from lumaframe.location import Location
from lumaframe.operators import reduction
from lumaframe.plans import models, monitoring, tensors, training, trials
from lumaframe.plans.common import read_trainable_records
from lumaframe.schema import IMAGE_SHAPE, Shape
from lumaframe.sources.inputs import Inputs
from lumaframe.sources.models import publish_model
from lumaframe.training import recipes, trainer
from lumaframe.training.run import TrainingRun
from lumaframe.training.run_folder import RunFolder
from lumaframe.training.schedule import BatchSchedule
from lumaframe.training.sharded_state import ShardedState
from lumaframe.training.starts import initialize_weights
from lumaframe.training.updates import Optimizer
from tests.support import naive
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_rows,
    is_close,
    read_text_lines,
    write_tables,
)


def load_latest_checkpoint(spark, run_dir):
    return RunFolder(Location.resolve(spark, run_dir)).latest()


def logged_steps(run_dir, metric: str) -> list[int]:
    log = (run_dir / "accuracy.txt").read_text()
    return [int(step) for step in re.findall(rf"iteration (\d+) {metric}:", log)]


def compute_holdout_accuracy(rows: list[dict]) -> float:
    eval_rows = [r for r in rows if r.get("role") != "fit" and r.get("scored", True)]
    return np.mean(
        [r["prediction"] == r["label"] for r in eval_rows if r["label"] in range(10)]
    )


@pytest.mark.parametrize(
    ("layers", "head"),
    [
        (
            (
                Dropout(0.3),
                Conv(3, activation="elu"),
                MaxPool(),
                Dense(5, "relu"),
                Dropout(0.5),
            ),
            "softmax",
        ),
        (
            (
                Conv(2),
                Conv(3, stride=2, activation="relu6"),
                Conv(4, 2, 2),
                GlobalAveragePool(),
            ),
            "softmax",
        ),
        (
            (
                Conv(2, 2, padded=False),
                FractionalPool(),
                Conv(2, 3, 2, padded=False),
                MaxPool(2, 1),
            ),
            "softmax",
        ),
        (
            (Conv(2), BatchNorm(True, 1e-3), Conv(2, 5), BatchNorm(False, 1e-3, "elu")),
            "softmax",
        ),
        ((Dense(4, "falling_sigmoid"),), "falling_sigmoid"),
    ],
)
def test_gradients_match_finite_differences(layers, head):
    network = Network((*layers, Dense(10)), head=head, shape=Shape(9, 8, 3))
    rng = np.random.default_rng(0)
    images = rng.integers(0, 256, (6, 9, 8, 3))
    labels = rng.integers(0, 10, 6)
    weights = rng.normal(0, 0.4, network.size)
    context = PassContext(3, np.arange(6))

    def compute_loss(params: np.ndarray, gradient: np.ndarray) -> float:
        return Model(network, params).add_gradient(images, labels, gradient, context)[0]

    gradient, scratch = np.zeros((2, network.size))
    compute_loss(weights, gradient)
    for span in network.spans("weights", "bias", "scale", "shift"):
        delta = np.zeros(network.size)
        delta[span] = 1e-7 * rng.normal(size=span.stop - span.start)
        loss_diff = compute_loss(weights + delta, scratch) - compute_loss(
            weights - delta, scratch
        )
        assert loss_diff / 2 == pytest.approx(delta @ gradient, rel=1e-5, abs=1e-12)


@pytest.mark.parametrize(
    ("recipe", "millions"),
    [
        (recipes.CONVNET, 42.8),
        (recipes.SIGMOID_NET, 42.8),
        (recipes.ALLCONV_ELU, 1.37),
        (recipes.ALLCONV_RELU, 1.37),
        (recipes.ALLCONV_RELU6, 1.37),
        (recipes.ALLCONV_NESTEROV, 1.14),
        (recipes.FRACTIONAL_NET, 10.8),
        (recipes.BATCHNORM_NET, 12.2),
        (recipes.LENET, 0.664),
        (recipes.SMALL_NET, 1.18),
        (recipes.SMALL_NORMALIZED_NET, 4.26),
        (recipes.WIDE_NET, 780),
    ],
)
def test_full_recipes_have_expected_parameter_counts(recipe, millions):
    spans = recipe.network.spans("weights", "bias", "scale", "shift")
    assert sum(span.stop - span.start for span in spans) / 1e6 == pytest.approx(
        millions, rel=0.005
    )
    assert recipe.network.shapes[-1] == (1, 1, 10)
    assert recipe.adjusted() == recipe


@pytest.mark.parametrize(
    ("rule", "slot", "expected"),
    [
        (Optimizer("descent", 0.1, rate_decay=0.5), "raw", 0.7),
        (Optimizer("descent", 0.1, weight_decay=1), "raw", 0.43),
        (
            Optimizer("descent", 0.1, average_decay=0.2),
            "averaged",
            0.2 * 9.2 / 11 + 0.8 * 0.6,
        ),
        (Optimizer("nesterov", 0.1), "raw", 1 - 0.38 - 0.542),
        (Optimizer("adam", 0.1), "raw", 0.8),
        (
            Optimizer("adadelta", 1, energy_decay=0.75, epsilon=3),
            "raw",
            1 - 3**0.5 - 2 * (15 / 19) ** 0.5,
        ),
    ],
)
def test_two_optimizer_steps_match_hand_computed_values(rule, slot, expected):
    state = rule.start(np.ones(2))
    for _ in range(2):
        rule.apply(state, np.full(2, 2.0), Network((Dense(1),), shape=Shape(1, 1, 1)))
    assert state[slot][0] == pytest.approx(expected)


def test_weight_initializers():
    network = Network(
        (Conv(7, activation="relu"), Dense(12, "relu"), Dense(10)), scaling="none"
    )
    filters = network.unpack(initialize_weights(network, "orthogonal", 1))[0]["weights"]
    assert is_close(np.einsum("yxci,yxcj->ij", filters, filters), np.eye(7), 1e-5)
    assert (
        0.099
        < np.abs(initialize_weights(network, "truncated", 1, gain=0.05)).max()
        <= 0.1
    )

    score_fn = Model(network, initialize_weights(network, "mirrored", 1)).scores
    a, b = np.random.default_rng(0).normal(size=(2, 1, 32, 32, 3))
    assert (
        is_close(score_fn(a - b), score_fn(a) - score_fn(b), 1e-4)
        and score_fn(a).std() > 0.1
    )


@pytest.mark.parametrize(
    ("job", "method", "rate", "batch_size", "length", "intervals"),
    [
        ("train_convnet_and_predict", "adam", 0.0002, 100, 80_000, [100, 5_000]),
        ("train_convnet_full_width", "adam", 0.0002, 100, 80_000, [100, 5_000]),
        ("train_convnet_sharded", "adam", 0.0002, 500, 80_000, [100, 5_000]),
        ("preprocess_train_and_predict", "adam", 0.0002, 100, 80_000, [100, 5_000]),
        ("train_allconv_resumable", "descent", 0.1, 100, 180_000, [100, 1_000, 10_000]),
        ("train_allconv_from_files", "descent", 0.1, 128, 1_000_000, [10, 100]),
        ("train_relu6_towers_and_predict", "descent", 0.1, 400, 50_000, [50, 1_000]),
        ("train_fractional_pool_net", "adam", 0.00002, 100, 180_000, [100, 10_000]),
        ("train_batchnorm_net", "adam", 0.001, 100, 100_000, [100, 5_000]),
        ("train_sigmoid_net", "adam", 0.0002, 100, 80_000, [5_000]),
        ("train_epochs_with_report", "adam", 0.01, 100, 50, []),
        ("train_small_convnet", "adam", 0.001, 128, 2_000, [50]),
        ("train_small_normalized_net", "adam", 0.01, 150, 2_000, [50]),
        ("train_wide_net_with_validation", "adadelta", 1, 50, 100, []),
    ],
)
def test_jobs_default_to_full_recipe_and_trials_only_scale_it_down(
    monkeypatch, job, method, rate, batch_size, length, intervals
):
    parameters = inspect.signature(getattr(training, job)).parameters
    full = parameters["recipe"].default
    assert (full.rule.method, full.rule.rate, full.batch_size) == (
        method,
        rate,
        batch_size,
    )
    assert (full.epochs or full.steps) == length
    assert [
        p.default for name, p in parameters.items() if name.endswith("_every")
    ] == intervals

    monkeypatch.setattr(training, job, lambda spark, source, recipe: recipe)
    trial = getattr(trials, job)(None, None)
    scaled_up = trial.adjusted(rate=rate, steps=full.steps, epochs=full.epochs)
    assert (
        replace(scaled_up, network=replace(trial.network, layers=full.network.layers))
        == full
    )
    for trial_layer, full_layer in zip(
        trial.network.layers, full.network.layers, strict=True
    ):
        assert {
            name for name, _ in vars(trial_layer).items() ^ vars(full_layer).items()
        } <= {"units", "rate"}


@pytest.mark.parametrize("rows", [400, 400_000])
@pytest.mark.parametrize(
    "recipe",
    [recipes.CONVNET_TRIAL, recipes.CONVNET_SHARDED_TRIAL, recipes.ALLCONV_RELU6_TRIAL],
)
def test_each_step_is_one_evenly_sharded_batch_at_any_table_size(spark, recipe, rows):
    schedule = BatchSchedule(spark.range(rows), ["id"], recipe)
    sampled = collect_rows(schedule.between(0, 3))
    batch_size = min(recipe.batch_size, rows)
    assert schedule.steps == recipe.steps
    assert len({(row["step"], row["id"]) for row in sampled}) == 3 * batch_size
    assert Counter((row["step"], row["tower"]) for row in sampled) == Counter(
        (step, slot % recipe.towers) for step in range(3) for slot in range(batch_size)
    )


def test_epoch_has_one_update_per_batch(spark):
    schedule = BatchSchedule(
        spark.range(10_007), ["id"], recipes.WIDE_NET_TRIAL.adjusted(epochs=2)
    )
    rows = collect_rows(schedule.between(0, schedule.steps), "step")
    assert list(Counter(row["step"] for row in rows).values()) == ([7] + [50] * 200) * 2
    assert sorted(row["id"] for row in rows[:10_007]) == list(range(10_007))


@pytest.mark.parametrize(
    "changes", [{}, {"order": "shuffled"}, {"order": "shuffled", "epochs": 3}]
)
def test_chunked_schedule_matches_full_schedule(spark, changes):
    recipe = recipes.CONVNET_TRIAL.adjusted(steps=9, **changes)
    schedule = BatchSchedule(spark.range(457), ["id"], recipe)
    chunked_rows = collect_rows(schedule.between(0, 4)) + collect_rows(
        schedule.between(4, 9)
    )
    assert_same_rows(schedule.between(0, 9), chunked_rows)


@pytest.mark.parametrize(
    ("first", "towers"),
    [
        ((), 3),
        ((Conv(2), BatchNorm(False, 0.001, "elu")), 1),
        ((Conv(2), BatchNorm(False, 0.001, "elu"), Conv(2), BatchNorm(True, 0.001)), 4),
    ],
)
def test_distributed_training_matches_local_loop(
    spark, tiny, monkeypatch, first, towers
):
    monkeypatch.setattr(trainer, "STAGE_ROWS", 0)
    monkeypatch.setattr(trainer, "SPAN_ROWS", 50)
    monkeypatch.setattr(trainer, "FACTORED_WEIGHTS", 0)
    network = Network((*first, Dense(40, "elu"), Dense(10)))
    optimizer = Optimizer("adam", 0.001, epsilon=0.001)
    recipe = recipes.Recipe(
        network, optimizer, 25, steps=5, towers=towers, block_weights=20_000
    )
    examples = read_trainable_records(spark, tiny)
    schedule = BatchSchedule(examples, ["record_id"], recipe)
    sampled = (
        schedule.between(0, 5).join(examples, "record_id").toArrow().sort_by("step")
    )
    state = ShardedState.new(spark, recipe)
    local_state = state.collect()

    for progress in trainer.train(examples, schedule, state):
        batch = sampled[25 * local_state.step :][:25]
        gradient = np.zeros(network.size, np.float32)
        images = to_ndarray(batch["pixels"], IMAGE_SHAPE)
        labels = batch["label"].to_numpy()
        loss = Model(network, local_state["raw"]).add_gradient(
            images, labels, gradient, PassContext(0, labels)
        )
        optimizer.apply(local_state, gradient / 25, network)
        assert (progress.examples, progress.loss) == (
            25,
            pytest.approx(loss[0] / 25, rel=1e-4),
        )
    assert state.step == 5 and is_close(
        state.collect().tensors, local_state.tensors, 1e-5
    )


def test_rejects_settings_that_change_the_algorithm(spark, tiny, tmp_path):
    with pytest.raises(ValueError, match="equal shards"):
        training.train_convnet_sharded(spark, tiny, recipe=recipes.CONVNET)
    with pytest.raises(ValueError, match="softmax"):
        publish_model(Model(recipes.SIGMOID_NET.network, None), tmp_path, "sigmoid")


def test_four_equal_shards_match_single_shard_update(spark, odd):
    recipe = recipes.CONVNET_SHARDED_TRIAL.adjusted(
        steps=2, batch_size=40, method="descent", rate=0.1
    )
    for order, shard_sizes in (("random", [10, 10, 10, 9]), ("shuffled", [10] * 4)):
        first_step = BatchSchedule(
            spark.range(39), ["id"], recipe.adjusted(order=order)
        ).between(0, 1)
        assert sorted(first_step.groupBy("tower").count().collect()) == list(
            enumerate(shard_sizes)
        )

    examples = read_trainable_records(spark, odd)
    initial_weights = initialize_weights(recipe.network, recipe.start, recipe.seed)
    states = {towers: ShardedState.new(spark, recipe) for towers in (1, 4)}
    runs = [
        trainer.train(
            examples,
            BatchSchedule(examples, ["record_id"], recipe.adjusted(towers=n)),
            state,
        )
        for n, state in states.items()
    ]
    for _ in zip(*runs, strict=True):
        assert is_close(states[4].collect()["raw"], states[1].collect()["raw"], 1e-7)
        # Sync the weights after each step; rounding error could otherwise flip a max-pool tie.
        for block in states[1].files.blocks:
            states[4].files.write_state(
                block, states[1].files.read_state(block).tensors
            )
    assert states[4].step == 2 and not is_close(
        states[4].collect()["raw"], initial_weights, 1e-3
    )


def test_interrupted_run_resumes_to_same_weights(spark, tiny, tmp_path, monkeypatch):
    recipe = recipes.ALLCONV_ELU_TRIAL.adjusted(
        steps=6, decay_every=3, rate_decay=0.5, towers=2
    )
    expected = collect_rows(
        training.train_allconv_resumable(spark, tiny, tmp_path / "whole", recipe)
    )

    def raise_interrupt(run):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(TrainingRun, "write_test_predictions", raise_interrupt)
        patch.setattr(trainer, "STAGE_ROWS", 0)
        training.train_allconv_resumable(
            spark, tiny, tmp_path / "parts", recipe, save_every=4
        )
    assert load_latest_checkpoint(spark, tmp_path / "parts").state.step == 4

    assert_same_rows(
        training.train_allconv_resumable(spark, tiny, tmp_path / "parts", recipe),
        expected,
    )
    run_dirs = [tmp_path / "whole", tmp_path / "parts"]
    assert np.array_equal(
        *(load_latest_checkpoint(spark, run_dir).state.tensors for run_dir in run_dirs)
    )
    assert len({(run_dir / "accuracy.txt").read_text() for run_dir in run_dirs}) == 1
    with pytest.raises(ValueError, match="another network"):
        trials.train_convnet_and_predict(spark, tiny, output=tmp_path / "parts")


def test_completed_run_predicts_new_test_rows_but_rejects_training_changes(
    spark, tiny, tmp_path
):
    def run_job(records: list[dict], **overrides):
        recipe = recipes.SIGMOID_NET_TRIAL.adjusted(
            **{"steps": 2, "towers": 2} | overrides
        )
        tables = write_tables(tmp_path / str(len(records)), image_records=records)
        return collect_rows(
            training.train_sigmoid_net(spark, tables, tmp_path, recipe), "record_id"
        )

    records = read_rows(tiny, "image_records")
    train_copies = [
        r | {"record_id": -r["record_id"] - 1} for r in records if r["split"] == "train"
    ]
    before = run_job(records)
    after = run_job(records + [r | {"split": "test"} for r in train_copies])
    assert len(after) > len(before) and after[-len(before) :] == before
    assert read_text_lines(tmp_path / "prediction.txt") == [
        str(row["prediction"]) for row in after
    ]
    assert logged_steps(tmp_path, "loss") == [1, 2]

    for extra_records, overrides, expected_error in [
        (train_copies[:9], {}, "other examples"),
        ([], {"rate": 0.5}, "other settings"),
        ([], {"steps": 1}, "past step 1"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            run_job(records + extra_records, **overrides)


def test_resuming_learning_curve_rejects_different_settings_or_data(
    spark, tiny, odd, tmp_path
):
    models.descend_with_adam(spark, tiny, tmp_path, updates=1)
    with pytest.raises(ValueError, match="other settings"):
        models.descend_with_adam(spark, tiny, tmp_path, updates=2, rate=0.1)
    other_inputs = Inputs(odd, models=f"{tiny}/saved_models.parquet")
    with pytest.raises(ValueError, match="other examples"):
        models.descend_with_adam(spark, other_inputs, tmp_path)


def test_periodic_callbacks_and_ten_pass_prediction_averaging(spark, tiny, tmp_path):
    recipe = recipes.FRACTIONAL_NET_TRIAL.adjusted(steps=7, towers=2)
    result = training.train_fractional_pool_net(
        spark, tiny, tmp_path, recipe, 2, predict_every=5
    )
    assert logged_steps(tmp_path, "loss") == [2, 4, 6, 7]
    assert logged_steps(tmp_path, "test accuracy") == [5, 7]
    assert RunFolder(Location.resolve(spark, tmp_path)).saved_steps() == [5, 7]

    model = load_latest_checkpoint(spark, tmp_path).model()
    test_images = np.array(
        [r["image"] for r in naive.valid_records(tiny) if r["split"] == "test"]
    )
    seeds = np.random.default_rng(recipe.seed).integers(2**63, size=10).tolist()
    pass_probs = np.array(
        [
            list(map(naive.softmax, model.scores(test_images, PassContext(s))))
            for s in seeds
        ]
    )
    saved_rows = sorted(
        read_rows(tmp_path, "predictions"), key=lambda row: row["record_id"]
    )
    mean_probs = np.exp([row["logits"] for row in saved_rows if row["role"] == "test"])
    assert pass_probs.std(axis=0).min() > 0 and is_close(
        mean_probs, pass_probs.mean(axis=0), 1e-5
    )
    predicted = [
        row["prediction"]
        for row in collect_rows(result.filter("role = 'test'"), "record_id")
    ]
    assert predicted == mean_probs.argmax(axis=1).tolist()
    assert read_text_lines(tmp_path / "prediction.txt") == list(map(str, predicted))


def test_history_records_every_step_across_restarts(spark, small, tmp_path):
    recipe = recipes.CONVNET_TRIAL.adjusted(steps=3, towers=2)
    initial_rows = collect_rows(
        training.train_convnet_full_width(spark, small, tmp_path, recipe, 2), "step"
    )
    resumed_df = training.train_convnet_full_width(
        spark, small, tmp_path, replace(recipe, steps=6), 2
    )
    rows = collect_rows(resumed_df, "step")
    assert rows[:3] == initial_rows and [row["step"] for row in rows] == list(range(6))
    assert [row["step"] for row in rows if row["holdout_accuracy"] is not None] == [
        0,
        2,
        4,
        5,
    ]
    assert all(row["record_ids"] == sorted(set(row["record_ids"])) for row in rows)
    assert [len(batch) for batch in {tuple(row["record_ids"]) for row in rows}] == [
        100
    ] * 6


def test_relu6_towers_output_one_row_per_test_line(spark, odd, tmp_path):
    options = {"steps": 3, "towers": 2, "log_every": 2, "save_every": 2}
    result = trials.train_relu6_towers_and_predict(
        spark, odd, output=tmp_path, **options
    )
    rows = collect_rows(result, "list_id", "line_no")
    lines = [line for line in naive.list_lines(odd) if line["split"] == "test"]
    model = load_latest_checkpoint(spark, tmp_path).model()
    assert [(row["label"], row["prediction"]) for row in rows] == [
        (
            r["label"],
            model.scores(r["image"][None]).argmax() if r["status"] == "ok" else None,
        )
        for r in lines
    ]
    assert re.findall(r"step (\d+),", (tmp_path / "accuracy.txt").read_text()) == [
        "2",
        "3",
    ]
    assert RunFolder(Location.resolve(spark, tmp_path)).saved_steps() == [2, 3]

    tables = {name: read_rows(odd, name) for name in ("manifest_lines", "image_files")}
    unlabelled = write_tables(tmp_path / "in", **tables, label_lines=[])
    trials.train_relu6_towers_and_predict(spark, unlabelled, output=unlabelled)
    assert read_text_lines(tmp_path / "in" / "prediction.txt") == [""] * len(lines)


def test_relu6_weight_decay_applies_only_to_sixth_convolution():
    network = recipes.ALLCONV_RELU6_TRIAL.network
    optimizer = recipes.ALLCONV_RELU6.rule
    conv6_span = network.spans("weights")[5]
    state = optimizer.start(np.ones(network.size))
    penalty = sum(
        optimizer.penalty(state["raw"][param.span], param) for param in network.params
    )
    assert penalty == pytest.approx(0.0005 * (conv6_span.stop - conv6_span.start))
    optimizer.apply(state, np.zeros(network.size), network)
    assert np.flatnonzero(state["raw"] != 1).tolist() == list(
        range(conv6_span.start, conv6_span.stop)
    )


def test_cache_eviction_does_not_change_weights(spark, tiny):
    recipe = recipes.CONVNET_TRIAL.adjusted(steps=4, towers=2)
    examples = read_trainable_records(spark, tiny)
    schedule = BatchSchedule(examples, ["record_id"], recipe)
    cached = ShardedState.new(spark, recipe)
    evicted = ShardedState.new(spark, recipe)
    list(trainer.train(examples, schedule, cached))
    for _ in trainer.train(examples, schedule, evicted):
        spark.catalog.clearCache()
    assert evicted.step == 4 and np.array_equal(
        evicted.collect().tensors, cached.collect().tensors
    )


def test_large_table_code_paths_produce_same_weights(
    spark, tiny, tmp_path, monkeypatch
):
    recipe = recipes.SMALL_NET_TRIAL.adjusted(steps=2, towers=11)
    training.train_small_convnet(spark, tiny, tmp_path / "a", recipe)
    monkeypatch.setattr(trainer, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(reduction, "DIRECT_BYTES", 0)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 0)
    training.train_small_convnet(spark, tiny, tmp_path / "b", recipe)
    assert np.array_equal(
        *(load_latest_checkpoint(spark, tmp_path / name).state.tensors for name in "ab")
    )


def test_weights_depend_only_on_fit_rows(spark, odd, tmp_path):
    recipe = recipes.CONVNET_TRIAL.adjusted(steps=2)
    rows = collect_rows(
        training.train_convnet_and_predict(spark, odd, tmp_path / "a", recipe),
        "record_id",
    )
    train = naive.trainable_records(odd)
    test = [r for r in naive.valid_records(odd) if r["split"] == "test"]
    holdout_count = math.ceil(len(train) / 10)
    assert Counter(r["role"] for r in rows) == {
        "fit": len(train) - holdout_count,
        "holdout": holdout_count,
        "test": len(test),
    }
    assert read_text_lines(tmp_path / "a" / "prediction.txt") == [
        str(r["prediction"]) for r in rows if r["role"] == "test"
    ]

    eval_ids = {row["record_id"] for row in rows if row["role"] != "fit"}
    masked_records = [
        r | {"pixels": bytes(3072)} if r["record_id"] in eval_ids else r
        for r in read_rows(odd, "image_records")
    ]
    training.train_convnet_and_predict(
        spark,
        write_tables(tmp_path, image_records=masked_records[::-1]),
        tmp_path / "b",
        recipe,
    )
    assert np.array_equal(
        *(load_latest_checkpoint(spark, tmp_path / name).state.tensors for name in "ab")
    )


def test_whitened_records_are_preferred(spark, tiny, tmp_path):
    # The raw pixels are all black, so only the synthetic whitened tensors can predict the class.
    patterns = np.random.default_rng(0).normal(size=(10, 3072)).tolist()
    tables = write_tables(
        tmp_path,
        image_records=[
            (n, "train", n % 10, 32, 32, 3, bytes(3072)) for n in range(100)
        ],
        whitened_records=[(n, "train", n % 10, patterns[n % 10]) for n in range(100)]
        + [(100, "train", 0, None)],
    )
    assert (
        compute_holdout_accuracy(
            collect_rows(trials.train_small_convnet(spark, tables, steps=20))
        )
        == 1
    )


def test_trains_from_array_files_and_label_file(spark, tmp_path):
    # Only the synthetic whitened arrays can predict the class.
    patterns = np.random.default_rng(0).normal(size=(10, 3, 32, 32))
    labels = np.arange(300) * 7 % 10
    np.save(tmp_path / "X_train.npy", np.zeros((300, 3, 32, 32)))
    np.save(tmp_path / "X_train_zca.npy", patterns[labels])
    np.save(tmp_path / "X_test_zca.npy", patterns[::-1])
    np.savetxt(tmp_path / "y.txt", labels, "%d")
    inputs = Inputs(arrays=str(tmp_path), train_labels=[str(tmp_path / "y.txt")])
    recipe = recipes.CONVNET_TRIAL.adjusted(steps=10, distortions=())
    training.train_convnet_and_predict(spark, inputs, tmp_path / "run", recipe)
    assert read_text_lines(tmp_path / "run" / "prediction.txt") == list("9876543210")


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (trials.train_small_convnet, {"steps": 3, "normalize": True}),
        (
            training.train_small_normalized_net,
            {"recipe": recipes.SMALL_NORMALIZED_NET_TRIAL.adjusted(steps=3)},
        ),
        (
            training.train_batchnorm_net,
            {"recipe": recipes.BATCHNORM_NET_TRIAL.adjusted(steps=3)},
        ),
    ],
)
def test_saved_model_single_image_predictions_match_job_output(
    spark, tiny, tmp_path, job, options
):
    rows = collect_rows(job(spark, tiny, output=tmp_path, **options), "record_id")
    model = load_latest_checkpoint(spark, tmp_path).model()
    single_image_predictions = [
        model.scores(record["image"][None]).argmax()
        for record in naive.trainable_records(tiny)
    ]
    assert [row["prediction"] for row in rows] == single_image_predictions


def test_nan_loss_raises_divergence_error(spark, tiny):
    diverging_recipe = recipes.ALLCONV_RELU_TRIAL.adjusted(steps=5, rate=1e30)
    with pytest.raises(trainer.TrainingDivergedError), np.errstate(all="ignore"):
        training.train_allconv_from_files(spark, tiny, recipe=diverging_recipe)


def test_evaluation_and_monitoring_jobs_can_read_run_folder(spark, odd, tmp_path):
    result = trials.train_allconv_from_files(
        spark, odd, output=tmp_path, steps=11, towers=2, activation="relu6"
    )
    rows = collect_rows(result, "list_id", "line_no")
    pairs = naive.valid_pairs(odd, "train")
    fit_count = 9 * len(pairs) // 10
    assert [row["role"] for row in rows] == ["fit"] * fit_count + ["holdout"] * (
        len(pairs) - fit_count
    )

    eval_inputs = Inputs(tables=odd, models=str(tmp_path / "saved_models.parquet"))
    evaluation = models.evaluate_latest_checkpoint(spark, eval_inputs).first()
    assert (evaluation.step, evaluation.precision_at_1) == (
        11,
        compute_holdout_accuracy(rows),
    )
    assert monitoring.training_throughput(spark, tmp_path).first().examples == 128
    restored = tensors.restore_latest_checkpoints(spark, tmp_path).collect()
    assert {row.slot for row in restored} == {"averaged"}
    assert {row["kind"] for row in read_rows(tmp_path, "histograms")} == {
        "weights",
        "gradient",
    }
    assert any(
        0 < row["sparsity"] < 1 for row in read_rows(tmp_path, "activation_profiles")
    )

    lines = [
        (0, n, text)
        for n, text in enumerate((tmp_path / "accuracy.txt").read_text().splitlines())
    ]
    parsed = monitoring.parse_training_logs(
        spark, write_tables(tmp_path, log_lines=lines)
    )
    assert [row["step"] for row in collect_rows(parsed, "line_no")] == [10, 11]


def test_each_epoch_writes_checkpoint_and_report(spark, odd, tmp_path):
    recipe = replace(recipes.ALLCONV_NESTEROV_TRIAL, epochs=2)
    result = training.train_epochs_with_report(
        spark, odd, tmp_path, recipe, split_in_order=True
    )
    rows = collect_rows(result, "list_id", "line_no")
    assert [row["role"] for row in rows] == sorted(row["role"] for row in rows)
    assert RunFolder(Location.resolve(spark, tmp_path)).saved_steps() == [1, 2]
    assert load_latest_checkpoint(spark, tmp_path).state["velocity"].any()
    summaries = [
        row for row in read_rows(tmp_path, "class_report") if row["label"] == -1
    ]
    assert [row["support"] for row in summaries] == [
        len(rows) - 9 * len(rows) // 10
    ] * 2
    assert summaries[-1]["accuracy"] == compute_holdout_accuracy(rows)


def test_wide_network_uses_disjoint_fit_validation_and_holdout_splits(
    spark, odd, tmp_path
):
    role_counts = Counter(
        row["role"]
        for row in collect_rows(
            trials.train_wide_net_with_validation(spark, odd, output=tmp_path)
        )
    )
    total = len(naive.trainable_records(odd))
    non_holdout_count = total - math.ceil(total / 10)
    assert role_counts == {
        "holdout": total - non_holdout_count,
        "fit": 67 * non_holdout_count // 100,
        "validation": non_holdout_count - 67 * non_holdout_count // 100,
    }
    log = (tmp_path / "accuracy.txt").read_text()
    assert log.count("validation loss") == recipes.WIDE_NET_TRIAL.epochs
    assert "holdout accuracy" in (tmp_path / "holdout.txt").read_text()


def test_end_to_end_run_keeps_all_test_lines_and_reuses_whitened_tensors(
    spark, odd, tiny, tmp_path
):
    recipe = recipes.CONVNET_TRIAL.adjusted(steps=2)
    rows = collect_rows(
        training.preprocess_train_and_predict(spark, odd, tmp_path, recipe), "pos"
    )
    lines = [line for line in naive.list_lines(odd) if line["split"] == "test"]
    assert [
        (r["pos"], r["list_id"], r["line_no"], r["label"], r["scored"]) for r in rows
    ] == [
        (
            pos,
            line["list_id"],
            line["line_no"],
            line["label"],
            line["status"] == "ok",
        )
        for pos, line in enumerate(lines)
    ]
    assert read_text_lines(tmp_path / "prediction.txt") == [
        str(r["prediction"]) if r["scored"] else "" for r in rows
    ]

    part_files = sorted((tmp_path / "train_whitened.parquet").rglob("*.parquet"))
    assert_same_rows(
        training.preprocess_train_and_predict(spark, odd, tmp_path, recipe), rows
    )
    assert (
        sorted((tmp_path / "train_whitened.parquet").rglob("*.parquet"))
        == part_files
        != []
    )
    with pytest.raises(ValueError, match="other lists or images"):
        training.preprocess_train_and_predict(spark, tiny, tmp_path, recipe)


@pytest.mark.parametrize(
    ("job", "tables", "floor"),
    [
        (trials.train_convnet_and_predict, "small", 0.3),
        (trials.train_convnet_sharded, "medium", 0.3),
        (trials.preprocess_train_and_predict, "medium", 0.3),
        (trials.train_allconv_resumable, "medium", 0.2),
        (trials.train_allconv_from_files, "medium", 0.2),
        (trials.train_relu6_towers_and_predict, "medium", 0.2),
        (trials.train_fractional_pool_net, "medium", 0.3),
        (trials.train_batchnorm_net, "medium", 0.3),
        (trials.train_sigmoid_net, "medium", 0.2),
        (trials.train_epochs_with_report, "medium", 0.3),
        (trials.train_small_convnet, "medium", 0.3),
        (trials.train_small_normalized_net, "medium", 0.25),
        (trials.train_wide_net_with_validation, "medium", 0.3),
    ],
)
def test_trials_reach_minimum_accuracy(spark, request, job, tables, floor):
    assert (
        compute_holdout_accuracy(
            collect_rows(job(spark, request.getfixturevalue(tables)))
        )
        >= floor
    )


def test_short_full_width_run_reaches_minimum_accuracy(spark, medium):
    rows = collect_rows(trials.train_convnet_full_width(spark, medium), "step")
    assert {(row["parameters"], len(row["record_ids"])) for row in rows} == {
        (42_770_890, 100)
    }
    assert rows[-1]["holdout_accuracy"] >= 20
