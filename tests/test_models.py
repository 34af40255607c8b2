import numpy as np
import pytest

from lumaframe.location import Location
from lumaframe.plans import models
from lumaframe.streaming.checkpoints import get_evaluation_table
from tests.support import naive
from tests.support.tables import assert_same_rows, collect_rows, is_close


def test_scores_match_reference(spark, source):
    model = naive.checkpoints(source, "elu")[-1]
    expected = []
    for record in naive.valid_records(source):
        z = naive.logits(model, record["image"])
        scores = {
            "logits": z,
            "probabilities": naive.softmax(z),
            "prediction": int(z.argmax()),
        }
        expected.append(
            naive.select_fields(record, "record_id", "split", "label") | scores
        )
    assert_same_rows(models.score_image_records(spark, source), expected)


def test_latest_finished_checkpoint_is_evaluated_and_logged_once(
    spark, source, tmp_path
):
    expected = [
        naive.holdout_precision(source, naive.checkpoints(source, "allconv")[-1])
    ]
    for _ in range(2):
        assert_same_rows(
            models.evaluate_latest_checkpoint(spark, source, tmp_path), expected
        )
    assert_same_rows(
        get_evaluation_table(spark, Location.resolve(spark, tmp_path)).read(), expected
    )


def test_activation_profile_matches_reference(spark, source):
    model = naive.checkpoints(source, "allconv")[-1]
    expected = []
    outputs = [
        naive.layer_outputs(model, record["image"])
        for record in naive.valid_records(source)
    ]
    for layer_no, values in enumerate(map(np.array, zip(*outputs))):
        stats = {"sparsity": (values == 0).mean(), "mean": values.mean()}
        stats |= {"deviation": values.std(), "largest": values.max()}
        kind = model["layers"][layer_no]["kind"]
        expected.append(
            {"layer_no": layer_no, "kind": kind, "n_values": values.size} | stats
        )
    assert_same_rows(models.profile_layer_activations(spark, source), expected)


def test_shard_gradients_match_finite_differences(spark, source):
    model = naive.checkpoints(source, "allconv")[-1]
    records = naive.trainable_records(source)
    trainable_layers = [
        layer_no for layer_no, layer in enumerate(model["layers"]) if layer["shape"]
    ]
    rows = collect_rows(models.shard_gradients(spark, source), "shard", "layer_no")
    assert [(row["shard"], row["layer_no"]) for row in rows] == [
        (s, n) for s in range(-1, 4) for n in trainable_layers
    ]

    rng = np.random.default_rng(0)
    for row in rows:
        shard_records = [
            r
            for pos, r in enumerate(records)
            if row["shard"] in (-1, 4 * pos // len(records))
        ]
        assert row["examples"] == len(shard_records) and is_close(
            row["loss"], naive.mean_loss(model, shard_records)
        )
        layer = model["layers"][row["layer_no"]]
        for name, gradient in (
            ("weights", row["weight_gradient"]),
            ("bias", row["bias_gradient"]),
        ):
            original = layer[name]
            direction = rng.normal(size=layer[name].shape)
            losses = []
            for epsilon in (1e-9, -1e-9):
                layer[name] = original + epsilon * direction
                losses.append(naive.mean_loss(model, shard_records))
            layer[name] = original
            assert direction.ravel() @ gradient == pytest.approx(
                (losses[0] - losses[1]) / 2e-9, abs=2e-5
            )


def reference_adam_curve(source: str) -> list[dict]:
    model = naive.checkpoints(source, "mlp")[-1]
    labelled = [r for r in naive.valid_records(source) if r["label"] in range(10)]
    train, test = (
        [r for r in labelled if r["split"] == split] for split in ("train", "test")
    )
    x = np.array([r["image"].ravel() for r in train]) / 256
    targets = np.eye(10)[[r["label"] for r in train]]
    w1, b1, w2, b2 = params = [
        layer[name] for layer in model["layers"] for name in ("weights", "bias")
    ]
    m, v, curve = [0] * 4, [0] * 4, []
    for t in range(1, 22):
        losses = {
            "train_loss": naive.mean_loss(model, train),
            "test_loss": naive.mean_loss(model, test),
        }
        curve.append({"step": t - 1} | losses)
        z = x @ w1 + b1
        hidden = np.where(z > 0, z, np.expm1(z))
        grad_logits = (
            np.apply_along_axis(naive.softmax, 1, hidden @ w2 + b2) - targets
        ) / len(x)
        grad_z = grad_logits @ w2.T * np.where(z > 0, 1, np.exp(z))
        for i, g in enumerate(
            (
                x.T @ grad_z,
                grad_z.sum(axis=0),
                hidden.T @ grad_logits,
                grad_logits.sum(axis=0),
            )
        ):
            m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.99 * v[i] + 0.01 * g * g
            params[i] -= (
                0.0002
                * np.sqrt(1 - 0.99**t)
                / (1 - 0.9**t)
                * m[i]
                / (np.sqrt(v[i]) + 1e-8)
            )
    return curve


def test_adam_loss_curve_matches_reference(spark, tiny):
    assert_same_rows(models.descend_with_adam(spark, tiny), reference_adam_curve(tiny))


def test_adam_resumes_from_checkpoint_with_same_loss_curve(spark, odd, tmp_path):
    expected = reference_adam_curve(odd)
    assert_same_rows(
        models.descend_with_adam(spark, odd, tmp_path, updates=7), expected[:8]
    )
    first_checkpoint = (
        tmp_path / "checkpoint_tensors.parquet" / "step=5" / "block-000000.parquet"
    )
    original_mtime = first_checkpoint.stat().st_mtime_ns
    for _ in range(2):
        assert_same_rows(models.descend_with_adam(spark, odd, tmp_path), expected)
    assert first_checkpoint.stat().st_mtime_ns == original_mtime
