import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from lumaframe.ml.stages import CLASSIFIERS, FeatureClassifier, Zca, build_bovw_pipeline
from lumaframe.plans import visual_words
from tests.support import naive
from tests.support.awkward import encode_png
from tests.support.tables import read_rows, collect_rows, is_close, write_tables


@pytest.fixture(scope="module")
def points(spark):
    """Return three clusters labelled 2, 5 and 8, plus one row with null features and one with a null label."""
    rng = np.random.default_rng(1)
    features = rng.normal(size=(90, 3)) + 8 * np.eye(3)[np.arange(90) % 3]
    rows = [(n, 2 + 3 * (n % 3), point.tolist()) for n, point in enumerate(features)]
    rows += [(90, 7, None), (91, None, rows[0][2])]
    return (
        spark.createDataFrame(rows, "id int, kind int, point array<double>")
        .coalesce(2)
        .cache()
    )


@pytest.mark.parametrize("method", CLASSIFIERS)
def test_classifier_predictions_are_unchanged_after_save_and_load(
    points, tmp_path, method
):
    column_params = {"featuresCol": "point", "labelCol": "kind", "predictionCol": "p"}
    fitted_model = Pipeline(
        stages=[FeatureClassifier(method=method, **column_params)]
    ).fit(points)
    fitted_model.save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    unlabelled_df = points.drop("kind")
    before, after = (
        collect_rows(model.transform(unlabelled_df), "id")
        for model in (fitted_model, loaded_model)
    )
    assert before == after and list(after[0]) == ["id", "point", "p"]
    *predictions, null_features_pred, null_label_pred = [row["p"] for row in after]
    assert np.mean(np.array(predictions) == [2, 5, 8] * 30) >= 0.95
    assert (null_features_pred, null_label_pred) == (None, predictions[0])


def test_loaded_zca_model_decorrelates_input(points, tmp_path):
    stage = Zca(inputCol="point", length=3, divisor=2, epsilon=0)
    Pipeline(stages=[stage]).fit(points).save(str(tmp_path / "model"))
    rows = collect_rows(
        PipelineModel.load(str(tmp_path / "model")).transform(points), "id"
    )
    assert rows.pop(90)["whitened"] is None
    assert is_close(
        np.cov(np.transpose([row["whitened"] for row in rows]), bias=True), np.eye(3)
    )


def test_unfitted_pipeline_persists_params_and_rejects_invalid_values(spark, tmp_path):
    build_bovw_pipeline("surf", 12, "counts", "forest").save(str(tmp_path / "recipe"))
    extractor, words_stage, classifier = Pipeline.load(
        str(tmp_path / "recipe")
    ).getStages()
    assert (extractor["method"], classifier["method"]) == ("surf", "forest")
    assert (words_stage["words"], words_stage["length"], words_stage["pooling"]) == (
        12,
        64,
        "counts",
    )
    with pytest.raises(ValueError, match="not one of"):
        build_bovw_pipeline("sift", 12, "mean", "forest")


def test_saved_classifier_matches_fitted_model_on_new_files(spark, medium, tmp_path):
    fitted_rows = collect_rows(
        visual_words.fit_image_classifier(spark, medium, tmp_path)
    )
    files = {file["file_name"]: file for file in read_rows(medium, "image_files")}
    copied_names = [f"{row['image_id']}.png" for row in fitted_rows[:20]]
    for name in copied_names:
        rgba_image = np.pad(
            naive.decode_png(files[name]["file_bytes"]), ((0, 0), (0, 0), (0, 1))
        )
        overrides = {"file_name": f"new {name}", "file_bytes": encode_png(rgba_image)}
        files[f"new {name}"] = files[name] | overrides
    input_dir = write_tables(tmp_path / "store", image_files=files.values())

    model_path = str(tmp_path / "model")
    rows = collect_rows(
        visual_words.label_images_with_saved_classifier(
            spark, input_dir, None, model_path
        )
    )
    predictions = {row["file_name"]: row["prediction"] for row in rows}
    assert len(rows) == len(files)
    assert all(
        (row["status"] == "ok") == (row["prediction"] in range(10)) for row in rows
    )
    assert all(
        predictions[f"{row['image_id']}.png"] == row["prediction"]
        for row in fitted_rows
    )
    assert all(predictions[f"new {name}"] == predictions[name] for name in copied_names)

    eval_rows = collect_rows(visual_words.classify_sift_words(spark, medium))
    assert all(
        predictions[f"{row['image_id']}.png"] == row["prediction"] for row in eval_rows
    )
    assert eval_rows[0]["test_error"] <= 0.7


def test_dense_surf_job_saves_end_to_end_classifier(spark, odd, tmp_path):
    eval_rows = collect_rows(visual_words.classify_surf_words(spark, odd, tmp_path))
    result_df = visual_words.label_images_with_saved_classifier(
        spark, odd, None, f"{tmp_path}/model"
    )
    predictions = {row.file_name: row.prediction for row in result_df.collect()}
    assert all(
        predictions[f"{row['image_id']}.png"] == row["prediction"] for row in eval_rows
    )
