"""Bag-of-visual-words jobs: codebook fitting, per-image feature vectors and classifier training.

Every job that fits a classifier saves it to ``output/model``, loadable with ``PipelineModel.load``.
"""

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from lumaframe.batches import expand_struct
from lumaframe.functions.random import KeyedRandom
from lumaframe.location import Location
from lumaframe.ml.stages import (
    CLASSIFIERS,
    DescriptorExtractor,
    PngDecoder,
    VisualWordsModel,
    build_bovw_pipeline,
)
from lumaframe.operators import classifiers
from lumaframe.operators.codebook import Codebook
from lumaframe.operators.evaluation import accuracy
from lumaframe.operators.features import surf_descriptors, with_sift
from lumaframe.operators.images import is_trainable
from lumaframe.operators.kernel_svm import fit_kernel_svm
from lumaframe.operators.normalization import Scaler
from lumaframe.operators.splits import exact_sample, role
from lumaframe.plans.common import read_labelled_lines
from lumaframe.runtime import (
    Output,
    materialize,
    resolve_output_folder,
    scratch_folder,
    spread,
)
from lumaframe.schema import LINE_KEY, SIFT_LENGTH, SURF_LENGTH
from lumaframe.sources.inputs import Source, read_table
from lumaframe.sources.models import load_latest_codebook, publish_codebook
from lumaframe.sources.tables import overwrite_table
from lumaframe.sources.text import write_report

REPORT_FILE = "report.txt"
MODEL_FOLDER = "model"


def fit_visual_codebook(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    words: int = 100,
    iterations: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Cluster all training descriptors into visual words, then publish and save the codebook."""
    train_df = _read_descriptor_sets(spark, source).filter("split = 'train'")
    codebook = Codebook.fit(train_df, SIFT_LENGTH, words, iterations, seed)
    folder = resolve_output_folder(spark, output, "codebook")
    publish_codebook(codebook.centres, folder, iterations)
    return codebook.save(spark, folder)


def refine_visual_codebook(
    spark: SparkSession, source: Source, output: Output = None, iterations: int = 10
) -> DataFrame:
    """Refine the published codebook on the training descriptors, preserving its word indices.

    Both the old and the new version are written to the output's ``saved_models`` table.
    """
    centres, step = load_latest_codebook(read_table(spark, source, "saved_models"))
    train_df = _read_descriptor_sets(spark, source).filter("split = 'train'")
    refined_codebook = Codebook(centres).refine(train_df, iterations)
    folder = resolve_output_folder(spark, output, "codebook")
    publish_codebook(centres, folder, step)
    publish_codebook(refined_codebook.centres, folder, step + iterations)
    return refined_codebook.save(spark, folder)


def assign_visual_words(spark: SparkSession, source: Source) -> DataFrame:
    """Return the nearest visual word, and the distance to it, for each valid descriptor."""
    assignments = _load_codebook(spark, source).assignments()
    return _read_descriptor_sets(spark, source).select("set_id", inline(assignments))


def pool_visual_words(spark: SparkSession, source: Source) -> DataFrame:
    """Pool each image's descriptors by visual word: count, max distance and sum of distances."""
    descriptors_df = _read_descriptor_sets(spark, source).drop("image_name")
    return expand_struct(
        descriptors_df, _load_codebook(spark, source).bags(), "features"
    )


def scale_word_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Standardise all images' word counts using the training mean and standard deviation."""
    features_df, words_model = _build_word_features(spark, source, "counts")
    scaler = Scaler.fit(
        features_df.filter("split = 'train'"),
        "features",
        len(words_model.codebook.centres),
    )
    return features_df.select(
        "set_id", "split", scaler.transform("features").alias("scaled")
    )


def fit_logistic_on_words(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Fit one-vs-rest logistic regression on max word distances and predict the test split."""
    return _predict_test_sets(spark, source, output, "max_distances", "logistic")


def fit_linear_svm_on_words(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Fit a linear SVM on max word distances and predict the test split."""
    return _predict_test_sets(spark, source, output, "max_distances", "linear_svm")


def fit_forest_on_words(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Fit a five-tree random forest on max word distances and predict the test split."""
    return _predict_test_sets(spark, source, output, "max_distances", "forest")


def fit_kernel_svm_on_words(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Fit an RBF-kernel SVM on standardised word counts and predict the test split."""
    return _predict_test_sets(spark, source, output, "counts", "kernel_svm")


def fit_boosted_stumps_on_words(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Fit boosted decision stumps on standardised word counts and predict the test split."""
    return _predict_test_sets(spark, source, output, "counts", "boosted_stumps")


def classify_sift_words(
    spark: SparkSession, source: Source, output: Output = None, words: int = 100
) -> DataFrame:
    """Fit logistic regression on the SIFT words of the listed PNG files and report test error.

    The descriptors, the codebook and the predictions are all written to ``output``.
    """
    folder = resolve_output_folder(spark, output, "sift-words")
    extracted_df = with_sift(read_labelled_lines(spark, source, "train", "test"))
    descriptors_df = overwrite_table(
        extracted_df, folder, "sift_descriptors", ["split"], wide=True
    )
    codebook = Codebook.fit(
        descriptors_df.filter("split = 'train'"), SIFT_LENGTH, words
    )
    codebook.save(spark, folder)

    max_distances = codebook.bags()["max_distances"]
    features_df = materialize(
        descriptors_df.drop("keypoints").withColumn("features", max_distances)
    )
    classifier = classifiers.fit_logistic(features_df.filter("split = 'train'"))
    words_model = VisualWordsModel.of(codebook, "max_distances")
    _save_model(
        folder,
        PngDecoder(),
        DescriptorExtractor(method="sift"),
        words_model,
        classifier,
    )
    scored_df = classifier.transform(features_df.filter("split = 'test'")).drop(
        "split", "features"
    )
    predictions_df = overwrite_table(scored_df, folder, "predictions")
    test_error = 1 - accuracy(predictions_df)
    write_report(folder, REPORT_FILE, f"test error: {test_error:.4f}")
    return predictions_df.withColumn("test_error", lit(test_error))


def classify_surf_words(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    words: int = 10,
    seed: int = 42,
) -> DataFrame:
    """From a list and PNG files, through SURF words and a kernel machine, to holdout accuracy.

    Every image is described once. The packed descriptors are kept in ``output``.
    """
    folder = resolve_output_folder(spark, output, "surf-words")
    features_col = surf_descriptors("pixels", packed=True).alias("features")
    extracted_df = read_labelled_lines(spark, source, "train").select(
        *LINE_KEY, "image_id", "label", features_col
    )
    stored_df = overwrite_table(extracted_df, folder, "surf_descriptors", wide=True)
    holdout = exact_sample(stored_df, KeyedRandom(seed, LINE_KEY), stratify_by="label")
    descriptors_df = stored_df.withColumn("role", role(holdout.chosen))
    codebook = Codebook.fit(
        descriptors_df.filter("role = 'fit'"), SURF_LENGTH, words, seed=seed
    )

    features_df = materialize(
        descriptors_df.withColumn("features", codebook.bags()["counts"])
    )
    num_features = len(codebook.centres)
    classifier = fit_kernel_svm(
        features_df.filter("role = 'fit'"), num_features, gamma=1 / words
    )
    words_model = VisualWordsModel.of(codebook, "counts")
    _save_model(
        folder,
        PngDecoder(),
        DescriptorExtractor(method="surf"),
        words_model,
        classifier,
    )
    predictions_df = overwrite_table(
        classifier.transform(features_df).drop("features"), folder, "predictions"
    )
    accuracy_pct = 100 * accuracy(predictions_df.filter("role = 'holdout'"))
    write_report(folder, REPORT_FILE, f"holdout accuracy: {accuracy_pct:.2f}%")
    return predictions_df


def fit_image_classifier(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    descriptor: str = "sift",
    words: int = 100,
    pooling: str = "max_distances",
    classifier: str = "logistic",
) -> DataFrame:
    """Fit and save a full visual-word pipeline, and return its predictions on the training split.

    ``descriptor`` is sift or surf. ``pooling`` is counts, max_distances or sum_distances.
    ``classifier`` is logistic, linear_svm, kernel_svm, forest or boosted_stumps.
    """
    folder = resolve_output_folder(spark, output, "image-classifier")
    extractor, *estimators = build_bovw_pipeline(
        descriptor, words, pooling, classifier
    ).getStages()
    # Unlike ``Pipeline.fit``, materialize the descriptors so they are extracted once per image.
    with scratch_folder(spark) as scratch:
        extracted_df = extractor.transform(
            read_labelled_lines(spark, source, "train")
        ).drop("pixels")
        descriptors_df = overwrite_table(
            extracted_df, scratch, "descriptors", wide=True
        )
        model = Pipeline(stages=estimators).fit(descriptors_df)
        _save_model(folder, PngDecoder(), extractor, *model.stages)
        predictions_df = model.transform(descriptors_df).select(
            *LINE_KEY, "image_id", "label", "prediction"
        )
        return overwrite_table(predictions_df, folder, "train_predictions")


def label_images_with_saved_classifier(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Run batch inference with a saved classifier on all image files, including unlisted ones.

    ``model_folder`` is the ``model`` folder saved by ``fit_image_classifier`` or a ``classify_*``
    job. If given, no manifests or labels are read; otherwise a SIFT classifier is fitted and saved
    first. Corrupt or wrongly sized files get the corresponding status and no prediction.
    """
    folder = resolve_output_folder(spark, output, "labelled-images")
    if model_folder is None:
        fit_image_classifier(spark, source, folder)
    model = PipelineModel.load(str(model_folder or folder / MODEL_FOLDER))
    files_df = spread(read_table(spark, source, "image_files"), "file_name")
    predictions_df = model.transform(files_df.select("file_name", "file_bytes"))
    return overwrite_table(
        predictions_df.select("file_name", "status", "prediction"),
        folder,
        "image_labels",
    )


def _save_model(folder: Location, *stages: Transformer) -> None:
    PipelineModel(list(stages)).write().overwrite().save(str(folder / MODEL_FOLDER))


def _read_descriptor_sets(spark: SparkSession, source: Source) -> DataFrame:
    return spread(read_table(spark, source, "descriptor_sets"), "set_id")


def _load_codebook(spark: SparkSession, source: Source) -> Codebook:
    return Codebook(load_latest_codebook(read_table(spark, source, "saved_models"))[0])


def _build_word_features(
    spark: SparkSession, source: Source, pooling: str
) -> tuple[DataFrame, VisualWordsModel]:
    """Return the pooled ``features`` of each descriptor set and the equivalent pipeline stage."""
    codebook = _load_codebook(spark, source)
    features_col = codebook.bags()[pooling].alias("features")
    features_df = _read_descriptor_sets(spark, source).select(
        "set_id", "split", "label", features_col
    )
    return materialize(features_df), VisualWordsModel.of(codebook, pooling)


def _predict_test_sets(
    spark: SparkSession, source: Source, output: Output, pooling: str, method: str
) -> DataFrame:
    folder = resolve_output_folder(spark, output, "word-classifier")
    features_df, words_model = _build_word_features(spark, source, pooling)
    classifier = CLASSIFIERS[method](
        features_df.filter(is_trainable()), len(words_model.codebook.centres)
    )
    _save_model(folder, words_model, classifier)
    scored_df = classifier.transform(features_df.filter("split = 'test'"))
    predictions_df = overwrite_table(
        scored_df.select("set_id", "label", "prediction"), folder, "predictions"
    )
    write_report(folder, REPORT_FILE, f"test accuracy: {accuracy(predictions_df):.4f}")
    return predictions_df
