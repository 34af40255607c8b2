"""Pipeline stages for PNG decoding, whitening, descriptors, visual words and classification.

Each stage adds its output column and preserves all rows. Nulls propagate, so a file that cannot
be decoded gets a null prediction. Estimators skip such rows when fitting.
"""

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCol,
    HasLabelCol,
    HasMaxIter,
    HasOutputCol,
    HasPredictionCol,
    HasSeed,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit

from lumaframe.ml.persistence import FittedStage, Stage, make_param
from lumaframe.operators import classifiers
from lumaframe.operators.codebook import POOLINGS, Codebook
from lumaframe.operators.features import sift_features, surf_descriptors
from lumaframe.operators.images import decode_to_shape
from lumaframe.operators.kernel_svm import fit_kernel_svm
from lumaframe.operators.whitening import EPSILON, Whitening
from lumaframe.runtime import cached
from lumaframe.schema import IMAGE_SHAPE, SIFT_LENGTH, SURF_LENGTH

DESCRIPTOR_LENGTHS = {"sift": SIFT_LENGTH, "surf": SURF_LENGTH}
# Fit function for each classifier, called with the training data and the feature vector length.
CLASSIFIERS = {
    "logistic": lambda df, length: classifiers.fit_logistic(df),
    "linear_svm": lambda df, length: classifiers.fit_linear_svm(df),
    "forest": lambda df, length: classifiers.fit_forest(df),
    "boosted_stumps": classifiers.fit_boosted_stumps,
    "kernel_svm": lambda df, length: fit_kernel_svm(df, length, gamma=1 / length),
}


def _make_choice_validator(choices):
    def validate(value: str) -> str:
        if value not in choices:
            raise ValueError(f"{value!r} is not one of {', '.join(choices)}")
        return value

    return validate


class PngDecoder(Stage, Transformer):
    """Replaces ``file_bytes`` with ``pixels`` and a ``status``: ok, corrupt or wrong_size."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return decode_to_shape(dataset)


class DescriptorExtractor(Stage, Transformer, HasInputCol, HasOutputCol):
    """Extracts SIFT descriptors at keypoints, or SURF descriptors on a dense grid."""

    method = make_param(
        "method", "sift or surf", _make_choice_validator(DESCRIPTOR_LENGTHS)
    )
    minContrast = make_param(
        "minContrast", "of a SIFT keypoint", TypeConverters.toFloat
    )
    spacing = make_param("spacing", "of the SURF grid", TypeConverters.toInt)
    defaults = dict(
        inputCol="pixels",
        outputCol="descriptors",
        method="sift",
        minContrast=0.01,
        spacing=1,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self["method"] == "sift":
            descriptors = sift_features(self["inputCol"], self["minContrast"])
        else:
            descriptors = surf_descriptors(
                self["inputCol"], self["spacing"], packed=True
            )
        return dataset.withColumn(self["outputCol"], descriptors)


class _VisualWordsParams(Stage, HasInputCol, HasOutputCol):
    pooling = make_param(
        "pooling", ", ".join(POOLINGS), _make_choice_validator(POOLINGS)
    )
    defaults = dict(
        inputCol="descriptors", outputCol="features", pooling="max_distances"
    )


class VisualWords(_VisualWordsParams, Estimator, HasMaxIter, HasSeed):
    """Clusters all descriptors into a codebook using k-means."""

    words = make_param("words", "the codebook's size", TypeConverters.toInt)
    length = make_param("length", "of a descriptor", TypeConverters.toInt)
    defaults = _VisualWordsParams.defaults | dict(
        words=100, length=SIFT_LENGTH, maxIter=10, seed=42
    )

    def _fit(self, dataset: DataFrame) -> "VisualWordsModel":
        descriptors_df = dataset.select(col(self["inputCol"]).alias("features"))
        fit_args = (self[name] for name in ("length", "words", "maxIter", "seed"))
        model = VisualWordsModel.of(
            Codebook.fit(descriptors_df, *fit_args), self["pooling"]
        )
        return self._copyValues(model)


class VisualWordsModel(FittedStage, _VisualWordsParams):
    """Pools each image's descriptors by nearest word. Empty descriptor lists yield zero vectors."""

    @classmethod
    def of(cls, codebook: Codebook, pooling: str) -> "VisualWordsModel":
        return cls(centres=codebook.centres)._set(pooling=pooling)

    @property
    def codebook(self) -> Codebook:
        return Codebook(**self.arrays)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pooled = self.codebook.bag(self["pooling"], self["inputCol"])
        return dataset.withColumn(self["outputCol"], pooled)


class FeatureClassifier(
    Stage, Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol
):
    """Fits one of the ``CLASSIFIERS`` on the rows that have both features and a label."""

    method = make_param(
        "method", ", ".join(CLASSIFIERS), _make_choice_validator(CLASSIFIERS)
    )
    defaults = dict(method="logistic")

    def _fit(self, dataset: DataFrame) -> classifiers.Classifier:
        input_df = dataset.select(self["labelCol"], self["featuresCol"]).toDF(
            "label", "features"
        )
        with cached(input_df) as cached_df:
            train_df = cached_df.dropna()
            num_features = train_df.agg(F.max(array_size("features"))).first()[0]
            if not num_features:
                return self._copyValues(classifiers.fit_majority(train_df))
            return self._copyValues(CLASSIFIERS[self["method"]](train_df, num_features))


class _WhiteningParams(Stage, HasInputCol, HasOutputCol):
    divisor = make_param("divisor", "scales the input", TypeConverters.toFloat)
    defaults = dict(inputCol="pixels", outputCol="whitened", divisor=256.0)


class Zca(_WhiteningParams, Estimator):
    """Fits a ZCA whitening transform, which decorrelates the input with minimal distortion."""

    length = make_param("length", "of the input", TypeConverters.toInt)
    epsilon = make_param(
        "epsilon", "is added to every variance", TypeConverters.toFloat
    )
    defaults = _WhiteningParams.defaults | dict(
        length=IMAGE_SHAPE.size, epsilon=EPSILON
    )

    def _fit(self, dataset: DataFrame) -> "ZcaModel":
        input_col = self["inputCol"]
        with cached(dataset.select(input_col)) as input_df:
            fit_args = (
                self["length"],
                self["divisor"],
                input_df.count(),
                self["epsilon"],
            )
            whitening = Whitening.fit(input_df, input_col, *fit_args)
        return self._copyValues(ZcaModel(mean=whitening.mean, matrix=whitening.matrix))


class ZcaModel(FittedStage, _WhiteningParams):
    """Whitens the input using the fitted mean and matrix. Outputs nulls if fitted on no rows."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        whitened = lit(None).cast("array<double>")
        if len(self.arrays["mean"]):
            whitened = Whitening(**self.arrays).transform(
                self["inputCol"], self["divisor"]
            )
        return dataset.withColumn(self["outputCol"], whitened)


def build_bovw_pipeline(
    descriptor: str, num_words: int, pooling: str, classifier: str
) -> Pipeline:
    """Build a bag-of-visual-words pipeline from ``pixels`` and ``label`` to ``prediction``."""
    stages = [
        DescriptorExtractor(method=descriptor),
        VisualWords(
            words=num_words, length=DESCRIPTOR_LENGTHS[descriptor], pooling=pooling
        ),
        FeatureClassifier(method=classifier),
    ]
    return Pipeline(stages=stages)
