"""MLlib-trained classifiers for low-dimensional feature vectors.

Each ``fit_*`` function takes a DataFrame with an integer ``label`` and a numeric ``features``
array. It returns a ``Classifier``, which can be saved on its own or as a pipeline stage.
"""

from collections.abc import Callable

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    get,
    lit,
    when,
    xxhash64,
)

from lumaframe.batches import image_column
from lumaframe.functions.arrays import array_literal
from lumaframe.functions.scores import predicted_class
from lumaframe.ml.persistence import FittedStage
from lumaframe.operators.normalization import Scaler
from lumaframe.runtime import cached

# Training makes many short passes over the data, so avoid partitions smaller than this.
ROWS_PER_PARTITION = 20_000


class Classifier(FittedStage, HasFeaturesCol, HasPredictionCol):
    """Adds a prediction column with one of the fitted ``labels``, or null for null features.

    The base class always predicts the first label, or null if there are no labels.
    """

    def _transform(self, rows: DataFrame) -> DataFrame:
        features = col(self["featuresCol"])
        prediction_col = self["predictionCol"]
        scored_df, label_index = self._choose(rows, features)
        labels = array_literal(self.arrays["labels"].tolist(), "array<int>")
        prediction = get(labels, label_index).alias(prediction_col)
        return scored_df.select(
            *[rows[f"`{c}`"] for c in rows.drop(prediction_col).columns], prediction
        )

    def _choose(self, rows: DataFrame, features: Column) -> tuple[DataFrame, Column]:
        """Return ``rows`` with any helper columns, and the predicted label index (nullable)."""
        return rows, when(features.isNotNull(), 0)


class LinearClassifier(Classifier):
    """Predicts the label with the largest margin, using per-label ``weights`` and ``intercepts``."""

    def _choose(self, rows: DataFrame, features: Column) -> tuple[DataFrame, Column]:
        weights = self.arrays["weights"]
        intercepts = self.arrays["intercepts"]

        def classify(values: np.ndarray) -> np.ndarray:
            # Unlike matmul, einsum sums each row in the same order regardless of batching.
            margins = (
                np.einsum("ij,kj->ik", values.astype(np.float64), weights) + intercepts
            )
            return margins.argmax(axis=1).astype(np.int32)

        return rows, image_column(
            classify, "int", weights.shape[1:], features, rows=1024
        )


class TreeClassifier(Classifier):
    """Predicts with one multiclass tree ensemble, or one binary ensemble per label.

    Features are standardised first if the model has ``means``.
    """

    def _choose(self, rows: DataFrame, features: Column) -> tuple[DataFrame, Column]:
        zeros = array_repeat(lit(0.0), self.parts[0].numFeatures)
        values = coalesce(features.cast("array<double>"), zeros)
        if "means" in self.arrays:
            values = Scaler(self.arrays["means"], self.arrays["deviations"]).transform(
                values
            )
        rows = rows.withColumn("_vector", array_to_vector(values))
        raw_scores = []
        for i, model in enumerate(self.parts):
            model.setFeaturesCol("_vector").setRawPredictionCol(f"_raw{i}")
            rows = model.setProbabilityCol("").setPredictionCol("").transform(rows)
            raw_scores.append(vector_to_array(col(f"_raw{i}")))
        margins = (
            raw_scores[0]
            if len(raw_scores) == 1
            else array(*[raw[1] for raw in raw_scores])
        )
        label_index = when(features.isNotNull(), predicted_class("_margins"))
        return rows.withColumn("_margins", margins), label_index


def fit_majority(examples: DataFrame) -> Classifier:
    """Fit a majority-class baseline, breaking ties by the lowest label."""
    counts = _count_by_class(examples)
    return Classifier(
        labels=np.array(
            sorted(counts, key=lambda label: (-counts[label], label))[:1], np.int32
        )
    )


def fit_logistic(
    examples: DataFrame, max_iter: int = 10, l2: float = 0.1
) -> Classifier:
    """Fit a one-vs-rest logistic regression model."""
    return _fit_linear(examples, LogisticRegression(maxIter=max_iter, regParam=l2))


def fit_linear_svm(
    examples: DataFrame, max_iter: int = 10, l2: float = 0.01
) -> Classifier:
    """Fit a one-vs-rest linear support vector machine."""
    return _fit_linear(examples, LinearSVC(maxIter=max_iter, regParam=l2))


def fit_boosted_stumps(
    examples: DataFrame,
    length: int,
    stumps: int = 10,
    rate: float = 1.0,
    seed: int = 42,
) -> Classifier:
    """Fit one-vs-rest gradient-boosted trees of depth 1 on standardised features."""
    booster = GBTClassifier(maxDepth=1, maxIter=stumps, stepSize=rate, seed=seed)
    scaler = Scaler.fit(examples, "features", length)

    def train(indexed_df: DataFrame, labels: np.ndarray) -> Classifier:
        models = _fit_one_vs_rest(booster, indexed_df, len(labels))
        return TreeClassifier(models, labels=labels, **vars(scaler))

    return _fit(examples, train, scaler.transform("features"))


def fit_forest(
    examples: DataFrame, num_trees: int = 5, depth: int = 12, seed: int = 42
) -> Classifier:
    """Fit a random forest."""
    forest = RandomForestClassifier(numTrees=num_trees, maxDepth=depth, seed=seed)
    return _fit(
        examples, lambda rows, labels: TreeClassifier([forest.fit(rows)], labels=labels)
    )


def _fit_linear(examples: DataFrame, estimator: Estimator) -> Classifier:
    def train(indexed_df: DataFrame, labels: np.ndarray) -> Classifier:
        models = _fit_one_vs_rest(estimator, indexed_df, len(labels))
        weights, intercepts = zip(
            *[(m.coefficients.toArray(), m.intercept) for m in models]
        )
        return LinearClassifier(labels=labels, weights=weights, intercepts=intercepts)

    return _fit(examples, train)


def _fit(
    examples: DataFrame,
    train_fn: Callable[[DataFrame, np.ndarray], Classifier],
    features: Column | None = None,
) -> Classifier:
    """Fit on labels reindexed from 0, so that an absent class can never be predicted."""
    values = col("features") if features is None else features
    vector = array_to_vector(values.cast("array<double>"))
    counts = _count_by_class(examples)
    labels = np.array(sorted(counts), np.int32)
    if len(counts) < 2:
        return Classifier(labels=labels)

    label_index = (
        array_position(lit(sorted(counts)), col("label").cast("int")) - 1
    ).cast("double")
    # MLlib's sampling depends on partitioning and row order, so derive both from the data alone.
    row_hash = xxhash64("label", "features")
    num_partitions = sum(counts.values()) // ROWS_PER_PARTITION + 1
    partitioned_df = examples.repartition(
        num_partitions, row_hash
    ).sortWithinPartitions(row_hash)
    with cached(
        partitioned_df.select(label_index.alias("label"), vector.alias("features"))
    ) as train_df:
        return train_fn(train_df, labels)


def _count_by_class(examples: DataFrame) -> dict[int, int]:
    return dict(examples.groupBy(col("label").cast("int")).count().collect())


def _fit_one_vs_rest(
    estimator: Estimator, indexed_df: DataFrame, num_classes: int
) -> list[Model]:
    """Fit one binary model per class in parallel.

    Returns the individual models because ``OneVsRestModel`` would score row by row.
    """
    return (
        OneVsRest(classifier=estimator, parallelism=num_classes).fit(indexed_df).models
    )
