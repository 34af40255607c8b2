"""One-vs-rest support vector machine with an RBF kernel, which MLlib does not provide.

The exact kernel requires all pairs of rows. The Nystroem method (Williams and Seeger, 2001) instead
evaluates the kernel against a fixed number of random landmarks and uses the results as features for
a linear SVM. With the squared hinge loss, Newton's method converges in a few passes (Chapelle,
2007), and each pass updates all classes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from lumaframe.batches import Batches, iter_chunks, image_column, to_ndarray
from lumaframe.operators.classifiers import Classifier
from lumaframe.operators.normalization import Scaler
from lumaframe.operators.reduction import collect_sum
from lumaframe.runtime import cached, get_partition_count

# Training stops when no class's objective can decrease by more than this fraction.
CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class KernelFeatures:
    """Nystroem feature map approximating the RBF kernel on standardised rows, plus a bias term."""

    scaler: Scaler
    gamma: float
    landmarks: np.ndarray
    basis: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, length: int, gamma: float, num_landmarks: int, seed: int
    ):
        scaler = Scaler.fit(df, "features", length)
        candidates_df = (
            df.select("features").distinct().orderBy(xxhash64(lit(seed), "features"))
        )
        landmarks = scaler.apply(
            to_ndarray(
                candidates_df.limit(num_landmarks).toArrow()["features"], [length]
            )
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            _rbf_kernel(landmarks, landmarks, gamma)
        )
        nonzero = eigenvalues > 1e-8
        return cls(
            scaler,
            gamma,
            landmarks,
            eigenvectors[:, nonzero] / np.sqrt(eigenvalues[nonzero]),
        )

    def __call__(self, values: np.ndarray) -> np.ndarray:
        features = (
            _rbf_kernel(self.scaler.apply(values), self.landmarks, self.gamma)
            @ self.basis
        )
        return np.pad(features, ((0, 0), (0, 1)), constant_values=1)


class KernelClassifier(Classifier):
    """Predicts the label with the largest margin, applying ``weights`` to the kernel features."""

    def _choose(self, df: DataFrame, features: Column) -> tuple[DataFrame, Column]:
        arrays = self.arrays
        scaler = Scaler(self.arrays["means"], self.arrays["deviations"])
        feature_map = KernelFeatures(
            scaler, float(arrays["gamma"]), arrays["landmarks"], arrays["basis"]
        )

        def classify(values: np.ndarray) -> np.ndarray:
            return (
                (feature_map(values) @ arrays["weights"].T)
                .argmax(axis=1)
                .astype(np.int32)
            )

        return df, image_column(
            classify, "int", scaler.means.shape, features, rows=1024
        )


def fit_kernel_svm(
    train_df: DataFrame,
    length: int,
    gamma: float,
    cost: float = 1.0,
    num_landmarks: int = 200,
    max_iter: int = 25,
    seed: int = 42,
) -> Classifier:
    """Fit an SVM on ``label`` and ``features``, standardising the ``length`` features first."""
    with cached(train_df.select(col("label").cast("int"), "features")) as df:
        labels = np.sort(df.select("label").distinct().toArrow()["label"].to_numpy())
        if not len(labels):
            return Classifier(labels=labels)
        feature_map = KernelFeatures.fit(df, length, gamma, num_landmarks, seed)
        weights = _minimize_squared_hinge(df, feature_map, labels, cost, max_iter)
    kernel_params = {
        "gamma": gamma,
        "landmarks": feature_map.landmarks,
        "basis": feature_map.basis,
    }
    return KernelClassifier(
        labels=labels, weights=weights, **kernel_params, **vars(feature_map.scaler)
    )


def _minimize_squared_hinge(
    df: DataFrame,
    feature_map: KernelFeatures,
    labels: np.ndarray,
    cost: float,
    max_iter: int,
) -> np.ndarray:
    """For each class, find the ``w`` minimising ``|w|^2 / 2 + cost * sum(max(0, 1 - y w.x)^2)``."""
    dim = feature_map.basis.shape[1] + 1
    num_partitions = get_partition_count(df)
    best_weights, weights = np.zeros((2, len(labels), dim))
    best_objective = np.full(len(labels), np.inf)
    for _ in range(max_iter):
        outer_products = cost * _sum_violator_outer_products(
            df, feature_map, labels, weights, num_partitions
        )
        objective = (weights**2).sum(axis=1) / 2 + outer_products[:, -1, -1]
        gradient = weights - 2 * outer_products[:, -1, :-1]
        hessian = np.eye(dim) + 2 * outer_products[:, :-1, :-1]
        step = np.linalg.solve(hessian, gradient[..., None])[..., 0]

        improved = objective <= best_objective
        best_weights[improved], best_objective[improved] = (
            weights[improved],
            objective[improved],
        )
        if (
            (gradient * step).sum(axis=1) <= 2 * CONVERGENCE_TOLERANCE * objective
        ).all():
            break
        weights = np.where(
            improved[:, None], weights - step, (weights + best_weights) / 2
        )
    return best_weights


def _sum_violator_outer_products(
    df: DataFrame,
    feature_map: KernelFeatures,
    labels: np.ndarray,
    weights: np.ndarray,
    num_partitions: int,
) -> np.ndarray:
    """For each class, sum ``v v'`` over the rows violating its margin, with ``v = (x, y - w.x)``."""
    dim = weights.shape[1] + 1

    def compute_outer_products(batches: Batches) -> Iterator[np.ndarray]:
        upper_mask = np.triu(np.ones((dim, dim), bool))
        for chunk in iter_chunks(batches, 4096):
            features = feature_map(
                to_ndarray(chunk["features"], feature_map.landmarks.shape[1:])
            )
            targets = np.where(chunk["label"].to_numpy() == labels[:, None], 1, -1)
            residuals = targets - weights @ features.T
            is_violator = targets * residuals > 0
            violators = (
                np.column_stack([features[mask], r[mask]])
                for mask, r in zip(is_violator, residuals)
            )
            yield np.concatenate([(v.T @ v)[upper_mask] for v in violators])

    row_idx, col_idx = np.triu_indices(dim)
    total = collect_sum(
        df,
        compute_outer_products,
        len(labels) * len(row_idx),
        partitions=num_partitions,
    )
    matrices = np.zeros((len(labels), dim, dim))
    matrices[:, row_idx, col_idx] = matrices[:, col_idx, row_idx] = total.reshape(
        len(labels), -1
    )
    return matrices


def _rbf_kernel(points: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    squared_norms = (points**2).sum(axis=1)[:, None] + (landmarks**2).sum(axis=1)
    return np.exp(gamma * (2 * points @ landmarks.T - squared_norms))
