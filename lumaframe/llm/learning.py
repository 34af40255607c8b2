"""Shared training utilities for text classifiers: stratified sampling and a linear SVM solver."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    lit,
    pmod,
    row_number,
    xxhash64,
)

MAX_LABELS = 1_000

_HASH_RANGE = 1 << 52

# An example's feature indices (a slice for dense vectors) and the corresponding values.
Example = tuple[np.ndarray | slice, np.ndarray]


def sample_per_label(df: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` distinct values of ``key`` per label, taking the smallest hashes.

    Returns ``label``, ``key``, ``rank`` (1-based) and ``population`` (the label's total row count).
    A first pass counts distinct hashes, so only about twice as many keys as are sampled get
    shuffled, and duplicates don't shrink the sample.
    """
    df = df.select(label, key).dropna()
    aggregations = [
        count("*").alias("population"),
        count_distinct(xxhash64(key)).alias("n_keys"),
    ]
    counts = df.groupBy(label).agg(*aggregations).limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"{label} has more than {MAX_LABELS} different values")

    def lookup_label_count(count_col: str) -> Column:
        entries = [lit(value) for row in counts for value in (row[0], row[count_col])]
        return (create_map(*entries)[col(label)] if counts else lit(0)).cast("bigint")

    hash_fraction = pmod(xxhash64(key), _HASH_RANGE) / _HASH_RANGE
    candidates_df = df.filter(
        hash_fraction * lookup_label_count("n_keys") <= 2 * size + 16
    ).distinct()
    rank = row_number().over(Window.partitionBy(label).orderBy(hash_fraction))
    ranked_df = candidates_df.withColumns(
        {"rank": rank, "population": lookup_label_count("population")}
    )
    return ranked_df.filter(col("rank") <= size)


def fit_svm(
    examples: Sequence[Example],
    labels: np.ndarray,
    costs: np.ndarray,
    n_features: int,
    max_epochs: int = 30,
    tolerance: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with hinge loss to ``labels`` of 1 and -1, and return its weights and bias.

    Uses dual coordinate descent (Hsieh et al. 2008), shuffling the examples with a fixed seed.
    """
    weights = np.zeros(n_features)
    bias = 0.0
    duals = [0.0] * len(examples)
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    labels = labels.tolist()
    costs = costs.tolist()
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)).tolist():
            indices, values = examples[i]
            gradient = labels[i] * (float(weights[indices] @ values) + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), costs[i])
            if step := labels[i] * (dual - duals[i]):
                weights[indices] += step * values
                bias += step
                duals[i], max_gradient = dual, max(max_gradient, abs(gradient))
        if max_gradient < tolerance:
            break
    return weights, bias


def logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
