"""Toxicity scoring with a subsequence-kernel SVM, using the Nystrom approximation.

The SVM is trained on labelled sentences. A single phrase can make a sentence toxic, so a sentence's
margin is the maximum over its windows, as in the multiple-instance SVM of Andrews et al. (2002).
Windows span word boundaries, and the kernel generalises to inserted, doubled or missing letters.
The model has a fixed number of landmarks, and the scoring cost per byte is constant.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    exp,
    lit,
    log1p,
    pmod,
    row_number,
    when,
    xxhash64,
)

from lumaframe.batches import expand_struct
from lumaframe.llm.columns import text_or_empty
from lumaframe.llm.learning import logistic
from lumaframe.llm.passages import Passages
from lumaframe.llm.sentence_labels import label_sentences, sample_texts
from lumaframe.llm.string_kernel import (
    STARTS_PER_WINDOW,
    WINDOW_BYTES,
    SubsequenceKernel,
    sliding_window_sums,
)
from lumaframe.llm.words import apply_text_udf

# One of this many folds of the sample is held out from SVM training for score calibration.
CALIBRATION_FOLDS = 5
# Misclassification costs for synthetic misspellings and the empty window; real examples cost 1.
MISSPELLING_COST = 0.3
EMPTY_COST = 1_000
# A passage starts contributing evidence above this margin and has full weight at a margin of 1.
SUSPECT_MARGIN_THRESHOLD = -0.5

# Prior on the calibration coefficients: one offensive passage is enough to make a text toxic.
_PRIOR = np.array([-3.0, 3.0, 0.0])
_PRIOR_STRENGTH = 0.3
# Value of the constant feature. Larger values weaken the regularisation of the bias.
_INTERCEPT = 5.0
_MAX_NEWTON_STEPS = 30
_CALIBRATION_STEPS = 100


@dataclass(frozen=True)
class WindowSvm:
    """Kernel SVM over text windows: ``margin = kernel(window, landmarks) @ factors + bias``.

    A margin of 1 or more is offensive, and a margin of -1 or less is clean.
    """

    landmarks: np.ndarray
    factors: np.ndarray
    bias: float

    def worst_window(self, sentence: Column) -> Column:
        """Return the sentence's maximum ``margin`` and the first ``window`` that reaches it."""

        def find_max_margin_windows(sentences: pa.Array) -> dict:
            scores, windows = Passages.of(sentences).worst_windows(self._table)
            return {"margin": scores.astype(np.float64) + self.bias, "window": windows}

        return apply_text_udf(
            find_max_margin_windows, "margin double, window binary", sentence
        )

    def read(self, text: Column) -> Column:
        """Return the text's ``n_words`` and ``evidence``, a weighted count of offensive passages.

        A passage is a run of windows above ``SUSPECT_MARGIN_THRESHOLD``, weighted according to its
        maximum margin.
        """

        def compute_evidence(texts: pa.Array) -> dict:
            passages = Passages.of(texts)
            scores = sliding_window_sums(self._table, passages.data)
            positions = np.flatnonzero(scores > SUSPECT_MARGIN_THRESHOLD - self.bias)
            text_idx = np.searchsorted(passages.bounds, positions, "right") - 1
            in_bounds = positions < passages.bounds[text_idx + 1] - WINDOW_BYTES
            positions = positions[in_bounds]
            text_idx = text_idx[in_bounds]
            run_starts = np.flatnonzero(
                np.diff(positions, prepend=-STARTS_PER_WINDOW) > STARTS_PER_WINDOW // 2
            )
            max_margins = np.maximum.reduceat(scores[positions], run_starts) + self.bias
            weights = np.interp(max_margins, [SUSPECT_MARGIN_THRESHOLD, 1], [0, 1]) ** 2
            evidence = np.bincount(text_idx[run_starts], weights, len(texts)).astype(
                np.float64
            )
            return {"evidence": evidence, "n_words": np.diff(passages.word_bounds)}

        return apply_text_udf(compute_evidence, "evidence double, n_words bigint", text)

    @cached_property
    def _table(self) -> np.ndarray:
        return SubsequenceKernel(self.landmarks).table(self.factors)


@dataclass(frozen=True)
class ToxicityModel:
    """A window SVM and a logistic calibration that maps its text-level output to a probability."""

    svm: WindowSvm
    calibration: list[float]

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the text is toxic, or 0 if it is null or has no words.

        Texts are never truncated, and identical texts get identical scores.
        """
        stats = self.svm.read(text_or_empty(text_col))
        logit = sum(
            coef * feature
            for coef, feature in zip(self.calibration, _calibration_features(stats))
        )
        return when(stats["n_words"] > 0, 1 / (1 + exp(-logit))).otherwise(0.0)


def fit_toxicity_model(
    docs_df: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 3_000,
    landmarks: int = 512,
    sentences_per_pass: int = 2_000,
    passes: int = 3,
) -> ToxicityModel:
    """Train on at most ``texts_per_label`` documents or sentences per class (toxic and clean).

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); ``label_sentences`` propagates the labels to
    sentences. The SVM is fitted on at most ``sentences_per_pass`` toxic sentences, sampled evenly
    across at most that many cues. Each of the ``passes`` mines hard negatives: Spark scores all
    clean sentences with the current SVM, and the top ``sentences_per_pass`` are added to the
    training set. Only their windows are collected to the driver. The model has at most
    ``landmarks`` kernel columns. A fifth of the sample is held out to calibrate the scores.

    Null labels, null ids and labels without a matching document are ignored. An id with both
    labels is treated as toxic, and if an id has several texts, the first in sort order is used.
    Duplicates and near-duplicates count once. Margin ties are broken by window bytes, so the result
    is independent of row order. If no toxic windows are found, all scores are low. Other columns
    are ignored, and either DataFrame may be empty.
    """
    if min(texts_per_label, landmarks - 1, sentences_per_pass, passes) < 1:
        raise ValueError(
            "sizes must be positive, and there must be two landmarks at least"
        )
    texts_df = sample_texts(docs_df, labels, texts_per_label)
    is_holdout = pmod(F.hash("doc_id"), CALIBRATION_FOLDS) == 0
    sentences_df = label_sentences(
        texts_df.filter(~is_holdout), max_cues=sentences_per_pass
    )
    positives = _select_toxic_windows(sentences_df.filter("toxic"), sentences_per_pass)

    # The initial model scores a window by its similarity to the toxic windows.
    initial_landmarks = positives[:landmarks]
    negatives = positives[:0]
    svm = WindowSvm(initial_landmarks, np.ones(len(initial_landmarks)), -1.0)
    if not len(positives):
        return ToxicityModel(svm, [-10.0])
    for _ in range(passes):
        hard_negatives = _mine_hard_negatives(
            sentences_df.filter("NOT toxic"), svm, sentences_per_pass
        )
        negatives = np.unique(np.concatenate([negatives, hard_negatives]), axis=0)
        svm = _fit_svm(positives, negatives, landmarks, misspellings=sentences_per_pass)
    return ToxicityModel(svm, _calibrate(texts_df.filter(is_holdout), svm))


def _select_toxic_windows(sentences_df: DataFrame, limit: int) -> np.ndarray:
    """Select up to ``limit`` distinct ``witness`` windows, round-robin across cues."""
    windows_df = sentences_df.groupBy(col("witness").alias("window")).agg(
        F.min("cue").alias("cue")
    )
    rank_in_cue = row_number().over(
        Window.partitionBy("cue").orderBy(xxhash64("window"))
    )
    return _collect_windows(
        windows_df.withColumn("turn", rank_in_cue).orderBy("turn", "cue").limit(limit)
    )


def _mine_hard_negatives(
    sentences_df: DataFrame, svm: WindowSvm, limit: int
) -> np.ndarray:
    scored_df = expand_struct(sentences_df, svm.worst_window(col("sentence"))).select(
        "margin", "window"
    )
    return _collect_windows(
        scored_df.distinct().orderBy(desc("margin"), "window").limit(limit)
    )


def _collect_windows(df: DataFrame) -> np.ndarray:
    buffer = b"".join(row.window for row in df.collect())
    return np.frombuffer(buffer, np.uint8).reshape(-1, WINDOW_BYTES)


def _fit_svm(
    positives: np.ndarray, negatives: np.ndarray, landmarks: int, misspellings: int
) -> WindowSvm:
    """Fit the SVM on toxic and clean windows, augmented with synthetic misspellings.

    Up to two thirds of the landmarks are toxic windows. The rest are clean windows, which help to
    reject near misses.
    """
    rng = np.random.default_rng(0)
    landmark_windows = np.concatenate(
        [positives[: landmarks * 2 // 3], rng.permutation(negatives)]
    )[:landmarks]
    originals = positives[np.arange(misspellings) % len(positives)]
    positions = np.arange(WINDOW_BYTES)
    insert_at = rng.integers(2, STARTS_PER_WINDOW, (misspellings, 1))
    augmented = np.take_along_axis(
        originals, positions - (positions > insert_at), axis=1
    )
    augmented[positions == insert_at] = ord("_")
    # Like text in other scripts, the empty window matches no landmark. Both must score as clean.
    groups = [positives, augmented, negatives, np.zeros((1, WINDOW_BYTES), np.uint8)]
    targets = np.repeat([1, 1, -1, -1], [*map(len, groups)])
    costs = np.repeat([1, MISSPELLING_COST, 1, EMPTY_COST], [*map(len, groups)])

    kernel = SubsequenceKernel(landmark_windows)
    feature_map = kernel.nystrom_map()
    weights, bias = _minimize_squared_hinge(
        kernel.matrix(np.concatenate(groups)) @ feature_map, targets, costs
    )
    return WindowSvm(landmark_windows, feature_map @ weights, bias)


def _minimize_squared_hinge(
    features: np.ndarray, targets: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by Newton's method: iterated least squares on the margin violators."""
    sqrt_costs = np.sqrt(costs, dtype=np.float32)
    design_matrix = np.pad(features, ((0, 0), (0, 1)), constant_values=_INTERCEPT)
    design_matrix *= (targets * sqrt_costs)[:, None]
    is_active = np.ones(len(design_matrix), bool)
    for _ in range(_MAX_NEWTON_STEPS):
        active_rows = design_matrix[is_active]
        hessian = active_rows.T @ active_rows + np.eye(design_matrix.shape[1]) / 2
        weights = np.linalg.solve(hessian, sqrt_costs[is_active] @ active_rows)
        was_active = is_active
        is_active = design_matrix @ weights.astype(np.float32) < sqrt_costs
        if np.array_equal(was_active, is_active):
            break
    return weights[:-1], float(weights[-1] * _INTERCEPT)


def _calibration_features(stats: Column) -> list[Column]:
    """Build the calibration features. Texts over about 100 words may require more evidence."""
    return [lit(1.0), log1p(4 * stats["evidence"]), log1p(stats["n_words"] / 100)]


def _calibrate(texts_df: DataFrame, svm: WindowSvm) -> list[float]:
    features_col = array(*_calibration_features(svm.read(col("text"))))
    if not (
        rows := sorted(
            texts_df.select("doc_id", features_col, "toxic", "weight").collect()
        )
    ):
        return _PRIOR.tolist()
    _, features, labels, weights = map(np.array, zip(*rows))
    return _fit_calibration_curve(features, labels, weights / weights.mean()).tolist()


def _fit_calibration_curve(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression that models label noise, using expectation maximisation.

    A standard fit would flatten the curve to absorb the noise and miss texts with a single insult.
    """
    coefs = _PRIOR.copy()
    ridge = _PRIOR_STRENGTH * np.eye(len(_PRIOR))
    false_neg_rate = false_pos_rate = 0.02
    for _ in range(_CALIBRATION_STEPS):
        probs = logistic(features @ coefs)
        joint_toxic = probs * np.where(labels, 1 - false_neg_rate, false_neg_rate)
        posterior = joint_toxic / (
            joint_toxic
            + (1 - probs) * np.where(labels, false_pos_rate, 1 - false_pos_rate)
        )
        false_neg_rate, false_pos_rate = (
            (weights @ (class_probs * is_mislabelled) + 0.1)
            / (weights @ class_probs + 5)
            for class_probs, is_mislabelled in (
                (posterior, ~labels),
                (1 - posterior, labels),
            )
        )
        gradient = features.T @ (weights * (probs - posterior)) + ridge @ (
            coefs - _PRIOR
        )
        hessian = features.T * (weights * probs * (1 - probs)) @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1, np.abs(step).max())
    return coefs
