"""Probabilities, predictions and losses computed from an array of class scores.

The number of classes is known, so sums are unrolled. This keeps them in whole-stage codegen,
which ``transform`` and ``aggregate`` don't support. Columns are passed by name.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from lumaframe.schema import NUM_CLASSES


def _element_exprs(scores: str, num_classes: int) -> list[str]:
    return [f"double({scores}[{index}])" for index in range(num_classes)]


def _shifted_exp_exprs(logits: str, num_classes: int) -> list[str]:
    return [
        f"exp({z} - double(array_max({logits})))"
        for z in _element_exprs(logits, num_classes)
    ]


def is_valid_label(label: str, num_classes: int = NUM_CLASSES) -> Column:
    """Return true for a whole number from 0 to ``num_classes - 1``, in any numeric column type."""
    return expr(f"{label} BETWEEN 0 AND {num_classes - 1} AND {label} = round({label})")


def one_hot(label: str, num_classes: int = NUM_CLASSES) -> Column:
    """One-hot encode the label as an array of ``num_classes`` doubles."""
    return expr(
        f"array({', '.join(f'double({label} = {c})' for c in range(num_classes))})"
    )


def predicted_class(scores: str) -> Column:
    """Return the zero-based argmax of the scores. Ties resolve to the lowest index."""
    return expr(f"int(array_position({scores}, array_max({scores})) - 1)")


def softmax(logits: str, num_classes: int = NUM_CLASSES) -> Column:
    """Compute softmax probabilities, subtracting the largest logit to avoid overflow."""
    terms = _shifted_exp_exprs(logits, num_classes)
    total = " + ".join(terms)
    return expr(f"array({', '.join(f'{term} / ({total})' for term in terms)})")


def sigmoid(
    logits: str, num_classes: int = NUM_CLASSES, falling: bool = False
) -> Column:
    """Compute ``1 / (1 + exp(-z))`` for each logit, or ``1 / (1 + exp(z))`` if ``falling``."""
    sign = "" if falling else "-"
    terms = [f"1 / (1 + exp({sign}{z}))" for z in _element_exprs(logits, num_classes)]
    return expr(f"array({', '.join(terms)})")


def count_higher_scores(
    logits: str, label: str, num_classes: int = NUM_CLASSES
) -> Column:
    """Count the classes that score strictly higher than the true class."""
    return expr(
        " + ".join(
            f"int({z} > {logits}[{label}])" for z in _element_exprs(logits, num_classes)
        )
    )


def cross_entropy(logits: str, label: str, num_classes: int = NUM_CLASSES) -> Column:
    """Compute the negative log of the true class's softmax probability."""
    total = " + ".join(_shifted_exp_exprs(logits, num_classes))
    return expr(
        f"ln({total}) + (double(array_max({logits})) - double({logits}[{label}]))"
    )


def binary_cross_entropy(
    logits: str, label: str, num_classes: int = NUM_CLASSES
) -> Column:
    """Compute the sigmoid loss against one-hot targets, averaged over classes, without clamping."""
    terms = [
        f"(greatest(if({label} = {index}, -{z}, {z}), 0D) + log1p(exp(-abs({z}))))"
        for index, z in enumerate(_element_exprs(logits, num_classes))
    ]
    return expr(f"({' + '.join(terms)}) / {num_classes}")
