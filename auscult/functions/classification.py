"""Confusion matrix counts, diagnostic rates and loss functions for binary classification."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from auscult.functions.columns import ColumnOrName, clip, column, percent, safe_divide

# Probabilities are clipped to [epsilon, 1 - epsilon] before taking the logarithm.
PROBABILITY_EPSILON = 2.0**-52

CONFUSION_CELLS = ("tp", "fp", "tn", "fn")
ERROR_TYPES = ("Correct", "False Positive", "False Negative")

# Numerator and denominator of each rate, as SQL expressions over the confusion matrix counts.
RATES = {
    "prevalence": ("tp + fn", "tp + fp + tn + fn"),
    "accuracy": ("tp + tn", "tp + fp + tn + fn"),
    "sensitivity": ("tp", "tp + fn"),
    "specificity": ("tn", "tn + fp"),
    "ppv": ("tp", "tp + fp"),
    "npv": ("tn", "tn + fn"),
    "fnr": ("fn", "tp + fn"),
    "fpr": ("fp", "tn + fp"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}


def class_counts(label: ColumnOrName) -> dict[str, Column]:
    """Return aggregates counting all rows (``n``) and rows with label 1 (``pos``) and 0 (``neg``)."""
    label = column(label)
    return {
        "n": F.count("*"),
        "pos": F.count_if(label == 1),
        "neg": F.count_if(label == 0),
    }


def confusion_counts(
    threshold: float, score: str = "score", label: str = "label"
) -> dict[str, Column]:
    """Return aggregates for ``CONFUSION_CELLS``. Scores at or above the threshold are predicted positive."""
    predicted_positive = F.col(score) >= threshold
    actual_positive = F.col(label) == 1
    return {
        "tp": F.count_if(predicted_positive & actual_positive),
        "fp": F.count_if(predicted_positive & ~actual_positive),
        "tn": F.count_if(~predicted_positive & ~actual_positive),
        "fn": F.count_if(~predicted_positive & actual_positive),
    }


def rate(name: str, undefined: float | None = None) -> Column:
    """Return the named metric from ``RATES`` as a fraction."""
    return safe_divide(*map(F.expr, RATES[name]), undefined)


def rates(*names: str, undefined: float | None = None) -> dict[str, Column]:
    """Return the requested ``RATES`` as fractions, keyed by name."""
    return {name: rate(name, undefined) for name in names}


def percentages(*names: str, undefined: float | None = None) -> dict[str, Column]:
    """Return the requested ``RATES`` as percentages, keyed by ``<rate>_pct``."""
    return {
        f"{name}_pct": percent(*map(F.expr, RATES[name]), undefined) for name in names
    }


def squared_error(score: str = "score", label: str = "label") -> Column:
    """Return the per-row squared error, whose mean is the Brier score."""
    error = F.col(score) - F.col(label)
    return error * error


def summed_squared_error(
    score: Column, n_positive: Column, n_negative: Column
) -> Column:
    """Return the total :func:`squared_error` for a group of rows with the same score."""
    return n_positive * (1 - score) ** 2 + n_negative * score**2


def log_loss(score: str = "score", label: str = "label") -> Column:
    """Return the per-row log loss, clipping probabilities to keep it finite."""
    true_class_prob = F.when(F.col(label) == 1, F.col(score)).otherwise(
        1 - F.col(score)
    )
    return -F.ln(clip(true_class_prob, PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON))


def error_conditions(
    threshold: float, score: str = "score", label: str = "label"
) -> dict[str, Column]:
    """Return a predicate for each of the ``ERROR_TYPES`` at the given threshold."""
    predicted = (F.col(score) >= threshold).cast("int")
    actual = F.col(label)
    return dict(
        zip(ERROR_TYPES, (predicted == actual, predicted > actual, predicted < actual))
    )


def net_benefit(tp_fraction: Column, fp_fraction: Column, threshold: Column) -> Column:
    """Compute net benefit: true positives minus false positives, the latter weighted by the threshold odds."""
    return F.when(
        threshold < 1, tp_fraction - safe_divide(fp_fraction * threshold, 1 - threshold)
    ).otherwise(0.0)


def balanced_class_weights(class_sizes: Mapping[int, int]) -> dict[int, float]:
    """Return per-class sample weights that balance the two classes and preserve the total weight."""
    total = sum(class_sizes.values())
    return {label: total / (2 * size) for label, size in class_sizes.items() if size}
