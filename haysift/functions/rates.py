"""Class counts, confusion matrix aggregates and classification metrics.

Metrics use the columns ``tp``, ``fp``, ``fn`` and ``tn``. Division by zero returns 0 unless stated otherwise.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from haysift.functions.values import is_labelled, quoted

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")


def _ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


_ROWS = "tp + fp + fn + tn"
_PRECISION = _ratio("tp", "tp + fp")
_RECALL = _ratio("tp", "tp + fn")

CONFUSION_METRICS = {
    "accuracy": _ratio("tp + tn", _ROWS),
    "fraud_precision": _PRECISION,
    "fraud_recall": _RECALL,
    "f1": _ratio("2 * tp", "2 * tp + fp + fn"),
    # Average precision (AP) of binary predictions, whose PR curve has two steps. Not comparable with score-based AP.
    "hard_ap": f"{_PRECISION} * {_RECALL} + (1 - {_RECALL}) * {_ratio('tp + fn', _ROWS)}",
    # Cohen's kappa; null when expected agreement is 1. Use doubles, as count products would overflow 64-bit integers.
    "kappa": "try_divide(2 * (double(tp) * tn - double(fp) * fn),"
    " double(tp + fp) * (fp + tn) + double(tn + fn) * (tp + fn))",
}


def rate(name: str) -> Column:
    """Return the expression for the given metric, aliased to ``name``."""
    if name not in CONFUSION_METRICS:
        raise ValueError(
            f"unknown rate {name!r}; choose one of {', '.join(CONFUSION_METRICS)}"
        )
    return expr(f"{CONFUSION_METRICS[name]} AS {name}")


def confusion_matrix_aggs(
    label_col: str = "label", prediction_col: str = "prediction"
) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates for 0/1 label and prediction columns."""
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return [
        expr(
            f"count_if({quoted(label_col)} = {actual} AND {quoted(prediction_col)} = {predicted}) AS {cell}"
        )
        for cell, (actual, predicted) in outcomes.items()
    ]


def class_counts(label_col: str) -> list[Column]:
    """Return the ``n_rows``, ``n_legit``, ``n_fraud`` and ``fraud_rate`` aggregates.

    Labels other than 0 and 1 count only towards ``n_rows``.
    """
    fraud_count = f"count_if({quoted(label_col)} = 1)"
    return [
        expr("count(*) AS n_rows"),
        expr(f"count_if({quoted(label_col)} = 0) AS n_legit"),
        expr(f"{fraud_count} AS n_fraud"),
        expr(
            f"try_divide({fraud_count}, count_if({is_labelled(label_col)})) AS fraud_rate"
        ),
    ]


def default_prediction(score: Column, is_margin: Column) -> Column:
    """Predict 1 for a probability above 0.5 or a margin above 0, otherwise 0."""
    return (score > when(is_margin, 0.0).otherwise(0.5)).cast("int")


def predict_at_threshold(score: Column, threshold: Column | float) -> Column:
    """Predict 1 for a score at or above ``threshold``, otherwise 0."""
    return (score >= threshold).cast("int")
