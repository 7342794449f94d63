"""Accuracy metrics over the confusion matrix counts `tp`, `fp` and `fn`. Each is null when undefined."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def precision() -> Column:
    return expr("try_divide(tp, tp + fp)").alias("precision")


def recall() -> Column:
    return expr("try_divide(tp, tp + fn)").alias("recall")


def f1() -> Column:
    """Return the harmonic mean of precision and recall, or null if there are no true positives."""
    return expr("CASE WHEN tp > 0 THEN 2 * tp / (2 * tp + fp + fn) END").alias("f1")
