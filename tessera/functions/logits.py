"""Column functions turning model logits into probabilities, decisions and
losses. All are JVM expressions (no Python UDF) and stay finite for logits
of +-1000."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_nan(arr: Column) -> Column:
    """True when any element is NaN."""
    return F.exists(arr, lambda x: F.isnan(x))


def usable(arr: Column) -> Column:
    """The array is present, non-empty and free of NaN."""
    return arr.isNotNull() & (F.size(arr) > 0) & ~has_nan(arr)


def sigmoid(z: Column) -> Column:
    """1 / (1 + e^-z), evaluated on the side that does not overflow."""
    return F.when(z >= 0, F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).otherwise(
        F.exp(z) / (F.lit(1.0) + F.exp(z)))


def binary_prediction(z: Column) -> Column:
    """1 when z > 0, else 0 (z = 0 is class 0)."""
    return F.when(z > 0, F.lit(1)).otherwise(F.lit(0))


def softmax(arr: Column) -> Column:
    """Softmax of an array, shifted by its maximum."""
    m = F.array_max(arr)
    ex = F.transform(arr, lambda x: F.exp(x - m))
    total = F.aggregate(ex, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(ex, lambda x: x / total)


def argmax(arr: Column) -> Column:
    """0-based position of the largest element, the first one on ties."""
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def logsumexp(arr: Column) -> Column:
    m = F.array_max(arr)
    return m + F.log(F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))


def binary_log_loss(z: Column, y: Column) -> Column:
    """max(z, 0) - z y + ln(1 + e^-|z|): cross-entropy of a logit."""
    return F.greatest(z, F.lit(0.0)) - z * y.cast("double") + F.log1p(F.exp(-F.abs(z)))


def cross_entropy(arr: Column, label: Column) -> Column:
    """ln(sum_k e^z_k) - z_label."""
    return logsumexp(arr) - F.element_at(arr, label.cast("int") + 1)
