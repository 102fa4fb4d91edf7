"""Numeric expressions shared across operators to keep their results consistent."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_ROUNDING_SCALE = 1e9


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def round_for_ranking(score: Column) -> Column:
    """Round a score to nine decimal places so that floating-point summation order cannot break ties."""
    return F.rint(score * SCORE_ROUNDING_SCALE) / SCORE_ROUNDING_SCALE


def zero_if_negligible(value: Column, tolerance: float) -> Column:
    """Replace a value with zero if its magnitude is below `tolerance`."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers, truncating toward zero. Return null if the divisor is zero."""
    return F.call_function("div", dividend, F.nullif(divisor, F.lit(0)))


def weighted_sum(
    values: Iterable[Column], weights: Iterable[float], intercept: float = 0.0
) -> Column:
    """Evaluate a fitted linear model as a column expression, so tasks do not need the model object."""
    return sum(
        (value * float(weight) for value, weight in zip(values, weights, strict=True)),
        F.lit(intercept),
    )
