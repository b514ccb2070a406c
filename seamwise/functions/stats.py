"""Numeric comparisons and aggregates that safely handle constant or empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point sums vary slightly with summation order. Limit reported metrics and equality checks
# to nine digits so that partitioning never changes a grade or a rank.
PRECISION_DIGITS = 9


def round_metric(value: Column) -> Column:
    return F.round(value, PRECISION_DIGITS)


def to_significant_digits(value: Column) -> Column:
    return F.format_string(f"%.{PRECISION_DIGITS - 1}e", value).try_cast("double")


def nearly_equal(a: Column, b: Column) -> Column:
    return F.abs(a - b) <= 10.0**-PRECISION_DIGITS * F.greatest(F.abs(a), F.abs(b))


def safe_fraction(numerator: Column, denominator: Column) -> Column:
    """Return numerator / denominator if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, numerator / denominator)


def positive_ratio(a: Column, b: Column) -> Column:
    """Return a / b if both are positive, otherwise null."""
    return F.when((a > 0) & (b > 0), a / b)


def has_variance(values: Column) -> Column:
    """Return whether the values in a group differ by more than the floating-point tolerance."""
    return ~nearly_equal(F.min(values), F.max(values))


def count_non_null_pairs(a: Column, b: Column) -> Column:
    """Count the rows in a group where both columns are non-null."""
    return F.count_if(a.isNotNull() & b.isNotNull())


def pearson(a: Column, b: Column) -> Column:
    """Return the rounded Pearson correlation of a group's non-null pairs, or null if either column is constant.

    In ANSI mode, the built-in `corr` raises an error if either column has zero variance.
    """
    x = F.when(b.isNotNull(), a)
    y = F.when(a.isNotNull(), b)
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_variance(x) & has_variance(y), round_metric(correlation))
