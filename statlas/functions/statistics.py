"""Statistical expressions that handle degenerate input safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from statlas.functions.values import clamp, finite_or_null, safe_ratio

# Relative tolerance for the floating-point error from averaging a few thousand equal doubles.
ROUNDING_TOLERANCE = 1e-13


def sorted_median(values: Column) -> Column:
    """Return the median of an array sorted in ascending order, averaging the middle two values for even sizes."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2


def array_mean(values: Column) -> Column:
    """Return the mean of an array of non-null values, or null if it is empty."""
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), F.size(values)
    )


def pearson(covariance: Column, variance_x: Column, variance_y: Column) -> Column:
    """Compute the Pearson correlation from a covariance and variances. The result is in [-1, 1] or null, never NaN."""
    return clamp(
        finite_or_null(safe_ratio(covariance, F.sqrt(variance_x) * F.sqrt(variance_y))),
        -1.0,
        1.0,
    )


def has_variation(min_value: Column, max_value: Column) -> Column:
    """Return true if the minimum and maximum differ by more than the rounding tolerance.

    Variance is unreliable here: it can be positive for a constant column, especially if duplicates were averaged.
    """
    return max_value - min_value > ROUNDING_TOLERANCE * F.abs(max_value)


def correlation(x: str, y: str) -> Column:
    """Aggregate two non-null columns into their Pearson correlation, or null if either is constant."""
    both_vary = has_variation(F.min(x), F.max(x)) & has_variation(F.min(y), F.max(y))
    return F.when(both_vary, pearson(F.covar_pop(x, y), F.var_pop(x), F.var_pop(y)))
