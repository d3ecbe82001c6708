"""Statistical aggregates and formulas that return null when undefined, rather than an error or a spurious value.

Merging partial aggregates introduces floating-point error, so a constant column can show a tiny non-zero
standard deviation. These aggregates detect constant columns by comparing the minimum and maximum instead.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part * 100.0, total)


def percent_where(condition: Column, among: Column | None = None) -> Column:
    """Aggregate: percentage of rows matching ``condition``, out of all rows or those matching ``among``."""
    if among is None:
        return percent(F.count_if(condition), F.count("*"))
    return percent(F.count_if(condition & among), F.count_if(among))


def has_variation(value: Column | str) -> Column:
    """Aggregate: whether there are at least two distinct values."""
    return F.min(value) < F.max(value)


def mean(value: Column | str) -> Column:
    """Aggregate: arithmetic mean; exact for a constant column."""
    return F.when(has_variation(value), F.avg(value)).otherwise(F.min(value))


def sample_sd(value: Column | str) -> Column:
    """Aggregate: sample standard deviation; null for a single value and exactly 0 for a constant column."""
    return F.when(has_variation(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def sample_skewness(value: Column | str) -> Column:
    """Aggregate: bias-corrected skewness; null for a constant column or fewer than three values."""
    n = F.count(value).cast("double")
    return F.when(
        has_variation(value) & (n >= 3),
        F.skewness(value) * F.sqrt(n * (n - 1)) / (n - 2),
    )


def sample_excess_kurtosis(value: Column | str) -> Column:
    """Aggregate: bias-corrected excess kurtosis; null for a constant column or fewer than four values."""
    n = F.count(value).cast("double")
    return F.when(
        has_variation(value) & (n >= 4),
        ((n + 1) * F.kurtosis(value) + 6) * (n - 1) / ((n - 2) * (n - 3)),
    )


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: Pearson's r; null if either column is constant. Both columns must be null in the same rows."""
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    return F.when(
        has_variation(x) & has_variation(y),
        F.when(F.abs(r) > 1, F.signum(r)).otherwise(r),
    )


def ols_slope(x: Column | str, y: Column | str) -> Column:
    """Aggregate: slope of the least-squares line of ``y`` on ``x``; null if ``x`` is constant."""
    return F.when(
        has_variation(x), F.when(has_variation(y), F.regr_slope(y, x)).otherwise(0.0)
    )


def ols_intercept(x: Column | str, y: Column | str) -> Column:
    """Aggregate: intercept of the least-squares line of ``y`` on ``x``; null if ``x`` is constant."""
    return mean(y) - ols_slope(x, y) * mean(x)


def correlation_p_value(r: Column, n: Column) -> Column:
    """Return the two-sided t-test p-value for a correlation over ``n`` pairs, or null for fewer than three pairs.

    Computed as the regularised incomplete beta function I(1 - r^2; (n - 2) / 2, 1 / 2) using
    Commons Math, which ships with every Spark distribution.
    """
    beta = F.java_method(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        (1 - r) * (1 + r),
        (n - 2) / 2.0,
        F.lit(0.5),
    )
    return F.when(r.isNotNull() & (n >= 3), beta.cast("double"))


def normal_density(x: Column, mu: Column, sigma: Column) -> Column:
    """Return the normal probability density at ``x``, or null if ``sigma`` is null or 0."""
    z = F.try_divide(x - mu, sigma)
    return F.try_divide(F.exp(z * z / -2), sigma * math.sqrt(2 * math.pi))


def linspace_point(
    low: Column, high: Column, index: Column, num_intervals: int
) -> Column:
    """Return point ``index`` on a grid of ``num_intervals`` equal steps from ``low`` to exactly ``high``."""
    return F.when(index == num_intervals, high).otherwise(
        low + index * ((high - low) / num_intervals)
    )


def log_scale_bin(value: Column) -> Column:
    """Return an order-preserving log-scale bin index. Bin edges are fixed, so no scan of the data is needed.

    Bins are about 0.4% wide, and fewer than 364,000 of them cover all finite doubles.
    """
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * 256)


def classification_scores() -> dict[str, Column]:
    """Compute ``precision``, ``recall`` and ``f1`` from ``tp``, ``fp`` and ``fn``; null on a zero denominator."""
    return {
        "precision": F.expr("try_divide(tp, tp + fp)"),
        "recall": F.expr("try_divide(tp, tp + fn)"),
        "f1": F.expr("try_divide(2 * tp, 2 * tp + fp + fn)"),
    }
