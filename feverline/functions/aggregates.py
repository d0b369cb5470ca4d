"""Aggregates that avoid floating-point error because their results feed strict comparisons.

A surge is a count strictly above mean + k * stddev, and small integers often equal that threshold
exactly. These aggregates are exact for counts, regardless of summation order.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    first,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from feverline.functions import ColumnOrName, as_column

# Catastrophic cancellation makes n * sum(x^2) - sum(x)^2 unusable below this fraction of its
# first term.
_CANCELLATION_LIMIT = 1e-5


def total(values: ColumnOrName) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(values), lit(0.0))


def mean(values: ColumnOrName) -> Column:
    """Return the mean, clamped to [min, max] so that a constant column yields its exact value."""
    return least(greatest(avg(values), F.min(values)), F.max(values))


def compute_moments(values: ColumnOrName) -> Column:
    """Aggregate the values into a fixed-size moments struct.

    The struct is the input to `merge_moments`, `mean_from_moments` and `stddev_from_moments`.
    """
    values = as_column(values)
    return struct(
        count(values).alias("n"),
        F.sum(values).alias("total"),
        F.sum(values * values).alias("squares"),
        (var_pop(values) * count(values)).alias("scatter"),
        F.min(values).alias("low"),
        F.max(values).alias("high"),
    )


def merge_moments(moments: ColumnOrName, window: WindowSpec) -> Column:
    """Merge moments structs over a window frame, which must start at the partition's first row."""
    moments = as_column(moments)
    n = F.sum(moments["n"]).over(window)
    partial_mean = mean_from_moments(moments)
    delta = partial_mean - first(partial_mean, ignorenulls=True).over(window)
    shifted_sum = F.sum(moments["n"] * delta).over(window)
    shifted_sum_squares = F.sum(moments["scatter"] + moments["n"] * delta * delta).over(
        window
    )
    return struct(
        n.alias("n"),
        F.sum(moments["total"]).over(window).alias("total"),
        F.sum(moments["squares"]).over(window).alias("squares"),
        (shifted_sum_squares - try_divide(shifted_sum * shifted_sum, n)).alias(
            "scatter"
        ),
        F.min(moments["low"]).over(window).alias("low"),
        F.max(moments["high"]).over(window).alias("high"),
    )


def mean_from_moments(moments: ColumnOrName) -> Column:
    """Return the mean from a moments struct, or null if its count is zero."""
    moments = as_column(moments)
    raw_mean = try_divide(moments["total"], moments["n"])
    return least(greatest(raw_mean, moments["low"]), moments["high"])


def stddev_from_moments(moments: ColumnOrName) -> Column:
    """Return the sample standard deviation from a moments struct, or null if its count is below 2.

    The sum-of-squares formula is exact for counts. It suffers catastrophic cancellation on large,
    nearly equal values, so those fall back to Spark's online variance.
    """
    moments = as_column(moments)
    n = moments["n"].cast("double")
    first_term = n * moments["squares"]
    numerator = first_term - moments["total"] * moments["total"]
    variance = (
        when(moments["low"] == moments["high"], 0.0)
        .when(
            numerator > first_term * _CANCELLATION_LIMIT,
            try_divide(numerator, n * (n - 1)),
        )
        .otherwise(try_divide(F.abs(moments["scatter"]), n - 1))
    )
    return when(n > 1, sqrt(variance))
