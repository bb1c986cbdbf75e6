"""Helper expressions for aggregates and order statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    expr,
    lit,
    sort_array,
    try_divide,
    when,
)


def sums(*col_names: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(name).alias(name) for name in col_names]


def sum_or_zero(col: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(col), lit(0))


def ratio_of_sums(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``sum(numerator) / sum(denominator)``, or null if the divisor is 0 or null."""
    return try_divide(F.sum(numerator), F.sum(denominator))


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return the weighted mean, ignoring rows with a null value."""
    return ratio_of_sums(
        F.col(value_col) * F.col(weight_col),
        when(F.col(value_col).isNotNull(), F.col(weight_col)),
    )


def collect_sorted(col: Column | str) -> Column:
    """Collect a group's non-null values in ascending order. Use only for groups of known, bounded size."""
    return sort_array(collect_list(col))


def quantile_of_sorted(array_col: str, quantile: float) -> Column:
    """Linearly interpolate a sorted array at zero-based rank ``quantile * (n - 1)``; null if it is empty."""
    rank = f"({quantile}D * (size({array_col}) - 1))"
    lower = f"get({array_col}, int(floor({rank})))"
    upper = f"get({array_col}, int(ceil({rank})))"
    return expr(f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))")


def median_of_sorted(array_col: str) -> Column:
    """Return the median of a sorted array, averaging the middle pair for even lengths; null if it is empty."""
    lower = f"double(get({array_col}, int((size({array_col}) - 1) div 2)))"
    upper = f"double(get({array_col}, int(size({array_col}) div 2)))"
    return expr(f"({lower} + {upper}) / 2")


def exceeds(col: Column | str, threshold: float) -> Column:
    """Check ``col > threshold`` at six decimals, so floating-point summation order cannot change the result."""
    return F.round(col, 6) > threshold
