"""Common window frames for time series."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, first, lit


def cumulative_frame(window_spec: WindowSpec) -> WindowSpec:
    """Return a frame of all rows up to and including the current row."""
    return window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window_spec: WindowSpec) -> WindowSpec:
    """Return a frame of all preceding rows, excluding the current row."""
    return window_spec.rowsBetween(Window.unboundedPreceding, -1)


def full_partition_frame(window_spec: WindowSpec) -> WindowSpec:
    """Return a frame of the whole partition that shares one sort with the other frames of ``window_spec``."""
    return window_spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def trailing_frame(window_spec: WindowSpec, periods: int) -> WindowSpec:
    """Return a range frame of the last ``periods`` through the current row. Requires ordering by period number."""
    return window_spec.rangeBetween(1 - periods, Window.currentRow)


def trailing_count(
    count_col: Column | str, window_spec: WindowSpec, periods: int
) -> Column:
    """Return the rolling sum of an integer column over ``trailing_frame(window_spec, periods)``.

    Spark recomputes a sliding frame for every row. Subtracting two cumulative sums costs the same
    regardless of frame size, and is exact for integers.
    """
    cumulative_sum = F.sum(count_col).over(
        window_spec.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sum_before_frame = F.sum(count_col).over(
        window_spec.rangeBetween(Window.unboundedPreceding, -periods)
    )
    return cumulative_sum - coalesce(sum_before_frame, lit(0))


def lag_by_periods(col: Column | str, window_spec: WindowSpec, periods: int) -> Column:
    """Return the value exactly ``periods`` earlier, or null if that period has no row."""
    return first(col).over(window_spec.rangeBetween(-periods, -periods))
