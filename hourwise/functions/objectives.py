"""The two service-level objectives (SLOs) and their violation rules for windows and requests."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    log1p,
    struct,
)

MIN_FAILURE_STATUS = 500
_MIN_ERROR_BUDGET = 0.01


@dataclass(frozen=True)
class Metric:
    """An SLO metric, defined by the source columns that hold a window's achieved rate and target."""

    name: str
    rate: str
    target: str

    def is_bad(self) -> Column:
        """Check whether the rate is strictly below the window's target; false if either is null."""
        return is_below_target(col(self.rate), col(self.target))

    def has_budget(self) -> Column:
        """Check whether the window has the traffic and valid percentages needed to compute an error budget."""
        return (
            (col("total_count") > 0)
            & col(self.rate).between(0, 100)
            & col(self.target).between(0, 100)
        )

    def missed(self) -> Column:
        """Return the number of requests in the window that missed the objective."""
        return col("total_count") * (100 - col(self.rate)) / 100

    def allowed(self) -> Column:
        """Return the window's error budget as a number of requests."""
        return col("total_count") * (100 - col(self.target)) / 100

    def is_row(self) -> Column:
        """Check whether a feature row belongs to this metric."""
        return col("metric") == self.name


SUCCESS_RATE = Metric("success_rate", rate="success_rate", target="success_target")
LATENCY = Metric(
    "latency", rate="response_success_rate", target="response_target_percent"
)
METRICS = (SUCCESS_RATE, LATENCY)


def is_below_target(rate: Column, target: Column) -> Column:
    """Check ``rate < target``, returning false if either is null."""
    return coalesce(rate < target, lit(False))


def log_burn_rate(rate_col: str, target_col: str) -> Column:
    """Return ``log1p`` of the error budget burn rate; never negative, and finite even for a target of 100."""
    burn_rate = (100 - col(rate_col)) / greatest(
        100 - col(target_col), lit(_MIN_ERROR_BUDGET)
    )
    return log1p(greatest(burn_rate, lit(0.0)))


def misses_any_objective() -> Column:
    """Check whether a window violates at least one SLO."""
    return SUCCESS_RATE.is_bad() | LATENCY.is_bad()


def is_objective_row() -> Column:
    """Check whether a feature row belongs to either SLO metric; other writers may store additional metrics."""
    return col("metric").isin([metric.name for metric in METRICS])


def request_failed() -> Column:
    """Check whether a request got a server error or no response."""
    return coalesce(col("status_code") >= MIN_FAILURE_STATUS, lit(True))


def explode_metrics(
    columns_fn: Callable[[Metric], Sequence[Column]],
    metrics: Sequence[Metric] = METRICS,
) -> Column:
    """Explode into one row per metric, with ``metric`` and the columns returned by ``columns_fn``.

    This computes both metrics in one scan, whereas a union would read the input twice.
    """
    return inline(
        array(
            *(
                struct(lit(metric.name).alias("metric"), *columns_fn(metric))
                for metric in metrics
            )
        )
    )


def explode_metric_rates() -> Column:
    """Explode a window into one row per metric, with ``metric``, ``rate`` and ``target`` columns."""
    return explode_metrics(
        lambda metric: [
            col(metric.rate).alias("rate"),
            col(metric.target).alias("target"),
        ]
    )
