"""Aggregation of five-minute windows using the same logic for both metrics."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hourwise.functions.objectives import METRICS, Metric, explode_metrics
from hourwise.schemas import SERVICE_KEY


def aggregate_per_metric(
    windows: DataFrame,
    period_col: str,
    build_aggregates: Callable[[Metric], Mapping[str, Column]],
) -> DataFrame:
    """Return one row of the named aggregates from ``build_aggregates`` per service, metric and ``period_col`` value.

    The metrics are aggregated in wide format and then unpivoted, which halves the shuffle.
    """
    aggs_by_metric = {metric: build_aggregates(metric) for metric in METRICS}
    names = list(aggs_by_metric[METRICS[0]])
    wide_df = windows.groupBy(*SERVICE_KEY, period_col).agg(
        *(
            aggs_by_metric[metric][name].alias(f"{metric.name}_{name}")
            for metric in METRICS
            for name in names
        )
    )
    unpivot_expr = explode_metrics(
        lambda metric: [col(f"{metric.name}_{name}").alias(name) for name in names]
    )
    return wide_df.select(*SERVICE_KEY, period_col, unpivot_expr).select(
        *SERVICE_KEY, "metric", period_col, *names
    )
