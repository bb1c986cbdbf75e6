"""SLO compliance and target evaluation reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    try_divide,
)

from hourwise.functions.aggregates import sums
from hourwise.functions.objectives import Metric, is_below_target, explode_metric_rates
from hourwise.functions.time import utc_date, month_key
from hourwise.operators.per_metric import aggregate_per_metric
from hourwise.operators.quantiles import find_large_groups, rank_values, value_at_rank
from hourwise.operators.targets import with_effective_targets
from hourwise.operators.versions import current_features
from hourwise.schemas import SERVICE_KEY

_SERVICE_METRIC_KEY = [*SERVICE_KEY, "metric"]


def monthly_compliance(features: DataFrame) -> DataFrame:
    """Compare the request-weighted rate with the strictest target per service, metric and month."""
    sum_cols = ("total_windows", "bad_windows", "total_requests")
    hourly_stats = (
        current_features(features)
        .groupBy(*_SERVICE_METRIC_KEY, "ts_hour")
        .agg(
            bool_or(col("bad_windows") > 0).alias("is_breached"),
            F.sum(col("success_rate_avg") * col("total_requests")).alias(
                "weighted_rate"
            ),
            F.max("slo_target").alias("slo_target"),
            *sums(*sum_cols),
        )
    )
    total_windows = F.sum("total_windows")
    return (
        hourly_stats.groupBy(
            *_SERVICE_METRIC_KEY, month_key("ts_hour").alias("ts_month")
        )
        .agg(
            count("*").alias("hours"),
            count_if("is_breached").alias("breached_hours"),
            *sums(*sum_cols),
            try_divide(total_windows - F.sum("bad_windows"), total_windows).alias(
                "good_window_share"
            ),
            try_divide(F.sum("weighted_rate"), F.sum("total_requests")).alias(
                "attained_rate"
            ),
            F.max("slo_target").alias("slo_target"),
        )
        .withColumn("met", F.round("attained_rate", 6) >= col("slo_target"))
    )


def attainable_targets(windows: DataFrame, tolerated_percent: int = 5) -> DataFrame:
    """Find the strictest targets that all but ``tolerated_percent`` of a service's windows, or requests, would have met."""
    rates = (
        windows.filter(col("total_count") > 0)
        .select(
            *SERVICE_KEY,
            "ts",
            lit(1).alias("windows"),
            col("total_count").alias("requests"),
            explode_metric_rates(),
        )
        .filter(col("rate").isNotNull())
    )

    def weighted_percentile(weight_col: str) -> Column:
        return value_at_rank(
            "rate",
            weight_col,
            expr(f"{weight_col}_total * {tolerated_percent} div 100"),
        )

    has_large_groups = find_large_groups(windows, SERVICE_KEY).predicate is not None
    attainable = (
        rank_values(
            rates,
            _SERVICE_METRIC_KEY,
            "rate",
            ["windows", "requests"],
            has_large_groups,
        )
        .groupBy(*_SERVICE_METRIC_KEY)
        .agg(
            *sums("windows"),
            weighted_percentile("windows").alias("window_target"),
            weighted_percentile("requests").alias("request_target"),
        )
    )
    current_targets = (
        rates.filter(col("target").isNotNull())
        .groupBy(*_SERVICE_METRIC_KEY, "target")
        .agg(F.max("ts").alias("last_used"))
        .groupBy(*_SERVICE_METRIC_KEY)
        .agg(F.max(struct("last_used", "target"))["target"].alias("current_target"))
    )
    return attainable.join(current_targets, _SERVICE_METRIC_KEY, "left").withColumn(
        "too_strict", col("current_target") > col("window_target")
    )


def reevaluate_breaches(windows: DataFrame, targets: DataFrame) -> DataFrame:
    """Count bad windows per service, metric and day against the reported target and the one configured at the time."""

    def breach_aggregates(metric: Metric) -> dict[str, Column]:
        reported = col(metric.target)
        configured = col("setting")[metric.target]
        bad_as_configured = is_below_target(
            col(metric.rate), coalesce(configured, reported)
        )
        return {
            "total_windows": count("*"),
            "unconfigured_windows": count_if(configured.isNull()),
            "mismatched_windows": count_if(reported != configured),
            "bad_as_reported": count_if(metric.is_bad()),
            "bad_as_configured": count_if(bad_as_configured),
            "verdicts_changed": count_if(metric.is_bad() != bad_as_configured),
        }

    return aggregate_per_metric(
        with_effective_targets(windows, targets).withColumn("day", utc_date("ts")),
        "day",
        breach_aggregates,
    )
