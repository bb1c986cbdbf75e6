"""Unsupervised models: clustering of daily traffic profiles and hourly anomaly scoring."""

from itertools import combinations_with_replacement

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    covar_samp,
    inline,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from hourwise.functions.aggregates import sum_or_zero
from hourwise.functions.objectives import LATENCY, SUCCESS_RATE
from hourwise.functions.time import HOURS_PER_DAY
from hourwise.models.holdout import MIN_TRAINING_HOURS, mask_test_values, with_split
from hourwise.operators.versions import get_current_metric_features
from hourwise.schemas import NAMED_SERVICE_KEY, SERVICE_KEY
from hourwise.sources.folders import reliable_checkpoint

# Added to each variance to avoid division by zero when a column is constant in the training data.
VARIANCE_FLOOR = 0.01


def build_traffic_profiles(features: DataFrame) -> DataFrame:
    """Build each service's ``profile``: its share of requests in each of the 24 hours of the day."""
    hour = col("hour")
    requests = col("total_requests")
    shares = (
        sum_or_zero(when(hour == hour_index, requests)) / F.sum(requests)
        for hour_index in range(HOURS_PER_DAY)
    )
    return (
        get_current_metric_features(features, SUCCESS_RATE)
        .filter(requests > 0)
        .withColumn("hour", F.hour("ts_hour"))
        .groupBy(*SERVICE_KEY)
        .agg(array(*shares).alias("profile"))
    )


def cluster_traffic_profiles(features: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Cluster services with k-means on the profiles from ``build_traffic_profiles``."""
    profiles_df = reliable_checkpoint(build_traffic_profiles(features))
    if profiles_df.isEmpty():
        return profiles_df.withColumn("cluster", lit(0))
    vectors_df = profiles_df.withColumn("features", array_to_vector("profile"))

    # The block solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(
        predictionCol="cluster",
        k=num_clusters,
        initSteps=3,
        maxIter=60,
        seed=0,
        solver="row",
    )
    return k_means.fit(vectors_df).transform(vectors_df).drop("features")


def compute_anomaly_scores(features: DataFrame) -> DataFrame:
    """Score each test hour by its Mahalanobis distance from the service's baseline traffic, latency and breach ratio.

    A single aggregation fits every service and collects its test rows, at most 168 per service.
    """
    valid_df = get_current_metric_features(features, LATENCY).filter(
        (col("total_requests") > 0) & (col("avg_latency") > 0)
    )
    feature_cols = [log("total_requests"), log("avg_latency"), col("breach_ratio")]
    pairs = list(combinations_with_replacement(range(len(feature_cols)), 2))
    fitted_df = (
        with_split(valid_df, features)
        .groupBy(*NAMED_SERVICE_KEY)
        .agg(
            count_if(~col("is_test")).alias("training_hours"),
            array(*(avg(mask_test_values(column)) for column in feature_cols)).alias(
                "mean"
            ),
            *(
                covar_samp(mask_test_values(feature_cols[i]), feature_cols[j]).alias(
                    f"covariance_{i}_{j}"
                )
                for i, j in pairs
            ),
            collect_list(
                when(
                    col("is_test"),
                    struct("ts_hour", array(*feature_cols).alias("point")),
                )
            ).alias("tests"),
        )
        .filter(col("training_hours") >= MIN_TRAINING_HOURS)
    )
    deviations = [col("point")[i] - col("mean")[i] for i in range(len(feature_cols))]
    covariance = {
        (i, j): col(f"covariance_{i}_{j}") + (VARIANCE_FLOOR if i == j else 0.0)
        for i, j in pairs
    }
    return fitted_df.select("*", inline("tests")).select(
        *NAMED_SERVICE_KEY,
        "ts_hour",
        "training_hours",
        _mahalanobis(deviations, covariance).alias("score"),
    )


def _mahalanobis(
    deviations: list[Column], covariance: dict[tuple[int, int], Column]
) -> Column:
    """Compute the Mahalanobis distance by Gaussian elimination, without inverting the covariance matrix."""
    deviations = list(deviations)
    covariance = dict(covariance)
    squared_terms = []
    for pivot in range(len(deviations)):
        variance = covariance[pivot, pivot]
        squared_terms.append(deviations[pivot] * deviations[pivot] / variance)
        for i in range(pivot + 1, len(deviations)):
            multiplier = covariance[pivot, i] / variance
            deviations[i] -= multiplier * deviations[pivot]
            for j in range(i, len(deviations)):
                covariance[i, j] -= multiplier * covariance[pivot, j]
    return sqrt(sum(squared_terms))
