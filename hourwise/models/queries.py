"""Named queries that run the models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hourwise.models import examples, profiles, root_cause, seasonal, series
from hourwise.models.classifier import train_and_apply, train_and_score
from hourwise.sources.dataset import Dataset
from hourwise.sources.folders import reliable_checkpoint, create_scratch_folder


def smoothed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's smoothed hourly latency with a one-step-ahead forecast."""
    return series.smooth_latency(Dataset(spark, data_dir).features())


def latency_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours at which a service's latency had a sustained level shift."""
    return series.detect_latency_change_points(Dataset(spark, data_dir).features())


def robust_seasonal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each service's traffic into a level and multiplicative weekday and hour factors, robust to outages."""
    return seasonal.seasonal_effects(Dataset(spark, data_dir).features())


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last week's actual hourly requests with a forecast fitted on earlier weeks."""
    return seasonal.traffic_forecast(Dataset(spark, data_dir).features())


def traffic_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active service's hourly requests for the next week."""
    return seasonal.forecast_next_week_traffic(Dataset(spark, data_dir).features())


def expected_latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last week's actual latency with the latency expected from load and hour of day."""
    return seasonal.expected_latency(Dataset(spark, data_dir).features())


def service_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster services by their daily traffic profile."""
    return profiles.cluster_traffic_profiles(Dataset(spark, data_dir).features())


def multivariate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score for each service-hour of the last week."""
    return profiles.compute_anomaly_scores(Dataset(spark, data_dir).features())


def next_hour_breach_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then predict the one-hour-ahead breach probability for each hour of the last week."""
    labelled_df = examples.build_next_hour_examples(Dataset(spark, data_dir).features())
    return train_and_score(
        labelled_df,
        "breached",
        f"{create_scratch_folder(spark, 'next-hour-breach')}/model",
    )


def next_hour_breach_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active series' breach probability for the next hour with a model trained on the full history."""
    features = Dataset(spark, data_dir).features()
    train_df = reliable_checkpoint(examples.any_age_examples(features))
    next_hour_df = examples.coming_hour_examples(features)
    return train_and_apply(
        train_df,
        next_hour_df,
        "breached",
        f"{create_scratch_folder(spark, 'next-hour-breach')}/model",
    )


def incident_hour_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then predict the incident probability for each service-hour of the last week."""
    dataset = Dataset(spark, data_dir)
    labelled_df = examples.build_incident_examples(
        dataset.features(), dataset.incidents()
    )
    return train_and_score(
        labelled_df,
        "ticketed",
        f"{create_scratch_folder(spark, 'incident-hour')}/model",
    )


def root_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate root-cause services for each application-wide incident, most likely first."""
    dataset = Dataset(spark, data_dir)
    return root_cause.rank_root_cause_candidates(dataset.windows(), dataset.incidents())
