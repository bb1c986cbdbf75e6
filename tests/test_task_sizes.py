"""Jobs scale with the number of services by adding tasks, keeping task size bounded and results unchanged."""

import pytest
from pyspark.sql.functions import col, input_file_name, spark_partition_id

from hourwise.functions import partitions
from hourwise.models import examples, seasonal
from hourwise.operators.versions import current_features
from hourwise.schemas import FEATURES
from hourwise.sources.dataset import Dataset
from tests.awkward_fleet import write_tables
from tests.comparison import assert_same_rows
from tests.rows import at, feature, make_df, values

ROWS_PER_TASK = 100


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", ROWS_PER_TASK)


def make_fleet_features(num_services, num_hours):
    return [
        feature(
            at(hour),
            service_id=service,
            total_requests=(service + 3) * hour % 50,
            bad_windows=hour % 3,
        )
        for service in range(num_services)
        for hour in range(num_hours)
    ]


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def assert_same_rows_with_small_partitions(monkeypatch, job, features_df):
    expected_rows = job(features_df).collect()
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", ROWS_PER_TASK)
    actual_df = job(features_df)
    assert max(get_partition_sizes(actual_df)) <= 2 * ROWS_PER_TASK < len(expected_rows)
    assert_same_rows(actual_df.collect(), expected_rows)


def cast_predictors_to_string(df):
    return df.withColumn("predictors", col("predictors").cast("string"))


@pytest.mark.parametrize(
    "job", [examples.any_age_examples, examples.coming_hour_examples]
)
def test_breach_forecast_examples_have_bounded_partition_size(spark, monkeypatch, job):
    features_df = make_df(spark, FEATURES, make_fleet_features(300, 5))
    assert_same_rows_with_small_partitions(
        monkeypatch, lambda df: cast_predictors_to_string(job(df)), features_df
    )


@pytest.mark.usefixtures("small_tasks")
def test_skewed_key_is_deduplicated_in_two_stages(spark, capsys):
    versions = [
        feature(at(0), updated_at=at(2 + i % 7), project_id=i % 3) for i in range(900)
    ]
    current_df = current_features(
        make_df(
            spark, FEATURES, [*versions, feature(at(1), updated_at=at(3), project_id=1)]
        )
    )
    current_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert values(current_df, "ts_hour", "updated_at", "project_id") == [
        (at(0), at(8), 2),
        (at(1), at(3), 1),
    ]
    assert current_df.columns == FEATURES.names


def test_traffic_forecast_partitioning_accounts_for_forecast_horizon(
    spark, monkeypatch
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 2000)
    sizes = get_partition_sizes(
        seasonal.forecast_next_week_traffic(
            make_df(spark, FEATURES, make_fleet_features(200, 2))
        )
    )
    assert sum(sizes) == 200 * 168
    assert max(sizes) <= 2 * 2000


@pytest.mark.usefixtures("small_tasks")
def test_feature_table_copy_has_bounded_partition_size_despite_skew(spark, tmp_path):
    rows = make_fleet_features(200, 5) + [feature(at(24 * 40))] * 500
    dataset = Dataset(spark, write_tables(tmp_path, {"stored_features": rows}))
    table_copy = dataset.copy_of_features()
    assert (
        max(
            size
            for _, size in table_copy.read()
            .groupBy(input_file_name())
            .count()
            .collect()
        )
        <= 2 * ROWS_PER_TASK
    )
    assert (
        max(get_partition_sizes(current_features(table_copy.read())))
        <= 2 * ROWS_PER_TASK
    )
    assert table_copy.partitions() == ["202401", "202402", "202403"]
    assert_same_rows(table_copy.read().collect(), dataset.features().collect())


def test_median_polish_has_bounded_partition_size(spark, monkeypatch):
    assert_same_rows_with_small_partitions(
        monkeypatch,
        seasonal.seasonal_effects,
        make_df(spark, FEATURES, make_fleet_features(300, 5)),
    )


def test_breach_model_examples_have_bounded_partition_size(spark, monkeypatch):
    def build_examples(features_df):
        return cast_predictors_to_string(examples.build_next_hour_examples(features_df))

    assert_same_rows_with_small_partitions(
        monkeypatch,
        build_examples,
        make_df(spark, FEATURES, make_fleet_features(300, 5)),
    )
