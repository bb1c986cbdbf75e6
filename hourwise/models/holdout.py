"""Time-based train/test split used to evaluate every model. The table's last week is held out."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from hourwise.functions.time import WEEK
from hourwise.schemas import NAMED_SERVICE_KEY

MIN_TRAINING_HOURS = 24


def latest_hour(features: DataFrame) -> Column:
    """Return the table's latest hour as a scalar subquery."""
    return features.agg(F.max("ts_hour")).scalar()


def with_split(df: DataFrame, features: DataFrame) -> DataFrame:
    """Add ``is_test``: whether a row falls in the week ending at the latest hour of ``features``."""
    return df.withColumn("is_test", col("ts_hour") > latest_hour(features) - WEEK)


def mask_test_values(value: Column | str) -> Column:
    """Return the value for training rows and null for test rows, so test data cannot leak into aggregates."""
    return when(~col("is_test"), col(value) if isinstance(value, str) else value)


def with_training_hours(df: DataFrame) -> DataFrame:
    """Add ``training_hours``, the number of training rows per service."""
    return df.withColumn(
        "training_hours",
        count_if(~col("is_test")).over(Window.partitionBy(*NAMED_SERVICE_KEY)),
    )


def filter_min_training_hours(df: DataFrame) -> DataFrame:
    """Add ``training_hours`` and keep only services with at least ``MIN_TRAINING_HOURS``."""
    return with_training_hours(df).filter(col("training_hours") >= MIN_TRAINING_HOURS)
