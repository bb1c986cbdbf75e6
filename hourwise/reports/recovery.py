"""Reports on how a restart recovered the partially written hours of an interrupted run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, max_by, struct

from hourwise.functions.aggregates import sum_or_zero
from hourwise.operators.joins import broadcast_if_small
from hourwise.operators.progress import get_cursor
from hourwise.operators.versions import is_newer_than
from hourwise.schemas import REPLACEMENT_KEY
from hourwise.sources.folders import reliable_checkpoint

_TOTAL_COLUMNS = ("total_windows", "bad_windows", "total_requests")


def filter_partially_written_hours(df: DataFrame, features: DataFrame) -> DataFrame:
    """Filter ``df`` to the hours in ``features`` after its cursor, or to all its hours if it has no cursor."""
    is_after_cursor = coalesce(
        col("ts_hour") > get_cursor(features).scalar(), lit(True)
    )
    partial_hours = reliable_checkpoint(
        features.filter(is_after_cursor).select("ts_hour").distinct()
    )
    return df.join(broadcast_if_small(partial_hours), "ts_hour", "left_semi")


def recovery_summary(
    features_before: DataFrame, features_after: DataFrame
) -> DataFrame:
    """Count replaced, added and untouched keys per partially written hour and metric, with current totals."""
    is_new = col("is_new")
    key_status = (
        filter_partially_written_hours(features_after, features_before)
        .withColumn("is_new", is_newer_than(features_before))
        .groupBy(*REPLACEMENT_KEY)
        .agg(
            bool_or(~is_new).alias("was_stored"),
            bool_or(is_new).alias("was_written"),
            max_by(struct(*_TOTAL_COLUMNS), struct("updated_at", "project_id")).alias(
                "current"
            ),
        )
    )
    was_stored = col("was_stored")
    was_written = col("was_written")
    return key_status.groupBy("ts_hour", "metric").agg(
        count_if(was_stored & was_written).alias("keys_replaced"),
        count_if(~was_stored).alias("keys_added"),
        count_if(~was_written).alias("keys_left"),
        *(sum_or_zero(f"current.{name}").alias(name) for name in _TOTAL_COLUMNS),
    )
