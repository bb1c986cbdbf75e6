"""Point-in-time lookup of the SLO targets configured for a service."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from hourwise.operators.timeline import join_as_of, build_timeline

_TARGET_COLUMNS = ("success_target", "response_target_percent", "response_threshold")


def with_effective_targets(
    df: DataFrame, targets: DataFrame, probes: DataFrame | None = None
) -> DataFrame:
    """Add a ``setting`` struct with the targets in effect for each row's ``service_id`` at its ``ts``, or null.

    Ties on ``valid_from`` resolve to the last saved change, including any null values. ``probes`` can
    be a DataFrame that is cheaper to scan than ``df`` and covers the same services and hours.
    """
    changes = targets.select(
        "service_id",
        col("valid_from").alias("since"),
        struct("valid_from", "change_id", *_TARGET_COLUMNS).alias("value"),
    )
    segments = build_timeline(
        changes, df if probes is None else probes, ["service_id"], "ts"
    )
    return join_as_of(df, segments, ["service_id"], "ts", "setting")
