"""SCD Type 2 history of each service's name and project, used to link features across changes to either."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, lit, row_number, struct

from hourwise.functions.frames import cumulative_frame
from hourwise.functions.time import utc_date
from hourwise.schemas import INT, LONG, SERVICE_KEY, TEXT, TIME, schema
from hourwise.sources.layouts import Layout, SinglePartition
from hourwise.sources.table import Table

IDENTITY_HISTORY = Layout(
    schema(
        application_id=LONG,
        service_id=LONG,
        version=INT,
        project_id=LONG,
        service=TEXT,
        valid_from=TIME,
        valid_to=TIME,
        windows=LONG,
    ),
    SinglePartition(),
    order=(*SERVICE_KEY, "version"),
)


def build_identity_periods(windows: DataFrame) -> DataFrame:
    """Return one row per contiguous period with the same identity, using the maximum identity at each timestamp.

    Periods are merged within each day first, so only a few rows per day are shuffled to a service's task.
    """
    observations = (
        windows.groupBy(*SERVICE_KEY, col("ts").alias("valid_from"))
        .agg(F.max(struct("project_id", "service")).alias("identity"))
        .withColumns({"windows": lit(1), "day": utc_date("valid_from")})
    )
    periods = _merge_consecutive_periods(
        _merge_consecutive_periods(observations, [*SERVICE_KEY, "day"]), SERVICE_KEY
    )
    window_spec = Window.partitionBy(*SERVICE_KEY).orderBy("valid_from")
    return periods.select(
        *SERVICE_KEY,
        row_number().over(window_spec).alias("version"),
        "identity.*",
        "valid_from",
        lead("valid_from").over(window_spec).alias("valid_to"),
        "windows",
    )


def publish_identity_history(windows: DataFrame, history: Table) -> None:
    """Overwrite the history table with the periods found in ``windows``."""
    history.replace(build_identity_periods(windows))


def _merge_consecutive_periods(
    periods: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    window_spec = Window.partitionBy(*partition_columns).orderBy("valid_from")
    return (
        periods.withColumn(
            "is_change", ~col("identity").eqNullSafe(lag("identity").over(window_spec))
        )
        .withColumn("run", count_if("is_change").over(cumulative_frame(window_spec)))
        .groupBy(*partition_columns, "run", "identity")
        .agg(F.min("valid_from").alias("valid_from"), F.sum("windows").alias("windows"))
    )
