"""Serving table with the latest hourly features for each service and metric."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from hourwise.functions.time import HOUR, periods_between
from hourwise.operators.versions import first_per_key
from hourwise.schemas import FEATURES, LONG, SERVICE_KEY, schema
from hourwise.sources.layouts import Layout, SinglePartition
from hourwise.sources.table import Table

STATUS_KEY = (*SERVICE_KEY, "metric")

_COPIED_COLUMNS = (
    *STATUS_KEY,
    "project_id",
    "service",
    "ts_hour",
    "success_rate_avg",
    "breach_ratio",
    "slo_target",
    "total_requests",
    "avg_latency",
    "updated_at",
)

STATUS = Layout(
    schema(*(FEATURES[name] for name in _COPIED_COLUMNS), hours_behind=LONG),
    SinglePartition(),
    order=STATUS_KEY,
)


def update_status(features: DataFrame, status: Table) -> None:
    """Upsert a batch of feature rows. A backfill of an older hour never overwrites a newer one.

    ``hours_behind`` is measured from the metric's latest hour across all services. Any batch can
    change it for every row, so the table, which has one row per service and metric, is fully
    rewritten.
    """
    candidates = (
        status.ensure()
        .read()
        .select(*_COPIED_COLUMNS)
        .unionByName(features.select(*_COPIED_COLUMNS))
    )
    latest_rows = first_per_key(
        candidates,
        STATUS_KEY,
        *map(desc, ("ts_hour", "updated_at", "project_id", "service"))
    )
    latest_hour_by_metric = candidates.groupBy("metric").agg(
        F.max("ts_hour").alias("front")
    )
    status.replace_partitions(
        latest_rows.join(latest_hour_by_metric, "metric").withColumn(
            "hours_behind", periods_between("ts_hour", "front", HOUR)
        )
    )
