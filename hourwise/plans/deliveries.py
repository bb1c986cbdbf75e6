"""A source table deduplicated to the latest delivery of each window, so redeliveries count once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from hourwise.schemas import INGESTED_WINDOWS, TIME, WINDOW_KEY, schema
from hourwise.sources.layouts import ByDay, Layout
from hourwise.sources.table import Table

LATEST_WINDOWS = Layout(
    schema(*INGESTED_WINDOWS, first_ingested_at=TIME),
    ByDay("ts"),
    order=WINDOW_KEY,
    by_hour=True,
)

# Deduplication keeps the delivery that sorts highest on these columns, with nulls lowest. Every
# value column is included, so the result does not depend on load order.
PRECEDENCE_COLUMNS = (
    "ingested_at",
    "total_count",
    "success_rate",
    "success_target",
    "response_success_rate",
    "response_target_percent",
    "response_breach_count",
    "sum_response_time",
    "p90_latency",
)


def upsert_windows(incoming: DataFrame, target: Table) -> None:
    """Upsert a batch into the hours it affects. The operation is idempotent."""
    updates = incoming.withColumn("first_ingested_at", col("ingested_at"))
    target.ensure().merge(updates, WINDOW_KEY, _deduplicate_deliveries)


def _deduplicate_deliveries(windows: DataFrame) -> DataFrame:
    return (
        windows.groupBy(*WINDOW_KEY)
        .agg(
            F.max(struct(*PRECEDENCE_COLUMNS)).alias("winner"),
            F.min("first_ingested_at").alias("first_ingested_at"),
        )
        .select(*WINDOW_KEY, "winner.*", "first_ingested_at")
    )
