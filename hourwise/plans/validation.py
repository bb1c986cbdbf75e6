"""Data quality checks for five-minute windows before they are rolled up."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from hourwise.functions.objectives import METRICS
from hourwise.functions.time import SLOT, utc_date, floor_to_period
from hourwise.schemas import BOOLEAN, INGESTED_WINDOWS, MEASURES, require_schema, schema
from hourwise.sources.layouts import ByDay, Layout
from hourwise.sources.table import Table

VIOLATION_FLAGS = (
    "missing_measure",
    "percent_out_of_range",
    "negative_measure",
    "breaches_exceed_requests",
    "off_grid",
    "future_dated",
)

INVALID_WINDOWS = Layout(
    schema(*INGESTED_WINDOWS, **dict.fromkeys(VIOLATION_FLAGS, BOOLEAN)), ByDay("ts")
)

_PERCENT_COLUMNS = [name for metric in METRICS for name in (metric.rate, metric.target)]
_NON_NEGATIVE_COLUMNS = [
    name for name in MEASURES.names if name not in _PERCENT_COLUMNS
]


def flag_violations(windows: DataFrame) -> DataFrame:
    """Add a boolean column per validation rule. A null measure sets only ``missing_measure``."""
    conditions = {
        "missing_measure": reduce(or_, (col(name).isNull() for name in MEASURES.names)),
        "percent_out_of_range": reduce(
            or_, (~col(name).between(0, 100) for name in _PERCENT_COLUMNS)
        ),
        "negative_measure": reduce(
            or_, (col(name) < 0 for name in _NON_NEGATIVE_COLUMNS)
        ),
        "breaches_exceed_requests": col("response_breach_count") > col("total_count"),
        "off_grid": col("ts") != floor_to_period("ts", SLOT),
        "future_dated": col("ts") > col("ingested_at"),
    }
    return windows.withColumns(
        {flag: coalesce(conditions[flag], lit(False)) for flag in VIOLATION_FLAGS}
    )


def validate(windows: DataFrame, validated: Table, quarantine: Table) -> DataFrame:
    """Append valid windows to ``validated`` and invalid ones, with their flags, to ``quarantine``.

    Returns violation counts per application and day. Raises ``SchemaMismatch`` before writing
    anything if a column is missing or has the wrong type.
    """
    flagged = flag_violations(require_schema(windows, INGESTED_WINDOWS))
    validated.append(flagged.filter(~_is_invalid()))
    quarantine.append(flagged.filter(_is_invalid()))
    return summarize_violations(flagged)


def summarize_violations(flagged: DataFrame) -> DataFrame:
    """Count rows per violation, application and day; a row with multiple violations counts toward each."""
    return flagged.groupBy("application_id", utc_date("ts").alias("day")).agg(
        count("*").alias("source_rows"),
        *(count_if(flag).alias(flag) for flag in VIOLATION_FLAGS),
        count_if(~_is_invalid()).alias("clean_rows"),
        count_if(_is_invalid()).alias("quarantined_rows"),
    )


def _is_invalid() -> Column:
    return reduce(or_, map(col, VIOLATION_FLAGS))
