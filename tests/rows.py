"""Test row builders, with defaults for the fields that a test does not set."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourwise import schemas

# A Wednesday, two hours before the end of a month.
START = datetime(2024, 1, 31, 22)

CHECKOUT_SERVICE = {
    "application_id": 1,
    "service_id": 10,
    "project_id": 100,
    "service": "checkout",
}


def at(hours: float = 0, minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Create a single-partition DataFrame, filling missing columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    ).coalesce(1)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def window(ts: datetime, *measures: float | None, **overrides: object) -> dict:
    """Build a healthy window row, overridden by ``measures`` (in source column order) and ``overrides``."""
    defaults = (100.0, 99.0, 100.0, 95.0, 10, 0, 1000.0, 150.0)
    measures_by_name = dict(
        zip(schemas.MEASURES.names, (*measures, *defaults[len(measures) :]))
    )
    return {
        **CHECKOUT_SERVICE,
        "ts": ts,
        **measures_by_name,
        "ingested_at": ts + timedelta(minutes=6),
        **overrides,
    }


def feature(
    ts_hour: datetime, metric: str = "success_rate", **overrides: object
) -> dict:
    """Build a healthy feature row with an on-time ``updated_at``."""
    rates = dict.fromkeys(
        (name for name in schemas.FEATURES.names if name.startswith("success_rate_")),
        100.0,
    )
    return {
        **CHECKOUT_SERVICE,
        **rates,
        "metric": metric,
        "ts_hour": ts_hour,
        "total_windows": 12,
        "bad_windows": 0,
        "breach_ratio": 0.0,
        "slo_target": 99.0,
        "day_of_week": ts_hour.isoweekday(),
        "hour": ts_hour.hour,
        "total_requests": 120,
        "updated_at": ts_hour + timedelta(minutes=85),
        **overrides,
    }


def make_complete_hour(ts_hour: datetime, **overrides: object) -> list[dict]:
    """Build the success rate and latency feature rows that make up a complete hour."""
    return [
        feature(ts_hour, metric, **overrides) for metric in ("success_rate", "latency")
    ]


def make_request(request_id: int, ts: datetime, **overrides: object) -> dict:
    """Build a row for a successful request."""
    return {
        **CHECKOUT_SERVICE,
        "request_id": request_id,
        "ts": ts,
        "status_code": 200,
        "response_time": 50.0,
        **overrides,
    }


def make_ticket(
    incident_id: int,
    opened_at: datetime,
    closed_at: datetime | None = None,
    **overrides: object,
) -> dict:
    """Build an outage ticket for the default service."""
    timestamps = {"opened_at": opened_at, "closed_at": closed_at}
    return {
        **CHECKOUT_SERVICE,
        "incident_id": incident_id,
        "kind": "outage",
        **timestamps,
        **overrides,
    }


def make_feed_line(
    line_id: int,
    window_ts: datetime,
    received_at: datetime | None = None,
    **overrides: object,
) -> dict:
    """Build a feed line whose JSON payload is a healthy window with ``overrides`` applied."""
    payload = json.dumps({**window(window_ts), **overrides}, default=str)
    return {
        "line_id": line_id,
        "received_at": received_at or window_ts + timedelta(minutes=6),
        "payload": payload,
    }


# One row per rollup rule, with the expected features calculated by hand.
EXAMPLE_WINDOWS = [
    window(at(0, 0), 100, 99, 100, 95, 100, 0, 10_000, 200),
    window(at(0, 5), 99, 99, 95, 95, 200, 10, 30_000, 300),
    window(at(0, 10), 98, 97, 90, 95, 100, 10, 20_000, 400),
    window(at(0, 55), 90, 99, 80, 95, 600, 120, 240_000, 900),
    window(at(1, 0), 100, 99, 100, 95, 0, 0, 0, 0),
    window(at(3, 30), 50, 99, 70, 95, 10, 3, 5_000, 800),
    window(at(4, 0), 100, 99, 100, 95, 10, 0, 1_000, 150),
]
EXAMPLE_FEATURES = [
    (*CHECKOUT_SERVICE.values(), *row)
    for row in [
        (
            "success_rate",
            at(0),
            96.75,
            98.5,
            99.85,
            4,
            1,
            0.25,
            99,
            3,
            22,
            1000,
            None,
            None,
            None,
            96,
            99.25,
        ),
        (
            "latency",
            at(0),
            91.25,
            92.5,
            99.25,
            4,
            2,
            0.5,
            95,
            3,
            22,
            1000,
            140,
            300,
            660,
            87.5,
            96.25,
        ),
        (
            "success_rate",
            at(1),
            100,
            100,
            100,
            1,
            0,
            0,
            99,
            3,
            23,
            0,
            None,
            None,
            None,
            100,
            100,
        ),
        (
            "latency",
            at(1),
            100,
            100,
            100,
            1,
            0,
            0,
            95,
            3,
            23,
            0,
            0,
            None,
            None,
            100,
            100,
        ),
        (
            "success_rate",
            at(3),
            50,
            50,
            50,
            1,
            1,
            1,
            99,
            4,
            1,
            10,
            None,
            None,
            None,
            50,
            50,
        ),
        ("latency", at(3), 70, 70, 70, 1, 1, 1, 95, 4, 1, 10, 3, 500, 800, 70, 70),
    ]
]
