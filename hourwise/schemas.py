"""Table schemas and keys.

All timestamps are ``timestamp_ntz`` values in UTC. Rates and targets are percentages, and response
times are in milliseconds.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
SHORT = ShortType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()

# Spark reads unsigned 64-bit integers, such as hashed service IDs, as this type.
UNSIGNED_LONG = DecimalType(20, 0)

# Keys for a service by ID, by ID and name, and by every identity column of a window.
SERVICE_KEY = ("application_id", "service_id")
NAMED_SERVICE_KEY = ("application_id", "service_id", "service")
IDENTITY_KEY = ("application_id", "service_id", "project_id", "service")

WINDOW_KEY = (*IDENTITY_KEY, "ts")
SERIES_KEY = (*NAMED_SERVICE_KEY, "metric")

# Features are aggregated by FEATURE_KEY but deduplicated by REPLACEMENT_KEY, which omits project_id.
FEATURE_KEY = (*IDENTITY_KEY, "metric", "ts_hour")
REPLACEMENT_KEY = (*SERIES_KEY, "ts_hour")


def schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by the named ``columns``."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


_IDENTITY_COLUMNS = schema(
    application_id=LONG, service_id=LONG, project_id=LONG, service=TEXT
)

MEASURES = schema(
    success_rate=DOUBLE,
    success_target=DOUBLE,
    response_success_rate=DOUBLE,
    response_target_percent=DOUBLE,
    total_count=LONG,
    response_breach_count=LONG,
    sum_response_time=DOUBLE,
    p90_latency=DOUBLE,
)

WINDOWS = schema(*_IDENTITY_COLUMNS, *schema(ts=TIME), *MEASURES)

INGESTED_WINDOWS = schema(*WINDOWS, ingested_at=TIME)

FEATURES = schema(
    *_IDENTITY_COLUMNS,
    metric=TEXT,
    ts_hour=TIME,
    success_rate_avg=DOUBLE,
    success_rate_p50=DOUBLE,
    success_rate_p95=DOUBLE,
    total_windows=INT,
    bad_windows=INT,
    breach_ratio=DOUBLE,
    slo_target=DOUBLE,
    day_of_week=SHORT,
    hour=SHORT,
    total_requests=LONG,
    response_breach_count=LONG,
    avg_latency=DOUBLE,
    p90_latency=DOUBLE,
    success_rate_p25=DOUBLE,
    success_rate_p75=DOUBLE,
    updated_at=TIME,
)

UNVERSIONED_FEATURES = schema(
    *(field for field in FEATURES if field.name != "updated_at")
)

RUNS = schema(
    run_id=TEXT,
    started_at=TIME,
    finished_at=TIME,
    status=TEXT,
    source_latest_safe_hour=TIME,
    last_processed_hour_before_run=TIME,
    first_hour_processed=TIME,
    last_hour_processed=TIME,
    total_hours_processed=LONG,
    batch_mode=SHORT,
    batch_count=INT,
    duration_seconds=FLOAT,
)

FEED = schema(line_id=LONG, received_at=TIME, payload=TEXT)

REQUESTS = schema(
    *schema(request_id=LONG),
    *_IDENTITY_COLUMNS,
    ts=TIME,
    status_code=INT,
    response_time=DOUBLE,
    caller_id=LONG,
)

TARGETS = schema(
    change_id=LONG,
    service_id=LONG,
    valid_from=TIME,
    success_target=DOUBLE,
    response_target_percent=DOUBLE,
    response_threshold=DOUBLE,
)

INCIDENTS = schema(
    incident_id=LONG,
    application_id=LONG,
    service_id=LONG,
    kind=TEXT,
    opened_at=TIME,
    closed_at=TIME,
    summary=TEXT,
)

# Incident types, as stored in the kind column.
MAINTENANCE = "maintenance"
UNPLANNED_KINDS = ("outage", "slowdown")


class SchemaMismatch(ValueError):
    """Raised when an expected column is missing or has the wrong data type."""


def service_id_type(stored_schema: StructType) -> DataType:
    """Return the type that represents a table's service IDs losslessly: ``LONG`` or ``UNSIGNED_LONG``."""
    is_decimal = any(
        field.name == "service_id" and isinstance(field.dataType, DecimalType)
        for field in stored_schema
    )
    return UNSIGNED_LONG if is_decimal else LONG


def with_service_ids(base_schema: StructType, data_type: DataType) -> StructType:
    """Return a copy of ``base_schema`` with ``service_id`` typed as ``data_type``."""
    return schema(
        *(
            StructField(field.name, data_type) if field.name == "service_id" else field
            for field in base_schema
        )
    )


def require_schema(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Select the expected columns, or raise ``SchemaMismatch`` listing every missing or mistyped column."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatch("; ".join(errors))
    return df.select(*expected_schema.names)
