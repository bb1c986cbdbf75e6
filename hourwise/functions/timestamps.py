"""UTC timestamp parsing for the formats that producers send: epoch seconds, digit strings and ISO 8601."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, left, length, lit, substring, when

from hourwise.functions.json_values import json_number, json_string
from hourwise.functions.time import (
    EPOCH,
    MINUTE,
    SECOND,
    from_epoch_seconds,
    timestamp_literal,
)

DIGITS_PATTERN = r"\A[0-9]+\z"

# A date with an optional time, which in turn may have a UTC offset.
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOURS_MINUTES = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECONDS = r":[0-5][0-9](?:\.[0-9]{1,6})?"
_ZONE = rf"(?:Z|[+-]{_HOURS_MINUTES})"
ISO_TIME_PATTERN = rf"\A{_DATE}(?:[T ]{_HOURS_MINUTES}(?:{_SECONDS})?{_ZONE}?)?\z"
_DATE_LENGTH = len("2025-02-24")
_OFFSET_LENGTH = len("+05:30")

# Producers use epoch zero or a pre-2000 date as a sentinel for a missing timestamp.
MIN_VALID_YEAR = 2000

_EPOCH_TYPE = "decimal(18,6)"
_MIN_EPOCH_SECONDS = (datetime.min - EPOCH) // SECOND
_END_EPOCH_SECONDS = (datetime.max - EPOCH) // SECOND + 1


def parse_epoch_timestamp(seconds: Column) -> Column:
    """Parse epoch seconds with microsecond precision; null for zero and outside the years 1 to 9999."""
    decimal_seconds = seconds.try_cast(_EPOCH_TYPE)
    return when(
        (decimal_seconds != 0)
        & (decimal_seconds >= _MIN_EPOCH_SECONDS)
        & (decimal_seconds < _END_EPOCH_SECONDS),
        from_epoch_seconds(decimal_seconds),
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string to UTC, assuming UTC if it has no offset; null for invalid and sentinel values."""
    offset_sign = when(length(text) > _DATE_LENGTH, substring(text, -_OFFSET_LENGTH, 1))
    offset_length = (
        when(offset_sign.isin("+", "-"), _OFFSET_LENGTH)
        .when(text.endswith("Z"), 1)
        .otherwise(0)
    )
    local_ts = left(text, length(text) - offset_length).try_cast("timestamp_ntz")
    offset_minutes = substring(text, -5, 2).try_cast("int") * 60 + substring(
        text, -2, 2
    ).try_cast("int")
    utc_ts = local_ts - when(offset_sign == "+", offset_minutes).when(
        offset_sign == "-", -offset_minutes
    ).otherwise(0) * lit(MINUTE)
    is_in_range = (text < str(datetime.max.year)) | (
        utc_ts <= timestamp_literal(datetime.max)
    )
    return when(
        text.rlike(ISO_TIME_PATTERN) & (text >= str(MIN_VALID_YEAR)) & is_in_range,
        utc_ts,
    )


def parse_epoch_digits(text: Column) -> Column:
    """Parse a digit-only string, which always represents epoch seconds and never a date."""
    return when(text.rlike(DIGITS_PATTERN), text.try_cast(_EPOCH_TYPE))


def parse_json_epoch_seconds(member: Column) -> Column:
    """Extract epoch seconds from a JSON number or digit string."""
    return coalesce(
        json_number(member, _EPOCH_TYPE), parse_epoch_digits(json_string(member))
    )


def parse_text_timestamp(text: Column) -> Column:
    """Parse timestamps from a string column that mixes epoch seconds and ISO 8601 values."""
    return coalesce(
        parse_epoch_timestamp(parse_epoch_digits(text)), parse_iso_timestamp(text)
    )
