"""Parsing of raw JSON lines into typed five-minute windows, with a validation result for every line."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    lit,
    parse_json,
    struct,
    transform,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import StructField

from hourwise.functions.json_values import (
    is_present,
    json_integer,
    json_number,
    json_string,
)
from hourwise.functions.timestamps import (
    MIN_VALID_YEAR,
    parse_epoch_timestamp,
    parse_iso_timestamp,
    parse_json_epoch_seconds,
)
from hourwise.schemas import (
    DOUBLE,
    IDENTITY_KEY,
    LONG,
    MEASURES,
    TEXT,
    WINDOW_KEY,
    WINDOWS,
)

ACCEPTED = "accepted"

_JSON_PARSERS = {LONG: json_integer, DOUBLE: json_number, TEXT: json_string}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_SENTINEL_FIELD = "line_seal"


def parse_feed(lines: DataFrame) -> DataFrame:
    """Add a validation ``verdict`` and the window columns, which are null unless the line is accepted.

    The verdict is the first match among ``malformed``, ``bad_identity``, ``bad_ts``,
    ``bad_measure`` and ``accepted``. Only types are validated, not ranges. Materialize the result
    before filtering it, or Spark will parse each line again inside the filter.
    """
    typed_cols = {
        field.name: _JSON_PARSERS[field.dataType](_json_field(field.name))
        for field in WINDOWS
        if field.name != "ts"
    }
    has_null_key = reduce(or_, (col(name).isNull() for name in IDENTITY_KEY))

    # A higher-order function breaks whole-stage codegen. Without that break between value parsing
    # and timestamp parsing, the generated method is too large for the JVM to compile.
    type_mismatches = array(
        *(_is_field_present(field) & col(field.name).isNull() for field in MEASURES)
    )
    values_df = _with_window_fields(lines).withColumns(typed_cols)
    typed_df = _with_timestamp(
        values_df.withColumn(
            "has_bad_measure", exists(type_mismatches, lambda is_bad: is_bad)
        )
    )
    verdict = (
        when(col("members").isNull(), "malformed")
        .when(has_null_key, "bad_identity")
        .when(col("ts").isNull(), "bad_ts")
        .when(col("has_bad_measure"), "bad_measure")
        .otherwise(ACCEPTED)
    )
    accepted = is_accepted()
    return typed_df.withColumn("verdict", verdict).select(
        *lines.columns,
        "verdict",
        *(when(accepted, col(name)).alias(name) for name in WINDOWS.names),
    )


def reject_implausible_times(parsed_df: DataFrame) -> DataFrame:
    """Reject very old or future timestamps, which would extend the backlog by decades or close hours early."""
    verdict = (
        when(year("ts") < MIN_VALID_YEAR, "ancient_ts")
        .when(col("ts") > col("received_at"), "future_ts")
        .otherwise(col("verdict"))
    )
    return parsed_df.withColumn("verdict", verdict)


def is_accepted() -> Column:
    """Return whether a parsed line passed validation."""
    return col("verdict") == ACCEPTED


def parse_feed_timestamps(lines: DataFrame) -> DataFrame:
    """Return each line's ``ts`` in UTC and its source ``form``, ``epoch`` or ``iso``; both are null if it is invalid."""
    parsed_df = _with_timestamp(_with_json_fields(lines, [WINDOWS["ts"]]))
    ts_format = when(col("ts_seconds").isNotNull(), "epoch").otherwise("iso")
    return parsed_df.select(
        "line_id", "ts", when(col("ts").isNotNull(), ts_format).alias("form")
    )


def _json_field(name: str) -> Column:
    return col(f"members.{name}")


def _is_field_present(field: StructField) -> Column:
    return (
        _json_field(field.name).isNotNull()
        if field.dataType == LONG
        else is_present(_json_field(field.name))
    )


def _with_json_fields(lines: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Add ``members``, the requested top-level fields still untyped, or null unless the line is exactly one JSON object."""
    return lines.withColumn("document", _parse_with_checksum(fields)).withColumn(
        "members", _extract_verified_payload(col("document"))
    )


def _with_window_fields(lines: DataFrame) -> DataFrame:
    """Extract the window fields, with a fallback for JSON values that a variant cannot represent.

    Such a value, for example an object with duplicate keys, fails the whole parse. Only then is the line
    reparsed with progressively fewer fields, in validation order. Omitted fields count as type mismatches.
    """

    def parse_subset(names: Sequence[str]) -> Column:
        def get_field_or_placeholder(parsed: Column, field: StructField) -> Column:
            invalid_placeholder = (
                lit("{}") if field.dataType == LONG else parse_json(lit("{}"))
            )
            return (
                parsed[field.name] if field.name in names else invalid_placeholder
            ).alias(field.name)

        def fill_omitted_fields(parsed: Column) -> Column:
            field_cols = (get_field_or_placeholder(parsed, field) for field in WINDOWS)
            return when(
                parsed.isNotNull(),
                struct(*field_cols, parsed[_SENTINEL_FIELD].alias(_SENTINEL_FIELD)),
            )

        document = _parse_with_checksum([WINDOWS[name] for name in names])
        return transform(
            transform(array(document), _extract_verified_payload), fill_omitted_fields
        )[0]

    placeholders_only = parse_subset([])
    fallback = when(
        placeholders_only.isNotNull(),
        coalesce(
            parse_subset(WINDOW_KEY), parse_subset(IDENTITY_KEY), placeholders_only
        ),
    )
    return _with_json_fields(lines, WINDOWS.fields).withColumn(
        "members", coalesce("members", fallback)
    )


def _parse_with_checksum(fields: Sequence[StructField]) -> Column:
    """Parse the payload inside a JSON array, followed by a sentinel holding its checksum.

    Spark stops reading after the first JSON value and would ignore trailing content. The sentinel is
    the second array element only if the line is exactly one object.
    """
    wrapped_json = concat(
        lit('{"parts":['),
        "payload",
        lit(f',{{"{_SENTINEL_FIELD}":"'),
        _payload_checksum(),
        lit('"}]}'),
    )
    fields_ddl = "".join(
        f"{field.name}: {'string' if field.dataType == LONG else 'variant'}, "
        for field in fields
    )
    return from_json(
        wrapped_json,
        f"parts array<struct<{fields_ddl}{_SENTINEL_FIELD}: string>>, unparsed string",
        _STRICT_JSON_OPTIONS,
    )


def _extract_verified_payload(document: Column) -> Column:
    is_valid = document["unparsed"].isNull() & (
        get(document["parts"], 1)[_SENTINEL_FIELD] == _payload_checksum()
    )
    return when(is_valid, get(document["parts"], 0))


def _payload_checksum() -> Column:
    return xxhash64("payload").cast("string")


def _with_timestamp(lines: DataFrame) -> DataFrame:
    raw_ts_df = lines.withColumns(
        {
            "ts_seconds": parse_json_epoch_seconds(_json_field("ts")),
            "ts_text": json_string(_json_field("ts")),
        }
    )
    return raw_ts_df.withColumn(
        "ts",
        coalesce(
            parse_epoch_timestamp(col("ts_seconds")),
            parse_iso_timestamp(col("ts_text")),
        ),
    )
