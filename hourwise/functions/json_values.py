"""Strictly typed extraction of JSON members. Inputs are variant columns unless noted.

Spark's built-in casts are lenient: they accept ``"1.5"`` as a number and ``12.0`` as an integer.
These extractors return null unless the JSON value has the expected type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import is_variant_null, schema_of_variant, when

JSON_INTEGER_PATTERN = r"\A-?(0|[1-9][0-9]*)\z"


def is_present(member: Column) -> Column:
    """Check whether the member exists and is not JSON ``null``."""
    return member.isNotNull() & ~is_variant_null(member)


def json_string(member: Column) -> Column:
    """Return the unescaped value of a JSON string."""
    return when(schema_of_variant(member) == "STRING", member.cast("string"))


def json_number(member: Column, kind: str = "double") -> Column:
    """Cast an unquoted JSON number to the data type ``kind``, returning null on overflow."""
    variant_type = schema_of_variant(member)
    return when(
        variant_type.startswith("DECIMAL") | variant_type.isin("BIGINT", "DOUBLE"),
        member.try_cast(kind),
    )


def json_integer(text: Column) -> Column:
    """Parse a 64-bit integer with no fraction or exponent, which producers may send quoted.

    Quoting is ignored, so this takes the member as a string, which is cheaper than a variant.
    """
    return when(text.rlike(JSON_INTEGER_PATTERN), text.try_cast("long"))
