"""Single-row and empty DataFrames built from literals."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hourwise.functions.time import timestamp_literal


def create_single_row_df(
    spark: SparkSession, schema: StructType, values: Mapping[str, object]
) -> DataFrame:
    """Create one typed row. Unlike ``createDataFrame``, it starts no Python worker and is written as one file."""

    def to_literal(value: object) -> Column:
        return timestamp_literal(value) if isinstance(value, datetime) else lit(value)

    columns = (
        to_literal(values[field.name])
        .cast(field.dataType.simpleString())
        .alias(field.name)
        for field in schema
    )
    return spark.range(1, numPartitions=1).select(*columns)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)
