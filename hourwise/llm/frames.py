"""Helpers for staging intermediate results and adding columns to DataFrames with arbitrary schemas."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from hourwise.operators.joins import broadcast_if_small
from hourwise.sources.folders import create_scratch_folder, temporary_folder

# Materializes a DataFrame as Parquet on shared storage, so it is computed once and survives executor loss.
Stage = Callable[[DataFrame], DataFrame]


def stage_persistent(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stage ``rows`` without cleanup, for results that are read after the operator returns."""
    return _written(
        rows, f"{create_scratch_folder(rows.sparkSession, 'corpus')}/rows", options
    )


@contextmanager
def temporary_stage(
    spark: SparkSession, options: Mapping[str, str] | None = None
) -> Iterator[Stage]:
    """Yield a ``Stage`` whose tables are deleted when the context exits."""
    with temporary_folder(spark, "corpus") as temp_dir:
        yield lambda rows: _written(rows, f"{temp_dir}/{uuid.uuid4().hex}", options)


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand the fields of ``struct_col`` into top-level columns, overwriting any with the same name."""
    temp_name = _unique_column_name()
    struct_df = rows.withColumn(temp_name, struct_col)
    return struct_df.withColumns(
        {
            field: col(temp_name)[field]
            for field in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def with_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` and add ``columns(match)``, where ``match`` is the matching row as a struct, or null.

    ``lookup_df`` must be staged and unique on the join keys; the join is null-safe. It is broadcast
    if small enough, and otherwise joined as in ``skewed_join``.
    """
    temp_name = _unique_column_name()
    match = col(temp_name)
    struct_df = broadcast_if_small(lookup_df).select(
        struct(*lookup_df.columns).alias(temp_name)
    )

    # Project the join keys first to avoid shuffling text that is only needed to derive them.
    key_cols = {f"{temp_name}_{key}": expr for key, expr in join_keys.items()}
    join_conditions = [
        col(column).eqNullSafe(match[key]) for column, key in zip(key_cols, join_keys)
    ]
    return (
        rows.withColumns(key_cols)
        .join(struct_df, join_conditions, "left")
        .withColumns(columns(match))
        .drop(temp_name, *key_cols)
    )


def skewed_join(
    rows: DataFrame, summary: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with an aggregate on ``join_keys``, tolerating heavily skewed keys.

    AQE splits a hot key across tasks only if both sides are shuffled solely for the join. Wrapping
    the aggregate in a struct hides its existing partitioning on the join keys from the optimizer.
    """
    temp_name = _unique_column_name()
    match = col(temp_name)
    struct_df = summary.select(struct(*summary.columns).alias(temp_name))
    value_cols = (
        match[column].alias(column)
        for column in summary.columns
        if column not in join_keys
    )
    return rows.join(
        struct_df, [col(key) == match[key] for key in join_keys], how
    ).select(*rows.columns, *value_cols)


def filter_preserving_columns(
    documents: DataFrame,
    filter_fn: Callable[[DataFrame], DataFrame],
    *required_cols: str,
) -> DataFrame:
    """Return the rows selected by ``filter_fn``, with exactly their original columns and values.

    ``filter_fn`` can read ``doc_id``, ``text`` and ``required_cols``, and may add any other columns.
    """
    temp_prefix = _unique_column_name()
    visible_cols = ["doc_id", "text", *required_cols]
    temp_names = [f"{temp_prefix}_{index}" for index in range(len(documents.columns))]
    aliases = [
        column if column in visible_cols else alias
        for column, alias in zip(documents.columns, temp_names)
    ]
    return filter_fn(documents.toDF(*aliases)).select(*aliases).toDF(*documents.columns)


def _unique_column_name() -> str:
    return f"packed_{uuid.uuid4().hex}"


def _written(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
