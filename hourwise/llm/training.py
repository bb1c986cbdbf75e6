"""Holdout splitting and sampling of classifier training data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    create_map,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from hourwise.functions.frames import before

FOLDS, HELD_OUT_FOLD = 4, 2
MAX_LABELS = 256

# Oversample initially to allow for sampling variance and duplicate rows.
_OVERSAMPLING_FACTOR = 2
_SAMPLING_HASH_RANGE = 2**40


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is held out for evaluation, or null if its id is null."""
    return crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD


def balanced_sample(
    examples: DataFrame, max_rows: int, most_bytes: int | None = None
) -> DataFrame:
    """Sample up to ``max_rows`` distinct examples, with an equal quota for each non-null ``label``.

    Sampling depends only on row values; ``place`` is each row's sampling rank within its label.
    If set, ``most_bytes`` is split evenly across labels, and each label is cut off after the row
    whose ``text`` exhausts its budget. Raises ``ValueError`` if the number of labels exceeds
    ``MAX_LABELS`` or ``max_rows``.
    """
    labelled = examples.filter(col("label").isNotNull())
    label_counts = dict(
        labelled.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    )
    if len(label_counts) > min(MAX_LABELS, max_rows):
        raise ValueError(f"cannot learn more than {min(MAX_LABELS, max_rows)} labels")
    if not label_counts:
        return labelled.withColumn("place", lit(1))

    quota = max_rows // len(label_counts)
    fractions = create_map(
        *(
            lit(value)
            for label, count in label_counts.items()
            for value in (label, quota / count)
        )
    )
    row_hash = pmod(xxhash64(*examples.columns), lit(_SAMPLING_HASH_RANGE))
    label_window = Window.partitionBy("label").orderBy(row_hash)
    sample = (
        labelled.filter(
            row_hash
            < fractions[col("label")] * (_OVERSAMPLING_FACTOR * _SAMPLING_HASH_RANGE)
        )
        .distinct()
        .withColumn("place", row_number().over(label_window))
        .filter(col("place") <= quota)
    )
    if most_bytes is None:
        return sample
    preceding_bytes = coalesce(
        F.sum(octet_length("text")).over(before(label_window)), lit(0)
    )
    return (
        sample.withColumn("spent", preceding_bytes)
        .filter(col("spent") < most_bytes / len(label_counts))
        .drop("spent")
    )
