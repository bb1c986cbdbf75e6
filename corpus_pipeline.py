"""Five-stage pipeline that turns raw documents into token files for training.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last return a subset of ``docs`` with the schema unchanged. Nulls, duplicate rows and ties are
handled as documented by the stage's operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hourwise.llm.decontamination import find_contamination
from hourwise.llm.frames import (
    filter_preserving_columns,
    stage_persistent,
    temporary_stage,
)
from hourwise.llm.mixing import mix_documents, estimate_token_count
from hourwise.llm.near_duplicates import drop_near_duplicates
from hourwise.llm.queries import export_tokens, build_mix_levels, read_table
from hourwise.llm.repetition import evaluate_repetition

# Upsampling would undo deduplication, so the mix approximates its target weights by downsampling.
MIX_SIZE = 0.8


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, or highly repetitive."""
    return filter_preserving_columns(
        docs, lambda df: evaluate_repetition(df).filter("kept")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near-duplicates, which share 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an n-gram from the benchmark table in ``sf_dir``."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return filter_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark).filter(~col("contaminated"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to their domain, language and source weights."""
    return filter_preserving_columns(
        docs,
        lambda df: mix_documents(
            df, build_mix_levels(), estimate_token_count(), MIX_SIZE
        ),
        "lang",
        "source",
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_folder: str | None = None
) -> DataFrame:
    """Write the token files and return each document's location and checksum."""
    return export_tokens(docs, token_folder)


STAGES = [
    ("quality_rules", drop_repetitive),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Token files are written to a new ``token_folder`` if given, otherwise to the shared scratch space.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, export_fn) = STAGES
    with temporary_stage(spark) as stage:
        for _, filter_fn in filter_stages:
            docs = stage(filter_fn(spark, docs, sf_dir))
        return stage_persistent(export_fn(spark, docs, sf_dir, token_folder))
