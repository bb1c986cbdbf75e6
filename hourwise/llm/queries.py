"""Queries that run the corpus operators over full tables with production settings.

The input folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    size,
    try_divide,
    when,
)

from hourwise.llm.decontamination import find_contamination
from hourwise.llm.fuzzy_lines import drop_near_duplicate_lines
from hourwise.llm.language import identify_languages, train_language_model
from hourwise.llm.mixing import MixLevel, mix_documents, estimate_token_count
from hourwise.llm.near_duplicates import SimilaritySettings, group_near_duplicates
from hourwise.llm.quality import score_quality, train_quality_model
from hourwise.llm.repeated_passages import remove_repeated_passages
from hourwise.llm.repetition import evaluate_repetition
from hourwise.llm.token_files import read_documents, write_token_files
from hourwise.llm.training import is_held_out
from hourwise.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from hourwise.sources.folders import create_scratch_folder

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
MAX_SYMBOLS_PER_WORD = 0.25

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

MIN_GOOD_SCORE = 0.7

# Data mix configuration. Unlisted sources default to the web domain, and sources within a language have equal weight.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "discussion": ("src5", "src6", "src7", "src8"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.3, "discussion": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def build_mix_levels() -> list[MixLevel]:
    """Build the data mix hierarchy: domain, then language, then source."""
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return [
        MixLevel(coalesce(*domain_cases, lit("web")), DOMAIN_WEIGHTS),
        MixLevel(col("lang"), LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixLevel(col("source")),
    ]


def export_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files and read back each document's ``start``, ``n_tokens`` and ``ids_crc32``.

    ``output_dir`` defaults to a new folder in the shared scratch space, and ``tokenizer_dir`` to the
    ``TOKENIZER_DIR`` environment variable.
    """
    spark = documents.sparkSession
    output_dir = output_dir or create_scratch_folder(spark, "tokens")
    write_token_files(
        documents,
        output_dir,
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return read_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. URL templates are trained on labels derived from page text."""
    classified = classify_urls(
        read_table(spark, sf_dir, "pages"),
        URL_RULES,
        _has_high_symbol_ratio(col("html")),
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "bad_share"
    )


def token_file_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write new token files and return each document's offset, token count and token id checksum."""
    return export_tokens(read_table(spark, sf_dir, "documents"))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout set."""
    documents = read_table(spark, sf_dir, "documents")
    model = train_language_model(documents.filter(~is_held_out(col("doc_id"))))
    return identify_languages(documents, model).select(
        "doc_id", _in_holdout(), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a corpus-sized data mix with up to three epochs per source, returning one row per document occurrence."""
    documents = read_table(spark, sf_dir, "documents")
    mixed = mix_documents(
        documents, build_mix_levels(), estimate_token_count(), size=1.0, most_epochs=3
    )
    return mixed.select("doc_id", "epoch", "lang", "source", "leaf_budget", "text")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text after removing near-duplicates of earlier lines in the corpus."""
    return drop_near_duplicate_lines(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def repetition_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    coverage_cols = "line_coverage", array_max("ngram_coverage").alias("ngram_coverage")
    evaluated = evaluate_repetition(read_table(spark, sf_dir, "documents"))
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", *coverage_cols
    )


def passage_removals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and return removal counts and a digest of the remaining text."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    documents = read_table(spark, sf_dir, "documents")
    grouped = group_near_duplicates(
        documents, SimilaritySettings(shingle_words=3, threshold=0.85)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality using a model trained without the holdout labels."""
    documents = read_table(spark, sf_dir, "documents")
    model = train_quality_model(
        documents,
        read_table(spark, sf_dir, "labels").filter(~is_held_out(col("doc_id"))),
    )
    predicted = (col("score") >= MIN_GOOD_SCORE).cast("int")
    return score_quality(documents, model).select(
        "doc_id", _in_holdout(), "score", predicted.alias("predicted")
    )


def _in_holdout() -> Column:
    """Flag holdout rows. Rows with a null id belong to neither the training set nor the holdout set."""
    return coalesce(is_held_out(col("doc_id")), lit(False)).alias("held_out")


def _has_high_symbol_ratio(html: Column) -> Column:
    """Heuristically label a page by its symbol-to-word ratio, ignoring HTML markup. Return null if it has no words."""
    text = regexp_replace(html, r"<[^<>]*+>|&#?\w++;", " ")
    symbol_count, word_count = (
        regexp_count(text, lit(pattern)) for pattern in (r"[#*$%&|!]", r"\S+")
    )
    return try_divide(symbol_count, word_count) > MAX_SYMBOLS_PER_WORD
