"""Near-duplicate detection using MinHash LSH with sequential Bayesian pruning (Satuluri and Parthasarathy, 2012).

Exact duplicates are first collapsed into one node, then LSH banding generates candidate pairs.
Signatures are compared in batches, and a pair is pruned as soon as its posterior probability of
reaching the threshold falls below the allowed miss probability. Only the remaining pairs are
joined to their texts and verified against the full shingle sets.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
)

from hourwise.llm.frames import (
    Stage,
    filter_preserving_columns,
    skewed_join,
    stage_persistent,
    temporary_stage,
    with_struct_fields,
    with_lookup,
)
from hourwise.llm.linkage import bucket_components, find_shared_buckets
from hourwise.llm.texts import ngram_hashes, apply_text_udf, to_utf8, word_hashes
from hourwise.operators.joins import broadcast_if_small
from hourwise.operators.versions import first_per_key

_SHINGLES_PER_PRODUCT = 512
_SEED = 0


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at
    least ``threshold``. Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than
    the shingle size forms a single shingle.

    ``miss_probability`` bounds the LSH false negative rate for a pair exactly at the threshold. It
    is also the posterior cutoff for pruning, which compares ``batch_hashes`` values at a time.
    Increasing ``band_rows`` reduces false positive candidates but requires more bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_rows: int = 6
    batch_hashes: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the threshold and the miss probability must lie between 0 and 1"
            )

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands needed to satisfy ``miss_probability``."""
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-(self.threshold**self.band_rows))
        )

    def least_matches(self, num_compared: int) -> int:
        """Return how many of ``num_compared`` signature bytes must match for a pair to remain a candidate.

        Two bytes match when their MinHash values are equal or by random collision. Under a uniform
        prior the match rate has a beta posterior, whose upper tail equals a binomial lower tail.
        """
        match_rate = self.threshold + (1 - self.threshold) / 256
        pmf = np.ones(1)
        for _ in range(num_compared + 1):
            pmf = np.convolve(pmf, [1 - match_rate, match_rate])
        return int(np.searchsorted(np.cumsum(pmf), self.miss_probability))


def group_near_duplicates(
    documents: DataFrame, resemblance: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` is true when
    it equals the row's own id. Texts without words never match. A row with a null id can connect
    other rows but is never kept. Rows that share an id are treated as separate documents.
    """

    def build_output_columns(group: Column) -> dict[str, Column]:
        component_id = coalesce(group["component_id"], col("doc_id"))
        return {
            "n_shingles": coalesce(group["n_shingles"], lit(0)),
            "component_id": component_id,
            "kept": coalesce(col("doc_id") == component_id, lit(False)),
        }

    groups = _build_duplicate_groups(documents, resemblance).select(
        "digest", "n_shingles", "component_id"
    )
    return with_lookup(
        documents, groups, {"digest": _text_digest()}, build_output_columns
    )


def drop_near_duplicates(
    documents: DataFrame, resemblance: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate group, choosing the smallest ``doc_id`` (nulls last).

    Identical rows are deduplicated too. Texts without words belong to no group, so all are kept.
    """
    groups = (
        _build_duplicate_groups(documents, resemblance)
        .filter("group_rows > 1")
        .select("digest", "leads")
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        flagged = with_lookup(
            df,
            groups,
            {"digest": _text_digest()},
            lambda group: {"leads": group["leads"]},
        )
        canonical_rows = flagged.filter("leads").withColumn("digest", _text_digest())
        tie_breaker = F.hash(struct(*df.columns).cast("string"))
        deduplicated = first_per_key(
            canonical_rows, ["digest"], asc_nulls_last("doc_id"), tie_breaker
        )
        return flagged.filter(col("leads").isNull()).unionByName(
            deduplicated.drop("digest")
        )

    return filter_preserving_columns(documents, deduplicate)


def filter_candidate_pairs(
    left: np.ndarray, right: np.ndarray, resemblance: SimilaritySettings
) -> np.ndarray:
    """Compare two signature matrices row by row and return a mask of the pairs that pass every batch."""
    active = np.arange(len(left))
    matches = np.zeros(len(left), np.int64)
    for start in range(0, left.shape[1], resemblance.batch_hashes):
        end = min(start + resemblance.batch_hashes, left.shape[1])
        matches[active] += np.count_nonzero(
            left[active, start:end] == right[active, start:end], axis=1
        )
        active = active[matches[active] >= resemblance.least_matches(end)]
    return np.isin(np.arange(len(left)), active)


def _text_digest() -> Column:
    return unhex(substring(sha2("text", 256), 1, 32))


def _build_duplicate_groups(
    documents: DataFrame, resemblance: SimilaritySettings
) -> DataFrame:
    """Return one row per text ``digest``, excluding texts without words.

    Each row has ``n_shingles``, ``component_id``, ``group_rows`` and ``leads``, which flags the
    group's canonical text.
    """
    compute_sketches = partial(_compute_minhash_sketches, resemblance=resemblance)
    sketches = with_struct_fields(
        documents.select("doc_id", "text"),
        apply_text_udf(
            compute_sketches,
            "n_shingles long, buckets array<long>, signature binary",
            "text",
        ),
    )
    with temporary_stage(documents.sparkSession) as stage:
        # Identical texts have identical sketches. Staging materializes the node ids so they stay stable.
        nodes = stage(
            sketches.filter("n_shingles > 0")
            .groupBy(
                _text_digest().alias("digest"), "n_shingles", "buckets", "signature"
            )
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("rows"))
            .withColumn("node", monotonically_increasing_id())
        )
        assignments = nodes.join(
            _find_document_components(documents, nodes, resemblance, stage),
            "node",
            "left",
        ).select(
            "digest",
            "n_shingles",
            "doc_id",
            "rows",
            coalesce("parent", "node").alias("component"),
        )
        canonical_doc = F.min(
            struct(isnull("doc_id").alias("lacks_id"), "doc_id", "digest")
        )
        components = assignments.groupBy("component").agg(
            canonical_doc.alias("leader"), F.sum("rows").alias("group_rows")
        )
        return stage_persistent(
            skewed_join(assignments, components, ["component"]).selectExpr(
                "digest",
                "n_shingles",
                "leader.doc_id AS component_id",
                "group_rows",
                "digest = leader.digest AS leads",
            )
        )


def _find_document_components(
    documents: DataFrame,
    nodes: DataFrame,
    resemblance: SimilaritySettings,
    stage: Stage,
) -> DataFrame:
    bucket_members = find_shared_buckets(
        nodes.select(explode("buckets").alias("bucket"), "node"), stage
    )
    candidates = stage(
        nodes.select("node", "digest", "signature").join(
            bucket_members.select("node").distinct(), "node"
        )
    )
    signatures = candidates.select("node", "signature")
    texts = stage(
        documents.select(_text_digest().alias("digest"), to_utf8("text").alias("text"))
        .join(broadcast_if_small(candidates.select("digest", "node")), "digest")
        .select("node", "text")
        .distinct()
    )

    @arrow_udf("boolean")
    def passes_signature_filter(left: pa.Array, right: pa.Array) -> pa.Array:
        matrices = (
            np.frombuffer(b"".join(side.to_pylist()), np.uint8).reshape(len(side), -1)
            for side in (left, right)
        )
        return pa.array(filter_candidate_pairs(*matrices, resemblance))

    @arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            [
                _meets_jaccard_threshold(a.as_py(), b.as_py(), resemblance)
                for a, b in zip(left, right)
            ]
        )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        for lookup, predicate in (
            (signatures, passes_signature_filter),
            (texts, is_near_duplicate),
        ):
            joined = pairs.join(lookup.toDF("a", "left"), "a").join(
                lookup.toDF("b", "right"), "b"
            )
            pairs = joined.filter(predicate("left", "right")).drop("left", "right")
        return pairs

    def get_shingle_sets(requested_nodes: DataFrame) -> DataFrame:
        def hash_shingles(batch: list[bytes]) -> dict[str, Sequence]:
            return {
                "elements": [
                    _shingle_hashes(text, resemblance.shingle_words).view(np.int64)
                    for text in batch
                ]
            }

        return with_struct_fields(
            texts.join(requested_nodes, "node"),
            apply_text_udf(hash_shingles, "elements array<long>", "text"),
        )

    return bucket_components(
        bucket_members, verify_pairs, get_shingle_sets, resemblance.threshold, stage
    )


def _compute_minhash_sketches(
    texts: list[bytes], resemblance: SimilaritySettings
) -> dict[str, Sequence]:
    """Compute each text's distinct shingle count, LSH bucket per band and signature (one byte per MinHash value)."""
    rng = np.random.default_rng(_SEED)
    shape = (resemblance.bands, resemblance.band_rows)
    permutations = rng.integers(
        2**32, size=(math.prod(shape), 1), dtype=np.uint32
    ) | np.uint32(1)
    band_multipliers = rng.integers(2**64, size=shape, dtype=np.uint64) | np.uint64(1)

    shingle_counts = []
    minhashes = np.full((len(texts), len(permutations)), 2**32 - 1, np.uint32)
    for text, minhash in zip(texts, minhashes):
        shingles = (
            _shingle_hashes(text, resemblance.shingle_words) >> np.uint64(32)
        ).astype(np.uint32)
        shingle_counts.append(len(shingles))
        for start in range(0, len(shingles), _SHINGLES_PER_PRODUCT):
            np.minimum(
                minhash,
                (permutations * shingles[start : start + _SHINGLES_PER_PRODUCT]).min(1),
                out=minhash,
            )
    return {
        "n_shingles": shingle_counts,
        "buckets": list(
            (minhashes.reshape(-1, *shape) * band_multipliers).sum(2).view(np.int64)
        ),
        "signature": [row.tobytes() for row in minhashes.astype(np.uint8)],
    }


def _shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    words = word_hashes(text.lower().split())
    hashes = np.sort(next(ngram_hashes(words, [min(shingle_size, len(words))])))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _meets_jaccard_threshold(
    left_text: bytes, right_text: bytes, resemblance: SimilaritySettings
) -> bool:
    """Check Jaccard similarity on raw shingles with exact arithmetic, avoiding hash collisions and rounding errors."""

    def build_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(resemblance.shingle_words, len(words)))
                )
            )
        )

    left = build_shingles(left_text)
    right = build_shingles(right_text)
    overlap = len(left & right)
    return overlap >= Fraction(str(resemblance.threshold)) * (
        len(left) + len(right) - overlap
    )
