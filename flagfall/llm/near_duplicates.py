"""Detect near-duplicates using MinHash LSH, odd sketches and exact Jaccard verification.

1. A single scan computes each document's band keys and odd sketch. All documents with identical
   shingle sets collapse into one node.
2. Nodes that share a band are compared by the Hamming distance of their sketches. Matches form
   candidate clusters, which contain every true link and few false positives.
3. Only clustered nodes have their shingle sets shuffled, once, for the exact Jaccard test.

Neither comparison step materializes all pairs or caps the bucket or cluster size; see `linking`.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.llm.arrays import (
    list_array,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    struct_array,
)
from flagfall.llm.linking import LinkPredicate, connected_components, link_within_groups
from flagfall.llm.minhash import (
    Banding,
    ShingleSets,
    max_hamming_distance,
    odd_sketches,
)
from flagfall.llm.rows import (
    document_key,
    join_decisions,
    materialize_lookup,
    unpack_row,
    utf8_bytes,
)
from flagfall.llm.tasks import make_arrow_udf
from flagfall.llm.texts import iter_text_slices
from flagfall.sources.scratch import materialize_to_parquet

_SIGNATURE_TYPE = (
    "struct<n_shingles: bigint, high: bigint, low: bigint,"
    " bands: array<bigint>, sketch: array<bigint>>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose word-shingle Jaccard similarity is at least `threshold`.

    Words are split on ASCII whitespace, with A to Z lower-cased. LSH banding and the sketch filter
    each have a false negative rate of about `miss_rate` at the threshold, and far lower above it.
    The block sizes limit how much a task compares at once; they do not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_samples: int = 512
    sketch_words: int = 8
    miss_rate: float = 1e-6
    block_documents: int = 1024
    block_shingles: int = 2**19

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError("threshold must be in (0, 1] and shingle_words positive")


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if that
    is the row's own id. Null texts and texts with no words are never linked. A row with a null id
    is kept only if no linked row has an id. Duplicate rows all get the same result.
    """
    signatures = _compute_signatures(docs, config, id_column, text_column)
    representatives = _find_representatives(
        docs, signatures, config, id_column, text_column
    )
    doc_id = F.col("doc.id")
    component_id = F.coalesce("keeper.id", doc_id)
    return signatures.join(representatives, ["high", "low"], "left").select(
        doc_id.alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster (the smallest id) and all unlinked rows."""
    signatures = _compute_signatures(docs, config, id_column, text_column)
    representatives = _find_representatives(
        docs, signatures, config, id_column, text_column
    )
    doc_counts = (
        signatures.join(representatives, ["high", "low"])
        .groupBy("doc", "keeper")
        .count()
    )
    duplicates = materialize_to_parquet(doc_counts.filter("doc != keeper OR count > 1"))

    rows = docs.select(F.struct("*"), document_key(id_column, text_column)).toDF(
        "row", "doc"
    )
    deduplicated = join_decisions(rows, duplicates.select("doc"), "doc", "left_anti")
    repeated_representatives = duplicates.filter("doc = keeper").select("doc")
    if not repeated_representatives.isEmpty():
        repeated_rows = join_decisions(
            rows, repeated_representatives, "doc", "left_semi"
        )
        deduplicated = deduplicated.union(repeated_rows.dropDuplicates(["doc"]))
    return unpack_row(deduplicated)


def _compute_signatures(
    docs: DataFrame, config: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    n_samples = config.n_samples
    sketch_words = config.sketch_words
    banding = Banding.for_threshold(config.threshold, config.miss_rate, n_samples)

    def compute_batch_signatures(values):
        for _, texts in iter_text_slices(values):
            shingle_sets = ShingleSets.of(texts, config.shingle_words)
            samples = shingle_sets.samples(n_samples)
            bands = banding.keys(samples)
            sketches = odd_sketches(samples, 64 * sketch_words)
            high, low = shingle_sets.fingerprints()
            yield struct_array(
                n_shingles=shingle_sets.sizes,
                high=high,
                low=low,
                bands=list_array(bands.ravel(), np.full(len(texts), banding.n_bands)),
                sketch=list_array(sketches.ravel(), np.full(len(texts), sketch_words)),
            )

    signature = make_arrow_udf(
        docs.sparkSession, compute_batch_signatures, _SIGNATURE_TYPE
    )(utf8_bytes(text_column))
    signatures = docs.select(
        document_key(id_column, text_column).alias("doc"), signature.alias("of")
    )
    return materialize_to_parquet(signatures.select("doc", "of.*"))


def _find_representatives(
    docs: DataFrame,
    signatures: DataFrame,
    config: SimilarityConfig,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Map each duplicated or linked shingle set to its representative's document key (`keeper`)."""
    first_doc = F.min(F.struct(F.col("doc.id").isNull(), "doc"))["doc"]
    nodes = materialize_to_parquet(
        signatures.filter("n_shingles > 0")
        .groupBy("high", "low")
        .agg(
            first_doc.alias("doc"),
            F.count("*").alias("n_copies"),
            *(F.first(name).alias(name) for name in ("bands", "sketch")),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    clusters = connected_components(_find_candidate_links(nodes, config))
    candidates = nodes.join(clusters, "node").select(
        "doc", "node", F.col("component").alias("group")
    )
    texts = docs.select(
        document_key(id_column, text_column).alias("doc"),
        utf8_bytes(text_column).alias("text"),
    )
    exact_links = _find_exact_links(
        join_decisions(texts, candidates, "doc", "inner"), config
    )

    components = materialize_to_parquet(
        nodes.join(connected_components(exact_links), "node", "left")
        .filter("component IS NOT NULL OR n_copies > 1")
        .select(
            "high", "low", "doc", F.coalesce("component", "node").alias("component")
        )
    )
    representatives = materialize_lookup(
        components.groupBy("component").agg(first_doc.alias("keeper"))
    )
    return materialize_lookup(
        components.join(representatives, "component").select("high", "low", "keeper")
    )


def _find_candidate_links(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    banded = nodes.select("node", F.explode("bands").alias("group"))
    shared_buckets = materialize_lookup(
        banded.groupBy("group").count().filter("count > 1").select("group")
    )
    sketches = nodes.select(
        "node", F.lit(1).alias("weight"), F.col("sketch").alias("payload")
    )
    members = banded.join(shared_buckets, "group", "left_semi").join(sketches, "node")
    max_distance = max_hamming_distance(
        config.threshold,
        config.n_samples,
        64 * config.sketch_words,
        deviations=NormalDist().inv_cdf(1 - config.miss_rate),
    )
    return link_within_groups(
        members, partial(_make_sketch_predicate, max_distance), config.block_documents
    )


def _find_exact_links(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_shingles(values):
        for _, text_batch in iter_text_slices(values):
            shingle_sets = ShingleSets.of(text_batch, config.shingle_words)
            yield list_array(shingle_sets.hashes.view(np.int64), shingle_sets.sizes)

    shingles_udf = make_arrow_udf(texts.sparkSession, compute_shingles, "array<bigint>")
    min_weight = config.block_shingles // config.block_documents
    members = texts.select("group", "node", shingles_udf("text").alias("payload"))
    # Duplicate input rows all join to the same node, so keep one row per node.
    members = members.dropDuplicates(["node"])
    members = members.withColumn(
        "weight", F.greatest(F.size("payload"), F.lit(min_weight))
    )
    threshold = Fraction(config.threshold).limit_denominator(10**6)
    return link_within_groups(
        members, partial(_make_jaccard_predicate, threshold), config.block_shingles
    )


def _make_sketch_predicate(
    most_bits: float, words: np.ndarray, offsets: np.ndarray
) -> LinkPredicate:
    sketches = words.view(np.uint64).reshape(len(offsets) - 1, -1)

    def is_linked(member: int, candidates: np.ndarray) -> np.ndarray:
        return (
            np.bitwise_count(sketches[candidates] ^ sketches[member]).sum(axis=1)
            <= most_bits
        )

    return is_linked


def _make_jaccard_predicate(
    threshold: Fraction, shingles: np.ndarray, offsets: np.ndarray
) -> LinkPredicate:
    """Build a predicate that tests exact Jaccard similarity against `threshold`.

    Each set is encoded as a delta (symmetric difference) from the shingles found in a majority of
    the sets. These deltas are very small for near-duplicates.
    """
    sizes = np.diff(offsets)
    n_sets = len(sizes)
    set_indices = row_indices(sizes)
    _, shingle_ids, shingle_counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_common = 2 * shingle_counts > n_sets
    in_majority = is_common[shingle_ids]
    is_missing = np.ones((n_sets, is_common.sum()), bool)
    is_missing[
        set_indices[in_majority], (np.cumsum(is_common) - 1)[shingle_ids[in_majority]]
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    set_indices = np.concatenate([set_indices[~in_majority], missing_rows])
    shingle_ids = np.concatenate(
        [shingle_ids[~in_majority], np.flatnonzero(is_common)[missing_cols]]
    )

    delta_sizes = np.bincount(set_indices, minlength=n_sets)
    posting_sizes = np.bincount(shingle_ids)
    deltas = shingle_ids[np.argsort(set_indices, kind="stable")]
    delta_offsets = lengths_to_offsets(delta_sizes)
    postings = set_indices[np.argsort(shingle_ids)]
    posting_offsets = lengths_to_offsets(posting_sizes)

    def is_linked(member: int, candidates: np.ndarray) -> np.ndarray:
        delta = deltas[delta_offsets[member] : delta_offsets[member + 1]]
        matching_sets = postings[
            concat_ranges(posting_offsets[delta], posting_sizes[delta])
        ]
        overlap = np.bincount(matching_sets, minlength=n_sets)[candidates]
        n_diff = delta_sizes[member] + delta_sizes[candidates] - 2 * overlap
        total = sizes[member] + sizes[candidates]
        intersection_size = (total - n_diff) // 2
        union_size = (total + n_diff) // 2
        return (
            threshold.denominator * intersection_size
            >= threshold.numerator * union_size
        )

    return is_linked
