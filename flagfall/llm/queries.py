"""Queries that run each operator on a full table in a dataset directory and summarize the results.

The directory contains `documents` (doc_id, text, source), `labels` (doc_id, toxic), `benchmark`
(item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm.decontamination import mark_contamination
from flagfall.llm.mixing import round_robin_weights, plan_mix
from flagfall.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from flagfall.llm.neighbours import build_index
from flagfall.llm.repeats import remove_repeated_spans
from flagfall.llm.rows import utf8_bytes
from flagfall.llm.sharding import assign_shards
from flagfall.llm.tokens import count_tokens, tokenizer_path
from flagfall.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from flagfall.llm.url_filters import ALLOW, BLOCK, apply_url_rules
from flagfall.llm.warc import write_archive
from flagfall.sources.dataset import read_table
from flagfall.sources.literal import create_literal_df
from flagfall.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7
N_SHARDS = 8
TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
URL_RULES = (
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    usage = plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS)).usage()
    words_used = (F.col("size") * F.col("uses")).alias("taken")
    return usage.select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        words_used,
        "source",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and neighbours, holding out a third of the labels."""
    docs = _read_texts(spark, data_dir)
    return score_toxicity(docs, toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.col("neighbours.id").alias("neighbour_ids"),
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on `docs` using the dataset's labels, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and co-locating equal texts."""
    doc_metadata = _read_texts(spark, data_dir).select(
        "doc_id",
        (_text_byte_length() + 1).alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.xxhash64(utf8_bytes("text")).alias("text_hash"),
    )
    return assign_shards(doc_metadata, F.col("text_hash"), N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a new WARC archive, then look up and read back each record by URL."""
    pages = read_table(spark, data_dir, "pages")
    archive = write_archive(pages, new_scratch_path(spark, "archive"))
    records = archive.read(archive.find(pages.select("url")))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a 0.85 similarity threshold."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicates(_read_texts(spark, data_dir), config)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return mark_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing repeated spans of at least 200 bytes."""
    return remove_repeated_spans(_read_texts(spark, data_dir)).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        (_text_byte_length() - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and whether it exceeds the context length."""
    return count_tokens(_read_texts(spark, data_dir), tokenizer_path(TOKENIZER)).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours for each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = build_index(embeddings).search(
        embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )
    return neighbours.withColumnsRenamed({"id": "vec_id", "distance": "score"})


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed and the matching rule. The default is to allow."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = create_literal_df(spark, URL_RULES, "rule string, verdict string")
    return apply_url_rules(pages, rules).drop("url")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _text_byte_length() -> Column:
    return F.length(utf8_bytes("text")).cast("bigint")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
