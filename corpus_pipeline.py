"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the previous stage's full output, and all but the last preserve their input
columns. The dataset directory provides the `documents`, `labels` and `benchmark` tables.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATASET OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from flagfall.llm.decontamination import decontaminate
from flagfall.llm.mixing import round_robin_weights, plan_mix
from flagfall.llm.near_duplicates import drop_near_duplicates
from flagfall.llm.queries import (
    N_SHARDS,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    toxicity_model,
)
from flagfall.llm.rows import utf8_bytes
from flagfall.llm.sharding import shard_documents, write_shards
from flagfall.llm.toxicity import drop_toxic
from flagfall.session import create_session
from flagfall.sources.dataset import read_table
from flagfall.sources.scratch import materialize_to_parquet


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled neighbours."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir), TOXICITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), length_column=length_column
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, using each at most three times."""
    return plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS)).documents(numbered=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns. Shard row counts differ by at most one."""
    return shard_documents(docs, utf8_bytes("text"), N_SHARDS)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", remove_benchmark),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared directory.

    Null and empty texts pass the filters but are excluded from the mix because they have no words.
    Exact duplicates count as near duplicates. Empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a dataset directory and write the shards."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("dataset", help="a folder with one <table>.parquet per table")
    parser.add_argument("output", help="a new folder, which gets a subfolder per shard")
    args = parser.parse_args()
    write_shards(run(create_session(), args.dataset), args.output)


if __name__ == "__main__":
    main()
