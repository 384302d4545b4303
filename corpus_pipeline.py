"""Prepare a text corpus: quality rules, near-duplicates, benchmark leaks, secrets, then tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendorwatch.llm import decontamination, near_dedup, piece_codec, quality_rules, secret_scan
from vendorwatch.llm.tables import read_columns, run_folder, stored


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.accepted(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.remove_contaminated(docs, read_columns(spark, tables_dir, "benchmark", "item_id", "text"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets by the name of their kind; every document stays."""
    return secret_scan.mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every remaining text, and the text that they decode to."""
    return piece_codec.encode_decode(docs, piece_codec.model_in())


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_clean_of_benchmarks),
    ("secrets", mask_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`; each stage's result is stored before the next reads it."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables_dir), folder, f"stage-{number}")
    return docs
