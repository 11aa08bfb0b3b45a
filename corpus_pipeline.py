"""A training corpus from raw documents: the stages, and a function that runs them all.

Each stage takes the session, the documents that the stage before it kept, and the folder
of the input tables. It returns a DataFrame, which is stored before the next stage reads
it. The first four return documents with all their columns, the last one their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import bpe, decontaminate, exact_dedup, jobs, quality, simhash
from starmart.queries import read_table
from starmart.session import scratch_path


def good_enough(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose predicted quality grade is good enough."""
    return quality.accepted(docs, jobs.quality_model(spark, data_dir))


def exact_copies_removed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_duplicates(docs)


def near_copies_removed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with similar fingerprints."""
    return simhash.without_near_duplicates(docs)


def benchmarks_removed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.clean(docs, read_table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return bpe.round_trip(docs, jobs.tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_enough),
    ("exact dedup", exact_copies_removed),
    ("near dedup", near_copies_removed),
    ("benchmark decontamination", benchmarks_removed),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of the folder."""
    docs = read_table(spark, data_dir, "documents")
    base = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
