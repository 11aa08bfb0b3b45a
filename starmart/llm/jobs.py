"""The operators applied to the tables of a data folder.

Every function takes a session and the folder holding `documents.parquet`,
`pages.parquet`, `benchmark.parquet` and `labels.parquet`, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    bpe, decontaminate, exact_dedup, language_id, licenses, main_text, periodic_runs, quality, simhash, token_alignment, token_counts,
    token_files, warc,
)
from starmart.queries import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, one row per document and item."""
    return decontaminate.leaks(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents stay and which repeat an earlier text exactly."""
    found = exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", found["digest"].alias("text_sha256"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices in every document."""
    return licenses.license_scan(read_table(spark, data_dir, "documents"))


def tokenizer_path(name: str) -> str:
    """A file of the folder of tokenizer files, which the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = bpe.round_trip(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of every document in binary token files written for the purpose."""
    return token_files.tokenized(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capture index of WARC archives written from all pages.

    The table has no time of capture. Page ids rise as pages are captured, so each counts
    as one second.
    """
    captured = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("page_id"))
    found = warc.archived(read_table(spark, data_dir, "pages"), captured)
    return found.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
        "url_key", "captured", "archive", "offset", "length",
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.GradeModel:
    """The quality model of the folder's rated documents."""
    ratings = quality.label_grades(read_table(spark, data_dir, "labels"))
    return quality.fit(read_table(spark, data_dir, "documents"), ratings, levels=3)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to train on."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.graded(docs, quality_model(spark, data_dir)).select("doc_id", "quality.*")


def token_counted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters and unigram tokens of every document."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract(read_table(spark, data_dir, "pages"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its strongest run, and digests of all
    runs and of the text without their repeats."""
    found = periodic_runs.periodic_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary overlap in every document."""
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    rows = token_alignment.encoded(read_table(spark, data_dir, "documents"), *files)
    found = token_alignment.alignment(rows, *files).select(
        "row", "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"),
    )
    counted = found.join(token_alignment.link_counts(rows, *files), "row")
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    return language_id.identified(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
