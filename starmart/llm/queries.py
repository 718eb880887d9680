"""The operators applied to the tables of an input folder, one function per result.

Each function takes the Spark session and a folder holding the input tables as
Parquet datasets, and returns the operator's whole result over its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    decontaminate,
    exact_dedup,
    licences,
    markov_model,
    packing,
    pseudonyms,
    quality,
    secret_scan,
    simhash,
    token_files,
)
from starmart.session import run_dir


def _table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def token_file_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all documents as token files and return each document's place and checksum from them."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, input_dir, "documents"), path)
    return token_files.token_index(spark, path)


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept under the limits of its language and source."""
    return quality.quality_report(_table(spark, input_dir, "documents"))


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them, chosen by id, is held out of training."""
    documents = _table(spark, input_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return markov_model.score_documents(documents.select("doc_id", "text", (fold == 2).alias("held_out")))


def packed_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return packing.pack_documents(_table(spark, input_dir, "documents"))


def licence_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Licence notices found in every document."""
    return licences.licence_report(_table(spark, input_dir, "documents"))


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, copied or edited."""
    return decontaminate.contaminated(_table(spark, input_dir, "documents"), _table(spark, input_dir, "benchmark"))


def pseudonymous_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by pseudonyms."""
    return pseudonyms.pseudonymise_documents(_table(spark, input_dir, "documents"))


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_report(_table(spark, input_dir, "documents"))


def secrets_found(spark: SparkSession, input_dir: str) -> DataFrame:
    """Credentials found in every document."""
    return secret_scan.secret_report(_table(spark, input_dir, "documents"))


def exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document with the one that stays of those with equal content."""
    return exact_dedup.exact_duplicate_groups(_table(spark, input_dir, "documents"))
