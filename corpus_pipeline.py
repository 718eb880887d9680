"""Clean a document table and pack it for training, stage by stage.

``run(spark, input_dir)`` applies the stages to the ``documents`` table of a folder.
Each stage works on all that the one before it kept; its result is stored under the
shared folder in ``spark.checkpoint.dir`` before the next one reads it, so a stage that
has finished is never run again.

NULL, empty and very short texts fail the quality rules.  Rows that repeat an id count as
the documents they are: copies go, different texts stay, as do texts without an id.  An
empty table gives an empty packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import decontaminate, packing, quality, secret_scan, simhash
from starmart.session import run_dir


def good_quality(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents that meet the quality rules."""
    return quality.keep_good(docs)


def one_per_group(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table."""
    return decontaminate.without_contaminated(docs, spark.read.parquet(f"{input_dir}/benchmark.parquet"))


def secrets_masked(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    return secret_scan.without_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_per_group),
    ("benchmark decontamination", free_of_benchmarks),
    ("secret scans", secrets_masked),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``input_dir`` and return the packing."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, input_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
