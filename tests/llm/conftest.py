import pytest


@pytest.fixture(scope="session")
def odd_documents(spark, odd):
    """Documents with NULLs, repeated rows and a column whose name the operators use themselves."""
    from pyspark.sql import functions as F

    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("quality", F.lit("mine"))
    return docs.unionByName(docs.limit(20)).unionByName(docs.limit(2).withColumn("doc_id", F.lit(None).cast("long"))).cache()


@pytest.fixture(scope="session")
def texts(odd_documents):
    return {r["doc_id"]: r["text"] or "" for r in odd_documents.select("doc_id", "text").collect() if r["doc_id"] is not None}
