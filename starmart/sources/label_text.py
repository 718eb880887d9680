"""Code-list program text as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_label_text(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of a text file, numbered from 1, without line breaks.

    The file is small and fixed, so it is read whole (``wholetext``) to keep line order;
    CRLF and CR line ends are treated as line breaks.
    """
    text = spark.read.text(path, wholetext=True)
    return text.select(F.posexplode(F.split(F.col("value"), r"\r\n|\r|\n")).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )
