"""Lake tables: Parquet directories written whole and read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    """Folder of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path``.

    A partitioned table is rebalanced on its partition columns, so each task writes
    into one partition folder and files stay few and large.  Partition columns have
    few values (three visa categories), so a plain hash repartition would put a third
    of the rows in one task; the rebalance lets adaptive execution split every
    oversized partition into advisory-size pieces instead.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("overwrite").partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table with its declared schema, so an empty table still reads.

    Partition columns are discovered from the directory names, typed by the schema and
    put back in schema order.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f"`{n}`") for n in schema.fieldNames()])


def read_partition(spark: SparkSession, path: str, schema: T.StructType, column: str, value) -> DataFrame:
    """Rows of one partition value, keeping the partition column.

    The filter on the partition column is pruned at planning time, so only that
    partition's files are listed and read.
    """
    return read_table(spark, path, schema).where(F.col(column) == F.lit(value))
