"""Profiling: shape, missing values per column, sparse columns, previews.

The profile is one aggregate over the table (a ``count_if`` per column), so it costs a
single scan whatever the column count; only the per-column results, one row per
column, ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.cleaning import is_missing


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``columns``."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(df.columns)).cast("bigint"))


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column, in table order: type, missing count and missing fraction.

    Missing means NULL or, in floating columns, NaN.  The fraction is NULL for an empty
    table; ``missing_fraction_3`` rounds it half to even at three decimals.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(is_missing(df, c)).alias(f"__m{i}") for i, c in enumerate(names)
    ]
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i).alias("ordinal"),
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"__m{i}").alias("missing_count"),
        )
        for i, c in enumerate(names)
    ]
    long = wide.select("__rows", F.explode(F.array(*entries)).alias("e")).select("__rows", "e.*")
    fraction = F.try_divide(F.col("missing_count").cast("double"), F.col("__rows").cast("double"))
    return (
        long.withColumn("missing_fraction", F.when(F.col("__rows") > 0, fraction))
        .withColumn("missing_fraction_3", F.bround("missing_fraction", 3))
        .orderBy("ordinal")
        .select("column_name", "data_type", "missing_count", "missing_fraction", "missing_fraction_3")
    )


def sparse_columns(df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Columns whose unrounded missing fraction is strictly above ``threshold``."""
    return (
        null_profile(df)
        .where(F.col("missing_fraction") > F.lit(threshold))
        .select("column_name", "missing_fraction")
    )


def sparse_column_names(df: DataFrame, threshold: float = 0.8) -> list[str]:
    """Names of the sparse columns; one small row per column is collected."""
    return [r.column_name for r in sparse_columns(df, threshold).collect()]


def drop_sparse_columns(df: DataFrame, threshold: float = 0.8, keep: list[str] | None = None) -> DataFrame:
    """Drop the sparse columns except ``keep``, then rows left with no values."""
    keep = set(keep or [])
    drop = [c for c in sparse_column_names(df, threshold) if c not in keep]
    return df.drop(*drop).na.drop(how="all")


def preview_rows(df: DataFrame, n: int = 5, order_by: list | None = None) -> DataFrame:
    """First ``n`` rows in a repeatable order (a map-side top-n, no full sort)."""
    if order_by is None:
        order_by = [F.col("cicid").asc_nulls_last(), F.col("landed_at").asc(), F.col("source_file").asc()]
    return df.orderBy(*order_by).limit(n)


# --- Reference SQL (DuckDB) ------------------------------------------------------------

PREVIEW_ROWS_SQL = "SELECT * FROM arrival_records ORDER BY cicid ASC NULLS LAST, landed_at, source_file LIMIT 5"


def null_profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    """DuckDB SQL of :func:`null_profile` for ``table`` with ``(name, type)`` columns."""
    parts = []
    for i, (c, t) in enumerate(columns):
        missing = f"{c} IS NULL OR isnan({c})" if t in ("double", "float") else f"{c} IS NULL"
        parts.append(
            f"SELECT {i} AS ordinal, '{c}' AS column_name, '{t}' AS data_type, "
            f"count(*) FILTER (WHERE {missing}) AS missing_count, count(*) AS n FROM {table}"
        )
    body = " UNION ALL ".join(parts)
    return (
        "SELECT column_name, data_type, missing_count, "
        "CASE WHEN n > 0 THEN missing_count / n END AS missing_fraction, "
        "round_even(CASE WHEN n > 0 THEN missing_count / n END, 3) AS missing_fraction_3 "
        f"FROM ({body}) ORDER BY ordinal"
    )


def sparse_columns_sql(table: str, columns: list[tuple[str, str]], threshold: float = 0.8) -> str:
    """DuckDB SQL of :func:`sparse_columns`."""
    return (
        f"SELECT column_name, missing_fraction FROM ({null_profile_sql(table, columns)}) "
        f"WHERE missing_fraction > {threshold}"
    )
