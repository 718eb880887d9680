"""Cleaning operators: drop columns, drop empty or mostly-empty rows."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("starmart")

FLOATING = (T.DoubleType, T.FloatType)


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN in a floating column.  Empty strings are values."""
    col = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, FLOATING):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove the listed columns; unknown names are ignored."""
    return df.drop(*list(columns))


def drop_empty_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Remove rows in which every value (of ``subset``) is NULL or NaN."""
    return df.na.drop(how="all", subset=subset)


def clean_table(
    df: DataFrame, columns_to_drop: Iterable[str] = (), name: str = "table", observations: list | None = None
) -> DataFrame:
    """Drop columns, then rows left with no values; repeats are kept.

    Row counts before and after are gathered with ``observe`` while the result is
    written, so cleaning costs no extra pass.  Pass a list as ``observations`` and call
    :func:`log_cleaning` on it after the write to log rows and columns.
    """
    columns_to_drop = list(columns_to_drop)
    before = Observation(f"{name}_before_cleaning")
    after = Observation(f"{name}_after_cleaning")
    observed = df.observe(before, F.count(F.lit(1)).alias("rows"))
    cleaned = drop_empty_rows(drop_columns(observed, columns_to_drop)).observe(after, F.count(F.lit(1)).alias("rows"))
    if observations is not None:
        observations.append((name, len(df.columns), before, len(cleaned.columns), after))
    return cleaned


def log_cleaning(observations: list) -> list[tuple[str, int, int, int, int]]:
    """Log (and return) rows and columns before and after each cleaning; call after the write."""
    out = []
    for name, cols_before, before, cols_after, after in observations:
        rows_before, rows_after = before.get["rows"], after.get["rows"]
        log.info("%s: %d rows x %d columns before cleaning, %d rows x %d columns after",
                 name, rows_before, cols_before, rows_after, cols_after)
        out.append((name, rows_before, cols_before, rows_after, cols_after))
    return out


def missing_count(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Number of missing values in a row, over ``columns`` (default all)."""
    columns = columns or df.columns
    return sum((is_missing(df, c).cast("int") for c in columns), F.lit(0))


def drop_sparse_rows(df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove rows whose missing share (NULL or NaN over all columns) is strictly above ``threshold``."""
    share = missing_count(df).cast("double") / F.lit(float(len(df.columns)))
    return df.where(share <= F.lit(float(threshold)))


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by a mapping; names not in the table are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column; NULL is kept as a value."""
    return df.select(column).distinct()


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of both tables by position, repeats kept, with the left table's names."""
    return left.union(right)


# --- Reference SQL (DuckDB) ------------------------------------------------------------


def drop_sparse_rows_sql(
    columns: list[tuple[str, bool]], table: str = "arrival_records", threshold: float = 0.8
) -> str:
    """Rows of ``table`` whose missing share is at most ``threshold``; ``columns`` is (name, floating)."""
    missing = " + ".join(
        f"CAST(({c} IS NULL{f' OR isnan({c})' if floating else ''}) AS INTEGER)" for c, floating in columns
    )
    return f"SELECT * FROM {table} WHERE ({missing}) / {float(len(columns))} <= {threshold}"
