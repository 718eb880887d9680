"""Join helpers: NULL-safe key joins and unique lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL, keeping one copy of each key column."""
    if not keys:
        raise ValueError("a join needs at least one key")
    r = right.select(*[F.col(f"`{c}`").alias(f"__r_{c}") if c in keys else F.col(f"`{c}`") for c in right.columns])
    cond = reduce(lambda a, b: a & b, [F.col(f"`{k}`").eqNullSafe(F.col(f"__r_{k}")) for k in keys])
    joined = left.join(r, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def unique_lookup(dim: DataFrame, key: str, value: str, order_col: str | None = None) -> DataFrame:
    """One row per non-NULL key, so a join on it never multiplies rows.

    With ``order_col`` the value of the first row in that order wins, otherwise the
    least value.
    """
    d = dim.where(F.col(key).isNotNull())
    if order_col:
        return d.groupBy(key).agg(F.min_by(value, order_col).alias(value))
    return d.groupBy(key).agg(F.min(value).alias(value))
