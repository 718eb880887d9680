"""Masking columns for wide access.

A masked value is replaced by a keyed token: SHA-256 over the secret and the value.
Without the secret the value cannot be recovered, even for short numeric domains,
and with the same secret equal values give equal tokens, so masked tables still join
and count distinct correctly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_token(col: Column | str, secret: Column) -> Column:
    """Hex token of ``col`` under ``secret``; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    return F.when(c.isNotNull(), F.sha2(F.concat(secret, F.lit("\u0000"), text), 256))


def mask_columns(df: DataFrame, rules: dict[str, str], secret: str) -> DataFrame:
    """Apply masking rules ``{column: new_name}``: each column is replaced, in place,
    by its keyed token under ``new_name``.  Other columns are unchanged."""
    # the secret is data of a one-row table, since a literal would show in the query plan
    row = df.sparkSession.sparkContext.parallelize([(secret,)], 1).toDF("__secret string")
    out = []
    for c in df.columns:
        if c in rules:
            out.append(keyed_token(c, F.col("__secret")).alias(rules[c]))
        else:
            out.append(F.col(f"`{c}`"))
    return df.crossJoin(F.broadcast(row)).select(*out)
