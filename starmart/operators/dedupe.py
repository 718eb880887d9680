"""Keep one row per key.

Both operators number the rows of each key and keep the first.  Spark then keeps one
row per key in every map task before the shuffle, so a key that holds a large share of
the rows does not land whole in one reduce task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pick_by_key(df: DataFrame, keys: list[str], order_col: str, latest: bool, columns: list[str] | None) -> DataFrame:
    columns = columns or df.columns
    order = F.col(order_col).desc_nulls_last() if latest else F.col(order_col).asc_nulls_last()
    needed = [F.col(f"`{c}`") for c in dict.fromkeys([*columns, *keys, order_col])]
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return df.select(*needed, first.alias("__row")).where("__row = 1").select(*[F.col(f"`{c}`") for c in columns])


def dedupe_by_key(
    df: DataFrame,
    keys: list[str] | None = None,
    order_col: str = "landed_at",
    latest: bool = True,
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per distinct key (NULL is one key): the row with the greatest ``order_col``.

    Rows tied on the key and the order column are treated as exact repeats, so either
    may be returned.  ``columns`` limits the carried columns; pass it when only a few
    are needed.
    """
    return _pick_by_key(df, keys or ["cicid"], order_col, latest, columns)


def first_by_key(df: DataFrame, keys: list[str], order_col: str, columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the least ``order_col``."""
    return _pick_by_key(df, keys, order_col, False, columns)
