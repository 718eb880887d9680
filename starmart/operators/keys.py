"""Repeatable row numbers without a global sort in one task.

A window with no partition puts a whole table in one task.  :func:`surrogate_key` numbers
ranges of rows apart.  :func:`number_rows` is a single lazy plan for tables whose order
gives small blocks, such as numbered lines of text: rows are numbered inside blocks (a column whose order agrees with the numbering order), and each
block is offset by the row counts of the blocks before it.  The offsets come from a
table with one row per block, broadcast back; a block is the largest unit any task
holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir


def number_rows(df: DataFrame, order_cols: list[str], block: Column | str, name: str = "row_number") -> DataFrame:
    """Add ``name``: 1-based row numbers in (block, ``order_cols``) order.

    Equal to ``row_number()`` over a global window ordered by block then
    ``order_cols``; NULLs sort first.  Rows tied on every order column get distinct
    numbers in an unspecified order.
    """
    b = F.col(block) if isinstance(block, str) else block
    blocked = df.withColumn("__blk", b)
    counts = blocked.groupBy("__blk").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__blk",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"),
    )
    inner = Window.partitionBy("__blk").orderBy(*order_cols)
    numbered = blocked.withColumn("__rn", F.row_number().over(inner))
    joined = numbered.join(F.broadcast(offsets), numbered["__blk"].eqNullSafe(offsets["__blk"]))
    number = (F.col("__off") + F.col("__rn")).cast("bigint").alias(name)
    return joined.select(*[numbered[f"`{c}`"] for c in df.columns], number)


def surrogate_key(df: DataFrame, order_cols: list[str], name: str = "record_id") -> DataFrame:
    """A unique, repeatable 64-bit id: rows numbered from 1 in the order of ``order_cols``, NULL first.

    Rows are dealt to tasks by ranges of all order columns together, so one value that most
    rows share is spread as well.  Each range is sorted and numbered where it lies and
    stored; its numbers then start behind the rows of all ranges before it.  Only the size
    of each range meets in one task.  Rows tied on every order column get distinct ids in
    an unspecified order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    # this id is the task's number in its upper bits and the row's position in the lower 33
    placed = ordered.withColumn("__place", F.monotonically_increasing_id()).checkpoint()
    range_no, position = F.shiftright("__place", 33), F.col("__place").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(range_no.alias("__range")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    numbered = placed.join(F.broadcast(starts), range_no == F.col("__range"))
    return numbered.select(*[F.col(f"`{c}`") for c in df.columns], (F.col("__start") + position + 1).alias(name))
