"""Find documents with equal content by Grace hashing.

Two texts are equal when they are identical once all blanks, tabs and line breaks are
deleted.  Of equal documents the longest original text stays, then the smallest
``doc_id``.

Every task keeps an open-addressing hash table of the contents it has met and compares
complete contents, never hashes alone.  The first pass does so where the documents are
read, so a text with any number of copies leaves each task once.  The contents left are
then dealt to buckets by a hash of the content, through Spark's shuffle files.  A bucket
whose contents outgrow its table writes the rest to a spill table in the shared folder,
and that is dealt out again by another hash, until nothing is left.  Every step is stored
before it is read again, so a lost executor repeats only its own part.

A NULL text counts as empty.  Rows without ``doc_id`` take part and give way to rows with
one.  Of rows that agree in length and ``doc_id``, one stays.  An empty table gives an
empty result, and a text larger than a table still gets one to itself.  Other columns of
the documents are carried along whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import run_dir

SPACE = b" \t\n\x0b\x0c\r"
TABLE_BYTES = 64 << 20
#: Bytes of a table's own structures for each content it holds.
ENTRY_BYTES = 200


class ContentTable:
    """An open-addressing hash table from contents to the row that brought each first."""

    def __init__(self, max_bytes: int = TABLE_BYTES):
        self.free = max_bytes
        self.slots = [-1] * 1024
        self.entries: list[tuple[int, bytes, int]] = []

    def _slot(self, key: int, content: bytes) -> int:
        """The slot that holds ``content``, or else the free one where it belongs."""
        last = len(self.slots) - 1
        at = key & last
        while (entry := self.slots[at]) >= 0:
            held_key, held, _ = self.entries[entry]
            if held_key == key and held == content:
                break
            at = (at + 1) & last
        return at

    def first_row(self, row: int, key: int, content: bytes) -> int | None:
        """The first row with ``content``, maybe ``row`` itself; None if it is new and the table is full."""
        at = self._slot(key, content)
        if self.slots[at] >= 0:
            return self.entries[self.slots[at]][2]
        size = len(content) + ENTRY_BYTES
        if self.entries and size > self.free:
            return None
        self.free -= size
        self.slots[at] = len(self.entries)
        self.entries.append((key, content, row))
        if 2 * len(self.entries) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for entry, (held_key, held, _) in enumerate(self.entries):
                self.slots[self._slot(held_key, held)] = entry
        return row


def _first_rows(row: str, text: str, table_bytes: int) -> Column:
    """``(first, sha256)``: the task's first row with the same content, and the content's digest."""
    kind = pa.struct([("first", pa.int64()), ("sha256", pa.binary())])

    def look_up(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        table = ContentTable(table_bytes)
        for rows, texts in batches:
            firsts, digests = [], []
            for number, value in zip(rows.to_pylist(), texts, strict=True):
                content = (value.as_py() or b"").translate(None, SPACE)
                digests.append(digest := hashlib.sha256(content).digest())
                firsts.append(table.first_row(number, int.from_bytes(digest[:8], "little"), content))
            yield pa.StructArray.from_arrays([pa.array(firsts, pa.int64()), pa.array(digests, pa.binary())], fields=list(kind))

    udf = F.arrow_udf(look_up, "first long, sha256 binary").asNondeterministic()
    return udf(F.col(row), F.col(text).cast("binary"))


def _same_content(rows: DataFrame, folder: str, table_bytes: int) -> DataFrame:
    """``(row, content)``: the one row that stands for each row's content among ``rows``."""
    spark, placed, waiting = rows.sparkSession, [], rows
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    while not placed or not waiting.isEmpty():
        path = f"{folder}/level-{len(placed) + 1}"
        # another hash and twice the buckets on each level, so that what met in one bucket parts
        dealt = waiting.repartition(buckets << len(placed), F.xxhash64(F.lit(len(placed)), "sha256"))
        dealt = dealt.withColumn("found", _first_rows("row", "text", table_bytes))
        spilled = F.when(F.col("found.first").isNull(), F.col("text"))
        dealt.select("row", F.col("found.first").alias("content"), "sha256", spilled.alias("text")).write.parquet(path)
        stored = spark.read.parquet(path)
        placed.append(stored.where("content is not null").select("row", "content"))
        waiting = stored.where("content is null").select("row", "sha256", "text")
    return reduce(DataFrame.unionByName, placed)


def _grouped(docs: DataFrame, table_bytes: int) -> DataFrame:
    """Every row of ``docs`` as ``doc``, with its digest, its group's size and the row that stays."""
    spark = docs.sparkSession
    folder = run_dir(spark, "exact-duplicates")
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"), F.col("text"))
    rows.withColumn("found", _first_rows("row", "text", table_bytes)).drop("text").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows").select(
        "doc", "row", F.coalesce("found.first", "row").alias("first"), "found.sha256"
    )
    contents = _same_content(
        rows.where("first = row").select("row", "sha256", F.col("doc.text").alias("text")), folder, table_bytes
    )
    order = F.struct(
        (-F.coalesce(F.length("doc.text"), F.lit(0))).alias("chars"),
        F.col("doc.doc_id").isNull().alias("unnamed"),
        F.col("doc.doc_id").alias("doc_id"),
        F.col("row"),
    )
    # one row for each task and content, then one for each content: no group meets in one task
    parts = rows.groupBy("first").agg(F.min(order).alias("best"), F.count("*").alias("n"))
    parts = parts.join(contents.withColumnRenamed("row", "first"), "first")
    groups = parts.groupBy("content").agg(F.min("best").alias("best"), F.sum("n").alias("group_size"))
    return rows.join(contents.withColumnRenamed("row", "first").join(groups, "content"), "first")


def exact_duplicate_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the ``doc_id`` of the row that stays, and the digest is that of the
    text without blanks.  ``table_bytes`` bounds the contents that a task holds.
    """
    return _grouped(docs, table_bytes).select(
        "doc.doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """The rows of ``docs`` that stay, one of each content, with all their columns."""
    return _grouped(docs, table_bytes).where("row = best.row").select("doc.*")
