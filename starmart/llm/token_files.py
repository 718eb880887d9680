"""Write documents as compressed token-id files, and read them back.

A token file is a Parquet dataset with one row per group of whole documents, in
ascending order of document id.  The ids themselves are one binary value coded by
:mod:`starmart.llm.context_coder`; beside it stand the ids and lengths of the group's
documents, so a reader finds any document without decoding the others.  Spark commits
the files, so a lost executor or a repeated task leaves no partial or doubled group.

A NULL text is an empty document (only the end id).  A NULL document id sorts first.
Repeated ids are kept, in order of their texts.  An empty table gives an empty dataset.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.context_coder import compress_ids, expand_ids
from starmart.llm.tokens import SLICE_BYTES, default_tokenizer, text_slices, worker_encoder

END_ID = 2
FILE_SCHEMA = "part int, first long, doc_ids array<long>, lengths array<long>, payload binary"


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = END_ID) -> None:
    """Encode ``text`` of every row of ``docs``, add ``end_id`` and write token files to ``path``."""
    tokenizer_file = tokenizer_file or default_tokenizer()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = worker_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, texts = batch["doc_id"], batch["text"]
            for start, end in text_slices(texts, SLICE_BYTES):
                flat, lengths = encoder.encode(texts.slice(start, end - start), end_id)
                row = {
                    "part": pa.array([part], pa.int32()),
                    "first": pa.array([first], pa.int64()),
                    "doc_ids": pa.array([ids.slice(start, end - start).to_pylist()], pa.list_(pa.int64())),
                    "lengths": pa.array([lengths], pa.list_(pa.int64())),
                    "payload": pa.array([compress_ids(flat)], pa.binary()),
                }
                first += len(flat)
                yield pa.RecordBatch.from_pydict(row)

    # the texts are put in order before they are encoded, so sampling the order is cheap
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.mode("errorifexists").parquet(path)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            yield row, expand_ids(row["payload"]), np.array(row["lengths"], np.int64)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, ids)`` of every document in the token files at ``path``."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, flat, lengths in _decoded(batches):
            ids = np.split(flat.astype(np.int32), np.cumsum(lengths)[:-1])
            columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(ids, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids"])

    return spark.read.schema(FILE_SCHEMA).parquet(path).mapInArrow(expand, "doc_id long, ids array<int>")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in the whole id sequence, with their checksum.

    Decodes the files at ``path``.  Returns ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers).
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    # one number per written part, of which there are at most as many as shuffle partitions
    totals = files.groupBy("part").agg(F.sum(size).alias("n")).orderBy("part").collect()
    offsets, before = {}, 0
    for row in totals:
        offsets[row["part"]] = before
        before += row["n"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, flat, lengths in _decoded(batches):
            ends = np.cumsum(lengths)
            data, starts = memoryview(flat.astype("<u4").tobytes()), ends - lengths
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts, ends, strict=True)]
            at = starts + offsets[row["part"]] + row["first"]
            columns = [pa.array(c, pa.int64()) for c in (row["doc_ids"], at, lengths, sums)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(index, "doc_id long, start long, n_tokens long, ids_crc32 long")
