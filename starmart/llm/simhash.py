"""Group near-duplicate texts by SimHash fingerprints.

A text's fingerprint has a bit set where more than half of its word shingles have it
set in their hashes.  Two fingerprints are linked when they differ in at most two bits,
and groups are the connected components of those links.

Equal fingerprints are collapsed first.  Links of one bit come from signatures in which
one bit is left out: two fingerprints that share such a signature differ in that bit
alone, so no pairs are compared.  For links of two bits a fingerprint is cut into two
halves.  One half then differs in at most one bit, so both fingerprints share a variant
of that half with one bit left out; an equality join on the variants finds them and the
distance is verified.  Fingerprints that are already in one group need no further link,
so in each variant only those outside its largest group are paired: a large group of
near copies costs rows in proportion to its size, and no link between groups is lost.

Every table that is joined here grows with the documents, so all joins ask for a sort-merge
join: a broadcast would have to fit into the driver's memory.

A text with fewer words than a shingle is one shingle; a NULL or blank text has
fingerprint zero and is linked like any other.  Repeated rows stay separate rows of one
group.  A row without ``doc_id`` takes part, but never names a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42


def _fingerprint(text: str | None, shingle_words: int, digest, bits: np.ndarray) -> int:
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    number = max(1, len(words) - shingle_words + 1)
    planes = np.fromiter(map(digest, shingles), "<u8", number).view(np.uint8).reshape(number, 8)
    votes = np.concatenate([np.bincount(planes[:, k], minlength=256) @ bits for k in range(8)])
    return int(np.packbits(2 * votes > number, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, content, fingerprint)`` of every row: a hash of the text and its fingerprint, both signed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        digest = partial(xxhash.xxh64_intdigest, seed=SEED)
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
        for batch in batches:
            prints = [_fingerprint(t.as_py(), shingle_words, digest, bits) for t in batch["text"]]
            columns = [batch["doc_id"], batch["content"], pa.array(prints, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "content", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("content"), "text")
    return texts.mapInArrow(run, "doc_id long, content long, fingerprint long")


def _spread(rows: DataFrame) -> DataFrame:
    """Deal out few small rows to all tasks before each of them becomes many."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")


def _without_bit(value: str, bits: int) -> Column:
    """All ``(bit, rest)`` of a value: its number with one of its low ``bits`` bits cleared."""
    masks = F.array(*[F.lit((1 << b) if b < 63 else -(1 << 63)) for b in range(bits)])
    return F.transform(masks, lambda m, b: F.struct(b.alias("bit"), F.col(value).bitwiseAND(F.bitwise_not(m)).alias("rest")))


def one_bit_links(prints: DataFrame) -> DataFrame:
    """``(src, dst)`` of distinct fingerprints that differ in exactly one bit."""
    variants = _spread(prints).select("fingerprint", F.inline(_without_bit("fingerprint", 64)))
    pairs = variants.groupBy("bit", "rest").agg(F.min("fingerprint").alias("dst"), F.max("fingerprint").alias("src"))
    return pairs.where("src != dst").select("src", "dst")


def two_bit_links(grouped: DataFrame) -> DataFrame:
    """``(src, dst)`` of groups that hold fingerprints at most two bits apart.

    ``grouped`` has every distinct ``fingerprint`` with its ``component`` so far.
    """
    halves = _spread(grouped).select(
        "fingerprint",
        "component",
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("half"), F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)).alias("value")),
                F.struct(F.lit(1).alias("half"), F.shiftrightunsigned("fingerprint", 32).alias("value")),
            )
        ),
    )
    variants = halves.select("fingerprint", "component", "half", F.inline(_without_bit("value", 32)))
    key = ["half", "bit", "rest"]
    # variants whose fingerprints all belong to one group have nothing to add
    mixed = variants.groupBy(*key).agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b")
    shared = variants.join(mixed.select(*key).hint("merge"), key).checkpoint()
    largest = shared.groupBy(*key, "component").count().groupBy(*key).agg(F.max_by("component", "count").alias("largest"))
    outside = shared.join(largest.hint("merge"), key).where("component != largest").select(
        *key, F.col("fingerprint").alias("other"), F.col("component").alias("src")
    )
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    return (
        outside.join(shared.withColumnRenamed("component", "dst").hint("merge"), key)
        .where((F.col("src") != F.col("dst")) & (apart <= MAX_BITS))
        .select("src", "dst")
        .distinct()
    )


def _grouped(rows: DataFrame, name: Column) -> DataFrame:
    """``rows`` with ``first``, the smallest ``name`` that links of their ``fingerprint`` reach."""
    prints = rows.groupBy("fingerprint").agg(F.min(name).alias("name")).checkpoint()
    near = connected_components(prints.select(F.col("fingerprint").alias("node")), one_bit_links(prints))
    near = near.withColumnRenamed("node", "fingerprint").checkpoint()
    groups = near.select(F.col("component").alias("node")).distinct()
    wide = connected_components(groups, two_bit_links(near)).select(
        F.col("node").alias("component"), F.col("component").alias("group")
    )
    # what large groups are joined with is stored first, so that adaptive execution can split them
    wide = wide.checkpoint()
    labelled = prints.join(near.join(wide.hint("merge"), "component").hint("merge"), "fingerprint")
    named = labelled.groupBy("group").agg(F.min("name").alias("first")).checkpoint()
    firsts = labelled.join(named.hint("merge"), "group").select("fingerprint", "first")
    return rows.join(firsts.hint("merge"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach, its own included.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, shingle_words).checkpoint()
    return _grouped(rows, F.col("doc_id")).select("doc_id", "fingerprint", F.col("first").alias("component_id"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` of each group, with all its columns: that with the smallest ``doc_id``.

    Rows are told apart by ``doc_id`` and text together, so texts that share an id, or have
    none, count as the documents they are.  A row without an id stays only where no other
    does.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs).checkpoint()
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content")
    keys = _grouped(rows, name).groupBy("doc_id", "content").agg(F.count("*").alias("n"), (F.min("first") == name).alias("stays"))
    keys = keys.select(F.col("doc_id").alias("of_id"), F.col("content").alias("of_content"), "n", "stays").checkpoint()
    same = F.xxhash64(docs["text"]).eqNullSafe(keys["of_content"]) & docs["doc_id"].cast("long").eqNullSafe(keys["of_id"])
    once = docs.join(keys.where("not stays or n > 1").hint("merge"), same, "left_anti")
    repeated = docs.join(keys.where("stays and n > 1").hint("merge"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(repeated)


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """:func:`near_duplicate_groups` with the fingerprint as 16 hexadecimal digits."""
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicate_groups(docs).withColumn("fingerprint", text)
