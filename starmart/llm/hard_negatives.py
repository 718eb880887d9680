"""Mine hard negatives: vectors of another label that score close to an anchor's positives.

Every anchor is scored against all vectors by their inner product.  Its positives are the
best vectors of its own label; a positive's hard negatives are the best vectors of other
labels whose scores lie in a band below the positive's score.

Vectors are scanned by columns, as in BOND (de Vries et al., "Efficient k-NN search on
vertically decomposed data", 2002).  A block keeps one array for each dimension.  An anchor
reads them in order of its own largest components, and the least and greatest values of the
dimensions not yet read bound what a row's score can still become.  Rows that can no longer
enter a result leave the bitmap of candidates; those that stay end with exact scores.

Anchors and vectors are dealt to blocks by a hash of their ids, and every block of anchors
meets every block of vectors once.  A block's size is fixed, so a label with most of the
rows changes nothing, and only the best few rows of a pair of blocks are passed on.

Components are scaled and rounded down to whole numbers, so scores are exact.  Rows take no
part where the id, the label, the vector or a component is NULL, or a component is not
finite or at least 2**20.  Of rows with the same id, the one with the smallest label and
vector counts.  Vectors of different lengths are not compared.  Equal scores come in order
of id.  An empty table, and an anchor without positives, give no rows.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir

SCALE = 256
BLOCK_ROWS = 4096
#: Dimensions read between two looks at the candidates.
STEP = 16
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def best_in_windows(
    columns: np.ndarray, ids: np.ndarray, query: np.ndarray, windows: list[tuple[int, int]], k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, ids and scores of its ``k`` best rows.

    ``columns`` has one row of values for each dimension of the vectors.
    """
    if not len(ids):
        return [(ids, ids)] * len(windows)
    ends = np.stack([columns.min(axis=1), columns.max(axis=1)]) * query
    order = np.argsort(-np.abs(query), kind="stable")
    least, most = ([*np.cumsum(e[order][::-1])[::-1], 0] for e in (ends.min(axis=0), ends.max(axis=0)))
    scores = np.zeros(len(ids), np.int64)
    for start in range(0, len(order), STEP):
        for dimension in order[start : start + STEP]:
            scores += query[dimension] * columns[dimension]
        after = min(start + STEP, len(order))
        low, high = scores + least[after], scores + most[after]
        candidates = np.zeros(len(ids), bool)
        for bottom, top in windows:
            sure = low[(low >= bottom) & (high <= top)]
            if len(sure) >= k:  # k rows are in the window for certain, so others must reach the worst of them
                bottom = np.partition(sure, len(sure) - k)[len(sure) - k]
            candidates |= (high >= bottom) & (low <= top)
        if 4 * candidates.sum() < 3 * len(ids):
            columns, ids, scores = columns[:, candidates], ids[candidates], scores[candidates]
    best = []
    for bottom, top in windows:
        inside = (scores >= bottom) & (scores <= top)
        first = np.lexsort((ids[inside], -scores[inside]))[:k]
        best.append((ids[inside][first], scores[inside][first]))
    return best


def _scan(
    key: tuple, vectors: pa.Table, anchors: pa.Table, k: int, band: tuple[int, int] | None
) -> pa.Table:
    """The best rows of a block of vectors for a block of anchors.

    Without ``band`` these are each anchor's positives, else the negatives of each positive.
    """
    ids, labels = (vectors[c].to_numpy() for c in ("vec_id", "label"))
    flat = vectors["vector"].combine_chunks().flatten().to_numpy()
    columns = np.ascontiguousarray(flat.reshape(len(ids), key[0].as_py()).T)
    of_label = {label: (columns[:, labels == label], ids[labels == label]) for label in set(anchors["label"].to_pylist())}
    others = {label: (columns[:, labels != label], ids[labels != label]) for label in of_label} if band else {}
    found: list[tuple] = []
    for row in anchors.to_pylist():
        query, anchor = np.array(row["vector"], np.int64), row["vec_id"]
        if band is None:
            near, names = of_label[row["label"]]
            [(best, scores)] = best_in_windows(near, names, query, [(-(2**62), 2**62)], k + 1)
            found += [(anchor, None, None, i, s) for i, s in zip(best.tolist(), scores.tolist(), strict=True) if i != anchor]
            continue
        windows = [(-(-band[0] * p["score"] // 100), band[1] * p["score"] // 100) for p in row["positives"]]
        for p, (best, scores) in zip(row["positives"], best_in_windows(*others[row["label"]], query, windows, k), strict=True):
            found += [(anchor, p["found_id"], p["score"], i, s) for i, s in zip(best.tolist(), scores.tolist(), strict=True)]
    names = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]
    return pa.table({n: pa.array([row[i] for row in found], pa.int64()) for i, n in enumerate(names)})


def _best(
    vectors: DataFrame, anchors: DataFrame, blocks: tuple[int, int], k: int, band: tuple[int, int] | None
) -> DataFrame:
    """``k`` ranked rows for each anchor, or with ``band`` for each positive of an anchor."""

    def dealt(rows: DataFrame, own: str, number: int, other: str, others: int) -> DataFrame:
        """``rows``, each in its own block, once for every block of the other side."""
        return rows.select(
            *[F.col(c).alias(c) for c in rows.columns],  # anew, as both sides come from one table
            F.size("vector").alias("length"),
            F.pmod(F.xxhash64("vec_id"), F.lit(number)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other),
        ).groupBy("length", "block", "group")

    pairs = dealt(vectors, "block", blocks[0], "group", blocks[1]).cogroup(dealt(anchors, "group", blocks[1], "block", blocks[0]))
    scan = partial(_scan, k=k, band=band)
    found = pairs.applyInArrow(lambda key, vectors, anchors: scan(key, vectors, anchors), FOUND)
    of = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(of)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    vector: str = "embedding",
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Hard negatives for each anchor of ``rows`` (``vec_id``, ``label``, ``vector``) and each of its positives.

    ``band`` is the least and greatest score of a negative in hundredths of the positive's.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < 2**20, F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    complete = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    complete = complete.select(
        F.col("vec_id").cast("long"), F.struct("label", whole.alias("vector"), is_anchor.alias("anchor")).alias("row")
    )
    vectors = complete.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*").checkpoint()
    anchors = vectors.where("anchor").drop("anchor")
    vectors = vectors.drop("anchor")
    blocks = tuple(max(1, -(-side.count() // block_rows)) for side in (vectors, anchors))
    near = _best(vectors, anchors, blocks, positives, None)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("found_id", "score")).alias("positives"))
    found = _best(vectors, anchors.join(near, "vec_id"), blocks, negatives, band)
    return found.select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
