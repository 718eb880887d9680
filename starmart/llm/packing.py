"""Pack documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut into full pieces, of which only the first may
be shorter; every other document stays whole.  The pieces are then packed into as few
sequences as can be found.  Only their lengths matter for that, and there are at most
``capacity`` different lengths, so :func:`plan_bins` works on a histogram of fixed size
however many documents there are.  Spark numbers the pieces of each length, and each
piece looks up the place that the plan gives to its number.

The search is bin completion: take the largest length left, list the fillings of the
room beside it that no other filling dominates, and try them in order of waste.  A
branch ends when the tokens left cannot fit into fewer sequences than the best packing
so far, which starts out as the best-fit one.

A NULL text is an empty document, which still has its end token.  Repeated rows are
packed as often as they occur.  An empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tokens import SLICE_BYTES, default_tokenizer, text_slices, worker_encoder
from starmart.session import ensure_checkpoint_dir

Plan = list[tuple[tuple[int, ...], int]]  # lengths in one sequence, number of such sequences


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Longest first, each into the fullest sequence that has room; equal sequences are handled together."""
    open_bins: dict[int, list[tuple[tuple[int, ...], int]]] = {}  # room left -> fillings
    for length in sorted(counts, reverse=True):
        left = counts[length]
        rooms = sorted(r for r in open_bins if r >= length)
        for room in [*rooms, capacity]:
            each = room // length
            groups = open_bins.pop(room, []) if room in rooms else []
            if room == capacity and not groups:
                groups = [((), -(-left // each))]
            kept = []
            for filling, number in groups:
                full = min(number, left // each)
                rest = min(left - full * each, each - 1) if full < number else 0
                left -= full * each + rest
                if full:
                    open_bins.setdefault(room - each * length, []).append((filling + (length,) * each, full))
                if rest:
                    open_bins.setdefault(room - rest * length, []).append((filling + (length,) * rest, 1))
                if number > full + (rest > 0):
                    kept.append((filling, number - full - (rest > 0)))
            if kept and kept[0][0]:
                open_bins.setdefault(room, []).extend(kept)
            if not left:
                break
    return [group for groups in open_bins.values() for group in groups]


def fillings(counts: dict[int, int], room: int, items: int = 3) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with up to ``items`` of the lengths in ``counts``, least waste first.

    The last item is always the longest that still fits, since a shorter one in its
    place is dominated; so is any filling whose total is at most one single length.
    """
    lengths = sorted((n for n, c in counts.items() if c and n <= room), reverse=True)
    if not lengths:
        return [()]
    found = {(lengths[0],)}

    def extend(chosen: tuple[int, ...], at: int, left: int) -> None:
        for i in range(at, len(lengths)):
            n = lengths[i]
            if n > left or counts[n] <= chosen.count(n):
                continue
            if sum(chosen) + n * (items - len(chosen)) <= lengths[0]:
                break  # whatever follows is dominated by the longest single item
            found.add(chosen + (n,))
            if len(chosen) + 1 < items:
                extend(chosen + (n,), i, left - n)
            if len(chosen) + 1 == items or n == left:
                break  # shorter last items are dominated

    extend((), 0, room)
    best = sorted(found, key=lambda f: (room - sum(f), len(f)))
    singles = set(lengths)
    return [f for f in best if len(f) == 1 or not any(s >= sum(f) for s in singles)]


def fewest_bins(counts: dict[int, int], capacity: int) -> int:
    """No packing needs fewer bins: long pieces exclude each other, and their waste is lost.

    For every smallest length ``k`` that still counts, pieces longer than half a bin
    need one each, and medium ones fill only the room that those leave.
    """
    number = np.zeros(capacity + 1, np.int64)
    number[list(counts)] = list(counts.values())
    below = np.concatenate([[0], np.cumsum(number)])
    total = np.concatenate([[0], np.cumsum(number * np.arange(capacity + 1))])
    half = capacity // 2 + 1
    k = np.arange(half)
    room = (below[capacity + 1 - k] - below[half]) * capacity - (total[capacity + 1 - k] - total[half])
    extra = np.maximum(0, -(-(total[half] - total[k] - room) // capacity))
    return int(below[-1] - below[half] + extra.max())


def plan_bins(counts: dict[int, int], capacity: int, max_nodes: int = 200) -> Plan:
    """Fillings that use up ``counts`` (length -> number of pieces) in few sequences.

    ``max_nodes`` bounds the search, not the input: when it is used up, the best
    packing found so far, at least as good as best fit, is returned.
    """
    counts = {n: c for n, c in counts.items() if c}
    incumbent = best_fit(counts, capacity)
    fewest = sum(m for _, m in incumbent)

    least, nodes = fewest_bins(counts, capacity), 0
    stack = [(counts, [], 0)]
    while stack and fewest > least and nodes < max_nodes:
        left, plan, used = stack.pop()
        nodes += 1
        if used + fewest_bins(left, capacity) >= fewest:
            continue
        rest = best_fit(left, capacity)
        if used + sum(m for _, m in rest) < fewest:
            incumbent, fewest = plan + rest, used + sum(m for _, m in rest)
        if not left:
            continue
        largest = max(left)
        beside = {n: c - (n == largest) for n, c in left.items()}
        branches = []
        for filling in fillings(beside, capacity - largest)[:8]:
            whole = (largest, *filling)
            times = min(left[n] // whole.count(n) for n in set(whole))
            after = {n: c - times * whole.count(n) for n, c in left.items()}
            branches.append(({n: c for n, c in after.items() if c}, [*plan, (whole, times)], used + times))
        stack.extend(reversed(branches))
    return incumbent


def _pieces(docs: DataFrame, capacity: int, tokenizer_file: str, end_id: int, keep_ids: bool) -> DataFrame:
    """One row per piece, numbered among the pieces of its length within its partition."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = worker_encoder(tokenizer_file), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for a, b in text_slices(batch["text"], SLICE_BYTES):
                flat, lengths = encoder.encode(batch["text"].slice(a, b - a), end_id)
                ends = np.cumsum(lengths)
                number = -(-lengths // capacity)
                doc = np.repeat(np.arange(len(lengths)), number)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)
                # all pieces but the first are full, so they are counted from the end
                stop = lengths[doc] - (number[doc] - 1 - piece) * capacity
                start = np.maximum(stop - capacity, 0)
                length, first = stop - start, (ends - lengths)[doc] + start
                order = np.argsort(length, kind="stable")
                each = np.bincount(length, minlength=capacity + 1)
                rank = np.empty(len(doc), np.int64)
                rank[order] = np.arange(len(doc)) - (np.cumsum(each) - each)[length[order]]
                rank += seen[length]
                seen += each
                data = memoryview(flat.astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * x : 4 * (x + n)]) for x, n in zip(first, length, strict=True)]
                columns = {
                    "doc_id": batch["doc_id"].slice(a, b - a).take(pa.array(doc)),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()),
                    "length": pa.array(length, pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64()),
                    "part": pa.array(np.full(len(doc), part), pa.int32()),
                    "rank": pa.array(rank, pa.int64()),
                }
                if keep_ids:
                    ids = [flat[x : x + n].astype(np.int32) for x, n in zip(first, length, strict=True)]
                    columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema + ", ids array<int>" * keep_ids)


def _slots(plan: Plan) -> dict[str, np.ndarray]:
    """Places in the planned sequences, sorted by length and by the first piece number they take."""
    rows, next_rank, sequence = [], {}, 0
    for filling, times in plan:
        offset = 0
        for length in filling:
            rank = next_rank.get(length, 0)
            next_rank[length] = rank + times
            rows.append((length, rank, sequence, offset))
            offset += length
        sequence += times
    rows.sort()
    return dict(zip(("length", "rank", "sequence", "offset"), np.array(rows, np.int64).reshape(-1, 4).T, strict=True))


def pack_documents(
    docs: DataFrame, capacity: int = 1024, tokenizer_file: str | None = None, end_id: int = 2, keep_ids: bool = False
) -> DataFrame:
    """Place every document of ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (its document's ids before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (place in the
    sequence); with ``keep_ids`` also the ``ids`` themselves.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # stored, because the numbers given to the pieces must not change when a task is repeated
    pieces = _pieces(docs, capacity, tokenizer_file or default_tokenizer(), end_id, keep_ids).checkpoint()
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(plan_bins(histogram, capacity))
    numbered = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (slots["length"] << 44) + slots["rank"]
        for batch in batches:
            rank = batch["rank"].to_numpy()
            at = np.searchsorted(keys, (batch["length"].to_numpy() << 44) + rank, "right") - 1
            sequence = slots["sequence"][at] + rank - slots["rank"][at]
            out = batch.drop_columns(["rank"])
            yield out.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(slots["offset"][at]))

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    placed = numbered.select(*columns, "rank").mapInArrow(place, schema + ", sequence_id long, offset long")
    return placed


def training_sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)`` from pieces packed with ``keep_ids``; a group is one bounded sequence."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
