"""Repair damaged conversations with the fewest and cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn.  Each turn of a damaged one is kept, given another role or deleted, and
empty turns may be inserted.  Blank and repeated turns must go; a turn that breaks off
before the end of its sentence may stay at a price.

The edits form a lattice: a node is the number of turns read and what the repaired
conversation has reached, an arc is one edit with its integer cost.  Its shortest path is
found by an auction (Bertsekas, "An auction algorithm for shortest paths", 1991).  Every
node has a price, no higher than any arc from it plus the price at its end.  A path grows
from its last node along the arc that attains this bound; where none does, the price rises
to the bound and the path shrinks by a node.  Starts are taken from the last turn backwards
and a path is done at the first node whose price is final, so the work is in proportion to
the turns.  Final prices are the costs still to come; arcs that attain them are tight, and
all cheapest repairs consist of tight arcs.  Of these, the one whose edits spell the first
word in the alphabet is traced.

Spark sorts and judges the turns; Python sees two letters for each of them.  A repaired
conversation is one row, so its turns meet in one task.  Turns come in order of ``turn``,
NULL first, then of role and text.  A NULL text is blank and a NULL role is none of the
three.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.expressions import let

SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, CHANGE_ROLE, BROKEN_OFF = 2, 5, 0, 1, 5
#: What has been repaired so far: nothing, a system turn, up to a user turn, up to an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
LINES = "cost long, audit string, lines array<struct<source: int, role: string>>"

Node = tuple[int, int]


def _edits(turns: str, node: Node) -> Iterator[tuple[str, int, Node]]:
    """``(letter, cost, next node)`` of every edit at ``node``, in order of the letters D, I, K and R."""
    at, reached = node
    role, then = ("a", ASSISTANT) if reached == USER else ("u", USER)
    more = 2 * at < len(turns)
    if more:
        yield "D", DELETE, (at + 1, reached)
    yield "I", INSERT, (at, then)
    if more and (fault := turns[2 * at + 1]) != "x":
        extra = BROKEN_OFF if fault == "t" else 0
        if turns[2 * at] == role:
            yield "K", KEEP + extra, (at + 1, then)
        elif turns[2 * at] == "s" and reached == NOTHING:
            yield "K", KEEP + extra, (at + 1, SYSTEM)
        yield "R", CHANGE_ROLE + extra, (at + 1, then)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make ``turns`` sound.

    ``turns`` has two letters for each turn: ``s``, ``u``, ``a`` or another for its role, then
    ``x`` if it must go, ``t`` if it breaks off, or another.
    """
    end = len(turns) // 2
    price = dict.fromkeys(((at, reached) for at in range(end + 1) for reached in range(4)), 0)
    final = {(end, NOTHING), (end, ASSISTANT)}
    for start in [(at, reached) for at in range(end, -1, -1) for reached in range(4)]:
        path = [start]
        while path[-1] not in final:
            bound, following = min((cost + price[there], there) for _, cost, there in _edits(turns, path[-1]))
            if price[path[-1]] < bound:
                price[path[-1]] = bound
                del path[max(1, len(path) - 1) :]
            else:
                path.append(following)
        final.update(path)
    node, letters = (0, NOTHING), []
    while node not in ((end, NOTHING), (end, ASSISTANT)):
        letter, node = next((e, there) for e, cost, there in _edits(turns, node) if price[node] == cost + price[there])
        letters.append(letter)
    return price[0, NOTHING], "".join(letters)


def _lines(turns: str, audit: str) -> list[dict]:
    """The repaired turns: which turn each comes from, if any, and its role where that is new."""
    lines, at, system = [], 0, False
    for letter in audit:
        if letter != "D":
            role = "assistant" if (len(lines) - system) % 2 else "user"
            system = system or letter == "K" and not lines and turns[2 * at] == "s"
            lines.append({"source": None if letter == "I" else at, "role": None if letter == "K" else role})
        at += letter != "I"
    return lines


def _repairs(turns: Column) -> Column:
    kind = pa.struct(
        [("cost", pa.int64()), ("audit", pa.string()),
         ("lines", pa.list_(pa.struct([("source", pa.int32()), ("role", pa.string())])))]
    )

    def repair(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [(t, *cheapest_edits(t)) for t in batch.to_pylist()]
            yield pa.array([{"cost": c, "audit": a, "lines": _lines(t, a)} for t, c, a in found], kind)

    return F.arrow_udf(repair, LINES)(turns)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``gaps`` counts the numbers missing between the smallest and the largest ``turn``;
    ``blank``, ``duplicate`` and ``truncated`` the turns by their first fault; ``illegal``
    neighbours whose roles cannot follow each other.  ``cost`` and ``audit`` are the cheapest
    edits: D deletes a turn, I inserts one, K keeps one and R changes a role.  ``repaired``
    is the sound conversation, an array of ``role`` and ``text``.
    """
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    rows = rows.withColumns({"ended": F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE)), "copy": F.row_number().over(copies)})
    fault = (
        F.when(F.col("ended") == "", "b")
        .when(F.col("copy") > 1, "d")
        .when(~F.substring("ended", -1, 1).isin(*".!?"), "t")
        .otherwise("-")
    )
    row = F.struct("turn", "role", "text", fault.alias("fault"), F.coalesce(F.substring("role", 1, 1), F.lit("")).alias("initial"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))

    def count(letter: str) -> Column:
        return F.size(F.filter("rows", lambda r: r["fault"] == letter)).cast("long").alias(letter)

    numbers = F.array_distinct(F.filter(F.transform("rows", lambda r: r["turn"]), lambda t: t.isNotNull()))
    gaps = let(numbers, lambda n: F.array_max(n) - F.array_min(n) + 1 - F.size(n))
    first = F.transform("rows", lambda r: r["initial"])
    pairs = F.zip_with(F.slice(first, 1, F.size("rows") - 1), F.slice(first, 2, F.size("rows") - 1), lambda a, b: F.concat(a, b))
    codes = F.transform(
        "rows",
        lambda r: F.concat(
            F.when(r["initial"].isin(*"sua"), r["initial"]).otherwise("-"),
            F.when(r["fault"].isin("b", "d"), "x").otherwise(r["fault"]),
        ),
    )
    talks = talks.withColumn("edits", _repairs(F.array_join(codes, "")))

    def repaired(line: Column) -> Column:
        source = F.get("rows", line["source"])
        return F.struct(
            F.coalesce(line["role"], source["role"]).alias("role"), F.coalesce(source["text"], F.lit("")).alias("text")
        )

    return talks.select(
        "conv_id",
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        count("b").alias("blank"),
        count("d").alias("duplicate"),
        count("t").alias("truncated"),
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        "edits.cost",
        "edits.audit",
        F.transform("edits.lines", repaired).alias("repaired"),
    )


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """:func:`repair_conversations` for every ``conv_id`` of ``conversations``, with a digest for the turns.

    ``repaired_sha256`` is that of the lines ``role:text``.  A conversation without a turn
    left has zeros, no edits and the digest of an empty text.
    """
    lines = F.transform("repaired", lambda r: F.concat(r["role"], F.lit(":"), r["text"]))
    repairs = repair_conversations(turns).withColumn("repaired", F.array_join(lines, "\n"))
    named = conversations.select(F.col("conv_id").alias("id")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return named.join(repairs, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256"),
    )
