"""Exact duplicates, hard negatives and conversation repairs against plain versions."""

import hashlib
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import conversation_repair, exact_dedup, hard_negatives

# --- exact duplicates -------------------------------------------------------------------


def without_blanks(text):
    return (text or "").translate({i: None for i in (32, 9, 10, 11, 12, 13)})


def expected_groups(rows):
    """``(doc_id, keep_id, group_size, digest)`` of each row of ``(doc_id, text)``."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[without_blanks(text)].append((-len(text or ""), doc_id is None, doc_id))
    for doc_id, text in rows:
        group = groups[without_blanks(text)]
        yield doc_id, min(group)[2], len(group), hashlib.sha256(without_blanks(text).encode()).hexdigest()


@pytest.mark.parametrize("table_bytes", [exact_dedup.TABLE_BYTES, 9000])
def test_exact_duplicates(spark, odd_documents, table_bytes):
    docs = odd_documents.select("doc_id", "text").where("doc_id < 150 or doc_id is null").repartition(5).cache()
    rows = [tuple(r) for r in docs.collect()]
    found = [tuple(r) for r in exact_dedup.exact_duplicate_groups(docs, table_bytes).collect()]
    assert sorted((*r[:3], r[4]) for r in found if r[0] is not None) == sorted(
        r for r in expected_groups(rows) if r[0] is not None
    )
    assert len(found) == len(rows)
    kept = [r[4] for r in found if r[3]]
    assert sorted(kept) == sorted({r[4] for r in found})


def test_exact_duplicates_of_odd_rows(spark):
    schema = "doc_id long, text string, row int, first string, content int, doc string"
    rows = [
        (5, "a b", 1, "x", None, "p"),
        (5, "a b", 2, "x", None, "q"),
        (4, "ab", 3, None, 7, "r"),
        (None, "a  b", 4, "y", 7, None),
        (3, None, 5, "y", 7, None),
        (2, " \n", 6, "y", 7, None),
        (1, "x" * 1_000_000, 7, "y", 7, None),
        (9, "a b", 8, "y", 7, None),
    ]
    docs = spark.createDataFrame(rows, schema)
    kept = exact_dedup.drop_exact_duplicates(docs, table_bytes=10)
    assert kept.columns == docs.columns
    # the longest of equal texts stays, even without an id
    assert sorted(r.row for r in kept.collect()) == [4, 6, 7, 8]
    twins = exact_dedup.drop_exact_duplicates(docs.where("row < 3"))
    assert twins.count() == 1
    assert exact_dedup.exact_duplicate_groups(docs.limit(0)).collect() == []
    assert exact_dedup.drop_exact_duplicates(docs.limit(0)).collect() == []


def test_content_table_compares_whole_contents():
    table = exact_dedup.ContentTable(10_000)
    assert table.first_row(1, 77, b"one") == 1
    assert table.first_row(2, 77, b"two") == 2  # the same hash, another content
    assert table.first_row(3, 77 + 1024, b"one") == 3
    assert table.first_row(4, 77, b"one") == 1
    assert table.first_row(5, 5, b"x" * 20_000) is None
    assert [table.first_row(i, i, b"%d" % i) for i in range(100, 130)] == list(range(100, 130))


# --- hard negatives ---------------------------------------------------------------------


def expected_negatives(rows, is_anchor, positives=5, negatives=10, band=(30, 90)):
    """``(anchor, positive, rank, negative, positive's score, negative's score)`` by scoring all pairs."""
    usable = {}
    for i, vector, label in sorted(rows, key=lambda r: repr(r)):
        if None not in (i, vector, label) and all(x is not None and np.isfinite(x) for x in vector):
            usable.setdefault(i, (np.floor(256 * np.array(vector, np.float64)).astype(int), label))
    for anchor, (query, label) in usable.items():
        if not is_anchor(anchor):
            continue
        scores = sorted((-int(v @ query), i) for i, (v, _) in usable.items() if len(v) == len(query))
        same = [(-s, i) for s, i in scores if i != anchor and usable[i][1] == label]
        other = [(-s, i) for s, i in scores if usable[i][1] != label]
        for best, positive in same[:positives]:
            near = [(s, i) for s, i in other if band[0] * best <= 100 * s <= band[1] * best]
            for rank, (s, i) in enumerate(near[:negatives], 1):
                yield anchor, positive, rank, i, best, s


@pytest.mark.parametrize("block_rows", [hard_negatives.BLOCK_ROWS, 23])
def test_hard_negatives(spark, block_rows):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=40).astype("f4").tolist(), int(rng.integers(3))) for i in range(200)]
    rows += [(300 + i, rows[i][1], (rows[i][2] + 1) % 3) for i in range(40)]  # equal scores
    rows += [rows[7], rows[8]]  # repeated rows
    rows += [(400, None, 1), (410, [None] * 40, 1), (420, [float("nan")] * 40, 1), (430, [float("inf")] * 40, 1)]
    rows += [(440, rows[0][1], None), (None, rows[0][1], 1), (450, [0.0] * 40, 2), (460, [1.0, 2.0], 1), (470, [1.0, 1.0], 1)]
    rows += [(480, [0.5, 1.0], 0), (490, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("block", F.lit("mine"))
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, block_rows=block_rows)
    assert {tuple(r) for r in found.collect()} == set(expected_negatives(rows, lambda i: i % 10 == 0))


def test_hard_negatives_of_nothing(spark):
    table = spark.createDataFrame([(1, [1.0], 1)], "vec_id long, embedding array<double>, label int")
    assert hard_negatives.hard_negatives(table, F.lit(True)).collect() == []
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).collect() == []


def test_windows_keep_every_row_that_counts():
    rng = np.random.default_rng(5)
    for size in (0, 1, 3, 500):
        columns, query = rng.integers(-99, 99, (70, size)), rng.integers(-99, 99, 70)
        ids, scores = rng.permutation(size), query @ columns
        windows = [(-(2**62), 2**62), (0, 50_000), (20_000, 30_000), (5, 4)]
        for (low, high), (best, its) in zip(windows, hard_negatives.best_in_windows(columns, ids, query, windows, 7), strict=True):
            right = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist(), strict=True) if low <= s <= high)[:7]
            assert list(zip((-its).tolist(), best.tolist(), strict=True)) == right


# --- conversation repairs ---------------------------------------------------------------


def every_repair(turns, most):
    """``(cost, letters, roles)`` of all edits that cost at most ``most`` and leave a sound conversation."""

    def go(at, roles, letters, cost):
        if cost > most:
            return
        body = roles[1:] if roles[:1] == "s" else roles
        if len(roles) and not ("ua" * len(body)).startswith(body):
            return
        if at == len(turns):
            if roles == "" or body and len(body) % 2 == 0:
                yield cost, letters, roles
        else:
            role, fault = turns[at]
            yield from go(at + 1, roles, letters + "D", cost + 2)
            if fault != "x":
                extra = 5 * (fault == "t")
                yield from go(at + 1, roles + role, letters + "K", cost + extra)
                for new in "ua":
                    yield from go(at + 1, roles + new, letters + "R", cost + extra + 1)
        for new in "ua":
            yield from go(at, roles + new, letters + "I", cost + 5)

    yield from go(0, "", "", 0)


def test_cheapest_edits_of_all_short_conversations():
    kinds = [r + f for r in "sua-" for f in "-tx"]
    talks = [t for n in range(3) for t in itertools.product(kinds, repeat=n)]
    chance = random.Random(1)
    talks += [tuple(chance.choice(kinds) for _ in range(n)) for n in (3, 4, 5, 6) for _ in range(60)]
    for turns in talks:
        cost, letters, roles = min(every_repair(turns, 2 * len(turns)))
        code = "".join(turns)
        assert conversation_repair.cheapest_edits(code) == (cost, letters), turns
        kept = [turns[line["source"]][0] if line["role"] is None else line["role"][0] for line in conversation_repair._lines(code, letters)]
        assert "".join(kept) == roles


def test_long_conversation_takes_no_longer_per_turn():
    assert conversation_repair.cheapest_edits("u-a-" * 30_000 + "u-") == (2, "K" * 59_998 + "KKD")


def test_repaired_conversations(spark):
    # turns made up for the test
    rows = [
        (1, None, "system", "Be kind."),
        (1, 3, "user", "Hello?"),
        (1, 4, "user", "Hello?"),
        (1, 7, "user", "Yes, hello."),
        (1, 8, "assistant", " \n"),
        (2, 1, None, None),
        (3, 1, "assistant", "I said so"),
        (4, 5, "user", "What is it?"),
        (4, 6, "assistant", "A test.  "),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("rows", F.lit(1))
    found = {r[0]: tuple(r)[1:] for r in conversation_repair.repair_conversations(turns).collect()}
    assert found[1][:7] == (2, 1, 1, 0, 2, 5, "KKDRD")
    assert [tuple(t) for t in found[1][7]] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Yes, hello.")]
    assert found[2] == (0, 1, 0, 0, 0, 2, "D", [])
    assert found[3] == (0, 0, 0, 1, 0, 2, "D", [])
    assert found[4][5:7] == (0, "KK")
    assert conversation_repair.repair_conversations(turns.limit(0)).collect() == []

    ids = spark.createDataFrame([(i,) for i in (1, 4, 4, 9, None)], "conv_id long")
    report = {r.conv_id: r for r in conversation_repair.repair_report(turns, ids).collect()}
    assert set(report) == {1, 4, 9, None}
    assert report[4].repaired_sha256 == hashlib.sha256(b"user:What is it?\nassistant:A test.  ").hexdigest()
    assert tuple(report[9])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
