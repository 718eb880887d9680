"""Streaming jobs stopped and restarted part way give the same final tables as one run."""

import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.plans.model import IMMIGRATION_FACT_SQL, immigration_fact
from starmart.schemas import FACT_SCHEMA
from starmart.session import run_dir
from starmart.sources.tables import read_input
from starmart.streaming import capture
from tests.compare import diff, duckdb_rows, same


def _land(raw, landing, lo, hi, pieces):
    step = (hi - lo) / pieces
    for i in range(pieces):
        a, b = lo + step * i, lo + step * (i + 1)
        cond = (F.col("landed_at") >= F.lit(a)) & ((F.col("landed_at") < F.lit(b)) if i < pieces - 1 else F.lit(True))
        raw.where(cond).coalesce(1).write.mode("append").parquet(landing)


@pytest.fixture(scope="module")
def staged(spark, sf001):
    """Landing area filled in two phases, with a restart of every job in between."""
    raw = read_input(spark, sf001, "arrival_records")
    b = raw.agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first()
    cut = b.lo + (b.hi - b.lo) / 2
    root = run_dir(spark, "stream-test")
    landing = f"{root}/landing"
    first = raw.where(F.col("landed_at") < F.lit(cut))
    second = raw.where(F.col("landed_at") >= F.lit(cut))
    return spark, landing, root, first, second, cut, b


def _run_twice(staged, start_job):
    spark, landing, root, first, second, cut, b = staged
    _land(first, f"{landing}-{start_job.__name__}", b.lo, cut, 3)
    start_job(capture.capture_stream(spark, f"{landing}-{start_job.__name__}", 2))
    _land(second, f"{landing}-{start_job.__name__}", cut, b.hi, 3)
    start_job(capture.capture_stream(spark, f"{landing}-{start_job.__name__}", 2))


def test_fact_stream_restarts_exactly_once(staged, sf001):
    spark, landing, root, *_ = staged
    out, chk = f"{root}/fact", f"{root}/fact-chk"

    def fact_job(stream):
        capture.stream_arrivals_to_fact(stream, out, chk)

    _run_twice(staged, fact_job)
    got = [tuple(r) for r in capture.read_streamed_fact(spark, out).collect()]
    _, expected = duckdb_rows(sf001, IMMIGRATION_FACT_SQL)
    assert same(got, expected), diff(got, expected)


def test_daily_counts_restart_without_double_counting(staged, sf001):
    spark, landing, root, *_ = staged
    out, chk = f"{root}/counts", f"{root}/counts-chk"

    def counts_job(stream):
        capture.stream_daily_port_counts(stream, out, chk)

    _run_twice(staged, counts_job)
    got = [tuple(r) for r in capture.read_daily_port_counts(spark, out).collect()]
    _, expected = duckdb_rows(sf001, f"SELECT port_of_entry, arrival_date, count(*) FROM ({IMMIGRATION_FACT_SQL}) GROUP BY ALL")
    assert same(got, expected), diff(got, expected)


def test_dedupe_keeps_first_landed_across_restart(staged, sf001):
    spark, landing, root, *_ = staged
    out, chk = f"{root}/dedupe", f"{root}/dedupe-chk"

    runs = []

    def dedupe_job(stream):
        runs.append(capture.stream_dedupe_records(stream, out, chk))

    _run_twice(staged, dedupe_job)
    got = [tuple(r) for r in capture.read_deduped_records(spark, out).collect()]
    _, expected = duckdb_rows(sf001, """SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY landed_at) AS __rn
                                      FROM arrival_records WHERE cicid IS NOT NULL) WHERE __rn = 1""")
    assert same(got, expected), diff(got, expected)

    # every batch adds its own new ids to the state, and the second run goes on with the state of the first
    batches = [p["stateOperators"][0] for run in runs for p in run.recentProgress if p["numInputRows"]]
    assert sum(b["numRowsUpdated"] for b in batches) == batches[-1]["numRowsTotal"] == len(expected)
    assert all(b["numRowsUpdated"] < len(expected) / 2 for b in batches)
    assert any("rocksdb" in name.lower() for name in batches[-1]["customMetrics"])


def test_late_and_on_time_records_part(staged, sf001):
    spark, landing, root, first, second, *_ = staged
    late_dir, fact_dir = f"{root}/late", f"{root}/on-time"

    def late_job(stream):
        capture.stream_late_records(stream, late_dir, fact_dir, f"{root}/late-chk")

    _run_twice(staged, late_job)
    late, on_time = capture.late_rows(first.unionByName(second))
    assert capture.read_batches(spark, late_dir, capture.LATE_SCHEMA).count() == late.count() > 0
    found = [tuple(r) for r in capture.read_batches(spark, fact_dir, FACT_SCHEMA).collect()]
    expected = [tuple(r) for r in immigration_fact(on_time).collect()]
    assert same(found, expected), diff(found, expected)


def test_late_records_are_routed_without_caching_the_batch(spark, sf001, tmp_path, monkeypatch):
    raw = read_input(spark, sf001, "arrival_records").limit(500)
    raw.write.parquet(f"{tmp_path}/landing")
    cached = []
    monkeypatch.setattr(type(raw), "persist", lambda df, *level: cached.append(df) or df)
    stream = capture.capture_stream(spark, f"{tmp_path}/landing")
    capture.stream_late_records(stream, f"{tmp_path}/late", f"{tmp_path}/fact", f"{tmp_path}/checkpoint")
    late = capture.read_batches(spark, f"{tmp_path}/late", capture.LATE_SCHEMA).count()
    assert late + capture.read_batches(spark, f"{tmp_path}/fact", FACT_SCHEMA).count() == 500
    assert not cached


def test_work_of_the_first_landed_rows_grows_with_the_rows(monkeypatch):
    start = datetime.datetime(2016, 1, 1)
    # made-up records: every id lands twice, the second time a day earlier
    ids = np.tile(np.arange(200_000, dtype=float), 2)
    times = pa.array(np.repeat(np.array([start, start - datetime.timedelta(days=1)], "datetime64[us]"), 200_000))
    rows = pa.table({"cicid": ids, "landed_at": times})
    ordered, lexsort = [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: ordered.append(len(keys[0])) or lexsort(keys))
    found = pa.Table.from_batches(list(capture._first_landed(iter(rows.to_batches(max_chunksize=5_000)))))
    assert sorted(found["cicid"].to_pylist()) == list(range(200_000))
    assert set(found["landed_at"].to_pylist()) == {start - datetime.timedelta(days=1)}
    assert sum(ordered) < 4 * len(rows)
