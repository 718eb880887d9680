"""Lake jobs: reruns, refreshes and resumes give exactly one copy of every row."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.plans import lake, model, reports
from starmart.session import run_dir
from starmart.sources.tables import read_input
from tests.compare import duckdb_rows, normalise
from starmart.plans.model import IMMIGRATION_FACT_SQL


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return read_input(spark, sf001, "arrival_records")


def _files(root):
    out = {}
    for d, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(d, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


def _fact_rows_with_file(data_dir, where=""):
    _, rows = duckdb_rows(data_dir, f"""
        SELECT * FROM (SELECT {IMMIGRATION_FACT_SQL.split('SELECT ', 1)[1].split(' FROM arrival_records')[0]}, source_file
        FROM arrival_records WHERE {IMMIGRATION_FACT_SQL.split(' WHERE ', 1)[1]}) {where}""")
    return normalise(rows)


def test_incremental_append_resumes_without_loss_or_doubling(spark, raw, sf001):
    root = run_dir(spark, "deliveries")
    files = [r.source_file for r in raw.groupBy("source_file").agg(F.min("landed_at").alias("t")).orderBy("t").collect()]
    # a run stopped after three files, one of them written but not yet recorded
    for name in files[:3]:
        lake.load_delivery_file(raw, root, name)
    lake.delivery_rows(raw.where(F.col("source_file") == files[3])).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("delivery_month", "source_file").parquet(root)
    out = lake.incremental_fact_append(raw, root)
    assert normalise([tuple(r) for r in out.collect()]) == _fact_rows_with_file(sf001)
    again = lake.incremental_fact_append(raw, root)
    assert again.count() == out.count()


def test_refresh_month_is_idempotent_and_local(spark, raw, sf001):
    root = run_dir(spark, "deliveries")
    corrected = "arrivals_2016_07_r2.sas7bdat"
    lake.incremental_fact_append(raw.where(F.col("source_file") != corrected), root)
    before = _files(root.replace("file:", ""))
    first = [tuple(r) for r in lake.refresh_month(raw, root, "2016-07", corrected).collect()]
    after = _files(root.replace("file:", ""))
    changed = {p for p in set(before) | set(after) if before.get(p) != after.get(p)}
    assert changed and all("delivery_month=2016-07" in p for p in changed)
    second = [tuple(r) for r in lake.refresh_month(raw, root, "2016-07", corrected).collect()]
    assert normalise(first) == normalise(second)
    expected = _fact_rows_with_file(sf001, "WHERE source_file <> 'arrivals_2016_07.sas7bdat'")
    assert normalise(first) == expected


def test_merge_is_an_idempotent_upsert(spark, raw, sf001):
    root = run_dir(spark, "merged")
    july = raw.where(F.col("source_file") == "arrivals_2016_07.sas7bdat")
    lake.merge_records(july, root)
    lake.merge_records(raw, root)
    once = Counter(tuple(r) for r in lake.merged_fact(spark, root).collect())
    lake.merge_records(raw.where(F.col("source_file") == "arrivals_2016_07_r2.sas7bdat"), root)
    twice = Counter(tuple(r) for r in lake.merged_fact(spark, root).collect())
    assert once == twice
    _, n = duckdb_rows(sf001, "SELECT count(DISTINCT cicid) FROM arrival_records")
    assert sum(once.values()) == n[0][0]
    # every record holds its latest landed version
    latest = {r.record_id: r.source_file for r in lake.merged_fact(spark, root).collect()}
    _, rows = duckdb_rows(sf001, """SELECT CAST(trunc(cicid) AS BIGINT), arg_max(source_file, landed_at)
                                    FROM arrival_records WHERE cicid IS NOT NULL GROUP BY cicid""")
    assert latest == dict(rows)


def test_merge_rewrites_only_ranges_with_newer_records(spark, raw):
    root = run_dir(spark, "merged")
    lake.merge_records(raw, root, ids_per_part=2000)
    before = _files(root.removeprefix("file:"))
    assert lake.merge_records(raw, root).count() == raw.where("cicid is not null").select("cicid").distinct().count()
    assert _files(root.removeprefix("file:")) == before

    # made up for the test: one record is corrected and one with a new id arrives
    late = raw.where("cicid is not null").orderBy("cicid").limit(1).cache()
    late = late.withColumn("landed_at", F.lit("2030-01-01 00:00:00").cast("timestamp"))
    new = late.withColumn("cicid", F.lit(9e9))
    merged = lake.merge_records(late.unionByName(new), root)
    added = {p for p in _files(root.removeprefix("file:")) if p not in before}
    assert {p.split("lake_part=")[1].split("/")[0] for p in added} == {"0", "4500000"}
    assert {r.record_id for r in merged.where("landed_at > '2029-01-01'").collect()} == {late.first().cicid, 9_000_000_000}
    assert {p: t for p, t in _files(root.removeprefix("file:")).items() if p in before} == before


def test_delivery_calendar_follows_refreshes(spark, raw):
    root, corrected = run_dir(spark, "deliveries"), "arrivals_2016_07_r2.sas7bdat"
    lake.load_delivery_files(raw.where(F.col("source_file") != corrected), root)

    def check():
        kept = Counter(tuple(r) for r in lake.delivery_calendar(spark, root).collect())
        assert kept == Counter(tuple(r) for r in model.calendar_dim(lake.read_delivery_store(spark, root)).collect())
        return kept

    before, counted = check(), _files(f"{root}/_dates".removeprefix("file:"))
    # made up for the test: the correction moves an arrival to a date that no other record has
    moved = raw.where(F.col("source_file") == corrected).withColumn("arrdate", F.when(F.col("arrdate") % 50 == 0, 30000.0).otherwise(F.col("arrdate")))
    lake.refresh_month(moved, root, "2016-07", corrected)
    after, recounted = check(), _files(f"{root}/_dates".removeprefix("file:"))
    assert {r[4] for r in after} - {r[4] for r in before} == {2042}
    changed = {p for p, t in recounted.items() if counted.get(p) != t}
    assert changed and all(f"source_file={corrected}" in p for p in changed)
    # loading a delivery again counts it anew
    lake.load_delivery_file(raw, root, corrected)
    assert check() == Counter(tuple(r) for r in model.calendar_dim(lake.read_delivery_store(spark, root)).collect()) != after


def test_partition_read_prunes_files(spark, raw):
    root = run_dir(spark, "lake")
    lake.load_immigration(raw, root)
    df = lake.read_fact_partition(spark, root, 1)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(visa_category" in plan and "= 1)" in plan
    assert {r.visa_category for r in df.select("visa_category").distinct().collect()} == {1}


def test_calendar_from_written_fact(spark, raw, sf001):
    root = run_dir(spark, "lake")
    lake.load_immigration(raw, root)
    cal = lake.read_table(spark, lake.table_path(root, "calendar_dim"), lake.LAKE_TABLES["calendar_dim"][0])
    ids = [r.calendar_id for r in cal.select("calendar_id").collect()]
    assert None not in ids and len(set(ids)) == len(ids)
    got = [tuple(r) for r in cal.drop("calendar_id").collect()]
    _, expected = duckdb_rows(sf001, f"""
        WITH f AS ({IMMIGRATION_FACT_SQL}),
        d AS (SELECT DISTINCT arrival_date AS c FROM f UNION ALL SELECT DISTINCT departure_date FROM f)
        SELECT c, day(c), weekofyear(c), month(c), year(c), dayofweek(c) + 1 FROM d""")
    assert normalise(got) == normalise(expected)


def test_reports_from_written_current_fact_equal_reports_from_raw(spark, raw):
    from starmart.plans import reports

    root = run_dir(spark, "lake")
    current = lake.write_current_fact(raw, root)
    for report in (reports.top_ports_per_month, reports.open_stays_by_month, reports.arrivals_rollup,
                   reports.busiest_flights, reports.month_over_month_by_country):
        a = normalise([tuple(r) for r in report(raw).collect()])
        b = normalise([tuple(r) for r in report(current).collect()])
        assert a == b, report.__name__


def test_refresh_with_a_wrong_file_changes_nothing(spark, raw):
    root = run_dir(spark, "deliveries")
    lake.load_delivery_files(raw.where(F.col("source_file") != "arrivals_2016_07_r2.sas7bdat"), root)
    before = normalise([tuple(r) for r in lake.read_delivery_store(spark, root).collect()])
    for name in ("absent.sas7bdat", "arrivals_2016_08.sas7bdat"):
        with pytest.raises(ValueError):
            lake.refresh_month(raw, root, "2016-07", name)
        assert normalise([tuple(r) for r in lake.read_delivery_store(spark, root).collect()]) == before


def test_a_refresh_that_stops_half_way_keeps_the_old_month(spark, raw, monkeypatch):
    root, corrected = run_dir(spark, "deliveries"), "arrivals_2016_07_r2.sas7bdat"
    lake.load_delivery_files(raw.where(F.col("source_file") != corrected), root)
    before = lake.read_delivery_store(spark, root).count()
    write = lake.write_marker

    def stop(root, folder, name, value=""):
        if folder == "_refreshed":
            raise RuntimeError("stopped")
        write(root, folder, name, value)

    monkeypatch.setattr(lake, "write_marker", stop)
    with pytest.raises(RuntimeError):
        lake.refresh_month(raw, root, "2016-07", corrected)
    assert lake.read_delivery_store(spark, root).count() == before
    monkeypatch.undo()
    files = lake.refresh_month(raw, root, "2016-07", corrected).select("source_file").distinct()
    assert "arrivals_2016_07.sas7bdat" not in {r[0] for r in files.collect()}


def test_only_valid_records_reach_the_fact(spark, raw):
    root = run_dir(spark, "checked")
    quarantined = lake.quarantine_records(raw, root)
    fact = spark.read.parquet(lake.table_path(root, "immigration_fact"))
    valid = raw.where(F.size(reports.validation_reasons()) == 0)
    assert 0 < quarantined.count() == raw.count() - valid.count()
    assert Counter(r.record_id for r in fact.select("record_id").collect()) == Counter(
        r.record_id for r in model.immigration_fact(valid).select("record_id").collect()
    )


def test_the_masked_fact_has_no_raw_number(spark, raw):
    root = run_dir(spark, "masked")
    fact = model.immigration_fact(raw)
    lake.publish_masked_fact(fact, root, "made up for the test")
    written = spark.read.parquet(lake.table_path(root, "immigration_fact_masked"))
    assert "admission_number" not in written.columns and "admission_token" in written.columns
    numbers = {str(r[0]) for r in fact.select("admission_number").where("admission_number is not null").collect()}
    tokens = {r[0] for r in written.select("admission_token").where("admission_token is not null").collect()}
    assert len(tokens) == len(numbers) and not any(number in token for number in list(numbers)[:200] for token in list(tokens)[:200])
