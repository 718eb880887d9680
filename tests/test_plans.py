"""Plan shape: reports stay in the JVM, lookups are broadcast, filters reach the scan."""

import pytest
from pyspark.sql import functions as F

from starmart.jobs import queries
from starmart.llm import simhash
from starmart.operators.components import connected_components

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "monthly_arrivals", "arrivals_by_port_month", "top_ports_per_month", "stay_length_by_visa", "busiest_flights",
    "immigration_fact", "star_join", "source_file_reconciliation", "calendar_gap_fill", "validate_arrival_records",
])
def test_no_python_in_report_plans(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_star_join_broadcasts_lookups(spark, sf001):
    plan = _plan(queries.star_join(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" not in plan


def test_reports_read_only_needed_columns(spark, sf001):
    plan = _plan(queries.arrivals_by_port_month(spark, sf001))
    scan = [line for line in plan.splitlines() if "arrival_records" in line and "ReadSchema" in line]
    assert scan and "i94visa" not in scan[0] and "i94port" in scan[0]


def test_current_records_filter_pushed_to_scan(spark, sf001):
    plan = _plan(queries.open_stays_by_month(spark, sf001))
    assert "PushedFilters: [IsNotNull(cicid)]" in plan


def test_flagship_report_combines_map_side_and_scans_once(spark, sf001):
    plan = _plan(queries.monthly_arrivals(spark, sf001))
    assert plan.count("FileScan parquet") >= 1
    assert sum(1 for line in plan.splitlines() if "FileScan parquet" in line and "arrival_records" in line) == 1
    assert "WindowGroupLimit" in plan and "partial_count" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_referential_integrity_scans_the_fact_once(spark, sf001):
    plan = _plan(queries.referential_integrity_report(spark, sf001))
    assert sum(1 for line in plan.splitlines() if "FileScan parquet" in line and "arrival_records" in line) == 1


def _finished_plan(df) -> str:
    """The plan as adaptive execution left it."""
    df.collect()
    return _plan(df)


def test_growing_tables_are_not_broadcast_to_find_groups(spark):
    numbers = spark.range(50)
    edges = numbers.select(F.col("id").alias("src"), (F.col("id") % 5).alias("dst"))
    assert "Broadcast" not in _finished_plan(connected_components(numbers.withColumnRenamed("id", "node"), edges))
    docs = numbers.select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("some words of text"), F.col("id") % 9).alias("text"))
    assert "Broadcast" not in _finished_plan(simhash.near_duplicate_groups(docs))


def test_growing_tables_are_not_broadcast_to_keep_one_of_a_group(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("some words of text"), F.col("id") % 9).alias("text"))
    assert "Broadcast" not in _finished_plan(simhash.keep_one_per_group(docs))
