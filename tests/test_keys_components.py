"""Block numbering equals a global row number; components converge on long chains."""

from pyspark.sql import functions as F

from starmart.operators.components import components_from_attributes
from starmart.operators.keys import number_rows, surrogate_key
from starmart.sources.tables import read_input
from tests.compare import duckdb_rows


def test_number_rows_equals_global_row_number(spark, sf001):
    raw = read_input(spark, sf001, "arrival_records").where(F.col("cicid").isNotNull()).select("cicid", "landed_at")
    got = number_rows(raw, ["cicid", "landed_at"], F.floor(F.col("cicid") / 1000), "n").collect()
    numbers = sorted(r.n for r in got)
    assert numbers == list(range(1, len(got) + 1))
    _, expected = duckdb_rows(sf001, """SELECT cicid, landed_at, row_number() OVER (ORDER BY cicid, landed_at) AS n
                                      FROM arrival_records WHERE cicid IS NOT NULL""")
    by_key = {}
    for c, t, n in expected:
        by_key.setdefault((c, t.replace(tzinfo=None)), set()).add(n)
    for r in got:
        assert r.n in by_key[(r.cicid, r.landed_at)]


def test_surrogate_key_spreads_a_value_that_most_rows_share(spark):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 10 == 0, F.col("id") % 7).alias("state"), (F.col("id") * 7919 % 20_011).alias("city"), F.lit(1).alias("__n")
    )
    numbered = surrogate_key(rows.repartition(3), ["state", "city"], "key")
    assert numbered.columns == ["state", "city", "__n", "key"]
    found = [tuple(r) for r in numbered.select("state", "city", "key").orderBy("key").collect()]
    assert [r[2] for r in found] == list(range(1, 20_001))
    assert [r[:2] for r in found] == sorted([r[:2] for r in found], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert found == [tuple(r) for r in surrogate_key(rows.repartition(8), ["state", "city"], "key").select("state", "city", "key").orderBy("key").collect()]
    # nine tenths of the rows have no state, yet no task numbers most rows
    ordered = rows.repartitionByRange(8, "state", "city").groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in ordered) < 5_000
    assert surrogate_key(rows.limit(0), ["state"]).collect() == []


def test_components_on_a_long_chain(spark):
    # made-up records: record i shares a person number with record i + 1, so the
    # chain is one traveller whose diameter needs many rounds to collapse
    n = 64
    rows = [(float(i), f"p{i}", None) for i in range(n)] + [(float(i + 1), f"p{i}", None) for i in range(n - 1)]
    rows += [(1000.0 + i, None, 9e9 + i // 2) for i in range(10)]  # five pairs sharing an admission number
    members = spark.createDataFrame(rows, "cicid double, insnum string, admnum double")
    comp = {r.node: (r.component, r.component_size) for r in components_from_attributes(members, "cicid", ["insnum", "admnum"]).collect()}
    assert all(comp[float(i)] == (0.0, n) for i in range(n))
    for i in range(10):
        assert comp[1000.0 + i] == (1000.0 + 2 * (i // 2), 2)


def test_a_value_shared_by_most_records_makes_one_component(spark):
    from starmart.operators.components import components_from_attributes

    members = spark.range(3000).selectExpr("id as n", "if(id % 3 < 2, 'shared', concat('own', id)) as a", "id div 3000 as b")
    rows = components_from_attributes(members.withColumn("b", members["b"].cast("string")).drop("b"), "n", ["a"]).collect()
    assert {r.component_size for r in rows} == {2000, 1} and len(rows) == 3000
