"""Column functions and cleaning operators on small rows built here, odd values included."""

import datetime as dt
import math

import pytest

from starmart.functions import date_parts, sas_days_to_date, strip_region_prefix, whole_number
from starmart.operators import cleaning, profiling

D = dt.date

# day number -> (date, day, ISO week, month, year, weekday with Sunday = 1)
DATE_CASES = [
    (20545.0, (D(2016, 4, 1), 1, 13, 4, 2016, 6)),
    (20545.9, (D(2016, 4, 1), 1, 13, 4, 2016, 6)),
    (20575.0, (D(2016, 5, 1), 1, 17, 5, 2016, 1)),
    (20454.0, (D(2016, 1, 1), 1, 53, 1, 2016, 6)),
    (0.5, (D(1960, 1, 1), 1, 53, 1, 1960, 6)),
    (-1.0, (D(1959, 12, 31), 31, 53, 12, 1959, 5)),
    (0.0, (None,) * 6),
    (math.nan, (None,) * 6),
    (None, (None,) * 6),
]


def test_day_numbers_and_date_parts(spark):
    df = spark.createDataFrame([(x,) for x, _ in DATE_CASES], "x double").withColumn("d", sas_days_to_date("x"))
    parts = date_parts("d")
    rows = df.select("d", *[parts[k] for k in ["arrival_day", "arrival_week", "arrival_month", "arrival_year", "arrival_weekday"]]).collect()
    assert [tuple(r) for r in rows] == [exp for _, exp in DATE_CASES]


def test_whole_numbers(spark):
    df = spark.createDataFrame([(-1.9,), (math.nan,), (55000000001.0,)], "x double")
    rows = df.select(whole_number("x", "int").alias("i"), whole_number("x", "bigint").alias("b")).collect()
    assert [(r.i, r.b) for r in rows] == [(-1, -1), (None, None), (None, 55000000001)]
    text = spark.createDataFrame([(" 7 ",), ("x",), ("1.5",)], "s string").select(whole_number("s", "int").alias("i"))
    assert [r.i for r in text.collect()] == [7, None, None]


def test_region_prefix_removed_everywhere(spark):
    df = spark.createDataFrame([("US-CA",), ("US-US-X",), ("US-U-A",)], "r string")
    assert [r[0] for r in df.select(strip_region_prefix("r")).collect()] == ["CA", "X", "U-A"]


def test_drop_empty_rows_treats_nan_as_missing(spark):
    df = spark.createDataFrame([(None, None), (math.nan, None), (None, ""), (1.0, None)], "a double, b string")
    rows = cleaning.drop_empty_rows(df).collect()
    assert [(r.a, r.b) for r in rows] == [(None, ""), (1.0, None)]


def test_clean_table_drops_columns_first(spark):
    df = spark.createDataFrame([(None, "only in dropped"), (1.0, None)], "a double, gone string")
    obs = []
    out = cleaning.clean_table(df, ["gone"], "t", obs)
    assert [tuple(r) for r in out.collect()] == [(1.0,)]
    logged = cleaning.log_cleaning(obs)
    assert logged == [("t", 2, 2, 1, 1)]


def test_sparse_boundary(spark):
    rows = [(None if i < 8 else 1.0, None if i < 9 else "x") for i in range(10)]
    df = spark.createDataFrame(rows, "eight double, nine string")
    assert [r.column_name for r in profiling.sparse_columns(df).collect()] == ["nine"]
    kept = profiling.drop_sparse_columns(df, keep=["nine"])
    assert kept.columns == ["eight", "nine"]


def test_null_profile_rounds_half_even(spark):
    df = spark.createDataFrame([(None if i == 0 else "v",) for i in range(16)], "c string")
    r = profiling.null_profile(df).collect()[0]
    assert (r.missing_count, r.missing_fraction, r.missing_fraction_3) == (1, 0.0625, 0.062)
    empty = profiling.null_profile(df.limit(0)).collect()[0]
    assert empty.missing_fraction is None


def test_drop_sparse_rows(spark):
    df = spark.createDataFrame([(None, None, None, None, 1.0), (None, None, None, None, None), (1.0, None, None, None, None)],
                               "a double, b double, c double, d double, e double")
    # 4 of 5 missing is 0.8, not above it; 5 of 5 is
    assert cleaning.drop_sparse_rows(df).count() == 2


def test_mask_tokens(spark):
    from starmart.operators.masking import mask_columns

    df = spark.createDataFrame([(1, 55000000001), (2, 55000000001), (3, 55000000002), (4, None)], "id int, n bigint")
    # both secrets are made up for the test
    out = mask_columns(df, {"n": "token"}, "made-up-secret-for-the-test").collect()
    tokens = [r.token for r in out]
    assert tokens[0] == tokens[1] != tokens[2] and tokens[3] is None
    assert all("55000000001" not in (t or "") for t in tokens)
    other = mask_columns(df, {"n": "token"}, "another-made-up-secret").collect()
    assert other[0].token != tokens[0]


def test_small_operators(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "b")], "a int, b string")
    assert sorted(cleaning.distinct_values(df, "b").collect(), key=str) == sorted([(None,), ("b",)], key=str)
    assert cleaning.rename_columns(df, {"a": "x", "zz": "y"}).columns == ["x", "b"]
    assert cleaning.union_all(df, df.select("a", "b")).count() == 6


def test_recommended_settings_scale_with_input():
    from starmart.session import recommended_settings

    small = recommended_settings(10 << 20, 8)
    big = recommended_settings(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
