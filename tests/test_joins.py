"""Join helpers: NULL keys match each other, and keys are required."""

import pytest

from starmart.operators.joins import null_safe_join, unique_lookup


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2), ("b", 3)], "k string, x int")
    right = spark.createDataFrame([(None, 10), ("a", 20)], "k string, y int")
    rows = sorted((r.k or "", r.x, r.y) for r in null_safe_join(left, right, ["k"], "left").collect())
    assert rows == [("", 1, 10), ("a", 2, 20), ("b", 3, None)]
    assert null_safe_join(left, right, ["k"]).columns == ["k", "x", "y"]


def test_a_join_without_keys_is_refused(spark):
    one = spark.createDataFrame([(1,)], "k int")
    with pytest.raises(ValueError):
        null_safe_join(one, one, [])


def test_unique_lookup_one_row_per_key(spark):
    dim = spark.createDataFrame([(1, "b"), (1, "a"), (None, "z"), (2, "c")], "k int, v string")
    assert sorted(tuple(r) for r in unique_lookup(dim, "k", "v").collect()) == [(1, "a"), (2, "c")]
