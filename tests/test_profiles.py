"""Profiles of the raw tables agree with per-column counts computed in DuckDB."""

import pytest

from starmart.operators import profiling
from starmart.sources.tables import read_input
from tests.compare import duckdb_rows
from tests.conftest import data_root


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", ["arrival_records", "airport_codes", "city_demographics"])
def test_null_profile_and_sparse_columns(spark, dataset, table):
    data_dir = f"{data_root()}/{dataset}"
    df = read_input(spark, data_dir, table)
    got = profiling.null_profile(df).collect()
    assert [r.column_name for r in got] == df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    checks = ", ".join(
        f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if types[c] == 'double' else ''})" for c in df.columns
    )
    _, rows = duckdb_rows(data_dir, f"SELECT count(*), {checks} FROM {table}")
    n, *missing = rows[0]
    for r, m in zip(got, missing):
        assert r.data_type == types[r.column_name]
        assert r.missing_count == m
        assert r.missing_fraction == pytest.approx(m / n)
        assert r.missing_fraction_3 == round(m / n, 3) or abs(r.missing_fraction_3 - m / n) <= 0.0005
    sparse = {r.column_name for r in profiling.sparse_columns(df).collect()}
    assert sparse == {c for c, m in zip(df.columns, missing) if m / n > 0.8}
    kept = profiling.drop_sparse_columns(df)
    assert kept.columns == [c for c in df.columns if c not in sparse]


def test_arrival_records_sparse_columns(spark, sf001):
    sparse = [r.column_name for r in profiling.sparse_columns(read_input(spark, sf001, "arrival_records")).collect()]
    assert sorted(sparse) == ["entdepu", "insnum", "occup"]
