"""Each query equals its reference SQL run by DuckDB over the same tables (rows compared as multisets)."""

import os

import pytest

from strata import testing
from strata.schemas import RAW_TABLES

from .query_sql import QUERIES

TABLES = RAW_TABLES + ["extract_lines"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, folder, name):
    fn, sql = QUERIES[name]
    df = fn(spark, folder)
    got = testing.rows_of_spark(df)
    cols, want = testing.rows_of_duckdb(sql, folder, TABLES)
    assert df.columns == cols
    extra, missing = testing.multiset_diff(got, want)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
