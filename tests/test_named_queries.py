"""Test named queries against their reference SQL and on empty input tables."""

import pytest

from bayledger.plans.catalogue import load_duckdb_sql, get_named_queries
from tests.comparison import assert_same_rows, run_sql

QUERIES = get_named_queries()
SQL = load_duckdb_sql()


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_sample_tables(spark, data_dir, name):
    assert_same_rows(QUERIES[name](spark, data_dir), run_sql(data_dir, SQL[name]))


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    expected = run_sql(awkward_dir, SQL[name])
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_all_queries_have_docstrings():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
