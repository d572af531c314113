"""Tests that queries match their reference SQL and return no rows on empty tables."""

import pytest

from rookery.queries import discover_queries
from rookery.statements import statement, list_statement_names
from tests.support import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & list_statement_names())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, small_data, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, small_data), small_data, statement(name)
        )
        > 0
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.usefixtures("cluster_like")
def test_query_matches_reference_sql_on_edge_cases(spark, awkward_data, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, awkward_data), awkward_data, statement(name)
        )
        > 0
    )


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_returns_no_rows_on_empty_tables(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []
