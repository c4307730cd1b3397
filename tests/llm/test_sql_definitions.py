"""Test that corpus queries with a SQL definition match DuckDB's results."""

import pytest

from tallyhouse.definitions import load_sql_definition
from tallyhouse.llm.queries import near_duplicate_groups, url_verdicts
from tests.comparison import assert_tables_equal, run_sql


@pytest.mark.parametrize(
    "query", [url_verdicts, near_duplicate_groups], ids=lambda query: query.__name__
)
def test_query_matches_sql_definition(spark, small, query):
    assert_tables_equal(query(spark, small), run_sql(load_sql_definition(query), small))
