"""Tests that every query with a reference SQL statement matches its result in DuckDB."""

from importlib import import_module

import pytest

from formcast.cli import all_queries
from tests.comparing import assert_same_table, run_sql

QUERY_SQL_CASES = [
    pytest.param(query, statement, id=name)
    for name, query in all_queries().items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
]


@pytest.mark.parametrize("tables", ["awkward_tables", "empty_tables", "season_tables"])
@pytest.mark.parametrize(("query", "statement"), QUERY_SQL_CASES)
def test_query_matches_reference_sql(spark, request, query, statement, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_same_table(query(spark, tables_dir), run_sql(tables_dir, statement))
