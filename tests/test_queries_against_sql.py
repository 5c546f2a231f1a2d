"""Tests that every query with DuckDB reference SQL returns the same rows as that reference."""

import pytest

from firmograph.queries import statements
from firmograph.queries.catalog import all_queries
from tests.comparing import SqlTables, assert_same_rows

QUERIES_WITH_REFERENCE_SQL = [
    pytest.param(query, name, id=name)
    for name, query in all_queries().items()
    if statements.exists(name)
]


@pytest.mark.parametrize(
    "result, name", QUERIES_WITH_REFERENCE_SQL, indirect=["result"]
)
def test_query_matches_reference_sql(result, sql, name):
    expected = sql.table(name)
    assert expected.num_rows > 0
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)


def test_full_sql_depends_only_on_source_tables(tables, sql):
    result = SqlTables(tables).connection.sql(statements.build_full_sql("company_tags"))
    assert_same_rows(result.to_arrow_table(), sql.table("company_tags"))
