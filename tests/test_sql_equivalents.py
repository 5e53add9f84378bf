"""Compare every query that has a SQL equivalent with DuckDB, using the shop's tables plus edge-case rows."""

from importlib import import_module

import pytest

from tests.comparing import assert_matches_sql
from tests.odd_rows import add_edge_case_rows
from tillstar.cli import named_queries

CASES = [
    pytest.param(query, sql, id=name)
    for name, query in named_queries().items()
    if (sql := getattr(import_module("..sql", query.__module__), name.upper(), None))
]


@pytest.fixture(scope="module")
def odd_dir(tiny_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("tables")
    add_edge_case_rows(tiny_dir, output_dir, seed=1)
    return str(output_dir)


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_sql_reference(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
