"""Tests that every query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from tests.helpers import assert_matches_sql
from vialflow.catalog import get_all_queries, get_reference_sql

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in get_all_queries().items()
    if get_reference_sql(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_typical_data(spark, medium_dir, query):
    assert_matches_sql(query(spark, medium_dir), get_reference_sql(query), medium_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_case_data_without_broadcasts(
    spark, awkward_dir, query
):
    assert_matches_sql(query(spark, awkward_dir), get_reference_sql(query), awkward_dir)
