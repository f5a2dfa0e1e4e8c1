"""Tests that each query with a SQL equivalent returns the same rows as its reference SQL in DuckDB."""

import pytest

from tests.comparing import assert_matches_sql
from tickloom.queries.catalog import QUERIES, get_sql


@pytest.mark.parametrize("name", [name for name in QUERIES if get_sql(name)])
def test_query_matches_reference_sql(spark, any_archive, name):
    assert_matches_sql(QUERIES[name](spark, any_archive), any_archive, get_sql(name))
