"""Test every query expressible in SQL against its DuckDB reference query."""

import pytest

from tests.compare import QUERIES, assert_matches_sql, parametrize_data_dirs, sql_checks

CHECKS = sql_checks()


@parametrize_data_dirs
@pytest.mark.parametrize("name", CHECKS)
def test_query_matches_reference_sql(spark, name, folder):
    assert_matches_sql(QUERIES[name].run(spark, folder), CHECKS[name], folder)
