"""Check that each query with reference SQL matches the result of running that SQL in DuckDB."""

import inspect

import pytest

from tallyreel.cli import get_query_registry
from tests.support import assert_matches_sql, get_executed_plan, session_settings


def get_reference_sql(query) -> str | None:
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


QUERIES_WITH_SQL = [
    query for query in get_query_registry().values() if get_reference_sql(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), get_reference_sql(query), sample_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_edge_case_tables_with_large_scale_settings(spark, odd_dir, large_scale, query):
    # The edge-case events span the start of daylight saving time in this time zone.
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        result_df = query(spark, odd_dir)
        assert_matches_sql(result_df, get_reference_sql(query), odd_dir)
        plan = get_executed_plan(result_df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), get_reference_sql(query), empty_dir)
