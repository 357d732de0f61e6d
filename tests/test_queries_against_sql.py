"""Check that queries with reference SQL match DuckDB on sample, edge-case and empty tables."""

import pytest

from tests.comparing import assert_matches_sql, get_physical_plan, get_reference_sql
from tillstar.queries.catalog import QUERIES

REFERENCE_SQL = {name: get_reference_sql(query) for name, query in QUERIES.items()}


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if REFERENCE_SQL[name]])
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result, REFERENCE_SQL[name], data_dir)
    plan = get_physical_plan(result)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


@pytest.mark.parametrize("name", [name for name in QUERIES if not REFERENCE_SQL[name]])
def test_query_without_sql_runs_on_empty_tables(spark, empty_dir, name):
    expected_row_counts = {"source_fallback": 3, "executive_findings": 4}
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_row_counts.get(
        name, 0
    )


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
