"""Tests that compare catalog queries with reference SQL on typical, edge-case and empty tables."""

import pytest

from dqstream.plans import catalog, sql
from tests.support import assert_same_rows, expected_table, physical_plan, side_by_side

QUERIES = catalog.get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if sql.has_statement(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def outcome(request, spark, medium_dir, odd_dir, empty_dir):
    data_dirs = {"usual": medium_dir, "odd": odd_dir, "empty": empty_dir}

    def run_query(name, tables):
        result_df = QUERIES[name](spark, data_dirs[tables])
        expected = (
            expected_table(data_dirs[tables], name)
            if name in QUERIES_WITH_SQL
            else None
        )
        return result_df.toArrow(), expected, physical_plan(result_df)

    with side_by_side(request, run_query) as get_result:
        yield get_result


@pytest.mark.parametrize("tables", ["usual", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(outcome, name, tables):
    actual, expected, plan = outcome(name, tables)
    assert_same_rows(actual, expected)
    assert expected.num_rows > 0 or tables == "empty"
    for expensive_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
    ):
        assert expensive_operator not in plan


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
