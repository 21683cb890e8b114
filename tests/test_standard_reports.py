"""Test each standard report against its reference SQL query, where one exists."""

import inspect

import pytest

from adtally.plans.catalog import discover_plans
from tests.support.compare import assert_matches_sql, get_physical_plan

REPORTS = discover_plans()
SQL = {
    name: sql
    for name, plan in REPORTS.items()
    if (sql := getattr(inspect.getmodule(plan), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_realistic_data(spark, warehouse, name):
    assert assert_matches_sql(REPORTS[name](spark, warehouse), warehouse, SQL[name]) > 0


@pytest.mark.parametrize("name", SQL)
def test_large_input_plans_match_sql_on_edge_cases(
    spark, awkward_warehouse, as_if_huge, configure, name
):
    configure({"spark.sql.session.timeZone": "America/Sao_Paulo"})
    report_df = REPORTS[name](spark, awkward_warehouse)
    assert assert_matches_sql(report_df, awkward_warehouse, SQL[name]) > 0
    for expensive_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert expensive_operator not in get_physical_plan(report_df)


@pytest.mark.parametrize("name", REPORTS)
def test_handles_empty_input(spark, empty_warehouse, name):
    report_df = REPORTS[name](spark, empty_warehouse)
    if name in SQL:
        assert_matches_sql(report_df, empty_warehouse, SQL[name])
    else:
        assert report_df.isEmpty()
