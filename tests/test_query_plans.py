"""Tests for the physical plan properties that query scalability depends on."""

import re

import pytest

from storefront.registry import discover_queries

QUERIES = discover_queries()
REPORTS = [name for name, query in QUERIES.items() if ".operators." in query.__module__]


@pytest.fixture
def plan_of(spark, small_dir, as_if_large, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cartesian_products_nested_loop_joins_and_python_udfs(
    plan_of, name
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan_of(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "funnel",
        "cart_abandonment",
        "funnel_by_device",
        "ordered_funnel",
        "stickiness",
        "rolling_active_users",
        "cohort_retention_wide",
        "cohort_retention_long",
        "buyer_segments",
        "new_vs_returning_buyers",
        "stage_transitions",
    ],
)
def test_plan_has_single_scan_and_no_expand_for_distinct_counts(plan_of, name):
    plan = plan_of(name)
    assert plan.count("ReadSchema") == 1
    assert "Expand" not in plan


def test_funnel_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("funnel")
    assert "ReadSchema: struct<user_id:string,event_type:string>" in plan
    assert re.search(r"PushedFilters: .*In\(event_type", plan)
