"""Every plan with reference SQL matches that SQL on a capture that includes edge-case rows."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pytest

from tapetalk.plans.catalog import all_plans
from tests.compare import assert_matches_sql


def get_reference_sql(plan) -> str | None:
    sql_module = f"{plan.__module__}_sql"
    return find_spec(sql_module) and getattr(
        import_module(sql_module), plan.__name__.upper(), None
    )


PLANS_WITH_SQL = {
    name: plan for name, plan in all_plans().items() if get_reference_sql(plan)
}


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(spark, awkward_capture, name):
    plan = PLANS_WITH_SQL[name]
    assert_matches_sql(
        plan(spark, awkward_capture), get_reference_sql(plan), awkward_capture
    )


def test_every_plan_is_documented():
    plan_docs = (Path(__file__).parents[1] / "docs" / "plans.md").read_text()
    assert [name for name in all_plans() if f"| `{name}` |" not in plan_docs] == []
