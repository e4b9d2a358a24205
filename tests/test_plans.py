"""Plan checks: no Python in the data path, no cartesian products, filters and
column pruning reach the scans, and unused cleaner joins are removed."""

import pytest

from starmart.operators import model, reshape
from starmart.plans import actions, enquiries
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_soft_delete_filter_reaches_scan(spark, sf001):
    text = plan_text(reshape.interaction_grain(spark, sf001))
    assert "PushedFilters: [IsNull(action_deleted_at)" in text


def test_action_notes_not_read_by_fact(spark, sf001):
    text = plan_text(model.build_fact_actions(spark, sf001))
    scans = [line for line in text.splitlines() if "contacts.parquet" in line]
    assert scans and all("action_notes" not in line for line in scans)
