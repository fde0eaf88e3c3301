"""Plan shape: no Python evaluation or cartesian products; early version cut; pruned scans."""

import inspect

import pytest
from milestone_billing.plans.inputs import Exports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_version_cut_limits_before_shuffle(spark, small_dir):
    plan = _plan(Exports(spark, small_dir).current("move_lines"))
    assert "WindowGroupLimit" in plan and "Partial" in plan
