"""Physical plans: no Python per row, no cartesian products, pruned and filtered scans."""

from __future__ import annotations

import pytest

from courtside.plans import jobs

ENGINE_ONLY = [
    "player_salary_summary", "draft_class_earnings", "season_salary_average", "salary_per_game",
    "team_cost_per_point", "cohort_request_summary", "season_salary_rank", "season_salary_percentiles",
    "team_season_salary_average", "raw_column_profile", "contract_spells", "top_earners_per_team",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ENGINE_ONLY)
def test_no_python_and_no_cartesian_product(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_salary_scan_is_pruned_and_filtered(spark, small_dir):
    plan = _plan(jobs.player_salary_summary(spark, small_dir))
    scans = [line for line in plan.splitlines() if "salaries_raw" in line]
    assert scans
    for line in scans:
        assert "team" not in line.split("ReadSchema")[-1] and "league" not in line.split("ReadSchema")[-1]
        assert "IsNotNull(player_id)" in line


@pytest.mark.parametrize("name", ["salary_per_game", "team_cost_per_point", "repaired_salary_ledger"])
def test_salaries_are_scanned_once(spark, small_dir, name):
    scans = [line for line in _plan(getattr(jobs, name)(spark, small_dir)).splitlines() if "FileScan" in line and "salaries_raw" in line]
    assert len(scans) == 1


def test_top_earners_limit_before_shuffle(spark, small_dir):
    plan = _plan(jobs.top_earners_per_team(spark, small_dir))
    assert "WindowGroupLimit" in plan
