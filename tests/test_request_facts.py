"""Cohort requests over players whose roster rows agree, and over those with conflicting rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from courtside.operators import metrics, requests
from courtside.plans import jobs

ROSTER = (
    "player_Id string, name string, position string, college string, draft_Team string, draft_Round int, draft_Pick int, "
    "draft_Year int, career_G int, career_PTS double, career_Ast double, career_TRB double, `career_FG%` double, `career_FG3%` double, `career_FT%` double"
)


@pytest.fixture(scope="module")
def inputs(spark):
    """Made-up players: one plain, one twice with other games, one with two colleges, one without a pick."""
    def row(player, college, team, games, pick=1):
        return (player, player, "Center", college, team, 1, pick, 2000, games, 4.0, 1.0, 2.0, 40.0, 30.0, 70.0)

    roster = [row("a", "X", "T", 100), row("b", "X", "T", 10), row("b", "X", "T", 20), row("c", "X", "T", 50), row("c", "Y", "T", 50)]
    roster += [row("c", "Y", "U", 70), row("d", "Y", "U", 30, None)]
    salaries = [("a", "1000", "2001", "2000"), ("b", "700", "2001", "2000"), ("b", "n/a", "2002", "2001"), ("c", "900", "2001", "2000"), ("d", "5", "2001", "2000")]
    wanted = [(1, None), (2, ["X"]), (3, ["Y"]), (4, ["X", "Y"]), (5, ["Z"])]
    asked = spark.createDataFrame(wanted, "request_id long, college array<string>").select(
        "request_id", "college", *[F.lit(None).cast("array<string>").alias(c) for c in ("position", "draft_team")],
        *[F.lit(None).cast("array<int>").alias(c) for c in ("draft_round", "draft_pick", "draft_year")],
    )
    return spark.createDataFrame(roster, ROSTER), spark.createDataFrame(salaries, "player_Id string, salary string, season_End string, season_Start string"), asked


@pytest.mark.parametrize("metric, name", [
    ("team_cost_per_point", "cost_per_point"), ("draft_class_earnings", "draft_class_earnings"), ("season_salary_average", "season_average"),
])
def test_requests_equal_the_metric_of_each_cohort(inputs, metric, name):
    roster, salaries, asked = inputs
    answer = getattr(requests, f"cohort_request_{name}")
    got = sorted(tuple(r) for r in answer(roster, salaries, asked).collect())
    expected = []
    for request, colleges in [(r["request_id"], r["college"]) for r in asked.collect()]:
        cohort = roster.where(F.col("college").isin(colleges)) if colleges else roster.where("true")
        expected += [(request, *r) for r in getattr(metrics, metric)(roster, salaries, cohort).collect()]
    assert got == sorted(expected) and got


@pytest.mark.parametrize("name", ["cohort_request_draft_class_earnings", "cohort_request_season_average"])
def test_pay_is_summed_before_matching(spark, small_dir, name):
    """No player is dealt out once per request."""
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "request_id" in plan and not re.search(r"hashpartitioning\([^)]*request_id#\d+L, player_Id#", plan)


def test_only_conflicting_rows_set_players_apart(inputs):
    agreeing, others = requests.agreeing_players(inputs[0])
    assert {r["player_Id"] for r in agreeing.collect()} == {"a", "b", "d"}
    assert [r["player_Id"] for r in others.collect()] == ["c"] * 3
