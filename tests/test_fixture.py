"""Cleaning and the five metrics on the hand-made fixture, against hand-worked values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtside.operators import cleaning, metrics
from courtside.operators.cohorts import salary_history, select_cohort
from fixture_data import (
    DRAFT_CLASS_EARNINGS,
    SALARY_PER_GAME,
    SEASON_SALARY_AVERAGE,
    TEAM_COST_PER_POINT,
    frames,
)


@pytest.fixture(scope="module")
def tables(spark):
    players, salaries = frames(spark)
    return cleaning.build_roster(players), cleaning.clean_salaries(salaries), players, salaries


def test_row_counts(tables):
    roster, salaries, _, _ = tables
    assert roster.count() == 8
    assert salaries.count() == 14
    assert salary_history(roster, salaries).count() == 11


def test_roster_schema_and_values(tables):
    roster, _, _, _ = tables
    assert roster.columns == list(cleaning.ROSTER_COLUMNS)
    types = dict(roster.dtypes)
    assert types["draft_Pick"] == "int" and types["draft_Round"] == "int" and types["career_G"] == "int"
    assert types["career_FG%"] == "double" and types["draft_Year"] == "int"
    rows = {r["player_Id"]: r for r in roster.collect()}
    assert set(rows) == {"p01", "p02", "p03", "p04", "p05", "p06", "p09", "p10"}
    assert rows["p02"]["draft_Year"] == 1998 and rows["p02"]["career_FG3%"] == 0.0
    assert rows["p06"]["draft_Pick"] is None
    assert rows["p10"]["position"] == "Guard and"
    assert rows["p01"]["position"] == "Point Guard"


def test_history_schema(tables):
    roster, salaries, _, _ = tables
    history = salary_history(roster, salaries)
    assert history.columns == list(cleaning.HISTORY_COLUMNS)
    assert dict(history.dtypes)["salary"] == "string"


def test_salary_per_game(tables):
    roster, salaries, _, _ = tables
    got = {tuple(r) for r in metrics.salary_per_game(roster, salaries).collect()}
    assert got == SALARY_PER_GAME


def test_player_salary_summary_order(tables):
    roster, salaries, _, _ = tables
    got = [tuple(r) for r in metrics.player_salary_summary(roster, salaries).collect()]
    expected = sorted(
        [(p, c, s, a) for p, _, c, s, a, _ in SALARY_PER_GAME],
        key=lambda r: (r[3] is None, -(r[3] or 0), r[0]),
    )
    assert got == expected


def test_draft_class_earnings(tables):
    roster, salaries, _, _ = tables
    assert [tuple(r) for r in metrics.draft_class_earnings(roster, salaries).collect()] == DRAFT_CLASS_EARNINGS


def test_season_salary_average(tables):
    roster, salaries, _, _ = tables
    assert [tuple(r) for r in metrics.season_salary_average(roster, salaries).collect()] == SEASON_SALARY_AVERAGE


def test_team_cost_per_point(tables):
    roster, salaries, _, _ = tables
    assert [tuple(r) for r in metrics.team_cost_per_point(roster, salaries).collect()] == TEAM_COST_PER_POINT


def test_metrics_accept_salary_facts(tables):
    roster, salaries, _, _ = tables
    facts = metrics.salary_facts(salaries)
    assert {tuple(r) for r in metrics.salary_per_game(roster, facts).collect()} == SALARY_PER_GAME
    assert [tuple(r) for r in metrics.team_cost_per_point(roster, facts).collect()] == TEAM_COST_PER_POINT


@pytest.mark.parametrize(
    "filters,expected",
    [
        ({}, {"p01", "p02", "p03", "p04", "p05", "p06", "p09", "p10"}),
        ({"position": [], "college": None}, {"p01", "p02", "p03", "p04", "p05", "p06", "p09", "p10"}),
        ({"position": ["Center"]}, {"p02", "p04", "p06"}),
        ({"draft_team": ["Harbor"], "draft_round": [1]}, {"p01", "p02"}),
        ({"draft_team": "Harbor", "draft_round": 1}, {"p01", "p02"}),
        ({"draft_team": ["harbor"]}, set()),
        ({"draft_pick": [1, None]}, {"p01"}),
    ],
)
def test_select_cohort(tables, filters, expected):
    roster, _, _, _ = tables
    assert {r["player_Id"] for r in select_cohort(roster, **filters).collect()} == expected


@pytest.mark.parametrize("filters", [{"draft_round": ["1"]}, {"position": [1]}, {"college": 3.5}])
def test_select_cohort_rejects_bad_arguments(tables, filters):
    roster, _, _, _ = tables
    with pytest.raises(ValueError):
        select_cohort(roster, **filters)


def test_empty_cohort_gives_empty_typed_results(tables):
    roster, salaries, _, _ = tables
    cohort = select_cohort(roster, draft_team=["harbor"])
    for fn in (metrics.player_salary_summary, metrics.draft_class_earnings, metrics.season_salary_average,
               metrics.salary_per_game, metrics.team_cost_per_point):
        out = fn(roster, salaries, cohort)
        assert out.count() == 0
    assert dict(metrics.player_salary_summary(roster, salaries, cohort).dtypes) == {
        "player_Id": "string", "count_Seasons": "bigint", "sum_Salary": "double", "avg_Salary": "double"
    }


def test_repeated_cohort_rows_count_every_pair(tables):
    roster, salaries, _, _ = tables
    p01 = roster.where(F.col("player_Id") == "p01")
    got = metrics.salary_per_game(roster, salaries, p01.unionByName(p01)).collect()
    assert [tuple(r) for r in got] == [("p01", 41.0, 6, 7400000.0, 1233333.33, 30081.3)]


def test_rejected_rows_account_for_every_raw_row(tables):
    _, _, players, salaries = tables
    kept, rejected = cleaning.clean_players(players), cleaning.rejected_player_rows(players)
    assert kept.count() + rejected.count() == players.count()
    failed = {r["player_Id"]: r["failed_columns"] for r in rejected.collect()}
    assert failed == {"p07": ["college"], "p08": ["career_TRB"]}
    sal_rejected = cleaning.rejected_salary_rows(salaries).collect()
    assert [(r["player_Id"], r["failed_columns"]) for r in sal_rejected] == [("p04", ["salary"])]


def test_missing_raw_column_fails(spark, tables):
    _, _, players, salaries = tables
    with pytest.raises(ValueError):
        cleaning.clean_players(players.drop("college"))
    with pytest.raises(ValueError):
        cleaning.clean_salaries(salaries.drop("season_end"))
