"""Properties that hold whatever the data: partitioning, filters, totals and stated laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtside.operators import cleaning, metrics, quality, seasons, summaries
from courtside.operators.cohorts import salary_history, select_cohort
from courtside.sources.tables import read_players_raw, read_salaries_raw


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    players = read_players_raw(spark, odd_dir)
    salaries = read_salaries_raw(spark, odd_dir)
    return players, salaries, cleaning.build_roster(players), cleaning.clean_salaries(salaries)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_partitioning_changes_nothing(inputs):
    _, _, roster, salaries = inputs
    spread_roster = roster.repartition(13, "college")
    spread_salaries = salaries.repartition(7)
    for fn in (metrics.salary_per_game, metrics.team_cost_per_point, metrics.season_salary_average):
        assert _rows(fn(roster, salaries)) == _rows(fn(spread_roster, spread_salaries))


def test_no_filters_is_the_roster(inputs):
    _, _, roster, _ = inputs
    assert _rows(select_cohort(roster)) == _rows(roster)


def test_two_filters_intersect(inputs):
    _, _, roster, _ = inputs
    both = select_cohort(roster, position=["Center"], draft_round=[1])
    one = select_cohort(roster, position=["Center"]).intersectAll(select_cohort(roster, draft_round=[1]))
    assert _rows(both) == _rows(one)


def test_player_and_class_totals_agree_with_history(inputs):
    _, _, roster, salaries = inputs
    history = salary_history(roster, salaries)
    from courtside.functions.columns import salary_number

    pairs_total = (
        history.join(roster.select("player_Id"), "player_Id").agg(F.sum(salary_number("salary"))).first()[0]
    )
    player_total = metrics.player_salary_summary(roster, salaries).agg(F.sum("sum_Salary")).first()[0]
    assert player_total == pytest.approx(pairs_total, rel=1e-12)


def test_clean_and_rejected_rows_add_up(inputs):
    players, salaries, _, _ = inputs
    assert cleaning.clean_players(players).count() + cleaning.rejected_player_rows(players).count() == players.count()
    assert cleaning.clean_salaries(salaries).count() + cleaning.rejected_salary_rows(salaries).count() == salaries.count()


def test_position_counts_add_up_to_the_roster(inputs):
    _, _, roster, _ = inputs
    total = quality.position_domain_check(roster).agg(F.sum("row_count")).first()[0]
    assert total == roster.count()
    pivot = summaries.team_position_pivot(roster)
    per_team = pivot.select(sum(F.col(c) for c in pivot.columns if c != "draft_Team").alias("n"))
    assert per_team.agg(F.sum("n")).first()[0] == roster.count()


def test_rollup_levels_add_up(inputs):
    _, _, roster, salaries = inputs
    rolled = summaries.season_team_salary_rollup(roster, salaries)
    teams = rolled.where("level = 'team'").groupBy("season_Start").agg(F.sum("salary_rows").alias("t"))
    seasons_ = rolled.where("level = 'season'").select("season_Start", F.col("salary_rows").alias("s"))
    assert teams.join(seasons_, "season_Start").where("t != s").count() == 0


def test_histogram_counts_match_percentile_counts(inputs):
    _, _, _, salaries = inputs
    hist = seasons.salary_histogram_by_season(salaries).groupBy("season_Start").agg(F.sum("salary_rows").alias("h"))
    n = seasons.season_salary_percentiles(salaries).select("season_Start", "n")
    assert hist.join(n, "season_Start").where("h != n").count() == 0
    assert hist.count() == n.count()


def test_rank_percentile_bounds(inputs):
    _, _, _, salaries = inputs
    ranked = seasons.season_salary_rank(salaries)
    assert ranked.where("percentile < 0 or percentile > 1 or salary_rank < 1").count() == 0
    assert ranked.where("salary_rank = 1").groupBy("season_Start").count().count() == ranked.select("season_Start").distinct().count()


def test_request_members_same_with_and_without_broadcast(spark, small_dir):
    from courtside.operators import requests
    from courtside.sources.tables import read_cohort_requests

    roster = cleaning.build_roster(read_players_raw(spark, small_dir))
    reqs = read_cohort_requests(spark, small_dir)
    members = requests.request_member_rows(roster, reqs).select("request_id", "player_Id")
    broadcast, setting = _rows(members), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        assert _rows(members.select("*")) == broadcast
    finally:
        spark.conf.set(setting, before)
