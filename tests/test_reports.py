"""Jobs that write tables: reruns replace output, read-backs match the computed rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from courtside.operators import cleaning, metrics
from courtside.operators.cohorts import salary_history, select_cohort
from courtside.plans import reports
from courtside.session import work_folder
from fixture_data import frames


@pytest.fixture(scope="module")
def inputs(spark):
    players, salaries = frames(spark)
    return cleaning.build_roster(players), cleaning.clean_salaries(salaries)


def _counts(df):
    return {tuple(r) for r in df.collect()}


def test_team_report_writes_sections_and_overwrites(spark, inputs):
    roster, salaries = inputs
    out = work_folder(spark, "test_team_report")
    first = _counts(reports.team_report(roster, salaries, "Harbor", f"{out}/r", scratch=f"{out}/in"))
    second = _counts(reports.team_report(roster, salaries, "Harbor", f"{out}/r", scratch=f"{out}/in"))
    assert first == second == {
        ("cohort", 3), ("draft_class_earnings", 2), ("season_salary_average", 4),
        ("salary_per_game", 3), ("team_cost_per_point", 3),
    }
    written = spark.read.parquet(f"{out}/r/salary_per_game")
    cohort = select_cohort(roster, draft_team=["Harbor"])
    assert _counts(written) == _counts(metrics.salary_per_game(roster, salaries, cohort))


def test_team_report_for_unknown_team(spark, inputs):
    roster, salaries = inputs
    out = work_folder(spark, "test_team_report_none")
    got = dict(_counts(reports.team_report(roster, salaries, "Nowhere", out)))
    assert got["cohort"] == 0 and got["salary_per_game"] == 0 and got["team_cost_per_point"] == 3


def test_all_team_reports_equal_single_reports(spark, inputs):
    roster, salaries = inputs
    out = work_folder(spark, "test_all_teams")
    got = {(t, s): n for t, s, n in reports.team_reports_all_teams(roster, salaries, f"{out}/all").collect()}
    assert all("draft_Team" in spark.read.parquet(f"{out}/all/{name}").columns for name in reports.PER_TEAM_SECTIONS)
    for team in ("Harbor", "Mesa", "Summit"):
        single = dict(_counts(reports.team_report(roster, salaries, team, f"{out}/{team}")))
        for section in reports.PER_TEAM_SECTIONS:
            assert got[(team, section)] == single[section]


def test_history_table_partitioned_by_season(spark, inputs):
    roster, salaries = inputs
    out = work_folder(spark, "test_history")
    first = _counts(reports.salary_history_table(roster, salaries, out))
    again = _counts(reports.salary_history_table(roster, salaries, out))
    assert first == again == {("1998", 2), ("1999", 4), ("2000", 2), ("2001", 2), ("2002", 1)}
    assert sorted(d for d in os.listdir(out.removeprefix("file:")) if d.startswith("season_Start="))[0] == "season_Start=1998"
    assert sum(n for _, n in first) == salary_history(roster, salaries).count()


def test_history_table_keeps_an_empty_season(spark, inputs):
    roster, salaries = inputs
    unnamed = salaries.where("player_Id = 'p03'").withColumn("season_Start", F.lit(""))
    rows = _counts(reports.salary_history_table(roster, salaries.unionByName(unnamed), work_folder(spark, "test_empty_season")))
    assert ("", 1) in rows and len(rows) == 6


def test_quarantine_split(spark):
    players, salaries = frames(spark)
    out = work_folder(spark, "test_split")
    rejected = reports.split_players(players, f"{out}/kept", f"{out}/rejected")
    kept = spark.read.parquet(f"{out}/kept")
    assert kept.count() + rejected.count() == players.count()
    sal_rejected = reports.split_salaries(salaries, f"{out}/skept", f"{out}/srejected")
    assert spark.read.parquet(f"{out}/skept").count() + sal_rejected.count() == salaries.count()


def test_csv_ingest_reads_by_header_name(spark):
    players, salaries = frames(spark)
    out = work_folder(spark, "test_csv")
    shuffled = list(reversed(players.columns))
    players.select(*[f"`{c}`" for c in shuffled]).repartition(2).write.option("header", True).option(
        "escape", '"'
    ).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{out}/p")
    salaries.select("team", "salary", "season_start", "league", "player_id", "season", "season_end").write.option(
        "header", True
    ).csv(f"{out}/s")
    got = _counts(reports.csv_ingest(spark, f"{out}/p", f"{out}/s"))
    assert got == _counts(reports.rendered_clean_rows(players, salaries))
    assert ("salaries", "p01", "p01|1000000|1999|1998") in got


def test_csv_ingest_requires_columns(spark):
    _, salaries = frames(spark)
    out = work_folder(spark, "test_csv_missing")
    salaries.drop("season_end").write.option("header", True).csv(f"{out}/s")
    salaries.write.option("header", True).csv(f"{out}/s_ok")
    with pytest.raises(ValueError):
        reports.csv_ingest(spark, f"{out}/s_ok", f"{out}/s")
