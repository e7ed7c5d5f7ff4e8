"""Approximate answers stay inside their stated error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from courtside.functions.columns import salary_number
from courtside.operators import approx, cleaning, summaries
from courtside.sources.tables import read_players_raw, read_salaries_raw


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return read_salaries_raw(spark, small_dir)


def test_distinct_players_within_bound(raw):
    exact = {(r["team"], r["season_start"]): r["players"] for r in summaries.paying_team_payroll(raw).collect()}
    got = {(r["team"], r["season_start"]): r["players_approx"] for r in approx.approx_distinct_players_per_team_season(raw).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.08 * n


def test_frequent_players_bounds(raw):
    n = raw.count()
    counts = {r["player_id"]: r["count"] for r in raw.groupBy("player_id").count().collect() if r["player_id"] is not None}
    got = {r["player_id"]: r["approx_rows"] for r in approx.approx_frequent_salary_players(raw).collect()}
    for pid, c in counts.items():
        if c >= 0.001 * n:
            assert pid in got
        if c < 0.0009 * n:
            assert pid not in got
    for pid, c in got.items():
        assert abs(c - counts[pid]) <= 0.0001 * n
    hot = max(counts, key=counts.get)
    assert hot in got


def test_quantiles_within_rank_error(raw):
    salaries = cleaning.clean_salaries(raw)
    values = {}
    for r in salaries.select("season_Start", salary_number("salary").alias("v")).where("v is not null").collect():
        values.setdefault(r["season_Start"], []).append(r["v"])
    for r in approx.approx_season_salary_quantiles(salaries).collect():
        vals = sorted(values[r["season_Start"]])
        n = len(vals)
        assert r["n"] == n
        for p, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert got in vals
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_sampled_average_covers_every_season(spark, small_dir, raw):
    roster = cleaning.build_roster(read_players_raw(spark, small_dir))
    salaries = cleaning.clean_salaries(raw)
    got = approx.sampled_season_salary_average(roster, salaries).collect()
    history_seasons = {r[0] for r in roster.join(salaries, "player_Id").select("season_Start").distinct().collect()}
    assert {r["season_Start"] for r in got} == history_seasons
    assert all(r["sample_rows"] >= 0 for r in got)
    again = {tuple(r) for r in approx.sampled_season_salary_average(roster, salaries).collect()}
    assert again == {tuple(r) for r in got}


def test_sampled_average_is_close_on_large_samples(spark):
    # Made-up uniform salaries: a mean near 500 with many rows per season.
    rows = spark.range(400_000).select(
        F.lit("x").alias("player_Id"),
        (F.col("id") % 1001).cast("string").alias("salary"),
        F.lit("2000").alias("season_End"),
        F.lit("1999").alias("season_Start"),
    )
    roster = spark.createDataFrame(
        [("x", 1.0, 1.0, 1.0, 1.0, 10, 1.0, 1.0, "C", 1, 1, "T", 2000, "X", "Center")],
        "player_Id string, career_Ast double, `career_FG%` double, `career_FG3%` double, `career_FT%` double, "
        "career_G int, career_PTS double, career_TRB double, college string, draft_Pick int, draft_Round int, "
        "draft_Team string, draft_Year int, player_Name string, position string",
    )
    got = approx.sampled_season_salary_average(roster, rows).first()
    assert abs(got["est_avg_salary"] - 500.0) <= 0.05 * 500.0
    assert 15_000 < got["sample_rows"] < 25_000
