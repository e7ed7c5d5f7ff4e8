"""Fitted models against direct numerical solutions."""

from __future__ import annotations

import numpy as np
import pytest

from courtside.operators import cleaning, metrics, models, summaries
from courtside.sources.tables import read_players_raw, read_salaries_raw


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    roster = cleaning.build_roster(read_players_raw(spark, small_dir))
    salaries = cleaning.clean_salaries(read_salaries_raw(spark, small_dir))
    return roster, salaries


def test_least_squares_matches_numpy(inputs):
    roster, salaries = inputs
    pss = metrics.player_salary_summary(roster, salaries, ordered=False).where("avg_Salary is not null")
    rows = roster.distinct().join(pss.select("player_Id", "avg_Salary"), "player_Id").collect()
    x = np.array([[float(r[c]) for c in models.SALARY_FEATURES] + [1.0] for r in rows])
    y = np.array([r["avg_Salary"] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - np.sum((y - x @ beta) ** 2) / np.sum((y - y.mean()) ** 2)
    got = {r["term"]: r["coefficient"] for r in models.salary_from_career_stats(roster, salaries).collect()}
    for name, b in zip(list(models.SALARY_FEATURES) + ["intercept"], beta):
        assert got[name] == pytest.approx(b, rel=1e-5, abs=1e-3)
    assert got["r2"] == pytest.approx(r2, rel=1e-6)


def _pav_decreasing(values, weights):
    blocks = []
    for v, w in zip(values, weights):
        blocks.append([v * w, w, 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] < blocks[-1][0] / blocks[-1][1]:
            s, w2, n = blocks.pop()
            blocks[-1][0] += s
            blocks[-1][1] += w2
            blocks[-1][2] += n
    out = []
    for s, w, n in blocks:
        out += [s / w] * n
    return out


def test_isotonic_matches_pool_adjacent_violators(inputs):
    roster, salaries = inputs
    curve = sorted(
        (r["draft_Pick"], r["players"], r["mean_career_earnings"])
        for r in summaries.draft_pick_earnings_curve(roster, salaries).collect()
        if r["draft_Pick"] is not None
    )
    expected = _pav_decreasing([c[2] for c in curve], [c[1] for c in curve])
    got = sorted((r["draft_Pick"], r["fitted_earnings"]) for r in models.draft_pick_value_isotonic(roster, salaries).collect())
    assert [p for p, _ in got] == [c[0] for c in curve]
    for (_, f), e in zip(got, expected):
        assert f == pytest.approx(e, rel=1e-9)
    fitted = [f for _, f in got]
    assert all(a >= b - 1e-6 for a, b in zip(fitted, fitted[1:]))
    assert sum(f * c[1] for f, c in zip(fitted, curve)) == pytest.approx(sum(c[1] * c[2] for c in curve), rel=1e-9)


def test_clusters_cover_each_player_once(inputs):
    roster, _ = inputs
    out = models.player_style_clusters(roster, k=4).collect()
    ids = [r["player_Id"] for r in out]
    assert len(ids) == len(set(ids)) == roster.select("player_Id").distinct().count()
    assert {r["cluster"] for r in out} <= set(range(4))


def test_forecast_is_for_active_players(inputs):
    roster, salaries = inputs
    out = models.next_season_salary_forecast(roster, salaries).collect()
    assert out
    last = {r["last_season"] for r in out}
    assert len(last) == 1
    assert all(r["next_season"] == r["last_season"] + 1 and r["forecast_salary"] >= 0 for r in out)


def test_forecast_beats_repeating_last_season_on_a_held_out_season(spark, inputs):
    roster, salaries = inputs
    from pyspark.sql import functions as F

    last = salaries.select(F.max(F.col("season_Start").try_cast("int"))).first()[0]
    held_out = last
    forecast = models.next_season_salary_forecast(roster, salaries, through_season=held_out - 1)
    actual = (
        metrics.salary_facts(salaries)
        .where(F.col("season_Start") == str(held_out))
        .groupBy("player_Id")
        .agg(F.sum("numeric_sum").alias("actual"))
        .where("actual is not null")
    )
    rows = forecast.join(actual, "player_Id").collect()
    assert len(rows) > 20
    ours = sum(abs(r["forecast_salary"] - r["actual"]) for r in rows) / len(rows)
    repeat = sum(abs(r["last_salary"] - r["actual"]) for r in rows) / len(rows)
    assert ours <= repeat


def test_outlier_flags_exceed_their_fence(inputs):
    roster, salaries = inputs
    for r in models.salary_outlier_flags(roster, salaries).collect():
        assert float(r["salary"]) > r["upper_fence"]


def test_clusters_are_tighter_than_a_random_split(inputs):
    roster, _ = inputs
    rows = models.player_style_clusters(roster, k=4).collect()
    names = [c for c in rows[0].asDict() if c not in ("player_Id", "cluster")]
    x = np.array([[r[c] for c in names] for r in rows], dtype=float)
    x = (x - x.mean(axis=0)) / np.where(x.std(axis=0, ddof=1) > 0, x.std(axis=0, ddof=1), 1.0)
    labels = np.array([r["cluster"] for r in rows])

    def spread(assign):
        return sum(((x[assign == c] - x[assign == c].mean(axis=0)) ** 2).sum() for c in np.unique(assign))

    shuffled = np.random.default_rng(5).permutation(labels)
    assert spread(labels) < 0.8 * spread(shuffled)
