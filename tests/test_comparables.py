"""Nearest comparable players against an all-pairs search in numpy."""

from __future__ import annotations

import numpy as np
import pytest

from courtside.operators import cleaning, comparables
from courtside.operators.comparables import comparable_players, draft_class_comparables
from courtside.sources.tables import read_players_raw


def _brute_force(players, k=3):
    by_year = {}
    for r in players:
        by_year.setdefault(r["draft_Year"], []).append(r)
    out = set()
    for rows in by_year.values():
        z = np.array([[r["z0"], r["z1"], r["z2"], r["z3"]] for r in rows])
        ids = [r["player_Id"] for r in rows]
        for i, pid in enumerate(ids):
            d = np.sqrt(((z - z[i]) ** 2).sum(axis=1))
            order = sorted((d[j], ids[j]) for j in range(len(ids)) if j != i)
            for rank, (dist, other) in enumerate(order[:k], start=1):
                out.add((pid, rank, other, round(float(dist), 9)))
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_all_pairs(spark, request, folder):
    roster = cleaning.build_roster(read_players_raw(spark, request.getfixturevalue(folder)))
    expected = _brute_force(comparable_players(roster).collect())
    got = {(r[0], r[1], r[2], round(r[3], 9)) for r in draft_class_comparables(roster).collect()}
    assert got == expected


def test_ties_and_small_years(spark):
    # Made-up players: three identical ones, one far away, and a year with a single player.
    rows = [
        ("a", 2000, 10, 1.0, 1.0, 1.0), ("b", 2000, 10, 1.0, 1.0, 1.0), ("c", 2000, 10, 1.0, 1.0, 1.0),
        ("d", 2000, 900, 30.0, 9.0, 12.0), ("e", 2001, 50, 5.0, 2.0, 3.0), ("f", 2002, 60, 6.0, 2.0, 4.0),
        ("g", 2002, 61, 6.0, 2.0, 4.0),
    ]
    roster = spark.createDataFrame(
        rows, "player_Id string, draft_Year int, career_G int, career_PTS double, career_Ast double, career_TRB double"
    )
    got = sorted(tuple(r)[:3] for r in draft_class_comparables(roster).collect())
    assert ("a", 1, "b") in got and ("a", 2, "c") in got and ("a", 3, "d") in got
    assert not any(r[0] == "e" for r in got)
    assert ("f", 1, "g") in got and ("g", 1, "f") in got


def test_crowd_of_identical_players(spark):
    # Made-up players: twelve with identical statistics, so only the smallest ids can be
    # chosen among them, and two others close by in the same year.
    rows = [(f"p{i:02d}", 1990, 20, 4.0, 1.0, 2.0) for i in range(12)]
    rows += [("q1", 1990, 21, 4.0, 1.0, 2.0), ("q2", 1990, 400, 20.0, 6.0, 9.0)]
    roster = spark.createDataFrame(
        rows, "player_Id string, draft_Year int, career_G int, career_PTS double, career_Ast double, career_TRB double"
    )
    expected = _brute_force(comparable_players(roster).collect())
    got = {(r[0], r[1], r[2], round(r[3], 9)) for r in draft_class_comparables(roster).collect()}
    assert got == expected
    assert ("p05", 1, "p00") in {r[:3] for r in got}


def test_players_visit_few_boxes(spark, monkeypatch):
    """Made-up players of one year, enough for several boxes and tasks; most look only where someone near can be."""
    monkeypatch.setattr(comparables, "_TASK_PLAYERS", 2_500)
    draw = np.random.default_rng(4)
    stats = np.abs(draw.normal(size=(6_000, 4)) * [300, 8, 3, 4]).round(1).tolist()
    rows = [(f"p{i:05d}", 2001, int(g), p, a, t) for i, (g, p, a, t) in enumerate(stats)]
    roster = spark.createDataFrame(
        rows, "player_Id string, draft_Year int, career_G int, career_PTS double, career_Ast double, career_TRB double"
    )
    searched = []
    search = comparables._search
    monkeypatch.setattr(comparables, "_search", lambda visits, boxed, wanted: searched.append(visits) or search(visits, boxed, wanted))
    got = {(r[0], r[1], r[2], round(r[3], 9)) for r in draft_class_comparables(roster).collect()}
    assert got == _brute_force(comparable_players(roster).collect())
    assert 0 < searched[1].count() < 5 * len(rows)
