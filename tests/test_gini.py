"""Season pay Gini against a direct computation, on both ranking paths."""

from __future__ import annotations

import pytest

from courtside.operators.seasons import season_salary_gini

SALARIES = "player_Id string, salary string, season_End string, season_Start string"

# Made-up salary rows: tied pay, a traded player's split season, text that is not a
# number, a season with one player and a season whose pay sums to zero.
ROWS = [
    ("a", "100", "2001", "2000"), ("b", "100", "2001", "2000"), ("c", "300", "2001", "2000"),
    ("d", "250", "2001", "2000"), ("d", "250", "2001", "2000"), ("e", "n/a", "2001", "2000"),
    ("f", "7", "2002", "2001"),
    ("g", "0", "2003", "2002"), ("h", "0", "2003", "2002"),
]


def _gini(values):
    xs = sorted(values)
    n, total = len(xs), sum(xs)
    if total == 0:
        return None
    return sum((2 * i - n - 1) * x for i, x in enumerate(xs, start=1)) / (n * total)


def _expected():
    pay = {}
    for pid, salary, _, season in ROWS:
        if salary.isdigit():
            pay[(season, pid)] = pay.get((season, pid), 0.0) + float(salary)
    seasons = {}
    for (season, _), x in pay.items():
        seasons.setdefault(season, []).append(x)
    return {s: (len(v), sum(v), _gini(v)) for s, v in seasons.items()}


def test_gini_matches_direct_computation(spark):
    got = {r[0]: (r[1], r[2], r[3]) for r in season_salary_gini(spark.createDataFrame(ROWS, SALARIES)).collect()}
    expected = _expected()
    assert got.keys() == expected.keys()
    for season, (players, total, gini) in expected.items():
        assert got[season][:2] == (players, total)
        assert (got[season][2] is None) == (gini is None)
        if gini is not None:
            assert got[season][2] == pytest.approx(gini, rel=1e-12)
    assert got["2001"][2] == 0.0
