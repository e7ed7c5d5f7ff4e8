"""Salary by age on hand-built rows, checked against a direct count."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from courtside.operators.seasons import salary_by_age

PLAYERS = "id string, birth_date string"
SALARIES = "player_Id string, salary string, season_End string, season_Start string"

# Made-up players: birthdays either side of February 1, padded text, two copies that
# disagree on the date, an unreadable date, and a copy without a date.
PLAYERS_ROWS = [
    ("feb1", "February 1, 1980"),
    ("feb2", "February 2, 1980"),
    ("pad", "  March 3, 1995 "),
    ("pad", None),
    ("split", "May 5, 1985"),
    ("split", "May 6, 1985"),
    ("junk", "sometime in 1980"),
    ("jan", "January 31, 1980"),
]

# Made-up salary rows: a traded season in two rows, text that is not a number,
# a season start with a fraction, and a season start that is not a number.
SALARY_ROWS = [
    ("feb1", "1000", "2000", "1999"),
    ("feb2", "2000", "2000", "1999"),
    ("jan", "500", "2000", "1999"),
    ("jan", "250", "2000", "1999"),
    ("pad", "n/a", "2011", "2010"),
    ("pad", "3000", "2012", "2011.0"),
    ("split", "9999", "2006", "2005"),
    ("junk", "7", "2006", "2005"),
    ("feb1", "4000", "x", "soon"),
]


def _expected():
    born = {
        "feb1": dt.date(1980, 2, 1),
        "feb2": dt.date(1980, 2, 2),
        "pad": dt.date(1995, 3, 3),
        "jan": dt.date(1980, 1, 31),
    }
    seasons = defaultdict(lambda: [0, None])
    for pid, salary, _, start in SALARY_ROWS:
        try:
            year = int(float(start))
        except ValueError:
            continue
        cell = seasons[(pid, year)]
        cell[0] += 1
        if salary.isdigit():
            cell[1] = (cell[1] or 0) + float(salary)
    ages = defaultdict(lambda: [0, 0, None, 0])
    for (pid, year), (rows, pay) in seasons.items():
        if pid not in born:
            continue
        b = born[pid]
        ref = dt.date(year + 1, 2, 1)
        age = ref.year - b.year - ((ref.month, ref.day) < (b.month, b.day))
        a = ages[age]
        a[0] += 1
        a[1] += rows
        if pay is not None:
            a[2] = (a[2] or 0) + pay
            a[3] += 1
    return [
        (age, p, r, t, None if not n else round(t / n, 2))
        for age, (p, r, t, n) in sorted(ages.items())
    ]


def test_salary_by_age_matches_direct_count(spark):
    players = spark.createDataFrame(PLAYERS_ROWS, PLAYERS)
    salaries = spark.createDataFrame(SALARY_ROWS, SALARIES)
    got = [tuple(r) for r in salary_by_age(salaries, players).collect()]
    assert got == _expected()
    # February 1 birthday counts that day; February 2 does not.
    assert (20, 2, 3, 1750.0, 875.0) in got
    assert (19, 1, 1, 2000.0, 2000.0) in got
    # A season with no numeric pay counts its player and rows but has no mean.
    assert (15, 1, 1, None, None) in got


def test_draft_round_curve_counts_each_player_season_once(spark):
    from courtside.operators.seasons import draft_round_experience_curve

    # Made-up roster: a repeated player, one whose copies disagree on the draft year,
    # and one without a draft round.
    roster = spark.createDataFrame(
        [("a", 1, 2000), ("a", 1, 2000), ("b", 2, 2001), ("b", 2, 2002), ("c", None, 2000)],
        "player_Id string, draft_Round int, draft_Year int",
    )
    salaries = spark.createDataFrame(
        [("a", "100", "2001", "2000"), ("a", "200", "2002", "2001"), ("a", "200", "2002", "2001"),
         ("b", "5", "2003", "2002"), ("c", "7", "2001", "2000")],
        SALARIES,
    )
    got = [tuple(r) for r in draft_round_experience_curve(roster, salaries).collect()]
    assert got == [(1, 0, 1, 1, 100.0, 100.0), (1, 1, 1, 2, 400.0, 400.0)]
