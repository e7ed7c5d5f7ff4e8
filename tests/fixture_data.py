"""A small hand-made roster and salary table with hand-worked expected results.

All names, teams and amounts are made up for the tests. Columns follow the
raw tables (all text); None stands for a missing value.
"""

from __future__ import annotations

PLAYER_COLUMNS = [
    "id", "career_ast", "career_fg_pct", "career_fg3_pct", "career_ft_pct", "career_g", "career_pts",
    "career_trb", "college", "draft_pick", "draft_round", "draft_team", "draft_year", "height", "name", "position",
]

PLAYERS = [
    ("p01", "6.0", "47.0", "35.0", "80.0", "246", "20.0", "5.0", "North", "1st overall", "1st round", "Harbor", "1998", "6-3", "Player 1", "Point Guard and Shooting Guard"),
    ("p02", "1.0", "52.0", "-", "60.0", "100", "8.0", "9.0", "South", "13th overall", "1st round", "Harbor", "1998-99", None, "Player 2", "Center and Power Forward"),
    ("p03", "0.0", "-", "-", "-", "10", "0.0", "0.5", "North", "45th overall", "2nd round", "Harbor", "2001", "6-6", "Player 3", "Guard/Forward"),
    ("p04", "2.0", "50.0", "10.0", "70.0", "160", "12.5", "8.0", "South", "104th overall", "5th round", "Mesa", "1999", "7-0", "Player 4", "Center"),
    ("p05", "1.0", "44.0", "20.0", "65.0", "50", "4.0", "3.0", "North", "30th overall", "2nd round", "Mesa", "1999", "6-9", "Player 5", "Forward/Center"),
    ("p06", "3.0", "48.0", "25.0", "75.0", "300", "15.0", "7.0", "South", "territorial", "1st round", "Mesa", "1999", "6-10", "Player 6", "Center/Forward"),
    ("p07", "4.0", "45.0", "33.0", "82.0", "400", "18.0", "5.0", None, "2nd overall", "1st round", "Harbor", "1999", "6-6", "Player 7", "Shooting Guard"),
    ("p08", "2.0", "40.0", "30.0", "70.0", "80", "6.0", "-", "North", "20th overall", "1st round", "Mesa", "2000", "6-7", "Player 8", "Small Forward"),
    ("p09", "1.0", "41.0", "31.0", "71.0", "0", "2.0", "1.0", "South", "50th overall", "2nd round", "Summit", "2001", "6-5", "Player 9", "Forward/Guard"),
    ("p10", "1.5", "42.0", "32.0", "72.0", "40", "5.0", "2.0", "North", "51st overall", "2nd round", "Summit", "2002", "6-5", "Player 10", "Guard/Forward and Small Forward"),
]

SALARY_COLUMNS = ["league", "player_id", "salary", "season", "season_end", "season_start", "team"]

SALARIES = [
    ("L", "p01", "1000000", "1998-99", "1999", "1998", "Harbor"),
    ("L", "p01", "1200000", "1999-00", "2000", "1999", "Harbor"),
    ("L", "p01", "1500000", "2000-01", "2001", "2000", "Mesa"),
    ("L", "p02", "500000", "1998-99", "1999", "1998", None),
    ("L", "p02", "300000", "1999-00", "2000", "1999", "Harbor"),
    ("L", "p02", "200000", "1999-00", "2000", "1999", "Mesa"),
    ("L", "p03", "100000", "2001-02", "2002", "2001", "Harbor"),
    ("L", "p04", "800000", "1999-00", "2000", "1999", "Mesa"),
    ("L", "p04", "n/a", "2000-01", "2001", "2000", "Mesa"),
    ("L", "p04", None, "2001-02", "2002", "2001", "Mesa"),
    ("L", "p06", "700000", "1999-00", "2000", "1999", "Mesa"),
    ("L", "p07", "600000", "1999-00", "2000", "1999", "Harbor"),
    ("L", "p09", "50000", "2001-02", "2002", "2001", "Summit"),
    ("L", "p10", "n/a", "2002-03", "2003", "2002", "Summit"),
    ("L", "p99", "900000", "1999-00", "2000", "1999", "Mesa"),
]

# Whole roster as the cohort.
SALARY_PER_GAME = {
    ("p01", 82.0, 3, 3700000.0, 1233333.33, 15040.65),
    ("p04", 80.0, 2, 800000.0, 400000.0, 5000.0),
    ("p02", 33.33, 3, 1000000.0, 333333.33, 10001.0),
    ("p03", 10.0, 1, 100000.0, 100000.0, 10000.0),
    ("p09", 0.0, 1, 50000.0, 50000.0, None),
    ("p10", 40.0, 1, None, None, None),
}

DRAFT_CLASS_EARNINGS = [
    ("Harbor", 1998, 4700000.0),
    ("Mesa", 1999, 800000.0),
    ("Harbor", 2001, 100000.0),
    ("Summit", 2001, 50000.0),
    ("Summit", 2002, None),
]

SEASON_SALARY_AVERAGE = [
    ("1998", 750000.0),
    ("1999", 625000.0),
    ("2000", 1500000.0),
    ("2001", 75000.0),
    ("2002", None),
]

TEAM_COST_PER_POINT = [("Harbor", 1001.08), ("Mesa", 400.0), ("Summit", None)]


def frames(spark):
    """The raw fixture tables as DataFrames of text columns."""
    players = spark.createDataFrame(PLAYERS, ", ".join(f"`{c}` string" for c in PLAYER_COLUMNS))
    salaries = spark.createDataFrame(SALARIES, ", ".join(f"{c} string" for c in SALARY_COLUMNS))
    return players, salaries
