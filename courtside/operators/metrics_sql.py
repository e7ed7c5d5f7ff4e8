"""Expected-result SQL (DuckDB) for cleaning, salary history and the five salary metrics.

Written literally over pairs of history rows and cohort rows (the whole
roster), as the definitions read; the Spark jobs compute the same numbers
from per-player aggregates.
"""

from __future__ import annotations

from courtside.operators.base_sql import ratio2_sql, with_clean_tables

CLEAN_SALARIES_SQL = with_clean_tables("SELECT player_Id, salary, season_End, season_Start FROM clean_salaries")

SALARY_HISTORY_TABLE_SQL = with_clean_tables(
    "SELECT season_Start, count(*)::BIGINT AS row_count FROM history GROUP BY season_Start"
)

REJECTED_SALARY_ROWS_SQL = """
SELECT player_id AS player_Id,
  list_filter([
    CASE WHEN player_id IS NULL THEN 'player_Id' END,
    CASE WHEN salary IS NULL THEN 'salary' END,
    CASE WHEN season_end IS NULL THEN 'season_End' END,
    CASE WHEN season_start IS NULL THEN 'season_Start' END], lambda x: x IS NOT NULL) AS failed_columns
FROM salaries_raw
WHERE player_id IS NULL OR salary IS NULL OR season_end IS NULL OR season_start IS NULL
"""

_PAIRS = "pairs AS (SELECT h.* FROM history h JOIN roster c ON h.player_Id = c.player_Id)"

_SUMMARY = f"""summary AS (
  SELECT player_Id, count(*)::BIGINT AS count_Seasons, sum(amount) AS sum_Salary,
    {ratio2_sql("sum(amount)", "count(*)")} AS avg_Salary
  FROM pairs GROUP BY player_Id
)"""

PLAYER_SALARY_SUMMARY_SQL = with_clean_tables(
    "SELECT * FROM summary ORDER BY avg_Salary DESC NULLS LAST, player_Id", f"{_PAIRS},\n{_SUMMARY}"
)

DRAFT_CLASS_EARNINGS_SQL = with_clean_tables(
    """SELECT h.draft_Team, h.draft_Year, sum(h.amount) AS total_Salary
FROM history h JOIN roster c
  ON h.player_Id = c.player_Id AND h.draft_Team = c.draft_Team AND h.draft_Year = c.draft_Year
GROUP BY h.draft_Team, h.draft_Year ORDER BY h.draft_Year, h.draft_Team"""
)

SEASON_SALARY_AVERAGE_SQL = with_clean_tables(
    f"""SELECT season_Start, {ratio2_sql("sum(amount)", "count(amount)")} AS avg_Salary_YR
FROM pairs GROUP BY season_Start ORDER BY season_Start""",
    _PAIRS,
)

_SALARY_PER_GAME = f"""games AS (
  SELECT h.player_Id, h.career_G, {ratio2_sql("h.career_G", "count(*)")} AS avg_Games
  FROM history h JOIN roster c ON h.player_Id = c.player_Id AND h.career_G = c.career_G
  GROUP BY h.player_Id, h.career_G
),
spg AS (
  SELECT g.player_Id, g.avg_Games, s.count_Seasons, s.sum_Salary, s.avg_Salary,
    {ratio2_sql("s.avg_Salary", "g.avg_Games")} AS avg_salary_per_g
  FROM games g LEFT JOIN summary s ON g.player_Id = s.player_Id
)"""

# CTEs ending in ``spg``, the salary-per-game table of the whole roster.
SALARY_PER_GAME_CTES = f"{_PAIRS},\n{_SUMMARY},\n{_SALARY_PER_GAME}"

SALARY_PER_GAME_SQL = with_clean_tables("SELECT * FROM spg", SALARY_PER_GAME_CTES)

_COST_PER_POINT = f"""points AS (
  SELECT c.draft_Team, {ratio2_sql("p.avg_salary_per_g", "c.career_PTS")} AS dp
  FROM spg p JOIN roster c ON p.player_Id = c.player_Id
),
cents AS (
  SELECT draft_Team, sum(CAST(round(dp * 100) AS BIGINT))::HUGEINT AS s, count(dp)::HUGEINT AS n
  FROM points GROUP BY draft_Team
)"""

TEAM_COST_PER_POINT_SQL = with_clean_tables(
    """SELECT draft_Team,
  CASE WHEN n > 0 THEN (sign(s) * ((2 * abs(s) + n) // (2 * n)))::DOUBLE / 100 END AS avg_dollars_point
FROM cents ORDER BY avg_dollars_point DESC NULLS LAST, draft_Team""",
    f"{_PAIRS},\n{_SUMMARY},\n{_SALARY_PER_GAME},\n{_COST_PER_POINT}",
)


def _missing_sql(column: str, double: bool) -> str:
    nan = f' OR isnan("{column}")' if double else ""
    return f"""CASE WHEN "{column}" IS NULL{nan} THEN '{column}' END"""


_ROSTER_DOUBLES = ("career_Ast", "career_FG%", "career_FG3%", "career_FT%", "career_PTS", "career_TRB")
_ROSTER_ORDER = (
    "player_Id", "career_Ast", "career_FG%", "career_FG3%", "career_FT%", "career_G", "career_PTS", "career_TRB",
    "college", "draft_Pick", "draft_Round", "draft_Team", "draft_Year", "player_Name", "position",
)

REJECTED_PLAYER_ROWS_SQL = with_clean_tables(
    "SELECT player_Id, failed_columns FROM (SELECT player_Id, list_filter(["
    + ", ".join(_missing_sql(c, c in _ROSTER_DOUBLES) for c in _ROSTER_ORDER)
    + "], lambda x: x IS NOT NULL) AS failed_columns FROM typed_players) WHERE len(failed_columns) > 0"
)

CLEAN_PLAYERS_SQL = with_clean_tables("SELECT * FROM clean_players")

DRAFT_NUMBERS_SQL = with_clean_tables("SELECT * FROM roster")

SALARY_HISTORY_SQL = with_clean_tables(
    "SELECT player_Id, career_Ast, \"career_FG%\", \"career_FG3%\", \"career_FT%\", career_G, career_PTS, career_TRB, "
    "college, draft_Pick, draft_Round, draft_Team, draft_Year, player_Name, position, salary, season_End, season_Start "
    "FROM history"
)

# Per drafting team: rows of each per-team report section (cohort of that team only).
_TEAM_SECTION_COUNTS = """teams AS (SELECT DISTINCT draft_Team FROM roster WHERE draft_Team IS NOT NULL),
section_counts AS (
  SELECT t.draft_Team, 'cohort' AS section,
    (SELECT count(*) FROM roster r WHERE r.draft_Team = t.draft_Team)::BIGINT AS row_count FROM teams t
  UNION ALL
  SELECT t.draft_Team, 'draft_class_earnings',
    (SELECT count(DISTINCT h.draft_Year) FROM history h JOIN roster c
       ON h.player_Id = c.player_Id AND h.draft_Team = c.draft_Team AND h.draft_Year = c.draft_Year
     WHERE c.draft_Team = t.draft_Team)::BIGINT FROM teams t
  UNION ALL
  SELECT t.draft_Team, 'season_salary_average',
    (SELECT count(DISTINCT h.season_Start) FROM history h JOIN roster c ON h.player_Id = c.player_Id
     WHERE c.draft_Team = t.draft_Team)::BIGINT FROM teams t
  UNION ALL
  SELECT t.draft_Team, 'salary_per_game',
    (SELECT count(*) FROM (SELECT DISTINCT h.player_Id, h.career_G FROM history h JOIN roster c
       ON h.player_Id = c.player_Id AND h.career_G = c.career_G WHERE c.draft_Team = t.draft_Team))::BIGINT
    FROM teams t
)"""

TEAM_REPORTS_ALL_TEAMS_SQL = with_clean_tables("SELECT draft_Team, section, row_count FROM section_counts", _TEAM_SECTION_COUNTS)

TEAM_REPORT_SQL = with_clean_tables(
    """SELECT section, row_count FROM section_counts
WHERE draft_Team = (SELECT draft_Team FROM roster WHERE draft_Team IS NOT NULL
                    GROUP BY draft_Team ORDER BY count(*) DESC, draft_Team LIMIT 1)
UNION ALL
SELECT 'team_cost_per_point', count(DISTINCT draft_Team)::BIGINT FROM roster r
WHERE EXISTS (SELECT 1 FROM history h WHERE h.player_Id = r.player_Id)""",
    _TEAM_SECTION_COUNTS,
)
