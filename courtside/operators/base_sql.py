"""Expected-result SQL (DuckDB dialect) for the cleaned tables, shared by every query's SQL.

The expected-result SQL states each query literally, over the raw tables
registered as views ``players_raw``, ``salaries_raw`` and
``cohort_requests``, without the pre-aggregation the Spark jobs use. Tests
run it in DuckDB and compare results with the Spark jobs.

DuckDB differs from Spark in a few built-ins, so the fragments below spell
the Spark behaviour out: rounding is half up on the shortest decimal form
of a double, a zero divisor gives NULL, integer text with a fraction is
truncated, and draft digits are the last three of the first digit run.
"""

from __future__ import annotations

from courtside.functions.columns import POSITION_RULES


def lenient_int_sql(x: str) -> str:
    """Integer from text with the fraction cut off; anything else NULL."""
    return (
        f"(CASE WHEN regexp_matches({x}, '^\\s*[+-]?[0-9]+(\\.[0-9]*)?\\s*$') "
        f"THEN TRY_CAST(regexp_extract({x}, '^\\s*([+-]?[0-9]+)', 1) AS INTEGER) "
        f"WHEN regexp_matches({x}, '^\\s*[+-]?\\.[0-9]+\\s*$') THEN 0 END)"
    )


def salary_number_sql(x: str) -> str:
    """Salary text as a double when it is a decimal numeral, else NULL."""
    return (
        f"(CASE WHEN regexp_matches({x}, '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*$') "
        f"THEN TRY_CAST(trim({x}) AS DOUBLE) END)"
    )


def round2_sql(x: str) -> str:
    """Half-up rounding to two places on the shortest decimal form of a double."""
    return f"(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE)"


def ratio2_sql(num: str, den: str) -> str:
    """num / den rounded to two places; NULL for a zero divisor."""
    return round2_sql(f"(({num})::DOUBLE / NULLIF(({den})::DOUBLE, 0))")


def draft_digits_sql(x: str) -> str:
    """Last three digits of the first digit run, as an integer."""
    return f"TRY_CAST(right(NULLIF(regexp_extract({x}, '[0-9]+', 0), ''), 3) AS INTEGER)"


def _position_sql(x: str) -> str:
    words = f"array_to_string(list_slice(regexp_split_to_array({x}, '\\s+'), 1, 2), ' ')"
    out = words
    for pattern, replacement in POSITION_RULES:
        out = f"regexp_replace({out}, '{pattern}', '{replacement}', 'g')"
    return out


# Typed players, clean players, roster, complete roster, clean salaries and history.
CLEAN_TABLES_SQL = f"""
typed_players AS (
  SELECT
    id AS player_Id,
    TRY_CAST(career_ast AS DOUBLE) AS career_Ast,
    CASE WHEN career_fg_pct = '-' THEN 0.0 ELSE TRY_CAST(career_fg_pct AS DOUBLE) END AS "career_FG%",
    CASE WHEN career_fg3_pct = '-' THEN 0.0 ELSE TRY_CAST(career_fg3_pct AS DOUBLE) END AS "career_FG3%",
    CASE WHEN career_ft_pct = '-' THEN 0.0 ELSE TRY_CAST(career_ft_pct AS DOUBLE) END AS "career_FT%",
    {lenient_int_sql("career_g")} AS career_G,
    TRY_CAST(career_pts AS DOUBLE) AS career_PTS,
    TRY_CAST(career_trb AS DOUBLE) AS career_TRB,
    college,
    draft_pick AS draft_Pick,
    draft_round AS draft_Round,
    draft_team AS draft_Team,
    {lenient_int_sql("substring(draft_year, 1, 4)")} AS draft_Year,
    name AS player_Name,
    position
  FROM players_raw
),
clean_players AS (
  SELECT * FROM typed_players
  WHERE player_Id IS NOT NULL
    AND career_Ast IS NOT NULL AND NOT isnan(career_Ast)
    AND "career_FG%" IS NOT NULL AND NOT isnan("career_FG%")
    AND "career_FG3%" IS NOT NULL AND NOT isnan("career_FG3%")
    AND "career_FT%" IS NOT NULL AND NOT isnan("career_FT%")
    AND career_G IS NOT NULL
    AND career_PTS IS NOT NULL AND NOT isnan(career_PTS)
    AND career_TRB IS NOT NULL AND NOT isnan(career_TRB)
    AND college IS NOT NULL AND draft_Pick IS NOT NULL AND draft_Round IS NOT NULL
    AND draft_Team IS NOT NULL AND draft_Year IS NOT NULL AND player_Name IS NOT NULL
    AND position IS NOT NULL
),
roster AS (
  SELECT player_Id, career_Ast, "career_FG%", "career_FG3%", "career_FT%", career_G, career_PTS,
    career_TRB, college, {draft_digits_sql("draft_Pick")} AS draft_Pick,
    {draft_digits_sql("draft_Round")} AS draft_Round, draft_Team, draft_Year, player_Name,
    {_position_sql("position")} AS position
  FROM clean_players
),
roster_complete AS (
  SELECT * FROM roster WHERE draft_Pick IS NOT NULL AND draft_Round IS NOT NULL
),
clean_salaries AS (
  SELECT player_id AS player_Id, salary, season_end AS season_End, season_start AS season_Start
  FROM salaries_raw
  WHERE player_id IS NOT NULL AND salary IS NOT NULL AND season_end IS NOT NULL AND season_start IS NOT NULL
),
history AS (
  SELECT r.*, s.salary, s.season_End, s.season_Start, {salary_number_sql("s.salary")} AS amount
  FROM roster_complete r JOIN clean_salaries s ON r.player_Id = s.player_Id
)"""


def with_clean_tables(body: str, extra_ctes: str = "") -> str:
    """A full query: the shared CTEs, optional extra CTEs, then ``body``."""
    extra = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {CLEAN_TABLES_SQL.strip()}{extra}\n{body}"
