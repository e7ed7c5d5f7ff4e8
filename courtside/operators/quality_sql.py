"""Expected-result SQL (DuckDB) for the data checks and profiles."""

from __future__ import annotations

from courtside.operators.base_sql import lenient_int_sql, salary_number_sql, with_clean_tables
from courtside.operators.metrics_sql import SALARY_PER_GAME_CTES
from courtside.sources.tables import PLAYER_RAW_COLUMNS, SALARY_RAW_COLUMNS


def _profile_rows(table: str, columns: tuple[str, ...]) -> str:
    parts = [
        f"""SELECT '{table}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS total_rows,
  count(*) FILTER (WHERE "{c}" IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE "{c}" = '')::BIGINT AS empty,
  count(*) FILTER (WHERE "{c}" = '-')::BIGINT AS dashes, count(DISTINCT "{c}")::BIGINT AS distinct_values,
  max(length("{c}"))::INTEGER AS max_length FROM {table}"""
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


RAW_COLUMN_PROFILE_SQL = (
    _profile_rows("players_raw", PLAYER_RAW_COLUMNS) + "\nUNION ALL\n" + _profile_rows("salaries_raw", SALARY_RAW_COLUMNS)
)


def _stat_rows(source: str, columns: tuple[str, ...]) -> str:
    parts = [
        f"""SELECT '{c}' AS column_name, count("{c}")::BIGINT AS non_null,
  count(*) FILTER (WHERE "{c}" IS NULL)::BIGINT AS nulls, avg("{c}"::DOUBLE) AS mean,
  stddev_samp("{c}"::DOUBLE) AS stddev, min("{c}")::DOUBLE AS min,
  quantile_cont("{c}"::DOUBLE, 0.5) AS median, max("{c}")::DOUBLE AS max FROM {source}"""
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


CAREER_STAT_PROFILE_SQL = with_clean_tables(
    _stat_rows(
        "roster",
        ("career_Ast", "career_FG%", "career_FG3%", "career_FT%", "career_G", "career_PTS", "career_TRB",
         "draft_Pick", "draft_Round", "draft_Year"),
    )
)

METRIC_PROFILE_SQL = with_clean_tables(
    _stat_rows("spg", ("avg_Games", "count_Seasons", "sum_Salary", "avg_Salary", "avg_salary_per_g")),
    SALARY_PER_GAME_CTES,
)

DUPLICATE_PLAYER_IDS_SQL = f"""
SELECT id AS player_Id, sum(c)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows, count(*) > 1 AS conflicting
FROM (SELECT {", ".join(PLAYER_RAW_COLUMNS)}, count(*) AS c FROM players_raw GROUP BY ALL)
GROUP BY id HAVING sum(c) >= 2
"""

def _copy_conflict_rows(columns: tuple[str, ...]) -> str:
    parts = [
        f"""SELECT id AS player_Id, '{c}' AS column_name, count(*)::BIGINT AS copies,
  (count(*) - count("{c}"))::BIGINT AS null_copies, min("{c}") AS min_value, max("{c}") AS max_value
FROM players_raw GROUP BY id
HAVING count(*) >= 2 AND count(DISTINCT "{c}") + (count(*) > count("{c}"))::INTEGER > 1"""
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


# A column disagrees when its distinct values, NULL counted as one more, number two or more.
PLAYER_COPY_CONFLICTS_SQL = _copy_conflict_rows(tuple(c for c in PLAYER_RAW_COLUMNS if c != "id"))

# Ids and their counts found with correlated counts rather than grouping and joining back.
NAMESAKE_PLAYER_IDS_SQL = r"""
WITH per_id AS (
  SELECT id AS player_Id, min(k) AS name_key, min(d) AS born, count(DISTINCT d) AS dates
  FROM (
    SELECT id, lower(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS k,
      try_strptime(trim(birth_date), '%B %d, %Y')::DATE AS d
    FROM players_raw
  ) GROUP BY id
),
ids AS (
  SELECT player_Id, name_key, CASE WHEN dates = 1 THEN born END AS birth_date FROM per_id
  WHERE name_key IS NOT NULL AND name_key <> ''
)
SELECT a.player_Id, a.name_key, a.birth_date,
  (SELECT count(*) FROM ids b WHERE b.name_key = a.name_key)::BIGINT AS ids_with_name,
  CASE WHEN a.birth_date IS NOT NULL THEN
    (SELECT count(*) FROM ids b WHERE b.name_key = a.name_key AND b.birth_date = a.birth_date) END::BIGINT
    AS ids_with_name_and_birth_date
FROM ids a
WHERE (SELECT count(*) FROM ids b WHERE b.name_key = a.name_key) >= 2
"""

DUPLICATE_SALARY_ROWS_SQL = f"""
SELECT {", ".join(SALARY_RAW_COLUMNS)}, count(*)::BIGINT AS copies FROM salaries_raw GROUP BY ALL HAVING count(*) >= 2
"""

ORPHAN_SALARIES_SQL = with_clean_tables(
    """SELECT s.player_Id, count(*)::BIGINT AS salary_rows,
  bool_or(f.folded IS NOT NULL) AS near_match
FROM clean_salaries s
LEFT JOIN (SELECT DISTINCT lower(regexp_replace(player_Id, '^\\s+|\\s+$', '', 'g')) AS folded FROM roster) f
  ON lower(regexp_replace(s.player_Id, '^\\s+|\\s+$', '', 'g')) = f.folded
WHERE s.player_Id NOT IN (SELECT player_Id FROM roster)
GROUP BY s.player_Id"""
)

PLAYERS_WITHOUT_SALARY_SQL = with_clean_tables(
    """SELECT DISTINCT player_Id, draft_Team, draft_Year FROM roster
WHERE player_Id NOT IN (SELECT player_Id FROM clean_salaries)"""
)

NON_NUMERIC_SALARIES_SQL = with_clean_tables(
    f"""SELECT salary, count(*)::BIGINT AS rows, count(DISTINCT player_Id)::BIGINT AS players
FROM clean_salaries WHERE {salary_number_sql("salary")} IS NULL GROUP BY salary"""
)

SEASON_LABEL_CHECK_SQL = """
SELECT season, season_start, season_end, count(*)::BIGINT AS rows FROM salaries_raw
WHERE NOT coalesce(
  regexp_matches(season_start, '^[0-9]{4}$') AND regexp_matches(season_end, '^[0-9]{4}$')
  AND TRY_CAST(season_end AS INTEGER) = TRY_CAST(season_start AS INTEGER) + 1
  AND season = season_start || '-' || substring(season_end, 3, 2), false)
GROUP BY season, season_start, season_end
"""

DRAFT_TEXT_PARSE_CHECK_SQL = f"""
SELECT field, raw_value, count(*)::BIGINT AS rows FROM (
  SELECT 'draft_pick' AS field, draft_pick AS raw_value FROM players_raw
    WHERE draft_pick IS NOT NULL AND NOT regexp_matches(draft_pick, '[0-9]')
  UNION ALL
  SELECT 'draft_round', draft_round FROM players_raw
    WHERE draft_round IS NOT NULL AND NOT regexp_matches(draft_round, '[0-9]')
  UNION ALL
  SELECT 'draft_year', draft_year FROM players_raw
    WHERE draft_year IS NOT NULL AND {lenient_int_sql("substring(draft_year, 1, 4)")} IS NULL)
GROUP BY field, raw_value
"""

POSITION_DOMAIN_CHECK_SQL = with_clean_tables(
    """SELECT position, count(*)::BIGINT AS row_count,
  coalesce(position IN ('Center', 'Forward', 'Guard', 'Point Guard', 'Power Forward', 'Shooting Guard',
                        'Small Forward'), false) AS expected
FROM roster GROUP BY position"""
)

ROSTER_LOAD_AUDIT_SQL = with_clean_tables(
    """SELECT 'players_raw' AS stage, count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS distinct_players FROM players_raw
UNION ALL SELECT 'clean_players', count(*), count(DISTINCT player_Id) FROM clean_players
UNION ALL SELECT 'roster', count(*), count(DISTINCT player_Id) FROM roster
UNION ALL SELECT 'roster_complete', count(*), count(DISTINCT player_Id) FROM roster_complete
UNION ALL SELECT 'salaries_raw', count(*), count(DISTINCT player_id) FROM salaries_raw
UNION ALL SELECT 'clean_salaries', count(*), count(DISTINCT player_Id) FROM clean_salaries
UNION ALL SELECT 'salary_history', count(*), count(DISTINCT player_Id) FROM history"""
)
