"""Expected-result SQL (DuckDB) for cohort requests, filtering the roster once per request."""

from __future__ import annotations

from courtside.operators.base_sql import ratio2_sql, with_clean_tables


def _cond(wanted: str, column: str) -> str:
    return f"(q.{wanted} IS NULL OR len(q.{wanted}) = 0 OR coalesce(list_contains(q.{wanted}, r.{column}), false))"


_MEMBERS = f"""members AS (
  SELECT q.request_id, r.*
  FROM cohort_requests q JOIN roster r ON
    {_cond("position", "position")} AND {_cond("college", "college")} AND {_cond("draft_team", "draft_Team")}
    AND {_cond("draft_round", "draft_Round")} AND {_cond("draft_pick", "draft_Pick")}
    AND {_cond("draft_year", "draft_Year")}
)"""

# Pairs of member rows and history rows of the same player.
_PAIRS = f"""{_MEMBERS},
pairs AS (
  SELECT m.request_id, h.* FROM members m JOIN history h ON m.player_Id = h.player_Id
)"""

COHORT_REQUEST_MEMBERS_SQL = with_clean_tables("SELECT request_id, player_Id FROM members", _MEMBERS)

COHORT_REQUEST_SUMMARY_SQL = with_clean_tables(
    f"""SELECT q.request_id, coalesce(m.member_rows, 0)::BIGINT AS member_rows,
  coalesce(m.distinct_players, 0)::BIGINT AS distinct_players, coalesce(p.salary_rows, 0)::BIGINT AS salary_rows,
  p.total_salary, {ratio2_sql("p.total_salary", "p.numeric_rows")} AS avg_salary
FROM cohort_requests q
LEFT JOIN (SELECT request_id, count(*) AS member_rows, count(DISTINCT player_Id) AS distinct_players
           FROM members GROUP BY request_id) m ON q.request_id = m.request_id
LEFT JOIN (SELECT request_id, count(*) AS salary_rows, sum(amount) AS total_salary, count(amount) AS numeric_rows
           FROM pairs GROUP BY request_id) p ON q.request_id = p.request_id""",
    _PAIRS,
)

COHORT_REQUEST_SEASON_AVERAGE_SQL = with_clean_tables(
    f"""SELECT request_id, season_Start, {ratio2_sql("sum(amount)", "count(amount)")} AS avg_Salary_YR
FROM pairs GROUP BY request_id, season_Start""",
    _PAIRS,
)

COHORT_REQUEST_DRAFT_CLASS_EARNINGS_SQL = with_clean_tables(
    """SELECT m.request_id, h.draft_Team, h.draft_Year, sum(h.amount) AS total_Salary
FROM members m JOIN history h
  ON m.player_Id = h.player_Id AND m.draft_Team = h.draft_Team AND m.draft_Year = h.draft_Year
GROUP BY m.request_id, h.draft_Team, h.draft_Year""",
    _MEMBERS,
)

_SUMMARY = f"""summary AS (
  SELECT request_id, player_Id, count(*)::BIGINT AS count_Seasons, sum(amount) AS sum_Salary,
    {ratio2_sql("sum(amount)", "count(*)")} AS avg_Salary
  FROM pairs GROUP BY request_id, player_Id
)"""

COHORT_REQUEST_TOP_EARNERS_SQL = with_clean_tables(
    """SELECT request_id, rank_in_request, player_Id, sum_Salary, count_Seasons FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY sum_Salary DESC, player_Id)::INTEGER AS rank_in_request
  FROM summary WHERE sum_Salary IS NOT NULL)
WHERE rank_in_request <= 5""",
    f"{_PAIRS},\n{_SUMMARY}",
)

COHORT_REQUEST_COST_PER_POINT_SQL = with_clean_tables(
    f"""SELECT request_id, draft_Team,
  CASE WHEN n > 0 THEN (sign(s) * ((2 * abs(s) + n) // (2 * n)))::DOUBLE / 100 END AS avg_dollars_point
FROM (SELECT request_id, draft_Team, sum(CAST(round(dp * 100) AS BIGINT))::HUGEINT AS s, count(dp)::HUGEINT AS n
      FROM (SELECT g.request_id, c.draft_Team, {ratio2_sql("g.avg_salary_per_g", "c.career_PTS")} AS dp
            FROM spg g JOIN members c ON g.request_id = c.request_id AND g.player_Id = c.player_Id)
      GROUP BY request_id, draft_Team)""",
    f"""{_PAIRS},
{_SUMMARY},
games AS (
  SELECT m.request_id, h.player_Id, h.career_G, {ratio2_sql("h.career_G", "count(*)")} AS avg_Games
  FROM members m JOIN history h ON m.player_Id = h.player_Id AND m.career_G = h.career_G
  GROUP BY m.request_id, h.player_Id, h.career_G
),
spg AS (
  SELECT g.request_id, g.player_Id, {ratio2_sql("s.avg_Salary", "g.avg_Games")} AS avg_salary_per_g
  FROM games g LEFT JOIN summary s ON g.request_id = s.request_id AND g.player_Id = s.player_Id
)""",
)

COHORT_REQUEST_VALIDATION_SQL = with_clean_tables(
    """SELECT DISTINCT request_id, field, value FROM (
  SELECT request_id, 'position' AS field, unnest(position) AS value FROM cohort_requests
  UNION ALL SELECT request_id, 'college', unnest(college) FROM cohort_requests
  UNION ALL SELECT request_id, 'draft_team', unnest(draft_team) FROM cohort_requests
  UNION ALL SELECT request_id, 'draft_round', CAST(unnest(draft_round) AS VARCHAR) FROM cohort_requests
  UNION ALL SELECT request_id, 'draft_pick', CAST(unnest(draft_pick) AS VARCHAR) FROM cohort_requests
  UNION ALL SELECT request_id, 'draft_year', CAST(unnest(draft_year) AS VARCHAR) FROM cohort_requests) e
WHERE value IS NULL OR NOT EXISTS (
  SELECT 1 FROM roster r WHERE
    (e.field = 'position' AND r.position = e.value) OR (e.field = 'college' AND r.college = e.value)
    OR (e.field = 'draft_team' AND r.draft_Team = e.value)
    OR (e.field = 'draft_round' AND CAST(r.draft_Round AS VARCHAR) = e.value)
    OR (e.field = 'draft_pick' AND CAST(r.draft_Pick AS VARCHAR) = e.value)
    OR (e.field = 'draft_year' AND CAST(r.draft_Year AS VARCHAR) = e.value))"""
)

COHORT_REQUEST_OVERLAP_SQL = with_clean_tables(
    """SELECT a.request_id AS request_a, b.request_id AS request_b, count(*)::BIGINT AS shared_rows,
  count(*) / (any_value(sa.n) + any_value(sb.n) - count(*)) AS jaccard
FROM d a JOIN d b ON a.request_id < b.request_id AND a.row_key = b.row_key
JOIN sizes sa ON sa.request_id = a.request_id JOIN sizes sb ON sb.request_id = b.request_id
GROUP BY a.request_id, b.request_id""",
    f"""{_MEMBERS},
d AS (SELECT DISTINCT request_id, md5(CAST(ROW(player_Id, career_Ast, "career_FG%", "career_FG3%", "career_FT%",
        career_G, career_PTS, career_TRB, college, draft_Pick, draft_Round, draft_Team, draft_Year, player_Name,
        position) AS VARCHAR)) AS row_key FROM members),
sizes AS (SELECT request_id, count(*) AS n FROM d GROUP BY request_id)""",
)
