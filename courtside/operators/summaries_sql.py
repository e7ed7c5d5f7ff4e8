"""Expected-result SQL (DuckDB) for the league views, stated literally over salary history."""

from __future__ import annotations

from courtside.operators.base_sql import ratio2_sql, salary_number_sql, with_clean_tables

_SUMMARY = f"""summary AS (
  SELECT h.player_Id, count(*)::BIGINT AS count_Seasons, sum(h.amount) AS sum_Salary
  FROM history h JOIN roster c ON h.player_Id = c.player_Id GROUP BY h.player_Id
)"""

TEAM_SEASON_SALARY_AVERAGE_SQL = with_clean_tables(
    f"""SELECT draft_Team, season_Start, count(*)::BIGINT AS salary_rows,
  {ratio2_sql("sum(amount)", "count(amount)")} AS avg_salary
FROM history GROUP BY draft_Team, season_Start"""
)

POSITION_SEASON_SALARY_AVERAGE_SQL = with_clean_tables(
    f"""SELECT position, season_Start, count(*)::BIGINT AS salary_rows,
  {ratio2_sql("sum(amount)", "count(amount)")} AS avg_salary
FROM history GROUP BY position, season_Start"""
)

COLLEGE_SALARY_SUMMARY_SQL = with_clean_tables(
    f"""SELECT p.college, p.players, coalesce(m.salary_rows, 0)::BIGINT AS salary_rows, m.total_salary,
  {ratio2_sql("m.total_salary", "m.numeric_rows")} AS avg_salary
FROM (SELECT college, count(DISTINCT player_Id)::BIGINT AS players FROM roster GROUP BY college) p
LEFT JOIN (SELECT college, count(*) AS salary_rows, sum(amount) AS total_salary, count(amount) AS numeric_rows
           FROM history GROUP BY college) m ON p.college = m.college"""
)

DRAFT_ROUND_SALARY_SUMMARY_SQL = with_clean_tables(
    """SELECT r.draft_Round, count(*)::BIGINT AS players, count(s.sum_Salary)::BIGINT AS players_paid,
  avg(s.sum_Salary) AS mean_career_earnings
FROM summary s JOIN (SELECT DISTINCT player_Id, draft_Round FROM roster) r ON s.player_Id = r.player_Id
GROUP BY r.draft_Round""",
    _SUMMARY,
)

DRAFT_PICK_EARNINGS_CURVE_SQL = with_clean_tables(
    """SELECT r.draft_Pick, count(*)::BIGINT AS players, avg(s.sum_Salary) AS mean_career_earnings,
  quantile_cont(s.sum_Salary, 0.5) AS median_career_earnings
FROM summary s JOIN (SELECT DISTINCT player_Id, draft_Pick FROM roster) r ON s.player_Id = r.player_Id
WHERE s.sum_Salary IS NOT NULL
GROUP BY r.draft_Pick""",
    _SUMMARY,
)

DRAFT_YEAR_CLASS_SIZE_SQL = with_clean_tables(
    """SELECT draft_Year, count(*)::BIGINT AS roster_rows, count(DISTINCT player_Id)::BIGINT AS players,
  count(DISTINCT CASE WHEN draft_Round = 1 THEN player_Id END)::BIGINT AS first_round_players,
  count(DISTINCT draft_Team)::BIGINT AS teams
FROM roster GROUP BY draft_Year"""
)

COLLEGE_TEAM_FEED_SQL = with_clean_tables(
    """SELECT p.draft_Team, p.college, p.players, p.players / t.team_players AS share
FROM (SELECT draft_Team, college, count(DISTINCT player_Id)::BIGINT AS players FROM roster GROUP BY 1, 2) p
JOIN (SELECT draft_Team, count(DISTINCT player_Id) AS team_players FROM roster GROUP BY 1) t
  ON p.draft_Team = t.draft_Team"""
)

PAYING_TEAM_PAYROLL_SQL = f"""
SELECT team, season_start, count(*)::BIGINT AS salary_rows, count(DISTINCT player_id)::BIGINT AS players,
  sum({salary_number_sql("salary")}) AS payroll
FROM salaries_raw WHERE team IS NOT NULL AND season_start IS NOT NULL
GROUP BY team, season_start
"""

SEASON_TEAM_SALARY_ROLLUP_SQL = with_clean_tables(
    """SELECT 'team' AS level, season_Start, draft_Team, count(*)::BIGINT AS salary_rows, sum(amount) AS total_salary
FROM history GROUP BY season_Start, draft_Team
UNION ALL
SELECT 'season', season_Start, NULL, count(*)::BIGINT, sum(amount) FROM history GROUP BY season_Start
UNION ALL
SELECT 'all', NULL, NULL, count(*)::BIGINT, sum(amount) FROM history"""
)

TEAM_POSITION_PIVOT_SQL = with_clean_tables(
    """SELECT draft_Team,
  count(*) FILTER (WHERE position = 'Center')::BIGINT AS center,
  count(*) FILTER (WHERE position = 'Forward')::BIGINT AS forward,
  count(*) FILTER (WHERE position = 'Guard')::BIGINT AS guard,
  count(*) FILTER (WHERE position = 'Point Guard')::BIGINT AS point_guard,
  count(*) FILTER (WHERE position = 'Power Forward')::BIGINT AS power_forward,
  count(*) FILTER (WHERE position = 'Shooting Guard')::BIGINT AS shooting_guard,
  count(*) FILTER (WHERE position = 'Small Forward')::BIGINT AS small_forward,
  count(*) FILTER (WHERE position NOT IN ('Center', 'Forward', 'Guard', 'Point Guard', 'Power Forward',
                                          'Shooting Guard', 'Small Forward'))::BIGINT AS other_positions
FROM roster GROUP BY draft_Team"""
)

TOP_EARNERS_PER_TEAM_SQL = with_clean_tables(
    """SELECT draft_Team, team_rank, player_Id, sum_Salary, count_Seasons FROM (
  SELECT r.draft_Team, s.player_Id, s.sum_Salary, s.count_Seasons,
    row_number() OVER (PARTITION BY r.draft_Team ORDER BY s.sum_Salary DESC, s.player_Id) AS team_rank
  FROM summary s JOIN (SELECT DISTINCT player_Id, draft_Team FROM roster) r ON s.player_Id = r.player_Id
  WHERE s.sum_Salary IS NOT NULL)
WHERE team_rank <= 5""",
    _SUMMARY,
)

DRAFT_TEAM_PAY_SHARE_SQL = with_clean_tables(
    f"""SELECT draft_Team, players, total_pay,
  CASE WHEN total_pay IS NOT NULL THEN coalesce(own_sum, 0.0) END AS own_pay,
  CASE WHEN total_pay IS NOT NULL THEN coalesce(own_sum, 0.0) END / NULLIF(total_pay, 0) AS own_share
FROM (
  SELECT d.draft_Team, count(DISTINCT d.player_Id)::BIGINT AS players, sum(k.amount) AS total_pay,
    sum(CASE WHEN k.team = d.draft_Team THEN k.amount END) AS own_sum
  FROM (SELECT DISTINCT player_Id, draft_Team FROM roster) d
  JOIN (SELECT player_id, team, {salary_number_sql("salary")} AS amount FROM salaries_raw
        WHERE player_id IS NOT NULL AND salary IS NOT NULL AND season_start IS NOT NULL
          AND season_end IS NOT NULL) k
    ON d.player_Id = k.player_id
  GROUP BY d.draft_Team)"""
)

SEASON_PAYROLL_CONCENTRATION_SQL = f"""
WITH pay AS (
  SELECT team, season_start, player_id, sum({salary_number_sql("salary")}) AS pay FROM salaries_raw
  WHERE team IS NOT NULL AND season_start IS NOT NULL GROUP BY team, season_start, player_id
), paid AS (SELECT * FROM pay WHERE pay IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY team, season_start ORDER BY pay DESC, player_id NULLS LAST) AS r FROM paid
)
SELECT team, season_start, count(*)::BIGINT AS players, sum(pay) AS payroll,
  sum(pay) FILTER (WHERE r <= 3) AS top_pay, sum(pay) FILTER (WHERE r <= 3) / NULLIF(sum(pay), 0) AS top_share
FROM ranked GROUP BY team, season_start
"""
