"""Expected-result SQL (DuckDB) for the per-player and per-season views of clean salaries."""

from __future__ import annotations

from courtside.operators.base_sql import lenient_int_sql, round2_sql, salary_number_sql, with_clean_tables

_TOTALS = f"""totals AS (
  SELECT player_Id, season_Start, count(*)::BIGINT AS salary_rows,
    count({salary_number_sql("salary")})::BIGINT AS numeric_rows, sum({salary_number_sql("salary")}) AS total_salary
  FROM clean_salaries GROUP BY player_Id, season_Start
)"""

_NUMS = f"""nums AS (
  SELECT player_Id, season_Start, {salary_number_sql("salary")} AS v FROM clean_salaries
  WHERE {salary_number_sql("salary")} IS NOT NULL
)"""

PLAYER_SEASON_TOTALS_SQL = with_clean_tables("SELECT * FROM totals", _TOTALS)

PLAYER_SEASON_SALARY_CHANGE_SQL = with_clean_tables(
    """SELECT player_Id, season_Start, total_salary, prev_season, prev_total,
  total_salary - prev_total AS change, (total_salary - prev_total) / NULLIF(prev_total, 0) AS pct_change
FROM (SELECT player_Id, season_Start, total_salary,
        lag(season_Start) OVER w AS prev_season, lag(total_salary) OVER w AS prev_total
      FROM totals WHERE total_salary IS NOT NULL
      WINDOW w AS (PARTITION BY player_Id ORDER BY season_Start))""",
    _TOTALS,
)

PLAYER_CUMULATIVE_EARNINGS_SQL = with_clean_tables(
    """SELECT player_Id, season_Start,
  sum(total_salary) OVER w AS cumulative_salary, count(*) OVER w AS seasons_to_date
FROM totals
WINDOW w AS (PARTITION BY player_Id ORDER BY season_Start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""",
    _TOTALS,
)

SEASON_SALARY_RANK_SQL = with_clean_tables(
    """SELECT season_Start, player_Id, total_salary, salary_rank::INTEGER AS salary_rank, players_in_season,
  CASE WHEN players_in_season > 1 THEN (salary_rank - 1) / (players_in_season - 1) ELSE 0.0 END AS percentile
FROM (SELECT season_Start, player_Id, total_salary,
        rank() OVER (PARTITION BY season_Start ORDER BY total_salary DESC) AS salary_rank,
        count(*) OVER (PARTITION BY season_Start)::BIGINT AS players_in_season
      FROM totals WHERE total_salary IS NOT NULL)""",
    _TOTALS,
)

PLAYER_CAREER_SPAN_SQL = with_clean_tables(
    """SELECT player_Id, min(y) AS first_season, max(y) AS last_season, count(DISTINCT y)::INTEGER AS seasons,
  (max(y) - min(y) + 1 - count(DISTINCT y))::INTEGER AS gap_seasons, count(*)::BIGINT AS salary_rows
FROM (SELECT player_Id, TRY_CAST(season_Start AS INTEGER) AS y FROM clean_salaries
      WHERE regexp_matches(season_Start, '^[0-9]+$'))
WHERE y IS NOT NULL GROUP BY player_Id"""
)

TOP_PAID_PLAYERS_SQL = with_clean_tables(
    f"""SELECT overall_rank, player_Id, total_salary, salary_rows FROM (
  SELECT player_Id, total_salary, salary_rows,
    row_number() OVER (ORDER BY total_salary DESC, player_Id)::INTEGER AS overall_rank
  FROM (SELECT player_Id, sum({salary_number_sql("salary")}) AS total_salary, count(*)::BIGINT AS salary_rows
        FROM clean_salaries GROUP BY player_Id)
  WHERE total_salary IS NOT NULL)
WHERE overall_rank <= 100"""
)

SEASON_SALARY_PERCENTILES_SQL = with_clean_tables(
    """SELECT season_Start, n,
  max(v) FILTER (WHERE pos = greatest(1, ceil(0.5 * n))) AS p50,
  max(v) FILTER (WHERE pos = greatest(1, ceil(0.9 * n))) AS p90,
  max(v) FILTER (WHERE pos = greatest(1, ceil(0.99 * n))) AS p99,
  max(v) AS max_salary
FROM (SELECT season_Start, v, row_number() OVER (PARTITION BY season_Start ORDER BY v) AS pos,
        count(*) OVER (PARTITION BY season_Start)::BIGINT AS n FROM nums)
GROUP BY season_Start, n""",
    _NUMS,
)

SALARY_HISTOGRAM_BY_SEASON_SQL = with_clean_tables(
    """SELECT season_Start,
  CASE WHEN v >= 1 THEN (10::BIGINT ** (length(CAST(CAST(floor(v) AS DECIMAL(38,0)) AS VARCHAR)) - 1))::BIGINT
       ELSE 0 END AS lower_bound,
  count(*)::BIGINT AS salary_rows
FROM nums GROUP BY 1, 2""",
    _NUMS,
)

NUMERIC_TEXT_AGGREGATE_SQL = with_clean_tables(
    f"""SELECT season_Start, count(*)::BIGINT AS salary_rows, count({salary_number_sql("salary")})::BIGINT AS numeric_rows,
  sum({salary_number_sql("salary")}) AS sum_salary, avg({salary_number_sql("salary")}) AS avg_salary
FROM clean_salaries GROUP BY season_Start"""
)

# Age on February 1 of the season's second year; ids with two different birth dates are left out.
SALARY_BY_AGE_SQL = with_clean_tables(
    """SELECT age, count(*)::BIGINT AS players, sum(rows)::BIGINT AS salary_rows, sum(pay) AS total_salary,
  """ + round2_sql("sum(pay) / count(pay)") + """ AS avg_season_salary
FROM (
  SELECT (s.year + 1 - year(b.born)
          - CASE WHEN month(b.born) > 2 OR (month(b.born) = 2 AND day(b.born) > 1) THEN 1 ELSE 0 END)::INTEGER AS age,
    s.rows, s.pay
  FROM (
    SELECT player_Id, """ + lenient_int_sql("season_Start") + """ AS year, count(*) AS rows,
      sum(""" + salary_number_sql("salary") + """) AS pay
    FROM clean_salaries GROUP BY ALL
  ) s
  JOIN (
    SELECT id, min(d) AS born FROM (
      SELECT id, try_strptime(trim(birth_date), '%B %d, %Y')::DATE AS d FROM players_raw
    ) GROUP BY id HAVING count(DISTINCT d) = 1
  ) b ON s.player_Id = b.id
  WHERE s.year IS NOT NULL
)
GROUP BY age ORDER BY age"""
)

# Players whose roster copies disagree on draft round or year are left out.
DRAFT_ROUND_EXPERIENCE_CURVE_SQL = with_clean_tables(
    """SELECT r.draft_Round, s.year - r.draft_Year AS years_since_draft, count(*)::BIGINT AS players,
  sum(s.rows)::BIGINT AS salary_rows, sum(s.pay) AS total_salary,
  """ + round2_sql("sum(s.pay) / count(s.pay)") + """ AS avg_season_salary
FROM (
  SELECT player_Id, """ + lenient_int_sql("season_Start") + """ AS year, count(*) AS rows,
    sum(""" + salary_number_sql("salary") + """) AS pay
  FROM clean_salaries GROUP BY ALL
) s
JOIN (
  SELECT player_Id, min(draft_Round) AS draft_Round, min(draft_Year) AS draft_Year FROM roster
  WHERE draft_Round IS NOT NULL AND draft_Year IS NOT NULL
  GROUP BY player_Id HAVING count(DISTINCT draft_Round) = 1 AND count(DISTINCT draft_Year) = 1
) r ON s.player_Id = r.player_Id
WHERE s.year IS NOT NULL
GROUP BY ALL ORDER BY 1, 2"""
)

# Gini from ascending row numbers; tied values give the same sum in any order.
SEASON_SALARY_GINI_SQL = with_clean_tables(
    """SELECT season_Start, count(*)::BIGINT AS players, sum(total_salary) AS total_salary,
  CASE WHEN sum(total_salary) <> 0
    THEN sum((2 * i - n - 1) * total_salary) / (max(n) * sum(total_salary)) END AS gini
FROM (
  SELECT season_Start, total_salary,
    row_number() OVER (PARTITION BY season_Start ORDER BY total_salary, player_Id) AS i,
    count(*) OVER (PARTITION BY season_Start) AS n
  FROM totals WHERE total_salary IS NOT NULL
)
GROUP BY season_Start""",
    _TOTALS,
)
