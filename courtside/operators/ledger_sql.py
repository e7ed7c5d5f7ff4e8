"""Expected-result SQL (DuckDB) for the salary ledger, the player master and what is computed from them."""

from __future__ import annotations

from courtside.operators.base_sql import CLEAN_TABLES_SQL, with_clean_tables
from courtside.operators.requests_sql import COHORT_REQUEST_MEMBERS_SQL
from courtside.sources.tables import PLAYER_RAW_COLUMNS

_BLANKS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_BARE = f"regexp_replace(trim(salary, {_BLANKS}), '^\\$', '')"
_BARE = f"regexp_replace(regexp_replace({_BARE}, '([0-9]),([0-9])', '\\1\\2', 'g'), '([0-9]),([0-9])', '\\1\\2', 'g')"

LEDGER_TABLES_SQL = f"""
records AS (SELECT DISTINCT * FROM salaries_raw),
amounts AS (
  SELECT *, CASE WHEN regexp_full_match({_BARE}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST({_BARE} AS DOUBLE) END AS amount
  FROM records
),
ids AS (SELECT DISTINCT id, lower(trim(id, {_BLANKS})) AS key FROM players_raw),
mended AS (
  SELECT player_id, CASE
      WHEN player_id IN (SELECT id FROM ids) THEN player_id
      WHEN (SELECT count(*) FROM ids WHERE key = lower(trim(player_id, {_BLANKS}))) = 1
        THEN (SELECT min(id) FROM ids WHERE key = lower(trim(player_id, {_BLANKS})))
      ELSE player_id END AS player_Id_mended
  FROM (SELECT DISTINCT player_id FROM amounts)
),
ledger AS (
  SELECT player_Id_mended AS player_Id, season_start AS season_Start, team,
    player_Id_mended IN (SELECT id FROM ids) AS known_player, count(*)::BIGINT AS payments, sum(amount) AS amount
  FROM amounts JOIN mended USING (player_id)
  WHERE amount IS NOT NULL AND season_start IS NOT NULL
  GROUP BY ALL
)"""


def with_ledger(body: str, extra_ctes: str = "") -> str:
    """A full query: the ledger's tables, optional further ones, then ``body``."""
    return f"WITH {LEDGER_TABLES_SQL.strip()}{extra_ctes and ','}\n{extra_ctes}\n{body}"


REPAIRED_SALARY_LEDGER_SQL = with_ledger("SELECT * FROM ledger")


def _settled(column: str) -> str:
    number = f"CASE WHEN regexp_full_match({column}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*') THEN TRY_CAST({column} AS DOUBLE) END"
    first = f"{number} DESC NULLS LAST, " if column == "career_g" else ""
    return f"""(SELECT {column} FROM copies c WHERE c.id = p.id GROUP BY {column}
    ORDER BY ({column} IS NULL)::INT * 2 + coalesce({column} = '-', false)::INT, {first}count(*) DESC, {column} LIMIT 1) AS {column}"""


# The empty first part gives the columns the order of the raw table.
PLAYER_MASTER_SQL = f"""WITH copies AS (SELECT DISTINCT * FROM players_raw)
SELECT * FROM players_raw WHERE false UNION ALL BY NAME SELECT id, {", ".join(_settled(c) for c in PLAYER_RAW_COLUMNS if c != "id")}
FROM (SELECT DISTINCT id FROM copies) p"""

ERA_ADJUSTED_CAREER_EARNINGS_SQL = with_ledger(
    """SELECT player_Id, count(*)::BIGINT AS seasons, sum(pay) AS career_earnings,
  sum(CASE WHEN mean = 0 THEN 0 ELSE pay / mean END) AS adjusted_earnings
FROM (SELECT *, avg(pay) OVER (PARTITION BY season_Start) AS mean FROM pays)
GROUP BY player_Id ORDER BY adjusted_earnings DESC, player_Id""",
    "pays AS (SELECT player_Id, season_Start, sum(amount) AS pay FROM ledger GROUP BY ALL)",
)

_YEARS = """years AS (
  SELECT player_Id, CAST(season_Start AS INTEGER) AS season, team, amount FROM ledger
  WHERE team IS NOT NULL AND regexp_full_match(season_Start, '[0-9]{4}')
)"""

TEAM_CHANGE_PAY_EFFECT_SQL = with_ledger(
    """SELECT now.season, NOT list_has_any(now.teams, before.teams) AS moved, count(*)::BIGINT AS players,
  count(*) FILTER (now.pay > before.pay)::BIGINT AS raised, median(now.pay / before.pay) AS median_ratio
FROM pays now JOIN pays before ON now.player_Id = before.player_Id AND now.season = before.season + 1
WHERE before.pay > 0 GROUP BY ALL""",
    _YEARS + ", pays AS (SELECT player_Id, season, sum(amount) AS pay, list(DISTINCT team) AS teams FROM years GROUP BY ALL)",
)

PAYROLL_CHANGE_BRIDGE_SQL = with_ledger(
    """SELECT t.team, t.season, coalesce(sum(n.pay), 0) AS payroll, coalesce(sum(b.pay), 0) AS prev_payroll,
  count(*) FILTER (b.pay IS NULL)::BIGINT AS arrivals, coalesce(sum(n.pay) FILTER (b.pay IS NULL), 0) AS arrivals_pay,
  count(*) FILTER (n.pay IS NULL)::BIGINT AS departures, coalesce(sum(b.pay) FILTER (n.pay IS NULL), 0) AS departures_pay,
  count(n.pay + b.pay)::BIGINT AS retained, coalesce(sum(n.pay - b.pay), 0) AS retained_change
FROM (SELECT DISTINCT team, season, player_Id FROM (SELECT team, season, player_Id FROM pays
        UNION ALL SELECT team, season + 1, player_Id FROM pays)) t
  LEFT JOIN pays n ON n.team = t.team AND n.season = t.season AND n.player_Id = t.player_Id
  LEFT JOIN pays b ON b.team = t.team AND b.season = t.season - 1 AND b.player_Id = t.player_Id
GROUP BY t.team, t.season HAVING count(n.pay) > 0""",
    _YEARS + ", pays AS (SELECT team, season, player_Id, sum(amount) AS pay FROM years GROUP BY ALL)",
)

DRAFT_TEAM_VALUE_SQL = f"""WITH {CLEAN_TABLES_SQL.strip()}, {LEDGER_TABLES_SQL.strip()},
earned AS (SELECT player_Id, sum(amount) AS earnings FROM ledger GROUP BY player_Id),
draftees AS (
  SELECT d.*, coalesce(earnings, 0) AS earnings, earnings IS NOT NULL AS paid
  FROM (SELECT DISTINCT player_Id, draft_Team, draft_Year, draft_Round FROM roster
        WHERE draft_Team IS NOT NULL AND draft_Year IS NOT NULL AND draft_Round IS NOT NULL) d LEFT JOIN earned USING (player_Id)
),
classes AS (
  SELECT draft_Year, draft_Round, avg(earnings) AS mean, median(earnings) AS middle FROM draftees GROUP BY ALL HAVING bool_or(paid)
),
judged AS (SELECT *, (earnings > middle)::INT AS hit FROM draftees JOIN classes USING (draft_Year, draft_Round)),
shares AS (SELECT draft_Year, draft_Round, avg(hit) AS share FROM judged GROUP BY ALL)
SELECT draft_Team, count(*)::BIGINT AS draftees, sum(earnings)::DOUBLE AS total_earnings, sum(mean) AS expected_earnings,
  sum(earnings) / nullif(sum(mean), 0) AS earnings_ratio, sum(hit)::BIGINT AS hits, sum(share) AS expected_hits
FROM judged JOIN shares USING (draft_Year, draft_Round) GROUP BY draft_Team"""

CAREER_SURVIVAL_BY_ROUND_SQL = with_clean_tables(
    """SELECT draft_Round, seasons, at_risk, ended,
  (SELECT product(1 - e.ended / e.at_risk) FROM risks e WHERE e.draft_Round = r.draft_Round AND e.seasons <= r.seasons) AS survival
FROM risks r""",
    """spans AS (
  SELECT player_Id, min(y) AS first, max(y) AS last
  FROM (SELECT player_Id, TRY_CAST(season_Start AS INTEGER) AS y FROM clean_salaries WHERE regexp_matches(season_Start, '^[0-9]+$'))
  WHERE y IS NOT NULL GROUP BY player_Id
),
careers AS (
  SELECT draft_Round, last - first + 1 AS length, last < (SELECT max(last) FROM spans) AS over
  FROM spans JOIN (SELECT DISTINCT player_Id, draft_Round FROM roster WHERE draft_Round IS NOT NULL) USING (player_Id)
  WHERE first > (SELECT min(first) FROM spans)
),
risks AS (
  SELECT draft_Round, length AS seasons, (SELECT count(*) FROM careers c WHERE c.draft_Round = t.draft_Round AND c.length >= t.length) AS at_risk,
    count(*) FILTER (over) AS ended
  FROM careers t GROUP BY draft_Round, length
)""",
)

COHORT_PAY_ALERTS_SQL = f"""WITH members AS ({COHORT_REQUEST_MEMBERS_SQL}), {LEDGER_TABLES_SQL.strip()},
pays AS (SELECT player_Id, season_Start, sum(amount) AS pay FROM ledger GROUP BY ALL),
changes AS (
  SELECT *, lag(season_Start) OVER w AS prev_season, lag(pay) OVER w AS prev_pay FROM pays
  WINDOW w AS (PARTITION BY player_Id ORDER BY season_Start)
)
SELECT DISTINCT request_id, player_Id, season_Start, pay, prev_season, prev_pay
FROM changes JOIN members USING (player_Id)
WHERE season_Start = (SELECT max(season_Start) FROM ledger) AND prev_pay > 0 AND pay >= 2 * prev_pay"""


DROPOUT_WARNING_BACKTEST_SQL = with_ledger(
    """SELECT season, share, count(*)::BIGINT AS judged, count(*) FILTER (gone)::BIGINT AS dropped,
  count(*) FILTER (pay <= share * before)::BIGINT AS warnings, count(*) FILTER (gone AND pay <= share * before)::BIGINT AS hits,
  count(*) FILTER (gone AND pay <= share * before) / nullif(count(*) FILTER (pay <= share * before), 0) AS precision,
  count(*) FILTER (gone AND pay <= share * before) / nullif(count(*) FILTER (gone), 0) AS recall
FROM judged, (SELECT unnest([0.25, 0.5, 0.75, 1.0])::DOUBLE AS share)
WHERE before > 0 AND season < (SELECT max(season) FROM pays) GROUP BY season, share""",
    """pays AS (
  SELECT player_Id, CAST(season_Start AS INTEGER) AS season, sum(amount) AS pay FROM ledger
  WHERE regexp_full_match(season_Start, '[0-9]{4}') GROUP BY ALL
),
judged AS (
  SELECT *, (SELECT arg_max(b.pay, b.season) FROM pays b WHERE b.player_Id = p.player_Id AND b.season < p.season) AS before,
    NOT EXISTS (SELECT 1 FROM pays a WHERE a.player_Id = p.player_Id AND a.season = p.season + 1) AS gone
  FROM pays p
)""",
)

LEDGER_RECONCILIATION_SQL = with_ledger(
    """SELECT player_Id, coalesce(any_value(o.pay), 0) AS old_pay, coalesce(any_value(o.pay), 0) - coalesce(any_value(d.old), 0) AS copies,
  coalesce(any_value(d.new), 0) - coalesce(any_value(d.old), 0) AS reread,
  coalesce(any_value(l.pay), 0) - coalesce(any_value(d.new), 0) AS moved, coalesce(any_value(l.pay), 0) AS new_pay
FROM (SELECT player_id AS player_Id FROM salaries_raw UNION SELECT player_Id FROM ledger) p
  LEFT JOIN (SELECT player_id AS player_Id, sum(old) AS pay FROM old_values GROUP BY ALL) o USING (player_Id)
  LEFT JOIN once d USING (player_Id)
  LEFT JOIN (SELECT player_Id, sum(amount) AS pay FROM ledger GROUP BY ALL) l USING (player_Id)
GROUP BY player_Id""",
    """old_values AS (
  SELECT *, CASE WHEN season_start IS NOT NULL AND season_end IS NOT NULL
      AND regexp_full_match(salary, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*') THEN CAST(trim(salary) AS DOUBLE) ELSE 0 END AS old
  FROM salaries_raw
),
once AS (
  SELECT player_id AS player_Id, sum(old) AS old, sum(new) AS new FROM (
    SELECT DISTINCT v.*, CASE WHEN v.season_start IS NULL THEN 0 ELSE coalesce(a.amount, 0) END AS new
    FROM old_values v LEFT JOIN (SELECT DISTINCT salary, amount FROM amounts) a ON a.salary = v.salary
  ) GROUP BY ALL
)""",
)
