"""Expected-result SQL (DuckDB) for contract spells and team transitions."""

from __future__ import annotations

_FACTS = """facts AS (
  SELECT DISTINCT player_id, team, TRY_CAST(season_start AS INTEGER) AS year FROM salaries_raw
  WHERE player_id IS NOT NULL AND team IS NOT NULL AND regexp_matches(season_start, '^[0-9]+$')
    AND TRY_CAST(season_start AS INTEGER) IS NOT NULL
)"""

CONTRACT_SPELLS_SQL = f"""WITH {_FACTS}
SELECT player_id, team, min(year)::INTEGER AS first_season, max(year)::INTEGER AS last_season,
  (max(year) - min(year) + 1)::INTEGER AS seasons
FROM (SELECT *, year - row_number() OVER (PARTITION BY player_id, team ORDER BY year) AS island FROM facts)
GROUP BY player_id, team, island
"""

TEAM_TRANSITIONS_SQL = f"""WITH {_FACTS}
SELECT a.team AS from_team, b.team AS to_team, count(*)::BIGINT AS moves,
  count(DISTINCT a.player_id)::BIGINT AS players
FROM facts a JOIN facts b ON a.player_id = b.player_id AND b.year = a.year + 1 AND a.team <> b.team
GROUP BY a.team, b.team
"""
