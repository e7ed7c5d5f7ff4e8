"""The five salary metrics of a cohort, computed from pre-aggregated salaries.

Every metric is defined over *pairs*: a salary-history row (a roster row
joined to one of its player's salary records) paired with each cohort row of
the same player. Counts and sums over pairs factor per player:

    pairs of player p = cohort copies(p) * history roster copies(p) * salary rows(p)

so each job first aggregates the salary records per player (or per player and
season), which collapses a player holding millions of rows to one row on the
map side, and only then joins the small per-player tables. Nothing ever
shuffles the salary rows themselves.

All metrics take an optional ``by``: extra columns of the cohort that split
it into many cohorts (one per request, per team, ...). With ``by=()`` there is
one cohort, as in the single-team report. ``ordered=False`` skips the final
global sort when the result feeds another job.

Salary is text; ``salary_number`` reads decimal numerals and gives NULL for
anything else, so "n/a" counts as a salary row but adds nothing to a sum.
Wherever a metric takes ``salaries`` it also accepts ``salary_facts``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import (
    half_up_mean_of_cents,
    rounded_ratio,
    salary_number,
    to_cents,
)
from courtside.operators.cohorts import complete_row, history_roster


def salary_totals(salaries: DataFrame, keys: Sequence[str] = ("player_Id",)) -> DataFrame:
    """Salary rows, numeric rows and numeric sum per key.

    ``salaries`` is either clean salary rows or ``salary_facts`` (already
    summed per player and season), which is then summed further.
    """
    if "numeric_sum" in salaries.columns:
        return salaries.groupBy(*keys).agg(
            F.sum("rows").alias("rows"),
            F.sum("numeric_rows").alias("numeric_rows"),
            F.sum("numeric_sum").alias("numeric_sum"),
        )
    num = salary_number("salary")
    return salaries.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(num).alias("numeric_rows"),
        F.sum(num).alias("numeric_sum"),
    )


def salary_facts(salaries: DataFrame) -> DataFrame:
    """Clean salary rows summed per (player, season start).

    Every metric accepts this table in place of the salary rows, so a job
    computing several metrics reads the salary records once. Sums stay
    exact for salaries in whole cents below 2^53 cents.
    """
    return salary_totals(salaries, ("player_Id", "season_Start"))


def _copies(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _weighted(roster: DataFrame, cohort: DataFrame, by: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Per (by, keys): w = cohort copies * history-roster copies, for matching rows."""
    if cohort is roster and not by:
        # The whole roster as cohort: both counts come from one pass over it.
        complete = F.when(complete_row(roster), F.lit(1)).otherwise(F.lit(0))
        both = roster.groupBy(*keys).agg(F.count(F.lit(1)).alias("k"), F.sum(complete).alias("m"))
        return both.where(F.col("m") > 0).select(*keys, (F.col("k") * F.col("m")).alias("w"))
    k = _copies(cohort, [*by, *keys], "k")
    m = _copies(history_roster(roster), list(keys), "m")
    return k.join(m, list(keys), "inner").select(*by, *keys, (F.col("k") * F.col("m")).alias("w"))


def _default(cohort: DataFrame | None, roster: DataFrame) -> DataFrame:
    return roster if cohort is None else cohort


def player_salary_summary(
    roster: DataFrame,
    salaries: DataFrame,
    cohort: DataFrame | None = None,
    by: Sequence[str] = (),
    ordered: bool = True,
) -> DataFrame:
    """Per cohort player: salary rows, total salary and average salary per row.

    ``count_Seasons`` counts pairs (two rows in one season count twice),
    ``sum_Salary`` sums numeric salaries (NULL when none is numeric) and
    ``avg_Salary`` is their ratio rounded half up to cents. Highest average
    first, NULLs last.
    """
    cohort = _default(cohort, roster)
    w = _weighted(roster, cohort, by, ["player_Id"])
    t = salary_totals(salaries)
    out = w.join(t, "player_Id", "inner").select(
        *by,
        "player_Id",
        (F.col("rows") * F.col("w")).alias("count_Seasons"),
        (F.col("numeric_sum") * F.col("w")).alias("sum_Salary"),
    )
    out = out.withColumn("avg_Salary", rounded_ratio("sum_Salary", "count_Seasons"))
    return out.orderBy(*by, F.col("avg_Salary").desc_nulls_last(), "player_Id") if ordered else out


def draft_class_earnings(
    roster: DataFrame,
    salaries: DataFrame,
    cohort: DataFrame | None = None,
    by: Sequence[str] = (),
    ordered: bool = True,
) -> DataFrame:
    """Per (drafting team, draft year): what that draft class earned, from any payer.

    Pairs match on player, drafting team and draft year. ``total_Salary`` is
    the unrounded sum of numeric salaries, NULL when none is numeric.
    """
    cohort = _default(cohort, roster)
    keys = ["player_Id", "draft_Team", "draft_Year"]
    w = _weighted(roster, cohort, by, keys)
    t = salary_totals(salaries)
    out = (
        w.join(t, "player_Id", "inner")
        .groupBy(*by, "draft_Team", "draft_Year")
        .agg(F.sum(F.col("numeric_sum") * F.col("w")).alias("total_Salary"))
    )
    return out.orderBy(*by, "draft_Year", "draft_Team") if ordered else out


def season_salary_average(
    roster: DataFrame,
    salaries: DataFrame,
    cohort: DataFrame | Callable[[DataFrame], DataFrame] | None = None,
    by: Sequence[str] = (),
    ordered: bool = True,
    facts: Sequence[str] = (),
) -> DataFrame:
    """Per season start: mean numeric salary of the cohort's pairs, to cents.

    Non-numeric salaries are neither summed nor counted; NULL when a season
    has no numeric salary.

    ``cohort`` may be a function that selects rows by their ``facts`` (roster
    columns) alone, adds ``by`` and carries other columns along. Pairs are
    then summed per player before it selects, so that many cohorts with the
    same players do not each bring them to a shuffle.
    """
    select = cohort if callable(cohort) else None
    split = facts if select else by
    w = _weighted(roster, roster if select else _default(cohort, roster), split, ["player_Id"])
    ts = salary_totals(salaries, ("player_Id", "season_Start"))
    sums = w.join(ts, "player_Id", "inner").select(
        *split, "season_Start", (F.col("numeric_sum") * F.col("w")).alias("s"), (F.col("numeric_rows") * F.col("w")).alias("n")
    )
    out = (
        (select(sums) if select else sums)
        .groupBy(*by, "season_Start")
        .agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
        .select(*by, "season_Start", rounded_ratio("s", "n").alias("avg_Salary_YR"))
    )
    return out.orderBy(*by, "season_Start") if ordered else out


def salary_per_game(
    roster: DataFrame, salaries: DataFrame, cohort: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Per (cohort player, career games): games per salary row and salary per game.

    ``avg_Games`` = career games / pairs on (player, career games), rounded
    to cents; the salary columns come from ``player_salary_summary`` of the
    same cohort; ``avg_salary_per_g`` = rounded ``avg_Salary`` / rounded
    ``avg_Games``, rounded again (NULL for zero games). Unordered.
    """
    cohort = _default(cohort, roster)
    games = _weighted(roster, cohort, by, ["player_Id", "career_G"]).withColumnRenamed("w", "game_pairs")
    players = _weighted(roster, cohort, by, ["player_Id"])
    # Both kinds of pairs are counted before the salaries join, which are then read once.
    out = games.join(players, [*by, "player_Id"], "inner").join(salary_totals(salaries), "player_Id", "inner")
    out = out.select(
        *by,
        "player_Id",
        rounded_ratio(F.col("career_G"), F.col("rows") * F.col("game_pairs")).alias("avg_Games"),
        (F.col("rows") * F.col("w")).alias("count_Seasons"),
        (F.col("numeric_sum") * F.col("w")).alias("sum_Salary"),
    )
    out = out.withColumn("avg_Salary", rounded_ratio("sum_Salary", "count_Seasons"))
    return out.withColumn("avg_salary_per_g", rounded_ratio("avg_Salary", "avg_Games"))


def point_costs(
    roster: DataFrame, salaries: DataFrame, cohort: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Per player: salary per game per career point in ``cents``, and how many cohort rows ``k`` have it.

    Each (salary-per-game row, cohort row of the player) pair gives
    ``avg_salary_per_g / career_PTS`` rounded to cents (NULL for zero points).
    """
    cohort = _default(cohort, roster)
    spg = salary_per_game(roster, salaries, cohort, by).select(*by, "player_Id", "avg_salary_per_g")
    attrs = _copies(cohort, [*by, "player_Id", "career_PTS", "draft_Team"], "k")
    return spg.join(attrs, [*by, "player_Id"], "inner").select(
        *by,
        "player_Id",
        "draft_Team",
        "k",
        to_cents(rounded_ratio("avg_salary_per_g", "career_PTS")).alias("cents"),
    )


def summed_costs(costs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``point_costs`` summed per key: ``cents_sum`` over ``n`` rows that have a value."""
    return costs.groupBy(*keys).agg(
        F.sum(F.col("cents") * F.col("k")).alias("cents_sum"),
        F.sum(F.when(F.col("cents").isNotNull(), F.col("k"))).alias("n"),
    )


def team_cost_per_point(
    roster: DataFrame,
    salaries: DataFrame,
    cohort: DataFrame | None = None,
    by: Sequence[str] = (),
    ordered: bool = True,
) -> DataFrame:
    """Per drafting team: unweighted mean over players of salary per game per point.

    The mean of ``point_costs`` is exact in whole cents, then rounded half up;
    a team whose values are all NULL stays, with NULL. Highest first.
    """
    out = summed_costs(point_costs(roster, salaries, cohort, by), [*by, "draft_Team"])
    out = out.select(*by, "draft_Team", half_up_mean_of_cents("cents_sum", "n").alias("avg_dollars_point"))
    return out.orderBy(*by, F.col("avg_dollars_point").desc_nulls_last(), "draft_Team") if ordered else out
