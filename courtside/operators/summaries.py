"""League views: salary by team, position, college and draft slot, payrolls, pivots.

History-based views never materialise salary history: salary records are
reduced to one row per (player, season) first, then joined to the roster
attributes a view groups by. Each history row still counts once, because
every roster row of a player pairs with every one of that player's records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import EXPECTED_POSITIONS, rounded_ratio, salary_number
from courtside.operators.cohorts import history_roster
from courtside.operators.joins import null_safe_join
from courtside.operators.metrics import player_salary_summary, salary_totals
from courtside.operators.quantiles import interpolated_median
from courtside.session import ensure_checkpoint_dir


def history_rollup(
    roster: DataFrame, salaries: DataFrame, attrs: Sequence[str], per_season: bool = True
) -> DataFrame:
    """Salary history summed per roster row attributes (and season).

    Returns ``attrs`` (plus ``season_Start``), ``rows``, ``numeric_rows``
    and ``numeric_sum`` per (history roster row, player-season) pair, ready
    to be grouped further.
    """
    keys = ("player_Id", "season_Start") if per_season else ("player_Id",)
    per_player = salary_totals(salaries, keys)
    roster_side = history_roster(roster).select("player_Id", *[F.col(f"`{a}`") for a in attrs])
    return roster_side.join(per_player, "player_Id", "inner")


def _history_means(roster: DataFrame, salaries: DataFrame, attrs: Sequence[str]) -> DataFrame:
    rolled = history_rollup(roster, salaries, attrs)
    return rolled.groupBy(*attrs, "season_Start").agg(
        F.sum("rows").alias("salary_rows"),
        rounded_ratio(F.sum("numeric_sum"), F.sum("numeric_rows")).alias("avg_salary"),
    )


def team_season_salary_average(roster: DataFrame, salaries: DataFrame) -> DataFrame:
    """Per (drafting team, season): history rows and mean numeric salary, to cents."""
    return _history_means(roster, salaries, ["draft_Team"])


def position_season_salary_average(roster: DataFrame, salaries: DataFrame) -> DataFrame:
    """Per (cleaned position, season): history rows and mean numeric salary, to cents."""
    return _history_means(roster, salaries, ["position"])


def college_salary_summary(roster: DataFrame, salaries: DataFrame) -> DataFrame:
    """Per college: distinct players, history rows, total and mean numeric salary."""
    players = roster.groupBy("college").agg(F.countDistinct("player_Id").alias("players"))
    rolled = history_rollup(roster, salaries, ["college"], per_season=False)
    money = rolled.groupBy("college").agg(
        F.sum("rows").alias("salary_rows"),
        F.sum("numeric_sum").alias("total_salary"),
        F.sum("numeric_rows").alias("numeric_rows"),
    )
    return players.join(money, "college", "left").select(
        "college",
        "players",
        F.coalesce("salary_rows", F.lit(0)).cast("long").alias("salary_rows"),
        "total_salary",
        rounded_ratio("total_salary", "numeric_rows").alias("avg_salary"),
    )


def _summary_by_attribute(roster: DataFrame, salaries: DataFrame, attr: str) -> DataFrame:
    pss = player_salary_summary(roster, salaries, ordered=False)
    slots = roster.select("player_Id", attr).distinct()
    return pss.join(slots, "player_Id", "inner")


def draft_round_salary_summary(roster: DataFrame, salaries: DataFrame) -> DataFrame:
    """Per draft round: players with history, those paid, and their mean career earnings."""
    pairs = _summary_by_attribute(roster, salaries, "draft_Round")
    return pairs.groupBy("draft_Round").agg(
        F.count(F.lit(1)).alias("players"),
        F.count("sum_Salary").alias("players_paid"),
        F.avg("sum_Salary").alias("mean_career_earnings"),
    )


def draft_pick_earnings_curve(roster: DataFrame, salaries: DataFrame) -> DataFrame:
    """Per overall pick: paid players, mean and median career earnings (unrounded)."""
    ensure_checkpoint_dir(roster.sparkSession)
    # Stored once: the mean and the median both read these pairs.
    pairs = (
        _summary_by_attribute(roster, salaries, "draft_Pick")
        .where(F.col("sum_Salary").isNotNull())
        .select("draft_Pick", "sum_Salary")
        .checkpoint(eager=True)
    )
    stats = pairs.groupBy("draft_Pick").agg(
        F.count(F.lit(1)).alias("players"), F.avg("sum_Salary").alias("mean_career_earnings")
    )
    median = interpolated_median(pairs, ["draft_Pick"], "sum_Salary").withColumnRenamed(
        "median", "median_career_earnings"
    )
    return null_safe_join(stats, median, ["draft_Pick"], "left").select(
        "draft_Pick", "players", "mean_career_earnings", "median_career_earnings"
    )


def draft_year_class_size(roster: DataFrame) -> DataFrame:
    """Per draft year: roster rows, distinct players, distinct first-rounders, distinct teams."""
    return roster.groupBy("draft_Year").agg(
        F.count(F.lit(1)).alias("roster_rows"),
        F.countDistinct("player_Id").alias("players"),
        F.countDistinct(F.when(F.col("draft_Round") == 1, F.col("player_Id"))).alias("first_round_players"),
        F.countDistinct("draft_Team").alias("teams"),
    )


def college_team_feed(roster: DataFrame) -> DataFrame:
    """Per (drafting team, college): distinct players and their share of the team's players."""
    pairs = roster.select("draft_Team", "college", "player_Id").distinct()
    per_pair = pairs.groupBy("draft_Team", "college").agg(F.count(F.lit(1)).alias("players"))
    per_team = (
        roster.select("draft_Team", "player_Id").distinct().groupBy("draft_Team").agg(F.count(F.lit(1)).alias("team_players"))
    )
    return per_pair.join(per_team, "draft_Team", "inner").select(
        "draft_Team", "college", "players", (F.col("players") / F.col("team_players")).alias("share")
    )


def paying_team_payroll(salaries_raw: DataFrame) -> DataFrame:
    """Per (paying team, season start) of raw salaries: rows, distinct players, payroll."""
    rows = salaries_raw.where(F.col("team").isNotNull() & F.col("season_start").isNotNull())
    return rows.groupBy("team", "season_start").agg(
        F.count(F.lit(1)).alias("salary_rows"),
        F.countDistinct("player_id").alias("players"),
        F.sum(salary_number("salary")).alias("payroll"),
    )


def season_team_salary_rollup(roster: DataFrame, salaries: DataFrame) -> DataFrame:
    """Draftee salary by (season, drafting team), with season subtotals and a grand total."""
    rolled = history_rollup(roster, salaries, ["draft_Team"])
    agg = rolled.rollup("season_Start", "draft_Team").agg(
        F.sum("rows").alias("salary_rows"),
        F.sum("numeric_sum").alias("total_salary"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "team").when(F.col("gid") == 1, "season").otherwise("all")
    return agg.select(level.alias("level"), "season_Start", "draft_Team", "salary_rows", "total_salary")


# Output column for each expected position in the team pivot.
_POSITION_COLUMNS: tuple[tuple[str, str], ...] = tuple(
    (p, p.lower().replace(" ", "_")) for p in EXPECTED_POSITIONS
)


def team_position_pivot(roster: DataFrame) -> DataFrame:
    """Per drafting team: roster rows per expected position, plus all other labels."""
    counts = [F.count(F.when(F.col("position") == p, 1)).alias(name) for p, name in _POSITION_COLUMNS]
    other = F.count(F.when(~F.col("position").isin(list(EXPECTED_POSITIONS)) | F.col("position").isNull(), 1))
    return roster.groupBy("draft_Team").agg(*counts, other.alias("other_positions"))


def top_earners_per_team(roster: DataFrame, salaries: DataFrame, top: int = 5) -> DataFrame:
    """Per drafting team: the ``top`` drafted players by career salary, ties by id.

    The limit is applied per map partition before the shuffle too, so a team
    with many players never sends them all to one task.
    """
    pairs = _summary_by_attribute(roster, salaries, "draft_Team").where(F.col("sum_Salary").isNotNull())
    w = Window.partitionBy("draft_Team").orderBy(F.col("sum_Salary").desc(), F.col("player_Id").asc())
    return (
        pairs.withColumn("team_rank", F.row_number().over(w))
        .where(F.col("team_rank") <= top)
        .select("draft_Team", "team_rank", "player_Id", "sum_Salary", "count_Seasons")
    )


def draft_team_pay_share(roster: DataFrame, salaries_raw: DataFrame) -> DataFrame:
    """Per drafting team: draftees' recorded pay, and the part the drafting team paid."""
    kept = salaries_raw.where(
        F.col("player_id").isNotNull()
        & F.col("salary").isNotNull()
        & F.col("season_start").isNotNull()
        & F.col("season_end").isNotNull()
    )
    per_payer = kept.groupBy("player_id", "team").agg(F.sum(salary_number("salary")).alias("pay"))
    drafted = roster.select("player_Id", "draft_Team").distinct()
    pairs = drafted.join(per_payer, drafted["player_Id"] == per_payer["player_id"], "inner")
    own = F.when(F.col("team") == F.col("draft_Team"), F.col("pay"))
    agg = pairs.groupBy("draft_Team").agg(
        F.countDistinct(drafted["player_Id"]).alias("players"),
        F.sum("pay").alias("total_pay"),
        F.sum(own).alias("own_sum"),
    )
    own_pay = F.when(F.col("total_pay").isNotNull(), F.coalesce("own_sum", F.lit(0.0)))
    return agg.select(
        "draft_Team",
        "players",
        "total_pay",
        own_pay.alias("own_pay"),
        F.try_divide(own_pay, F.col("total_pay")).alias("own_share"),
    )


def season_payroll_concentration(salaries_raw: DataFrame, top: int = 3) -> DataFrame:
    """Per paying team and season: how much of the payroll its ``top`` best-paid players hold.

    Pay is summed per (team, season, player) first; players with numeric
    pay are ranked by it (ties by id) with the per-group limit applied before
    the shuffle. ``top_share`` is NULL when the payroll is NULL or 0.
    """
    rows = salaries_raw.where(F.col("team").isNotNull() & F.col("season_start").isNotNull())
    pay = rows.groupBy("team", "season_start", "player_id").agg(F.sum(salary_number("salary")).alias("pay"))
    paid = pay.where(F.col("pay").isNotNull())
    totals = paid.groupBy("team", "season_start").agg(
        F.count(F.lit(1)).alias("players"), F.sum("pay").alias("payroll")
    )
    w = Window.partitionBy("team", "season_start").orderBy(F.col("pay").desc(), F.col("player_id").asc_nulls_last())
    best = (
        paid.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= top)
        .groupBy("team", "season_start")
        .agg(F.sum("pay").alias("top_pay"))
    )
    return totals.join(best, ["team", "season_start"], "inner").select(
        "team", "season_start", "players", "payroll", "top_pay", F.try_divide("top_pay", "payroll").alias("top_share")
    )
