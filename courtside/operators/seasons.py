"""Per player and per season views of clean salary records.

These read clean salaries directly (roster or not). Salary records are first
reduced to one row per (player, season), so the windows below run over at
most one row per season of a player, however many records the player has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import birth_date, lenient_int, rounded_ratio, salary_number
from courtside.operators.quantiles import nearest_rank_quantiles, rank_descending

# Percentiles reported per season, by output column.
SEASON_PERCENTILES: dict[str, float] = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def player_season_totals(salaries: DataFrame) -> DataFrame:
    """Per (player, season start): salary rows, numeric rows and numeric total."""
    num = salary_number("salary")
    return salaries.groupBy("player_Id", "season_Start").agg(
        F.count(F.lit(1)).alias("salary_rows"),
        F.count(num).alias("numeric_rows"),
        F.sum(num).alias("total_salary"),
    )


def player_season_salary_change(salaries: DataFrame) -> DataFrame:
    """Per paid (player, season): previous paid season and the change since it."""
    totals = player_season_totals(salaries).where(F.col("total_salary").isNotNull())
    w = Window.partitionBy("player_Id").orderBy("season_Start")
    prev_total = F.lag("total_salary").over(w)
    out = totals.select(
        "player_Id",
        "season_Start",
        "total_salary",
        F.lag("season_Start").over(w).alias("prev_season"),
        prev_total.alias("prev_total"),
    )
    change = F.col("total_salary") - F.col("prev_total")
    return out.select(
        "player_Id",
        "season_Start",
        "total_salary",
        "prev_season",
        "prev_total",
        change.alias("change"),
        F.try_divide(change, F.col("prev_total")).alias("pct_change"),
    )


def player_cumulative_earnings(salaries: DataFrame) -> DataFrame:
    """Per (player, season): earnings to date and seasons to date."""
    totals = player_season_totals(salaries)
    w = Window.partitionBy("player_Id").orderBy("season_Start").rowsBetween(Window.unboundedPreceding, 0)
    return totals.select(
        "player_Id",
        "season_Start",
        F.sum("total_salary").over(w).alias("cumulative_salary"),
        F.count(F.lit(1)).over(w).alias("seasons_to_date"),
    )


def season_salary_rank(salaries: DataFrame) -> DataFrame:
    """Rank paid players within each season by total salary (ties share a rank).

    ``percentile`` = (rank - 1) / (players - 1), 0 for a single player. The
    ranking is spread over value buckets, so a season with millions of paid
    players is not ranked in one task.
    """
    totals = player_season_totals(salaries).where(F.col("total_salary").isNotNull())
    ranked = rank_descending(totals.select("season_Start", "player_Id", "total_salary"), ["season_Start"], "total_salary")
    players = F.col("group_rows")
    return ranked.select(
        "season_Start",
        "player_Id",
        "total_salary",
        F.col("rank").alias("salary_rank"),
        players.alias("players_in_season"),
        F.when(players > 1, (F.col("rank") - 1) / (players - 1)).otherwise(F.lit(0.0)).alias("percentile"),
    )


def season_salary_gini(salaries: DataFrame) -> DataFrame:
    """Per season: paid players, their total pay and the Gini coefficient of player season pay.

    With pay sorted ascending as x_1..x_n, Gini = sum((2i - n - 1) x_i) / (n sum x),
    0 when everyone is paid the same and NULL when the total is 0. Ranks
    come from the bucketed ranking, so no season is sorted in one task;
    equal pay is then taken as one block per (season, value): a block of
    t rows at descending rank r holds ascending places n - r - t + 2 to
    n - r + 1 and adds t (n - 2r + 2 - t) x, whatever order its rows take.
    """
    totals = player_season_totals(salaries).where(F.col("total_salary").isNotNull())
    ranked = rank_descending(totals.select("season_Start", "player_Id", "total_salary"), ["season_Start"], "total_salary")
    blocks = ranked.groupBy("season_Start", "total_salary").agg(
        F.count(F.lit(1)).alias("t"), F.min("rank").alias("r"), F.max("group_rows").alias("n")
    )
    x, t, r, n = F.col("total_salary"), F.col("t"), F.col("r"), F.col("n")
    per_season = blocks.groupBy("season_Start").agg(
        F.sum("t").alias("players"),
        F.sum(t * x).alias("total_salary"),
        F.sum(t * (n - 2 * r + 2 - t) * x).alias("weighted"),
    )
    return per_season.select(
        "season_Start",
        "players",
        "total_salary",
        F.try_divide(F.col("weighted"), F.col("players") * F.col("total_salary")).alias("gini"),
    )


def player_career_span(salaries: DataFrame) -> DataFrame:
    """Per player: first and last season, seasons present, gaps and salary rows.

    Only rows whose season start is a plain integer year take part.
    """
    year = F.when(F.col("season_Start").rlike(r"^[0-9]+$"), F.col("season_Start").try_cast("int"))
    per_season = (
        salaries.select("player_Id", year.alias("year"))
        .where(F.col("year").isNotNull())
        .groupBy("player_Id", "year")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    span = per_season.groupBy("player_Id").agg(
        F.min("year").alias("first_season"),
        F.max("year").alias("last_season"),
        F.count(F.lit(1)).cast("int").alias("seasons"),
        F.sum("rows").alias("salary_rows"),
    )
    return span.select(
        "player_Id",
        "first_season",
        "last_season",
        "seasons",
        (F.col("last_season") - F.col("first_season") + 1 - F.col("seasons")).alias("gap_seasons"),
        "salary_rows",
    )


def top_paid_players(salaries: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` player ids by total numeric salary, ties by id."""
    num = salary_number("salary")
    totals = (
        salaries.groupBy("player_Id")
        .agg(F.sum(num).alias("total_salary"), F.count(F.lit(1)).alias("salary_rows"))
        .where(F.col("total_salary").isNotNull())
    )
    # A global ordering with a limit plans as a per-partition top-k then a final merge.
    best = totals.orderBy(F.col("total_salary").desc(), F.col("player_Id").asc()).limit(top)
    w = Window.orderBy(F.col("total_salary").desc(), F.col("player_Id").asc())
    return best.select(
        F.row_number().over(w).alias("overall_rank"), "player_Id", "total_salary", "salary_rows"
    )


def numeric_salaries(salaries: DataFrame) -> DataFrame:
    """``(player_Id, season_Start, salary_value)`` for clean rows with a numeric salary."""
    return salaries.select("player_Id", "season_Start", salary_number("salary").alias("salary_value")).where(
        F.col("salary_value").isNotNull()
    )


def season_salary_percentiles(salaries: DataFrame) -> DataFrame:
    """Per season: count, exact nearest-rank p50/p90/p99 and the maximum salary."""
    nums = numeric_salaries(salaries)
    # The maximum is the value at rank n, found with the percentiles in one pass.
    q = nearest_rank_quantiles(nums, ["season_Start"], "salary_value", {**SEASON_PERCENTILES, "max_salary": 1.0})
    return q.select("season_Start", "n", "p50", "p90", "p99", "max_salary")


def salary_histogram_by_season(salaries: DataFrame) -> DataFrame:
    """Per season: numeric salary rows in powers-of-ten bands (0 for below 1)."""
    nums = numeric_salaries(salaries)
    v = F.col("salary_value")
    # Integer digit count of the whole part avoids log10 rounding at exact powers.
    digits = F.length(F.floor(v).cast("decimal(38,0)").cast("string"))
    lower = F.when(v >= 1, F.pow(F.lit(10), digits - 1).cast("long")).otherwise(F.lit(0).cast("long"))
    return nums.groupBy("season_Start", lower.alias("lower_bound")).agg(F.count(F.lit(1)).alias("salary_rows"))


def birth_dates(players_raw: DataFrame) -> DataFrame:
    """``(player_Id, born)``: the birth date a player's raw rows agree on.

    Missing or unreadable dates on some copies are ignored; an id whose
    copies give two different dates is left out, since its age is unknown.
    """
    born = birth_date("birth_date")
    per_id = players_raw.groupBy(F.col("id").alias("player_Id")).agg(
        F.min(born).alias("born"), F.max(born).alias("latest")
    )
    return per_id.where(F.col("born") == F.col("latest")).select("player_Id", "born")


def season_age(year: str, born: str) -> F.Column:
    """Age on February 1 of the season starting in ``year``, the season's age by convention."""
    b = F.col(born)
    birthday_later = (F.month(b) > 2) | ((F.month(b) == 2) & (F.dayofmonth(b) > 1))
    return F.col(year) + 1 - F.year(b) - F.when(birthday_later, 1).otherwise(0)


def salary_by_age(salaries: DataFrame, players_raw: DataFrame) -> DataFrame:
    """Per season age: paid player-seasons, salary rows, total pay and mean season pay.

    Salaries are summed per (player, season year) before meeting the birth
    dates, so the join is between two per-player tables and a player with
    a great many salary rows is one row per season by then. A player has
    one season at each age, so ``players`` counts distinct players.
    ``avg_season_salary`` averages the season totals with numeric pay,
    rounded half up to cents. Seasons whose start is not a number and
    players without one agreed birth date are left out.
    """
    aged = season_pay(salaries).join(birth_dates(players_raw), "player_Id", "inner").select(
        season_age("year", "born").cast("int").alias("age"), "rows", "pay"
    )
    return _season_pay_summary(aged, ["age"]).orderBy("age")


def season_pay(salaries: DataFrame) -> DataFrame:
    """``(player_Id, year, rows, pay)``: salary rows and numeric pay per player and season year.

    Salary rows are summed map-side before the shuffle, so a player with a
    great many rows leaves it as one row per season. Seasons whose start is
    not a number are left out; ``pay`` is NULL for a season without numeric pay.
    """
    num = salary_number("salary")
    return (
        salaries.select("player_Id", lenient_int("season_Start").alias("year"), num.alias("pay"))
        .where(F.col("year").isNotNull())
        .groupBy("player_Id", "year")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("pay").alias("pay"))
    )


def _season_pay_summary(player_seasons: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: player-seasons, salary rows, total pay and mean season pay to cents."""
    per_key = player_seasons.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("rows").alias("salary_rows"),
        F.sum("pay").alias("total_salary"),
        F.count("pay").alias("paid"),
    )
    return per_key.select(
        *keys,
        "players",
        "salary_rows",
        "total_salary",
        rounded_ratio("total_salary", "paid").alias("avg_season_salary"),
    )


def draft_round_experience_curve(roster: DataFrame, salaries: DataFrame) -> DataFrame:
    """Per draft round and years since the draft: player-seasons, rows, total and mean season pay.

    ``years_since_draft`` is the season's start year minus the draft year,
    so a draftee's first season is usually 0. A player counts once per
    season whatever the number of roster copies; one whose copies disagree
    on draft round or year, or lack either, is left out. A player has one
    season per year, so ``players`` counts distinct players.
    """
    drafted = (
        roster.where(F.col("draft_Round").isNotNull() & F.col("draft_Year").isNotNull())
        .groupBy("player_Id")
        .agg(
            F.min("draft_Round").alias("draft_Round"),
            F.max("draft_Round").alias("last_round"),
            F.min("draft_Year").alias("draft_Year"),
            F.max("draft_Year").alias("last_year"),
        )
        .where((F.col("draft_Round") == F.col("last_round")) & (F.col("draft_Year") == F.col("last_year")))
        .select("player_Id", "draft_Round", "draft_Year")
    )
    seasons = season_pay(salaries).join(drafted, "player_Id", "inner").select(
        "draft_Round", (F.col("year") - F.col("draft_Year")).alias("years_since_draft"), "rows", "pay"
    )
    return _season_pay_summary(seasons, ["draft_Round", "years_since_draft"]).orderBy(
        "draft_Round", "years_since_draft"
    )
