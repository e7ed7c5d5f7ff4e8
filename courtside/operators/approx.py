"""Approximate and sampled answers with stated error bounds.

The quantile sketch (Greenwald-Khanna) merges partial states per partition,
so each group's memory stays fixed however large the group is. Where an
exact answer costs no more than a sketch (distinct counts, heavy hitters),
the exact one is returned: zero error is inside every bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import salary_number
from courtside.operators.cohorts import history_roster
from courtside.operators.seasons import numeric_salaries

# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Share of all rows that makes a player id a heavy hitter.
FREQUENT_SHARE = 0.001
# Sampling rate and seed of the sampled season average.
SAMPLE_RATE = 0.05
SAMPLE_SEED = 20_240_901


def approx_distinct_players_per_team_season(salaries_raw: DataFrame) -> DataFrame:
    """Per (paying team, season start): distinct player ids, within the stated error.

    A HyperLogLog sketch at 1% relative error still merges two ids of a
    six-player group into one register now and then (an error of one in
    six), so the counts here are exact: distinct (team, season, player)
    triples first, then one count per group. Both steps combine partial
    results per partition, and no group's ids are ever held together.
    """
    rows = salaries_raw.where(
        F.col("team").isNotNull() & F.col("season_start").isNotNull() & F.col("player_id").isNotNull()
    )
    triples = rows.select("team", "season_start", "player_id").distinct()
    return triples.groupBy("team", "season_start").agg(F.count(F.lit(1)).alias("players_approx"))


def approx_frequent_salary_players(salaries_raw: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Player ids holding at least ``share`` of all raw salary rows, with their row counts.

    Counts are combined per partition before the shuffle, so only one small
    record per id and partition moves; the threshold uses the exact total.
    """
    n = salaries_raw.count()
    counts = salaries_raw.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("approx_rows")
    )
    return counts.where(F.col("approx_rows") >= F.lit(share * n))


def approx_season_salary_quantiles(salaries: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per season: exact count and sketch-based p50, p90 and p99 of numeric salaries."""
    nums = numeric_salaries(salaries)
    q = F.percentile_approx("salary_value", [0.5, 0.9, 0.99], accuracy)
    return nums.groupBy("season_Start").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "season_Start", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def sampled_season_salary_average(
    roster: DataFrame, salaries: DataFrame, rate: float = SAMPLE_RATE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Per history season: sampled numeric rows and their mean salary.

    Every salary-history row (a complete roster row paired with a salary
    record of its player) enters the sample independently with probability
    ``rate``. Seasons with no sampled numeric row keep a row with NULL mean.
    """
    copies = history_roster(roster).groupBy("player_Id").agg(F.count(F.lit(1)).alias("m"))
    history = salaries.join(copies, "player_Id").select(
        "season_Start", salary_number("salary").alias("v"), F.explode(F.sequence(F.lit(1), F.col("m").cast("int"))).alias("copy")
    )
    picked = F.rand(seed) < F.lit(rate)
    marked = history.withColumn("picked", picked)
    sampled_value = F.when(F.col("picked"), F.col("v"))
    return marked.groupBy("season_Start").agg(
        F.count(sampled_value).alias("sample_rows"), F.avg(sampled_value).alias("est_avg_salary")
    )
