"""Models fitted with Spark ML or with distributed aggregates.

Fitting reads the training rows once per pass through Spark; only the fitted
parameters (a handful of numbers) come back to the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import IsotonicRegression, LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import salary_number
from courtside.operators.cohorts import history_roster
from courtside.operators.metrics import player_salary_summary, salary_totals
from courtside.operators.summaries import draft_pick_earnings_curve

# Career statistics used as regression features, in report order.
SALARY_FEATURES: tuple[str, ...] = (
    "career_G",
    "career_PTS",
    "career_Ast",
    "career_TRB",
    "career_FG%",
    "career_FG3%",
    "career_FT%",
)

# Career statistics that describe a playing style.
STYLE_FEATURES: tuple[str, ...] = ("career_PTS", "career_Ast", "career_TRB", "career_FG%", "career_FG3%", "career_FT%")


def _feature_names(names) -> list[str]:
    return [n.replace("%", "_pct") for n in names]


def salary_from_career_stats(roster: DataFrame, salaries: DataFrame) -> DataFrame:
    """Least-squares coefficients of average salary on career statistics, plus R^2.

    Training rows pair each player's ``avg_Salary`` (non-NULL) with each
    distinct roster row of that player. Solved exactly by Spark ML's
    normal-equation solver (no regularisation, raw feature scale).
    """
    pss = player_salary_summary(roster, salaries, ordered=False).where(F.col("avg_Salary").isNotNull())
    rows = roster.distinct().join(pss.select("player_Id", "avg_Salary"), "player_Id", "inner")
    safe = _feature_names(SALARY_FEATURES)
    rows = rows.select(
        *[F.col(f"`{c}`").cast("double").alias(s) for c, s in zip(SALARY_FEATURES, safe)],
        F.col("avg_Salary").alias("label"),
    )
    data = VectorAssembler(inputCols=safe, outputCol="features").transform(rows)
    model = LinearRegression(
        featuresCol="features", labelCol="label", regParam=0.0, elasticNetParam=0.0,
        fitIntercept=True, standardization=False, solver="normal",
    ).fit(data)
    terms = [(name, float(v)) for name, v in zip(SALARY_FEATURES, model.coefficients.toArray())]
    terms.append(("intercept", float(model.intercept)))
    terms.append(("r2", float(model.summary.r2)))
    return roster.sparkSession.createDataFrame(terms, "term string, coefficient double")


def draft_pick_value_isotonic(roster: DataFrame, salaries: DataFrame) -> DataFrame:
    """Non-increasing players-weighted least-squares fit of mean earnings against pick."""
    curve = draft_pick_earnings_curve(roster, salaries).where(F.col("draft_Pick").isNotNull())
    data = curve.select(
        "draft_Pick",
        "players",
        "mean_career_earnings",
        F.col("draft_Pick").cast("double").alias("pick"),
        F.col("players").cast("double").alias("weight"),
    )
    model = IsotonicRegression(
        featuresCol="pick", labelCol="mean_career_earnings", weightCol="weight", isotonic=False,
        predictionCol="fitted_earnings",
    ).fit(data)
    return model.transform(data).select("draft_Pick", "players", "mean_career_earnings", "fitted_earnings")


def _one_row_per_player(roster: DataFrame, columns) -> DataFrame:
    """One row of ``player_Id`` and ``columns`` per id: most games first, then lower statistics.

    An aggregation of the smallest (-games, statistics...) per id, combined
    map-side, so an id repeated many times never gathers in one task.
    """
    best = F.min(
        F.struct(
            (-F.col("career_G").cast("long")).alias("neg_games"),
            *[F.col(f"`{c}`").alias(c) for c in columns],
        )
    )
    picked = roster.groupBy("player_Id").agg(best.alias("b"))
    return picked.select("player_Id", *[F.col("b").getField(c).alias(c) for c in columns])


def player_style_clusters(roster: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Playing-style clusters: k-means on standardised career statistics, one row per player."""
    players = _one_row_per_player(roster, STYLE_FEATURES)
    safe = _feature_names(STYLE_FEATURES)
    data = players.select("player_Id", *[F.col(f"`{c}`").cast("double").alias(s) for c, s in zip(STYLE_FEATURES, safe)])
    data = VectorAssembler(inputCols=safe, outputCol="raw").transform(data)
    data = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(data).transform(data)
    model = KMeans(featuresCol="features", k=k, seed=seed, predictionCol="cluster").fit(data)
    out = model.transform(data)
    return out.select("player_Id", F.col("cluster").cast("int").alias("cluster"), *safe)


def next_season_salary_forecast(
    roster: DataFrame, salaries: DataFrame, window: int = 3, through_season: int | None = None
) -> DataFrame:
    """Salary forecast for the season after the last one, per active player.

    Active players are roster players paid (numeric salary) in the last
    season considered: the latest in the data, or ``through_season`` when
    given (later seasons are then ignored, so the forecast can be checked
    against a held-out season). The forecast is the mean total of the
    player's last ``window`` paid seasons; on a held-out season it had a
    lower mean absolute error than repeating the last season or extending
    a linear trend.
    """
    ids = history_roster(roster).select("player_Id").distinct()
    year = F.col("season_Start").try_cast("int")
    totals = (
        salary_totals(salaries, ("player_Id", "season_Start"))
        .where(F.col("numeric_sum").isNotNull() & year.isNotNull())
        .join(ids, "player_Id", "left_semi")
        .select("player_Id", year.alias("year"), F.col("numeric_sum").alias("total"))
    )
    if through_season is not None:
        totals = totals.where(F.col("year") <= F.lit(through_season))
    last_year = totals.agg(F.max("year").alias("last_year"))
    recent = Window.partitionBy("player_Id").orderBy(F.col("year").desc())
    kept = totals.withColumn("_n", F.row_number().over(recent)).where(F.col("_n") <= window)
    fit = kept.groupBy("player_Id").agg(
        F.count(F.lit(1)).alias("seasons_used"),
        F.max("year").alias("last_season"),
        F.max_by("total", "year").alias("last_salary"),
        F.avg("total").alias("forecast"),
    )
    # One row: the last season considered (a proven-size broadcast).
    active = fit.join(F.broadcast(last_year), F.col("last_season") == F.col("last_year"), "inner")
    return active.select(
        "player_Id",
        "last_season",
        "last_salary",
        (F.col("last_season") + 1).alias("next_season"),
        "seasons_used",
        F.round("forecast", 2).alias("forecast_salary"),
    )


def salary_outlier_flags(roster: DataFrame, salaries: DataFrame, fence: float = 3.0) -> DataFrame:
    """Salary records far above the usual pay for their season and draft round.

    Usual pay is summarised per (season, draft round) of salary history by a
    quantile sketch; a record is flagged when its numeric salary exceeds the
    third quartile by more than ``fence`` interquartile ranges.
    """
    slots = history_roster(roster).select("player_Id", "draft_Round").distinct()
    records = salaries.select("player_Id", "season_Start", "salary", salary_number("salary").alias("amount")).where(
        F.col("amount").isNotNull()
    )
    rows = records.join(slots, "player_Id")
    usual = rows.groupBy("season_Start", "draft_Round").agg(
        F.percentile_approx("amount", [0.25, 0.5, 0.75], 10_000).alias("q"), F.count(F.lit(1)).alias("group_rows")
    )
    usual = usual.select(
        "season_Start",
        "draft_Round",
        "group_rows",
        F.col("q")[1].alias("median_salary"),
        (F.col("q")[2] + F.lit(fence) * (F.col("q")[2] - F.col("q")[0])).alias("upper_fence"),
    )
    return (
        rows.join(usual, ["season_Start", "draft_Round"], "inner")
        .where(F.col("amount") > F.col("upper_fence"))
        .select(
            "player_Id",
            "season_Start",
            "draft_Round",
            "salary",
            "median_salary",
            "upper_fence",
            F.round(F.col("amount") / F.col("median_salary"), 2).alias("times_median"),
        )
    )
