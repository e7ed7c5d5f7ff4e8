"""The pipeline's building blocks as jobs over a data folder.

Each job runs one step of cleaning, joining, aggregating or ordering over
the whole raw tables, so a step can be inspected, timed or tested on its
own. The composed jobs (``courtside.plans.jobs``) fuse these steps into one
plan; Catalyst collapses the projections and filters again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import columns as C
from courtside.operators import cleaning, metrics
from courtside.operators.cohorts import cohort_diff as diff_cohorts
from courtside.operators.cohorts import history_roster, salary_history as history_of, select_cohort as select
from courtside.plans.jobs import busiest_draft_team
from courtside.sources.tables import read_players_raw, read_salaries_raw

# Raw player column -> roster column name.
PLAYER_RENAMES: dict[str, str] = {
    "id": "player_Id",
    "name": "player_Name",
    "career_ast": "career_Ast",
    "career_fg_pct": "career_FG%",
    "career_fg3_pct": "career_FG3%",
    "career_ft_pct": "career_FT%",
    "career_g": "career_G",
    "career_pts": "career_PTS",
    "career_trb": "career_TRB",
    "draft_pick": "draft_Pick",
    "draft_round": "draft_Round",
    "draft_team": "draft_Team",
    "draft_year": "draft_Year",
}

# Raw player columns no job uses.
UNUSED_PLAYER_COLUMNS: tuple[str, ...] = (
    "birth_date", "birth_place", "career_per", "career_ws", "career_efg_pct", "height", "high_school", "shoots", "weight",
)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    roster = cleaning.build_roster(read_players_raw(spark, data_dir))
    return roster, cleaning.clean_salaries(read_salaries_raw(spark, data_dir))


def _team_cohort(roster: DataFrame) -> DataFrame:
    return select(roster, draft_team=[busiest_draft_team(roster)])


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw players with roster column names; unknown names pass through unchanged."""
    return read_players_raw(spark, data_dir).withColumnsRenamed(PLAYER_RENAMES)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw players without the nine columns no job uses."""
    return read_players_raw(spark, data_dir).drop(*UNUSED_PLAYER_COLUMNS)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw players renamed and typed; unparsable text is NULL, nothing removed yet."""
    return cleaning.typed_players(read_players_raw(spark, data_dir))


def sentinel_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shooting percentages with the '-' marker read as 0.0."""
    raw = read_players_raw(spark, data_dir)
    return raw.select(
        F.col("id").alias("player_Id"),
        C.sentinel_double("career_fg_pct").alias("career_FG%"),
        C.sentinel_double("career_fg3_pct").alias("career_FG3%"),
        C.sentinel_double("career_ft_pct").alias("career_FT%"),
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed players with every row holding a NULL or NaN removed."""
    return cleaning.clean_players(read_players_raw(spark, data_dir))


def primary_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean players with their leading position."""
    return cleaning.primary_position(cleaning.clean_players(read_players_raw(spark, data_dir)))


def draft_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster: draft round and pick read as integers."""
    return cleaning.build_roster(read_players_raw(spark, data_dir))


def year_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw draft year text and the integer year of its first four characters."""
    raw = read_players_raw(spark, data_dir)
    return raw.select(F.col("id").alias("player_Id"), F.col("draft_year").alias("raw_draft_year"), C.year_prefix("draft_year").alias("draft_Year"))


def leading_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw position text and its first two words."""
    raw = read_players_raw(spark, data_dir)
    return raw.select(F.col("id").alias("player_Id"), "position", C.leading_words("position").alias("leading_words"))


def replace_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two position words with the dual-label rules applied in order."""
    raw = read_players_raw(spark, data_dir)
    words = C.leading_words("position")
    return raw.select(
        F.col("id").alias("player_Id"), words.alias("leading_words"), C.replace_chain(words, C.POSITION_RULES).alias("position")
    )


def extract_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft round and pick text with the numbers read from them."""
    raw = read_players_raw(spark, data_dir)
    return raw.select(
        F.col("id").alias("player_Id"),
        F.col("draft_round").alias("raw_draft_round"),
        C.extract_digits("draft_round").alias("draft_Round"),
        F.col("draft_pick").alias("raw_draft_pick"),
        C.extract_digits("draft_pick").alias("draft_Pick"),
    )


def numeric_text_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: salary rows, numeric rows, and sum and mean of the numeric salary text."""
    salaries = cleaning.clean_salaries(read_salaries_raw(spark, data_dir))
    num = C.salary_number("salary")
    return salaries.groupBy("season_Start").agg(
        F.count(F.lit(1)).alias("salary_rows"),
        F.count(num).alias("numeric_rows"),
        F.sum(num).alias("sum_salary"),
        F.avg(num).alias("avg_salary"),
    )


def salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete roster row with every salary record of its player."""
    return history_of(*_inputs(spark, data_dir))


def left_join_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster joined to salaries keeping complete rows: the salary history."""
    return history_of(*_inputs(spark, data_dir))


def select_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort drafted by the team with the most roster rows."""
    roster, _ = _inputs(spark, data_dir)
    return _team_cohort(roster)


def optional_in_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-round centers and forwards; empty filter lists are skipped."""
    roster, _ = _inputs(spark, data_dir)
    return select(roster, position=["Center", "Forward"], college=[], draft_round=[1])


def cohort_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary history restricted to a cohort on player id, every pair kept."""
    roster, salaries = _inputs(spark, data_dir)
    cohort = _team_cohort(roster)
    return history_of(roster, salaries).join(cohort.select("player_Id"), "player_Id", "inner")


def cohort_join_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary history restricted to a cohort on player id, drafting team and draft year."""
    roster, salaries = _inputs(spark, data_dir)
    keys = ["player_Id", "draft_Team", "draft_Year"]
    cohort = _team_cohort(roster)
    return history_of(roster, salaries).join(cohort.select(*keys), keys, "inner")


def metric_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games per salary row beside each player's salary summary (left join)."""
    return metrics.salary_per_game(*_inputs(spark, data_dir))


def attribute_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary per game with the cohort's career points and drafting team added."""
    roster, salaries = _inputs(spark, data_dir)
    spg = metrics.salary_per_game(roster, salaries)
    return spg.join(roster.select("player_Id", "career_PTS", "draft_Team"), "player_Id", "inner")


def group_count_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: salary rows counted and numeric salary summed (unordered)."""
    return metrics.player_salary_summary(*_inputs(spark, data_dir), ordered=False).drop("avg_Salary")


def group_sum_multikey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of numeric salary by drafting team and draft year (unordered)."""
    return metrics.draft_class_earnings(*_inputs(spark, data_dir), ordered=False)


def group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean numeric salary per season, to cents (unordered)."""
    return metrics.season_salary_average(*_inputs(spark, data_dir), ordered=False)


def group_count_multikey(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows per (player, career games)."""
    roster, salaries = _inputs(spark, data_dir)
    rows = metrics.salary_totals(salaries).select("player_Id", "rows")
    copies = history_roster(roster).groupBy("player_Id", "career_G").agg(F.count(F.lit(1)).alias("m"))
    return copies.join(rows, "player_Id", "inner").select(
        "player_Id", "career_G", (F.col("m") * F.col("rows")).alias("season_Count")
    )


def mean_of_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drafting team: exact mean of rounded per-player ratios (cost per point, unordered)."""
    return metrics.team_cost_per_point(*_inputs(spark, data_dir), ordered=False)


def rounded_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: average salary over games per salary row, rounded half up to cents."""
    spg = metrics.salary_per_game(*_inputs(spark, data_dir))
    return spg.select("player_Id", "avg_Salary", "avg_Games", C.rounded_ratio("avg_Salary", "avg_Games").alias("ratio"))


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft class earnings ordered by draft year, then team."""
    return metrics.draft_class_earnings(*_inputs(spark, data_dir))


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player salary summary ordered by average salary, highest first, NULLs last."""
    return metrics.player_salary_summary(*_inputs(spark, data_dir))


def cohort_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows that differ between the centers-or-forwards cohort and the centers cohort."""
    roster, _ = _inputs(spark, data_dir)
    return diff_cohorts(select(roster, position=["Center", "Forward"]), select(roster, position=["Center"]))


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary history projected to a fixed order, with the salary read as a number."""
    history = history_of(*_inputs(spark, data_dir))
    return history.select("player_Id", "draft_Team", "draft_Year", "season_Start", "salary", C.salary_number("salary").alias("amount"))
