"""Data checks and profiles: what the raw tables hold and what cleaning does to them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import EXPECTED_POSITIONS, birth_date, is_decimal_numeral, lenient_int, name_key
from courtside.operators.cleaning import clean_players, clean_salaries
from courtside.operators.cohorts import history_roster
from courtside.operators.quantiles import interpolated_median
from courtside.session import ensure_checkpoint_dir

# Numeric roster columns watched between loads.
CAREER_STAT_COLUMNS: tuple[str, ...] = (
    "career_Ast",
    "career_FG%",
    "career_FG3%",
    "career_FT%",
    "career_G",
    "career_PTS",
    "career_TRB",
    "draft_Pick",
    "draft_Round",
    "draft_Year",
)

# Numeric columns of the salary-per-game table.
METRIC_COLUMNS: tuple[str, ...] = ("avg_Games", "count_Seasons", "sum_Salary", "avg_Salary", "avg_salary_per_g")


def _long(df: DataFrame, columns: Sequence[str], cast: str) -> DataFrame:
    """One row per (column_name, value): the columns stacked into a long table."""
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast(cast).alias("value")) for c in columns]
    )
    return df.select(F.explode(cells).alias("cell")).select("cell.column_name", "cell.value")


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per numeric column: non-NULL and NULL counts, mean, sample stddev, min, median, max.

    Statistics are over non-NULL values and NULL when there are none; the
    median interpolates between the two middle values.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Stored once: the statistics and the median both read these cells.
    cells = _long(df, columns, "double").checkpoint(eager=True)
    stats = cells.groupBy("column_name").agg(
        F.count("value").alias("non_null"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    median = interpolated_median(cells, ["column_name"], "value")
    return stats.join(median, "column_name", "left").select(
        "column_name", "non_null", "nulls", "mean", "stddev", "min", "median", "max"
    )


def career_stat_profile(roster: DataFrame) -> DataFrame:
    """Profile of the roster's numeric career and draft columns."""
    return column_profile(roster, CAREER_STAT_COLUMNS)


def metric_profile(salary_per_game: DataFrame) -> DataFrame:
    """Profile of the salary-per-game table's numeric columns."""
    return column_profile(salary_per_game, METRIC_COLUMNS)


def raw_column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, raw column): rows, NULLs, empty texts, dashes, distinct values, longest value.

    Each column is read and counted per distinct value by itself, so that no
    task holds the distinct values of several columns.
    """
    parts = []
    for name, df in tables.items():
        for c in df.columns:
            values = df.select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
            parts.append(values.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("c")))
    counted = reduce(DataFrame.unionAll, parts)
    v = F.col("value")
    return counted.groupBy("table_name", "column_name").agg(
        F.sum("c").alias("total_rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("c"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(v == F.lit(""), F.col("c"))), F.lit(0)).alias("empty"),
        F.coalesce(F.sum(F.when(v == F.lit("-"), F.col("c"))), F.lit(0)).alias("dashes"),
        F.count(v).alias("distinct_values"),
        F.max(F.char_length(v)).alias("max_length"),
    )


def duplicate_player_ids(players_raw: DataFrame) -> DataFrame:
    """Player ids on two or more raw rows, and whether those rows differ."""
    full = players_raw.groupBy(*[F.col(f"`{c}`") for c in players_raw.columns]).agg(F.count(F.lit(1)).alias("c"))
    per_id = full.groupBy(F.col("id").alias("player_Id")).agg(
        F.sum("c").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_id.where(F.col("row_count") >= 2).select(
        "player_Id", "row_count", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting")
    )


def player_copy_conflicts(players_raw: DataFrame, key: str = "id") -> DataFrame:
    """Per repeated player id, each raw column whose copies disagree.

    One row per (player id, column) where the id's raw rows do not all hold
    the same value, a NULL counting as a value of its own: the id's copies,
    how many of them are NULL in that column, and the smallest and largest
    non-NULL text. Exact repeats disagree nowhere and give no row.

    A single grouping by id whose buffer is fixed in size (a count, a
    minimum and a maximum per column), so it combines map-side before the
    shuffle and no id's rows are ever gathered in one place.
    """
    cols = [c for c in players_raw.columns if c != key]
    aggs = [F.count(F.lit(1)).alias("copies")]
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`")
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    per_id = players_raw.groupBy(F.col(f"`{key}`").alias("player_Id")).agg(*aggs).where(F.col("copies") >= 2)
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                (F.col("copies") - F.col(f"n{i}")).alias("null_copies"),
                F.col(f"lo{i}").alias("min_value"),
                F.col(f"hi{i}").alias("max_value"),
            )
            for i, c in enumerate(cols)
        ]
    )
    stacked = per_id.select("player_Id", "copies", F.inline(cells))
    differs = (F.col("min_value") != F.col("max_value")) | (
        (F.col("null_copies") > 0) & (F.col("null_copies") < F.col("copies"))
    )
    return stacked.where(differs).select(
        "player_Id", "column_name", "copies", "null_copies", "min_value", "max_value"
    )


def namesake_player_ids(players_raw: DataFrame) -> DataFrame:
    """Player ids whose name is shared with another id, and whether the birth date is too.

    Names are compared after white space is tidied and letters are lowered.
    Per id: its name key, the birth date its copies agree on (NULL when none
    or two), the ids with that name, and the ids with that name and that
    birth date (NULL without a date). Two ids sharing both are likely one
    person whose career was split.

    Each id becomes one row in one aggregation; names and (name, date) pairs
    are then counted over those rows, and the counts are joined back. No
    name's ids are ever gathered into one list, however common the name.
    """
    born = birth_date("birth_date")
    key = F.when(F.col("name").isNotNull(), name_key("name"))
    per_id = (
        players_raw.groupBy(F.col("id").alias("player_Id"))
        .agg(F.min(key).alias("name_key"), F.min(born).alias("born"), F.max(born).alias("latest"))
        .where(F.col("name_key").isNotNull() & (F.col("name_key") != F.lit("")))
        .select("player_Id", "name_key", F.when(F.col("born") == F.col("latest"), F.col("born")).alias("birth_date"))
    )
    names = per_id.groupBy("name_key").agg(F.count(F.lit(1)).alias("ids_with_name")).where(F.col("ids_with_name") >= 2)
    births = (
        per_id.where(F.col("birth_date").isNotNull())
        .groupBy("name_key", "birth_date")
        .agg(F.count(F.lit(1)).alias("ids_with_name_and_birth_date"))
    )
    shared = per_id.join(names, "name_key", "inner")
    return shared.join(births, ["name_key", "birth_date"], "left").select(
        "player_Id", "name_key", "birth_date", "ids_with_name", "ids_with_name_and_birth_date"
    )


def duplicate_salary_rows(salaries_raw: DataFrame) -> DataFrame:
    """Raw salary rows occurring more than once (all columns equal, NULL equal to NULL)."""
    cols = list(salaries_raw.columns)
    return (
        salaries_raw.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def _folded(c) -> F.Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def orphan_salaries(roster: DataFrame, salaries: DataFrame) -> DataFrame:
    """Salary ids matching no roster player, and whether trimming and lower case would match."""
    ids = roster.select("player_Id").distinct()
    per_id = salaries.groupBy("player_Id").agg(F.count(F.lit(1)).alias("salary_rows"))
    orphans = per_id.join(ids, "player_Id", "left_anti")
    folded = ids.select(_folded(F.col("player_Id")).alias("folded")).distinct().withColumn("near_match", F.lit(True))
    return (
        orphans.withColumn("folded", _folded(F.col("player_Id")))
        .join(folded, "folded", "left")
        .select("player_Id", "salary_rows", F.coalesce("near_match", F.lit(False)).alias("near_match"))
    )


def players_without_salary(roster: DataFrame, salaries: DataFrame) -> DataFrame:
    """Distinct (player, drafting team, draft year) of roster players with no salary record."""
    paid = salaries.select("player_Id").distinct()
    return roster.select("player_Id", "draft_Team", "draft_Year").distinct().join(paid, "player_Id", "left_anti")


def non_numeric_salaries(salaries: DataFrame) -> DataFrame:
    """Salary texts surviving cleaning that are not decimal numbers, with rows and players."""
    bad = salaries.where(~is_decimal_numeral("salary"))
    return bad.groupBy("salary").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("player_Id").alias("players")
    )


def season_label_check(salaries_raw: DataFrame) -> DataFrame:
    """Raw rows whose season label, start and end disagree or are missing, per combination."""
    start, end, label = F.col("season_start"), F.col("season_end"), F.col("season")
    four = r"^[0-9]{4}$"
    consistent = (
        start.rlike(four)
        & end.rlike(four)
        & (end.try_cast("int") == start.try_cast("int") + 1)
        & (label == F.concat(start, F.lit("-"), F.substring(end, 3, 2)))
    )
    return (
        salaries_raw.where(~F.coalesce(consistent, F.lit(False)))
        .groupBy("season", "season_start", "season_end")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _no_digit(c: str) -> F.Column:
    return F.col(c).isNotNull() & ~F.col(c).rlike(r"[0-9]")


def draft_text_parse_check(players_raw: DataFrame) -> DataFrame:
    """Raw draft texts the roster's parsing turns into NULL, with their row counts."""
    bad_year = F.col("draft_year").isNotNull() & lenient_int(F.substring("draft_year", 1, 4)).isNull()
    cells = players_raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("draft_pick").alias("field"), F.when(_no_digit("draft_pick"), F.col("draft_pick")).alias("raw_value")),
                F.struct(F.lit("draft_round").alias("field"), F.when(_no_digit("draft_round"), F.col("draft_round")).alias("raw_value")),
                F.struct(F.lit("draft_year").alias("field"), F.when(bad_year, F.col("draft_year")).alias("raw_value")),
            )
        ).alias("cell")
    ).select("cell.field", "cell.raw_value")
    return cells.where(F.col("raw_value").isNotNull()).groupBy("field", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def position_domain_check(roster: DataFrame) -> DataFrame:
    """Roster rows per cleaned position, flagged when outside the seven expected labels."""
    return roster.groupBy("position").agg(F.count(F.lit(1)).alias("row_count")).select(
        "position", "row_count", F.coalesce(F.col("position").isin(list(EXPECTED_POSITIONS)), F.lit(False)).alias("expected")
    )


def roster_load_audit(players_raw: DataFrame, salaries_raw: DataFrame, roster: DataFrame) -> DataFrame:
    """Rows and distinct player ids at every stage from raw tables to salary history.

    The salary-history stage is counted from per-player counts (history rows
    of a player = its complete roster rows x its salary rows), so the audit
    never joins salary rows one by one.
    """
    salaries = clean_salaries(salaries_raw)
    complete = history_roster(roster)
    stages = [
        ("players_raw", players_raw, "id"),
        ("clean_players", clean_players(players_raw), "player_Id"),
        ("roster", roster, "player_Id"),
        ("roster_complete", complete, "player_Id"),
        ("salaries_raw", salaries_raw, "player_id"),
        ("clean_salaries", salaries, "player_Id"),
    ]
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("distinct_players")).select(
            F.lit(stage).alias("stage"), "rows", "distinct_players"
        )
        for stage, df, key in stages
    ]
    m = complete.groupBy("player_Id").agg(F.count(F.lit(1)).alias("m"))
    r = salaries.groupBy("player_Id").agg(F.count(F.lit(1)).alias("r"))
    history = m.join(r, "player_Id", "inner").agg(
        F.coalesce(F.sum(F.col("m") * F.col("r")), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct_players")
    )
    parts.append(history.select(F.lit("salary_history").alias("stage"), "rows", "distinct_players"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
