"""Cleaning: raw text tables to the typed roster and the salary records.

The steps are those of the roster pipeline:

* ``clean_players``: rename, type and drop unused columns, then remove every
  row with a NULL or NaN left in it. A missing college or draft field removes
  a player; a missing height does not, since height is dropped first.
* ``primary_position``: reduce multi-position labels to the leading one.
* ``draft_numbers``: read the digits of draft round and pick text. The result
  is the roster every other job starts from.
* ``clean_salaries``: rename and keep complete salary rows; salary stays text.

Each is one projection (and one filter), so Catalyst fuses them into a single
scan-project-filter stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import (
    extract_digits,
    lenient_double,
    lenient_int,
    primary_position as primary_position_col,
    sentinel_double,
    year_prefix,
)
from courtside.sources.tables import (
    PLAYER_RAW_COLUMNS,
    PLAYER_REQUIRED_COLUMNS,
    SALARY_RAW_COLUMNS,
    SALARY_REQUIRED_COLUMNS,
    require_columns,
    with_raw_names,
)

# Roster columns, in output order.
ROSTER_COLUMNS: tuple[str, ...] = (
    "player_Id",
    "career_Ast",
    "career_FG%",
    "career_FG3%",
    "career_FT%",
    "career_G",
    "career_PTS",
    "career_TRB",
    "college",
    "draft_Pick",
    "draft_Round",
    "draft_Team",
    "draft_Year",
    "player_Name",
    "position",
)

# Clean salary columns, in output order.
SALARY_COLUMNS: tuple[str, ...] = ("player_Id", "salary", "season_End", "season_Start")

# Salary history columns: the roster, then the salary record.
HISTORY_COLUMNS: tuple[str, ...] = ROSTER_COLUMNS + ("salary", "season_End", "season_Start")


def further_columns(raw: DataFrame, known: tuple[str, ...], taken: tuple[str, ...]) -> list[Column]:
    """Columns that cleaning does not know; it passes them through. Their names must still be free."""
    further = [c for c in raw.columns if c not in known]
    if clash := {c.lower() for c in further} & {c.lower() for c in taken}:
        raise ValueError(f"further columns have names of cleaned ones: {', '.join(sorted(clash))}")
    return [F.col(f"`{c}`") for c in further]


def typed_players(players_raw: DataFrame) -> DataFrame:
    """Raw players renamed and typed, before incomplete rows are removed.

    Draft pick and round stay text here; ``draft_numbers`` reads them later.
    Columns beside the known raw ones follow, unchanged.
    """
    players_raw = with_raw_names(players_raw)
    require_columns(players_raw, PLAYER_REQUIRED_COLUMNS, "players_raw")
    r = F.col
    return players_raw.select(
        r("id").alias("player_Id"),
        lenient_double(r("career_ast")).alias("career_Ast"),
        sentinel_double(r("career_fg_pct")).alias("career_FG%"),
        sentinel_double(r("career_fg3_pct")).alias("career_FG3%"),
        sentinel_double(r("career_ft_pct")).alias("career_FT%"),
        lenient_int(r("career_g")).alias("career_G"),
        lenient_double(r("career_pts")).alias("career_PTS"),
        lenient_double(r("career_trb")).alias("career_TRB"),
        r("college"),
        r("draft_pick").alias("draft_Pick"),
        r("draft_round").alias("draft_Round"),
        r("draft_team").alias("draft_Team"),
        year_prefix(r("draft_year")).alias("draft_Year"),
        r("name").alias("player_Name"),
        r("position"),
        *further_columns(players_raw, PLAYER_RAW_COLUMNS, ROSTER_COLUMNS),
    )


def failed_columns(df: DataFrame) -> Column:
    """The columns in which a row holds NULL or NaN, in their order."""
    missing = []
    for name, kind in df.dtypes:
        c = F.col(f"`{name}`")
        missing.append(F.when(c.isNull() | (F.isnan(c) if kind in ("double", "float") else F.lit(False)), F.lit(name)))
    return F.array_compact(F.array(*missing))


def clean_players(players_raw: DataFrame) -> DataFrame:
    """Typed players with every incomplete row (NULL or NaN anywhere) removed."""
    return typed_players(players_raw).na.drop(how="any")


def rejected_player_rows(players_raw: DataFrame) -> DataFrame:
    """Raw player rows that ``clean_players`` removes, with the columns at fault.

    ``failed_columns`` lists the cleaned columns that are NULL or NaN, in
    roster column order. Together with ``clean_players`` every raw row is
    accounted for exactly once.
    """
    typed = typed_players(players_raw)
    return (
        typed.select(F.col("player_Id"), failed_columns(typed).alias("failed_columns"))
        .where(F.size("failed_columns") > 0)
    )


def primary_position(players: DataFrame) -> DataFrame:
    """Replace ``position`` by its leading position, keeping column order."""
    return players.withColumn("position", primary_position_col("position"))


def draft_numbers(players: DataFrame) -> DataFrame:
    """Turn draft round and pick text ("1st round", "13th overall") into integers."""
    return players.withColumns(
        {"draft_Round": extract_digits("draft_Round"), "draft_Pick": extract_digits("draft_Pick")}
    )


def build_roster(players_raw: DataFrame) -> DataFrame:
    """The roster: clean players, primary position and draft numbers."""
    return draft_numbers(primary_position(clean_players(players_raw)))


def clean_salaries(salaries_raw: DataFrame) -> DataFrame:
    """Complete salary rows, renamed; salary stays text, values unchanged.

    ``team``, ``league`` and ``season`` are dropped first and play no part in
    the completeness check. Empty strings and non-numeric text are kept, as
    are columns beside the known ones.
    """
    return renamed_salaries(salaries_raw).na.drop(how="any")


def renamed_salaries(salaries_raw: DataFrame) -> DataFrame:
    """Salary rows with the columns that cleaning keeps, before incomplete rows are removed."""
    salaries_raw = with_raw_names(salaries_raw)
    require_columns(salaries_raw, SALARY_REQUIRED_COLUMNS, "salaries_raw")
    return salaries_raw.select(
        F.col("player_id").alias("player_Id"),
        F.col("salary"),
        F.col("season_end").alias("season_End"),
        F.col("season_start").alias("season_Start"),
        *further_columns(salaries_raw, SALARY_RAW_COLUMNS, SALARY_COLUMNS),
    )


def rejected_salary_rows(salaries_raw: DataFrame) -> DataFrame:
    """Raw salary rows that ``clean_salaries`` removes, with the NULL columns."""
    return rejected_salary_projection(renamed_salaries(salaries_raw))


def rejected_salary_projection(renamed: DataFrame) -> DataFrame:
    """``(player_Id, failed_columns)`` for renamed salary rows holding a NULL."""
    return renamed.select(F.col("player_Id"), failed_columns(renamed).alias("failed_columns")).where(
        F.size("failed_columns") > 0
    )
