"""Cohorts and salary history.

A cohort is any DataFrame of roster rows. ``select_cohort`` builds one from
up to six membership filters; callers may also pass their own.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.cleaning import ROSTER_COLUMNS

# select_cohort parameter -> roster column it filters.
COHORT_FILTERS: tuple[tuple[str, str], ...] = (
    ("position", "position"),
    ("college", "college"),
    ("draft_team", "draft_Team"),
    ("draft_round", "draft_Round"),
    ("draft_pick", "draft_Pick"),
    ("draft_year", "draft_Year"),
)

_INT_FILTERS = {"draft_round", "draft_pick", "draft_year"}


def _as_values(name: str, value) -> list | None:
    """Normalise one filter argument to a list, or None for no filter."""
    if value is None:
        return None
    if isinstance(value, (str, int)) and not isinstance(value, bool):
        values = [value]
    elif isinstance(value, (list, tuple, set, frozenset)):
        values = list(value)
    else:
        raise ValueError(f"filter {name!r} takes a value or a list of values, not {type(value).__name__}")
    if not values:
        return None
    for v in values:
        if v is None:
            continue
        if name in _INT_FILTERS and (isinstance(v, bool) or not isinstance(v, int)):
            raise ValueError(f"filter {name!r} takes integers, got {v!r}")
        if name not in _INT_FILTERS and not isinstance(v, str):
            raise ValueError(f"filter {name!r} takes text, got {v!r}")
    return values


def cohort_condition(**filters) -> Column:
    """AND of ``isin`` tests for the non-empty filters; TRUE when there are none.

    Values within a filter are ORed. Matching is exact; a NULL value matches
    nothing, and a NULL column value fails the test. An invalid argument
    raises ``ValueError`` rather than silently widening the cohort.
    """
    unknown = set(filters) - {name for name, _ in COHORT_FILTERS}
    if unknown:
        raise ValueError(f"unknown cohort filters: {', '.join(sorted(unknown))}")
    cond = F.lit(True)
    for name, column in COHORT_FILTERS:
        values = _as_values(name, filters.get(name))
        if values is not None:
            cond = cond & F.coalesce(F.col(column).isin(values), F.lit(False))
    return cond


def select_cohort(
    roster: DataFrame,
    position: Iterable[str] | str | None = None,
    college: Iterable[str] | str | None = None,
    draft_team: Iterable[str] | str | None = None,
    draft_round: Iterable[int] | int | None = None,
    draft_pick: Iterable[int] | int | None = None,
    draft_year: Iterable[int] | int | None = None,
) -> DataFrame:
    """Roster rows passing every given filter (no filters: the whole roster)."""
    cond = cohort_condition(
        position=position,
        college=college,
        draft_team=draft_team,
        draft_round=draft_round,
        draft_pick=draft_pick,
        draft_year=draft_year,
    )
    return roster.where(cond)


def complete_row(roster: DataFrame) -> Column:
    """TRUE when no roster column of the row is NULL (or NaN for doubles)."""
    doubles = {f.name for f in roster.schema.fields if f.dataType.typeName() in ("double", "float")}
    cond = F.lit(True)
    for c in ROSTER_COLUMNS:
        if c in roster.columns:
            col = F.col(f"`{c}`")
            cond = cond & col.isNotNull() & (~F.isnan(col) if c in doubles else F.lit(True))
    return cond


def history_roster(roster: DataFrame) -> DataFrame:
    """Roster rows that can reach salary history: no NULL in any column.

    Cleaning leaves only draft pick and round possibly NULL, so this removes
    the players whose draft text had no digits.
    """
    return roster.where(complete_row(roster))


def salary_history(roster: DataFrame, salaries: DataFrame) -> DataFrame:
    """One row per (roster row, salary record) of the same player.

    An inner equi-join on ``player_Id``: a player without salary rows and a
    salary row without a player both drop out, as do roster rows with a
    NULL draft pick or round. Row-level; the metric jobs aggregate salaries
    per player before joining instead of materialising this. Players with very
    many salary rows are left to adaptive execution, which splits their
    partition over several tasks.
    """
    return history_roster(roster).join(salaries, "player_Id", "inner")


def cohort_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows by which two cohorts differ, tagged ``left_only`` or ``right_only``.

    Multiset difference both ways (``exceptAll``), so row order never matters
    and a row present twice on one side and once on the other shows once.
    """
    return (
        left.exceptAll(right)
        .withColumn("side", F.lit("left_only"))
        .unionByName(right.exceptAll(left).withColumn("side", F.lit("right_only")))
    )
