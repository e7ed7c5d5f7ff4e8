"""Stored cohort requests, answered all at once.

A request holds six optional lists (position, college, draft team, round,
pick and year). A roster row belongs to a request when, for every non-NULL,
non-empty list, its column equals some element. Instead of filtering the
roster once per request, each request is keyed by the values of one of its
lists (its most selective one); the roster emits one key per filterable
column, and a single hash join pairs every roster row with the requests it
may satisfy. The remaining lists are then checked with ``array_contains``.
Requests without any list match a constant key that every roster row emits.

Spark sends the request keys to all tasks while they are few, and splits the
partitions of keys that very many roster rows share.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.columns import half_up_mean_of_cents, rounded_ratio
from courtside.operators.cleaning import ROSTER_COLUMNS
from courtside.operators.cohorts import history_roster
from courtside.operators.metrics import player_salary_summary, point_costs, salary_totals, season_salary_average, summed_costs

# Request list -> roster column it filters, in request column order.
REQUEST_FIELDS: tuple[tuple[str, str], ...] = (
    ("position", "position"),
    ("college", "college"),
    ("draft_team", "draft_Team"),
    ("draft_round", "draft_Round"),
    ("draft_pick", "draft_Pick"),
    ("draft_year", "draft_Year"),
)

# The roster columns that requests look at.
FILTERED: tuple[str, ...] = tuple(column for _, column in REQUEST_FIELDS)

# Lists tried first as the join key: the ones that usually select fewest rows.
_DRIVE_ORDER: tuple[str, ...] = ("draft_pick", "college", "draft_year", "draft_team", "position", "draft_round")

_ALL = "*"


def _active(name: str) -> Column:
    c = F.col(_wanted(name))
    return c.isNotNull() & (F.size(c) > 0)


def _wanted(name: str) -> str:
    """Name of a request list once carried beside roster columns."""
    return f"wanted_{name}"


def _as_text_array(name: str) -> Column:
    return F.transform(F.col(_wanted(name)), lambda x: x.cast("string"))


def request_keys(requests: DataFrame) -> DataFrame:
    """One row per (request, join key): the distinct values of its driving list.

    Carries the request's six lists (as ``wanted_<list>``) for the checks
    after the join.
    """
    drive = F.coalesce(*[F.when(_active(f), F.lit(f)) for f in _DRIVE_ORDER], F.lit(_ALL))
    values = F.lit(None).cast("array<string>")
    for f in _DRIVE_ORDER:
        values = F.when(drive == F.lit(f), _as_text_array(f)).otherwise(values)
    values = F.when(drive == F.lit(_ALL), F.array(F.lit(""))).otherwise(values)
    lists = [F.col(f).alias(_wanted(f)) for f, _ in REQUEST_FIELDS]
    wanted = requests.select("request_id", *lists)
    return (
        wanted.select("*", drive.alias("key_field"), F.explode(F.array_distinct(values)).alias("key_value"))
        .where(F.col("key_value").isNotNull())
    )


def _roster_keys(roster: DataFrame) -> DataFrame:
    """Each roster row once per filterable column, plus once under the open key."""
    keys = [F.struct(F.lit(f).alias("key_field"), F.col(c).cast("string").alias("key_value")) for f, c in REQUEST_FIELDS]
    keys.append(F.struct(F.lit(_ALL).alias("key_field"), F.lit("").alias("key_value")))
    columns = [F.col(f"`{c}`") for c in roster.columns]
    return roster.select(*columns, F.inline(F.array(*keys)))


def request_member_rows(roster: DataFrame, requests: DataFrame) -> DataFrame:
    """``request_id`` plus every roster column, one row per (request, selected roster row).

    A roster row present k times appears k times; requests selecting nothing
    are absent. Extra roster columns are carried along.
    """
    joined = _roster_keys(roster).join(request_keys(requests), ["key_field", "key_value"], "inner")
    cond = F.lit(True)
    for f, c in REQUEST_FIELDS:
        cond = cond & (~_active(f) | F.coalesce(F.array_contains(F.col(_wanted(f)), F.col(f"`{c}`")), F.lit(False)))
    return joined.where(cond).select("request_id", *[F.col(f"`{c}`") for c in roster.columns])


def cohort_request_members(roster: DataFrame, requests: DataFrame) -> DataFrame:
    """``(request_id, player_Id)`` per selected roster row."""
    return request_member_rows(roster, requests).select("request_id", "player_Id")


def agreeing_players(roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The roster rows of players whose rows agree in every column that requests filter, and those of the others.

    A request selects all rows of an agreeing player or none, so whatever it
    asks about such players can be worked out, and summed over players alike,
    before they are matched with any request.
    """
    kinds = roster.select("player_Id", *FILTERED).distinct()
    several = kinds.groupBy("player_Id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("player_Id")
    return roster.join(several, "player_Id", "left_anti"), roster.join(several, "player_Id", "left_semi")


def cohort_request_season_average(roster: DataFrame, salaries: DataFrame, requests: DataFrame) -> DataFrame:
    """``season_salary_average`` of every request's cohort."""
    def members(rows: DataFrame) -> DataFrame:
        return request_member_rows(rows, requests)

    return season_salary_average(roster, salaries, members, by=("request_id",), ordered=False, facts=FILTERED)


def cohort_request_draft_class_earnings(roster: DataFrame, salaries: DataFrame, requests: DataFrame) -> DataFrame:
    """``draft_class_earnings`` of every request's cohort.

    Each selected roster row brings what its player earned, whichever other
    rows are selected, so earnings are summed over rows alike before matching.
    """
    keys = ["player_Id", "draft_Team", "draft_Year"]
    copies = history_roster(roster).groupBy(*keys).agg(F.count(F.lit(1)).alias("m"))
    earned = copies.join(salary_totals(salaries), "player_Id").select(*keys, (F.col("numeric_sum") * F.col("m")).alias("earned"))
    rows = roster.select("player_Id", *FILTERED).join(earned, keys)
    kinds = rows.groupBy(*FILTERED).agg(F.sum("earned").alias("earned"))
    members = request_member_rows(kinds, requests)
    return members.groupBy("request_id", "draft_Team", "draft_Year").agg(F.sum("earned").alias("total_Salary"))


def cohort_request_cost_per_point(roster: DataFrame, salaries: DataFrame, requests: DataFrame) -> DataFrame:
    """``team_cost_per_point`` of every request's cohort."""
    agreeing, others = agreeing_players(roster)
    kinds = agreeing.select("player_Id", *FILTERED).distinct()
    costs = point_costs(agreeing, salaries).drop("draft_Team").join(kinds, "player_Id")
    whole = request_member_rows(summed_costs(costs, FILTERED), requests)
    apart = point_costs(others, salaries, request_member_rows(others, requests), ("request_id",))
    keys = ["request_id", "draft_Team"]
    both = whole.select(*keys, "cents_sum", "n").unionByName(summed_costs(apart, keys))
    sums = both.groupBy(*keys).agg(F.sum("cents_sum").alias("cents_sum"), F.sum("n").alias("n"))
    return sums.select(*keys, half_up_mean_of_cents("cents_sum", "n").alias("avg_dollars_point"))


def cohort_request_summary(roster: DataFrame, salaries: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: member rows, distinct players, salary pairs, total and mean salary.

    Every request appears; one selecting nothing has zero counts and NULL
    sums. Salary pairs are (member row, history row of the player).
    """
    return summarize_requests(*request_facts(roster, salaries), requests)


def _summed_players(players: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: selected rows, players and salary pairs of players with ``k`` selected rows each."""
    pairs = F.col("k") * F.col("m")
    return players.groupBy(*keys).agg(
        F.sum("k").alias("member_rows"),
        F.count(F.lit(1)).alias("distinct_players"),
        F.sum(pairs * F.col("rows")).alias("salary_rows"),
        F.sum(F.col("numeric_sum") * pairs).alias("total_salary"),
        F.sum(pairs * F.col("numeric_rows")).alias("numeric_pairs"),
    )


def request_facts(roster: DataFrame, salaries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What ``summarize_requests`` needs to know of the roster, whichever the requests.

    Agreeing players are summed over players alike; of the others, each roster
    row stays, with its player's complete copies ``m`` and salary totals.
    """
    m = history_roster(roster).groupBy("player_Id").agg(F.count(F.lit(1)).alias("m"))
    totals = m.join(salary_totals(salaries), "player_Id", "inner")
    agreeing, others = agreeing_players(roster)
    players = agreeing.groupBy("player_Id", *FILTERED).agg(F.count(F.lit(1)).alias("k")).join(totals, "player_Id", "left")
    return _summed_players(players, FILTERED), others.select("player_Id", *FILTERED).join(totals, "player_Id", "left")


def summarize_requests(kinds: DataFrame, others: DataFrame, requests: DataFrame) -> DataFrame:
    """``cohort_request_summary`` from ``request_facts``."""
    facts = ["m", "rows", "numeric_rows", "numeric_sum"]
    apart = request_member_rows(others, requests).groupBy("request_id", "player_Id", *facts).agg(F.count(F.lit(1)).alias("k"))
    apart = _summed_players(apart, ["request_id"])
    both = request_member_rows(kinds, requests).select(apart.columns).unionByName(apart)
    agg = both.groupBy("request_id").agg(*[F.sum(c).alias(c) for c in apart.columns if c != "request_id"])
    return (
        requests.select("request_id")
        .join(agg, "request_id", "left")
        .select(
            "request_id",
            F.coalesce("member_rows", F.lit(0)).cast("long").alias("member_rows"),
            F.coalesce("distinct_players", F.lit(0)).cast("long").alias("distinct_players"),
            F.coalesce("salary_rows", F.lit(0)).cast("long").alias("salary_rows"),
            "total_salary",
            rounded_ratio("total_salary", "numeric_pairs").alias("avg_salary"),
        )
    )


def cohort_request_top_earners(roster: DataFrame, salaries: DataFrame, requests: DataFrame, top: int = 5) -> DataFrame:
    """Per request: the ``top`` members with the highest total salary.

    Ranked by total descending, then player id; the per-request limit is
    applied before the shuffle as well as after it, so a request selecting
    the whole roster never sends all its players to one task.
    """
    summary = player_salary_summary(
        roster, salaries, request_member_rows(roster, requests), by=("request_id",), ordered=False
    )
    w = Window.partitionBy("request_id").orderBy(F.col("sum_Salary").desc(), F.col("player_Id").asc())
    return (
        summary.where(F.col("sum_Salary").isNotNull())
        .withColumn("rank_in_request", F.row_number().over(w))
        .where(F.col("rank_in_request") <= top)
        .select("request_id", "rank_in_request", "player_Id", "sum_Salary", "count_Seasons")
    )


def cohort_request_validation(roster: DataFrame, requests: DataFrame) -> DataFrame:
    """Request filter values that equal no roster value of their column.

    One row per (request, list, distinct element); a NULL element gives a
    row with a NULL value. Integers are shown in plain decimal.
    """
    elements = requests.select("request_id", *[F.col(f).alias(_wanted(f)) for f, _ in REQUEST_FIELDS]).select(
        "request_id",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), _as_text_array(f).alias("vals")) for f, _ in REQUEST_FIELDS])
        ).alias("e"),
    ).select("request_id", F.col("e.field").alias("field"), F.explode("e.vals").alias("value"))
    elements = elements.distinct()
    present = roster.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(f).alias("field"), F.col(f"`{c}`").cast("string").alias("value")) for f, c in REQUEST_FIELDS]
            )
        ).alias("e")
    ).select("e.field", "e.value").where(F.col("value").isNotNull())
    # Only roster values some request asks about matter; keep that set small.
    asked = elements.select("field", "value").where(F.col("value").isNotNull()).distinct()
    matched = present.join(asked, ["field", "value"], "left_semi").distinct()
    return elements.join(matched, ["field", "value"], "left_anti").select("request_id", "field", "value")


# Most distinct requests one task keeps in its count matrix before emitting it.
PAIR_MATRIX_LIMIT = 4_000


def _pair_counter(limit: int = PAIR_MATRIX_LIMIT):
    """The per-partition pair counter, built as a closure so it ships to executors by value."""

    def pair_counts(batches):
        """Weighted co-selection counts of request pairs over a whole partition.

        Each chunk of (request set, weight) rows becomes an incidence matrix X
        (rows x requests); X^T W X is added into one request-by-request matrix
        per task, which is emitted once at the end (or early, if the task sees
        more than ``limit`` distinct requests, to cap its memory). Output rows
        per task are bounded by the number of requests squared, never by the
        number of roster rows.
        """
        position: dict[int, int] = {}
        ids: list[int] = []
        total = np.zeros((0, 0), dtype=np.float64)

        def emit():
            a, b = np.nonzero(np.triu(total))
            order = np.asarray(ids, dtype=np.int64)
            lo = np.minimum(order[a], order[b])
            hi = np.maximum(order[a], order[b])
            return pd.DataFrame({"request_a": lo, "request_b": hi, "shared_rows": total[a, b].round().astype(np.int64)})

        chunk = 2048
        for pdf in batches:
            for start in range(0, len(pdf), chunk):
                part = pdf.iloc[start : start + chunk]
                sets = [np.asarray(s, dtype=np.int64) for s in part["requests"]]
                weights = part["weight"].to_numpy(dtype=np.float64)
                local, inverse = np.unique(np.concatenate(sets), return_inverse=True)
                if len(position) + sum(rid not in position for rid in local.tolist()) > limit and ids:
                    yield emit()
                    position, ids, total = {}, [], np.zeros((0, 0), dtype=np.float64)
                for rid in local.tolist():
                    if rid not in position:
                        position[rid] = len(ids)
                        ids.append(rid)
                if total.shape[0] < len(ids):
                    grown = np.zeros((len(ids), len(ids)), dtype=np.float64)
                    grown[: total.shape[0], : total.shape[1]] = total
                    total = grown
                x = np.zeros((len(sets), len(local)), dtype=np.float64)
                rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
                x[rows, inverse] = 1.0
                gram = (x * weights[:, None]).T @ x
                where = np.array([position[r] for r in local.tolist()])
                total[np.ix_(where, where)] += gram
        if ids:
            yield emit()

    return pair_counts


def cohort_request_overlap(roster: DataFrame, requests: DataFrame) -> DataFrame:
    """For each pair of requests a < b sharing roster rows: shared rows and Jaccard index.

    Rows are distinct roster rows. They are grouped by the set of
    requests selecting them (bounded by the request count); each task folds
    its sets into a request-by-request count matrix, and one aggregation
    adds the matrices up. No per-row pair lists are ever built.
    """
    # Requests look at six columns only: rows that agree in them are matched once, by their number.
    rows = roster.select(*[F.col(f"`{c}`") for c in ROSTER_COLUMNS]).distinct()
    kinds = rows.groupBy(*FILTERED).agg(F.count(F.lit(1)).alias("weight"))
    sets = request_member_rows(kinds, requests).groupBy(*FILTERED, "weight").agg(F.sort_array(F.collect_list("request_id")).alias("requests"))
    signatures = sets.groupBy("requests").agg(F.sum("weight").alias("weight"))
    schema = T.StructType(
        [
            T.StructField("request_a", T.LongType()),
            T.StructField("request_b", T.LongType()),
            T.StructField("shared_rows", T.LongType()),
        ]
    )
    counts = (
        signatures.mapInPandas(_pair_counter(), schema)
        .groupBy("request_a", "request_b")
        .agg(F.sum("shared_rows").alias("shared_rows"))
    )
    sizes = counts.where(F.col("request_a") == F.col("request_b")).select(
        F.col("request_a").alias("request_id"), F.col("shared_rows").alias("size")
    )
    pairs = counts.where(F.col("request_a") < F.col("request_b"))
    sa = sizes.select(F.col("request_id").alias("request_a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("request_id").alias("request_b"), F.col("size").alias("size_b"))
    return (
        pairs.join(sa, "request_a")
        .join(sb, "request_b")
        .select(
            "request_a",
            "request_b",
            "shared_rows",
            (F.col("shared_rows") / (F.col("size_a") + F.col("size_b") - F.col("shared_rows"))).alias("jaccard"),
        )
    )


__all__ = [
    "REQUEST_FIELDS",
    "cohort_request_cost_per_point",
    "cohort_request_draft_class_earnings",
    "cohort_request_members",
    "cohort_request_overlap",
    "cohort_request_season_average",
    "cohort_request_summary",
    "cohort_request_top_earners",
    "cohort_request_validation",
    "request_keys",
    "request_member_rows",
]
