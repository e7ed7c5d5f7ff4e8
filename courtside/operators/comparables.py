"""Nearest comparable players within a draft year, found exactly without comparing all pairs.

Career statistics are standardised over all players, then the players of a
draft year are cut into boxes of near statistics. Each player is first
compared with those in its own box. The distance of the last one wanted bounds
the search: only boxes that reach into it can hold anyone nearer, and the
player visits just these. So the work of a player depends on how many others
are near, not on how many there are.

Of players with identical statistics, one searches for all. Spark deals the
boxes over tasks; within a task, numpy compares the players of a box.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import ensure_checkpoint_dir

# Statistics compared, in the order used for ties in choosing one row per player.
COMPARABLE_STATS: tuple[str, ...] = ("career_G", "career_PTS", "career_Ast", "career_TRB")

#: Standardised statistics, in the same order.
_Z = [f"z{i}" for i in range(len(COMPARABLE_STATS))]

#: Players that one task cuts into boxes, and most players of a box.
_TASK_PLAYERS, _BOX_PLAYERS = 50_000, 1_000

#: Players compared with a whole box at once.
_AT_ONCE = 500


def comparable_players(roster: DataFrame) -> DataFrame:
    """One row per player id with draft year and standardised statistics ``z0..z3``.

    Of several distinct rows of an id, the one with most games (then lowest
    points, assists, rebounds and draft year) is kept. Standardisation is
    (x - mean) / population deviation over these rows; 0 when the deviation is 0.
    """
    # The smallest (-games, points, assists, rebounds, year) per id, as one
    # aggregation with map-side combining rather than a window per id.
    best = F.min(
        F.struct(
            (-F.col("career_G").cast("long")).alias("neg_games"),
            F.col("career_PTS").alias("career_PTS"),
            F.col("career_Ast").alias("career_Ast"),
            F.col("career_TRB").alias("career_TRB"),
            F.col("draft_Year").alias("draft_Year"),
        )
    )
    rows = roster.groupBy("player_Id").agg(best.alias("b")).select(
        "player_Id",
        F.col("b.draft_Year").alias("draft_Year"),
        (-F.col("b.neg_games")).cast("int").alias("career_G"),
        F.col("b.career_PTS").alias("career_PTS"),
        F.col("b.career_Ast").alias("career_Ast"),
        F.col("b.career_TRB").alias("career_TRB"),
    )
    stats = rows.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(COMPARABLE_STATS)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(COMPARABLE_STATS)],
    ).first()
    zs = []
    for i, c in enumerate(COMPARABLE_STATS):
        mean, dev = stats[f"m{i}"], stats[f"s{i}"]
        if mean is None or not dev:
            zs.append(F.lit(0.0).alias(f"z{i}"))
        else:
            zs.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(dev)).alias(f"z{i}"))
    return rows.select("player_Id", "draft_Year", *zs)


def _boxes(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Cut rows at the median of their widest statistic until the parts are small."""
    if len(rows) <= _BOX_PLAYERS:
        yield rows
        return
    held = points[rows]
    by_widest = rows[np.argsort(held[:, np.argmax(np.ptp(held, axis=0))], kind="stable")]
    half = len(rows) // 2
    yield from _boxes(points, by_widest[:half])
    yield from _boxes(points, by_widest[half:])


def _nearest(queries: np.ndarray, bounds: np.ndarray, points: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``wanted`` nearest points of each query within its bound: rows of queries, of points, and distances.

    Equal distances go by the order of the points.
    """
    squares = np.zeros((len(queries), len(points)))
    for i in range(points.shape[1]):
        squares += (queries[:, i, None] - points[None, :, i]) ** 2
    distances = np.sqrt(squares)
    if len(points) > wanted:
        bounds = np.minimum(bounds, np.partition(distances, wanted - 1, axis=1)[:, wanted - 1])
    query, point = np.nonzero(distances <= bounds[:, None])
    found = distances[query, point]
    order = np.lexsort((point, found, query))
    query, point, found = query[order], point[order], found[order]
    first = np.searchsorted(query, query)
    kept = np.arange(len(query)) - first < wanted
    return query[kept], point[kept], found[kept]


def _stats(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[z].to_numpy() for z in _Z])


def _boxed(candidates: DataFrame) -> DataFrame:
    """Give each candidate the number of its ``box``, a set of near players of one draft year."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        points, years = _stats(table), table["draft_Year"].to_numpy()
        number = TaskContext.get().partitionId() << 32
        for year in np.unique(years):
            for rows in _boxes(points, np.flatnonzero(years == year)):
                part = table.take(pa.array(rows)).combine_chunks()
                yield from part.append_column("box", pa.array(np.full(len(rows), number), pa.int64())).to_batches()
                number += 1

    tasks = candidates.count() // _TASK_PLAYERS + 1
    dealt = candidates.repartitionByRange(tasks, "draft_Year", *_Z)
    schema = ", ".join(f"`{name}` {kind}" for name, kind in candidates.dtypes)
    return dealt.mapInArrow(cut, f"{schema}, box long")


def _search(visits: DataFrame, boxed: DataFrame, wanted: int) -> DataFrame:
    """For each visit (``box``, ``point``, statistics, ``bound``): the nearest players of the box within the bound."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        box, held, points, ids = None, [], None, None
        for batch in batches:
            numbers = batch["box"].to_numpy()
            visiting = batch["bound"].is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(visiting.astype("i1")) != 0)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(numbers)]):
                part = batch.slice(start, end - start)
                if numbers[start] != box:
                    box, held, points = numbers[start], [], None
                if not visiting[start]:  # the players of a box come before its visitors
                    held.append(part)
                    continue
                if points is None:
                    table = pa.Table.from_batches(held)
                    table = table.take(pc.sort_indices(table["point"]))
                    points, ids = _stats(table), table["point"].combine_chunks()
                for at in range(0, len(part), _AT_ONCE):
                    some = part.slice(at, _AT_ONCE)
                    query, point, found = _nearest(_stats(some), some["bound"].to_numpy(), points, wanted)
                    columns = [some["point"].take(pa.array(query)), ids.take(pa.array(point)), pa.array(found)]
                    yield pa.RecordBatch.from_arrays(columns, ["point", "comparable_Id", "distance"])

    players = boxed.select("box", F.col("player_Id").alias("point"), *_Z, F.lit(None).cast("double").alias("bound"))
    both = players.unionByName(visits).repartition("box").sortWithinPartitions("box", F.col("bound").isNotNull())
    return both.mapInArrow(scan, "point string, comparable_Id string, distance double")


def _other_boxes(searching: DataFrame, boxed: DataFrame) -> DataFrame:
    """The visits that players with a ``bound`` still have to make: other boxes of their year within it."""
    edges = [f(z).alias(f"{f.__name__}_{z}") for f in (F.min, F.max) for z in _Z]
    # One row per box, not per player.
    known = boxed.groupBy("box", "draft_Year").agg(*edges).toArrow()
    boxes, years = known["box"].to_numpy(), known["draft_Year"].to_numpy()
    low, high = (np.column_stack([known[f"{f}_{z}"].to_numpy() for z in _Z]) for f in ("min", "max"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, points, bounds = batch["box"].to_numpy(), _stats(batch), batch["bound"].to_numpy()
            for box in np.unique(own):
                rows = np.flatnonzero(own == box)
                near = np.flatnonzero((years == years[boxes == box][0]) & (boxes != box))
                for at in range(0, len(rows), _AT_ONCE):
                    some = rows[at : at + _AT_ONCE]
                    # Boxes out of reach of all these players are left out at once.
                    least, most, reach = points[some].min(axis=0), points[some].max(axis=0), bounds[some].max()
                    gap = np.maximum(np.maximum(low[near] - most, least - high[near]), 0)
                    close = near[np.sqrt((gap**2).sum(axis=1)) <= reach * (1 + 1e-9)]
                    squares = np.zeros((len(some), len(close)))
                    for i in range(points.shape[1]):
                        at_i = points[some, i, None]
                        squares += np.maximum(np.maximum(low[close, i] - at_i, at_i - high[close, i]), 0) ** 2
                    player, target = np.nonzero(np.sqrt(squares) <= bounds[some, None] * (1 + 1e-9))
                    visits = batch.take(pa.array(some[player]))
                    columns = [pa.array(boxes[close[target]], pa.int64()), *[visits[c] for c in ("point", *_Z, "bound")]]
                    yield pa.RecordBatch.from_arrays(columns, ["box", "point", *_Z, "bound"])

    # Sorted, so that the players of a box look for other boxes together.
    searching = searching.repartition("box").sortWithinPartitions("box")
    return searching.mapInArrow(visit, f"box long, point string, {', '.join(f'{z} double' for z in _Z)}, bound double")


def draft_class_comparables(roster: DataFrame, k: int = 3) -> DataFrame:
    """For each player, the ``k`` nearest other players of the same draft year.

    Distance is Euclidean over standardised games, points, assists and
    rebounds; ties by comparable id. Ranks 1..k, fewer when the year has
    fewer other players.
    """
    ensure_checkpoint_dir(roster.sparkSession)
    # Of players with identical statistics in a year, only the k + 1 smallest ids can ever
    # be chosen (ties go to the smaller id, and one may be the searching player itself).
    alike = Window.partitionBy("draft_Year", *_Z).orderBy("player_Id")
    players = comparable_players(roster).where("draft_Year is not null").withColumns(
        {"point": F.first("player_Id").over(alike), "copy": F.row_number().over(alike)}
    )
    players = players.checkpoint(eager=True)
    boxed = _boxed(players.where(F.col("copy") <= k + 1)).checkpoint(eager=True)
    points = boxed.where("copy = 1")
    home = points.select("box", "point", *_Z, F.lit(float("inf")).alias("bound"))
    found = _search(home, boxed, k + 1).checkpoint(eager=True)
    reach = found.groupBy("point").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("last"))
    bound = F.when(F.col("n") > k, F.col("last")).otherwise(F.lit(float("inf")))
    searching = points.select("box", "point", *_Z).join(reach, "point").select("box", "point", *_Z, bound.alias("bound"))
    found = found.unionByName(_search(_other_boxes(searching, boxed), boxed, k + 1))
    nearest = F.sort_array(F.collect_list(F.struct("distance", "comparable_Id")))
    nearest = found.groupBy("point").agg(F.slice(nearest, 1, k + 1).alias("nearest"))
    others = F.slice(F.filter("nearest", lambda other: other["comparable_Id"] != F.col("player_Id")), 1, k)
    ranked = players.select("player_Id", "point").join(nearest, "point").select("player_Id", F.posexplode(others).alias("at", "other"))
    return ranked.select("player_Id", (F.col("at") + 1).alias("rank"), "other.comparable_Id", "other.distance")
