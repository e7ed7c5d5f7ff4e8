"""Career movement between paying teams: spells, transitions, components, teammate hops.

All of these start from the distinct (player, team, year) facts of raw
salary rows, so a player with millions of records contributes at most one
fact per team and year. Iterative jobs (components, teammate distance) run
one join-and-aggregate round per step and cut their lineage with reliable
checkpoints, so a lost executor replays one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def team_year_facts(salaries_raw: DataFrame) -> DataFrame:
    """Distinct ``(player_id, team, year)`` of raw rows with an id, a team and a plain integer year."""
    start = F.col("season_start")
    year = F.when(start.rlike(r"^[0-9]+$"), start.try_cast("int"))
    return (
        salaries_raw.select("player_id", "team", year.alias("year"))
        .where(F.col("player_id").isNotNull() & F.col("team").isNotNull() & F.col("year").isNotNull())
        .distinct()
    )


def contract_spells(salaries_raw: DataFrame) -> DataFrame:
    """Per player: maximal runs of consecutive years with the same paying team."""
    facts = team_year_facts(salaries_raw)
    w = Window.partitionBy("player_id", "team").orderBy("year")
    islands = facts.withColumn("island", F.col("year") - F.row_number().over(w))
    return islands.groupBy("player_id", "team", "island").agg(
        F.min("year").alias("first_season"), F.max("year").alias("last_season")
    ).select(
        "player_id",
        "team",
        "first_season",
        "last_season",
        (F.col("last_season") - F.col("first_season") + 1).alias("seasons"),
    )


def player_moves(salaries_raw: DataFrame) -> DataFrame:
    """Distinct moves ``(player_id, year, from_team, to_team)`` from one year to the next."""
    facts = team_year_facts(salaries_raw)
    src = facts.select("player_id", F.col("team").alias("from_team"), "year")
    dst = facts.select("player_id", F.col("team").alias("to_team"), (F.col("year") - 1).alias("year"))
    return src.join(dst, ["player_id", "year"], "inner").where(F.col("from_team") != F.col("to_team"))


def team_transitions(salaries_raw: DataFrame) -> DataFrame:
    """Per (from team, to team): moves and distinct players moving."""
    return player_moves(salaries_raw).groupBy("from_team", "to_team").agg(
        F.count(F.lit(1)).alias("moves"), F.countDistinct("player_id").alias("players")
    )


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def team_transition_components(salaries_raw: DataFrame) -> DataFrame:
    """Per team: its connected component (smallest reachable team name) and component size.

    Minimum-label propagation over the undirected move graph: each round a
    team takes the smallest label among itself and its neighbours, until no
    label changes. Every round that goes on lowers at least one label, so it
    ends after at most the graph's diameter plus one rounds.
    """
    nodes = team_year_facts(salaries_raw).select("team").distinct()
    moves = team_transitions(salaries_raw).select(F.col("from_team").alias("a"), F.col("to_team").alias("b"))
    edges = _checkpointed(moves.unionByName(moves.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = _checkpointed(nodes.select(F.col("team"), F.col("team").alias("label")))
    while True:
        offers = edges.join(labels.select(F.col("team").alias("b"), "label"), "b").select(
            F.col("a").alias("team"), "label"
        )
        best = offers.groupBy("team").agg(F.min("label").alias("offer"))
        updated = labels.join(best, "team", "left").select(
            "team", F.least(F.col("label"), F.coalesce("offer", F.col("label"))).alias("label"), (F.col("offer") < F.col("label")).alias("changed")
        )
        updated = _checkpointed(updated)
        changed = updated.where(F.col("changed")).count()
        labels = updated.select("team", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("team", F.col("label").alias("component"), "component_size")


def teammate_distance(salaries_raw: DataFrame, source: str) -> DataFrame:
    """Fewest teammate links from ``source`` to every reachable player (0 for the source).

    Teammates share a (team, year). The search walks the player-to-team-year
    graph breadth first: each round takes the new players' team-years not yet
    visited and every player in them, so teammates are never listed pairwise.
    Each round adds at least one player, so the search ends once every
    reachable player is found.
    """
    member = team_year_facts(salaries_raw)
    member = _checkpointed(member)
    spark = salaries_raw.sparkSession
    visited = _checkpointed(
        member.where(F.col("player_id") == F.lit(source)).select("player_id").distinct().withColumn("hops", F.lit(0))
    )
    frontier = visited
    seen_groups = spark.createDataFrame([], "team string, year int")
    hops = 0
    while frontier.count() > 0:
        hops += 1
        groups = (
            member.join(frontier.select("player_id"), "player_id", "left_semi")
            .select("team", "year")
            .distinct()
            .join(seen_groups, ["team", "year"], "left_anti")
        )
        groups = _checkpointed(groups)
        seen_groups = _checkpointed(seen_groups.unionByName(groups))
        reached = member.join(groups, ["team", "year"], "left_semi").select("player_id").distinct()
        frontier = _checkpointed(reached.join(visited, "player_id", "left_anti").withColumn("hops", F.lit(hops)))
        visited = _checkpointed(visited.unionByName(frontier))
    return visited.select("player_id", F.col("hops").cast("int").alias("hops"))


def most_active_player(salaries_raw: DataFrame) -> str | None:
    """The player id with the most raw salary rows (smallest id on ties)."""
    row = (
        salaries_raw.where(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("player_id").asc())
        .select("player_id")
        .first()
    )
    return None if row is None else row[0]
