"""Jobs that write tables: team reports, the partitioned salary history, quarantines.

Every write replaces the target folder's contents (``mode("overwrite")``)
through Spark's output committer, so a rerun or a retried task leaves one
copy of each row. Results are read back from what was written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators import metrics
from courtside.operators.cleaning import (
    HISTORY_COLUMNS,
    clean_players,
    clean_salaries,
    rejected_player_rows,
    rejected_salary_rows,
)
from courtside.operators.cohorts import salary_history, select_cohort
from courtside.sources.tables import read_csv_text, PLAYER_REQUIRED_COLUMNS, SALARY_REQUIRED_COLUMNS

# Report sections, in report order.
TEAM_SECTIONS: tuple[str, ...] = (
    "cohort",
    "draft_class_earnings",
    "season_salary_average",
    "salary_per_game",
    "team_cost_per_point",
)

# Sections computed per drafting team (the league-wide one is not repeated).
PER_TEAM_SECTIONS: tuple[str, ...] = TEAM_SECTIONS[:4]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier contents."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_tables(tables: dict[str, DataFrame], max_parallel: int = 8) -> None:
    """Write independent tables at once, ``{path: df}``, each replacing earlier contents.

    Each write is its own Spark job; submitting them from parallel threads
    lets the scheduler run their stages side by side, so the cluster is not
    left idle while one small job waits between its stages. Any failed
    write raises once all have finished.
    """
    if len(tables) <= 1:
        for path, df in tables.items():
            write_table(df, path)
        return
    session = next(iter(tables.values())).sparkSession
    write = inheritable_thread_target(session)(write_table)
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(tables))) as pool:
        futures = [pool.submit(write, df, path) for path, df in tables.items()]
    for f in futures:
        f.result()


def _count_table(spark: SparkSession, path: str, label: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(label).alias("section"), "row_count")


def _stored_inputs(roster: DataFrame, salaries: DataFrame, scratch: str | None) -> tuple[DataFrame, DataFrame]:
    """Roster and per-(player, season) salary facts, written once to ``scratch`` and read back.

    Every report section then reads these small stored tables instead of
    re-cleaning the roster and re-scanning the salary records, and the
    written copies cut the lineage a lost executor would otherwise replay.
    """
    facts = metrics.salary_facts(salaries)
    if scratch is None:
        return roster, facts
    spark = roster.sparkSession
    write_tables({f"{scratch}/roster": roster, f"{scratch}/salary_facts": facts})
    return (
        spark.read.schema(roster.schema).parquet(f"{scratch}/roster"),
        spark.read.schema(facts.schema).parquet(f"{scratch}/salary_facts"),
    )


def team_report(roster: DataFrame, salaries: DataFrame, team: str, out: str, scratch: str | None = None) -> DataFrame:
    """Write the report of one drafting team and return ``(section, row_count)`` read back.

    Sections: the team's draft cohort; its draft-class earnings, season
    averages and salary per game; and cost per point over the whole roster.
    ``scratch`` is a folder for the stored inputs shared by the sections.
    """
    spark = roster.sparkSession
    roster, facts = _stored_inputs(roster, salaries, scratch)
    cohort = select_cohort(roster, draft_team=[team])
    sections = {
        "cohort": cohort,
        "draft_class_earnings": metrics.draft_class_earnings(roster, facts, cohort),
        "season_salary_average": metrics.season_salary_average(roster, facts, cohort),
        "salary_per_game": metrics.salary_per_game(roster, facts, cohort),
        "team_cost_per_point": metrics.team_cost_per_point(roster, facts),
    }
    write_tables({f"{out}/{name}": sections[name] for name in TEAM_SECTIONS})
    counts = [_count_table(spark, f"{out}/{name}", name, sections[name].schema) for name in TEAM_SECTIONS]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def team_reports_all_teams(roster: DataFrame, salaries: DataFrame, out: str, scratch: str | None = None) -> DataFrame:
    """Write the per-team report sections for every drafting team at once.

    Each section is one table holding all teams, tagged with ``draft_Team``;
    the metrics run once over a cohort keyed by team instead of once per
    team. Returns ``(draft_Team, section, row_count)`` with zeros included.
    """
    spark = roster.sparkSession
    roster, facts = _stored_inputs(roster, salaries, scratch)
    by = ("report_team",)
    cohort = roster.where(F.col("draft_Team").isNotNull()).withColumn("report_team", F.col("draft_Team"))
    sections = {
        "cohort": cohort,
        "draft_class_earnings": metrics.draft_class_earnings(roster, facts, cohort, by, ordered=False),
        "season_salary_average": metrics.season_salary_average(roster, facts, cohort, by, ordered=False),
        "salary_per_game": metrics.salary_per_game(roster, facts, cohort, by),
    }
    teams = roster.where(F.col("draft_Team").isNotNull()).select("draft_Team").distinct()
    # Where a section has the drafting team as a column of its own, that is the tag.
    tagged = {
        name: df.drop("report_team") if "draft_Team" in df.columns else df.withColumnRenamed("report_team", "draft_Team")
        for name, df in sections.items()
    }
    write_tables({f"{out}/{name}": tagged[name] for name in PER_TEAM_SECTIONS})
    counts = None
    for name in PER_TEAM_SECTIONS:
        written = spark.read.schema(tagged[name].schema).parquet(f"{out}/{name}")
        per_team = written.groupBy("draft_Team").agg(F.count(F.lit(1)).alias("row_count"))
        part = teams.join(per_team, "draft_Team", "left").select(
            "draft_Team", F.lit(name).alias("section"), F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def salary_history_table(roster: DataFrame, salaries: DataFrame, out: str) -> DataFrame:
    """Write salary history partitioned by season start; return rows per season read back.

    A partition folder cannot tell empty text from NULL, so ``season_Text``
    holds the exact season start beside it. Rows are rebalanced by season before the write:
    adaptive execution clusters each season into tasks of the advisory
    size, splitting large seasons and merging small ones, so each season
    folder gets a few well-sized files rather than one per upstream task.
    """
    spark = roster.sparkSession
    history = salary_history(roster, salaries).select(*[F.col(f"`{c}`") for c in HISTORY_COLUMNS])
    history = history.withColumn("season_Text", F.col("season_Start"))
    write_table(history.hint("rebalance", "season_Start"), out, partition_by=["season_Start"])
    written = spark.read.schema(history.schema).parquet(out)
    return written.groupBy(F.col("season_Text").alias("season_Start")).agg(F.count(F.lit(1)).alias("row_count"))


def split_players(players_raw: DataFrame, kept_path: str, rejected_path: str) -> DataFrame:
    """Write kept and quarantined player rows to separate tables; return the quarantine."""
    spark = players_raw.sparkSession
    kept = clean_players(players_raw)
    rejected = rejected_player_rows(players_raw)
    write_tables({kept_path: kept, rejected_path: rejected})
    return spark.read.schema(rejected.schema).parquet(rejected_path)


def split_salaries(salaries_raw: DataFrame, kept_path: str, rejected_path: str) -> DataFrame:
    """Write kept and quarantined salary rows to separate tables; return the quarantine."""
    spark = salaries_raw.sparkSession
    kept = clean_salaries(salaries_raw)
    rejected = rejected_salary_rows(salaries_raw)
    write_tables({kept_path: kept, rejected_path: rejected})
    return spark.read.schema(rejected.schema).parquet(rejected_path)


def render_row(df: DataFrame) -> F.Column:
    """Values joined by '|' in column order; NULL as \\N, numbers in plain decimal."""
    parts = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\\N")) for c in df.columns]
    return F.concat_ws("|", *parts)


def rendered_clean_rows(players_raw: DataFrame, salaries_raw: DataFrame) -> DataFrame:
    """``(source, player_Id, row_text)`` for every clean player and salary row."""
    players = clean_players(players_raw)
    salaries = clean_salaries(salaries_raw)
    return players.select(F.lit("players").alias("source"), "player_Id", render_row(players).alias("row_text")).unionByName(
        salaries.select(F.lit("salaries").alias("source"), "player_Id", render_row(salaries).alias("row_text"))
    )


def csv_ingest(spark: SparkSession, players_csv: str, salaries_csv: str) -> DataFrame:
    """Clean players and salaries arriving as CSV files (any column order) and render the rows."""
    players_raw = read_csv_text(spark, players_csv, PLAYER_REQUIRED_COLUMNS)
    salaries_raw = read_csv_text(spark, salaries_csv, SALARY_REQUIRED_COLUMNS)
    return rendered_clean_rows(players_raw, salaries_raw)
