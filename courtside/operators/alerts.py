"""Pay alerts: players whose pay has jumped, for every stored cohort request that selects them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.careers import season_pay
from courtside.operators.requests import cohort_request_members
from courtside.session import ensure_checkpoint_dir

#: What makes an alert the same alert.
ALERT_KEY = ("request_id", "player_Id", "season_Start")


def pay_jumps(ledger: DataFrame, season: str | None = None, factor: float = 2.0) -> DataFrame:
    """Players whose pay in a season is at least ``factor`` times that of their latest season before.

    Without ``season``, it is the last one in the ledger. A first season is no
    jump, nor is pay after a season without any.
    """
    # The last season is a single value.
    chosen = F.lit(season) if season is not None else ledger.agg(F.max("season_Start").alias("season_Start")).scalar()
    # Players without pay in that season go first. What is left lies together by player, so that nothing below shuffles it again.
    rows = ledger.select("player_Id", "season_Start", "amount", (F.col("season_Start") == chosen).alias("now"))
    paid = rows.withColumn("paid", F.max("now").over(Window.partitionBy("player_Id"))).where("paid")
    order = Window.partitionBy("player_Id").orderBy("season_Start")
    past = F.lag(F.struct(F.col("season_Start").alias("prev_season"), F.col("pay").alias("prev_pay"))).over(order)
    changes = season_pay(paid).withColumn("past", past).select("player_Id", "season_Start", "pay", "past.*")
    return changes.where((F.col("season_Start") == chosen) & (F.col("prev_pay") > 0) & (F.col("pay") >= factor * F.col("prev_pay")))


def cohort_pay_alerts(
    roster: DataFrame, requests: DataFrame, ledger: DataFrame, season: str | None = None, factor: float = 2.0
) -> DataFrame:
    """One row per cohort request and selected player whose pay has jumped; see ``pay_jumps``.

    Only roster rows of such players are matched with the requests.
    """
    # Stored, so that finding members and adding their pay do not each go through the ledger.
    ensure_checkpoint_dir(ledger.sparkSession)
    jumps = pay_jumps(ledger, season, factor).checkpoint()
    members = cohort_request_members(roster.join(jumps, "player_Id", "left_semi"), requests)
    found = members.select("request_id", "player_Id").distinct().join(jumps, "player_Id")
    return found.select("request_id", "player_Id", "season_Start", "pay", "prev_season", "prev_pay")


def send_new(alerts: DataFrame, path: str) -> DataFrame:
    """Append those alerts to the table at ``path`` that it does not hold yet, and return them.

    A run that stopped half-way is simply repeated: what it had stored is not
    sent again. ``run`` tells which run sent an alert.
    """
    spark, run = alerts.sparkSession, uuid.uuid4().hex
    marked = alerts.withColumn("run", F.lit(run))
    marked.limit(0).write.mode("ignore").parquet(path)  # the table, the first time
    sent = spark.read.schema(marked.schema).parquet(path)
    marked.join(sent, list(ALERT_KEY), "left_anti").select(marked.columns).write.mode("append").parquet(path)
    return spark.read.schema(marked.schema).parquet(path).where(F.col("run") == run).drop("run")
