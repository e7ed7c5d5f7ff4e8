"""One record per player, settled from copies that disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import DECIMAL_NUMERAL

#: Columns that only grow, so that the largest number is the latest.
GROWING = ("career_g",)

#: Stands for an unknown value.
UNKNOWN = "-"


def player_master(players_raw: DataFrame, growing: tuple[str, ...] = GROWING) -> DataFrame:
    """One row per ``id`` with the columns of the input, still text.

    Each column is settled on its own: the value in most of the player's
    distinct rows, on a tie the smallest text. NULL and "-" count only if there
    is nothing else, and then "-" goes first. Of ``growing`` columns, the
    largest number wins. A player with one row keeps it; a second run changes
    nothing. Rows without an id are kept as they are, each once.

    Only rows of players with several different ones are taken apart. Their
    values are counted as rows of (id, column, value), so that a player with
    very many copies is spread over all tasks.
    """
    columns = [c for c in players_raw.columns if c != "id"]
    rows = players_raw.distinct()
    several = rows.where("id is not null").groupBy("id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("id")

    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns]))
    votes = rows.join(several, "id", "left_semi").select("id", cells.alias("cell")).groupBy("id", "cell.column", "cell.value")
    votes = votes.agg(F.count(F.lit(1)).alias("votes"))
    number = F.when(F.col("column").isin(*growing) & F.col("value").rlike(DECIMAL_NUMERAL), F.col("value").try_cast("double"))
    # The least of these wins: real values before "-" before NULL, numbers before other text, then the largest number, most votes.
    order = F.struct(
        F.when(F.col("value").isNull(), 2).when(F.col("value") == UNKNOWN, 1).otherwise(0).alias("kind"),
        number.isNull().alias("no_number"),
        (-number).alias("number"),
        (-F.col("votes")).alias("votes"),
        "value",
    )
    settled = votes.groupBy("id", "column").agg(F.min(order)["value"].alias("value"))
    merged = settled.groupBy("id").agg(*[F.max(F.when(F.col("column") == c, F.col("value"))).alias(c) for c in columns])
    return rows.join(several, "id", "left_anti").unionByName(merged).select(*[f"`{c}`" for c in players_raw.columns])
