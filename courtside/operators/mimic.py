"""Records of invented players that behave like the real ones, for tests of tools that must not see real people.

Every real id becomes an invented one. Within each season, teams and
salaries then pass from one record to another, in small random groups, so
that all counts and distributions stay as they are while no career does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import is_decimal_numeral
from courtside.operators.ledger import id_key

#: About so many records exchange values with each other.
GROUP_ROWS = 20_000

#: A player with at least so many different salaries can be told by them.
TELLING_SALARIES = 10


def unused_prefix(ids: DataFrame) -> str:
    """A start of ids that no given one has, in any case."""
    prefix = "mimic"
    while not ids.where(id_key("id").startswith(prefix)).isEmpty():
        prefix += "x"
    return prefix


def _digest(player_id: str, secret: str) -> Column:
    return F.sha2(F.concat(F.lit(secret), F.col(player_id)), 256)


def invented_id(player_id: str, prefix: str, secret: str) -> Column:
    """The invented id of a real one. Without the secret, nobody can tell which id it was."""
    return F.concat(F.lit(prefix), F.substring(_digest(player_id, secret), 1, 24))


def invented_name(player_id: str, secret: str) -> Column:
    letters = F.translate(_digest(player_id, secret), "0123456789", "ghijklmnop")
    return F.initcap(F.concat_ws(" ", F.substring(letters, 31, 6), F.substring(letters, 41, 9)))


def exchanged(table: DataFrame, within: list[str], parts: list[list[str]], seed: int) -> DataFrame:
    """Pass the columns of each part on to other records, in random groups of records alike in ``within``.

    Columns of a part stay together; each part goes a different way. Groups are
    bounded, so that no task holds more than some thousand records at once.
    """
    groups = table.count() // GROUP_ROWS + 1
    dealt = table.withColumn("_group", F.floor(F.rand(seed) * groups))
    stay = [c for c in table.columns if c not in within and not any(c in part for part in parts)]

    def turned(name: str, by: int) -> Column:
        start = F.floor(F.size(name) * F.lit(by) / F.lit(len(parts) + 1)).cast("int")
        return F.concat(F.slice(name, start + 1, F.size(name)), F.slice(name, F.lit(1), start))

    lists = {f"_{i}": F.collect_list(F.struct(*[F.col(f"`{c}`") for c in part])) for i, part in enumerate([stay, *parts])}
    gathered = dealt.groupBy(*within, "_group").agg(*[values.alias(name) for name, values in lists.items()])
    rows = F.arrays_zip(*[turned(name, i).alias(name) for i, name in enumerate(lists)])
    return gathered.select(*within, F.inline(rows)).select(*within, *[f"{name}.*" for name in lists]).select(table.columns)


def _salary_sets(records: DataFrame) -> DataFrame:
    """Per player with many different salaries: what tells their set from others, whatever the order.

    Players go by the hash of their id, ``player``, as ids are long.
    """
    amounts = records.where(is_decimal_numeral("salary")).select(F.xxhash64("player_id").alias("player"), F.col("salary").try_cast("double").alias("amount"))
    mixed = F.xxhash64("amount")
    sets = amounts.distinct().groupBy("player").agg(
        F.count(F.lit(1)).alias("salaries"), F.sum(F.shiftright(mixed, 32)).alias("sum"), F.bit_xor(mixed).alias("mix")
    )
    return sets.where(F.col("salaries") >= TELLING_SALARIES)


def mimic_salary_records(salaries_raw: DataFrame, prefix: str, secret: str, path: str, seed: int = 1) -> DataFrame:
    """As many salary records as given, of invented players; written below ``path`` and read back.

    Each combination of season, league and team occurs as often as before, as
    does each salary text within a season start, and players have as many
    records. No invented player has all the salaries of a real one with ten
    or more different ones: where small seasons leave no one to exchange with,
    such a player's salaries are raised by one.
    """
    spark, step = salaries_raw.sparkSession, 0
    parts = [["league", "season", "season_end", "team"], ["salary"]]
    records = exchanged(salaries_raw, ["season_start"], parts, seed).withColumn("player_id", invented_id("player_id", prefix, secret))
    real = _salary_sets(salaries_raw).drop("player")
    while True:
        records.write.mode("overwrite").parquet(f"{path}/{step}")
        records = spark.read.schema(salaries_raw.schema).parquet(f"{path}/{step}")
        alike = _salary_sets(records).join(real, ["salaries", "sum", "mix"], "left_semi").select("player")
        if alike.isEmpty():
            return records
        raised = F.when(is_decimal_numeral("salary"), (F.col("salary").try_cast("decimal(38,2)") + 1).cast("string")).otherwise(F.col("salary"))
        own = F.xxhash64("player_id") == F.col("player")
        changed = records.join(alike, own, "left_semi").withColumn("salary", raised)
        records = records.join(alike, own, "left_anti").unionByName(changed)
        step += 1


def mimic_players(players_raw: DataFrame, prefix: str, secret: str, seed: int = 1) -> DataFrame:
    """Records of the invented players under the ids of ``mimic_salary_records``.

    Every column keeps its values, but each comes from another record; names
    are invented.
    """
    others = [[c] for c in players_raw.columns if c not in ("id", "name")]
    named = exchanged(players_raw, [], others, seed).withColumn("name", invented_name("id", secret))
    return named.withColumn("id", invented_id("id", prefix, secret))
