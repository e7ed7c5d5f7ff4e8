"""The salary ledger, the player master and pay alerts on hand-worked rows, and the laws that they keep."""

from __future__ import annotations

from courtside.operators import alerts, player_master
from courtside.sources.tables import PLAYER_RAW_COLUMNS, SALARY_RAW_COLUMNS

SALARIES = ", ".join(f"{c} string" for c in SALARY_RAW_COLUMNS)
PLAYERS = ", ".join(f"{c} string" for c in PLAYER_RAW_COLUMNS)
LEDGER = "player_Id string, season_Start string, team string, known_player boolean, payments long, amount double"


def salary(player_id, amount, season="1998", team="Reds"):
    return ("PBL", player_id, amount, "1998-99", "1999", season, team)


def player(spark, *rows):
    """Player rows from dicts; other columns are NULL."""
    return spark.createDataFrame([tuple(row.get(c) for c in PLAYER_RAW_COLUMNS) for row in rows], PLAYERS)


def test_master_settles_each_column_by_itself(spark):
    rows = player(
        spark,
        {"id": "a", "name": "Al", "college": None, "career_g": "90", "height": "-", "shoots": "Left"},
        {"id": "a", "name": "Al", "college": "Yale", "career_g": "246.0", "height": None, "shoots": "Right"},
        {"id": "a", "name": "Bo", "college": "-", "career_g": "246", "height": None, "shoots": "-"},
        {"id": "a", "name": "Bo", "college": "-", "career_g": "246", "height": None, "shoots": "-"},
        {"id": "b", "name": "-", "career_g": "n/a"},
        {"id": "c", "career_g": "n/a"},
        {"id": "c", "career_g": "-"},
    )
    master = player_master.player_master(rows)
    got = {r["id"]: (r["name"], r["college"], r["career_g"], r["height"], r["shoots"]) for r in master.collect()}
    assert got == {"a": ("Al", "Yale", "246", "-", "Left"), "b": ("-", None, "n/a", None, None), "c": (None, None, "n/a", None, None)}


def test_master_of_the_master_is_the_same(spark, odd_dir):
    once = player_master.player_master(spark.read.parquet(f"{odd_dir}/players_raw.parquet"))
    again = player_master.player_master(once)
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()
    assert once.count() == once.select("id").distinct().count()


def test_alerts_are_sent_once(spark, tmp_path):
    schema = "request_id long, player_Id string, season_Start string, pay double, prev_season string, prev_pay double"
    first = spark.createDataFrame([(1, "a", "2001", 9.0, "2000", 3.0), (2, "a", "2001", 9.0, "2000", 3.0)], schema)
    more = first.unionByName(spark.createDataFrame([(1, "b", "2001", 8.0, "2000", 2.0)], schema))
    path = str(tmp_path / "alerts")
    assert alerts.send_new(first, path).count() == 2
    assert alerts.send_new(first, path).count() == 0
    assert [tuple(r)[:2] for r in alerts.send_new(more, path).collect()] == [(1, "b")]
    assert spark.read.parquet(path).count() == 3


def test_only_jumps_over_the_latest_season_count(spark):
    rows = [
        ("a", "1999", None, True, 1, 1.0), ("a", "2001", "Reds", True, 1, 2.0), ("b", "2001", "Reds", True, 1, 9.0),
        ("c", "1998", "Reds", True, 1, 1.0), ("c", "2000", "Reds", True, 1, 0.0), ("c", "2001", "Reds", True, 1, 5.0), ("d", "2000", "Reds", True, 1, 5.0),
    ]
    table = spark.createDataFrame(rows, LEDGER)
    assert [tuple(r) for r in alerts.pay_jumps(table).collect()] == [("a", "2001", 2.0, "1999", 1.0)]
    assert alerts.pay_jumps(table, season="2000").count() == 0


def test_pay_jumps_of_odd_rows(spark):
    """Rows without a player are one player, and several rows of a season add up."""
    rows = [
        (None, "2000", "Reds", False, 1, 1.0), (None, "2001", "Reds", False, 1, 1.0), (None, "2001", "Blues", False, 1, 2.0),
        ("a", "2000", "Reds", True, 1, 1.0), ("a", "2000", "Reds", True, 1, 1.0), ("a", "2001", None, True, 1, 3.0), ("b", "1999", "Reds", True, 1, 1.0),
    ]
    table = spark.createDataFrame(rows, LEDGER)
    assert [tuple(r) for r in alerts.pay_jumps(table).collect()] == [(None, "2001", 3.0, "2000", 1.0)]
    assert alerts.pay_jumps(table, factor=1.5).count() == 2
    assert alerts.pay_jumps(spark.createDataFrame([], LEDGER)).isEmpty()


def test_pay_jumps_shuffle_the_ledger_once(spark):
    table = spark.createDataFrame([("a", "2000", "Reds", True, 1, 1.0)], LEDGER)
    plan = alerts.pay_jumps(table, season="2000")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
