"""Single steps over the hand-made tables, with one player's row repeated under another draft year."""

from __future__ import annotations

from collections import Counter

import pytest

from courtside.operators.cohorts import cohort_diff
from courtside.plans import steps
from fixture_data import PLAYER_COLUMNS, PLAYERS, frames

YEAR = PLAYER_COLUMNS.index("draft_year")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    players, salaries = frames(spark)
    again = spark.createDataFrame([PLAYERS[0][:YEAR] + ("1997",) + PLAYERS[0][YEAR + 1 :]], players.schema)
    path = str(tmp_path_factory.mktemp("steps"))
    players.unionByName(again).write.parquet(f"{path}/players_raw.parquet")
    salaries.write.parquet(f"{path}/salaries_raw.parquet")
    return path


def test_rename_columns_keeps_values_and_unknown_columns(spark, folder):
    row = steps.rename_columns(spark, folder).where("player_Id = 'p02'").first()
    assert (row["draft_Year"], row["career_FG3%"], row["career_G"], row["position"]) == ("1998-99", "-", "100", "Center and Power Forward")
    assert "height" in row.asDict() and "id" not in row.asDict()


def test_drop_columns_removes_only_unused_ones(spark, folder):
    kept = steps.drop_columns(spark, folder)
    assert kept.columns == [c for c in PLAYER_COLUMNS if c != "height"]
    assert kept.count() == 11


def test_select_columns_reads_salaries_as_numbers(spark, folder):
    rows = Counter(map(tuple, steps.select_columns(spark, folder).collect()))
    assert sum(rows.values()) == 14
    assert rows["p04", "Mesa", 1999, "2000", "n/a", None] == 1
    assert rows["p01", "Harbor", 1997, "1998", "1000000", 1000000.0] == rows["p01", "Harbor", 1998, "1998", "1000000", 1000000.0] == 1


def test_cohort_join_pairs_every_copy(spark, folder):
    found = Counter(row["player_Id"] for row in steps.cohort_join(spark, folder).collect())
    assert found == {"p01": 12, "p02": 3, "p03": 1}


def test_cohort_join_composite_pairs_copies_of_one_draft_year(spark, folder):
    found = Counter((row["player_Id"], row["draft_Year"]) for row in steps.cohort_join_composite(spark, folder).collect())
    assert found == {("p01", 1997): 3, ("p01", 1998): 3, ("p02", 1998): 3, ("p03", 2001): 1}


def test_attribute_join_adds_points_and_team_of_every_copy(spark, folder):
    rows = Counter(map(tuple, steps.attribute_join(spark, folder).collect()))
    assert rows == {
        ("p01", 20.5, 12, 14800000.0, 1233333.33, 60162.6, 20.0, "Harbor"): 2,
        ("p02", 33.33, 3, 1000000.0, 333333.33, 10001.0, 8.0, "Harbor"): 1,
        ("p03", 10.0, 1, 100000.0, 100000.0, 10000.0, 0.0, "Harbor"): 1,
        ("p04", 80.0, 2, 800000.0, 400000.0, 5000.0, 12.5, "Mesa"): 1,
        ("p09", 0.0, 1, 50000.0, 50000.0, None, 2.0, "Summit"): 1,
        ("p10", 40.0, 1, None, None, None, 5.0, "Summit"): 1,
    }


def test_group_count_multikey_counts_history_rows(spark, folder):
    rows = {tuple(row) for row in steps.group_count_multikey(spark, folder).collect()}
    assert rows == {("p01", 246, 6), ("p02", 100, 3), ("p03", 10, 1), ("p04", 160, 2), ("p09", 0, 1), ("p10", 40, 1)}


def test_cohort_diff_counts_copies(spark):
    left, right = (spark.createDataFrame([(x,) for x in ids], "player_Id string") for ids in (["a", "a", "b", "c"], ["a", "c", "d"]))
    rows = sorted(map(tuple, cohort_diff(left, right).collect()))
    assert rows == [("a", "left_only"), ("b", "left_only"), ("d", "right_only")]


def test_parsed_draft_columns_can_be_written(spark, folder, tmp_path):
    for name in ("year_prefix", "extract_digits"):
        getattr(steps, name)(spark, folder).write.parquet(f"{tmp_path}/{name}")
    years = {tuple(row) for row in spark.read.parquet(f"{tmp_path}/year_prefix").where("player_Id = 'p02'").collect()}
    digits = {tuple(row) for row in spark.read.parquet(f"{tmp_path}/extract_digits").where("player_Id in ('p04', 'p06')").collect()}
    assert years == {("p02", "1998-99", 1998)}
    assert digits == {("p04", "5th round", 5, "104th overall", 104), ("p06", "1st round", 1, "territorial", None)}
