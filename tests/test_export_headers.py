"""Player exports with their own headers and further columns give the same roster."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from courtside.operators import cleaning
from courtside.sources.tables import EXPORT_HEADERS, PLAYER_REQUIRED_COLUMNS, read_csv_text


@pytest.fixture(scope="module")
def players(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/players_raw.parquet")


def exported(players):
    """The raw table under the headers of an export, some in other case."""
    names = {raw: header for header, raw in EXPORT_HEADERS.items()} | {"career_ast": "career_AST", "career_g": "career_G", "career_pts": "career_PTS"}
    return players.withColumnsRenamed(names)


def same(a, b) -> bool:
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_export_headers_give_the_same_roster(spark, players, tmp_path):
    expected = cleaning.build_roster(players)
    assert same(cleaning.build_roster(exported(players)), expected)
    # An empty string and NULL are both an empty field in CSV files.
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    exported(players).na.replace("", None).coalesce(2).write.options(**options).csv(str(tmp_path / "csv"))
    read = read_csv_text(spark, str(tmp_path / "csv"), PLAYER_REQUIRED_COLUMNS, multi_line=True)
    assert same(cleaning.build_roster(read), cleaning.build_roster(players.na.replace("", None)))


def test_further_columns_pass_and_count_as_missing(spark, players):
    more = players.withColumns({"agent": F.when(F.length("name") % 2 == 0, "x"), "rating": F.when(F.length("name") % 3 == 0, float("nan")).otherwise(1.0)})
    clean = cleaning.clean_players(more)
    assert clean.columns == [*cleaning.ROSTER_COLUMNS, "agent", "rating"]
    assert clean.count() == cleaning.clean_players(players).where("length(player_Name) % 2 = 0 and length(player_Name) % 3 != 0").count()
    assert clean.count() + cleaning.rejected_player_rows(more).count() == players.count()
    with pytest.raises(ValueError, match="player_name"):
        cleaning.clean_players(players.withColumn("player_Name", F.lit("x")))


def test_further_salary_columns_pass(spark, odd_dir):
    salaries = spark.read.parquet(f"{odd_dir}/salaries_raw.parquet").withColumn("currency", F.when(F.col("team").isNotNull(), "USD"))
    clean = cleaning.clean_salaries(salaries)
    assert clean.columns == [*cleaning.SALARY_COLUMNS, "currency"]
    assert clean.count() == cleaning.clean_salaries(salaries.where("team is not null").drop("currency")).count()
