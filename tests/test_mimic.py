"""Laws of the invented salary records: same counts and distributions, but no real player."""

from __future__ import annotations

from collections import Counter

import pytest

from courtside.operators import mimic
from courtside.plans import jobs

FIVE = ("league", "season", "season_end", "season_start", "team")


def salary_sets(rows) -> set:
    found = {}
    for r in rows:
        try:
            found.setdefault(r["player_id"], set()).add(float(r["salary"] or ""))
        except ValueError:
            pass
    return {frozenset(x) for x in found.values() if len(x) >= 10}


def check(raw, made) -> None:
    assert Counter(tuple(r[c] for c in FIVE) for r in raw) == Counter(tuple(r[c] for c in FIVE) for r in made)
    assert sorted(Counter(r["player_id"] for r in raw).values()) == sorted(Counter(r["player_id"] for r in made).values())
    assert not {r["player_id"].strip().lower() for r in raw} & {r["player_id"].strip().lower() for r in made}
    assert not salary_sets(raw) & salary_sets(made)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_laws_hold_on_the_tables(spark, request, folder):
    folder = request.getfixturevalue(folder)
    raw = spark.read.parquet(f"{folder}/salaries_raw.parquet").collect()
    made = jobs.mimic_salary_records(spark, folder).collect()
    check(raw, made)
    assert Counter((r["season_start"], r["salary"]) for r in raw) == Counter((r["season_start"], r["salary"]) for r in made)
    assert list(raw[0].asDict()) == list(made[0].asDict())


def test_a_player_alone_in_all_seasons_is_not_copied(spark, tmp_path):
    rows = [("PBL", "only1", str(1000 * i), f"{i}", str(i + 1), str(i), "Reds") for i in range(1990, 2005)]
    raw = spark.createDataFrame(rows, "league string, player_id string, salary string, season string, season_end string, season_start string, team string")
    check(raw.collect(), mimic.mimic_salary_records(raw, "mimic", "secret", str(tmp_path)).collect())


def test_invented_players_have_no_real_names_and_the_ids_of_their_records(spark, small_dir):
    players = spark.read.parquet(f"{small_dir}/players_raw.parquet")
    made = mimic.mimic_players(players, "mimic", "secret").collect()
    raw = players.collect()
    assert len(made) == len(raw)
    assert not {r["name"] for r in raw} & {r["name"] for r in made}
    assert Counter(r["birth_date"] for r in raw) == Counter(r["birth_date"] for r in made)
    whole = lambda rows: {tuple(r[c] for c in ("birth_date", "birth_place", "college", "height", "weight")) for r in rows}
    assert len(whole(raw) & whole(made)) < len(raw) / 100
    ids = {r[0] for r in players.select(mimic.invented_id("id", "mimic", "secret")).collect()}
    assert {r["id"] for r in made} == ids


def test_the_prefix_is_free(spark):
    assert mimic.unused_prefix(spark.createDataFrame([(" MIMIC1",), ("mimicx2",), ("a",)], "id string")) == "mimicxx"


def test_players_are_compared_by_numbers_alone(spark):
    """Ids are long, and every salary record would carry one from task to task."""
    rows = [(f"made-up-{p}", str(1000 * i)) for p in range(2) for i in range(12)] + [("few", "1"), ("few", "1.0")]
    sets = mimic._salary_sets(spark.createDataFrame(rows, "player_id string, salary string"))
    assert {kind for _, kind in sets.dtypes} == {"bigint"}
    one, other = sets.drop("player").collect()
    assert one == other and one["salaries"] == 12
