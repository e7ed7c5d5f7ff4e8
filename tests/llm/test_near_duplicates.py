"""Near duplicates in large groups, with hostile words, and without usable ids."""

from __future__ import annotations

import random

import numpy as np

from courtside.llm import near_duplicates, run_hashes


def _shingles(text: str) -> frozenset:
    words = text.split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def test_large_groups_equal_all_pairs(spark, monkeypatch):
    """Blocks of four make every group a large one; chains link texts that are not alike themselves."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    draw = random.Random(3)
    rows = []
    for family in range(3):
        words = [f"w{family}x{i}" for i in range(80)]
        for _ in range(30):
            rows.append((len(rows), " ".join(words)))
            words[draw.randrange(80)] = f"new{len(rows)}"
    sets, group = {d: _shingles(t) for d, t in rows}, {d: d for d, _ in rows}
    for a, b in ((a, b) for a in sets for b in sets if a < b):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == group
    assert 1 < len(set(group.values())) < len(rows)


def test_long_regular_words_stay_apart(spark):
    """Made-up words of 1,024 letters that agree under every polynomial hash modulo a power of two."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    other = one.translate(str.maketrans("ab", "ba"))
    docs = spark.createDataFrame([(1, one), (2, other), (3, one)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {1: 1, 2: 2, 3: 1}


def test_unlike_texts_without_an_id_of_their_own_stay(spark):
    rows = [(None, "a first text", 1), (None, "quite another one", 2), (7, "a third", 3), (7, "a fourth", 4), (8, "a third", 5), (9, "last", 6), (9, "last", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, number int")
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == ["a first text", "a fourth", "a third", "last", "quite another one"]


def test_blocks_that_meet_report_only_links_across():
    linked = np.ones((6, 6), bool)
    assert len(list(near_duplicates.spanning_links(linked, np.zeros(6)))) == 5
    across = list(near_duplicates.spanning_links(linked, np.array([0, 0, 0, 1, 1, 1])))
    assert len(across) == 1 and across[0][0] < 3 <= across[0][1]


def test_a_worker_keeps_few_tables_whatever_the_lengths_of_texts():
    for size in (10, 100_000, 300_000, 600_000):
        assert len(list(near_duplicates.shingle_sets(["a b " * (size // 4)]))) == 1
        run_hashes.RunHashes(np.zeros(size, "u1"))
    assert run_hashes._prime_factors.cache_info().currsize <= 2
    assert run_hashes._powers.cache_info().currsize <= 1


def test_groups_are_sized_in_one_shuffle(spark):
    rows = [(1, i) for i in range(600)] + [(2, 7), (3, 7), (3, 8)]
    sized = near_duplicates.in_blocks(spark.createDataFrame(rows, "group long, id long").repartition(3))
    assert {tuple(r) for r in sized.collect()} == {(1, i, 3) for i in range(600)} | {(3, 7, 1), (3, 8, 1)}
    assert sized._jdf.queryExecution().optimizedPlan().toString().count("Join") == 0
