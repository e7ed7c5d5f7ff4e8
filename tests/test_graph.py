"""Career movement jobs against plain-Python brute force on a made-up league."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest

from courtside.operators import graph

# Made-up salary rows: (player_id, team, season_start); other columns filled below.
ROWS = [
    ("a", "Red", "2000"), ("a", "Red", "2001"), ("a", "Blue", "2002"), ("a", "Blue", "2003"), ("a", "Red", "2005"),
    ("b", "Red", "2001"), ("b", "Green", "2002"),
    ("c", "Green", "2002"), ("c", "Green", "2002"), ("c", "Gold", "2003"),
    ("d", "Gold", "2003"), ("d", "Gold", "2004"),
    ("e", "Black", "2010"), ("e", "White", "2011"),
    ("f", "Black", "2010"),
    ("g", "Grey", "1999"),
    ("h", "Red", "20x1"), ("h", None, "2001"), (None, "Red", "2001"),
    ("i", "Blue", "2003"), ("i", "Blue", "2003"),
]


@pytest.fixture(scope="module")
def raw(spark):
    data = [("L", p, "100", "s", None, y, t) for p, t, y in ROWS]
    return spark.createDataFrame(data, "league string, player_id string, salary string, season string, "
                                       "season_end string, season_start string, team string")


def _facts():
    return {(p, t, int(y)) for p, t, y in ROWS if p is not None and t is not None and y.isdigit()}


def test_contract_spells(raw):
    got = {tuple(r) for r in graph.contract_spells(raw).collect()}
    expected = set()
    by = defaultdict(list)
    for p, t, y in _facts():
        by[(p, t)].append(y)
    for (p, t), years in by.items():
        years.sort()
        start = prev = years[0]
        for y in years[1:] + [None]:
            if y is not None and y == prev + 1:
                prev = y
                continue
            expected.add((p, t, start, prev, prev - start + 1))
            if y is not None:
                start = prev = y
    assert got == expected


def test_team_transitions(raw):
    facts = _facts()
    moves = {(p, y, a, b) for p, a, y in facts for q, b, z in facts if q == p and z == y + 1 and a != b}
    expected = defaultdict(lambda: [0, set()])
    for p, _, a, b in moves:
        expected[(a, b)][0] += 1
        expected[(a, b)][1].add(p)
    got = {(r["from_team"], r["to_team"]): (r["moves"], r["players"]) for r in graph.team_transitions(raw).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in expected.items()}


def test_components(raw):
    teams = {t for _, t, _ in _facts()}
    parent = {t: t for t in teams}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    facts = _facts()
    for p, a, y in facts:
        for q, b, z in facts:
            if p == q and z == y + 1 and a != b:
                parent[find(a)] = find(b)
    groups = defaultdict(set)
    for t in teams:
        groups[find(t)].add(t)
    expected = {t: (min(g), len(g)) for g in groups.values() for t in g}
    got = {r["team"]: (r["component"], r["component_size"]) for r in graph.team_transition_components(raw).collect()}
    assert got == expected


def _bfs(source):
    groups = defaultdict(set)
    for p, t, y in _facts():
        groups[(t, y)].add(p)
    mates = defaultdict(set)
    for members in groups.values():
        for p in members:
            mates[p] |= members - {p}
    hops = {source: 0}
    queue = deque([source])
    while queue:
        p = queue.popleft()
        for q in mates[p]:
            if q not in hops:
                hops[q] = hops[p] + 1
                queue.append(q)
    return hops


@pytest.mark.parametrize("source", ["a", "e", "g", "nobody"])
def test_teammate_distance(raw, source):
    got = {r["player_id"]: r["hops"] for r in graph.teammate_distance(raw, source).collect()}
    expected = _bfs(source) if any(p == source for p, _, _ in _facts()) else {}
    assert got == expected


def test_most_active_player(raw):
    assert graph.most_active_player(raw) == "a"
