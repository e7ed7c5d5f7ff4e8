"""Copy conflicts of repeated player ids, checked against a brute-force count on hand-built rows."""

from __future__ import annotations

from collections import defaultdict

from courtside.operators.quality import player_copy_conflicts

SCHEMA = "id string, career_g string, college string, name string"

# Made-up raw player rows: exact repeats, a changed game count, a college lost to NULL,
# a column NULL on every copy, a single-copy id and Unicode text.
ROWS = [
    ("a1", "246", "North College", "Ana Ćorić"),
    ("a1", "246", "North College", "Ana Ćorić"),
    ("b2", "246", "North College", "Bo Öst"),
    ("b2", "246.0", "North College", "Bo Öst"),
    ("b2", "247", None, "Bo Öst"),
    ("c3", None, None, "Cy"),
    ("c3", None, None, "Cy"),
    ("d4", "10", "Lone College", None),
    ("e5", "1", "X", "Él"),
    ("e5", "1", "X", "El"),
]


def _brute_force(rows):
    by_id = defaultdict(list)
    for r in rows:
        by_id[r[0]].append(r)
    out = set()
    for pid, copies in by_id.items():
        if len(copies) < 2:
            continue
        for i, name in enumerate(["career_g", "college", "name"], start=1):
            values = [c[i] for c in copies]
            if len(set(values)) > 1:
                present = [v for v in values if v is not None]
                out.add((pid, name, len(copies), values.count(None), min(present), max(present)))
    return out


def test_conflicts_match_brute_force(spark):
    got = {tuple(r) for r in player_copy_conflicts(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert got == _brute_force(ROWS)
    assert ("b2", "college", 3, 1, "North College", "North College") in got
    assert not any(r[0] in ("a1", "c3", "d4") for r in got)


def test_conflict_columns(spark):
    df = player_copy_conflicts(spark.createDataFrame(ROWS, SCHEMA))
    assert df.columns == ["player_Id", "column_name", "copies", "null_copies", "min_value", "max_value"]


def test_namesakes_tidy_names_and_count_shared_birth_dates(spark):
    from courtside.operators.quality import namesake_player_ids

    # Made-up players: one name written three ways, a repeated id, an id whose copies
    # disagree on the birth date, a blank name and a missing name.
    rows = [
        ("x1", "  Zoë   Ann ", "March 3, 1990"),
        ("x2", "zoë ann", "March 3, 1990"),
        ("x2", "zoë ann", None),
        ("x3", "ZOË ANN", "April 4, 1991"),
        ("x4", "Zoë Ann", "May 5, 1992"),
        ("x4", "Zoë Ann", "May 6, 1992"),
        ("y1", "   ", "March 3, 1990"),
        ("y2", None, "March 3, 1990"),
        ("z1", "Solo Name", None),
    ]
    df = spark.createDataFrame(rows, "id string, name string, birth_date string")
    got = {(r[0], r[1], str(r[2]), r[3], r[4]) for r in namesake_player_ids(df).collect()}
    assert got == {
        ("x1", "zoë ann", "1990-03-03", 4, 2),
        ("x2", "zoë ann", "1990-03-03", 4, 2),
        ("x3", "zoë ann", "1991-04-04", 4, 1),
        ("x4", "zoë ann", "None", 4, None),
    }
