"""CSV files are read by the header of each file; all rows here are made up for the tests."""

from __future__ import annotations

import pytest

from courtside.sources.tables import MissingColumnsError, read_csv_text


def test_files_with_different_column_orders(spark, tmp_path):
    (tmp_path / "a 1.csv").write_text("player_id,salary,team\np1,100,X\n")
    (tmp_path / "b.csv").write_text("salary,player_id\n200,p2\n,p3\n")
    (tmp_path / "c.csv").write_text("salary,player_id\n")
    rows = read_csv_text(spark, str(tmp_path), ["player_id", "salary"]).select("player_id", "salary", "team").collect()
    assert sorted(map(tuple, rows)) == [("p1", "100", "X"), ("p2", "200", None), ("p3", None, None)]


def test_a_column_missing_from_one_file_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("player_id,salary\np1,100\n")
    (tmp_path / "b.csv").write_text("player_id\np2\n")
    with pytest.raises(MissingColumnsError, match="salary"):
        read_csv_text(spark, str(tmp_path), ["player_id", "salary"])
