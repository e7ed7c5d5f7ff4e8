"""Every query with expected-result SQL agrees with DuckDB running that SQL on the same tables."""

from __future__ import annotations

import pytest

from compare import diff_rows, duckdb_rows
from sql_cases import sql_cases

CASES = sql_cases()


def test_sql_covers_the_core_queries():
    for name in ("player_salary_summary", "draft_class_earnings", "season_salary_average", "salary_per_game",
                 "team_cost_per_point", "cohort_request_summary", "season_salary_percentiles"):
        assert name in CASES


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    job, sql = CASES[name]
    got = [tuple(r) for r in job(spark, data).collect()]
    expected = duckdb_rows(sql, data)
    assert diff_rows(got, expected) == []
