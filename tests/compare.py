"""Helpers to compare a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("players_raw", "salaries_raw", "cohort_requests")


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    """Run expected-result SQL with the raw tables of ``folder`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row) -> tuple:
    return tuple((x is None, str(type(x) in (int, float)), str(x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def diff_rows(spark_rows: list, ref_rows: list, rel: float = 1e-9, ordered: bool = False) -> list[str]:
    """Differences between two row lists (as multisets unless ``ordered``), at most ten."""
    a = [tuple(_norm(x) for x in r) for r in spark_rows]
    b = [tuple(_norm(x) for x in r) for r in ref_rows]
    if not ordered:
        a.sort(key=_round_key(rel))
        b.sort(key=_round_key(rel))
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if not _close(x, y, rel):
            problems.append(f"{x} != {y}")
            if len(problems) >= 10:
                break
    return problems


def _round_key(rel: float):
    def key(row):
        out = []
        for x in row:
            if isinstance(x, float):
                out.append((x is None, "n", f"{x:.6g}"))
            else:
                out.append((x is None, "s", str(x)))
        return tuple(out)

    return key
