"""Pairs of (job, expected-result SQL) for every query whose result SQL can state."""

from __future__ import annotations

from courtside.operators import graph_sql, ledger_sql, metrics_sql, quality_sql, requests_sql, seasons_sql, summaries_sql
from courtside.plans import jobs, steps

_MODULES = (metrics_sql, quality_sql, requests_sql, seasons_sql, summaries_sql, graph_sql, ledger_sql)


def sql_cases() -> dict[str, tuple]:
    """Query name -> (job taking (spark, folder), DuckDB SQL), matched by name.

    Jobs are the functions defined in the job modules themselves.
    """
    found = {}
    for job_module in (jobs, steps):
        for attr, fn in vars(job_module).items():
            if callable(fn) and getattr(fn, "__module__", None) == job_module.__name__ and not attr.startswith("_"):
                found.setdefault(attr, fn)
    cases = {}
    for module in _MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if name in found:
                    cases[name] = (found[name], getattr(module, attr))
    return cases
