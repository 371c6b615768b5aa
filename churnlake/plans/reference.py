"""Collects the reference SQL of every query that has one, keyed by query name.

A constant ``<NAME>_SQL`` in a ``*_sql`` module beside a query's code is the reference
SQL of the query ``<name>``.
"""

from __future__ import annotations

import importlib

SQL_MODULES = (
    "churnlake.plans.lifecycle_sql",
    "churnlake.plans.reporting_sql",
    "churnlake.plans.trends_sql",
    "churnlake.plans.conforming_sql",
    "churnlake.plans.master_data_sql",
    "churnlake.plans.data_quality_sql",
    "churnlake.plans.identity_sql",
    "churnlake.plans.ingest_sql",
    "churnlake.plans.star_sql",
    "churnlake.streaming.batch_totals_sql",
)


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over the source tables registered as views."""
    out: dict[str, str] = {}
    for name in SQL_MODULES:
        module = importlib.import_module(name)
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and isinstance(value, str) and not attr.startswith("_"):
                out[attr[: -len("_SQL")].lower()] = value
    return out
