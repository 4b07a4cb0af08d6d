"""Reference SQL (DuckDB dialect) stating what the queries return, used to test them.

The SQL reads the source tables as views named after them. It is written
independently of the Spark plans (an endpoint sweep for merging, ranking
windows for first crossings, a table of scales for neutrophil counts),
and restates the clinical constants rather than importing them, so one mistake
cannot pass on both sides.
"""

from __future__ import annotations


def oracle_queries() -> dict[str, str]:
    """Query name to reference SQL text."""
    from cohortforge.plans.sql import cohorts_sql, history_sql, labels_sql, sources_sql
    out: dict[str, str] = {}
    for module in (cohorts_sql, labels_sql, sources_sql, history_sql):
        out.update(module.QUERIES)
    return dict(sorted(out.items()))
