"""Compare a Spark DataFrame with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("person", "visit_occurrence", "visit_detail", "death", "condition_occurrence", "measurement",
          "observation", "concept", "concept_ancestor")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, source_dir: str, sql: str) -> list[str]:
    """Differences between the Spark rows and the SQL rows, as readable lines (empty when equal)."""
    cols, expected = duckdb_rows(source_dir, sql)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark {spark_df.columns} vs sql {cols}")
        return problems
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected)
    if got != want:
        extra = got - want
        missing = want - got
        problems.append(f"rows differ: {sum(extra.values())} unexpected, {sum(missing.values())} missing "
                        f"(spark {sum(got.values())}, sql {sum(want.values())})")
        for r in list(extra)[:3]:
            problems.append(f"  unexpected {r}")
        for r in list(missing)[:3]:
            problems.append(f"  missing    {r}")
    return problems
