"""Every query with reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from cohortforge import jobs
from cohortforge.plans.sql import oracle_queries
from compare import compare

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, name):
    source_dir = os.path.join(data_dir, folder)
    if not os.path.isdir(source_dir):
        source_dir = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    if not os.path.isdir(source_dir):
        pytest.skip(f"no {folder} tables")
    problems = compare(getattr(jobs, name)(spark, source_dir), source_dir, oracle_queries()[name])
    assert not problems, "\n".join(problems)
