"""Physical plan checks: the plans stay on the JVM, prune early and never pair all rows."""

from __future__ import annotations

import os

import pytest

from cohortforge import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    """The formatted plan, whose node details (pushed filters, read schema) are never truncated."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _scan_details(df, column: str) -> list[str]:
    """The detail blocks of the Parquet scans that read ``column``."""
    blocks = _formatted(df).split("\n\n")
    return [b for b in blocks if b.strip() and "Scan parquet" in b.strip().splitlines()[0] and column in b]


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", ["create_label_table", "extract_flowsheet_table", "neutrophil_count",
                                  "all_diagnosis_labels", "sample_one_admission_per_person"])
def test_no_python_and_no_cartesian(spark, sf, name):
    plan = _plan(getattr(jobs, name)(spark, sf))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_lab_scan_has_pushed_concept_and_unit_filters(spark, sf):
    scans = _scan_details(jobs.hyperkalemia_lab(spark, sf), "measurement_concept_id")
    assert scans
    for scan in scans:
        pushed = [line for line in scan.splitlines() if line.startswith("PushedFilters")][0]
        assert "In(measurement_concept_id" in pushed and "In(unit_concept_id" in pushed
        schema = [line for line in scan.splitlines() if line.startswith("ReadSchema")][0]
        assert "range_low" not in schema


def test_window_join_is_keyed_on_person_and_bucket(spark, sf):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.hyperkalemia_dx(spark, sf))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line and "_bucket" in line]
    assert joins and all("_ev_bucket" in line for line in joins)


def test_one_scan_of_conditions_for_all_diagnoses(spark, sf):
    plan = _plan(jobs.all_diagnosis_labels(spark, sf))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "condition_start_datetime" in line]
    assert len(scans) == 1
