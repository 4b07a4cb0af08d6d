"""Reports on stored label tables, the attrition report and refreshed extracts."""

from __future__ import annotations

import os

import pytest

from cohortforge import jobs
from cohortforge.plans import reports
from cohortforge.sources.catalog import Source


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_reports_read_the_stored_table(spark, folder):
    jobs.create_label_table(spark, folder, "cohort_results.labels_for_test")
    labels = spark.table("cohort_results.labels_for_test")
    report = jobs.dx_lab_agreement_report(spark, folder, "cohort_results.labels_for_test")
    assert all("labels_for_test" in f for f in report.inputFiles())
    rows = report.collect()
    assert len(rows) == 28
    data = labels.toPandas()
    for r in rows:
        lab = data[f"{r.outcome}_lab_{r.tier}_label"] == 1
        dx = data[f"{r.outcome}_dx_label"] == 1
        a, b, c, d = (lab & dx).sum(), (lab & ~dx).sum(), (~lab & dx).sum(), (~lab & ~dx).sum()
        assert (r.n_both, r.n_lab_only, r.n_dx_only, r.n_neither) == (a, b, c, d)
        divisor = (a + b) * (b + d) + (a + c) * (c + d)
        assert r.kappa == (pytest.approx(2 * (a * d - b * c) / divisor) if divisor else None)


def test_attrition_agrees_with_the_cohorts(spark, folder):
    source = Source(spark, root=folder)
    rows = jobs.cohort_attrition_report(spark, folder).orderBy("position").collect()
    expected = [source.table("visit_occurrence"), None, None, None, jobs.eligible_visits(spark, folder),
                jobs.build_admission_cohort(spark, folder), jobs.sample_one_admission_per_person(spark, folder)]
    for row, step in zip(rows, expected, strict=True):
        if step is not None:
            assert (row.n_rows, row.n_persons) == (step.count(), step.select("person_id").distinct().count())
    assert [r.n_rows for r in rows] == sorted((r.n_rows for r in rows), reverse=True)


def test_attrition_of_empty_tables_is_zero(spark, folder):
    source = Source(spark, root=folder)
    none = reports.cohort_attrition(source.table("visit_occurrence").limit(0), source.table("person"),
                                    jobs.build_admission_cohort(spark, folder).limit(0)).collect()
    assert len(none) == 7 and {(r.n_rows, r.n_persons) for r in none} == {(0, 0)}


def test_extract_is_kept_until_overwritten(spark, folder):
    name = "cohort_results.extract_for_test"
    first = jobs.extract_flowsheet_table(spark, folder, name)
    kept = jobs.extract_flowsheet_table(spark, os.path.join(os.path.dirname(folder), "sf0.01"), name)
    assert kept.inputFiles() == first.inputFiles()
    grown = jobs.extract_flowsheet_table(spark, os.path.join(os.path.dirname(folder), "sf0.01"), name, overwrite=True)
    assert grown.count() > first.count() > 0


def test_reports_without_a_stored_table_store_nothing(spark, folder):
    unlabeled = f"{folder}/."  # the same tables under a name that no other test has labeled
    before = {t.name for t in spark.catalog.listTables(jobs.RESULTS)}
    prevalence = jobs.outcome_prevalence_report(spark, unlabeled).collect()
    extremes = jobs.lab_distribution_report(spark, unlabeled)
    assert {t.name for t in spark.catalog.listTables(jobs.RESULTS)} == before
    table = "cohort_results.labels_for_test"
    assert prevalence == jobs.outcome_prevalence_report(spark, folder, table).collect()
    assert extremes.collect() == jobs.lab_distribution_report(spark, folder, table).collect()
