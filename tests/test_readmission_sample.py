"""Readmission is labelled on all admissions before one per person is picked."""

from __future__ import annotations

from cohortforge import jobs


def test_sample_keeps_the_labels_of_the_full_cohort(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    full = jobs.readmission_30_label(spark, source)
    sample = jobs.readmission_before_sampling(spark, source).select(full.columns).cache()
    people = sample.select("person_id").distinct().count()
    assert sample.count() == people == full.select("person_id").distinct().count()
    assert sample.exceptAll(full).isEmpty()
