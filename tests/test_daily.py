"""Days at risk: hand-worked stays, and the laws of the daily table on real-shaped data."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import tables
from cohortforge import jobs
from cohortforge.plans.cohorts import Cohort
from cohortforge.plans.daily import days_at_risk, latest_before_days
from tables import ts


def test_days_end_with_the_onset_or_the_stay(spark):
    rows = [(1, ts(1, 10), ts(3, 10), None),  # ends exactly when day 2 starts
            (2, ts(1, 10), ts(3, 9, 59), None),
            (3, ts(1, 10), ts(9), ts(2, 10)),  # onset exactly when day 1 starts
            (4, ts(1, 10), ts(9), ts(1, 10)),
            (5, ts(1, 10), None, None), (6, None, ts(9), None), (7, ts(5), ts(4), None)]
    labeled = Cohort(spark.createDataFrame(rows, tables.SCHEMAS["cohort"] + ", first timestamp_ntz"))
    found = days_at_risk(labeled, {"fever": "first"}).orderBy("person_id", "day").collect()
    assert [(r["person_id"], r["day"], r["onset_label"]) for r in found] == [
        (1, 0, 0), (1, 1, 0), (1, 2, 0), (2, 0, 0), (2, 1, 0), (3, 0, 0), (3, 1, 1), (4, 0, 1)]
    assert [r["day_start"] for r in found if r["person_id"] == 1] == [ts(1, 10), ts(2, 10), ts(3, 10)]


def test_daily_lab_onsets_keep_their_laws(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    days = jobs.daily_onset_labels(spark, folder).cache()
    stays = days.groupBy("person_id", "admit_date", "discharge_date", "outcome").agg(
        F.count("*").alias("n"), F.count_distinct("day").alias("days"), F.max("day").alias("last"),
        F.sum("onset_label").alias("onsets"), F.max(F.when(F.col("onset_label") == 1, F.col("day"))).alias("onset"))
    assert stays.where("n != days or last != n - 1 or onsets > 1 or onset != last").isEmpty()
    assert stays.count() == 7 * jobs.build_admission_cohort(spark, folder).count()
    for labeler, tier in (("hyponatremia_lab", "mild"), ("aki_lab", "aki1")):
        labels = getattr(jobs, labeler)(spark, folder).agg(F.sum(f"{labeler}_{tier}_label")).first()[0]
        assert stays.where(F.col("outcome") == labeler).agg(F.sum("onsets")).first()[0] == labels > 0


def test_each_day_begins_with_the_latest_earlier_values(spark):
    stays = tables.cohort(spark, [(1, ts(5, 10), ts(7, 10)), (1, ts(7, 12), ts(7, 13)), (2, ts(5), ts(5, 1)),
                                  (3, ts(5), ts(4)), (4, ts(5), None)])
    results = [(1, ts(1), "k", 4.0), (1, ts(1), "k", 5.0), (1, ts(1), "na", 140.0), (1, ts(1), "na", 130.0),
               (1, ts(5, 10), "k", 6.0),  # at the start of day 0, so known from day 1 on
               (1, ts(6, 9), "k", float("nan")), (1, ts(6, 9), "na", None), (1, ts(7, 11), "k", 0.0),
               (1, ts(7, 11), "k", 0.0), (2, ts(5), "na", 120.0), (2, None, "k", 4.0)]
    values = spark.createDataFrame(results, "person_id long, measurement_datetime timestamp_ntz, tag string, value double")
    found = latest_before_days(stays, values, {"k": ("potassium", "max"), "na": ("sodium", "min")})
    assert sorted(tuple(r)[:1] + tuple(r)[3:] for r in found.collect()) == [
        (1, 0, ts(5, 10), 5.0, ts(1), 130.0, ts(1)), (1, 0, ts(7, 12), 0.0, ts(7, 11), 130.0, ts(1)),
        (1, 1, ts(6, 10), 6.0, ts(5, 10), 130.0, ts(1)), (1, 2, ts(7, 10), 6.0, ts(5, 10), 130.0, ts(1)),
        (2, 0, ts(5), None, None, None, None)]
    assert latest_before_days(stays, values.limit(0), {"k": ("potassium", "max")}).where("potassium is null").count() == 5


def test_days_take_up_their_values_in_one_shuffle(spark):
    stays = tables.cohort(spark, [(1, ts(5), ts(9)), (None, ts(5), ts(5, 1))])
    values = spark.createDataFrame([(1, ts(1), "k", 4.0), (None, ts(1), "k", 5.0)],
                                   "person_id long, measurement_datetime timestamp_ntz, tag string, value double")
    found = latest_before_days(stays, values, {"k": ("potassium", "max")})
    assert sorted(found.select("day", "potassium").collect(), key=str) == [
        (0, 4.0), (0, None), (1, 4.0), (2, 4.0), (3, 4.0), (4, 4.0)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    by_person = plan.split("Window [", 1)[0]  # what follows the step that carries values forward
    assert "Window [" in plan and "Exchange" not in by_person and "Join" not in by_person
