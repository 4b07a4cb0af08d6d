"""The unit audit and the flowsheet report on small tables made up for the tests, and against the labelers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import tables
from cohortforge import jobs
from cohortforge.plans import audits, labs
from cohortforge.plans.flowsheets import EXTRACT_COLUMNS
from tables import ts

VOCABULARY = tables.vocabulary(
    [(40653762, "sodium", None), (7, "sodium in serum", None), (8, "old sodium", "D"), (3035839, "band percent", None),
     (3018199, "band count", None), (3000905, "white cells", None), (9557, "milliequivalent", None)],
    [(40653762, 7), (40653762, 8)])


def result(number: int, concept: int, unit: int | None, value: float | None = 140.0, day: int = 2) -> dict:
    return dict(measurement_id=number, person_id=1, measurement_concept_id=concept, unit_concept_id=unit,
                value_as_number=value, measurement_datetime=ts(day))


def test_units_of_each_labeler(spark):
    results = [result(1, 40653762, 9557), result(1, 40653762, 9557), result(2, 40653762, 9557, None),
               result(3, 7, 9557, float("nan")), result(4, 7, None), result(5, 7, 8840), result(6, 8, 9557),
               result(7, 3035839, None), result(8, 3018199, 8784), result(9, 3018199, 8554), result(10, 3000905, 8647),
               result(11, 12345, 9557)]
    found = audits.lab_unit_audit(tables.source(spark, measurement=results, **VOCABULARY)).collect()
    assert {(r["labeler_id"], r["measurement_concept_id"], r["unit_concept_id"]): tuple(r)[3:] for r in found} == {
        ("hyponatremia_lab", 40653762, 9557): ("sodium", "milliequivalent", 1, 2, 1),
        ("hyponatremia_lab", 7, 9557): ("sodium in serum", "milliequivalent", 1, 1, 1),
        ("hyponatremia_lab", 7, None): ("sodium in serum", None, 0, 1, 0),
        ("hyponatremia_lab", 7, 8840): ("sodium in serum", None, 0, 1, 0),
        ("neutropenia_lab", 3035839, None): ("band percent", None, 1, 1, 0),
        ("neutropenia_lab", 3018199, 8784): ("band count", None, 1, 1, 0),
        ("neutropenia_lab", 3018199, 8554): ("band count", None, 0, 1, 0),
        ("neutropenia_lab", 3000905, 8647): ("white cells", None, 1, 1, 0)}


def test_flowsheet_gain_of_small_tables(spark):
    source = tables.source(spark, person=[dict(person_id=1), dict(person_id=2)],
                           measurement=[result(1, 40653762, 9557), result(1, 40653762, 9557), result(2, 7, 9557, 141.0, 40)],
                           **VOCABULARY)
    cohort = tables.cohort(spark, [(1, ts(1), ts(3)), (2, ts(1), ts(3)), (2, ts(10), ts(12))])
    sheets = [(1, 1, ts(2), "Bedside Labs", "Sodium", "130", "mmol/L"), (1, 1, ts(2), "Bedside Labs", "Sodium", "130", "mmol/L"),
              (2, 2, ts(2), "Bedside Labs", "sodium", "150", "mmol/l"), (3, 2, ts(2), "Vital Signs", "sodium", "99", "mmol/l")]
    extract = spark.createDataFrame(sheets, ", ".join(
        f"{c} {t}" for c, t in zip(EXTRACT_COLUMNS, ["bigint", "bigint", "timestamp_ntz", *["string"] * 4])))
    found = {r[0]: tuple(r)[1:] for r in audits.flowsheet_gain(cohort, source, extract).collect()}
    assert found.pop("hyponatremia_lab") == (2, 3, 1, 1, 1, 0)
    assert len(found) == 5 and set(found.values()) == {(0, 0, 0, 0, 0, 0)}


def test_flowsheet_gain_equals_labels_made_both_ways(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    report = {r["labeler_id"]: r for r in jobs.flowsheet_gain_report(spark, folder).collect()}
    assert set(report) == {s.labeler_id for s in labs.LAB_SPECS if s.flowsheet}
    key = ["person_id", "admit_date", "discharge_date"]
    for labeler, tier, extreme in (("hyperkalemia_lab", "mild", "max_potassium"), ("aki_lab", "aki1", "max_creatinine")):
        both = [getattr(jobs, labeler + suffix)(spark, folder).select(
            *key, F.col(f"{labeler}_{extreme}").alias(f"v{i}"), F.col(f"{labeler}_{tier}_label").alias(f"l{i}"))
            for i, suffix in enumerate(("", "_with_flowsheets"))]
        want = both[0].join(both[1], key).agg(F.count("v0"), F.expr("count_if(v0 is null and v1 is not null)"),
                                              F.expr("count_if(l0 < l1)"), F.expr("count_if(l0 > l1)")).first()
        assert tuple(report[labeler])[3:] == tuple(want)
