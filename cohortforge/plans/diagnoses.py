"""Diagnosis labelers: a diagnosis from a concept set starting inside the window.

All requested diagnosis labelers share one scan of ``condition_occurrence``:
rows are tagged with every set their concept belongs to, joined to the windows
once and reduced by one aggregate with a column per labeler.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.operators.concepts import filter_by_tags, tag_concepts
from cohortforge.operators.windows import aggregate_windows
from cohortforge.plans.cohorts import Cohort
from cohortforge.sources.catalog import Source


@dataclass(frozen=True)
class DiagnosisSpec:
    """A diagnosis labeler: id, description and seed concepts (expanded with descendants)."""

    labeler_id: str
    description: str
    seeds: tuple[int, ...]


# Seed condition concepts of the default diagnosis labelers.
DIAGNOSIS_SPECS = (
    DiagnosisSpec("hypoglycemia_dx", "1 if a hypoglycemia diagnosis starts in the window",
                  (380688, 4226798, 36714116, 24609, 4029423, 45757363, 4096804, 4048805, 4228112, 23034,
                   4029424, 45769876)),
    DiagnosisSpec("aki_dx", "1 if an acute kidney injury diagnosis starts in the window", (197320, 432961, 444044)),
    DiagnosisSpec("anemia_dx", "1 if an anemia diagnosis starts in the window",
                  (439777, 37018722, 37017132, 35624756, 4006467, 37398911, 37395652)),
    DiagnosisSpec("hyperkalemia_dx", "1 if a hyperkalemia diagnosis starts in the window", (434610,)),
    DiagnosisSpec("hyponatremia_dx", "1 if a hyponatremia diagnosis starts in the window", (435515, 4232311)),
    DiagnosisSpec("thrombocytopenia_dx", "1 if a thrombocytopenia diagnosis starts in the window", (432870,)),
    DiagnosisSpec("neutropenia_dx", "1 if a neutropenia diagnosis starts in the window", (301794, 320073)),
)
DIAGNOSIS_BY_ID = {s.labeler_id: s for s in DIAGNOSIS_SPECS}


def diagnosis_labels(cohort: Cohort, source: Source, specs: Sequence[DiagnosisSpec] = DIAGNOSIS_SPECS) -> DataFrame:
    """``<id>_label`` and ``<id>_start_datetime`` for each spec, in the order given.

    The start is the earliest ``condition_start_datetime`` in window among the
    person's diagnoses in the expanded set; the label is 1 if there is one.
    NULL starts never count; repeats and concepts in two sets change nothing
    for a labeler, and a concept in two sets counts for both.
    """
    spark = source.spark
    tags = tag_concepts(source.table("concept"), source.table("concept_ancestor"),
                        {s.labeler_id: (s.seeds, True) for s in specs})
    conditions = source.table("condition_occurrence").select("person_id", "condition_concept_id",
                                                             "condition_start_datetime")
    tagged = filter_by_tags(spark, conditions, "condition_concept_id", tags).select(
        "person_id", "condition_start_datetime", "tag")
    t = F.col("condition_start_datetime")
    aggs = [F.min(F.when(F.col("tag") == s.labeler_id, t)).alias(f"{s.labeler_id}_start_datetime") for s in specs]
    out = aggregate_windows(cohort.keys(), tagged, "condition_start_datetime", aggs, cohort.spec)
    cols = []
    for s in specs:
        first = F.col(f"{s.labeler_id}_start_datetime")
        cols += [first.isNotNull().cast("long").alias(f"{s.labeler_id}_label"), first]
    return out.select(*cohort.key, *cols)


def diagnosis_label(cohort: Cohort, source: Source, labeler_id: str, seeds: Sequence[int]) -> DataFrame:
    """One diagnosis labeler from user-given seed concepts."""
    return diagnosis_labels(cohort, source, [DiagnosisSpec(labeler_id, "user-defined diagnosis set",
                                                           tuple(int(s) for s in seeds))])
