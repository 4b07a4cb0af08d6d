"""Demographic labelers: age at admission, sex and race."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.functions.time import calendar_days
from cohortforge.operators.concepts import concept_name_lookup
from cohortforge.plans.cohorts import Cohort
from cohortforge.sources.catalog import Source

# Pediatric age groups: (label, first day, last day), inclusive, age in days at admission.
PEDIATRIC_AGE_GROUPS = (
    ("term neonatal", 0, 27),
    ("infancy", 28, 365),
    ("toddler", 366, 730),
    ("early childhood", 731, 1825),
    ("middle childhood", 1826, 4015),
    ("early adolescence", 4016, 6570),
    ("late adolescence", 6571, 7665),
    ("non-pediatric", 7666, None),
)
# Adult age groups: (label, first day, last day), inclusive. Each starts a year
# before its name says (17 * 365 + 1 days for "[18,30)"); kept as defined.
AGE_GROUPS = (
    ("[0,18)", 0, 6205),
    ("[18,30)", 6206, 10585),
    ("[30,40)", 10586, 14235),
    ("[40,50)", 14236, 17885),
    ("[50,60)", 17886, 21535),
    ("[60,70)", 21536, 25185),
    ("[70,80)", 25186, 28835),
    ("[80,90)", 28836, 32485),
    ("[90,)", 32486, None),
)


def age_group(age_days: Column, groups: Sequence[tuple[str, int, int | None]]) -> Column:
    """The label of the inclusive day range holding ``age_days``; ``unknown`` if negative or NULL."""
    out = F.when(age_days.isNull() | (age_days < 0), F.lit("unknown"))
    for label, lo, hi in groups:
        test = age_days >= lo if hi is None else age_days.between(lo, hi)
        out = out.when(test, F.lit(label))
    return out


def age_labels(cohort: Cohort, source: Source) -> DataFrame:
    """``age_days`` at the window start, ``pediatric_age_group`` and ``age_group``."""
    person = source.table("person").select("person_id", "birth_datetime")
    joined = cohort.keys().join(person, "person_id", "left")
    age = calendar_days(F.col("birth_datetime"), F.col(cohort.start))
    return joined.select(*cohort.key, age.alias("age_days"),
                         age_group(age, PEDIATRIC_AGE_GROUPS).alias("pediatric_age_group"),
                         age_group(age, AGE_GROUPS).alias("age_group"))


def concept_names(source: Source, table: str, id_col: str) -> DataFrame:
    """``(concept_id, concept_name)`` for the concepts a column of ``table`` uses.

    The vocabulary is broadcast whole when it is proven small; otherwise it is
    first reduced to the distinct ids the column uses.
    """
    ids = source.table(table).select(F.col(id_col).alias("concept_id"))
    return concept_name_lookup(source.table("concept"), ids, "concept_id")


def name_labels(cohort: Cohort, source: Source, which: Sequence[str] = ("sex", "race")) -> DataFrame:
    """``sex`` and/or ``race``: the concept names of the person's gender and race ids."""
    id_cols = {"sex": "gender_concept_id", "race": "race_concept_id"}
    person = source.table("person").select("person_id", *[id_cols[w] for w in which])
    out = cohort.keys().join(person, "person_id", "left")
    for w in which:
        names = concept_names(source, "person", id_cols[w]).select(
            F.col("concept_id").alias(id_cols[w]), F.col("concept_name").alias(w))
        out = out.join(names, id_cols[w], "left")
    return out.select(*cohort.key, *which)


def sex_label(cohort: Cohort, source: Source) -> DataFrame:
    return name_labels(cohort, source, ("sex",))


def race_label(cohort: Cohort, source: Source) -> DataFrame:
    return name_labels(cohort, source, ("race",))
