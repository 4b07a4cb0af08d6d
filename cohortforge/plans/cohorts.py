"""Admission cohorts: eligible inpatient visits merged into admissions.

A cohort is any table unique on ``(person_id, start, end)``; the window columns
default to ``admit_date`` and ``discharge_date``, which despite their names are
zone-free timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.functions.time import calendar_hours, plus_hours
from cohortforge.operators.intervals import merge_intervals
from cohortforge.operators.windows import WindowSpec
from cohortforge.sources.catalog import Source

# Visit types that can form an admission: 9201 inpatient, 262 emergency then inpatient.
INPATIENT_VISIT_CONCEPTS = (9201, 262)


@dataclass(frozen=True)
class Cohort:
    """A DataFrame and the names of its window columns."""

    df: DataFrame
    start: str = "admit_date"
    end: str = "discharge_date"

    @property
    def spec(self) -> WindowSpec:
        return WindowSpec(self.start, self.end)

    @property
    def key(self) -> list[str]:
        return self.spec.key

    def keys(self) -> DataFrame:
        return self.df.select(*self.key)


def eligible_visits(visits: DataFrame, person: DataFrame,
                    concept_ids: Sequence[int] = INPATIENT_VISIT_CONCEPTS) -> DataFrame:
    """Visits of the given types with a known person, both times present and ``end > start``."""
    start, end = F.col("visit_start_datetime"), F.col("visit_end_datetime")
    kept = visits.where(F.col("visit_concept_id").isin(list(concept_ids)) & start.isNotNull()
                        & end.isNotNull() & (end > start))
    return kept.join(person.select("person_id"), "person_id", "left_semi").select(*visits.columns)


def min_stay_filter(visits: DataFrame, hours: int | str | None) -> DataFrame:
    """Visits whose hour difference is strictly above ``hours``; ``None`` or ``""`` keeps all.

    The difference counts calendar hour boundaries (minutes ignored), and 0 is
    a real minimum, not "off".
    """
    if hours is None or hours == "":
        return visits
    diff = calendar_hours(F.col("visit_start_datetime"), F.col("visit_end_datetime"))
    return visits.where(diff > F.lit(int(hours)))


VISIT_ORDER = ("person_id", "visit_start_datetime", "visit_end_datetime", "visit_concept_id",
               "visit_occurrence_id")


def restrict_visits(visits: DataFrame, where: str | Column | None = None, limit: int | str | None = None) -> DataFrame:
    """Apply a user condition (NULL counts as false), then keep the first ``limit`` rows.

    Rows are ordered by person, start, end, type and id before the cap, so the
    cap is repeatable. ``None``, ``""`` or 0 means no cap. The cap is a global
    top-k: Spark keeps ``limit`` rows per task and merges them, never sorting
    the whole table.
    """
    out = visits
    if where is not None and where != "":
        cond = F.expr(where) if isinstance(where, str) else where
        out = out.where(F.coalesce(cond, F.lit(False)))
    if limit not in (None, "", 0, "0"):
        order = [c for c in VISIT_ORDER if c in out.columns]
        out = out.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(int(limit))
    return out


def merge_visits(visits: DataFrame) -> DataFrame:
    """Admissions ``person_id, admit_date, discharge_date`` from eligible visits."""
    merged = merge_intervals(visits, ["person_id"], "visit_start_datetime", "visit_end_datetime")
    return merged.select("person_id", F.col("visit_start_datetime").alias("admit_date"),
                         F.col("visit_end_datetime").alias("discharge_date"))


def admission_cohort(source: Source, min_stay_hour: int | str | None = None, where: str | Column | None = None,
                     limit: int | str | None = None,
                     concept_ids: Sequence[int] = INPATIENT_VISIT_CONCEPTS) -> DataFrame:
    """Eligible inpatient visits, optionally filtered and capped, merged per person.

    The minimum stay and the user condition both apply before merging.
    """
    visits = eligible_visits(source.table("visit_occurrence"), source.table("person"), concept_ids)
    visits = min_stay_filter(visits, min_stay_hour)
    visits = restrict_visits(visits, where, limit)
    return merge_visits(visits)


def _key_text(cohort: Cohort) -> list[Column]:
    person = F.coalesce(F.col(cohort.spec.person).cast("string"), F.lit(""))
    times = [F.coalesce(F.col(c).cast("timestamp_ntz").cast("string"), F.lit("")) for c in
             (cohort.start, cohort.end)]
    return [person, *times]


def key_hash(cohort: Cohort) -> Column:
    """md5 of ``person_id|start|end`` with zone-free times, so the session's zone does not matter."""
    return F.md5(F.concat_ws("|", *_key_text(cohort)))


def sample_one_per_person(cohort: Cohort) -> DataFrame:
    """Each person's row with the smallest key hash; every column kept unchanged.

    Computed as a grouped ``min_by`` rather than a ranking window, so the pick
    is combined partially in each task and a person with many rows never needs
    one task to hold them all.
    """
    cols = cohort.df.columns
    ranked = cohort.df.withColumn("_order", F.struct(key_hash(cohort).alias("h"), *[F.col(c) for c in cohort.key]))
    picked = ranked.groupBy(cohort.spec.person).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("_order")).alias("_row"))
    return picked.select(*[F.col("_row")[c].alias(c) for c in cols])


def without_earlier_deaths(cohort: Cohort, death: DataFrame) -> DataFrame:
    """The rows of all patients without a recorded death before the date of any of their windows.

    Such a death contradicts the later window, so the whole patient is left
    out, also with windows before it. A death on the day a window starts does
    not count.
    """
    person = cohort.spec.person
    latest = cohort.df.groupBy(person).agg(F.to_date(F.max(cohort.start)).alias("_latest"))
    earliest = death.groupBy(F.col("person_id").alias(person)).agg(F.min("death_date").alias("_death"))
    contradicted = latest.join(earliest, person).where("_death < _latest")
    return cohort.df.join(contradicted.select(person), person, "left_anti").select(*cohort.df.columns)


def first_day_cohort(admissions: DataFrame, hours: int = 24, start: str = "admit_date",
                     end_name: str = "window_end") -> Cohort:
    """A cohort whose window is the first ``hours`` of each admission, even if it is shorter."""
    df = admissions.select("person_id", start, plus_hours(F.col(start), hours).alias(end_name))
    return Cohort(df, start, end_name)


def cohort_key_violations(df: DataFrame, start: str, end: str, person: str = "person_id") -> DataFrame:
    """Keys ``(person, start, end)`` that occur more than once, with their count ``n``.

    NULL values count as equal. An empty result means ``df`` is a valid cohort.
    """
    counts = df.groupBy(person, start, end).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > 1)


def custom_cohort(df: DataFrame, start: str, end: str, check: bool = False) -> Cohort:
    """Use any table unique on ``(person_id, start, end)`` as a cohort.

    With ``check`` the key is verified first (one aggregation job) and a
    ``ValueError`` lists how many keys repeat.
    """
    if check:
        repeated = cohort_key_violations(df, start, end).count()
        if repeated:
            raise ValueError(f"{repeated} cohort keys occur more than once")
    return Cohort(df, start, end)


def assign_row_id(cohort: Cohort, name: str = "prediction_id") -> DataFrame:
    """Add a repeatable id: md5 of the key, equal for equal keys and distinct otherwise."""
    return cohort.df.withColumn(name, key_hash(cohort))
