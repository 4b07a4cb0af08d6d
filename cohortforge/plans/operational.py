"""Operational labelers: mortality, length of stay, ICU admission, readmission."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.functions.time import calendar_days
from cohortforge.operators.intervals import next_start
from cohortforge.operators.windows import WindowSpec, aggregate_windows, first_event
from cohortforge.plans.cohorts import Cohort
from cohortforge.sources.catalog import Source

# Ward strings of intensive care units at the source hospital, matched exactly
# (case, blanks and pipes included). Several contain no "ICU", so no pattern
# can replace the list; pass ``icu_source_values`` for another hospital.
DEFAULT_ICU_SOURCE_VALUES = (
    "2 NORTH|2NCVICU|Cardiovascular Intensive Care|",
    "ACA6 ICU|ACA6ICU|ACA6ICU|",
    "CVICU 220|CVICU220|Cardiovascular Intensive Care 220|",
    "CVICU 320|CVICU320|Cardiovascular Intensive Care 320|",
    "CVICU|CVICU|Cardiovascular Intensive Care|",
    "D2ICU-SURGE|D2ICU|D2ICU|Intensive Care",
    "E2-ICU|E2|E2-ICU|Intensive Care",
    "E29-ICU|NICU|E29-ICU|Intensive Care",
    "J2|J2|J2|",
    "J4|J4|J4|",
    "K4|K4|K4|",
    "L4|L4|L4|",
    "M4|M4|M4|",
    "NICU 260|NICU260|Neonatal Intensive Care|Neonatology",
    "NICU 270|NICU270|Neonatal Intensive Care|Neonatology",
    "PICU 320|PICU320|Pediatric Intensive Care 320|",
    "PICU 420|PICU420|Pediatric Intensive Care 420|",
    "PICU|PICU|Pediatric Intensive Care|",
    "VCP CCU 1|VCPC1|VCP CCU 1|Critical Care Medicine",
    "VCP CCU 2|VCPC2|VCP CCU 2|Critical Care Medicine",
    "VCP NICU|VCPNICU|VCP NICU|Neonatology",
)


def mortality_label(cohort: Cohort, source: Source) -> DataFrame:
    """``mortality_label`` and ``death_date``.

    The label is 1 when a death date lies between the calendar dates of the
    window's bounds, both included. ``death_date`` is the earliest such date,
    else the person's earliest death date, so several death rows never repeat
    a cohort row.

    No window is paired with all of its person's death rows. The earliest date
    inside is found by the bucketed window join over the windows' calendar
    dates, and the earliest date overall by one partially combined minimum per
    person; both are joined back on keys that are unique on their side.
    """
    death = source.table("death").select("person_id", "death_date")
    person = cohort.spec.person
    days = WindowSpec(start="_first_day", end="_last_day", person=person)
    keys = cohort.keys().select(*cohort.key, F.to_date(F.col(cohort.start)).alias("_first_day"),
                                F.to_date(F.col(cohort.end)).alias("_last_day"))
    inside = aggregate_windows(keys.select(*days.key), death.withColumnRenamed("person_id", person), "death_date",
                               [F.min("death_date").alias("_first_in")], days)
    first = death.groupBy(F.col("person_id").alias(person)).agg(F.min("death_date").alias("_first"))
    joined = keys.join(inside, days.key, "left").join(first, person, "left")
    return joined.select(*cohort.key, F.col("_first_in").isNotNull().cast("long").alias("mortality_label"),
                         F.coalesce(F.col("_first_in"), F.col("_first")).alias("death_date"))


def los_columns(cohort: Cohort, days: int = 7) -> list[Column]:
    """``los_days`` (calendar days from start to end) and ``los_<days>_label`` (at least ``days``).

    Both are NULL when a bound is NULL. They are plain projections, so no join
    is needed.
    """
    los = calendar_days(F.col(cohort.start), F.col(cohort.end))
    return [los.alias("los_days"), (los >= F.lit(days)).cast("long").alias(f"los_{days}_label")]


def los_label(cohort: Cohort, source: Source | None = None, days: int = 7) -> DataFrame:
    """The window key with ``los_days`` and ``los_7_label``."""
    return cohort.keys().select(*cohort.key, *los_columns(cohort, days))


def icu_admission_label(cohort: Cohort, source: Source,
                        icu_source_values: Sequence[str] = DEFAULT_ICU_SOURCE_VALUES) -> DataFrame:
    """``icu_admission_label`` and ``icu_start_datetime``: the earliest ICU ward start in window.

    Only ward stays that start inside the window count; one already under way
    at the window start does not.
    """
    wards = (source.table("visit_detail")
             .where(F.col("visit_detail_source_value").isin(list(icu_source_values)))
             .select("person_id", "visit_detail_start_datetime"))
    return first_event(cohort.keys(), wards, "visit_detail_start_datetime", cohort.spec,
                       flag="icu_admission_label", first="icu_start_datetime")


def readmission_label(cohort: Cohort, source: Source | None = None, days: int = 30) -> DataFrame:
    """``readmission_30_label`` and ``readmission_window`` from the person's next window.

    The gap is counted in calendar days from the end's date to the next start's
    date; the label is 1 for a gap of 0 to ``days``. A person's last row gets 0
    and NULL. Run it on the full cohort, before any sampling.
    """
    with_next = next_start(cohort.keys(), [cohort.spec.person], cohort.start, cohort.end, "_next_start")
    gap = calendar_days(F.col(cohort.end), F.col("_next_start"))
    out = with_next.withColumn("readmission_window", gap)
    label = F.coalesce(F.col("readmission_window").between(0, days), F.lit(False)).cast("long")
    return out.select(*cohort.key, label.alias(f"readmission_{days}_label"), "readmission_window")
