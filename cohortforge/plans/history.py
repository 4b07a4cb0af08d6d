"""What was recorded for a patient before each window: counts per clinical concept, as model features.

An event counts for every later window of its person, so a patient with a long
record and many windows would pair each event with each window. Instead events
are first counted per person, concept and calendar day, and those counts are
paired. Only on the days on which a count begins or ends does the time of day
matter; there the events themselves are looked at. All limits of a window lie
whole days before its start, so these are one day per limit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.functions.time import day_number, minus_days
from cohortforge.operators.concepts import concept_name_lookup
from cohortforge.plans.cohorts import Cohort
from cohortforge.sources.catalog import Source

# Per domain: its table, the columns of concept and time, and a column whose equal values mark copies of one row.
DOMAINS = {
    "condition": ("condition_occurrence", "condition_concept_id", "condition_start_datetime", None),
    "measurement": ("measurement", "measurement_concept_id", "measurement_datetime", "measurement_id"),
    "observation": ("observation", "observation_concept_id", "observation_datetime", None),
}
RECENT_DAYS = (30, 365)


def clinical_events(source: Source) -> DataFrame:
    """``person_id, domain, concept_id, time`` of every dated event with a concept; copies of a row count once."""
    parts = []
    for domain, (table, concept, time, copies) in DOMAINS.items():
        rows = source.table(table).where(F.col(concept).isNotNull() & F.col(time).isNotNull())
        columns = ["person_id", concept, time]
        rows = rows.select(*columns, copies).distinct() if copies else rows
        parts.append(rows.select("person_id", F.lit(domain).alias("domain"), F.col(concept).alias("concept_id"),
                                 F.col(time).alias("time")))
    return reduce(DataFrame.unionByName, parts)


def history_features(cohort: Cohort, source: Source) -> DataFrame:
    """Per window, domain and concept: events in the last 30 and 365 days, of all time, and the latest one's time.

    Only events before the window's start count; a day is 24 hours. Windows
    without earlier events have no row.
    """
    events = clinical_events(source).withColumn("day", day_number(F.col("time")))
    start, concept = F.col(cohort.start), ["domain", "concept_id"]
    windows = cohort.keys().withColumn("first_day", day_number(start))
    counts = [f"n_{days}d" for days in RECENT_DAYS] + ["n_all"]

    daily = events.groupBy("person_id", *concept, "day").agg(F.count("*").alias("n"), F.max("time").alias("last"))
    since = [F.col("day") > F.col("first_day") - days for days in RECENT_DAYS] + [F.lit(True)]
    whole_days = (windows.join(daily, "person_id").where("day < first_day")
                  .select(*cohort.key, *concept, *[F.when(test, F.col("n")).otherwise(0).alias(name)
                                                   for test, name in zip(since, counts)], "last"))

    # On a limit's own day, events after the limit are added; on the first day, those before the window.
    edges = windows.withColumn("back", F.explode(F.array(*map(F.lit, (0, *RECENT_DAYS)))))
    edges = edges.withColumn("day", F.col("first_day") - F.col("back"))
    inside = F.when(F.col("back") == 0, F.col("time") < start)
    for days in RECENT_DAYS:
        inside = inside.when(F.col("back") == days, F.col("time") >= minus_days(start, days))
    adds = [F.col("back").isin(0, days) for days in RECENT_DAYS] + [F.col("back") == 0]
    part_days = (edges.join(events, ["person_id", "day"]).where(inside)
                 .select(*cohort.key, *concept, *[test.cast("long").alias(name) for test, name in zip(adds, counts)],
                         F.col("time").alias("last")))

    found = whole_days.unionByName(part_days).groupBy(*cohort.key, *concept).agg(
        *[F.sum(name).alias(name) for name in counts], F.max("last").alias("last_datetime"))
    names = concept_name_lookup(source.table("concept"), events.select("concept_id"), "concept_id")
    return found.join(names, "concept_id", "left").select(
        *cohort.key, *concept, "concept_name", *counts, "last_datetime")
