"""Windows cut into 24-hour days: the days at risk of an outcome, and what was known when each day began.

Early-warning and survival models learn from one row per day. Days count from
the window's start, so day 0 is the first 24 hours, whatever the time of day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.functions.time import day_number
from cohortforge.operators.units import is_number
from cohortforge.plans import labs
from cohortforge.plans.cohorts import Cohort
from cohortforge.sources.catalog import Source

# The default outcomes: each lab labeler by its mildest tier.
MILD_TIERS = {spec.labeler_id: spec.tiers[0].name for spec in labs.LAB_SPECS}
STATE_LABS = (labs.HYPERKALEMIA, labs.HYPOGLYCEMIA, labs.HYPONATREMIA, labs.ANEMIA, labs.THROMBOCYTOPENIA, labs.AKI,
              labs.NEUTROPENIA)


def day_of(t: Column, start: Column) -> Column:
    """Number of the 24-hour day after ``start`` that holds ``t``; a day's first moment belongs to it."""
    return F.extract(F.lit("DAY"), t - start).cast("long")


def day_start(start: Column, day: Column) -> Column:
    """When that day starts."""
    return start + F.make_dt_interval(day.cast("int"))


def days_at_risk(labeled: Cohort, onsets: Mapping[str, str]) -> DataFrame:
    """One row per window, outcome and day at risk: the key, ``outcome``, ``day``, ``day_start``, ``onset_label``.

    ``onsets`` maps each outcome to the column of ``labeled`` with the time of
    its first onset, or NULL. Days run from 0 to the day of the onset, which
    alone has the label 1, or without an onset to the day that holds the
    window's end. A window without a start, or without both an onset and an
    end, has no rows.
    """
    start, end = F.col(labeled.start), F.col(labeled.end)
    outcomes = F.array(*[F.struct(F.lit(name).alias("outcome"), F.col(column).alias("onset"))
                         for name, column in onsets.items()])
    last = day_of(F.coalesce("onset", end), start)
    return (labeled.df.select(*labeled.key, F.inline(outcomes)).withColumn("last", last).where("last >= 0")
            .withColumn("day", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
            .select(*labeled.key, "outcome", "day", day_start(start, F.col("day")).alias("day_start"),
                    (F.col("onset").isNotNull() & (F.col("day") == F.col("last"))).cast("long").alias("onset_label")))


def daily_lab_onsets(cohort: Cohort, source: Source, tiers: Mapping[str, str] = MILD_TIERS) -> DataFrame:
    """The days at risk of lab outcomes; ``tiers`` maps labeler ids to the tier whose first crossing is the onset."""
    found = labs.lab_labels(cohort, source, [labs.LAB_BY_ID[labeler] for labeler in tiers])
    onsets = {labeler: f"{labeler}_{tier}_measurement_datetime" for labeler, tier in tiers.items()}
    return days_at_risk(Cohort(found, cohort.start, cohort.end), onsets)


def days_of(cohort: Cohort) -> DataFrame:
    """The key, ``day`` and ``day_start`` of every day from a window's start to the day that holds its end."""
    start = F.col(cohort.start)
    days = F.sequence(F.lit(0).cast("long"), day_of(F.col(cohort.end), start))
    return (cohort.keys().where(F.col(cohort.end) >= start).select(*cohort.key, F.explode(days).alias("day"))
            .withColumn("day_start", day_start(start, F.col("day"))))


def latest_before_days(cohort: Cohort, values: DataFrame, names: Mapping[str, tuple[str, str]]) -> DataFrame:
    """For every day of a window, each lab's latest value before the day began, and when it was measured.

    ``values`` has ``person_id``, ``measurement_datetime``, ``tag`` and
    ``value``; ``names`` maps each tag to its column and to which of several
    values at one time counts ("max" or "min"). Values count however old they
    are; without any, both columns are NULL.

    Only values of the calendar date on which a day begins are compared with
    its time. What earlier dates left is carried forward over one row per
    person and date, so no task sorts all results of a patient. The days stand
    among these rows and take up what is carried, so that the wide rows are
    shuffled once, by person.
    """
    t, date = F.col("measurement_datetime"), day_number(F.col("measurement_datetime"))
    signs = {column: 1.0 if side == "max" else -1.0 for column, side in names.values()}
    results = values.where(is_number(F.col("value")) & t.isNotNull() & F.col("person_id").isNotNull()).select(
        F.col("person_id").alias("_person"), date.alias("_date"), t.alias("_time"),
        *[F.when(F.col("tag") == tag, F.struct(t.alias("t"), (F.col("value") * signs[column]).alias("v"))).alias(column)
          for tag, (column, _) in names.items()])
    newest = [F.max(column).alias(column) for column in signs]

    days = days_of(cohort).select(F.col("person_id").alias("_person"), day_number(F.col("day_start")).alias("_date"),
                                  *cohort.key, "day", "day_start")
    same_date = days.join(results, ["_person", "_date"]).where(F.col("_time") < F.col("day_start")).drop("_time")
    dates = results.groupBy("_person", "_date").agg(*newest)
    rows = dates.unionByName(days, allowMissingColumns=True).unionByName(same_date)
    earlier = Window.partitionBy("_person").orderBy("_date").rangeBetween(Window.unboundedPreceding, -1)
    known = rows.select("_person", *cohort.key, "day", "day_start", *[
        F.coalesce(column, F.last(F.when(F.col("day").isNull(), F.col(column)), ignorenulls=True).over(earlier)).alias(column)
        for column in signs]).where(F.col("day").isNotNull())
    state = known.groupBy("_person", *cohort.key, "day", "day_start").agg(*newest)
    return state.select(*cohort.key, "day", "day_start", *[
        part for column, sign in signs.items()
        for part in ((F.col(column)["v"] * sign).alias(column), F.col(column)["t"].alias(f"{column}_datetime"))])


def daily_lab_state(cohort: Cohort, source: Source, specs: Sequence[labs.LabSpec] = STATE_LABS) -> DataFrame:
    """What was known of each lab when each day of a window began, in the labelers' units."""
    values = labs.lab_values(source, specs).select("person_id", "measurement_datetime", "tag",
                                                   F.col("min_value").alias("value"))
    return latest_before_days(cohort, values, {
        s.labeler_id: (s.extreme.partition("_")[2], s.direction) for s in specs})
