"""Joining clinical events to cohort windows.

A window ``[start, end]`` (both ends in) belongs to a person; an event counts
for every window of its person that holds its time.

The join is an equi-join on ``(person_id, bucket)`` with the time test as a
residual, where a bucket is a run of ``bucket_days`` calendar days. Each window
is listed once per bucket it touches and each event once, in the bucket of its
date, so every (window, event) pair meets exactly once. Keying on the bucket as
well as the person spreads one patient's events over many tasks: a patient
holding a large share of all rows does not end in one partition. The aggregate
that follows groups by the window key and is computed partially before its
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.functions.time import day_number, minus_days

DEFAULT_BUCKET_DAYS = 7


@dataclass(frozen=True)
class WindowSpec:
    """Names of a cohort's person and window columns."""

    start: str = "admit_date"
    end: str = "discharge_date"
    person: str = "person_id"

    @property
    def key(self) -> list[str]:
        return [self.person, self.start, self.end]


def window_buckets(cohort: DataFrame, spec: WindowSpec, lookback_days: int = 0,
                   bucket_days: int = DEFAULT_BUCKET_DAYS, until_start: bool = False,
                   carry: Sequence[str] = ()) -> DataFrame:
    """The cohort's key columns with one row per bucket of its search span.

    The span is ``[start - lookback_days, end]``, or ``[start - lookback_days,
    start]`` with ``until_start``. A window with a NULL or inverted span keeps
    one row with a NULL bucket, which matches no event. ``carry`` names
    per-window columns kept beside the key.
    """
    start, end = F.col(spec.start), F.col(spec.end)
    lo = minus_days(start, lookback_days) if lookback_days else start
    hi = start if until_start else end
    first = F.floor(day_number(lo) / F.lit(bucket_days))
    last = F.floor(day_number(hi) / F.lit(bucket_days))
    buckets = F.when(lo.isNotNull() & hi.isNotNull() & (hi >= lo), F.sequence(first, last))
    return cohort.select(*spec.key, *carry, F.explode_outer(buckets).alias("_bucket"))


def _event_side(events: DataFrame, time_col: str, person: str, bucket_days: int) -> DataFrame:
    renamed = events.withColumnRenamed(person, "_ev_person")
    return renamed.withColumn("_ev_bucket", F.floor(day_number(F.col(time_col)) / F.lit(bucket_days)))


def join_events(cohort: DataFrame, events: DataFrame, time_col: str, spec: WindowSpec = WindowSpec(),
                lookback_days: int = 0, until_start: bool = False, how: str = "left",
                bucket_days: int = DEFAULT_BUCKET_DAYS, carry: Sequence[str] = ()) -> DataFrame:
    """Pairs of (cohort key, event) where the event time lies in the window's span.

    The span is ``[start - lookback_days, end]`` closed at both ends, or
    ``[start - lookback_days, start)`` with ``until_start``. With ``how="left"``
    a window without events keeps rows whose event columns are NULL; grouping
    by the key then gives every window exactly once. ``carry`` names extra
    per-window columns of ``cohort`` copied to the pairs.
    """
    windows = window_buckets(cohort, spec, lookback_days, bucket_days, until_start, carry)
    ev = _event_side(events.where(F.col(time_col).isNotNull()), time_col, spec.person, bucket_days)
    t = F.col(time_col)
    start = F.col(spec.start)
    lo = minus_days(start, lookback_days) if lookback_days else start
    in_span = (t >= lo) & ((t < start) if until_start else (t <= F.col(spec.end)))
    cond = ((F.col(spec.person) == F.col("_ev_person")) & (F.col("_bucket") == F.col("_ev_bucket")) & in_span)
    joined = windows.join(ev, cond, how)
    return joined.drop("_bucket", "_ev_bucket", "_ev_person")


def events_in_window(cohort: DataFrame, events: DataFrame, time_col: str, spec: WindowSpec = WindowSpec(),
                     bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Every (cohort key, event) pair with the event in the window, ends included.

    An event in two windows appears twice; repeated events stay repeated.
    """
    return join_events(cohort, events, time_col, spec, how="inner", bucket_days=bucket_days)


def aggregate_windows(cohort: DataFrame, events: DataFrame, time_col: str, aggs: Sequence[Column],
                      spec: WindowSpec = WindowSpec(), lookback_days: int = 0, until_start: bool = False,
                      bucket_days: int = DEFAULT_BUCKET_DAYS, carry: Sequence[str] = (),
                      windows: DataFrame | None = None) -> DataFrame:
    """One row per cohort key with ``aggs`` computed over the events in its span.

    ``carry`` columns of the cohort may be used inside ``aggs``. Every window
    appears once, so ``aggs`` must ignore rows whose event columns are NULL
    (min, max, ``min_by`` on a NULL-guarded key and the like). ``windows`` may
    name the same windows without the carried columns, where those are costly.

    The pairs come from an inner join, and each window adds one row with NULL
    event columns before the grouping. An inner join lets adaptive execution
    split a hot (person, bucket) partition of the event side, or broadcast the
    window side when it turns out small; with the windows preserved by an
    outer join it could do neither. The union costs no extra shuffle: the one
    grouping by the window key, partially aggregated, does all of it.
    """
    pairs = join_events(cohort, events, time_col, spec, lookback_days, until_start, "inner",
                        bucket_days, carry)
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in pairs.schema.fields if f.name not in spec.key]
    empty = (cohort if windows is None else windows).select(*spec.key, *nulls)
    return pairs.unionByName(empty).groupBy(*spec.key).agg(*aggs)


def first_event(cohort: DataFrame, events: DataFrame, time_col: str, spec: WindowSpec = WindowSpec(),
                flag: str = "has_event", first: str = "first_event_datetime",
                bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """The earliest event time in each window and a 0/1 flag; every window once."""
    out = aggregate_windows(cohort, events.select(spec.person, time_col), time_col,
                            [F.min(time_col).alias(first)], spec, bucket_days=bucket_days)
    return out.select(*spec.key, F.col(first).isNotNull().cast("long").alias(flag), first)


def window_extreme(cohort: DataFrame, values: DataFrame, direction: str, name: str,
                   spec: WindowSpec = WindowSpec(), time_col: str = "measurement_datetime",
                   value_col: str = "value", bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """The smallest (``direction="min"``) or largest value in each window; NULL if none."""
    agg = F.min(value_col) if direction == "min" else F.max(value_col)
    return aggregate_windows(cohort, values.select(spec.person, time_col, value_col), time_col,
                             [agg.alias(name)], spec, bucket_days=bucket_days)


def lookback_minimum(cohort: DataFrame, values: DataFrame, days: int, name: str,
                     spec: WindowSpec = WindowSpec(), time_col: str = "measurement_datetime",
                     value_col: str = "value", bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """The smallest value in ``[start - days, start)``, NULL if there is none."""
    return aggregate_windows(cohort, values.select(spec.person, time_col, value_col), time_col,
                             [F.min(value_col).alias(name)], spec, lookback_days=days, until_start=True,
                             bucket_days=bucket_days)
