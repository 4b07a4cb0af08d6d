"""The window join against a brute-force check of every (window, event) pair.

The windows and events are random rows made up for the test, with NULL and
inverted spans, repeated windows, repeated events, NULL event times and
windows that hold no event.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cohortforge.operators.windows import WindowSpec, aggregate_windows, events_in_window

BASE = dt.datetime(2020, 3, 1)


def _random_rows(seed: int):
    rng = random.Random(seed)

    def when(span_days: int):
        return BASE + dt.timedelta(hours=rng.randrange(span_days * 24), minutes=rng.randrange(60))

    windows = []
    for _ in range(40):
        person = rng.randrange(5)
        start = when(60)
        end = start + dt.timedelta(hours=rng.randrange(-30, 24 * 20))
        if rng.random() < 0.1:
            start = None
        if rng.random() < 0.1:
            end = None
        windows.append((person, start, end))
    windows += windows[:5]
    events = []
    for _ in range(400):
        person = rng.choice([0, 0, 0, 1, 2, 3, 4, 9, None])
        t = when(90) - dt.timedelta(days=10) if rng.random() > 0.05 else None
        events.append((person, t, float(rng.randrange(-50, 50))))
    events += events[:20]
    return windows, events


def _brute(windows, events, lookback, until_start):
    out = {}
    for person, start, end in set(windows):
        vals = []
        for ep, t, v in events:
            if None in (person, start, ep, t) or ep != person:
                continue
            lo = start - dt.timedelta(days=lookback)
            hi_ok = t < start if until_start else (end is not None and t <= end)
            if lo <= t and hi_ok:
                vals.append((t, v))
        out[(person, start, end)] = (min(v for _, v in vals) if vals else None,
                                     max(t for t, _ in vals) if vals else None)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("lookback,until_start", [(0, False), (90, True), (3, False)])
def test_aggregate_windows_matches_brute_force(spark, seed, lookback, until_start):
    windows, events = _random_rows(seed)
    cohort = spark.createDataFrame(windows, "person_id bigint, admit_date timestamp_ntz, discharge_date timestamp_ntz")
    ev = spark.createDataFrame(events, "person_id bigint, t timestamp_ntz, value double")
    got = aggregate_windows(cohort, ev, "t", [F.min("value").alias("lo"), F.max("t").alias("last")],
                            WindowSpec(), lookback_days=lookback, until_start=until_start, bucket_days=3)
    rows = got.collect()
    keys = [(r.person_id, r.admit_date, r.discharge_date) for r in rows]
    assert len(keys) == len(set(keys)), "every window once"
    assert {k: (r.lo, r.last) for k, r in zip(keys, rows)} == _brute(windows, events, lookback, until_start)


def test_events_in_window_lists_every_pair(spark):
    windows, events = _random_rows(7)
    cohort = spark.createDataFrame(windows, "person_id bigint, admit_date timestamp_ntz, discharge_date timestamp_ntz")
    ev = spark.createDataFrame(events, "person_id bigint, t timestamp_ntz, value double")
    got = sorted((r.person_id, r.admit_date, r.discharge_date, r.t, r.value)
                 for r in events_in_window(cohort, ev, "t", bucket_days=2).collect())
    want = sorted((p, s, e, t, v) for p, s, e in windows for ep, t, v in events
                  if None not in (p, s, e, ep, t) and ep == p and s <= t <= e)
    assert got == want
