"""Eligibility, minimum stay, visit caps, interval merging and sampling."""

from __future__ import annotations

from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortforge.operators.intervals import merge_intervals, next_start
from cohortforge.plans import cohorts
from tables import cohort, frame, source, ts


def visit(i, person, start, end, concept=9201):
    return dict(visit_occurrence_id=i, person_id=person, visit_concept_id=concept, visit_start_datetime=start,
                visit_end_datetime=end)


def test_eligible_visits_drop_each_flaw(spark):
    src = source(spark, person=[dict(person_id=1)], visit_occurrence=[
        visit(1, 1, ts(1), ts(2)),
        visit(2, 1, ts(1), ts(2), concept=262),
        visit(3, 1, ts(1), ts(2), concept=9202),   # wrong type
        visit(4, 1, None, ts(2)),                  # NULL start
        visit(5, 1, ts(1), None),                  # NULL end
        visit(6, 1, ts(2), ts(2)),                 # zero length
        visit(7, 1, ts(3), ts(2)),                 # negative length
        visit(8, 2, ts(1), ts(2)),                 # unknown person
    ])
    got = cohorts.eligible_visits(src.table("visit_occurrence"), src.table("person"))
    assert sorted(r.visit_occurrence_id for r in got.collect()) == [1, 2]


def test_min_stay_counts_hour_boundaries(spark):
    visits = frame(spark, "visit_occurrence", [visit(1, 1, ts(1, 10, 59), ts(1, 11, 1)),
                                               visit(2, 1, ts(1, 10, 1), ts(1, 10, 59))])
    assert [r.visit_occurrence_id for r in cohorts.min_stay_filter(visits, 0).collect()] == [1]
    assert cohorts.min_stay_filter(visits, None).count() == 2
    assert cohorts.min_stay_filter(visits, "").count() == 2


def test_restrict_visits_applies_condition_then_ordered_cap(spark):
    visits = frame(spark, "visit_occurrence", [visit(i, 10 - i, ts(i), ts(i + 1), 262 if i % 2 else 9201)
                                               for i in range(1, 9)])
    got = cohorts.restrict_visits(visits, "visit_concept_id = 262", 2).collect()
    assert [r.person_id for r in got] == [3, 5]
    assert cohorts.restrict_visits(visits, None, 0).count() == 8


def _merge(spark, intervals):
    rows = [visit(i, 1, ts(s), ts(e)) for i, (s, e) in enumerate(intervals)]
    merged = merge_intervals(frame(spark, "visit_occurrence", rows), ["person_id"], "visit_start_datetime",
                             "visit_end_datetime")
    return sorted(((r.visit_start_datetime - ts(0)).days, (r.visit_end_datetime - ts(0)).days)
                  for r in merged.collect())


def test_merge_overlap_touch_and_repeat(spark):
    assert _merge(spark, [(1, 3), (2, 5), (5, 6), (8, 9), (8, 9)]) == [(1, 6), (8, 9)]


def test_merge_nested_needs_running_maximum(spark):
    assert _merge(spark, [(1, 10), (2, 3), (4, 5)]) == [(1, 10)]


def test_merge_across_months(spark):
    # one stay from late January into March, made of visits starting in three months
    assert _merge(spark, [(25, 40), (35, 70), (60, 61), (80, 81)]) == [(25, 70), (80, 81)]


def _brute_force(intervals):
    out = []
    for s, e in sorted(intervals):
        if out and s <= out[-1][1]:
            out[-1][1] = max(out[-1][1], e)
        else:
            out.append([s, e])
    return [tuple(x) for x in out]


interval_lists = st.lists(st.tuples(st.integers(0, 120), st.integers(1, 20)).map(lambda t: (t[0], t[0] + t[1])),
                          min_size=1, max_size=25)


@settings(max_examples=25, deadline=None)
@given(interval_lists)
def test_merge_matches_brute_force_and_is_idempotent(spark, intervals):
    merged = _merge(spark, intervals)
    assert merged == _brute_force(intervals)
    assert _merge(spark, merged) == merged
    assert all(a[1] < b[0] for a, b in zip(merged, merged[1:]))


def test_admission_cohort_columns(spark):
    src = source(spark, person=[dict(person_id=1)], visit_occurrence=[visit(1, 1, ts(1), ts(3)),
                                                                       visit(2, 1, ts(3), ts(4))])
    df = cohorts.admission_cohort(src)
    assert df.columns == ["person_id", "admit_date", "discharge_date"]
    assert [(r.admit_date, r.discharge_date) for r in df.collect()] == [(ts(1), ts(4))]


def test_min_stay_and_condition_combine(spark):
    src = source(spark, person=[dict(person_id=1)], visit_occurrence=[
        visit(1, 1, ts(1), ts(3)), visit(2, 1, ts(5), ts(5, 5)), visit(3, 1, ts(7), ts(9), concept=262)])
    df = cohorts.admission_cohort(src, min_stay_hour=24, where="visit_concept_id = 9201")
    assert [(r.admit_date, r.discharge_date) for r in df.collect()] == [(ts(1), ts(3))]


def test_sampling_is_stable_under_shuffles(spark):
    rows = [(p, ts(d), ts(d + 1)) for p in range(1, 30) for d in range(1, 40, 7)]
    c = cohort(spark, rows)
    first = sorted(map(tuple, cohorts.sample_one_per_person(c).collect()))
    shuffled = cohort(spark, list(reversed(rows)))
    again = cohorts.sample_one_per_person(cohorts.Cohort(shuffled.df.repartition(7))).collect()
    assert first == sorted(map(tuple, again))
    assert len(first) == 29
    assert set(first) <= set(rows)


def test_sampling_keeps_extra_columns(spark):
    df = spark.createDataFrame([(1, ts(1), ts(2), "a"), (1, ts(5), ts(6), "b")],
                               "person_id bigint, admit_date timestamp_ntz, discharge_date timestamp_ntz, note string")
    got = cohorts.sample_one_per_person(cohorts.Cohort(df))
    assert got.columns == df.columns and got.count() == 1


def test_first_day_cohort_keeps_time_of_day(spark):
    c = cohorts.first_day_cohort(cohort(spark, [(1, ts(1, 13, 30), ts(1, 15))]).df)
    row = c.df.collect()[0]
    assert row.window_end == ts(2, 13, 30) and c.end == "window_end"


def test_key_violations_count_nulls_as_equal(spark):
    df = cohort(spark, [(1, ts(1), None), (1, ts(1), None), (2, ts(1), ts(2))]).df
    rows = cohorts.cohort_key_violations(df, "admit_date", "discharge_date").collect()
    assert [(r.person_id, r.n) for r in rows] == [(1, 2)]
    with pytest.raises(ValueError):
        cohorts.custom_cohort(df, "admit_date", "discharge_date", check=True)


def test_prediction_id_is_a_function_of_the_key(spark):
    c = cohort(spark, [(1, ts(1), ts(2)), (1, ts(1), ts(3)), (2, ts(1), ts(2))])
    ids = [r.prediction_id for r in cohorts.assign_row_id(c).collect()]
    again = [r.prediction_id for r in cohorts.assign_row_id(cohorts.Cohort(c.df.repartition(3).sort("person_id",
                                                                                                  "discharge_date"))).collect()]
    assert len(set(ids)) == 3 and sorted(ids) == sorted(again)


hourly_lists = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 24 * 6), st.integers(1, 40)),
                        min_size=1, max_size=40)


def _hours(spark, rows):
    return frame(spark, "visit_occurrence", [visit(i, p, ts(0) + timedelta(hours=s), ts(0) + timedelta(hours=s + d))
                                             for i, (p, s, d) in enumerate(rows)])


@pytest.mark.parametrize("unit", ["day", "month"])
@settings(max_examples=20, deadline=None)
@given(rows=hourly_lists)
def test_merge_within_and_across_days_matches_brute_force(spark, unit, rows):
    merged = merge_intervals(_hours(spark, rows), ["person_id"], "visit_start_datetime", "visit_end_datetime",
                             unit=unit)
    got = sorted((r.person_id, int((r.visit_start_datetime - ts(0)).total_seconds() // 3600),
                  int((r.visit_end_datetime - ts(0)).total_seconds() // 3600)) for r in merged.collect())
    want = sorted((p, s, e) for p in {r[0] for r in rows}
                  for s, e in _brute_force([(s, s + d) for q, s, d in rows if q == p]))
    assert got == want


@settings(max_examples=20, deadline=None)
@given(rows=hourly_lists)
def test_next_start_matches_brute_force(spark, rows):
    keys = sorted({(p, s, s + d) for p, s, d in rows})
    df = _hours(spark, [(p, s, e - s) for p, s, e in keys]).select("person_id", "visit_start_datetime",
                                                                 "visit_end_datetime")
    got = {(r.person_id, r.visit_start_datetime, r.visit_end_datetime): r.next_start
           for r in next_start(df, "person_id", "visit_start_datetime", "visit_end_datetime").collect()}
    for i, (p, s, e) in enumerate(keys):
        later = [k for k in keys[i + 1:] if k[0] == p]
        want = ts(0) + timedelta(hours=later[0][1]) if later else None
        assert got[(p, ts(0) + timedelta(hours=s), ts(0) + timedelta(hours=e))] == want
