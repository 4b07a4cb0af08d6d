"""Labelers on hand-made windows: boundaries, ties, NULL paths and assembly rules.

All patients and results are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cohortforge.plans import demographics, diagnoses, labeling, labs, operational
from cohortforge.plans.flowsheets import extract_flowsheets
from tables import cohort, source, ts, vocabulary

POTASSIUM = 40653595
PLATELETS = 37037425
CREATININE = 37029387
WBC, NEUT, BANDS_PCT = 3000905, 37045722, 3035839
VOCAB = vocabulary([(POTASSIUM, "Potassium", None), (POTASSIUM + 1, "Potassium child", None),
                    (POTASSIUM + 2, "Potassium retired child", "D"), (4144235, "Glucose", None),
                    (40653762, "Sodium", None), (37072252, "Hemoglobin", None), (PLATELETS, "Platelets", None),
                    (CREATININE, "Creatinine", None), (NEUT, "Neutrophils", None), (WBC, "Leukocytes", None),
                    (434610, "Hyperkalemia", None), (434611, "Hyperkalemia child", None),
                    (8532, "FEMALE", None), (8507, "MALE", None)],
                   [(POTASSIUM, POTASSIUM + 1), (POTASSIUM, POTASSIUM + 2), (434610, 434611)])
WINDOW = (1, ts(1), ts(10))


def lab(i, t, value, concept=POTASSIUM, unit=8753, low=None, high=None, person=1):
    return dict(measurement_id=i, person_id=person, measurement_concept_id=concept, measurement_datetime=t,
                value_as_number=value, unit_concept_id=unit, range_low=low, range_high=high)


def run_lab(spark, labeler_id, rows, windows=(WINDOW,), persons=None, **extra):
    src = source(spark, measurement=rows, person=persons or [dict(person_id=1)], **VOCAB, **extra)
    return labs.lab_label(cohort(spark, list(windows)), src, labeler_id).collect()


def test_tiers_take_first_crossing_each(spark):
    r = run_lab(spark, "hyperkalemia_lab", [lab(1, ts(2), 5.6), lab(2, ts(3), 7.1), lab(3, ts(4), 6.2)])[0]
    assert r.hyperkalemia_lab_mild_measurement == 5.6 and r.hyperkalemia_lab_mild_measurement_datetime == ts(2)
    assert r.hyperkalemia_lab_moderate_measurement == 7.1 and r.hyperkalemia_lab_severe_measurement == 7.1
    assert r.hyperkalemia_lab_max_potassium == 7.1


def test_tie_at_one_time_takes_most_extreme(spark):
    r = run_lab(spark, "hyperkalemia_lab", [lab(1, ts(2), 5.8), lab(2, ts(2), 6.4)])[0]
    assert r.hyperkalemia_lab_mild_measurement == 6.4


def test_abnormal_uses_row_limit_and_null_never_counts(spark):
    r = run_lab(spark, "hyperkalemia_lab", [lab(1, ts(2), 5.2, high=5.1)])[0]
    assert (r.hyperkalemia_lab_abnormal_label, r.hyperkalemia_lab_abnormal_threshold) == (1, 5.1)
    assert r.hyperkalemia_lab_mild_label == 0
    r = run_lab(spark, "hyperkalemia_lab", [lab(1, ts(2), 5.2)])[0]
    assert r.hyperkalemia_lab_abnormal_label == 0 and r.hyperkalemia_lab_abnormal_threshold is None


def test_window_ends_are_inclusive(spark):
    rows = [lab(1, ts(1), 6.5), lab(2, ts(10), 7.5), lab(3, ts(10, micro=1), 9.0)]
    r = run_lab(spark, "hyperkalemia_lab", rows)[0]
    assert r.hyperkalemia_lab_max_potassium == 7.5 and r.hyperkalemia_lab_mild_measurement_datetime == ts(1)


def test_descendants_and_units(spark):
    rows = [lab(1, ts(2), 4.0, concept=POTASSIUM + 1), lab(2, ts(3), 99.0, concept=POTASSIUM + 2),
            lab(3, ts(4), 108.0, unit=8840), lab(4, ts(5), 50.0, unit=0), lab(5, ts(6), float("nan")),
            lab(6, ts(6), None)]
    r = run_lab(spark, "hyperkalemia_lab", rows)[0]
    assert r.hyperkalemia_lab_max_potassium == 6.0  # 108 mg/dL / 18; retired child, unit 0, NaN dropped


@pytest.mark.parametrize("labeler,concept,unit,value,mild", [
    ("hyperkalemia_lab", POTASSIUM, 8753, 5.5, 0), ("hypoglycemia_lab", 4144235, 8753, 3.9, 1),
    ("hyponatremia_lab", 40653762, 8753, 135.0, 1), ("anemia_lab", 37072252, 8713, 12.0, 0),
    ("thrombocytopenia_lab", PLATELETS, 8848, 150.0, 0)])
def test_exact_threshold_values(spark, labeler, concept, unit, value, mild):
    r = run_lab(spark, labeler, [lab(1, ts(2), value, concept=concept, unit=unit)])[0]
    assert r[f"{labeler}_mild_label"] == mild


def test_never_measured_is_zero_with_nulls(spark):
    for labeler in labs.LAB_BY_ID:
        r = run_lab(spark, labeler, [])[0].asDict()
        labels = [k for k in r if k.endswith("_label")]
        assert all(r[k] == 0 for k in labels)
        assert all(v is None for k, v in r.items() if k not in labels and k.startswith(labeler))


def test_aki_stages_against_lookback_baseline(spark):
    rows = [lab(1, ts(1) - dt.timedelta(days=30), 100.0, concept=CREATININE, unit=8749),
            lab(2, ts(2), 127.0, concept=CREATININE, unit=8749), lab(3, ts(3), 200.0, concept=CREATININE, unit=8749),
            lab(4, ts(4), 300.0, concept=CREATININE, unit=8749)]
    r = run_lab(spark, "aki_lab", rows)[0]
    assert (r.aki_lab_aki1_measurement, r.aki_lab_aki2_measurement, r.aki_lab_aki3_measurement) == (127.0, 200.0, 300.0)
    assert r.aki_lab_max_creatinine == 300.0


def test_aki_lookback_is_half_open(spark):
    c = cohort(spark, [(1, ts(100), ts(101))])
    rows = [lab(1, ts(100) - dt.timedelta(days=90), 50.0, concept=CREATININE, unit=8749),
            lab(2, ts(100), 20.0, concept=CREATININE, unit=8749)]
    src = source(spark, measurement=rows, person=[dict(person_id=1)], **VOCAB)
    base = labs.creatinine_baseline(c, src, labs.measured_values(src, labs.AKI)).collect()[0]
    assert base.baseline_creatinine == 50.0


def test_aki_adult_without_gender_has_no_stages(spark):
    persons = [dict(person_id=1, birth_datetime=dt.datetime(1970, 1, 1))]
    r = run_lab(spark, "aki_lab", [lab(1, ts(2), 900.0, concept=CREATININE, unit=8749, high=100.0)], persons=persons)[0]
    assert (r.aki_lab_aki1_label, r.aki_lab_aki3_label, r.aki_lab_abnormal_label) == (0, 0, 1)


def test_aki_zero_baseline_keeps_difference_test(spark):
    rows = [lab(1, ts(1) - dt.timedelta(days=3), 0.0, concept=CREATININE, unit=8749),
            lab(2, ts(2), 30.0, concept=CREATININE, unit=8749)]
    r = run_lab(spark, "aki_lab", rows)[0]
    assert (r.aki_lab_aki1_label, r.aki_lab_aki2_label, r.aki_lab_aki3_label) == (1, 0, 0)


def test_neutrophil_count_from_percentages(spark):
    rows = [lab(1, ts(2), 2.0, concept=WBC, unit=8848), lab(2, ts(2), 50.0, concept=NEUT, unit=8554),
            lab(3, ts(2), 12.5, concept=BANDS_PCT, unit=8554)]
    r = run_lab(spark, "neutropenia_lab", rows)[0]
    assert r.neutropenia_lab_min_neutrophils == 1.25
    assert (r.neutropenia_lab_mild_label, r.neutropenia_lab_moderate_label) == (1, 0)


def test_white_cells_alone_label_without_minimum(spark):
    r = run_lab(spark, "neutropenia_lab", [lab(1, ts(2), 0.4, concept=WBC, unit=8848)])[0]
    assert r.neutropenia_lab_severe_label == 1 and r.neutropenia_lab_min_neutrophils is None


def test_neutropenia_abnormal_needs_value_below_cap(spark):
    r = run_lab(spark, "neutropenia_lab", [lab(1, ts(2), 1.7, concept=NEUT, unit=8848, low=2.0)])[0]
    assert r.neutropenia_lab_abnormal_label == 0


def test_age_groups_at_edges(spark):
    admit = ts(1)
    persons = [dict(person_id=1, birth_datetime=admit + dt.timedelta(days=1)),
               dict(person_id=2, birth_datetime=admit - dt.timedelta(days=6205)),
               dict(person_id=3, birth_datetime=admit - dt.timedelta(days=6206)), dict(person_id=4)]
    c = cohort(spark, [(p, admit, ts(2)) for p in range(1, 6)])
    rows = {r.person_id: r for r in demographics.age_labels(c, source(spark, person=persons)).collect()}
    assert rows[1].age_group == "unknown" and rows[1].pediatric_age_group == "unknown"
    assert rows[2].age_group == "[0,18)" and rows[3].age_group == "[18,30)"
    assert rows[4].age_days is None and rows[5].age_group == "unknown"


def test_sex_and_race_names(spark):
    persons = [dict(person_id=1, gender_concept_id=8532, race_concept_id=999), dict(person_id=2)]
    c = cohort(spark, [(1, ts(1), ts(2)), (2, ts(1), ts(2))])
    rows = {r.person_id: r for r in demographics.name_labels(c, source(spark, person=persons, **VOCAB)).collect()}
    assert (rows[1].sex, rows[1].race, rows[2].sex) == ("FEMALE", None, None)


def test_mortality_dates(spark):
    deaths = [dict(person_id=1, death_date=dt.date(2022, 1, 10)), dict(person_id=2, death_date=dt.date(2022, 1, 11)),
              dict(person_id=3, death_date=dt.date(2021, 1, 1)), dict(person_id=3, death_date=dt.date(2022, 1, 5))]
    c = cohort(spark, [(p, ts(1), ts(10, 8)) for p in (1, 2, 3, 4)])
    rows = {r.person_id: r for r in operational.mortality_label(c, source(spark, death=deaths)).collect()}
    assert (rows[1].mortality_label, rows[2].mortality_label) == (1, 0)
    assert rows[2].death_date == dt.date(2022, 1, 11)
    assert (rows[3].mortality_label, rows[3].death_date) == (1, dt.date(2022, 1, 5))
    assert (rows[4].mortality_label, rows[4].death_date) == (0, None)


def test_mortality_many_windows_and_repeated_deaths(spark):
    d = dt.date
    deaths = [dict(person_id=5, death_date=x) for x in
              (d(2022, 1, 3), d(2022, 1, 3), d(2022, 1, 20), d(2022, 1, 20), d(2021, 12, 1), None)]
    windows = [(5, ts(3, 23), ts(5)), (5, ts(10), ts(20, 0, 1)), (5, ts(21), ts(25)), (5, ts(6), None)]
    c = cohort(spark, windows)
    rows = {r.admit_date: r for r in operational.mortality_label(c, source(spark, death=deaths)).collect()}
    assert len(rows) == 4
    assert (rows[ts(3, 23)].mortality_label, rows[ts(3, 23)].death_date) == (1, d(2022, 1, 3))
    assert (rows[ts(10)].mortality_label, rows[ts(10)].death_date) == (1, d(2022, 1, 20))
    assert (rows[ts(21)].mortality_label, rows[ts(21)].death_date) == (0, d(2021, 12, 1))
    assert (rows[ts(6)].mortality_label, rows[ts(6)].death_date) == (0, d(2021, 12, 1))


def test_length_of_stay_counts_dates(spark):
    c = cohort(spark, [(1, ts(1, 23, 59), ts(8, 0, 1)), (2, ts(1), None)])
    rows = {r.person_id: r for r in operational.los_label(c).collect()}
    assert (rows[1].los_days, rows[1].los_7_label) == (7, 1)
    assert (rows[2].los_days, rows[2].los_7_label) == (None, None)


def test_icu_tied_starts_give_one_row(spark):
    ward = "PICU|PICU|Pediatric Intensive Care|"
    details = [dict(visit_detail_id=i, person_id=1, visit_detail_start_datetime=ts(3), visit_detail_source_value=ward)
               for i in (1, 2)]
    details.append(dict(visit_detail_id=3, person_id=1, visit_detail_start_datetime=ts(2),
                        visit_detail_source_value=ward.lower()))
    rows = operational.icu_admission_label(cohort(spark, [WINDOW]), source(spark, visit_detail=details)).collect()
    assert len(rows) == 1 and (rows[0].icu_admission_label, rows[0].icu_start_datetime) == (1, ts(3))


def test_readmission_gaps(spark):
    c = cohort(spark, [(1, ts(1), ts(2)), (1, ts(2, 5), ts(3)), (1, ts(33), ts(34)), (1, ts(65), ts(66))])
    rows = sorted(operational.readmission_label(c).collect(), key=lambda r: r.admit_date)
    assert [(r.readmission_30_label, r.readmission_window) for r in rows] == [(1, 0), (1, 30), (0, 31), (0, None)]


def test_diagnosis_sets_and_repeats(spark):
    conditions = [dict(condition_occurrence_id=1, person_id=1, condition_concept_id=434611,
                       condition_start_datetime=ts(4)),
                  dict(condition_occurrence_id=2, person_id=1, condition_concept_id=434611,
                       condition_start_datetime=ts(4)),
                  dict(condition_occurrence_id=3, person_id=1, condition_concept_id=434610,
                       condition_start_datetime=None)]
    src = source(spark, condition_occurrence=conditions, **VOCAB)
    rows = diagnoses.diagnosis_labels(cohort(spark, [WINDOW]), src).collect()
    assert len(rows) == 1
    assert (rows[0].hyperkalemia_dx_label, rows[0].hyperkalemia_dx_start_datetime) == (1, ts(4))
    assert rows[0].aki_dx_label == 0


def _obs(i, concept, vas=None, osv=None, number=None, unit=None, source_concept=None):
    return dict(observation_id=i, person_id=1, observation_concept_id=concept, observation_datetime=ts(2),
                value_as_string=vas, observation_source_value=osv, value_as_number=number,
                unit_source_value=unit, observation_source_concept_id=source_concept)


FS = 2000006253
SRC = '{"values": [{"source": "ip_flt_data.display_name", "value": "Bedside Labs"}]}'


def test_flowsheet_json_rules(spark):
    obs = [
        _obs(1, FS, '{"values": [{"source": "ip_flwsht_meas.meas_value", "value": "6.2"}, '
                    '{"source": "ip_flo_gp_data.disp_name", "value": "Potassium"}]}', SRC),
        _obs(2, FS, '{"values": [{"source": "ip_flwsht_meas.meas_value", "value": "1"}, '
                    '{"source": "ip_flwsht_meas.meas_value", "value": "2"}]}', SRC),
        _obs(3, FS, '{"values": [{"source": "ip_flwsht_meas.meas_val', SRC),  # truncated on purpose
        _obs(4, 99, None, "Weight", 12345678.0, "kg", POTASSIUM),
        _obs(5, None, None, "Note", 1.5, None, None),
    ]
    src = source(spark, observation=obs, **VOCAB)
    rows = sorted(extract_flowsheets(src.table("observation"), src.table("concept")).collect(),
                  key=lambda r: (r.observation_id, r.meas_value or ""))
    assert (rows[0].meas_value, rows[0].display_name, rows[0].units, rows[0].source_display_name) == \
        ("6.2", "Potassium", None, "Bedside Labs")
    assert [r.meas_value for r in rows[1:3]] == ["1", "2"]
    assert (rows[3].meas_value, rows[3].display_name) == (None, None)
    assert (rows[4].meas_value, rows[4].display_name, rows[4].units) == ("12345678", "Potassium", "kg")
    assert (rows[5].meas_value, rows[5].source_display_name) == (None, "Note")


def test_flowsheet_values_join_potassium_labels(spark):
    def fs_row(i, value, day):
        vas = ('{"values": [{"source": "ip_flwsht_meas.meas_value", "value": "%s"}, {"source": '
               '"ip_flo_gp_data.disp_name", "value": "POTASSIUM"}, {"source": "ip_flo_gp_data.units", '
               '"value": "mmol/L"}]}' % value)
        return dict(_obs(i, FS, vas, SRC), observation_datetime=ts(day))
    obs = [fs_row(1, "<5", 2), fs_row(2, "5d", 3), fs_row(3, "6.2", 4)]
    src = source(spark, observation=obs, measurement=[], person=[dict(person_id=1)], **VOCAB)
    fs = extract_flowsheets(src.table("observation"), src.table("concept"))
    r = labs.lab_label(cohort(spark, [WINDOW]), src, "hyperkalemia_lab", fs).collect()[0]
    assert (r.hyperkalemia_lab_max_potassium, r.hyperkalemia_lab_moderate_label) == (6.2, 1)
    assert r.hyperkalemia_lab_abnormal_label == 0


def test_label_table_width_and_extra_columns(spark):
    src = source(spark, person=[dict(person_id=1)], **VOCAB)
    c = cohort(spark, [WINDOW])
    assert len(labeling.label_cohort(c, src).columns) == 126
    extra = c.df.withColumn("ward", c.df.person_id.cast("string"))
    table = labeling.label_cohort(type(c)(extra), src)
    assert len(table.columns) == 127 and table.columns.count("ward") == 1 and table.count() == 1


def test_label_subset_rules(spark):
    src = source(spark, person=[dict(person_id=1)], **VOCAB)
    c = cohort(spark, [WINDOW])
    assert labeling.label_cohort(c, src, []).columns == c.df.columns
    with pytest.raises(ValueError):
        labeling.label_cohort(c, src, ["no_such_labeler"])
    got = labeling.label_cohort(c, src, ["los_7", "mortality", "los_7"], exclude_labeler_ids=["x"])
    assert got.columns[3:] == ["los_days", "los_7_label", "mortality_label", "death_date"]


def test_custom_labeler_repeating_a_key_fails(spark):
    src = source(spark, person=[dict(person_id=1)], **VOCAB)
    c = cohort(spark, [WINDOW])

    def doubled(cohort_, source_):
        return cohort_.keys().unionByName(cohort_.keys()).withColumn("x_label", cohort_.keys().person_id * 0)

    lab_ = labeling.custom_labeler("x", "repeats keys", doubled, ["x_label"])
    with pytest.raises(ValueError):
        labeling.label_cohort(c, src, ["x"], extra=[lab_]).collect()
