"""Ready-made jobs over a folder of OMOP tables.

Each job takes a session and the folder holding ``<table>.parquet`` files and
returns a DataFrame; the jobs that store results write them to the
``cohort_results`` namespace. They are the library's entry points for
scheduled runs, and show how the operators compose.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.operators import concepts as concept_ops
from cohortforge.operators import onsets, windows
from cohortforge.operators.intervals import merge_intervals
from cohortforge.plans import (audits, cohorts, conflicts, daily, demographics, diagnoses, flowsheets, history,
                               labeling, labs, operational, reports)
from cohortforge.session import ensure_checkpoint_location, reuse
from cohortforge.sources import catalog, sinks, stacking

RESULTS = "cohort_results"
# Example restriction used by the restricted-visit and minimum-stay jobs.
EMERGENCY_THEN_INPATIENT = "visit_concept_id = 262"
INPATIENT_ONLY = "visit_concept_id = 9201"


def _source(spark: SparkSession, source_dir: str) -> catalog.Source:
    return catalog.Source(spark, root=source_dir)


def _tag(source_dir: str) -> str:
    """A short fingerprint of the source folder, so results of two sources never mix."""
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]


def _eligible(source: catalog.Source) -> DataFrame:
    return cohorts.eligible_visits(source.table("visit_occurrence"), source.table("person"))


def _admissions(source: catalog.Source) -> cohorts.Cohort:
    return cohorts.Cohort(cohorts.admission_cohort(source))


# Cohorts ---------------------------------------------------------------------

def eligible_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inpatient visits that can form admissions."""
    return _eligible(_source(spark, source_dir))


def min_stay_filter(spark: SparkSession, source_dir: str, hours: int = 24) -> DataFrame:
    """Eligible visits longer than ``hours`` calendar hours."""
    return cohorts.min_stay_filter(_eligible(_source(spark, source_dir)), hours)


def restrict_visits(spark: SparkSession, source_dir: str, where: str = EMERGENCY_THEN_INPATIENT,
                    limit: int = 1000) -> DataFrame:
    """Eligible visits meeting ``where``, capped at the first ``limit`` in key order."""
    return cohorts.restrict_visits(_eligible(_source(spark, source_dir)), where, limit)


def merge_visit_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eligible visits merged per person into maximal disjoint intervals."""
    return merge_intervals(_eligible(_source(spark, source_dir)), ["person_id"], "visit_start_datetime",
                           "visit_end_datetime")


def admission_cohort_min_stay(spark: SparkSession, source_dir: str, hours: int = 24,
                              where: str = INPATIENT_ONLY) -> DataFrame:
    """Admissions from inpatient visits over ``hours`` hours, stored as the cohort table."""
    df = cohorts.admission_cohort(_source(spark, source_dir), min_stay_hour=hours, where=where)
    sinks.ensure_namespace(spark, RESULTS)
    return sinks.replace_table(df, f"{RESULTS}.admission_cohort_min_stay_{_tag(source_dir)}")


def build_admission_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """The admission cohort, stored as a table that replaces any earlier one."""
    sinks.ensure_namespace(spark, RESULTS)
    return sinks.replace_table(cohorts.admission_cohort(_source(spark, source_dir)),
                               f"{RESULTS}.admission_cohort_{_tag(source_dir)}")


def sample_one_admission_per_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """One admission per person, chosen by key hash, stored as a second cohort table."""
    stored = build_admission_cohort(spark, source_dir)
    sample = cohorts.sample_one_per_person(cohorts.Cohort(stored))
    return sinks.replace_table(sample, f"{RESULTS}.admission_sample_{_tag(source_dir)}")


def exclude_deaths_before_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    """The admissions of patients not recorded as dead before one of them, stored as a table for mortality studies."""
    s = _source(spark, source_dir)
    sinks.ensure_namespace(spark, RESULTS)
    cohort = cohorts.Cohort(reuse(cohorts.admission_cohort(s)))
    return sinks.replace_table(cohorts.without_earlier_deaths(cohort, s.table("death")),
                               f"{RESULTS}.admissions_without_earlier_deaths_{_tag(source_dir)}")


def first_day_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 24 hours of each admission as a cohort window."""
    return cohorts.first_day_cohort(cohorts.admission_cohort(_source(spark, source_dir))).df


def cohort_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated (person, start, end) keys of ``visit_occurrence`` offered as a cohort."""
    visits = _source(spark, source_dir).table("visit_occurrence")
    return cohorts.cohort_key_violations(visits, "visit_start_datetime", "visit_end_datetime")


def assign_prediction_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions with a repeatable ``prediction_id``."""
    return cohorts.assign_row_id(_admissions(_source(spark, source_dir)))


# Shared operators -------------------------------------------------------------

def expand_concept_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """The potassium concept set: present seeds plus valid descendants."""
    s = _source(spark, source_dir)
    return concept_ops.expand_concepts(s.table("concept"), s.table("concept_ancestor"), labs.HYPERKALEMIA.seeds)


def _hyperkalemia_conditions(s: catalog.Source) -> DataFrame:
    return s.table("condition_occurrence").where(
        F.col("condition_concept_id") == F.lit(diagnoses.DIAGNOSIS_BY_ID["hyperkalemia_dx"].seeds[0]))


def events_in_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every diagnosis of each admission's person that starts inside the admission."""
    s = _source(spark, source_dir)
    cohort = _admissions(s)
    events = s.table("condition_occurrence").select("person_id", "condition_occurrence_id", "condition_concept_id",
                                                    "condition_start_datetime")
    return windows.events_in_window(cohort.df, events, "condition_start_datetime", cohort.spec)


def first_event_in_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first hyperkalemia diagnosis (concept 434610 itself) in each admission."""
    s = _source(spark, source_dir)
    cohort = _admissions(s)
    return windows.first_event(cohort.df, _hyperkalemia_conditions(s), "condition_start_datetime", cohort.spec)


def normalize_lab_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Potassium results in mmol/L with converted reference limits."""
    return labs.measured_values(_source(spark, source_dir), labs.HYPERKALEMIA)


def window_lab_extreme(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lowest sodium of each admission."""
    s = _source(spark, source_dir)
    cohort = _admissions(s)
    return windows.window_extreme(cohort.df, labs.measured_values(s, labs.HYPONATREMIA), "min", "min_sodium",
                                  cohort.spec)


def threshold_onset(spark: SparkSession, source_dir: str) -> DataFrame:
    """First potassium crossings of the mild, moderate and severe tiers in each admission."""
    s = _source(spark, source_dir)
    cohort = _admissions(s)
    return onsets.threshold_onset(cohort.df, labs.measured_values(s, labs.HYPERKALEMIA), labs.HYPERKALEMIA.tiers,
                                  "max", cohort.spec)


def abnormal_onset(spark: SparkSession, source_dir: str) -> DataFrame:
    """First platelet count below its own reference limit in each admission."""
    s = _source(spark, source_dir)
    cohort = _admissions(s)
    return onsets.abnormal_onset(cohort.df, labs.measured_values(s, labs.THROMBOCYTOPENIA), "low", cohort.spec)


def creatinine_lookback_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lowest creatinine in the 90 days before each admission."""
    s = _source(spark, source_dir)
    cohort = _admissions(s)
    return windows.lookback_minimum(cohort.df, labs.measured_values(s, labs.AKI), labs.LOOKBACK_DAYS,
                                    "baseline_creatinine", cohort.spec)


def creatinine_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creatinine baseline of each admission: lookback minimum or age and sex norm."""
    s = _source(spark, source_dir)
    return labs.creatinine_baseline(_admissions(s), s, labs.measured_values(s, labs.AKI))


def neutrophil_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Absolute neutrophil counts aligned by person and time."""
    return labs.neutrophil_values(_source(spark, source_dir))


# Labelers --------------------------------------------------------------------

def _lab(spark: SparkSession, source_dir: str, labeler_id: str, with_flowsheets: bool = False) -> DataFrame:
    s = _source(spark, source_dir)
    fs = flowsheets.extract_flowsheets(s.table("observation"), s.table("concept")) if with_flowsheets else None
    return labs.lab_label(_admissions(s), s, labeler_id, fs)


def hyperkalemia_lab(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lab(spark, source_dir, "hyperkalemia_lab")


def hypoglycemia_lab(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lab(spark, source_dir, "hypoglycemia_lab")


def hyponatremia_lab(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lab(spark, source_dir, "hyponatremia_lab")


def anemia_lab(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lab(spark, source_dir, "anemia_lab")


def thrombocytopenia_lab(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lab(spark, source_dir, "thrombocytopenia_lab")


def aki_lab(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lab(spark, source_dir, "aki_lab")


def neutropenia_lab(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lab(spark, source_dir, "neutropenia_lab")


def hyperkalemia_lab_with_flowsheets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Potassium labels with flowsheet potassium results added."""
    return _lab(spark, source_dir, "hyperkalemia_lab", with_flowsheets=True)


def aki_lab_with_flowsheets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kidney injury labels with flowsheet creatinine added, baseline included."""
    return _lab(spark, source_dir, "aki_lab", with_flowsheets=True)


def daily_onset_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The days at risk of each admission and lab outcome, up to the first mild result."""
    s = _source(spark, source_dir)
    return daily.daily_lab_onsets(cohorts.Cohort(reuse(cohorts.admission_cohort(s))), s)


def daily_lab_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest lab values known at the start of each day of each admission."""
    s = _source(spark, source_dir)
    return daily.daily_lab_state(cohorts.Cohort(reuse(cohorts.admission_cohort(s))), s)


def _dx(spark: SparkSession, source_dir: str, ids: list[str]) -> DataFrame:
    s = _source(spark, source_dir)
    return diagnoses.diagnosis_labels(_admissions(s), s, [diagnoses.DIAGNOSIS_BY_ID[i] for i in ids])


def hypoglycemia_dx(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dx(spark, source_dir, ["hypoglycemia_dx"])


def aki_dx(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dx(spark, source_dir, ["aki_dx"])


def anemia_dx(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dx(spark, source_dir, ["anemia_dx"])


def hyperkalemia_dx(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dx(spark, source_dir, ["hyperkalemia_dx"])


def hyponatremia_dx(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dx(spark, source_dir, ["hyponatremia_dx"])


def thrombocytopenia_dx(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dx(spark, source_dir, ["thrombocytopenia_dx"])


def neutropenia_dx(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dx(spark, source_dir, ["neutropenia_dx"])


def all_diagnosis_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven diagnosis labels from one scan of ``condition_occurrence``."""
    return _dx(spark, source_dir, [s.labeler_id for s in diagnoses.DIAGNOSIS_SPECS])


# Example user concept set: two sepsis condition concepts.
SEPSIS_SEEDS = (2300000100, 2300000200)


def diagnosis_label_custom(spark: SparkSession, source_dir: str) -> DataFrame:
    """A diagnosis labeler from a user concept set (sepsis)."""
    s = _source(spark, source_dir)
    return diagnoses.diagnosis_label(_admissions(s), s, "sepsis_dx", SEPSIS_SEEDS)


def age_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _source(spark, source_dir)
    return demographics.age_labels(_admissions(s), s)


def sex_label(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _source(spark, source_dir)
    return demographics.sex_label(_admissions(s), s)


def race_label(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _source(spark, source_dir)
    return demographics.race_label(_admissions(s), s)


def mortality_label(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _source(spark, source_dir)
    return operational.mortality_label(_admissions(s), s)


def los_7_label(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _source(spark, source_dir)
    return operational.los_label(_admissions(s), s)


def icu_admission_label(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _source(spark, source_dir)
    return operational.icu_admission_label(_admissions(s), s)


def readmission_30_label(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _source(spark, source_dir)
    return operational.readmission_label(_admissions(s), s)


def readmission_before_sampling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readmission on the full cohort, then one admission per person with its label."""
    s = _source(spark, source_dir)
    cohort = _admissions(s)
    labeled = operational.readmission_label(cohort, s)
    return cohorts.sample_one_per_person(cohorts.Cohort(labeled))


def _died_ever(cohort: cohorts.Cohort, source: catalog.Source) -> DataFrame:
    """Example user labeler: 1 if the person has any death row."""
    dead = source.table("death").select("person_id").distinct().withColumn("_dead", F.lit(1))
    return (cohort.keys().join(dead, "person_id", "left")
            .select(*cohort.key, F.coalesce(F.col("_dead"), F.lit(0)).cast("long").alias("died_ever_label")))


DIED_EVER = labeling.custom_labeler("died_ever", "1 if the person has any death record", _died_ever,
                                    ["died_ever_label"])


def custom_labeler_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length of stay labels with a user labeler joined beside them."""
    s = _source(spark, source_dir)
    return labeling.label_cohort(_admissions(s), s, ["los_7", "died_ever"], extra=[DIED_EVER])


def create_label_subset(spark: SparkSession, source_dir: str) -> DataFrame:
    """A chosen subset of labelers, exclusions first."""
    s = _source(spark, source_dir)
    return labeling.label_cohort(_admissions(s), s, ["los_7", "mortality", "los_7", "sex"],
                                 exclude_labeler_ids=["sex", "no_such_labeler"])


def list_labelers(spark: SparkSession, source_dir: str) -> DataFrame:
    return labeling.list_labelers(spark, _source(spark, source_dir))


def create_label_table(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """The admission cohort with all 20 default labelers (126 columns), stored as ``table`` for the reports."""
    s = _source(spark, source_dir)
    cohort = cohorts.Cohort(reuse(cohorts.admission_cohort(s)))
    sinks.ensure_namespace(spark, RESULTS)
    return sinks.replace_table(labeling.label_cohort(cohort, s), table or f"{RESULTS}.labels_{_tag(source_dir)}")


def _labels(spark: SparkSession, source_dir: str, table: str | None, needed: list[str]) -> DataFrame:
    """The stored label table, by default the one of :func:`create_label_table`.

    Without a stored table the labelers with a column in ``needed`` are run for
    the report alone, and nothing is stored.
    """
    name = table or f"{RESULTS}.labels_{_tag(source_dir)}"
    if table or spark.catalog.tableExists(name):
        return spark.table(name)
    s = _source(spark, source_dir)
    labelers = [lab.labeler_id for lab in labeling.DEFAULT_LABELERS if set(lab.columns) & set(needed)]
    return labeling.label_cohort(cohorts.Cohort(reuse(cohorts.admission_cohort(s))), s, labelers)


def create_label_table_with_flowsheets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The label table with flowsheet lab results added to the six lab labelers that can use them.

    Sites that chart some labs only in flowsheets need this. The extract is
    the stored one (made once per source and reused). The neutrophil count
    takes no flowsheet rows.
    """
    s = _source(spark, source_dir)
    extract = extract_flowsheet_table(spark, source_dir)
    cohort = cohorts.Cohort(reuse(cohorts.admission_cohort(s)))
    return labeling.label_cohort(cohort, s, flowsheets=extract)


def outcome_prevalence_report(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Positive rows of every label column."""
    labeled = _labels(spark, source_dir, table, reports.label_columns(labeling.DEFAULT_COLUMNS))
    return reports.outcome_prevalence(labeled)


def _extremes(spark: SparkSession, source_dir: str, table: str | None) -> DataFrame:
    return _labels(spark, source_dir, table, reports.extreme_columns(labeling.DEFAULT_COLUMNS))


def lab_distribution_report(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Coverage and exact percentiles of every lab extreme."""
    return reports.lab_distribution(_extremes(spark, source_dir, table))


def lab_distribution_approx(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Coverage and approximate percentiles of every lab extreme, for very large tables."""
    return reports.lab_distribution(_extremes(spark, source_dir, table), exact=False)


def dx_lab_agreement_report(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """How far diagnosis codes agree with lab results, by outcome and severity."""
    compared = [c for c in labeling.DEFAULT_COLUMNS if c.endswith("_label") and ("_lab_" in c or "_dx_" in c)]
    return reports.dx_lab_agreement(_labels(spark, source_dir, table, compared))


def cohort_attrition_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits and patients left after each selection step, from raw visits to one admission per patient."""
    s = _source(spark, source_dir)
    return reports.cohort_attrition(s.table("visit_occurrence"), s.table("person"), cohorts.admission_cohort(s))


def lab_unit_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """In which concepts and units lab results arrive, and which the labelers drop."""
    return audits.lab_unit_audit(_source(spark, source_dir))


def source_conflict_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clinical rows that contradict the patient's record, counted per table.

    The rows themselves are stored for review, one table
    ``conflicting_<table>_...`` for each source table.
    """
    s = _source(spark, source_dir)
    sinks.ensure_namespace(spark, RESULTS)
    found = {table: sinks.replace_table(conflicts.conflicting_rows(s, table),
                                        f"{RESULTS}.conflicting_{table}_{_tag(source_dir)}")
             for table in conflicts.CHECKED_TABLES}
    return conflicts.conflict_report(s, found)


def admission_history_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each clinical concept was recorded for the patient before each admission."""
    s = _source(spark, source_dir)
    return history.history_features(cohorts.Cohort(reuse(cohorts.admission_cohort(s))), s)


def flowsheet_gain_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lab results flowsheets hold, and how many labels they change."""
    s = _source(spark, source_dir)
    return audits.flowsheet_gain(cohorts.Cohort(reuse(cohorts.admission_cohort(s))), s, _extract(s))


# Flowsheets ------------------------------------------------------------------

def _extract(s: catalog.Source) -> DataFrame:
    return flowsheets.extract_flowsheets(s.table("observation"), s.table("concept"))


def extract_flowsheet_table(spark: SparkSession, source_dir: str, table: str | None = None,
                            overwrite: bool = False) -> DataFrame:
    """The flowsheet extract, stored once per source and reused until ``overwrite`` asks for a new one."""
    s = _source(spark, source_dir)
    sinks.ensure_namespace(spark, RESULTS)
    name = table or f"{RESULTS}.flowsheet_extract_{_tag(source_dir)}"
    if overwrite:
        return sinks.replace_table(_extract(s), name)
    return sinks.create_table_if_absent(spark, name, lambda: _extract(s))


def flowsheet_lab_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Potassium results found in the flowsheet extract."""
    return flowsheets.flowsheet_lab_values(_extract(_source(spark, source_dir)), labs.HYPERKALEMIA.flowsheet)


# Sources and sinks -----------------------------------------------------------

def scan_source_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.scan_table(_source(spark, source_dir), "measurement")


def read_source_file(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.read_file(spark, f"{source_dir.rstrip('/')}/measurement.parquet",
                             ["person_id", "measurement_datetime", "value_as_number"])


def validate_source_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schema check of the nine clinical tables; raises if one does not fit."""
    return _source(spark, source_dir).validate()


# Example user query: admissions, length of stay and deaths per person.
ADMISSIONS_PER_PERSON_SQL = """
SELECT a.person_id,
       COUNT(*) AS n_admissions,
       SUM(DATEDIFF(CAST(a.discharge_date AS DATE), CAST(a.admit_date AS DATE))) AS total_los_days,
       MAX(CASE WHEN d.person_id IS NOT NULL THEN 1 ELSE 0 END) AS has_death
FROM admissions a
LEFT JOIN (SELECT DISTINCT person_id FROM death) d ON a.person_id = d.person_id
GROUP BY a.person_id
"""


def run_sql_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """User SQL over the cohort and source tables registered by name."""
    s = _source(spark, source_dir)
    return catalog.run_sql(spark, ADMISSIONS_PER_PERSON_SQL,
                           {"admissions": cohorts.admission_cohort(s), "death": s.table("death")})


def replace_result_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the admission cohort under a result name, replacing what was there."""
    sinks.ensure_namespace(spark, RESULTS)
    return sinks.replace_table(cohorts.admission_cohort(_source(spark, source_dir)),
                               f"{RESULTS}.stored_cohort_{_tag(source_dir)}")


def create_table_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the flowsheet extract only if no table of that name exists yet."""
    return extract_flowsheet_table(spark, source_dir)


def export_admissions(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Export the admission cohort as Parquet files to ``path`` and read them back."""
    path = path or _scratch(spark, "admissions-export")
    sinks.export_parquet(cohorts.admission_cohort(_source(spark, source_dir)), path)
    return spark.read.parquet(path)


def union_tagged_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _source(spark, source_dir)
    return stacking.union_tagged({"visits": s.table("visit_occurrence"), "details": s.table("visit_detail")})


def _scratch(spark: SparkSession, what: str) -> str:
    return f"{ensure_checkpoint_location(spark)}/{what}-{uuid.uuid4().hex[:12]}"

# Streaming: calling a job again with the same folder adds only what arrived since ---


def _table_glob(source_dir: str, table: str) -> str:
    """A glob naming exactly ``<table>.parquet``; the file stream source wants a folder or a pattern."""
    return f"{source_dir.rstrip('/')}/{table}.parque[t]"


def stream_flowsheet_extract(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Flatten ``observation`` as a stream into ``folder`` (default: a new one) and read the result."""
    from cohortforge.streaming import jobs as streaming
    s = _source(spark, source_dir)
    folder = folder or _scratch(spark, "flowsheet-extract")
    out, chk = f"{folder}/rows", f"{folder}/checkpoint"
    stream = streaming.read_stream(spark, _table_glob(source_dir, "observation"), s.table("observation").schema)
    streaming.run_to_end(lambda: streaming.stream_flowsheet_extract(stream, s.table("concept"), out, chk))
    return spark.read.parquet(out)


def stream_lab_normalize(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Normalize potassium rows of ``measurement`` as a stream and read the appended result."""
    from cohortforge.streaming import jobs as streaming
    s = _source(spark, source_dir)
    folder = folder or _scratch(spark, "lab-normalize")
    out, chk = f"{folder}/rows", f"{folder}/checkpoint"
    stream = streaming.read_stream(spark, _table_glob(source_dir, "measurement"), s.table("measurement").schema)
    spec = labs.HYPERKALEMIA
    streaming.run_to_end(lambda: streaming.stream_lab_normalize(
        stream, s.table("concept"), s.table("concept_ancestor"), spec.seeds, spec.conversions, out, chk))
    return spark.read.parquet(out)


def stream_admission_merge(spark: SparkSession, source_dir: str, folder: str | None = None,
                           table: str | None = None) -> DataFrame:
    """Maintain the admission cohort from ``visit_occurrence`` as a stream and read the table it keeps current.

    ``table`` names that table; by default it is one for this source.
    """
    from cohortforge.streaming import jobs as streaming
    s = _source(spark, source_dir)
    folder = folder or _scratch(spark, "admissions")
    stream = streaming.read_stream(spark, _table_glob(source_dir, "visit_occurrence"),
                                   s.table("visit_occurrence").schema)
    sinks.ensure_namespace(spark, RESULTS)
    table = table or f"{RESULTS}.streamed_admissions_{_tag(source_dir)}"
    streaming.run_to_end(lambda: streaming.stream_admission_merge(stream, s.table("person"), folder, table))
    return spark.table(table)


# Own additions -----------------------------------------------------------------

def first_day_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 default labelers on the first 24 hours of each admission.

    What happens early in a stay is the usual target of early-warning models;
    the window is ``[admit_date, admit_date + 24 hours]`` even for shorter stays.
    """
    s = _source(spark, source_dir)
    first_day = cohorts.first_day_cohort(reuse(cohorts.admission_cohort(s)))
    return labeling.label_cohort(first_day, s)
