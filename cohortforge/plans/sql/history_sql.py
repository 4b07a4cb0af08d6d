"""Reference SQL for days at risk, daily lab values, earlier deaths, contradictory rows and what was recorded before an admission."""

from __future__ import annotations

from cohortforge.plans.sql.cohorts_sql import ADMISSIONS_CTE
from cohortforge.plans.sql.labels_sql import QUERIES as LABELS
from cohortforge.plans.sql.labels_sql import lab_values_cte

MILD_ONSETS = {"hyperkalemia_lab": "mild", "hypoglycemia_lab": "mild", "hyponatremia_lab": "mild", "anemia_lab": "mild",
               "thrombocytopenia_lab": "mild", "neutropenia_lab": "mild", "aki_lab": "aki1"}

DAILY_ONSETS_SQL = "WITH onsets AS (" + " UNION ALL ".join(f"""
    SELECT person_id, admit_date, discharge_date, '{labeler}' AS outcome,
           {labeler}_{tier}_measurement_datetime AS onset
    FROM ({LABELS[labeler]})""" for labeler, tier in MILD_ONSETS.items()) + """),
lengths AS (
    SELECT *, CAST(floor(epoch_us(COALESCE(onset, discharge_date) - admit_date) / 86400000000) AS BIGINT) AS last
    FROM onsets
)
SELECT person_id, admit_date, discharge_date, outcome, day, admit_date + to_hours(24 * day) AS day_start,
       CAST(CASE WHEN onset IS NOT NULL AND day = last THEN 1 ELSE 0 END AS BIGINT) AS onset_label
FROM (SELECT *, unnest(range(0, last + 1)) AS day FROM lengths)"""

DAILY_LABS = {"potassium": ("hyperkalemia_lab", "MAX"), "glucose": ("hypoglycemia_lab", "MIN"),
              "sodium": ("hyponatremia_lab", "MIN"), "hgb": ("anemia_lab", "MIN"),
              "platelet": ("thrombocytopenia_lab", "MIN"), "creatinine": ("aki_lab", "MAX"),
              "neutrophils": ("neutropenia_lab", "MIN")}

# One value per person and time, then for each day the last one before it.
DAILY_STATE_SQL = f"WITH {ADMISSIONS_CTE}, " + ", ".join(
    cte for labeler, _ in DAILY_LABS.values() for cte in lab_values_cte(labeler)) + """,
days AS (
    SELECT *, admit_date + to_hours(24 * day) AS day_start
    FROM (SELECT *, unnest(range(0, CAST(floor(epoch_us(discharge_date - admit_date) / 86400000000) AS BIGINT) + 1)) AS day
          FROM admissions)
)""" + "".join(f""",
{lab}_known AS (
    SELECT person_id, t, {side}(min_v) AS v FROM {labeler}_values WHERE min_v IS NOT NULL AND NOT isnan(min_v) GROUP BY ALL
)""" for lab, (labeler, side) in DAILY_LABS.items()) + """
SELECT d.person_id, d.admit_date, d.discharge_date, d.day, d.day_start, """ + ", ".join(
    f"{lab}_known.v AS {lab}, {lab}_known.t AS {lab}_datetime" for lab in DAILY_LABS) + " FROM days d " + " ".join(
    f"ASOF LEFT JOIN {lab}_known ON {lab}_known.person_id = d.person_id AND {lab}_known.t < d.day_start"
    for lab in DAILY_LABS)

WITHOUT_EARLIER_DEATHS_SQL = f"""WITH {ADMISSIONS_CTE}
SELECT * FROM admissions WHERE person_id NOT IN (
    SELECT d.person_id FROM death d JOIN admissions a ON a.person_id = d.person_id AND d.death_date < CAST(a.admit_date AS DATE))"""


def conflicts_of(table: str, start: str, end: str | None) -> str:
    """Counts of one table's conflicts, each condition looked up row by row."""
    backwards = f"COALESCE({end} < {start}, FALSE)" if end else "FALSE"
    return f"""
SELECT '{table}' AS table_name, COUNT(*) AS n_rows, COUNT(*) FILTER (unknown) AS n_unknown_person,
       COUNT(*) FILTER (early) AS n_before_birth, COUNT(*) FILTER (late) AS n_after_death,
       {"COUNT(*) FILTER (backwards)" if end else "CAST(NULL AS BIGINT)"} AS n_end_before_start,
       COUNT(*) FILTER (unknown OR early OR late OR backwards) AS n_conflicting
FROM (SELECT t.person_id IS NOT NULL AND t.person_id NOT IN (SELECT person_id FROM person) AS unknown,
             COALESCE(CAST({start} AS DATE) < (SELECT CAST(MIN(p.birth_datetime) AS DATE) FROM person p
                                               WHERE p.person_id = t.person_id), FALSE) AS early,
             COALESCE(CAST({start} AS DATE) > (SELECT MAX(d.death_date) FROM death d
                                               WHERE d.person_id = t.person_id), FALSE) AS late,
             {backwards} AS backwards
      FROM {table} t)"""


CONFLICTS_SQL = " UNION ALL ".join([
    conflicts_of("visit_occurrence", "visit_start_datetime", "visit_end_datetime"),
    conflicts_of("visit_detail", "visit_detail_start_datetime", "visit_detail_end_datetime"),
    conflicts_of("death", "t.death_date", None),
    conflicts_of("condition_occurrence", "condition_start_datetime", "condition_end_datetime"),
    conflicts_of("measurement", "measurement_datetime", None),
    conflicts_of("observation", "observation_datetime", None)])

HISTORY_SQL = f"""WITH {ADMISSIONS_CTE},
recorded AS (
    SELECT person_id, 'condition' AS domain, condition_concept_id AS concept_id, condition_start_datetime AS t
    FROM condition_occurrence
    UNION ALL
    SELECT person_id, 'measurement', measurement_concept_id, measurement_datetime
    FROM (SELECT DISTINCT measurement_id, person_id, measurement_concept_id, measurement_datetime FROM measurement)
    UNION ALL
    SELECT person_id, 'observation', observation_concept_id, observation_datetime FROM observation
),
counted AS (
    SELECT a.person_id, a.admit_date, a.discharge_date, r.domain, r.concept_id,
           COUNT(*) FILTER (r.t >= a.admit_date - INTERVAL 30 DAY) AS n_30d,
           COUNT(*) FILTER (r.t >= a.admit_date - INTERVAL 365 DAY) AS n_365d,
           COUNT(*) AS n_all, MAX(r.t) AS last_datetime
    FROM admissions a JOIN recorded r ON r.person_id = a.person_id AND r.t < a.admit_date
    WHERE r.concept_id IS NOT NULL
    GROUP BY ALL
)
SELECT c.person_id, c.admit_date, c.discharge_date, c.domain, c.concept_id, v.concept_name, c.n_30d, c.n_365d, c.n_all,
       c.last_datetime
FROM counted c LEFT JOIN concept v ON v.concept_id = c.concept_id"""

QUERIES = {
    "daily_onset_labels": DAILY_ONSETS_SQL,
    "daily_lab_state": DAILY_STATE_SQL,
    "exclude_deaths_before_admission": WITHOUT_EARLIER_DEATHS_SQL,
    "source_conflict_report": CONFLICTS_SQL,
    "admission_history_features": HISTORY_SQL,
}
