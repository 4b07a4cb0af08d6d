"""Reference SQL for eligible visits and admission cohorts."""

from __future__ import annotations

ELIGIBLE_VISITS_CTE = """
eligible AS (
    SELECT v.*
    FROM visit_occurrence v
    WHERE v.visit_concept_id IN (9201, 262)
      AND v.visit_start_datetime IS NOT NULL
      AND v.visit_end_datetime IS NOT NULL
      AND v.visit_end_datetime > v.visit_start_datetime
      AND v.person_id IN (SELECT person_id FROM person)
)"""


def sweep_cte(visits: str, name: str = "admissions", start: str = "admit_date", end: str = "discharge_date") -> str:
    """Endpoint sweep: +1 per start, -1 per end, netted per time; an interval closes at a zero total."""
    return f"""
sweep_points_{name} AS (
    SELECT person_id, t, SUM(s) AS s
    FROM (SELECT person_id, visit_start_datetime AS t, 1 AS s FROM {visits}
          UNION ALL
          SELECT person_id, visit_end_datetime AS t, -1 AS s FROM {visits})
    GROUP BY person_id, t
),
sweep_open_{name} AS (
    SELECT person_id, t,
           SUM(s) OVER (PARTITION BY person_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open_now
    FROM sweep_points_{name}
),
sweep_groups_{name} AS (
    SELECT person_id, t,
           SUM(CASE WHEN prev_open = 0 THEN 1 ELSE 0 END)
               OVER (PARTITION BY person_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
    FROM (SELECT person_id, t, open_now,
                 LAG(open_now, 1, 0) OVER (PARTITION BY person_id ORDER BY t) AS prev_open
          FROM sweep_open_{name})
),
{name} AS (
    SELECT person_id, MIN(t) AS {start}, MAX(t) AS {end}
    FROM sweep_groups_{name}
    GROUP BY person_id, g
)"""


ADMISSIONS_CTE = ELIGIBLE_VISITS_CTE + "," + sweep_cte("eligible")

ELIGIBLE_VISITS_SQL = f"WITH {ELIGIBLE_VISITS_CTE}\nSELECT * FROM eligible"

HOURS_OVER_24_SQL = f"""WITH {ELIGIBLE_VISITS_CTE}
SELECT * FROM eligible
WHERE 24 * date_diff('day', CAST(visit_start_datetime AS DATE), CAST(visit_end_datetime AS DATE))
      + hour(visit_end_datetime) - hour(visit_start_datetime) > 24"""

RESTRICTED_VISITS_SQL = f"""WITH {ELIGIBLE_VISITS_CTE}
SELECT * FROM eligible
WHERE visit_concept_id = 262
ORDER BY person_id, visit_start_datetime, visit_end_datetime, visit_concept_id, visit_occurrence_id
LIMIT 1000"""

MERGED_VISITS_SQL = f"""WITH {ELIGIBLE_VISITS_CTE},{sweep_cte('eligible', 'merged', 'visit_start_datetime', 'visit_end_datetime')}
SELECT person_id, visit_start_datetime, visit_end_datetime FROM merged"""

LONG_INPATIENT_ADMISSIONS_SQL = f"""WITH {ELIGIBLE_VISITS_CTE},
long_inpatient AS (
    SELECT * FROM eligible
    WHERE visit_concept_id = 9201
      AND 24 * date_diff('day', CAST(visit_start_datetime AS DATE), CAST(visit_end_datetime AS DATE))
          + hour(visit_end_datetime) - hour(visit_start_datetime) > 24
),{sweep_cte('long_inpatient')}
SELECT person_id, admit_date, discharge_date FROM admissions"""

ADMISSIONS_SQL = f"WITH {ADMISSIONS_CTE}\nSELECT person_id, admit_date, discharge_date FROM admissions"

FIRST_DAY_WINDOWS_SQL = f"""WITH {ADMISSIONS_CTE}
SELECT person_id, admit_date, admit_date + INTERVAL 24 HOUR AS window_end FROM admissions"""

REPEATED_VISIT_KEYS_SQL = """
SELECT person_id, visit_start_datetime, visit_end_datetime, CAST(COUNT(*) AS BIGINT) AS n
FROM visit_occurrence
GROUP BY person_id, visit_start_datetime, visit_end_datetime
HAVING COUNT(*) > 1"""

QUERIES = {
    "eligible_visits": ELIGIBLE_VISITS_SQL,
    "min_stay_filter": HOURS_OVER_24_SQL,
    "restrict_visits": RESTRICTED_VISITS_SQL,
    "merge_visit_intervals": MERGED_VISITS_SQL,
    "admission_cohort_min_stay": LONG_INPATIENT_ADMISSIONS_SQL,
    "build_admission_cohort": ADMISSIONS_SQL,
    "replace_result_table": ADMISSIONS_SQL,
    "stream_admission_merge": ADMISSIONS_SQL,
    "first_day_cohort": FIRST_DAY_WINDOWS_SQL,
    "cohort_key_violations": REPEATED_VISIT_KEYS_SQL,
}
