"""Reference SQL for source reads, user SQL and stacking."""

from __future__ import annotations

from cohortforge.plans.sql.cohorts_sql import ADMISSIONS_CTE

QUERIES = {
    "scan_source_table": "SELECT * FROM measurement",
    "read_source_file": "SELECT person_id, measurement_datetime, value_as_number FROM measurement",
    "union_tagged_tables": """SELECT 'visits' AS outer_index, * FROM visit_occurrence
UNION ALL BY NAME
SELECT 'details' AS outer_index, * FROM visit_detail""",
    "run_sql_query": f"""WITH {ADMISSIONS_CTE}
SELECT a.person_id, CAST(COUNT(*) AS BIGINT) AS n_admissions,
       CAST(SUM(date_diff('day', CAST(a.admit_date AS DATE), CAST(a.discharge_date AS DATE))) AS BIGINT) AS total_los_days,
       MAX(CASE WHEN d.person_id IS NOT NULL THEN 1 ELSE 0 END) AS has_death
FROM admissions a LEFT JOIN (SELECT DISTINCT person_id FROM death) d ON a.person_id = d.person_id
GROUP BY a.person_id""",
}
