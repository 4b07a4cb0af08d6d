"""Reference SQL for the labelers, the label table and its reports.

Each labeler is a CTE of the window key plus its columns, built over the
``admissions`` CTE; the label table left-joins them all. First crossings use
``ROW_NUMBER`` over the in-window rows (ties: most extreme value, then lowest
limit); the Spark plans use a grouped minimum instead.
"""

from __future__ import annotations

from cohortforge.plans.sql.cohorts_sql import ADMISSIONS_CTE

K = "person_id, admit_date, discharge_date"


def concept_set_cte(name: str, seeds: tuple[int, ...], descendants: bool = True) -> str:
    ids = ", ".join(str(s) for s in seeds)
    sql = f"{name} AS (\n    SELECT concept_id FROM concept WHERE concept_id IN ({ids})"
    if descendants:
        sql += (f"\n    UNION\n    SELECT ca.descendant_concept_id FROM concept_ancestor ca"
                f" JOIN concept c ON c.concept_id = ca.descendant_concept_id"
                f"\n    WHERE ca.ancestor_concept_id IN ({ids}) AND c.invalid_reason IS NULL")
    return sql + "\n)"


def _on(a: str, b: str) -> str:
    return f"{a}.person_id = {b}.person_id AND {a}.admit_date = {b}.admit_date AND {a}.discharge_date = {b}.discharge_date"


def _label(alias: str) -> str:
    return f"CAST(CASE WHEN {alias}.t IS NULL THEN 0 ELSE 1 END AS BIGINT)"


# Lab definitions restated for the reference SQL: seeds, unit CASE, extreme,
# tiers (SQL on v, and b for the baseline), tie order and abnormal test.
LABS = {
    "hyperkalemia_lab": dict(
        seeds=(40653595, 37074594, 40653596),
        case="CASE WHEN m.unit_concept_id IN (8753, 9557) THEN {x} WHEN m.unit_concept_id = 8840 THEN {x} / 18 END",
        units=(8753, 9557, 8840), extreme="max_potassium", agg="MAX", order="DESC",
        tiers=(("mild", "v > 5.5"), ("moderate", "v > 6"), ("severe", "v > 7")),
        abnormal="v > hi", limit="hi",
        flowsheet=("lower(display_name) LIKE '%potassium%'", "mmol/l", "{x}")),
    "hypoglycemia_lab": dict(
        seeds=(4144235, 1002597),
        case="CASE WHEN m.unit_concept_id = 8753 THEN {x} WHEN m.unit_concept_id IN (8840, 9028) THEN {x} / 18 END",
        units=(8753, 8840, 9028), extreme="min_glucose", agg="MIN", order="ASC",
        tiers=(("mild", "v <= 3.9"), ("moderate", "v < 3.5"), ("severe", "v < 3")),
        abnormal="v < lo", limit="lo",
        flowsheet=("lower(display_name) LIKE '%glucose%'", "mg/dl", "{x} / 18")),
    "neutropenia_lab": dict(
        extreme="min_neutrophils", agg="MIN", order="ASC",
        tiers=(("mild", "v < 1.5"), ("moderate", "v < 1"), ("severe", "v < 0.5")),
        abnormal="v < lo AND v < 1.5", limit="lo", threshold_first=True),
    "hyponatremia_lab": dict(
        seeds=(40653762,),
        case="CASE WHEN m.unit_concept_id IN (8753, 9557) THEN {x} END",
        units=(8753, 9557), extreme="min_sodium", agg="MIN", order="ASC",
        tiers=(("mild", "v <= 135"), ("moderate", "v < 130"), ("severe", "v < 125")),
        abnormal="v < lo", limit="lo",
        flowsheet=("lower(display_name) LIKE '%sodium%'", "mmol/l", "{x}")),
    "aki_lab": dict(
        seeds=(37029387, 4013964, 2212294, 3051825),
        case=("CASE WHEN m.unit_concept_id = 8749 THEN {x} WHEN m.unit_concept_id = 8840 THEN {x} / 0.0113122 "
              "WHEN m.unit_concept_id = 8837 THEN {x} * 0.001 / 0.0113122 END"),
        units=(8749, 8840, 8837), extreme="max_creatinine", agg="MAX", order="DESC",
        tiers=(("aki1", "((CASE WHEN b = 0 THEN NULL ELSE v / b END) >= 1.5 OR v - b >= 26.52)"),
               ("aki2", "(CASE WHEN b = 0 THEN NULL ELSE v / b END) >= 2"),
               ("aki3", "((CASE WHEN b = 0 THEN NULL ELSE v / b END) >= 3 OR v - b >= 353.6)")),
        abnormal="v > hi", limit="hi", baseline=True,
        flowsheet=("lower(display_name) LIKE '%creatinine%'", "mg/dl", "{x} / 0.0113122")),
    "anemia_lab": dict(
        seeds=(37072252,),
        case="CASE WHEN m.unit_concept_id = 8713 THEN {x} * 10 WHEN m.unit_concept_id = 8840 THEN {x} / 100 END",
        units=(8713, 8840), extreme="min_hgb", agg="MIN", order="ASC",
        tiers=(("mild", "v < 120"), ("moderate", "v < 110"), ("severe", "v < 70")),
        abnormal="v < lo", limit="lo",
        flowsheet=("(lower(display_name) LIKE '%hemoglobin%' OR lower(display_name) LIKE '%hgb%')", "g/dl",
                   "{x} * 10")),
    "thrombocytopenia_lab": dict(
        seeds=(37037425, 40654106),
        case="CASE WHEN m.unit_concept_id IN (8848, 8961) THEN {x} END",
        units=(8848, 8961), extreme="min_platelet", agg="MIN", order="ASC",
        tiers=(("mild", "v < 150"), ("moderate", "v < 100"), ("severe", "v < 50")),
        abnormal="v < lo", limit="lo",
        flowsheet=("(lower(display_name) LIKE '%platelet%' OR lower(display_name) LIKE '%plt%')", "k/ul", "{x}")),
}

FLOWSHEET_EXTRACT_CTE = r"""
fs_obs AS (
    SELECT o.*,
           CASE WHEN json_valid(o.value_as_string)
                THEN from_json(o.value_as_string, '{"values":[{"source":"VARCHAR","value":"VARCHAR"}]}') END AS vs,
           CASE WHEN json_valid(o.observation_source_value)
                THEN from_json(o.observation_source_value, '{"values":[{"source":"VARCHAR","value":"VARCHAR"}]}') END AS osv
    FROM observation o
),
fs_meas AS (SELECT f.observation_id, u.e.value AS val FROM fs_obs f, unnest(f.vs."values") AS u(e)
            WHERE f.observation_concept_id = 2000006253 AND u.e.source = 'ip_flwsht_meas.meas_value'),
fs_disp AS (SELECT f.observation_id, u.e.value AS val FROM fs_obs f, unnest(f.vs."values") AS u(e)
            WHERE f.observation_concept_id = 2000006253 AND u.e.source = 'ip_flo_gp_data.disp_name'),
fs_unit AS (SELECT f.observation_id, u.e.value AS val FROM fs_obs f, unnest(f.vs."values") AS u(e)
            WHERE f.observation_concept_id = 2000006253 AND u.e.source = 'ip_flo_gp_data.units'),
fs_src AS (SELECT f.observation_id, u.e.value AS val FROM fs_obs f, unnest(f.osv."values") AS u(e)
           WHERE f.observation_concept_id = 2000006253 AND u.e.source = 'ip_flt_data.display_name'),
flowsheet_extract AS (
    SELECT o.observation_id, o.person_id, o.observation_datetime,
           CASE WHEN o.observation_concept_id = 2000006253 THEN fs_src.val ELSE o.observation_source_value END
               AS source_display_name,
           CASE WHEN o.observation_concept_id = 2000006253 THEN fs_disp.val ELSE c.concept_name END AS display_name,
           CASE WHEN o.observation_concept_id = 2000006253 THEN fs_meas.val
                WHEN o.observation_concept_id <> 2000006253 AND o.value_as_string IS NOT NULL THEN o.value_as_string
                WHEN o.observation_concept_id <> 2000006253
                    THEN regexp_replace(CAST(o.value_as_number AS VARCHAR), '\.0$', '') END AS meas_value,
           CASE WHEN o.observation_concept_id = 2000006253 THEN fs_unit.val ELSE o.unit_source_value END AS units
    FROM observation o
    LEFT JOIN fs_meas ON fs_meas.observation_id = o.observation_id
    LEFT JOIN fs_unit ON fs_unit.observation_id = o.observation_id
    LEFT JOIN fs_disp ON fs_disp.observation_id = o.observation_id
    LEFT JOIN fs_src ON fs_src.observation_id = o.observation_id
    LEFT JOIN concept c ON c.concept_id = o.observation_source_concept_id
)"""


def flowsheet_rows_sql(name_test: str, unit: str, conversion: str) -> str:
    value = conversion.format(x="CAST(meas_value AS DOUBLE)")
    return (f"SELECT person_id, observation_datetime AS t, {value} AS v, CAST(NULL AS DOUBLE) AS lo, "
            f"CAST(NULL AS DOUBLE) AS hi\n    FROM flowsheet_extract\n"
            f"    WHERE lower(source_display_name) LIKE '%lab%' AND {name_test} AND lower(units) = '{unit}'\n"
            f"      AND regexp_full_match(meas_value, '[+-]?[0-9]+(\\.[0-9]+)?')")


def _as_count(value: str) -> str:
    """A stored number as thousands per microliter; shares above 100 % are void."""
    return f"CASE WHEN NOT relative THEN {value} / divisor WHEN {value} <= 100 THEN {value} / divisor * white END"


# A table of scales turns every series into counts; lists per person and time are then unfolded into combinations.
NEUTROPHIL_CTES = f"""
count_concepts(concept_id, series) AS (
    SELECT concept_id, 'neutrophils' FROM concept WHERE concept_id IN (37045722, 37049637)
    UNION
    SELECT descendant_concept_id, 'neutrophils' FROM concept_ancestor
    WHERE ancestor_concept_id IN (37045722, 37049637)
      AND descendant_concept_id IN (SELECT concept_id FROM concept WHERE invalid_reason IS NULL)
    UNION ALL
    VALUES (3000905, 'white'), (4298431, 'white'), (3010813, 'white'), (3035839, 'band share'), (3018199, 'band count')
),
count_scales(series, unit, divisor, relative) AS (
    VALUES ('white', 8848, 1, false), ('white', 8961, 1, false), ('white', 8647, 1000, false),
           ('neutrophils', 8848, 1, false), ('neutrophils', 8961, 1, false), ('neutrophils', 8784, 1000, false),
           ('neutrophils', 8554, 100, true), ('band share', NULL, 100, true), ('band count', 8784, 1000, false)
),
count_results AS (
    SELECT person_id, measurement_datetime AS t, c.series, value_as_number AS x, range_low, range_high, divisor, relative
    FROM measurement JOIN count_concepts c ON c.concept_id = measurement_concept_id
    LEFT JOIN count_scales s ON s.series = c.series AND unit_concept_id IS NOT DISTINCT FROM coalesce(unit, unit_concept_id)
    WHERE s.series IS NOT NULL OR c.series LIKE 'band%'
),
white_counts AS (SELECT person_id, t, x / divisor AS white FROM count_results WHERE series = 'white'),
counted AS (
    SELECT person_id, t, series, {_as_count('x')} AS n, {_as_count('range_low')} AS lo, {_as_count('range_high')} AS hi
    FROM count_results LEFT JOIN white_counts USING (person_id, t) WHERE series <> 'white'
    UNION ALL SELECT person_id, t, 'white', white, NULL, NULL FROM white_counts
),
gathered AS (
    SELECT person_id, t, list(DISTINCT {{'n': n, 'lo': lo, 'hi': hi}}) FILTER (series = 'neutrophils') AS ns,
           list(DISTINCT {{'b': n}}) FILTER (series LIKE 'band%') AS bs,
           list(DISTINCT {{'w': n}}) FILTER (series = 'white') AS ws
    FROM counted GROUP BY ALL
),
combined AS (
    SELECT DISTINCT person_id, t, a.s.n AS n, a.s.lo AS lo, a.s.hi AS hi, b.s.b AS b, c.s.w AS w
    FROM gathered, unnest(coalesce(ns, [NULL])) a(s), unnest(coalesce(bs, [NULL])) b(s), unnest(coalesce(ws, [NULL])) c(s)
),
neutrophil_counts AS (
    SELECT person_id, t, coalesce(total, w) AS v, total AS min_v, lo, hi
    FROM (SELECT *, coalesce(n + b, n, b) AS total FROM combined) WHERE coalesce(total, w) IS NOT NULL
)"""


def lab_values_cte(labeler: str, flowsheets: bool = False) -> list[str]:
    """CTEs ending in ``<labeler>_values(person_id, t, v, lo, hi[, min_v])``."""
    d = LABS[labeler]
    if labeler == "neutropenia_lab":
        return [NEUTROPHIL_CTES, f"{labeler}_values AS (SELECT person_id, t, v, lo, hi, min_v FROM neutrophil_counts)"]
    units = ", ".join(str(u) for u in d["units"])
    case = d["case"]
    measured = (f"SELECT m.person_id, m.measurement_datetime AS t, {case.format(x='m.value_as_number')} AS v,"
                f" {case.format(x='m.range_low')} AS lo, {case.format(x='m.range_high')} AS hi\n"
                f"    FROM measurement m JOIN {labeler}_set s ON s.concept_id = m.measurement_concept_id\n"
                f"    WHERE m.unit_concept_id IN ({units}) AND m.value_as_number IS NOT NULL"
                f" AND NOT isnan(m.value_as_number)")
    body = measured
    if flowsheets:
        body += "\n    UNION ALL\n    " + flowsheet_rows_sql(*d["flowsheet"])
    return [concept_set_cte(f"{labeler}_set", d["seeds"]),
            f"{labeler}_values AS (\n    SELECT *, v AS min_v FROM (\n    {body}\n    ))"]


def lab_label_ctes(labeler: str, flowsheets: bool = False, cohort: str = "admissions") -> list[str]:
    """CTEs ending in ``<labeler>`` with the key and the labeler's 14 columns."""
    d = LABS[labeler]
    p = labeler
    ctes = lab_values_cte(labeler, flowsheets)
    bsel, bjoin = "", ""
    if d.get("baseline"):
        ctes.append(baseline_ctes(f"{p}_values", f"{p}_base", cohort))
        bsel, bjoin = ", bb.b", f" LEFT JOIN {p}_base bb ON {_on('bb', 'a')}"
    ctes.append(f"{p}_inwin AS (SELECT a.person_id, a.admit_date, a.discharge_date, l.t, l.v, l.lo, l.hi, l.min_v{bsel}"
                f" FROM {cohort} a JOIN {p}_values l ON l.person_id = a.person_id"
                f" AND l.t BETWEEN a.admit_date AND a.discharge_date{bjoin})")
    ext_col = "min_v" if labeler == "neutropenia_lab" else "v"
    ctes.append(f"{p}_ext AS (SELECT {K}, {d['agg']}({ext_col}) AS x FROM {p}_inwin GROUP BY {K})")
    for tier, cond in d["tiers"]:
        ctes.append(f"{p}_{tier} AS (SELECT {K}, v, t FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {K}"
                    f" ORDER BY t, v {d['order']}) AS rn FROM {p}_inwin WHERE {cond}) WHERE rn = 1)")
    ctes.append(f"{p}_abn AS (SELECT {K}, v, t, {d['limit']} AS lim FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY"
                f" {K} ORDER BY t, v {d['order']}, {d['limit']}) AS rn FROM {p}_inwin WHERE {d['abnormal']})"
                f" WHERE rn = 1)")
    cols = [f"e.x AS {p}_{d['extreme']}"]
    joins = [f"LEFT JOIN {p}_ext e ON {_on('e', 'a')}"]
    for i, (tier, _) in enumerate(d["tiers"]):
        al = f"t{i}"
        cols += [f"{al}.v AS {p}_{tier}_measurement", f"{al}.t AS {p}_{tier}_measurement_datetime",
                 f"{_label(al)} AS {p}_{tier}_label"]
        joins.append(f"LEFT JOIN {p}_{tier} {al} ON {_on(al, 'a')}")
    abn = [f"ab.v AS {p}_abnormal_measurement", f"ab.t AS {p}_abnormal_measurement_datetime"]
    label, thr = f"{_label('ab')} AS {p}_abnormal_label", f"ab.lim AS {p}_abnormal_threshold"
    cols += abn + ([thr, label] if d.get("threshold_first") else [label, thr])
    joins.append(f"LEFT JOIN {p}_abn ab ON {_on('ab', 'a')}")
    ctes.append(f"{p} AS (SELECT a.person_id, a.admit_date, a.discharge_date, {', '.join(cols)}\n"
                f"    FROM {cohort} a {' '.join(joins)})")
    return ctes


def baseline_ctes(values: str, name: str, cohort: str = "admissions") -> str:
    """``name(K, b)``: 90-day lookback minimum, else the age and sex norm in umol/L."""
    return f"""{name}_lookback AS (
    SELECT a.person_id, a.admit_date, a.discharge_date, MIN(l.v) AS lb
    FROM {cohort} a JOIN {values} l ON l.person_id = a.person_id
     AND l.t >= a.admit_date - INTERVAL 90 DAY AND l.t < a.admit_date
    GROUP BY a.person_id, a.admit_date, a.discharge_date
),
{name} AS (
    SELECT a.person_id, a.admit_date, a.discharge_date,
           COALESCE(lb.lb, (CASE
               WHEN age IS NULL OR age < 0 THEN NULL
               WHEN age <= 14 THEN 0.92 WHEN age <= 729 THEN 0.36 WHEN age <= 1824 THEN 0.43
               WHEN age <= 4379 THEN 0.61 WHEN age <= 5474 THEN 0.81 WHEN age <= 6934 THEN 0.84
               WHEN gender = 8532 THEN 1.1 WHEN gender IS NOT NULL THEN 1.2 END)::DOUBLE / 0.0113122) AS b
    FROM (SELECT a.*, p.gender_concept_id AS gender,
                 date_diff('day', CAST(p.birth_datetime AS DATE), CAST(a.admit_date AS DATE)) AS age
          FROM {cohort} a LEFT JOIN person p ON p.person_id = a.person_id) a
    LEFT JOIN {name}_lookback lb ON {_on('lb', 'a')}
)"""


def _with(ctes: list[str], select: str) -> str:
    return "WITH " + ",\n".join([ADMISSIONS_CTE.strip()] + [c.strip() for c in ctes]) + "\n" + select


def lab_label_sql(labeler: str, flowsheets: bool = False) -> str:
    return _with(lab_label_ctes(labeler, flowsheets), f"SELECT * FROM {labeler}")


# Diagnosis sets restated for the reference SQL.
DIAGNOSES = {
    "hypoglycemia_dx": (380688, 4226798, 36714116, 24609, 4029423, 45757363, 4096804, 4048805, 4228112, 23034,
                        4029424, 45769876),
    "aki_dx": (197320, 432961, 444044),
    "anemia_dx": (439777, 37018722, 37017132, 35624756, 4006467, 37398911, 37395652),
    "hyperkalemia_dx": (434610,),
    "hyponatremia_dx": (435515, 4232311),
    "thrombocytopenia_dx": (432870,),
    "neutropenia_dx": (301794, 320073),
}


def dx_ctes(labeler: str, seeds: tuple[int, ...]) -> list[str]:
    return [concept_set_cte(f"{labeler}_set", seeds),
            f"""{labeler} AS (
    SELECT a.person_id, a.admit_date, a.discharge_date,
           CAST(CASE WHEN MIN(co.condition_start_datetime) IS NULL THEN 0 ELSE 1 END AS BIGINT) AS {labeler}_label,
           MIN(co.condition_start_datetime) AS {labeler}_start_datetime
    FROM admissions a
    LEFT JOIN (SELECT c.* FROM condition_occurrence c JOIN {labeler}_set s ON s.concept_id = c.condition_concept_id) co
      ON co.person_id = a.person_id AND co.condition_start_datetime BETWEEN a.admit_date AND a.discharge_date
    GROUP BY a.person_id, a.admit_date, a.discharge_date
)"""]


AGE_CTE = """age AS (
    SELECT person_id, admit_date, discharge_date, age_days,
           CASE WHEN age_days IS NULL OR age_days < 0 THEN 'unknown'
                WHEN age_days <= 27 THEN 'term neonatal' WHEN age_days <= 365 THEN 'infancy'
                WHEN age_days <= 730 THEN 'toddler' WHEN age_days <= 1825 THEN 'early childhood'
                WHEN age_days <= 4015 THEN 'middle childhood' WHEN age_days <= 6570 THEN 'early adolescence'
                WHEN age_days <= 7665 THEN 'late adolescence' ELSE 'non-pediatric' END AS pediatric_age_group,
           CASE WHEN age_days IS NULL OR age_days < 0 THEN 'unknown'
                WHEN age_days <= 6205 THEN '[0,18)' WHEN age_days <= 10585 THEN '[18,30)'
                WHEN age_days <= 14235 THEN '[30,40)' WHEN age_days <= 17885 THEN '[40,50)'
                WHEN age_days <= 21535 THEN '[50,60)' WHEN age_days <= 25185 THEN '[60,70)'
                WHEN age_days <= 28835 THEN '[70,80)' WHEN age_days <= 32485 THEN '[80,90)' ELSE '[90,)' END AS age_group
    FROM (SELECT a.*, CAST(date_diff('day', CAST(p.birth_datetime AS DATE), CAST(a.admit_date AS DATE)) AS BIGINT)
                 AS age_days
          FROM admissions a LEFT JOIN person p ON p.person_id = a.person_id)
)"""


def name_cte(name: str, id_col: str) -> str:
    return f"""{name} AS (
    SELECT a.person_id, a.admit_date, a.discharge_date, c.concept_name AS {name}
    FROM admissions a LEFT JOIN person p ON p.person_id = a.person_id LEFT JOIN concept c ON c.concept_id = p.{id_col}
)"""


MORTALITY_CTE = """mortality AS (
    SELECT person_id, admit_date, discharge_date,
           CAST(COALESCE(inside, 0) AS BIGINT) AS mortality_label, death_date
    FROM (SELECT a.person_id, a.admit_date, a.discharge_date, d.death_date,
                 CASE WHEN d.death_date BETWEEN CAST(a.admit_date AS DATE) AND CAST(a.discharge_date AS DATE)
                      THEN 1 ELSE 0 END AS inside,
                 ROW_NUMBER() OVER (PARTITION BY a.person_id, a.admit_date, a.discharge_date
                                    ORDER BY CASE WHEN d.death_date BETWEEN CAST(a.admit_date AS DATE)
                                                  AND CAST(a.discharge_date AS DATE) THEN 0 ELSE 1 END,
                                             d.death_date) AS rn
          FROM admissions a LEFT JOIN death d ON d.person_id = a.person_id)
    WHERE rn = 1
)"""

LOS_CTE = """los_7 AS (
    SELECT person_id, admit_date, discharge_date,
           CAST(date_diff('day', CAST(admit_date AS DATE), CAST(discharge_date AS DATE)) AS BIGINT) AS los_days,
           CAST(CASE WHEN date_diff('day', CAST(admit_date AS DATE), CAST(discharge_date AS DATE)) >= 7 THEN 1 ELSE 0 END
                AS BIGINT) AS los_7_label
    FROM admissions
)"""

ICU_WARDS = ("2 NORTH|2NCVICU|Cardiovascular Intensive Care|", "ACA6 ICU|ACA6ICU|ACA6ICU|",
             "CVICU 220|CVICU220|Cardiovascular Intensive Care 220|",
             "CVICU 320|CVICU320|Cardiovascular Intensive Care 320|", "CVICU|CVICU|Cardiovascular Intensive Care|",
             "D2ICU-SURGE|D2ICU|D2ICU|Intensive Care", "E2-ICU|E2|E2-ICU|Intensive Care",
             "E29-ICU|NICU|E29-ICU|Intensive Care", "J2|J2|J2|", "J4|J4|J4|", "K4|K4|K4|", "L4|L4|L4|", "M4|M4|M4|",
             "NICU 260|NICU260|Neonatal Intensive Care|Neonatology",
             "NICU 270|NICU270|Neonatal Intensive Care|Neonatology",
             "PICU 320|PICU320|Pediatric Intensive Care 320|", "PICU 420|PICU420|Pediatric Intensive Care 420|",
             "PICU|PICU|Pediatric Intensive Care|", "VCP CCU 1|VCPC1|VCP CCU 1|Critical Care Medicine",
             "VCP CCU 2|VCPC2|VCP CCU 2|Critical Care Medicine", "VCP NICU|VCPNICU|VCP NICU|Neonatology")

ICU_CTE = f"""icu_admission AS (
    SELECT a.person_id, a.admit_date, a.discharge_date,
           CAST(CASE WHEN MIN(d.visit_detail_start_datetime) IS NULL THEN 0 ELSE 1 END AS BIGINT) AS icu_admission_label,
           MIN(d.visit_detail_start_datetime) AS icu_start_datetime
    FROM admissions a LEFT JOIN visit_detail d
      ON d.person_id = a.person_id AND d.visit_detail_start_datetime BETWEEN a.admit_date AND a.discharge_date
     AND d.visit_detail_source_value IN ({', '.join("'" + w + "'" for w in ICU_WARDS)})
    GROUP BY a.person_id, a.admit_date, a.discharge_date
)"""

READMISSION_CTE = """readmission_30 AS (
    SELECT person_id, admit_date, discharge_date,
           CAST(CASE WHEN gap BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS BIGINT) AS readmission_30_label,
           CAST(gap AS BIGINT) AS readmission_window
    FROM (SELECT a.*, date_diff('day', CAST(a.discharge_date AS DATE),
                 CAST((SELECT MIN(b.admit_date) FROM admissions b WHERE b.person_id = a.person_id
                        AND (b.admit_date > a.admit_date OR (b.admit_date = a.admit_date
                             AND b.discharge_date > a.discharge_date))) AS DATE)) AS gap
          FROM admissions a)
)"""

DEFAULT_ORDER = ("age", "sex", "race", "mortality", "los_7", "icu_admission", "hyperkalemia_lab", "hypoglycemia_lab",
                 "neutropenia_lab", "hyponatremia_lab", "aki_lab", "anemia_lab", "thrombocytopenia_lab",
                 "hypoglycemia_dx", "aki_dx", "anemia_dx", "hyperkalemia_dx", "hyponatremia_dx",
                 "thrombocytopenia_dx", "neutropenia_dx")


def labeler_ctes(labeler: str, flowsheets: bool = False) -> list[str]:
    if labeler == "age":
        return [AGE_CTE]
    if labeler == "sex":
        return [name_cte("sex", "gender_concept_id")]
    if labeler == "race":
        return [name_cte("race", "race_concept_id")]
    if labeler == "mortality":
        return [MORTALITY_CTE]
    if labeler == "los_7":
        return [LOS_CTE]
    if labeler == "icu_admission":
        return [ICU_CTE]
    if labeler == "readmission_30":
        return [READMISSION_CTE]
    if labeler in LABS:
        return lab_label_ctes(labeler, flowsheets)
    return dx_ctes(labeler, DIAGNOSES[labeler])


LABEL_COLUMNS = {
    "age": ("age_days", "pediatric_age_group", "age_group"), "sex": ("sex",), "race": ("race",),
    "mortality": ("mortality_label", "death_date"), "los_7": ("los_days", "los_7_label"),
    "icu_admission": ("icu_admission_label", "icu_start_datetime"),
}


def label_table_sql(labelers: tuple[str, ...] = DEFAULT_ORDER, name: str = "label_table",
                    flowsheets: bool = False) -> tuple[list[str], str]:
    """CTEs of the chosen labelers and one ``name`` CTE joining them to the admissions.

    With ``flowsheets`` the extract comes first and the lab labelers that can
    use it add its rows.
    """
    ctes: list[str] = [FLOWSHEET_EXTRACT_CTE] if flowsheets else []
    joins = []
    for lab in labelers:
        ctes += labeler_ctes(lab, flowsheets)
        joins.append(f"LEFT JOIN {lab} USING (person_id, admit_date, discharge_date)")
    ctes.append(f"{name} AS (SELECT * FROM admissions {' '.join(joins)})")
    return ctes, name


def _label_table_columns() -> list[str]:
    cols = []
    for lab in DEFAULT_ORDER:
        if lab in LABEL_COLUMNS:
            cols += LABEL_COLUMNS[lab]
        elif lab in LABS:
            d = LABS[lab]
            cols.append(f"{lab}_{d['extreme']}")
            for tier, _ in d["tiers"]:
                cols += [f"{lab}_{tier}_measurement", f"{lab}_{tier}_measurement_datetime", f"{lab}_{tier}_label"]
            tail = ["abnormal_measurement", "abnormal_measurement_datetime"]
            tail += ["abnormal_threshold", "abnormal_label"] if d.get("threshold_first") else ["abnormal_label",
                                                                                            "abnormal_threshold"]
            cols += [f"{lab}_{c}" for c in tail]
        else:
            cols += [f"{lab}_label", f"{lab}_start_datetime"]
    return cols


def _label_table_query(flowsheets: bool = False) -> str:
    ctes, name = label_table_sql(flowsheets=flowsheets)
    return _with(ctes, f"SELECT person_id, admit_date, discharge_date, {', '.join(_label_table_columns())} FROM {name}")


def _prevalence_query() -> str:
    ctes, name = label_table_sql()
    parts = [f"SELECT '{c}' AS outcome, CAST(SUM(CASE WHEN {c} = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_positive,"
             f" round_even(SUM(CASE WHEN {c} = 1 THEN 1 ELSE 0 END) * 100.0 / COUNT(*), 1)::DOUBLE AS pct_positive"
             f" FROM {name}" for c in _label_table_columns() if c.endswith("_label")]
    return _with(ctes, "\nUNION ALL\n".join(parts))


def _distribution_query() -> str:
    ctes, name = label_table_sql()
    parts = [f"SELECT '{c}' AS component, round_even(COUNT({c}) * 100.0 / COUNT(*), 1)::DOUBLE AS pct_measured,"
             f" round_even(quantile_cont({c}, 0.5), 1)::DOUBLE AS median,"
             f" round_even(quantile_cont({c}, 0.025), 1)::DOUBLE AS q025,"
             f" round_even(quantile_cont({c}, 0.975), 1)::DOUBLE AS q975 FROM {name}"
             for c in _label_table_columns() if "_min_" in c or "_max_" in c]
    return _with(ctes, "\nUNION ALL\n".join(parts))


def _single(labeler: str, cols: str = "*") -> str:
    return _with(labeler_ctes(labeler), f"SELECT {cols} FROM {labeler}")


POTASSIUM_SET_SQL = "WITH " + concept_set_cte("potassium_set", LABS["hyperkalemia_lab"]["seeds"]) + \
    "\nSELECT concept_id FROM potassium_set"

QUERIES = {
    "expand_concept_set": POTASSIUM_SET_SQL,
    "events_in_window": _with([], """SELECT a.person_id, a.admit_date, a.discharge_date, c.condition_occurrence_id,
       c.condition_concept_id, c.condition_start_datetime
FROM admissions a JOIN condition_occurrence c ON c.person_id = a.person_id
 AND c.condition_start_datetime BETWEEN a.admit_date AND a.discharge_date"""),
    "first_event_in_window": _with([], """SELECT a.person_id, a.admit_date, a.discharge_date,
       CAST(CASE WHEN MIN(c.condition_start_datetime) IS NULL THEN 0 ELSE 1 END AS BIGINT) AS has_event,
       MIN(c.condition_start_datetime) AS first_event_datetime
FROM admissions a LEFT JOIN condition_occurrence c ON c.person_id = a.person_id AND c.condition_concept_id = 434610
 AND c.condition_start_datetime BETWEEN a.admit_date AND a.discharge_date
GROUP BY a.person_id, a.admit_date, a.discharge_date"""),
    "normalize_lab_units": _with(lab_values_cte("hyperkalemia_lab"), """SELECT person_id, t AS measurement_datetime,
       v AS value, lo AS range_low, hi AS range_high FROM hyperkalemia_lab_values"""),
    "stream_lab_normalize": _with(lab_values_cte("hyperkalemia_lab"), """SELECT person_id, t AS measurement_datetime,
       v AS value, lo AS range_low, hi AS range_high FROM hyperkalemia_lab_values"""),
    "window_lab_extreme": _with(lab_values_cte("hyponatremia_lab"), """SELECT a.person_id, a.admit_date,
       a.discharge_date, MIN(l.v) AS min_sodium
FROM admissions a LEFT JOIN hyponatremia_lab_values l ON l.person_id = a.person_id
 AND l.t BETWEEN a.admit_date AND a.discharge_date
GROUP BY a.person_id, a.admit_date, a.discharge_date"""),
    "threshold_onset": _with(lab_label_ctes("hyperkalemia_lab"), """SELECT person_id, admit_date, discharge_date,
       hyperkalemia_lab_mild_measurement AS mild_measurement,
       hyperkalemia_lab_mild_measurement_datetime AS mild_measurement_datetime, hyperkalemia_lab_mild_label AS mild_label,
       hyperkalemia_lab_moderate_measurement AS moderate_measurement,
       hyperkalemia_lab_moderate_measurement_datetime AS moderate_measurement_datetime,
       hyperkalemia_lab_moderate_label AS moderate_label,
       hyperkalemia_lab_severe_measurement AS severe_measurement,
       hyperkalemia_lab_severe_measurement_datetime AS severe_measurement_datetime,
       hyperkalemia_lab_severe_label AS severe_label
FROM hyperkalemia_lab"""),
    "abnormal_onset": _with(lab_label_ctes("thrombocytopenia_lab"), """SELECT person_id, admit_date, discharge_date,
       thrombocytopenia_lab_abnormal_measurement AS abnormal_measurement,
       thrombocytopenia_lab_abnormal_measurement_datetime AS abnormal_measurement_datetime,
       thrombocytopenia_lab_abnormal_label AS abnormal_label,
       thrombocytopenia_lab_abnormal_threshold AS abnormal_threshold
FROM thrombocytopenia_lab"""),
    "creatinine_lookback_baseline": _with(lab_values_cte("aki_lab") + [baseline_ctes("aki_lab_values", "aki_base")],
                                          """SELECT a.person_id, a.admit_date, a.discharge_date, lb.lb AS baseline_creatinine
FROM admissions a LEFT JOIN aki_base_lookback lb
  ON lb.person_id = a.person_id AND lb.admit_date = a.admit_date AND lb.discharge_date = a.discharge_date"""),
    "creatinine_baseline": _with(lab_values_cte("aki_lab") + [baseline_ctes("aki_lab_values", "aki_base")],
                                 "SELECT person_id, admit_date, discharge_date, b AS baseline_creatinine FROM aki_base"),
    "neutrophil_count": _with([NEUTROPHIL_CTES], """SELECT person_id, t AS measurement_datetime, v AS neutrophil_value,
       min_v AS min_value, lo AS range_low, hi AS range_high FROM neutrophil_counts"""),
    "hyperkalemia_lab_with_flowsheets": _with([FLOWSHEET_EXTRACT_CTE] + lab_label_ctes("hyperkalemia_lab", True),
                                              "SELECT * FROM hyperkalemia_lab"),
    "aki_lab_with_flowsheets": _with([FLOWSHEET_EXTRACT_CTE] + lab_label_ctes("aki_lab", True),
                                     "SELECT * FROM aki_lab"),
    "extract_flowsheet_table": _with([FLOWSHEET_EXTRACT_CTE], "SELECT * FROM flowsheet_extract"),
    "create_table_if_absent": _with([FLOWSHEET_EXTRACT_CTE], "SELECT * FROM flowsheet_extract"),
    "stream_flowsheet_extract": _with([FLOWSHEET_EXTRACT_CTE], "SELECT * FROM flowsheet_extract"),
    "flowsheet_lab_values": _with([FLOWSHEET_EXTRACT_CTE], "SELECT person_id, t AS measurement_datetime, v AS value,"
                                  " lo AS range_low, hi AS range_high FROM (" +
                                  flowsheet_rows_sql(*LABS["hyperkalemia_lab"]["flowsheet"]) + ")"),
    "all_diagnosis_labels": _with(label_table_sql(tuple(DIAGNOSES))[0],
                                  "SELECT * EXCLUDE () FROM label_table".replace(" EXCLUDE ()", "")),
    "diagnosis_label_custom": _with(dx_ctes("sepsis_dx", (2300000100, 2300000200)), "SELECT * FROM sepsis_dx"),
    "age_labels": _single("age"),
    "sex_label": _single("sex"),
    "race_label": _single("race"),
    "mortality_label": _single("mortality"),
    "los_7_label": _single("los_7"),
    "icu_admission_label": _single("icu_admission"),
    "readmission_30_label": _single("readmission_30"),
    "custom_labeler_join": _with([LOS_CTE], """SELECT l.*, CAST(CASE WHEN EXISTS (SELECT 1 FROM death d
       WHERE d.person_id = l.person_id) THEN 1 ELSE 0 END AS BIGINT) AS died_ever_label FROM los_7 l"""),
    "create_label_subset": _with([LOS_CTE, MORTALITY_CTE], """SELECT l.*, m.mortality_label, m.death_date
FROM los_7 l JOIN mortality m USING (person_id, admit_date, discharge_date)"""),
    "create_label_table": _label_table_query(),
    "create_label_table_with_flowsheets": _label_table_query(flowsheets=True),
    "outcome_prevalence_report": _prevalence_query(),
    "lab_distribution_report": _distribution_query(),
}


def _first_day_query() -> str:
    """The label table over first-day windows: the window CTE is named ``admissions`` for reuse."""
    ctes, name = label_table_sql()
    windows = ("first_day AS (SELECT person_id, admit_date, admit_date + INTERVAL 24 HOUR AS discharge_date "
               "FROM admissions)")
    body = ",\n".join(c.strip() for c in ctes).replace("admissions", "first_day")
    cols = ", ".join(_label_table_columns())
    return ("WITH " + ADMISSIONS_CTE.strip() + ",\n" + windows + ",\n" + body +
            f"\nSELECT person_id, admit_date, discharge_date AS window_end, {cols} FROM {name}")


QUERIES["first_day_labels"] = _first_day_query()
for _lab in ("hyperkalemia_lab", "hypoglycemia_lab", "hyponatremia_lab", "anemia_lab", "thrombocytopenia_lab",
             "aki_lab", "neutropenia_lab"):
    QUERIES[_lab] = lab_label_sql(_lab)
for _dx in DIAGNOSES:
    QUERIES[_dx] = _single(_dx)
