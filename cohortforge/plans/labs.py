"""Lab labelers: extremes, first threshold crossings and first abnormal results.

A lab labeler is data, a :class:`LabSpec`: seed concepts, accepted units with
their conversions, the extreme column, severity tiers, the side of the
reference range that counts as abnormal and how to find the lab in the
flowsheet extract. The potassium, glucose, sodium, hemoglobin and platelet
labelers are five values of one spec; kidney injury adds a baseline and
neutropenia a derived count.

All requested labs share one plan: measurement rows are tagged by lab in a
single scan, joined to the windows once and reduced by one aggregate with a
column group per lab.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.functions.time import calendar_days
from cohortforge.operators.concepts import (DEFAULT_MAX_IDS, bounded_rows, expand_concepts, filter_by_tags,
                                            in_concept_set, isin_ids, tag_concepts, tagged_by_rows)
from cohortforge.operators.neutrophils import BAND_CONCEPTS, NEUTROPHIL_SEEDS, WHITE_CELL_CONCEPTS, neutrophil_count
from cohortforge.operators.onsets import Tier, above, below, crossing_columns, first_crossing
from cohortforge.operators.units import Conversion, accepted_units, convert, is_number, normalize_units
from cohortforge.operators.windows import aggregate_windows, lookback_minimum
from cohortforge.plans.cohorts import Cohort
from cohortforge.plans.flowsheets import FlowsheetMatch, tagged_flowsheet_values
from cohortforge.sources.catalog import Source

# Creatinine: micromoles per liter per milligram per deciliter is 1 / 0.0113122.
CREATININE_MG_PER_UMOL = 0.0113122


@dataclass(frozen=True)
class LabSpec:
    """One lab labeler."""

    labeler_id: str
    description: str
    seeds: tuple[int, ...]
    conversions: tuple[Conversion, ...]
    extreme: str
    direction: str  # "max" for labs that rise, "min" for labs that fall
    tiers: tuple[Tier, ...]
    abnormal_side: str  # "high": above range_high; "low": below range_low
    flowsheet: FlowsheetMatch | None = None
    relative: bool = False  # tiers compare with a creatinine baseline
    derived_count: bool = False  # values come from the neutrophil count
    abnormal_cap: float | None = None  # abnormal also needs a value below this
    threshold_first: bool = False  # abnormal_threshold precedes abnormal_label

    @property
    def limit_col(self) -> str:
        return "range_high" if self.abnormal_side == "high" else "range_low"


def _ratio(v: Column, b: Column) -> Column:
    return F.try_divide(v, b)


def _aki1(v: Column, b: Column) -> Column:
    return (_ratio(v, b) >= F.lit(1.5)) | ((v - b) >= F.lit(26.52))


def _aki2(v: Column, b: Column) -> Column:
    return _ratio(v, b) >= F.lit(2.0)


def _aki3(v: Column, b: Column) -> Column:
    return (_ratio(v, b) >= F.lit(3.0)) | ((v - b) >= F.lit(353.6))


# The default lab labelers. Conversions, thresholds and tiers are the clinical
# definitions as used; potassium in mg/dL is divided by 18 (the glucose factor)
# on purpose, to keep labels comparable with earlier results.
HYPERKALEMIA = LabSpec(
    "hyperkalemia_lab", "Potassium (mmol/L): mild > 5.5, moderate > 6, severe > 7; abnormal above range",
    (40653595, 37074594, 40653596),
    (Conversion((8753, 9557)), Conversion((8840,), (("/", 18.0),))),
    "max_potassium", "max", (Tier("mild", above(5.5)), Tier("moderate", above(6)), Tier("severe", above(7))),
    "high", FlowsheetMatch(("potassium",), "mmol/l"))
HYPOGLYCEMIA = LabSpec(
    "hypoglycemia_lab", "Glucose (mmol/L): mild <= 3.9, moderate < 3.5, severe < 3; abnormal below range",
    (4144235, 1002597),
    (Conversion((8753,)), Conversion((8840, 9028), (("/", 18.0),))),
    "min_glucose", "min",
    (Tier("mild", below(3.9, inclusive=True)), Tier("moderate", below(3.5)), Tier("severe", below(3))),
    "low", FlowsheetMatch(("glucose",), "mg/dl", Conversion((), (("/", 18.0),))))
HYPONATREMIA = LabSpec(
    "hyponatremia_lab", "Sodium (mmol/L): mild <= 135, moderate < 130, severe < 125; abnormal below range",
    (40653762,),
    (Conversion((8753, 9557)),),
    "min_sodium", "min",
    (Tier("mild", below(135, inclusive=True)), Tier("moderate", below(130)), Tier("severe", below(125))),
    "low", FlowsheetMatch(("sodium",), "mmol/l"))
ANEMIA = LabSpec(
    "anemia_lab", "Hemoglobin (g/L): mild < 120, moderate < 110, severe < 70; abnormal below range",
    (37072252,),
    (Conversion((8713,), (("*", 10.0),)), Conversion((8840,), (("/", 100.0),))),
    "min_hgb", "min", (Tier("mild", below(120)), Tier("moderate", below(110)), Tier("severe", below(70))),
    "low", FlowsheetMatch(("hemoglobin", "hgb"), "g/dl", Conversion((), (("*", 10.0),))))
THROMBOCYTOPENIA = LabSpec(
    "thrombocytopenia_lab", "Platelets (10^9/L): mild < 150, moderate < 100, severe < 50; abnormal below range",
    (37037425, 40654106),
    (Conversion((8848, 8961)),),
    "min_platelet", "min", (Tier("mild", below(150)), Tier("moderate", below(100)), Tier("severe", below(50))),
    "low", FlowsheetMatch(("platelet", "plt"), "k/ul"))
AKI = LabSpec(
    "aki_lab", "Creatinine (umol/L) against a baseline: stage 1 ratio >= 1.5 or rise >= 26.52, stage 2 ratio >= 2, "
    "stage 3 ratio >= 3 or rise >= 353.6; abnormal above range",
    (37029387, 4013964, 2212294, 3051825),
    (Conversion((8749,)), Conversion((8840,), (("/", CREATININE_MG_PER_UMOL),)),
     Conversion((8837,), (("*", 0.001), ("/", CREATININE_MG_PER_UMOL)))),
    "max_creatinine", "max", (Tier("aki1", _aki1), Tier("aki2", _aki2), Tier("aki3", _aki3)),
    "high", FlowsheetMatch(("creatinine",), "mg/dl", Conversion((), (("/", CREATININE_MG_PER_UMOL),))),
    relative=True)
NEUTROPENIA = LabSpec(
    "neutropenia_lab", "Absolute neutrophil count (1000/uL): mild < 1.5, moderate < 1, severe < 0.5; abnormal "
    "below range and below 1.5",
    NEUTROPHIL_SEEDS, (), "min_neutrophils", "min",
    (Tier("mild", below(1.5)), Tier("moderate", below(1)), Tier("severe", below(0.5))),
    "low", None, derived_count=True, abnormal_cap=1.5, threshold_first=True)

LAB_SPECS = (HYPERKALEMIA, HYPOGLYCEMIA, NEUTROPENIA, HYPONATREMIA, AKI, ANEMIA, THROMBOCYTOPENIA)
LAB_BY_ID = {s.labeler_id: s for s in LAB_SPECS}

# Creatinine norms by age in days at the window start, in mg/dL: (last day, norm).
# Adults (6935 days and up) get 1.1 when gender_concept_id is 8532, else 1.2.
CREATININE_NORMS = ((14, 0.92), (729, 0.36), (1824, 0.43), (4379, 0.61), (5474, 0.81), (6934, 0.84))
ADULT_NORM_FEMALE = 1.1
ADULT_NORM_OTHER = 1.2
FEMALE_GENDER_CONCEPT = 8532
LOOKBACK_DAYS = 90


def measured_values(source: Source, spec: LabSpec) -> DataFrame:
    """Measurement rows of one lab in its standard unit (``person_id, measurement_datetime, value, ...``)."""
    concepts = expand_concepts(source.table("concept"), source.table("concept_ancestor"), spec.seeds)
    m = source.table("measurement").select("person_id", "measurement_concept_id", "measurement_datetime",
                                           "unit_concept_id", "value_as_number", "range_low", "range_high")
    m = m.where(F.col("unit_concept_id").isin(accepted_units(spec.conversions)))
    return normalize_units(in_concept_set(source.spark, m, "measurement_concept_id", concepts), spec.conversions)


NEUTROPHIL_TAG = "_neutrophil_count"


def lab_values(source: Source, specs: Sequence[LabSpec], flowsheets: DataFrame | None = None,
               carry: Sequence[str] = ()) -> DataFrame:
    """Long lab rows ``person_id, measurement_datetime, tag, value, min_value, range_low, range_high``.

    Measured labs come from one tagged scan of ``measurement``; with an
    extract, flowsheet results of the labs that define a match are added
    (duplicates kept); the neutrophil count is added when requested. The
    concept sets of all requested labs are expanded and fetched together, and
    every read of ``measurement`` is filtered at the scan to the concepts they
    need. Branches that read it again (the neutrophil count, the creatinine
    baseline) scan the Parquet files again with the same pushed filters, which
    costs less than writing the subset out and reading it back. ``carry`` names
    further columns of ``measurement`` to keep, NULL in rows that do not come
    from a single result.
    """
    spark = source.spark
    measured = [s for s in specs if not s.derived_count]
    derived = [s for s in specs if s.derived_count]
    sets = {s.labeler_id: (s.seeds, True) for s in measured}
    if derived:
        sets[NEUTROPHIL_TAG] = (NEUTROPHIL_SEEDS, True)
    tags = tag_concepts(source.table("concept"), source.table("concept_ancestor"), sets)
    rows = bounded_rows(tags, DEFAULT_MAX_IDS)
    facts = source.table("measurement").select("person_id", "measurement_concept_id", "measurement_datetime",
                                               "unit_concept_id", "value_as_number", "range_low", "range_high", *carry)
    if rows is not None:
        needed = {r.concept_id for r in rows}
        if derived:
            needed |= set(WHITE_CELL_CONCEPTS) | set(BAND_CONCEPTS)
        facts = facts.where(isin_ids(F.col("measurement_concept_id"), sorted(needed)))
    parts = []
    if measured:
        units = sorted({u for s in measured for u in accepted_units(s.conversions)})
        m = facts.where(F.col("unit_concept_id").isin(units) & is_number(F.col("value_as_number")))
        lab_tags = tags.where(F.col("tag") != NEUTROPHIL_TAG)
        if rows is None:
            tagged = filter_by_tags(spark, m, "measurement_concept_id", lab_tags)
        else:
            mine = [r for r in rows if r.tag != NEUTROPHIL_TAG]
            tagged = tagged_by_rows(spark, m, "measurement_concept_id", mine)
        unit, tag = F.col("unit_concept_id"), F.col("tag")

        def per_tag(x: Column) -> Column:
            out = None
            for s in measured:
                branch = F.when(tag == s.labeler_id, convert(x, unit, s.conversions))
                out = branch if out is None else F.coalesce(out, branch)
            return out

        value = per_tag(F.col("value_as_number"))
        parts.append(tagged.select("person_id", "measurement_datetime", "tag", value.alias("value"),
                                   per_tag(F.col("range_low")).alias("range_low"),
                                   per_tag(F.col("range_high")).alias("range_high"), *carry)
                     .where(F.col("value").isNotNull()))
        matches = [(s.labeler_id, s.flowsheet) for s in measured if s.flowsheet is not None]
        if flowsheets is not None and matches:
            parts.append(tagged_flowsheet_values(flowsheets, matches))
    for s in derived:
        if rows is None:
            ids = tags.where(F.col("tag") == NEUTROPHIL_TAG).select("concept_id")
        else:
            ids = [r.concept_id for r in rows if r.tag == NEUTROPHIL_TAG]
        parts.append(neutrophil_count(facts, ids).select(
            "person_id", "measurement_datetime", F.lit(s.labeler_id).alias("tag"),
            F.col("neutrophil_value").alias("value"), "min_value", "range_low", "range_high"))
    out = None
    for p in parts:
        if "min_value" not in p.columns:
            p = p.withColumn("min_value", F.col("value"))
        for c in set(carry) - set(p.columns):
            p = p.withColumn(c, F.lit(None).cast(facts.schema[c].dataType))
        p = p.select("person_id", "measurement_datetime", "tag", "value", "min_value", "range_low", "range_high", *carry)
        out = p if out is None else out.unionByName(p)
    return out


def neutrophil_values(source: Source) -> DataFrame:
    """The neutrophil count of every (person, time) with neutrophil, band or white-cell results."""
    ids = expand_concepts(source.table("concept"), source.table("concept_ancestor"), NEUTROPHIL_SEEDS)
    rows = bounded_rows(ids, DEFAULT_MAX_IDS)
    found = ids if rows is None else [r.concept_id for r in rows]
    return neutrophil_count(source.table("measurement"), found)


def creatinine_norm(age_days: Column, gender: Column) -> Column:
    """Creatinine norm in mg/dL by age and gender; NULL for a negative or NULL age or an adult of NULL gender."""
    out = F.when(age_days.isNull() | (age_days < 0), F.lit(None).cast("double"))
    for last, norm in CREATININE_NORMS:
        out = out.when(age_days <= last, F.lit(norm))
    return (out.when(gender == F.lit(FEMALE_GENDER_CONCEPT), F.lit(ADULT_NORM_FEMALE))
            .when(gender.isNotNull(), F.lit(ADULT_NORM_OTHER)))


def creatinine_baseline(cohort: Cohort, source: Source, creatinine: DataFrame,
                        days: int = LOOKBACK_DAYS, name: str = "baseline_creatinine") -> DataFrame:
    """Per window: the lowest creatinine in ``[start - days, start)``, else the age and sex norm.

    ``creatinine`` holds ``person_id, measurement_datetime, value`` in umol/L.
    The norm is divided by 0.0113122 to convert it from mg/dL.
    """
    return or_norm(cohort, source, lookback_minimum(cohort.keys(), creatinine, days, name, cohort.spec), [name])


def or_norm(cohort: Cohort, source: Source, lowest: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per window, the columns ``names`` of ``lowest`` in umol/L, with the age and sex norm where they are NULL."""
    person = source.table("person").select("person_id", "birth_datetime", "gender_concept_id")
    joined = lowest.join(person, "person_id", "left")
    age = calendar_days(F.col("birth_datetime"), F.col(cohort.start))
    norm = creatinine_norm(age, F.col("gender_concept_id")) / F.lit(CREATININE_MG_PER_UMOL)
    return joined.select(*cohort.key, *[F.coalesce(F.col(name), norm).alias(name) for name in names])


def lab_labels(cohort: Cohort, source: Source, specs: Sequence[LabSpec] = LAB_SPECS,
               flowsheets: DataFrame | None = None) -> DataFrame:
    """The 14 columns of each lab labeler, in the order of ``specs``, one row per window.

    Columns are prefixed with the labeler id: the extreme, then for each tier
    ``_measurement``, ``_measurement_datetime`` and ``_label``, then the
    abnormal group with its threshold. With no crossing a tier's label is 0
    and its other columns NULL, so "never measured" is also 0.
    """
    relative = [s for s in specs if s.relative]
    values = lab_values(source, specs, flowsheets)
    windows = cohort.keys()
    carry: list[str] = []
    baseline = F.lit(None).cast("double")
    if relative:
        creatinine = values.where(F.col("tag") == relative[0].labeler_id)
        windows = creatinine_baseline(cohort, source, creatinine, name="_baseline")
        carry = ["_baseline"]
        baseline = F.col("_baseline")
    t, v, tag = F.col("measurement_datetime"), F.col("value"), F.col("tag")
    aggs = []
    for s in specs:
        mine = tag == F.lit(s.labeler_id)
        extreme_src = F.col("min_value") if s.derived_count else v
        extreme = F.max(F.when(mine, extreme_src)) if s.direction == "max" else F.min(F.when(mine, extreme_src))
        aggs.append(extreme.alias(f"{s.labeler_id}_{s.extreme}"))
        b = baseline if s.relative else F.lit(None).cast("double")
        for tier in s.tiers:
            aggs.append(first_crossing(mine & tier.test(v, b), t, v, s.direction).alias(f"_{s.labeler_id}_{tier.name}"))
        limit = F.col(s.limit_col)
        abnormal = (v > limit) if s.abnormal_side == "high" else (v < limit)
        if s.abnormal_cap is not None:
            abnormal = abnormal & (v < F.lit(s.abnormal_cap))
        side = "max" if s.abnormal_side == "high" else "min"
        aggs.append(first_crossing(mine & abnormal, t, v, side, limit).alias(f"_{s.labeler_id}_abnormal"))
    out = aggregate_windows(windows, values, "measurement_datetime", aggs, cohort.spec, carry=carry,
                            windows=cohort.keys())
    cols = []
    for s in specs:
        cols.append(F.col(f"{s.labeler_id}_{s.extreme}"))
        for tier in s.tiers:
            cols += crossing_columns(F.col(f"_{s.labeler_id}_{tier.name}"), f"{s.labeler_id}_{tier.name}")
        cols += crossing_columns(F.col(f"_{s.labeler_id}_abnormal"), f"{s.labeler_id}_abnormal", with_limit=True,
                                 threshold_first=s.threshold_first)
    return out.select(*cohort.key, *cols)


def lab_label(cohort: Cohort, source: Source, labeler_id: str, flowsheets: DataFrame | None = None) -> DataFrame:
    """One lab labeler by id."""
    return lab_labels(cohort, source, [LAB_BY_ID[labeler_id]], flowsheets)
