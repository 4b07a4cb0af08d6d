"""Label tables: the cohort left-joined to a chosen set of labelers.

Labelers are grouped into families that read the same table. A family
computes all of its requested labelers in one plan (one scan, one window join,
one aggregate), and each family's result, one row per window key, is
left-joined to the cohort on that key. Extra cohort columns appear once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.operators.neutrophils import BAND_CONCEPTS, WHITE_CELL_CONCEPTS
from cohortforge.plans import demographics, diagnoses, labs, operational
from cohortforge.plans.cohorts import Cohort
from cohortforge.plans.diagnoses import DIAGNOSIS_BY_ID, DIAGNOSIS_SPECS
from cohortforge.plans.labs import LAB_BY_ID, LAB_SPECS
from cohortforge.sources.catalog import Source

LabelFn = Callable[[Cohort, Source], DataFrame]


@dataclass(frozen=True)
class Labeler:
    """A labeler: its id, a one-line description, its family and output columns."""

    labeler_id: str
    description: str
    family: str
    columns: tuple[str, ...]
    fn: LabelFn | None = field(default=None, compare=False)


def _lab_columns(spec: labs.LabSpec) -> tuple[str, ...]:
    p = spec.labeler_id
    cols = [f"{p}_{spec.extreme}"]
    for tier in spec.tiers:
        cols += [f"{p}_{tier.name}_measurement", f"{p}_{tier.name}_measurement_datetime", f"{p}_{tier.name}_label"]
    tail = ["abnormal_measurement", "abnormal_measurement_datetime"]
    tail += ["abnormal_threshold", "abnormal_label"] if spec.threshold_first else ["abnormal_label",
                                                                                 "abnormal_threshold"]
    return tuple(cols + [f"{p}_{c}" for c in tail])


_BASE = {
    "age": Labeler("age", "Age in days at the window start, with pediatric and adult age groups", "age",
                   ("age_days", "pediatric_age_group", "age_group")),
    "sex": Labeler("sex", "Name of the patient's gender concept", "names", ("sex",)),
    "race": Labeler("race", "Name of the patient's race concept", "names", ("race",)),
    "mortality": Labeler("mortality", "1 if the patient died between the dates of the window start and end",
                         "mortality", ("mortality_label", "death_date")),
    "los_7": Labeler("los_7", "Length of stay in calendar days, and 1 if it is at least 7", "los",
                     ("los_days", "los_7_label")),
    "icu_admission": Labeler("icu_admission", "1 if an intensive care ward stay starts in the window", "icu",
                             ("icu_admission_label", "icu_start_datetime")),
}
_LABS = {s.labeler_id: Labeler(s.labeler_id, s.description, "labs", _lab_columns(s)) for s in LAB_SPECS}
_DX = {s.labeler_id: Labeler(s.labeler_id, s.description, "dx", (f"{s.labeler_id}_label",
                                                                f"{s.labeler_id}_start_datetime"))
       for s in DIAGNOSIS_SPECS}
_ALL = {**_BASE, **_LABS, **_DX}

# The default labelers, in the order their columns appear.
DEFAULT_ORDER = ("age", "sex", "race", "mortality", "los_7", "icu_admission", "hyperkalemia_lab",
                 "hypoglycemia_lab", "neutropenia_lab", "hyponatremia_lab", "aki_lab", "anemia_lab",
                 "thrombocytopenia_lab", "hypoglycemia_dx", "aki_dx", "anemia_dx", "hyperkalemia_dx",
                 "hyponatremia_dx", "thrombocytopenia_dx", "neutropenia_dx")
DEFAULT_LABELERS = tuple(_ALL[i] for i in DEFAULT_ORDER)
DEFAULT_COLUMNS = tuple(c for lab in DEFAULT_LABELERS for c in lab.columns)

# Opt-in labelers, outside the defaults. Readmission looks at the next window
# of the same person, so it must run on the full cohort before any sampling.
READMISSION = Labeler("readmission_30", "Days to the person's next window and 1 if 0 to 30", "readmission",
                      ("readmission_30_label", "readmission_window"))
OPTIONAL_LABELERS = {READMISSION.labeler_id: READMISSION}


def custom_labeler(labeler_id: str, description: str, fn: LabelFn, columns: Sequence[str]) -> Labeler:
    """A user labeler: ``fn(cohort, source)`` returns the window key plus ``columns``."""
    return Labeler(labeler_id, description, "custom", tuple(columns), fn)


def select_labelers(labeler_ids: Sequence[str] | None = None, exclude_labeler_ids: Sequence[str] | None = None,
                    extra: Sequence[Labeler] = ()) -> list[Labeler]:
    """Resolve a request to labelers, in the order asked.

    ``None`` means all defaults (plus ``extra``) and ``[]`` none. Exclusions
    apply first and unknown excluded ids are ignored; an unknown id that
    remains raises ``ValueError``; repeats count once.
    """
    known = {**_ALL, **OPTIONAL_LABELERS, **{lab.labeler_id: lab for lab in extra}}
    wanted = list(DEFAULT_ORDER) + [lab.labeler_id for lab in extra] if labeler_ids is None else list(labeler_ids)
    excluded = set(exclude_labeler_ids or ())
    out, seen = [], set()
    for lid in wanted:
        if lid in excluded or lid in seen:
            continue
        if lid not in known:
            raise ValueError(f"unknown labeler id {lid!r}")
        seen.add(lid)
        out.append(known[lid])
    return out


def _family_frames(cohort: Cohort, source: Source, chosen: Sequence[Labeler],
                   flowsheets: DataFrame | None) -> list[DataFrame]:
    ids = [lab.labeler_id for lab in chosen]
    frames = []
    if "age" in ids:
        frames.append(demographics.age_labels(cohort, source))
    names = [i for i in ids if i in ("sex", "race")]
    if names:
        frames.append(demographics.name_labels(cohort, source, names))
    if "mortality" in ids:
        frames.append(operational.mortality_label(cohort, source))
    if "icu_admission" in ids:
        frames.append(operational.icu_admission_label(cohort, source))
    if "readmission_30" in ids:
        frames.append(operational.readmission_label(cohort, source))
    lab_specs = [LAB_BY_ID[i] for i in ids if i in LAB_BY_ID]
    if lab_specs:
        frames.append(labs.lab_labels(cohort, source, lab_specs, flowsheets))
    dx_specs = [DIAGNOSIS_BY_ID[i] for i in ids if i in DIAGNOSIS_BY_ID]
    if dx_specs:
        frames.append(diagnoses.diagnosis_labels(cohort, source, dx_specs))
    for lab in chosen:
        if lab.family == "custom":
            frames.append(checked_custom_result(cohort, source, lab))
    return frames


def checked_custom_result(cohort: Cohort, source: Source, labeler: Labeler) -> DataFrame:
    """A user labeler's result, after checking that it repeats no window key."""
    result = labeler.fn(cohort, source).select(*cohort.key, *labeler.columns)
    repeated = (result.groupBy(*cohort.key).count().where(F.col("count") > 1).limit(1).count())
    if repeated:
        raise ValueError(f"labeler {labeler.labeler_id!r} returned a window key more than once")
    return result


def label_cohort(cohort: Cohort, source: Source, labeler_ids: Sequence[str] | None = None,
                 exclude_labeler_ids: Sequence[str] | None = None, flowsheets: DataFrame | None = None,
                 extra: Sequence[Labeler] = ()) -> DataFrame:
    """The cohort with the columns of the chosen labelers, one row per cohort row.

    Defaults to the 20 default labelers, which on a three-column cohort give
    126 columns. ``flowsheets`` adds flowsheet lab results to the lab labelers.
    """
    chosen = select_labelers(labeler_ids, exclude_labeler_ids, extra)
    base = cohort.df
    if any(lab.labeler_id == "los_7" for lab in chosen):
        base = base.select("*", *operational.los_columns(cohort))
    out = base
    for frame in _family_frames(cohort, source, chosen, flowsheets):
        out = out.join(frame, cohort.key, "left")
    label_cols = [c for lab in chosen for c in lab.columns]
    keep = [c for c in cohort.df.columns if c not in label_cols]
    return out.select(*keep, *label_cols)


def list_labelers(spark: SparkSession, source: Source) -> DataFrame:
    """The 20 default labelers with position, description and concept count.

    ``concept_count`` is the size of the expanded set of all seed concepts a
    lab or diagnosis labeler uses (for kidney injury the baseline shares them;
    for neutropenia the white-cell and band concepts are included); NULL for
    the other labelers.
    """
    seeds = []
    for spec in LAB_SPECS:
        extra = WHITE_CELL_CONCEPTS + BAND_CONCEPTS if spec.derived_count else ()
        seeds += [(spec.labeler_id, int(s)) for s in (*spec.seeds, *extra)]
    seeds += [(spec.labeler_id, int(s)) for spec in DIAGNOSIS_SPECS for s in spec.seeds]
    seed_df = spark.createDataFrame(seeds, "labeler_id string, seed bigint")
    concept = source.table("concept")
    ancestor = source.table("concept_ancestor")
    present = seed_df.join(concept.select(F.col("concept_id").alias("seed")), "seed").select(
        "labeler_id", F.col("seed").alias("concept_id"))
    valid = concept.where(F.col("invalid_reason").isNull()).select("concept_id")
    below = (seed_df.join(ancestor.select(F.col("ancestor_concept_id").alias("seed"),
                                          F.col("descendant_concept_id").alias("concept_id")), "seed")
             .join(valid, "concept_id", "left_semi").select("labeler_id", "concept_id"))
    counts = present.unionByName(below).distinct().groupBy("labeler_id").agg(F.count("*").alias("_n"))
    rows = [(lab.labeler_id, i + 1, lab.description, lab.family in ("labs", "dx"))
            for i, lab in enumerate(DEFAULT_LABELERS)]
    listing = spark.createDataFrame(rows, "labeler_id string, position bigint, description string, counted boolean")
    joined = listing.join(counts, "labeler_id", "left")
    count = F.when(F.col("counted"), F.coalesce(F.col("_n"), F.lit(0))).cast("long")
    return joined.select("labeler_id", "position", "description", count.alias("concept_count")).orderBy("position")


def label_subset(cohort: Cohort, source: Source, labeler_ids: Sequence[str] | None = None,
                 exclude_labeler_ids: Sequence[str] | None = None, flowsheets: DataFrame | None = None) -> DataFrame:
    """The cohort labeled by a chosen subset of labelers; see :func:`select_labelers` for the rules."""
    return label_cohort(cohort, source, labeler_ids, exclude_labeler_ids, flowsheets)
