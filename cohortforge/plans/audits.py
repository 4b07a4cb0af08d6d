"""Checks of a site's lab data before its labels are trusted.

The unit audit lists in which concepts and units the results of each lab
labeler arrive and which of them it drops. The flowsheet report shows how many
labels would change if flowsheet results were added, so that a site can decide
whether the costly extract pays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.operators.concepts import in_concept_set, tag_concepts
from cohortforge.operators.neutrophils import (BAND_CONCEPTS, BAND_COUNT_CONCEPT, BAND_PERCENT_CONCEPT,
                                               CELLS_PER_MICROLITER, NEUTROPHIL_UNITS, WHITE_CELL_CONCEPTS,
                                               WHITE_CELL_UNITS)
from cohortforge.operators.units import accepted_units, is_number
from cohortforge.operators.windows import aggregate_windows
from cohortforge.plans import labs
from cohortforge.plans.cohorts import Cohort
from cohortforge.session import reuse
from cohortforge.sources.catalog import Source

# Parts of the neutrophil labeler's concept set that are used without descendants.
BLOOD_CELLS = "blood cells"


def _unit_rules(spec: labs.LabSpec) -> Column:
    """Whether the labeler uses a result of this concept, from this part of its set, in this unit."""
    concept, unit = F.col("measurement_concept_id"), F.col("unit_concept_id")
    if not spec.derived_count:
        return unit.isin(accepted_units(spec.conversions))
    return (((F.col("part") == spec.labeler_id) & unit.isin(list(NEUTROPHIL_UNITS)))
            | (concept.isin(list(WHITE_CELL_CONCEPTS)) & unit.isin(list(WHITE_CELL_UNITS)))
            | (concept == BAND_PERCENT_CONCEPT)
            | ((concept == BAND_COUNT_CONCEPT) & (unit == CELLS_PER_MICROLITER)))


def lab_unit_audit(source: Source, specs: Sequence[labs.LabSpec] = labs.LAB_SPECS) -> DataFrame:
    """Results per labeler, concept and unit, with ``unit_accepted`` 1 where the labeler uses them, else 0.

    ``n_results`` counts distinct ``measurement_id``, so a result sent again
    counts once; ``n_without_value`` are those whose value is NULL or NaN. A
    NULL unit is a group of its own. Names missing from the vocabulary are NULL.

    There are few groups and some are huge, so results are first reduced to one
    row per id, which spreads a common unit over all tasks, and then counted.
    """
    parts = {spec.labeler_id: (spec.seeds, True) for spec in specs}
    if any(spec.derived_count for spec in specs):
        parts[BLOOD_CELLS] = (WHITE_CELL_CONCEPTS + BAND_CONCEPTS, False)
    concept = source.table("concept")
    tags = reuse(tag_concepts(concept, source.table("concept_ancestor"), parts))
    results = source.table("measurement").select("measurement_id", "measurement_concept_id", "unit_concept_id",
                                                 is_number(F.col("value_as_number")).alias("valued"))
    groups = ["measurement_concept_id", "unit_concept_id"]
    counts = (in_concept_set(source.spark, results, "measurement_concept_id", tags.select("concept_id").distinct())
              .groupBy(*groups, "measurement_id").agg(F.max("valued").alias("valued"))
              .groupBy(*groups).agg(F.count("*").alias("n_results"), F.count_if(~F.col("valued")).alias("n_without_value")))

    derived = [spec.labeler_id for spec in specs if spec.derived_count]
    labeler = F.when(F.col("part") == BLOOD_CELLS, F.lit(derived[0] if derived else None)).otherwise(F.col("part"))
    accepted = F.coalesce(*[F.when(F.col("labeler_id") == spec.labeler_id, _unit_rules(spec)) for spec in specs],
                          F.lit(False))
    parted = tags.select(F.col("concept_id").alias("measurement_concept_id"), F.col("tag").alias("part"))
    audited = (counts.join(parted, "measurement_concept_id").withColumn("labeler_id", labeler)
               .groupBy("labeler_id", *groups, "n_results", "n_without_value")
               .agg(F.max(accepted.cast("long")).alias("unit_accepted")))

    def names(key: str, name: str) -> DataFrame:
        return concept.select(F.col("concept_id").alias(key), F.col("concept_name").alias(name))

    return (audited.join(names("measurement_concept_id", "concept_name"), "measurement_concept_id", "left")
            .join(names("unit_concept_id", "unit_name"), "unit_concept_id", "left")
            .select("labeler_id", *groups, "concept_name", "unit_name", "unit_accepted", "n_results", "n_without_value"))


def flowsheet_gain(cohort: Cohort, source: Source, flowsheets: DataFrame) -> DataFrame:
    """Per lab labeler that can use flowsheets: the results there, and the windows whose labels they change.

    ``n_lab_results`` (distinct ids) and ``n_flowsheet_results`` count all usable
    results. Of the windows, ``n_measured`` have an extreme value without
    flowsheets and ``n_newly_measured`` only with them; ``n_label_gained`` and
    ``n_label_lost`` have the mildest label only with or only without them. A
    kidney injury label can be lost, as flowsheets may lower the baseline.

    The usable results of both sources are stored once, marked by whether they
    have a ``measurement_id``. Every figure comes from those rows, and one
    aggregate labels each window both ways.
    """
    specs = [spec for spec in labs.LAB_SPECS if spec.flowsheet is not None]
    values = reuse(labs.lab_values(source, specs, flowsheets, carry=["measurement_id"])
                   .select("person_id", "measurement_datetime", "tag", "value", "measurement_id"))
    measured, v = F.col("measurement_id").isNotNull(), F.col("value")
    results = (values.groupBy("tag", "measurement_id").agg(F.count("*").alias("n")).groupBy("tag")
               .agg(F.count("measurement_id").alias("n_lab_results"),
                    F.coalesce(F.sum(F.when(~measured, F.col("n"))), F.lit(0)).alias("n_flowsheet_results")))

    creatinine = values.where(F.col("tag") == labs.AKI.labeler_id)
    lowest = aggregate_windows(cohort.keys(), creatinine, "measurement_datetime",
                               [F.min(F.when(measured, v)).alias("_without"), F.min(v).alias("_with")], cohort.spec,
                               lookback_days=labs.LOOKBACK_DAYS, until_start=True)
    windows = labs.or_norm(cohort, source, lowest, ["_without", "_with"])
    aggs = []
    for spec in specs:
        for way, rows in (("_without", measured), ("_with", F.lit(True))):
            mine = (F.col("tag") == spec.labeler_id) & rows
            mild = mine & spec.tiers[0].test(v, F.col(way))
            aggs += [F.max(F.when(mine, True)).alias(f"{spec.labeler_id}{way}_any"),
                     F.max(F.when(mild, True)).alias(f"{spec.labeler_id}{way}_mild")]
    labeled = aggregate_windows(windows, values, "measurement_datetime", aggs, cohort.spec,
                                carry=["_without", "_with"], windows=cohort.keys())

    def only(labeler: str, one: str, other: str, what: str) -> Column:
        return F.count_if(F.col(f"{labeler}{one}_{what}").isNotNull() & F.col(f"{labeler}{other}_{what}").isNull())

    rows = [F.struct(F.lit(spec.labeler_id).alias("labeler_id"),
                     F.count(f"{spec.labeler_id}_without_any").alias("n_measured"),
                     only(spec.labeler_id, "_with", "_without", "any").alias("n_newly_measured"),
                     only(spec.labeler_id, "_with", "_without", "mild").alias("n_label_gained"),
                     only(spec.labeler_id, "_without", "_with", "mild").alias("n_label_lost")) for spec in specs]
    changes = labeled.agg(F.array(*rows).alias("_rows")).select(F.inline("_rows"))
    return (changes.join(results.withColumnRenamed("tag", "labeler_id"), "labeler_id", "left")
            .select("labeler_id", *[F.coalesce(n, F.lit(0)).alias(n) for n in (
                "n_lab_results", "n_flowsheet_results", "n_measured", "n_newly_measured", "n_label_gained",
                "n_label_lost")]))
