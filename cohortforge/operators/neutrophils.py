"""Absolute neutrophil counts from neutrophil, band and white-cell results.

The three series are matched on person and exact time. Percentages are turned
into counts with the white-cell count taken at that same time, so a percentage
without one is NULL. Every combination of the three series at one time is
kept, as a full outer match would give, without repeats, and combinations with
nothing measured are dropped.

The rows of one (person, time) are gathered by one aggregation over a single
scan; the combinations are then built with array functions inside the task.
Groups are as fine as a single timestamp of one patient, and each series is
gathered as a set: the result keeps distinct combinations only, so repeated
results are dropped map-side, before the shuffle, and a group holds no more
than its distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.operators.concepts import isin_ids

# White-cell count concepts (no descendants) and their units: 8848 and 8961 are
# thousands per microliter, 8647 is per microliter.
WHITE_CELL_CONCEPTS = (3000905, 4298431, 3010813)
WHITE_CELL_UNITS = (8848, 8961, 8647)
# Band concepts (no descendants): 3035839 is percent of leukocytes, 3018199 a count.
BAND_PERCENT_CONCEPT = 3035839
BAND_COUNT_CONCEPT = 3018199
BAND_CONCEPTS = (BAND_PERCENT_CONCEPT, BAND_COUNT_CONCEPT)
# Neutrophil seed concepts (expanded with valid descendants) and accepted units:
# 8848 and 8961 thousands per microliter, 8784 cells per microliter, 8554 percent.
NEUTROPHIL_SEEDS = (37045722, 37049637)
NEUTROPHIL_UNITS = (8848, 8554, 8784, 8961)
PERCENT_UNIT = 8554
CELLS_PER_MICROLITER = 8784
PER_MICROLITER = 8647


def _percent_of_w(x: str) -> str:
    return f"CASE WHEN {x} <= 100 THEN {x} / 100 * w.w WHEN {x} > 100 THEN CAST(NULL AS DOUBLE) END"


def neutrophil_count(measurement: DataFrame, neutrophil_ids: list[int] | DataFrame) -> DataFrame:
    """``person_id, measurement_datetime, neutrophil_value, min_value, range_low, range_high``.

    ``neutrophil_value`` is neutrophils plus bands, a missing one counting as 0,
    or the white-cell count when both are missing; ``min_value`` is the same sum
    but NULL when both are missing. Only neutrophil rows carry reference limits.
    """
    concept, unit = F.col("measurement_concept_id"), F.col("unit_concept_id")
    is_w = concept.isin(list(WHITE_CELL_CONCEPTS)) & unit.isin(list(WHITE_CELL_UNITS))
    is_b = concept.isin(list(BAND_CONCEPTS))
    if isinstance(neutrophil_ids, DataFrame):  # a set too large to fetch is joined instead
        listed = neutrophil_ids.select(F.col("concept_id").alias("measurement_concept_id"), F.lit(True).alias("_listed"))
        measurement = measurement.join(listed.distinct(), "measurement_concept_id", "left")
        in_set = F.coalesce(F.col("_listed"), F.lit(False))
    else:
        in_set = isin_ids(concept, neutrophil_ids)
    is_n = in_set & unit.isin(list(NEUTROPHIL_UNITS))
    rows = measurement.where(is_w | is_b | is_n).select(
        "person_id", "measurement_datetime", "value_as_number", "range_low", "range_high",
        is_w.alias("is_w"), is_b.alias("is_b"), is_n.alias("is_n"), concept.alias("c"), unit.alias("u"))
    x = F.col("value_as_number")
    w_value = F.when(F.col("u") == PER_MICROLITER, x / F.lit(1000.0)).otherwise(x)
    grouped = rows.groupBy("person_id", "measurement_datetime").agg(
        F.collect_set(F.when(F.col("is_w"), F.struct(w_value.alias("w")))).alias("ws"),
        F.collect_set(F.when(F.col("is_n"), F.struct(x.alias("x"), F.col("u").alias("u"),
                                                       F.col("range_low").alias("lo"),
                                                       F.col("range_high").alias("hi")))).alias("ns"),
        F.collect_set(F.when(F.col("is_b"), F.struct(x.alias("x"), F.col("u").alias("u"),
                                                       F.col("c").alias("c")))).alias("bs"),
    )
    null_w = "array(named_struct('w', CAST(NULL AS DOUBLE)))"
    ws_or_null = f"IF(size(ws) = 0, {null_w}, ws)"
    n_direct = (f"named_struct('n', IF(r.u = {CELLS_PER_MICROLITER}, r.x / 1000, r.x), "
                f"'lo', IF(r.u = {CELLS_PER_MICROLITER}, r.lo / 1000, r.lo), "
                f"'hi', IF(r.u = {CELLS_PER_MICROLITER}, r.hi / 1000, r.hi))")
    n_percent = (f"transform({ws_or_null}, w -> named_struct('n', {_percent_of_w('r.x')}, "
                 f"'lo', {_percent_of_w('r.lo')}, 'hi', {_percent_of_w('r.hi')}))")
    n_values = f"flatten(transform(ns, r -> IF(r.u = {PERCENT_UNIT}, {n_percent}, array({n_direct}))))"
    b_percent = (f"transform({ws_or_null}, w -> named_struct('b', "
                 f"IF(r.x <= 100, r.x / 100 * w.w, CAST(NULL AS DOUBLE))))")
    b_other = (f"array(named_struct('b', IF(r.c = {BAND_COUNT_CONCEPT} AND r.u = {CELLS_PER_MICROLITER}, "
               f"r.x / 1000, CAST(NULL AS DOUBLE))))")
    b_values = f"flatten(transform(bs, r -> IF(r.c = {BAND_PERCENT_CONCEPT}, {b_percent}, {b_other})))"
    null_n = "array(named_struct('n', CAST(NULL AS DOUBLE), 'lo', CAST(NULL AS DOUBLE), 'hi', CAST(NULL AS DOUBLE)))"
    null_b = "array(named_struct('b', CAST(NULL AS DOUBLE)))"
    combos = grouped.select(
        "person_id", "measurement_datetime",
        F.expr(f"IF(size(ns) = 0, {null_n}, {n_values})").alias("n_arr"),
        F.expr(f"IF(size(bs) = 0, {null_b}, {b_values})").alias("b_arr"),
        F.expr(ws_or_null).alias("w_arr"),
    )
    exploded = (combos
                .select("*", F.explode("n_arr").alias("nn")).select("*", F.explode("b_arr").alias("bb"))
                .select("*", F.explode("w_arr").alias("ww"))
                .select("person_id", "measurement_datetime", F.col("nn.n").alias("n"), F.col("nn.lo").alias("lo"),
                        F.col("nn.hi").alias("hi"), F.col("bb.b").alias("b"), F.col("ww.w").alias("w"))
                .where(F.col("n").isNotNull() | F.col("b").isNotNull() | F.col("w").isNotNull())
                .distinct())
    summed = F.coalesce(F.col("n"), F.lit(0.0)) + F.coalesce(F.col("b"), F.lit(0.0))
    has_nb = F.col("n").isNotNull() | F.col("b").isNotNull()
    return exploded.select(
        "person_id", "measurement_datetime",
        F.when(has_nb, summed).otherwise(F.col("w")).alias("neutrophil_value"),
        F.when(has_nb, summed).alias("min_value"),
        F.col("lo").alias("range_low"), F.col("hi").alias("range_high"),
    )
