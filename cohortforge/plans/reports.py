"""Reports over a label table: outcome prevalence and lab distributions.

Each reads the label table once. Prevalence and the approximate distribution
reduce it with one aggregation over all columns at once and then unpivot. The
exact distribution counts equal values per column first and ranks them with
:func:`cohortforge.operators.quantiles.exact_quantiles`, so no task ever holds
a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.operators.quantiles import exact_quantiles
from cohortforge.plans.cohorts import INPATIENT_VISIT_CONCEPTS
from cohortforge.plans.labs import LAB_SPECS
from cohortforge.session import reuse

QUANTILES = (0.5, 0.025, 0.975)


def label_columns(columns: Sequence[str]) -> list[str]:
    """Columns whose name ends in ``_label``."""
    return [c for c in columns if c.endswith("_label")]


def extreme_columns(columns: Sequence[str]) -> list[str]:
    """Lab extreme columns: names containing ``_min_`` or ``_max_``."""
    return [c for c in columns if "_min_" in c or "_max_" in c]


def _unpivot(row_df: DataFrame, names: Sequence[str], fields: Sequence[str], name_col: str) -> DataFrame:
    structs = [F.struct(F.lit(n).alias(name_col), *[F.col(f"{n}__{f}").alias(f) for f in fields]) for n in names]
    return row_df.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def outcome_prevalence(labeled: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per label column: ``n_positive`` (rows equal to 1) and ``pct_positive`` of all rows.

    The percent is rounded to one decimal, halves to even. A NULL label is not
    positive.
    """
    cols = list(columns) if columns is not None else label_columns(labeled.columns)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count(F.when(F.col(c) == 1, F.lit(1))).alias(f"{c}__n_positive")
             for c in cols]
    totals = labeled.agg(*aggs)
    for c in cols:
        pct = F.try_divide(F.col(f"{c}__n_positive"), F.col("_n")) * F.lit(100.0)
        totals = totals.withColumn(f"{c}__pct_positive", F.bround(pct, 1))
    return _unpivot(totals, cols, ["n_positive", "pct_positive"], "outcome")


def lab_distribution(labeled: DataFrame, columns: Sequence[str] | None = None, exact: bool = True,
                     accuracy: int = 10_000) -> DataFrame:
    """Per extreme column: ``pct_measured``, ``median``, ``q025`` and ``q975``.

    With ``exact`` the percentiles interpolate linearly between order
    statistics and all four figures are rounded to one decimal, halves to even;
    they are found by rank over value counts, in a few passes. Otherwise they
    are approximate (each an actual value whose rank is within
    ``n / accuracy`` of the exact rank) and nothing is rounded; that variant
    is one pass with a bounded sketch per task.
    """
    cols = list(columns) if columns is not None else extreme_columns(labeled.columns)
    if exact:
        return _exact_distribution(labeled, cols)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        aggs.append(F.count(F.col(c)).alias(f"{c}__measured"))
        aggs.append(F.percentile_approx(F.col(c), list(QUANTILES), accuracy).alias(f"{c}__q"))
    totals = labeled.agg(*aggs)
    fields = ["pct_measured", "median", "q025", "q975"]
    for c in cols:
        pct = F.try_divide(F.col(f"{c}__measured"), F.col("_n")) * F.lit(100.0)
        figures = [pct] + [F.col(f"{c}__q")[i] for i in range(len(QUANTILES))]
        for name, fig in zip(fields, figures):
            totals = totals.withColumn(f"{c}__{name}", fig.cast("double"))
    return _unpivot(totals, cols, fields, "component")


def _exact_distribution(labeled: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact coverage and percentiles, rounded to one decimal, halves to even.

    The table is turned into (column, value) counts, NULL included, once;
    those counts are stored (or cached) because the quantile operator reads
    them twice. Coverage is the non-NULL count over all rows.
    """
    spark = labeled.sparkSession
    pairs = F.array(*[F.struct(F.lit(c).alias("component"), F.col(c).cast("double").alias("value")) for c in cols])
    long = labeled.select(F.explode(pairs).alias("_r")).select("_r.*")
    counts = reuse(long.groupBy("component", "value").agg(F.count(F.lit(1)).alias("_cnt")))
    rows = counts.groupBy("component").agg(F.sum("_cnt").alias("_all"))
    found = exact_quantiles(counts.where(F.col("value").isNotNull()), "component", "value", "_cnt", QUANTILES)
    names = spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "_pos int, component string")
    out = names.join(rows, "component", "left").join(found, "component", "left")
    pct = F.try_divide(F.coalesce(F.col("n"), F.lit(0)).cast("double"), F.col("_all")) * F.lit(100.0)
    figures = [pct] + [F.col(f"q{i}") for i in range(len(QUANTILES))]
    fields = ["pct_measured", "median", "q025", "q975"]
    return (out.orderBy("_pos")
            .select("component", *[F.bround(fig.cast("double"), 1).alias(name) for name, fig in zip(fields, figures)]))


def dx_lab_agreement(labeled: DataFrame) -> DataFrame:
    """Per outcome and lab tier: windows with both labels, one of them, or neither, and Cohen's kappa.

    A patient who was never measured counts as not lab positive.
    """
    pairs = [(spec.labeler_id.removesuffix("_lab"), tier, f"{spec.labeler_id}_{tier}_label")
             for spec in LAB_SPECS for tier in [*(t.name for t in spec.tiers), "abnormal"]]
    counts = []
    for outcome, tier, lab in pairs:
        sick, coded = (F.coalesce(F.col(c) == 1, F.lit(False)) for c in (lab, f"{outcome}_dx_label"))
        cells = {"n_both": sick & coded, "n_lab_only": sick & ~coded, "n_dx_only": ~sick & coded,
                 "n_neither": ~sick & ~coded}
        counts.append(F.struct(F.lit(outcome).alias("outcome"), F.lit(tier).alias("tier"),
                               *[F.count_if(test).alias(name) for name, test in cells.items()]))
    rows = labeled.agg(F.array(*counts).alias("_rows")).select(F.inline("_rows"))
    a, b, c, d = (F.col(n).cast("double") for n in ("n_both", "n_lab_only", "n_dx_only", "n_neither"))
    return rows.withColumn("kappa", F.try_divide(2 * (a * d - b * c), (a + b) * (b + d) + (a + c) * (c + d)))


def cohort_attrition(visits: DataFrame, person: DataFrame, admissions: DataFrame) -> DataFrame:
    """Rows and patients left after each selection step, as ``position, step, n_rows, n_persons``.

    Visits are counted per patient first, so that the join with ``person``
    carries one row per patient.
    """
    start, end = F.col("visit_start_datetime"), F.col("visit_end_datetime")
    inpatient = F.col("visit_concept_id").isin(list(INPATIENT_VISIT_CONCEPTS))
    timed = inpatient & start.isNotNull() & end.isNotNull()
    known = person.select("person_id").distinct().withColumn("_known", F.lit(True))
    per_person = (visits.groupBy("person_id")
                  .agg(F.count(F.lit(1)).alias("all_visits"), F.count_if(inpatient).alias("inpatient_type"),
                       F.count_if(timed).alias("both_times"), F.count_if(timed & (end > start)).alias("positive_length"))
                  .join(known, "person_id", "left"))
    only_known = lambda name: F.when(F.col("_known"), F.col(name)).otherwise(0)
    steps = per_person.select("person_id", F.array(
        "all_visits", "inpatient_type", only_known("inpatient_type"), only_known("both_times"),
        only_known("positive_length")).alias("_n")).select("person_id", F.posexplode("_n").alias("_at", "_n"))
    stays = admissions.groupBy("person_id").agg(F.count(F.lit(1)).alias("_n"))
    stays = stays.select("person_id", F.posexplode(F.array("_n", F.lit(1).cast("long"))).alias("_at", "_n"))
    counted = (steps.unionByName(stays.withColumn("_at", F.col("_at") + 5)).where("_n > 0")
               .groupBy("_at").agg(F.sum("_n").alias("n_rows"), F.count("person_id").alias("n_persons")))
    names = F.array(*map(F.lit, ("all_visits", "inpatient_type", "known_person", "both_times", "positive_length",
                                 "admissions", "one_per_person")))
    listed = visits.sparkSession.range(1).select(F.posexplode(names).alias("_at", "step"))
    return listed.join(counted, "_at", "left").select(
        (F.col("_at") + 1).cast("long").alias("position"), "step",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_persons")])
