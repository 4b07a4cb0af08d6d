"""Reports: exact quantiles by rank agree with a single-machine quantile, on odd inputs too."""

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from cohortforge.functions.numeric import fused_multiply_add
from cohortforge.operators.quantiles import exact_quantiles
from cohortforge.plans.reports import lab_distribution, outcome_prevalence

PROBABILITIES = (0.5, 0.025, 0.975)


def _expected(rows: list[tuple[str, float | None]]) -> dict[str, tuple]:
    con = duckdb.connect()
    con.execute("CREATE TABLE t (k VARCHAR, v DOUBLE)")
    con.executemany("INSERT INTO t VALUES (?, ?)", rows)
    out = con.execute("SELECT k, count(v), quantile_cont(v, 0.5), quantile_cont(v, 0.025), "
                      "quantile_cont(v, 0.975) FROM t WHERE v IS NOT NULL GROUP BY k").fetchall()
    return {r[0]: tuple(r[1:]) for r in out}


def _quantiles(spark, rows, buckets):
    df = spark.createDataFrame(rows, "k string, v double").where(F.col("v").isNotNull())
    counts = df.groupBy("k", "v").agg(F.count(F.lit(1)).alias("c")).cache()
    got = exact_quantiles(counts, "k", "v", "c", PROBABILITIES, buckets=buckets).collect()
    return {r["k"]: (r["n"], r["q0"], r["q1"], r["q2"]) for r in got}


@pytest.mark.parametrize("buckets", [1, 4, 256])
def test_exact_quantiles_match_duckdb(spark, buckets):
    rng = random.Random(7)
    rows = []
    # Ties and one value repeated many times.
    rows += [("ties", float(rng.choice([1, 2, 2, 3, 3, 3, 250]))) for _ in range(400)]
    # Values with one decimal, times ten, as lab conversions make them.
    rows += [("tenths", round(rng.gauss(120, 20), 1) * 10) for _ in range(333)]
    rows += [("negative", rng.uniform(-50, 50)) for _ in range(97)]
    rows += [("single", 4.2)]
    rows += [("pair", 1.0), ("pair", 2.0)]
    rows += [("with_nulls", None)] * 5 + [("with_nulls", float(i)) for i in range(11)]
    want = _expected(rows)
    got = _quantiles(spark, rows, buckets)
    assert set(got) == set(want)
    for k, expected in want.items():
        assert got[k] == expected, k


def test_fused_multiply_add_rounds_once(spark):
    from fractions import Fraction
    rng = random.Random(3)
    triples = [(rng.uniform(-1e3, 1e3), rng.uniform(0, 1), rng.uniform(-1e3, 1e3)) for _ in range(500)]
    triples += [(151.6, 0.10000000000000853, 152.10000000000002 * 0.8999999999999915)]
    df = spark.createDataFrame(triples, "a double, b double, c double")
    got = [r[0] for r in df.select(fused_multiply_add(F.col("a"), F.col("b"), F.col("c"))).collect()]
    want = [float(Fraction(a) * Fraction(b) + Fraction(c)) for a, b, c in triples]
    assert got == want


def test_lab_distribution_exact_and_empty_columns(spark):
    # Made-up label table: one lab measured in three of four rows, one never measured.
    labeled = spark.createDataFrame(
        [(1, 3.0, None), (2, 5.0, None), (3, None, None), (4, 4.0, None)],
        "person_id long, x_lab_max_k double, y_lab_min_na double")
    rows = {r["component"]: r for r in lab_distribution(labeled).collect()}
    assert [r for r in rows] == ["x_lab_max_k", "y_lab_min_na"]
    assert (rows["x_lab_max_k"]["pct_measured"], rows["x_lab_max_k"]["median"]) == (75.0, 4.0)
    assert rows["x_lab_max_k"]["q025"] == 3.0 and rows["x_lab_max_k"]["q975"] == 5.0
    assert rows["y_lab_min_na"]["pct_measured"] == 0.0
    assert rows["y_lab_min_na"]["median"] is None


def test_lab_distribution_approx_returns_actual_values(spark):
    labeled = spark.createDataFrame([(i, float(i % 17)) for i in range(1000)], "person_id long, a_min_b double")
    row = lab_distribution(labeled, exact=False).collect()[0]
    values = {float(i % 17) for i in range(1000)}
    assert row["pct_measured"] == 100.0
    assert {row["median"], row["q025"], row["q975"]} <= values


def test_outcome_prevalence_counts_ones(spark):
    labeled = spark.createDataFrame([(1, 1, 0), (2, 0, None), (3, 1, 1)], "person_id long, a_label long, b_label long")
    rows = {r["outcome"]: (r["n_positive"], r["pct_positive"]) for r in outcome_prevalence(labeled).collect()}
    assert rows == {"a_label": (2, 66.7), "b_label": (1, 33.3)}


def test_approximate_percentiles_keep_their_rank_bound(spark):
    rows, accuracy = 20_000, 100
    # Each value is its own rank, in scattered order (7,919 shares no factor with the row count).
    ranks = spark.range(rows).select(((F.col("id") * 7919) % rows + 1).cast("double").alias("potassium"))
    got = lab_distribution(ranks, ["potassium"], exact=False, accuracy=accuracy).first()
    for name, share in (("median", 0.5), ("q025", 0.025), ("q975", 0.975)):
        assert abs(got[name] - share * rows) <= rows / accuracy + 1
    assert got["pct_measured"] == 100.0
