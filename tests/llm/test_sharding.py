"""Uniform exact-size sharding."""

import numpy as np
from pyspark.sql import functions as F

from cohortforge.llm.sharding import communication_matrix, draw_hypergeometric, shard_documents

SCHEMA = "doc_id long, text string, shard string"


def test_every_row_gets_one_slot_in_near_equal_shards(spark):
    rows = [(i, f"text {i % 50}", "x") for i in range(997)] + [(None, None, None)] * 3 + [(5, "same", "y")] * 40
    out = shard_documents(spark.createDataFrame(rows, SCHEMA), shards=7, piece_rows=30).toPandas()
    assert sorted(out["doc_id"].dropna()) == sorted(r[0] for r in rows if r[0] is not None)
    sizes = out.groupby("shard")["slot"].agg(["min", "max", "nunique", "size"])
    assert len(sizes) == 7 and sizes["size"].max() - sizes["size"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["size"]).all()
    assert (sizes["nunique"] == sizes["size"]).all()


def test_order_is_spread_evenly(spark):
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    out = shard_documents(docs, shards=4, piece_rows=500).toPandas()
    means = out.groupby("shard")["doc_id"].mean()
    assert (abs(means - 4000) < 5 * 2310 / np.sqrt(2000)).all()
    assert abs(np.corrcoef(out["doc_id"], out["slot"])[0, 1]) < 0.06


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], SCHEMA), shards=3).count() == 0


def test_matrix_has_the_wanted_margins():
    matrix = communication_matrix([10, 0, 25], [12, 11, 12], seed=1)
    assert matrix.sum(axis=1).tolist() == [10, 0, 25] and matrix.sum(axis=0).tolist() == [12, 11, 12]


def test_draws_follow_the_hypergeometric_law():
    rng = np.random.default_rng(3)
    drawn = np.array([draw_hypergeometric(rng, 30, 100, 20) for _ in range(4000)])
    assert abs(drawn.mean() - 6) < 0.15 and abs(drawn.var() - 6 * 0.7 * 80 / 99) < 0.3
    huge = draw_hypergeometric(rng, 10**10, 3 * 10**10, 10**9)
    assert abs(huge - 10**9 / 3) < 10**6
