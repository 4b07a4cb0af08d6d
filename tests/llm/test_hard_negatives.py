"""Hard negatives against plain inner products, on small vectors made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortforge.llm.hard_negatives import bit_planes, mine_hard_negatives, subset_sums, table_scores

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def plain_negatives(rows: list[tuple], anchors: int) -> list[tuple]:
    """The same result from the whole list of scores of every anchor; rows must be complete."""
    points = {row[0]: (row[1], np.floor(256 * np.array(row[2], dtype=np.float32).astype(float)).astype(int)) for row in rows}
    found = []
    for anchor, (label, point) in points.items():
        if anchor % anchors:
            continue
        order = sorted((-int(own @ point), other) for other, (_, own) in points.items() if other != anchor)
        for minus, positive in [pair for pair in order if points[pair[1]][0] == label][:5]:
            fitting = [(-m, n) for m, n in order if points[n][0] != label and 50 * -minus <= 100 * -m <= 95 * -minus]
            found += [(anchor, positive, rank, n, -minus, s) for rank, (s, n) in enumerate(fitting[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("most", [1, 3, 200, 2**40])
def test_table_scores_are_inner_products(most):
    chance = np.random.default_rng(most)
    points, anchors = chance.integers(-most, most, (50, 13)), chance.integers(-most // 2 - 1, 7, (9, 13))
    assert (table_scores(bit_planes(points), subset_sums(anchors)) == anchors @ points.T).all()


@pytest.mark.parametrize("coarse", [False, True])
def test_equals_plain_search(spark, coarse):
    chance = np.random.default_rng(5)
    vectors = chance.normal(size=(400, 12)) + 0.5
    if coarse:  # many equal scores
        vectors = np.round(vectors)
    rows = [(i, int(chance.integers(3)), [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 9 == 0)
    expected = plain_negatives(rows, 9)
    assert expected and sorted(map(tuple, found.collect())) == expected


def test_odd_rows(spark):
    good = [(0, 1, [1.0, 0.0], "x"), (1, 1, [1.0, 0.0], "x"), (2, 2, [0.75, 0.0], "x"), (3, 2, [0.75, 0.0], "x")]
    odd = [(4, None, [0.8, 0.0], "x"), (5, 2, None, "x"), (6, 2, [], "x"), (7, 2, [0.8, None], "x"),
           (8, 2, [0.8, math.nan], "x"), (9, 2, [0.8, math.inf], "x"), (None, 2, [0.8, 0.0], "x"),
           (10, 2, [0.8, 0.0, 0.0], "x"), (2, 2, [0.75, 0.0], "x"), (0, 1, [1.0, 0.0], "x")]
    vectors = spark.createDataFrame(good + odd, SCHEMA)
    found = mine_hard_negatives(vectors, F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2, 65536, 49152), (0, 1, 2, 3, 65536, 49152)]
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") == 0).collect() == []
