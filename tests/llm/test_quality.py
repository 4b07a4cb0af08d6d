"""The quality model on small texts made up for the tests, and its accuracy on labels it has not seen."""

import os

import numpy as np
from pyspark.sql import functions as F

from cohortforge.llm.jobs import quality_scores
from cohortforge.llm.quality import fit_trees, score_quality, train_quality


def test_trees_learn_a_rule_of_two_statistics():
    rows = np.random.default_rng(1).uniform(size=(4000, 5))
    good = ((rows[:, 1] > 0.3) != (rows[:, 3] > 0.6)).astype(float)
    model = fit_trees(rows[:3000], good[:3000])
    assert ((model.scores(rows[3000:]) >= 0.5) == good[3000:]).mean() > 0.97


def test_flat_trees_give_what_a_walk_down_each_tree_gives():
    rows = np.random.default_rng(2).normal(size=(500, 3))
    model = fit_trees(rows, (rows.sum(axis=1) > 0).astype(float))
    for row, score in zip(rows[:50], model.scores(rows[:50])):
        total = model.base
        for feature, cut, value in zip(model.feature, model.cut, model.value):
            node = 0
            while node < len(feature):
                node = 2 * node + 1 + int(row[feature[node]] > cut[node])
            total += value[node - len(feature)]
        assert np.isclose(score, 1 / (1 + np.exp(-total)))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "A sentence.", "x"), (3, "A sentence.", "x"),
                                  (None, "$$$ " * 99, "x")], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1), (3, 1), (3, 0)], "doc_id long, quality int")
    for chosen in (labels, labels.limit(0)):
        found = score_quality(docs, train_quality(docs, chosen)).collect()
        assert sorted(str(r["doc_id"]) for r in found) == ["1", "2", "3", "3", "None"]
        assert all(0 <= r["score"] <= 1 for r in found)
    assert score_quality(docs.limit(0), train_quality(docs.limit(0), labels)).collect() == []


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    unseen = quality_scores(spark, folder).where("held_out").join(labels, "doc_id")
    right, total = unseen.agg(F.count_if(F.col("predicted") == F.col("quality")), F.count("*")).first()
    assert total > 50 and right / total > 0.95
