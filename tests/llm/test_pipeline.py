"""What each stage of the corpus pipeline keeps, on documents of the test tables and odd rows made up here."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ODD = [(-1, None), (-2, None), (-3, ""), (-4, ""), (None, "no id here " * 9), (-5, "clean words only " * 40),
       (-6, "clean words only " * 40)]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """The documents with odd rows and column names that operators use themselves, then the result of each stage."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    docs = docs.unionByName(odd, allowMissingColumns=True)
    for name in ("position", "epoch", "_key", "_head", "key", "doc", "a.b"):
        docs = docs.withColumn(name, F.concat(F.lit(name), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))))
    made, out = [docs], tmp_path_factory.mktemp("stages")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, made[-1], folder).write.parquet(f"{out}/{number}")
        made.append(spark.read.parquet(f"{out}/{number}"))
    return made


def rows_of(docs):
    return Counter(tuple(r) for r in docs.collect())


def test_all_columns_pass_through_the_first_four_stages(results):
    known = rows_of(results[0])
    for stage in results[1:5]:
        assert stage.columns == results[0].columns
        assert rows_of(stage).keys() <= known.keys()
    assert rows_of(results[5].select([f"`{c}`" for c in results[0].columns])) == rows_of(results[4])


def test_each_stage_takes_out_only_what_it_should(results):
    ids = [{r["doc_id"] for r in docs.select("doc_id").collect()} for docs in results]
    assert ids[0] > ids[1] > ids[2] > ids[3] == ids[4] == ids[5]
    assert {-1, -2, -3, -4, -5, -6, None} <= ids[1]
    assert {-1, -2, -4, -6, None} <= ids[3] and not {-3, -5} & ids[3]  # of equal texts the smallest id stays
    assert max(rows_of(results[3]).values()) == 1


def test_shards_are_equal_and_gapless(results):
    slots = [(r["shard"], r["slot"]) for r in results[5].select("shard", "slot").collect()]
    sizes = Counter(shard for shard, _ in slots)
    assert len(sizes) == corpus_pipeline.SHARDS and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted(slots) == [(shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])]


def test_empty_table_stays_empty(spark, results):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, results[0].limit(0), folder).isEmpty()
