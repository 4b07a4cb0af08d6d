"""Links between texts that share a long passage, against a comparison of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from cohortforge.llm import near_duplicates
from cohortforge.llm.common import map_texts
from cohortforge.llm.near_duplicates import ShingleSampler, connect, find_links, text_key


def test_no_link_is_lost_among_texts_with_a_shared_passage(spark):
    draw = random.Random(3)
    words = lambda n: [f"w{draw.randrange(10**9)}" for _ in range(n)]
    passage, texts = words(150), []
    for _ in range(350):  # pairs that share 32 of their 52 own words besides the passage
        own = words(32)
        texts += [" ".join(passage + own + words(18)) for _ in range(2)]
    sampler = ShingleSampler({})
    sets = [sampler.shingles(text) for text in texts]
    similar = {(i, j) for i in range(len(texts)) for j in range(i) if sampler.similarity(sets[i], sets[j]) >= 0.8}
    assert len(similar) == 350

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    keyed = docs.select(F.struct("doc_id", text_key().alias("key")).alias("doc_id"), "text")
    bands = map_texts(keyed, lambda: lambda batch: [(sampler.bands(text),) for text in batch], "bands array<long>")
    heads = bands.select("doc_id.key", F.col("doc_id.doc_id").alias("head"), "bands")
    labels = connect(find_links(docs, heads, {}, 0.8)).join(heads, "key").select("head", "label")
    label = {r["head"]: r["label"] for r in labels.collect()}
    assert [pair for pair in similar if label.get(pair[0], 0) != label.get(pair[1], 1)] == []
    assert len(set(label.values())) == 350


@pytest.mark.parametrize("many_apart", [2048, 32])
def test_no_link_is_lost_among_texts_made_of_the_same_lines(spark, monkeypatch, many_apart):
    """Every shingle is frequent here, so that rare ones split nothing."""
    monkeypatch.setattr(near_duplicates, "MANY_APART", many_apart)
    monkeypatch.setattr(near_duplicates, "BLOCK", 60)
    draw = random.Random(5)
    lines = [" ".join([*(f"w{draw.randrange(10**9)}" for _ in range(12)), *["stop"] * 5]) for _ in range(24)]
    chosen = set()
    while len(chosen) < 500:  # pairs that share 11 of their 12 lines
        picked = draw.sample(range(24), 13)
        chosen |= {tuple(sorted(picked[1:])), tuple(sorted(picked[:-1]))}
    texts = [" ".join(lines[i] for i in picked) for picked in sorted(chosen)]
    sampler = ShingleSampler({})
    sets = [sampler.shingles(text) for text in texts]
    similar = [(i, j) for i in range(len(texts)) for j in range(i) if sampler.similarity(sets[i], sets[j]) >= 0.8]
    assert len(similar) >= 250

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    heads = docs.select(text_key().alias("key"), F.col("doc_id").alias("head"), F.array(F.lit(1), F.lit(2)).alias("bands"))
    labels = connect(find_links(docs, heads, {}, 0.8)).join(heads, "key").select("head", "label")
    label = {r["head"]: r["label"] for r in labels.collect()}
    assert [pair for pair in similar if label.get(pair[0], 0) != label.get(pair[1], 1)] == []
