"""Short benchmark items with changed words are found as surely as by a search of every passage."""

import random

from cohortforge.llm import decontamination
from cohortforge.llm.decontamination import leak_finder, read_benchmark


def prose(draw, words):
    """Made-up words, some far more frequent than others."""
    return ["".join(draw.choices(["ka", "lo", "mi", "ten", "ru", "vas"], [9, 7, 5, 3, 2, 1], k=4)) for _ in range(words)]


def test_short_and_reworded_items_are_found(spark, monkeypatch):
    draw = random.Random(3)
    items = [prose(draw, draw.randint(15, 24)) for _ in range(150)]
    texts = []
    for item in items * 2:
        changed = [draw.choice(prose(draw, 1)) if draw.random() < 0.3 else word for word in item]
        texts.append(" ".join(prose(draw, draw.randint(20, 90)) + changed + prose(draw, 60)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = read_benchmark(docs, spark.createDataFrame(
        [(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string"))
    found = leak_finder(bench)(texts)
    monkeypatch.setattr(decontamination, "MIN_COSINE", -2.0)
    everything = leak_finder(bench)(texts)
    total = sum(len(leaks) for leaks, in everything)
    assert total > 200
    assert sum(len(leaks) for leaks, in found) >= 0.99 * total
