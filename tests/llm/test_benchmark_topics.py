"""The topics of benchmark passages are fitted on every text."""

import numpy as np

from cohortforge.llm.decontamination import read_benchmark, sum_products


def test_products_take_in_every_text(spark):
    words = [f"w{n}" for n in range(90)]
    texts = [" ".join(words[(i * step) % 90] for i in range(i % 70)) for step in (1, 7) for i in range(2_500)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    items = spark.createDataFrame([(1, " ".join(words[:50])), (2, " ".join(words[50:]))], "item_id long, text string")
    bench = read_benchmark(docs, items)
    start = np.random.default_rng(1).standard_normal((len(bench.weights), 3))
    expected = np.zeros(start.shape)
    for numbers in bench.words.read([text or "" for text in texts]):
        starts, rows, found = bench.passages(numbers)
        dense = np.zeros((len(starts), len(bench.weights)))
        dense[rows, found] = bench.weights[found]
        expected += dense.T @ (dense @ start)
    assert np.allclose(sum_products(docs, bench, start), expected, rtol=1e-4, atol=1e-3 * abs(expected).max())
