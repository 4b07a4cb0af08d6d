"""Operators on whole texts, on small rows built here; personal data and insults are made up for the tests."""

import os
import random

import pytest
from tokenizers import Tokenizer

from cohortforge.llm.decontamination import drop_contaminated, find_benchmark_passages
from cohortforge.llm.near_duplicates import drop_near_duplicates, near_duplicates
from cohortforge.llm.tokens import count_tokens
from cohortforge.llm.toxicity import drop_toxic, maximal_passages, score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, key string, label int"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def sentence(seed, words=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["ka", "lo", "mi", "ten", "ru", "vas"], k=3)) for _ in range(words))


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], SCHEMA)


def test_near_duplicates_are_grouped_and_others_left_alone(spark):
    base = sentence(1, 200)
    words = base.split()
    edits = [" ".join(w if i != 7 * n + 3 else "changed" for i, w in enumerate(words)) for n in range(5)]
    texts = [base, *edits, base, sentence(2), sentence(3), "", "", None, None, "one", "one", "!", sentence(4, 30_000)]
    docs = table(spark, texts)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == [0] * 7 + [7, 8, 9, 9, 11, 12, 13, 13, 15, 16]
    again = docs.union(docs)
    assert sorted(r["doc_id"] for r in drop_near_duplicates(again).collect()) == [0, 7, 8, 9, 11, 12, 13, 15, 16]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_passages_are_found_with_changed_words(spark):
    items = spark.createDataFrame([(i, sentence(100 + i, 40)) for i in range(6)] + [(9, None), (10, ""), (11, "kalomi"), (12, "kalomi tenruvas")],
                                  "item_id long, text string")
    item = sentence(102, 40).split()
    changed = " ".join("other" if i % 9 == 4 else w for i, w in enumerate(item))
    texts = [sentence(1, 300) + " kalomi tenruvas", f"{sentence(2, 90)} {sentence(103, 40).upper()} {sentence(3)}",
             f"{sentence(4, 50)} {changed}", " ".join(item[:8]) + sentence(5), None, ""]
    docs = table(spark, texts)
    found = {r["doc_id"]: [leak["item_id"] for leak in r["leaks"]] for r in find_benchmark_passages(docs, items).collect()}
    assert found == {0: [], 1: [3], 2: [2], 3: [], 4: [], 5: []}
    assert sorted(r["doc_id"] for r in drop_contaminated(docs, items).collect()) == [0, 3, 4, 5]
    assert find_benchmark_passages(docs.limit(0), items).count() == 0
    assert drop_contaminated(docs, items.limit(0)).count() == len(texts)


def test_toxic_texts_score_high_on_unseen_rows(spark):
    insult = lambda i: sentence(i, 30) + (" blockhead nitwit " if i % 3 == 0 else " ") + sentence(i + 5000, 30)
    docs = table(spark, [insult(i) for i in range(400)] + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(None, 1), (3, None)],
                                   "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 == 0) for i in range(300, 400)) and scores[400] < 0.5 and scores[401] < 0.5
    assert drop_toxic(docs, model).count() == 402 - 134
    assert score_toxicity(docs, train_toxicity(docs.limit(0), labels)).where("score >= 0.5").isEmpty()


def test_maximal_passages_match_the_recursive_definition():
    def by_definition(values, start=0):
        sums = [(sum(values[i:j]), -(j - i), -i) for i in range(len(values)) for j in range(i + 1, len(values) + 1)]
        if not sums or max(sums)[0] <= 1e-9:
            return []
        total, size, begin = max(sums)
        begin, size = -begin, -size
        return (by_definition(values[:begin], start) + [(start + begin, start + begin + size, round(total, 6))]
                + by_definition(values[begin + size:], start + begin + size))

    draw = random.Random(5)
    for _ in range(200):
        values = [draw.choice([-1.0, -1.0, -1.0, 1.37, 2.71]) for _ in range(14)]
        found = maximal_passages([(i, v) for i, v in enumerate(values) if v > 0], -1.0)
        assert [(s, e, round(t, 6)) for s, e, t in found] == by_definition(values)


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="needs a tokenizer file")
def test_token_counts_match_the_library_for_texts_and_cuts(spark):
    texts = [sentence(1), "  x\n\n y don't\t're é😀 日本語 <|endoftext|> z  ", None, "", " " * 500 + "b", "ab" * 3000]
    library = Tokenizer.from_file(TOKENIZER)
    size = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    for row in count_tokens(table(spark, texts), TOKENIZER, budget=20).collect():
        text = texts[row["doc_id"]] or ""
        assert (row["n_tokens"], row["n_bytes"]) == (size(text), len(text.encode()))
        assert size(text[:row["cut"]]) <= 20 and (row["cut"] == len(text)) == (size(text) <= 20)


