"""Token counts of every prefix, against the tokenizer library."""

import os
import random
import time

import pytest
from tokenizers import Tokenizer

from cohortforge.llm.tokens import PrefixCounter, count_prefixes, longest_prefix

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="needs a tokenizer file")
TEXTS = ["they're  here\n\n and we'll   see\t\tit 's '''ve", "a  <|endoftext|>  b !<|endoftext|><|endoftext|", None, "",
         "naïve 日本語 😀😀 1234567 -------- 　　x \x1c\x1c y", " " * 40 + "x" + "\n" * 9]


def test_every_prefix_counts_as_the_library_counts_it(spark):
    library = Tokenizer.from_file(TOKENIZER)
    size = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    draw = random.Random(4)
    mixed = ["".join(draw.choices([" ", "  ", "\n", "'", "re", "ll", "the", "é", "7", "!"], k=40)) for _ in range(30)]
    texts = TEXTS + mixed
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = count_prefixes(docs, TOKENIZER).select("doc_id", "counts", longest_prefix("counts", 9).alias("cut"))
    for row in found.collect():
        text = texts[row["doc_id"]] or ""
        expected = [size(text[:n]) for n in range(len(text) + 1)]
        assert row["counts"] == expected, text
        assert row["cut"] == max(n for n, tokens in enumerate(expected) if tokens <= 9)


def test_a_very_long_word_is_cut_in_linear_time():
    counter, word = PrefixCounter(TOKENIZER), "".join(random.Random(1).choices("abcdefgh", k=400_000))
    begun = time.monotonic()
    cut = counter.cut(word, 1000)
    assert counter.count(word[:cut]) <= 1000 < counter.count(word) and time.monotonic() - begun < 20
