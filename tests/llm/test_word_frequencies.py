"""Word frequencies are complete, however the texts are partitioned."""

from math import isclose, log

from cohortforge.llm.near_duplicates import common_words


def test_a_word_that_is_rare_in_one_partition_is_counted_there(spark):
    part = lambda texts: spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    docs = part(["often seldom"] + ["often"] * 1_999).union(part(["seldom"] * 21 + ["often"] * 79))
    found = common_words(docs)
    assert set(found) == {"often", "seldom"} and isclose(found["seldom"], log(2_100 / 22))
