"""Periodic runs against a comparison at every lag, on small texts made up for the tests."""

import random

import pytest

from cohortforge.llm import periodic_runs
from cohortforge.llm.periodic_runs import find_runs, run_report, search_texts


def plain_runs(words: list[str], min_length: int) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by comparing the text with itself at every lag."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        start = None
        for at in range(len(words) - lag + 1):
            same = at + lag < len(words) and words[at] == words[at + lag]
            if same and start is None:
                start = at
            elif not same and start is not None:
                if at + lag - start >= max(min_length, 2 * lag):
                    found.setdefault((start, at + lag), lag)
                start = None
    return sorted((start, end - start, lag) for (start, end), lag in found.items())


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    repeats = {at for start, length, period in runs for at in range(start + period, start + length)}
    return " ".join(word for at, word in enumerate(words) if at not in repeats)


def random_words(chance: random.Random) -> list[str]:
    words = [str(chance.randrange(chance.choice([1, 2, 3, 50]))) for _ in range(chance.randrange(120))]
    if len(words) > 4 and chance.random() < 0.7:
        start = chance.randrange(len(words))
        period = chance.randint(1, max(1, (len(words) - start) // 2))
        words = [words[at if at < start else start + (at - start) % period] for at in range(len(words))]
    return words * chance.choice([1, 1, 2]) + words[:chance.randrange(len(words) + 1)]


@pytest.mark.parametrize("first_scale", [4, 8, 32])
def test_runs_equal_those_of_a_comparison_at_every_lag(monkeypatch, first_scale):
    monkeypatch.setattr(periodic_runs, "FIRST_SCALE", first_scale)
    chance = random.Random(first_scale)
    for _ in range(150):
        texts = [random_words(chance) for _ in range(4)]
        for words, (runs, rest) in zip(texts, search_texts([" ".join(words) for words in texts], 12)):
            expected = plain_runs(words, 12)
            assert [(r["start"], r["length"], r["period"]) for r in runs] == expected
            assert rest == collapse(words, expected)


def test_very_long_repetitive_text():
    half = ["a", "b"] * 50_000
    runs, rest = search_texts([" ".join([*half, "c", *half, "c", *half])], 12)[0]
    assert {(r["start"], r["length"], r["period"]) for r in runs} == {
        (0, 100_000, 2), (100_001, 100_000, 2), (200_002, 100_000, 2), (0, 300_002, 100_001)}
    assert rest == "a b c"


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n\t ", "x"), (4, "word", "x"), (5, "ja nein " * 12, "x"),
            (5, "ja nein " * 12, "x"), (None, "na " * 20, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(find_runs(docs).collect(), key=lambda r: (r["doc_id"] or 0, r["collapsed"]))
    assert [(r["doc_id"], len(r["runs"]), r["collapsed"]) for r in found] == [
        (None, 1, "na"), (1, 0, ""), (2, 0, ""), (3, 0, ""), (4, 0, "word"), (5, 1, "ja nein"), (5, 1, "ja nein")]
    assert found[-1]["runs"][0].asDict() == {"start": 0, "length": 12, "period": 1}
    assert find_runs(docs.limit(0)).collect() == []


def test_report_of_the_longest_run(spark):
    text = "a b c " * 5 + "x " + "d e " * 7 + "y " + "f " * 15
    report = run_report(spark.createDataFrame([(1, text), (2, "none")], "doc_id long, text string")).orderBy("doc_id")
    first, second = report.collect()
    assert first[:6] == (1, 3, 0, 15, 3, 5000)
    assert second[:6] == (2, 0, None, None, None, None)
    assert second["runs_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
