"""Finding toxic passages, and scoring whole texts by them.

From labelled texts, each word gets the log-odds of standing in a toxic text,
smoothed by a Dirichlet prior. Words whose log-odds are clearly above zero form
the lexicon. In a text, lexicon words score their log-odds and all others score
a small fixed loss; one linear scan finds every passage of maximal total. By
extreme-value theory the number of passages that reach a total S by chance in a
clean text of n words is K*n*exp(-S), with K taken from clean labelled texts.
A passage counts by how far it lies above chance, so a single odd word in a long
text weighs less than in a short one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import exp, log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.common import keep_texts, map_texts, settle

WORD = re.compile(r"[^\W\d_]+")
PRIOR = 0.5
"""Dirichlet pseudo-count of every word in either class."""
MIN_DEVIATIONS = 3.0
"""Standard deviations by which a lexicon word's log-odds must exceed zero."""
MIN_LOG_ODDS = 2.0
"""Least log-odds of a lexicon word; common words that lean slightly to one side say nothing about a passage."""
MAX_LABELLED = 20_000
"""Labelled texts the model is fitted on: a uniform choice by hash, so the fit stays small at any scale."""


@dataclass
class ToxicityModel:
    """Word scores, the loss per other word, the chance factor K, and the line from evidence to log-odds."""

    lexicon: dict[str, float]
    loss: float = -0.01
    chance: float = 1e-3
    offset: float = -3.0
    slope: float = 1.0

    def hits(self, text: str) -> tuple[int, list[tuple[int, float]]]:
        """The number of words, and where lexicon words stand, with their scores."""
        words = WORD.findall(text.lower())
        if self.lexicon.keys().isdisjoint(words):
            return len(words), []
        return len(words), [(at, self.lexicon[w]) for at, w in enumerate(words) if w in self.lexicon]

    def evidence(self, words: int, found: list[tuple[int, float]]) -> float:
        """How far the passages' totals lie above what chance gives in a text of this length, summed."""
        by_chance = log(self.chance * max(1, words))
        return sum(max(0.0, total - by_chance) for _, _, total in maximal_passages(found, self.loss))

    def score(self, text: str) -> float:
        """Probability that a text is toxic."""
        return 1 / (1 + exp(-min(50.0, self.offset + self.slope * self.evidence(*self.hits(text)))))


def maximal_passages(found: list[tuple[int, float]], loss: float) -> list[tuple[int, int, float]]:
    """All maximal scoring passages as start, end (exclusive) and total, in linear time.

    ``found`` lists words with positive scores in order; every word between
    them adds ``loss``. No passage returned can be extended or split for a
    higher total.
    """
    stack: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, nearest lower start
    total, read = 0.0, 0
    for at, score in found:
        total += (at - read) * loss
        start, end, before, total, read = at, at + 1, total, total + score, at + 1
        while True:
            link = len(stack) - 1
            while link >= 0 and stack[link][2] >= before:
                link = stack[link][4]
            if link < 0 or stack[link][3] >= total:
                stack.append((start, end, before, total, link))
                break
            start, before = stack[link][0], stack[link][2]
            del stack[link:]
    return [(start, end, after - before) for start, end, before, after, _ in stack]


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Rows with a null id, text or label are passed over; a repeated id counts as
    toxic if any of its labels is. Equal texts count once, so a text with many
    copies does not shape the lexicon. Without toxic or without clean examples
    the lexicon is empty and every text gets the same low score.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    texts = settle(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
                   .groupBy(F.xxhash64("text").alias("doc_id"))
                   .agg(F.max(F.struct("toxic", "text")).alias("row")).select("doc_id", "row.text", "row.toxic"))
    sizes = texts.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("*").alias("n")).first()
    toxic, clean = sizes["toxic"], sizes["n"] - sizes["toxic"]
    if not toxic or not clean:
        return ToxicityModel({})

    # A quarter of the texts is kept from the lexicon: chance hits show only in texts it was not chosen on.
    apart = F.pmod("doc_id", F.lit(4)) == 0
    words = texts.where(~apart).select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    odds = F.log((F.col("in_toxic") + PRIOR) / (toxic + PRIOR)) - F.log((F.col("in_clean") + PRIOR) / (clean + PRIOR))
    spread = F.sqrt(1 / (F.col("in_toxic") + PRIOR) + 1 / (F.col("in_clean") + PRIOR))
    lexicon = (words.where("word != ''").groupBy("word")
               .agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean"))
               .select("word", odds.alias("score"), (odds / spread).alias("deviations"))
               .where((F.col("deviations") >= MIN_DEVIATIONS) & (F.col("score") >= MIN_LOG_ODDS)))
    model = ToxicityModel({r["word"]: r["score"] for r in lexicon.collect()})
    return calibrate(model, texts.where(apart))


def calibrate(model: ToxicityModel, texts: DataFrame) -> ToxicityModel:
    """Set the loss, the chance factor and the evidence's weight from labelled texts the lexicon has not seen."""
    def start():
        def find(batch: list[str]) -> list[tuple]:
            found = [model.hits(text) for text in batch]
            return [(n, [at for at, _ in hits], [score for _, score in hits]) for n, hits in found]
        return find

    found = map_texts(texts, start, "words long, at array<long>, scores array<double>")
    rows = found.join(texts.select("doc_id", "toxic"), "doc_id").select("toxic", "words", "at", "scores").collect()
    share = {}
    for label in (0, 1):
        own = [r for r in rows if r["toxic"] == label]
        share[label] = (sum(len(r["at"]) for r in own) + PRIOR) / (sum(r["words"] for r in own) + 1)
    model.loss = min(-1e-4, log((1 - min(0.5, share[1])) / (1 - min(0.5, share[0]))))

    clean = [r for r in rows if not r["toxic"]]
    totals = [total for r in clean for _, _, total in maximal_passages(list(zip(r["at"], r["scores"])), model.loss)]
    least = min(model.lexicon.values(), default=0.0)
    model.chance = (len(totals) + PRIOR) * exp(least) / max(1, sum(r["words"] for r in clean))

    # Logistic regression of the label on the evidence, by Newton's method with a slight pull to zero.
    x = np.array([[1.0, model.evidence(r["words"], list(zip(r["at"], r["scores"])))] for r in rows]).reshape(-1, 2)
    y = np.array([r["toxic"] for r in rows], dtype=float)
    line = np.array([-2.0, 0.5])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        line = line + np.clip(np.linalg.solve(curve, x.T @ (y - p) - 0.1 * (line - [-2.0, 0.5])), -2, 2)
    model.offset, model.slope = float(min(line[0], -0.1)), float(max(line[1], 0.0))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``passages``, each with start, end (exclusive, in words) and total.

    Null and empty texts have no passage and score low. Repeated rows each give
    a row. Other columns are dropped.
    """
    def start():
        return lambda texts: [(model.score(text), [
            {"start": s, "end": e, "total": t} for s, e, t in maximal_passages(model.hits(text)[1], model.loss)])
            for text in texts]
    return map_texts(docs, start, "score double, passages array<struct<start:long,end:long,total:double>>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``; null and empty texts stay."""
    return keep_texts(docs, lambda: lambda texts: [model.score(text) < limit for text in texts])
