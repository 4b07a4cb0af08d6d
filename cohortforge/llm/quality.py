"""Scoring the quality of texts by gradient-boosted trees over document statistics.

Statistics of a whole text (kinds of characters, word lengths, repetition,
lines) are cut into bins. Each tree is grown level by level from histograms: for
every node, statistic and bin the sums of gradients are taken at once, and the
best cut is read off their running totals. The finished trees are laid out in
arrays, so that a batch of texts walks down all trees together, one level per
step.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.common import map_texts

MAX_LABELLED = 20_000
"""Labelled texts the trees are fitted on: a uniform choice by hash, so the fit stays small at any scale."""
BINS = 64
DEPTH = 4
TREES = 80
RATE = 0.15
PULL = 5.0
"""Weight that pulls the value of a leaf to zero, as if so much of its evidence were neutral."""

KINDS = {"blank": b" \t\n\r\x0b\x0c", "upper": bytes(range(65, 91)), "digit": b"0123456789", "stop": b".,;:?'\"()-",
         "symbol": b"!#$%&*+/<=>@[\\]^_`{|}~", "control": bytes([*range(9), *range(14, 32), 127])}
"""Kinds of bytes that are counted; all others are letters or belong to them."""
KIND_OF = np.zeros(256, dtype=np.int64)
for _number, _members in enumerate(KINDS.values(), 1):
    KIND_OF[list(_members)] = _number


def statistics(text: str) -> list[float]:
    """Statistics of a whole text; shares of nothing are 0."""
    data = text.encode()
    kinds = np.bincount(KIND_OF[np.frombuffer(data, dtype=np.uint8)], minlength=len(KINDS) + 1)
    words = text.split()
    lines = [line for line in text.split("\n") if line.strip()]
    n_words, n_bytes, n_lines = max(1, len(words)), max(1, len(data)), max(1, len(lines))
    counts = Counter(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    return [
        np.log1p(len(data)), np.log1p(len(words)),
        *(kinds[1:] / n_bytes),
        lengths.sum() / n_words, lengths.std() if words else 0.0, lengths.max(initial=0),
        (lengths == 1).sum() / n_words,
        len(counts) / n_words, max(counts.values(), default=0) / n_words,
        sum(a == b for a, b in pairwise(words)) / n_words,
        len(set(pairwise(words))) / n_words,
        np.log1p(len(lines)), len(set(lines)) / n_lines, len(words) / n_lines,
    ]


def table_of(texts: list[str]) -> np.ndarray:
    """One row of statistics per text."""
    return np.array([statistics(text) for text in texts], dtype=np.float64)


@dataclass
class QualityModel:
    """Trees as arrays of one row each; the children of node i are 2i+1 (not above the cut) and 2i+2."""

    base: float
    feature: np.ndarray  # tree x inner node
    cut: np.ndarray  # tree x inner node
    value: np.ndarray  # tree x leaf

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of statistics."""
        trees, inner = np.arange(len(self.feature)), self.feature.shape[1]
        node = np.zeros((len(rows), len(trees)), dtype=np.int64)
        own = np.arange(len(rows))[:, None]
        for _ in range(inner.bit_length()):
            node = 2 * node + 1 + (rows[own, self.feature[trees, node]] > self.cut[trees, node])
        total = self.base + self.value[trees, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def bin_edges(rows: np.ndarray) -> list[np.ndarray]:
    """For each statistic, cuts halfway between values, so that the bins hold about equally many rows."""
    edges = []
    for column in rows.T:
        values = np.unique(np.quantile(column, np.linspace(0, 1, BINS), method="nearest"))
        edges.append((values[1:] + values[:-1]) / 2)
    return edges


def grow_tree(bins: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and bin of each cut, and the leaf each row falls in; a node that gains nothing sends all rows left."""
    n_rows, features = bins.shape
    columns = np.arange(features) * BINS
    feature, cut = [], []
    node = np.zeros(n_rows, dtype=np.int64)
    for level in range(DEPTH):
        nodes = 1 << level
        cell = (node[:, None] * features * BINS + columns + bins).ravel()
        sums = [np.bincount(cell, np.repeat(part, features), nodes * features * BINS).reshape(nodes, features, BINS)
                for part in (slope, curve)]
        left_slope, left_curve = (part.cumsum(axis=2) for part in sums)
        all_slope, all_curve = left_slope[:, :, -1:], left_curve[:, :, -1:]
        gain = (left_slope**2 / (left_curve + PULL) - all_slope**2 / (all_curve + PULL)
                + (all_slope - left_slope)**2 / (all_curve - left_curve + PULL)).reshape(nodes, -1)
        best = gain.argmax(axis=1)
        useful = gain[np.arange(nodes), best] > 1e-9
        feature.append(np.where(useful, best // BINS, 0))
        cut.append(np.where(useful, best % BINS, BINS))
        node = 2 * node + (bins[np.arange(n_rows), feature[-1][node]] > cut[-1][node])
    return np.concatenate(feature), np.concatenate(cut), node


def fit_trees(rows: np.ndarray, good: np.ndarray) -> QualityModel:
    """Boosted trees for the log-odds of ``good`` (0 or 1) given each row of statistics."""
    edges = bin_edges(rows)
    bins = np.stack([np.searchsorted(edge, column) for edge, column in zip(edges, rows.T)], axis=1)
    share = (good.sum() + 1) / (len(good) + 2)
    base = float(np.log(share / (1 - share)))
    total = np.full(len(good), base)
    features, cuts, values = [], [], []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        feature, cut, leaf = grow_tree(bins, good - p, p * (1 - p))
        value = RATE * np.bincount(leaf, good - p, 1 << DEPTH) / (np.bincount(leaf, p * (1 - p), 1 << DEPTH) + PULL)
        total += value[leaf]
        features.append(feature)
        cuts.append([edges[f][b] if b < len(edges[f]) else np.inf for f, b in zip(feature, cut)])
        values.append(value)
    return QualityModel(base, np.array(features), np.array(cuts), np.array(values))


def train_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit the trees on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``quality``, 1 for good).

    At most ``max_labelled`` labelled ids are used. Rows with a null id, text or
    label are passed over; an id with several labels counts as bad if any of
    them is. Equal texts count once, so copies do not weigh more. Without any
    labelled text, every text scores 0.5.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    texts = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
             .select(F.struct(F.xxhash64("text").alias("text"), "quality").alias("doc_id"), "text"))
    measured = map_texts(texts, lambda: lambda batch: [(statistics(text),) for text in batch], "row array<double>")
    found = (measured.groupBy("doc_id.text").agg(F.min("doc_id.quality").alias("quality"), F.min("row").alias("row"))
             .orderBy("text").collect())
    if not found:
        inner = (1 << DEPTH) - 1
        return QualityModel(0.0, np.zeros((1, inner), dtype=np.int64), np.zeros((1, inner)), np.zeros((1, inner + 1)))
    return fit_trees(np.array([r["row"] for r in found]), np.array([r["quality"] for r in found], dtype=np.float64))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the whole text is of good quality, for every row of ``docs``.

    Null and empty texts score as a text without words does. Repeated rows each
    give a row. Other columns are dropped.
    """
    return map_texts(docs, lambda: lambda texts: [(s,) for s in model.scores(table_of(texts)).tolist()], "score double")
