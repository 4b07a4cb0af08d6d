"""Mining hard negatives for embedding training: close matches of an anchor that carry another label.

Scores are whole inner products of every anchor with every vector, found by
table lookup instead of multiplication. The dimensions are taken in groups of
eight. For each group an anchor has a table with the sum of each of the 256
subsets of its components. A vector is stored as bit planes: for each binary
digit and each group, one byte tells which components have that digit set. That
byte picks the subset sum, and doubling from digit to digit adds all planes up
to the exact score.

Vectors are stored in blocks and anchors in tiles. The number of both grows with
the root of the table, so that each is sent to few others, until a block reaches
a size that a task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.llm.common import settle

MOST_ROWS = 1 << 18
"""Vectors in a block, or anchors in a tile, at most (on average, as they are dealt by hash)."""
SLAB = 2048
ANCHORS = 256
"""Vectors and anchors scored at a time, so that tables and scores stay in the processor's cache."""
PAIR_KEYS = ["dims", "block", "tile"]


def bit_planes(points: np.ndarray) -> np.ndarray:
    """Bytes by binary digit, group of eight dimensions and vector; the last digit is the sign of two's complement."""
    digits = max(int(points.max(initial=0)), -int(points.min(initial=0)) - 1).bit_length() + 1
    return np.stack([np.packbits((points >> digit & 1).astype(bool), axis=1, bitorder="little").T
                     for digit in range(digits)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions, the sums of all 256 subsets of each anchor's components."""
    rows, dims = anchors.shape
    groups = -(-dims // 8)
    padded = np.zeros((rows, 8 * groups), dtype=anchors.dtype)
    padded[:, :dims] = anchors
    sums = np.zeros((groups, 256, rows), dtype=anchors.dtype)
    for group in range(groups):
        for place in range(8):
            size = 1 << place
            np.add(sums[group, :size], padded[:, 8 * group + place], out=sums[group, size:2 * size])
    return sums


def table_scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The inner product of each vector in ``planes`` with each anchor in ``sums``, one row per anchor."""
    scores = np.zeros((planes.shape[2], sums.shape[2]), dtype=sums.dtype)
    picked = np.empty_like(scores)
    for digit in reversed(range(len(planes))):
        scores += scores
        for table, which in zip(sums, planes[digit]):
            np.take(table, which, axis=0, out=picked, mode="clip")
            scores += picked
        if digit == len(planes) - 1:
            np.negative(scores, out=scores)
    return np.ascontiguousarray(scores.T)


class Best:
    """The best scores of each of several searches, and whose they are; equal scores keep the order they come in."""

    def __init__(self, searches: int, keep: int):
        self.scores = np.full((searches, keep), np.iinfo(np.int64).min)
        self.ids = np.zeros((searches, keep), dtype=np.int64)

    def add(self, searches: np.ndarray | slice, scores: np.ndarray, ids: np.ndarray, least: np.ndarray) -> None:
        """Take in a row of scores for each search, of which those below ``least`` don't count; changes ``scores``."""
        none, rows = np.iinfo(scores.dtype).min, np.arange(len(scores))
        new_scores, new_ids = [], []
        for _ in range(min(self.scores.shape[1], scores.shape[1])):
            place = scores.argmax(axis=1)
            top = scores[rows, place]
            counts = (top != none) & (top >= least)
            if not counts.any():
                break
            new_scores.append(np.where(counts, top.astype(np.int64), np.iinfo(np.int64).min))
            new_ids.append(ids[place])
            scores[rows, place] = none
        if new_scores:
            both = np.hstack([self.scores[searches], np.stack(new_scores, axis=1)])
            both_ids = np.hstack([self.ids[searches], np.stack(new_ids, axis=1)])
            order = np.argsort(~both, axis=1, kind="stable")[:, :self.scores.shape[1]]
            self.scores[searches] = np.take_along_axis(both, order, axis=1)
            self.ids[searches] = np.take_along_axis(both_ids, order, axis=1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search number, id and score of all that was found."""
        search, place = np.nonzero(self.scores != np.iinfo(np.int64).min)
        return search, self.ids[search, place], self.scores[search, place]


class Block:
    """Vectors of one length by ascending id, as bit planes."""

    def __init__(self, packed: pd.Series):
        self.ids = np.frombuffer(packed["ids"], dtype=np.int64)
        self.labels = np.frombuffer(packed["labels"], dtype=np.int64)
        self.planes = np.frombuffer(packed["planes"], dtype=np.uint8).reshape(packed["digits"], -1, len(self.ids))

    def slabs(self, anchors: np.ndarray, rows: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of some vectors and the anchors' scores with them, for all vectors or those in ``rows``."""
        reach = int(np.abs(anchors).sum(axis=1).max()) << len(self.planes) - 1
        sums = subset_sums(anchors.astype(np.int32 if reach < 2**31 - 1 else np.int64))
        rows = np.arange(len(self.ids)) if rows is None else rows
        for start in range(0, len(rows), SLAB):
            own = rows[start:start + SLAB]
            yield own, table_scores(self.planes[:, :, own], sums)


def best_positives(block: Block, asked: pd.DataFrame, keep: int) -> pd.DataFrame:
    """The best vectors of the block that share each anchor's label, the anchor itself apart."""
    ids, labels, points = asked["anchor_id"].to_numpy(), asked["label"].to_numpy(), np.stack(asked["point"])
    best = Best(len(ids), keep)
    by_label = np.argsort(block.labels, kind="stable")
    ordered = block.labels[by_label]
    for label in np.intersect1d(labels, ordered):
        same = by_label[slice(*np.searchsorted(ordered, [label, label + 1]))]
        own = np.flatnonzero(labels == label)
        for start in range(0, len(own), ANCHORS):
            some = own[start:start + ANCHORS]
            for rows, scores in block.slabs(points[some], same):
                scores[ids[some][:, None] == block.ids[rows]] = np.iinfo(scores.dtype).min
                best.add(some, scores, block.ids[rows], np.iinfo(np.int64).min)
    search, found, score = best.found()
    return pd.DataFrame({"anchor_id": ids[search], "positive_id": found, "positive_score": score})


def best_negatives(block: Block, asked: pd.DataFrame, keep: int, low: int, high: int) -> pd.DataFrame:
    """For each positive of each anchor, the best vectors of other labels whose score is within its range."""
    ids, labels, points = asked["anchor_id"].to_numpy(), asked["label"].to_numpy(), np.stack(asked["point"])
    most = asked["positive_ids"].map(len).max()
    positives, theirs = np.zeros((2, len(ids), most), dtype=np.int64)
    least, top = np.ones((len(ids), most), dtype=np.int64), np.zeros((len(ids), most), dtype=np.int64)
    for row, (own, scores) in enumerate(zip(asked["positive_ids"], asked["positive_scores"])):
        positives[row, :len(own)], theirs[row, :len(own)] = own, scores
        # The range in whole numbers; a row with fewer positives keeps an empty range.
        least[row, :len(own)] = [-(-low * int(score) // 100) for score in scores]
        top[row, :len(own)] = [high * int(score) // 100 for score in scores]

    best = [Best(len(ids), keep) for _ in range(most)]
    for start in range(0, len(ids), ANCHORS):
        some = slice(start, start + ANCHORS)
        for rows, scores in block.slabs(points[some]):
            kind = np.iinfo(scores.dtype)
            scores[labels[some][:, None] == block.labels[rows]] = kind.min
            for number in range(most):
                limit = np.clip(top[some, number], kind.min, kind.max).astype(scores.dtype)
                fitting = np.where(scores <= limit[:, None], scores, kind.min)
                best[number].add(some, fitting, block.ids[rows], least[some, number])
    made = []
    for number in range(most):
        row, found, score = best[number].found()
        made.append(pd.DataFrame({"anchor_id": ids[row], "positive_id": positives[row, number], "negative_id": found,
                                  "positive_score": theirs[row, number], "negative_score": score}))
    return pd.concat(made)


def store_blocks(rows: DataFrame) -> DataFrame:
    """One row for each block of vectors. Of rows that share an id, that with the smallest label, then point, counts."""
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(group["point"]).astype(np.int64)
        order = np.lexsort((*points.T[::-1], group["label"], group["vec_id"]))
        ids = group["vec_id"].to_numpy()[order]
        order = order[np.diff(ids, prepend=~ids[:1]) != 0]
        planes = bit_planes(points[order])
        return group.iloc[:1][["dims", "block", "tiles"]].assign(
            ids=[group["vec_id"].to_numpy()[order].tobytes()], labels=[group["label"].to_numpy()[order].tobytes()],
            digits=len(planes), planes=[planes.tobytes()])

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit("block")), "blocks"))
    return settle(dealt.select("dims", "block", "tiles", "vec_id", "label", "point").groupBy("dims", "block").applyInPandas(
        pack, "dims int, block long, tiles long, ids binary, labels binary, digits int, planes binary"))


def search_blocks(blocks: DataFrame, anchors: DataFrame, search, schema: str) -> DataFrame:
    """What ``search`` finds for each tile of anchors in each block; a task holds one of each."""
    def run(packed: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if packed.empty or asked.empty:
            return pd.DataFrame()
        return search(Block(packed.iloc[0]), asked)

    def numbers(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    return (blocks.withColumn("tile", numbers("tiles")).groupBy(*PAIR_KEYS)
            .cogroup(anchors.withColumn("block", numbers("blocks")).groupBy(*PAIR_KEYS)).applyInPandas(run, schema))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                        high: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives for each anchor and each of its best positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor``
    selects the anchors. Components are multiplied by ``scale`` and rounded
    down, so scores are whole and exact; they must fit 64 bits, as they do for
    components below 65,536 and up to 1,000 dimensions. An anchor's positives
    are the ``positives`` other vectors of its label with the highest scores.
    For each, the ``negatives`` best vectors of other labels are returned whose
    score is ``low`` to ``high`` percent of the positive's. Equal scores go by
    smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null id or label, or
    with a null, empty or incomplete vector (a null or non-finite component)
    take no part. Vectors of different lengths are not compared. Of rows of one
    length that share an id, that with the smallest label, then vector, counts.
    An empty table gives an empty result.
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    whole = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
                           & F.forall("embedding", finite))
             .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                     F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("point"),
                     F.size("embedding").alias("dims"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")))

    def parts(rows: Column) -> Column:
        return F.greatest(F.lit(1), F.ceil(F.sqrt(rows) / 16), F.ceil(rows / MOST_ROWS))

    sizes = whole.groupBy("dims").agg(parts(F.count("*")).alias("blocks"), parts(F.count_if("anchor")).alias("tiles"))
    rows = whole.join(F.broadcast(sizes), "dims")  # one row per vector length
    blocks = store_blocks(rows)
    anchors = settle(rows.where("anchor").groupBy("dims", "blocks", "tiles", F.col("vec_id").alias("anchor_id"))
                     .agg(F.min(F.struct("label", "point")).alias("own"))
                     .select("dims", "blocks", "anchor_id", "own.*",
                             F.pmod(F.xxhash64("anchor_id", F.lit("tile")), "tiles").alias("tile")))


    near = search_blocks(blocks, anchors, lambda block, asked: best_positives(block, asked, positives),
                         "anchor_id long, positive_id long, positive_score long")
    place = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (near.withColumn("place", F.row_number().over(place)).where(F.col("place") <= positives)
              .groupBy("anchor_id").agg(F.collect_list("positive_id").alias("positive_ids"),
                                        F.collect_list("positive_score").alias("positive_scores")))
    far = search_blocks(blocks, settle(anchors.join(chosen, "anchor_id")),
                        lambda block, asked: best_negatives(block, asked, negatives, low, high),
                        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    rank = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (far.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
