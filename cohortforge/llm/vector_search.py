"""Exact top-k search by inner product, with a k-d tree for every shard of the vectors.

A tree splits its vectors at the median of the widest dimension and keeps the
tight bounding box of each node. A box bounds the inner product of a query with
all that lies in it. The search takes the most promising node first and stops
when no bound reaches the k-th best score. Each query first searches one shard;
the k-th score found there is passed on to all others, which can then leave out
most of their nodes.
"""

from __future__ import annotations

import heapq
import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.llm.common import row_hash, settle

LEAF_ROWS = 128
EXACT = 2.0**53
"""Whole numbers below this are exact as doubles."""


@dataclass
class BoxTree:
    """Vectors in tree order; each node has a box, a row range, and two children unless it is a leaf."""

    ids: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    nodes: list[tuple[int, int, int]]  # first row, end row, number of the first of two children or 0

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> BoxTree:
        order, nodes, at = np.arange(len(ids)), [(0, len(ids), 0)], 0
        low, high = [], []
        while at < len(nodes):
            start, end, _ = nodes[at]
            own = points[order[start:end]]
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            if end - start > LEAF_ROWS and (high[-1] > low[-1]).any():
                middle = (end - start) // 2
                split = np.argpartition(own[:, np.argmax(high[-1] - low[-1])], middle)
                order[start:end] = order[start:end][split]
                nodes[at] = (start, end, len(nodes))
                nodes += [(start, start + middle, 0), (start + middle, end, 0)]
            at += 1
        return cls(ids[order], points[order], np.array(low), np.array(high), nodes)

    def search(self, own_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> list[tuple]:
        """(query number, id, score) of the k best per query among scores of at least ``least``."""
        # Sums that may pass 2**53 are made with Python's whole numbers instead of doubles.
        reach = float(np.abs(queries).max()) * float(np.abs(self.points).max()) * queries.shape[1]
        kind = np.float64 if reach < EXACT else object
        points, queries = self.points.astype(kind), queries.astype(kind)
        bounds = (np.maximum(queries, 0) @ self.high.astype(kind).T + np.minimum(queries, 0) @ self.low.astype(kind).T)
        found = []
        for number, query in enumerate(queries):
            best: list[tuple[int, int]] = []  # a heap of (score, -id), the worst first
            kth, ahead = least[number], [(-bounds[number, 0], 0)]
            while ahead and -ahead[0][0] >= kth:
                start, end, children = self.nodes[heapq.heappop(ahead)[1]]
                if children:
                    for child in (children, children + 1):
                        heapq.heappush(ahead, (-bounds[number, child], child))
                    continue
                scores = points[start:end] @ query
                for row in np.flatnonzero(scores >= kth):
                    entry = (int(scores[row]), -int(self.ids[start + row]))
                    if entry[1] != -own_ids[number]:
                        (heapq.heappush if len(best) < k else heapq.heappushpop)(best, entry)
                if len(best) == k:
                    kth = max(kth, best[0][0])
            found += [(number, -minus_id, score) for score, minus_id in best]
        return found


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``point``, each component times ``scale`` rounded down; incomplete vectors are left out."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", finite))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("point")))


def search_trees(trees: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search each query's ``shard``; both sides meet by (size, shard, block), so a task holds one tree and one block."""
    def search(tree_rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if tree_rows.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        tree = BoxTree(**pickle.loads(tree_rows["tree"].iloc[0]))
        ids = asked["query_id"].to_numpy()
        found = tree.search(ids, np.stack(asked["point"]), asked["least"].to_numpy(), k)
        numbers, vec_ids, scores = (np.array(c, dtype="int64") for c in zip(*found)) if found else ([], [], [])
        return pd.DataFrame({"query_id": ids[np.asarray(numbers, dtype="int64")], "vec_id": vec_ids, "score": scores},
                            dtype="int64")

    keys = ["dims", "shard", "block"]
    sent = trees.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return (sent.groupBy(*keys).cogroup(queries.groupBy(*keys))
            .applyInPandas(search, "query_id long, vec_id long, score long"))


def top_matches(vectors: DataFrame, is_query: Column, k: int, scale: int = 256, shard_rows: int = 4096,
                block_rows: int = 4096) -> DataFrame:
    """The ``k`` rows of highest inner product for each row that ``is_query`` selects, the row itself apart.

    ``vectors`` has ``vec_id`` and ``embedding``; components are scaled and
    rounded down, so scores are whole and exact. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; equal scores go by smaller id. Vectors
    that are null, empty, or hold a null or non-finite component take no part,
    nor do rows without an id. Vectors of different lengths are not compared.
    A repeated query is answered once; rows that share its id are not its
    matches. An empty table gives an empty result.
    """
    rows = whole_vectors(vectors, scale).withColumn("dims", F.size("point"))
    sizes = rows.groupBy("dims").agg(F.ceil(F.count("*") / shard_rows).alias("shards"),
                                     F.greatest(F.lit(1), F.ceil(F.count_if(is_query) / block_rows)).alias("blocks"))
    dealt = rows.join(F.broadcast(sizes), "dims")  # one row per vector length

    def plant(group: pd.DataFrame) -> pd.DataFrame:
        tree = BoxTree.build(group["vec_id"].to_numpy(), np.stack(group["point"]))
        return pd.DataFrame({"dims": group["dims"].iloc[:1], "shard": group["shard"].iloc[:1],
                             "blocks": group["blocks"].iloc[:1],
                             "tree": [pickle.dumps(vars(tree))]})

    trees = settle(dealt.withColumn("shard", F.pmod(row_hash(rows, "shard"), "shards"))
                   .groupBy("dims", "shard").applyInPandas(plant, "dims int, shard long, blocks long, tree binary"))
    queries = (dealt.where(is_query).dropDuplicates(["dims", "vec_id"])
               .select(F.col("vec_id").alias("query_id"), "point", "dims", "shards",
                       F.pmod(F.xxhash64("vec_id", F.lit("block")), "blocks").alias("block"),
                       F.pmod(F.xxhash64("vec_id", F.lit("home")), "shards").alias("home"),
                       F.lit(-2**62).alias("least")))
    near = settle(search_trees(trees, queries.withColumn("shard", F.col("home")), k))
    reached = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("kth"))
    others = (queries.join(reached, "query_id", "left")
              .withColumn("least", F.coalesce("kth", "least"))
              .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
              .where("shard != home"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.unionByName(search_trees(trees, others, k)).withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
