"""A uniform random permutation of a table into shards of exactly equal row counts.

The rows are dealt to blocks by a hash. How many rows each block sends to each
piece of each shard is drawn in advance: a communication matrix whose rows sum
to the block sizes and whose columns sum to the wanted piece sizes, drawn from
the multivariate hypergeometric law, as a uniform shuffle would give it. Every
block then orders its rows at random and cuts them up by its matrix row. The
pieces order what they receive at random again. As the piece sizes are known
beforehand, each row's final slot follows without counting again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.llm.common import row_hash, small_table

MAX_PIECES = 512
"""Bound on blocks and on pieces, so the matrix has at most 512 x 512 counts; beyond it pieces grow instead."""


def near_equal(total: int, parts: int) -> np.ndarray:
    """``total`` as whole parts that differ by one at most."""
    return total // parts + (np.arange(parts) < total % parts).astype(np.int64)


def draw_hypergeometric(rng: np.random.Generator, good: int, total: int, sample: int) -> int:
    """How many of ``good`` rows are among ``sample`` rows drawn from ``total``; sizes may exceed 10**9.

    Inverts the distribution function, summed within ten standard deviations
    of the mean; what lies beyond is below double precision.
    """
    if not good or not sample:
        return 0
    mean = sample * good / total
    reach = 10 + 10 * np.sqrt(mean * (1 - good / total) * (total - sample) / max(1, total - 1))
    low = max(0, sample - (total - good), int(mean - reach))
    k = np.arange(low, min(good, sample, int(mean + reach) + 1), dtype=np.float64)
    steps = np.log(good - k) + np.log(sample - k) - np.log(k + 1) - np.log(total - good - sample + k + 1)
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    ladder = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(ladder, rng.random() * ladder[-1], side="right"))


def communication_matrix(block_sizes: list[int], pieces: list[int], seed: int) -> np.ndarray:
    """Rows that each block (row) sends to each piece (column), as under a uniform permutation."""
    rng = np.random.default_rng(seed)
    left = list(pieces)
    drawn = np.zeros((len(block_sizes), len(pieces)), dtype=np.int64)
    for b, sample in enumerate(block_sizes):
        total = sum(left)
        for p, good in enumerate(left):
            drawn[b, p] = draw_hypergeometric(rng, good, total, sample)
            total, sample = total - good, sample - int(drawn[b, p])
        left = [have - int(took) for have, took in zip(left, drawn[b])]
    return drawn


def shard_documents(docs: DataFrame, shards: int, seed: int = 7, piece_rows: int = 10_000) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard), in a uniform random order.

    Needs ``doc_id`` and ``text``; either may be null. Shard sizes differ by
    one row at most, whatever the keys. Repeated rows each get a slot of their
    own. An empty table gives an empty result. Input columns named ``shard``
    or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")])
                        .alias("doc"),
                        row_hash(docs, seed).alias("key"))
    fine = keyed.groupBy(F.pmod("key", F.lit(MAX_PIECES)).alias("part")).count().collect()
    rows = sum(r["count"] for r in fine)
    per_shard = int(np.clip(-(-rows // (piece_rows * shards)), 1, max(1, MAX_PIECES // shards)))
    blocks = 1 << int(np.clip(np.ceil(np.log2(max(1, rows / piece_rows))), 0, np.log2(MAX_PIECES)))
    block_sizes = np.zeros(blocks, dtype=np.int64)
    for r in fine:  # MAX_PIECES is a multiple of every block count, so the fine parts nest in the blocks
        block_sizes[r["part"] % blocks] += r["count"]

    pieces = np.array([near_equal(size, per_shard) for size in near_equal(rows, shards)])
    ends = communication_matrix(block_sizes.tolist(), pieces.ravel().tolist(), seed).cumsum(axis=1)
    first_slots = (pieces.cumsum(axis=1) - pieces).ravel().tolist()
    matrix = small_table(spark, [{"block": b, "ends": row, "first_slots": first_slots}
                                 for b, row in enumerate(ends.tolist())],
                         "block bigint, ends array<bigint>, first_slots array<bigint>")

    in_block = Window.partitionBy("block").orderBy(F.xxhash64("key", F.lit("send")), "key")
    in_piece = Window.partitionBy("piece").orderBy(F.xxhash64("key", F.lit("place")), "key")
    sent = (keyed.withColumn("block", F.pmod("key", F.lit(blocks)))
            .withColumn("rank", F.row_number().over(in_block))
            .join(F.broadcast(matrix), "block")
            .withColumn("piece", F.size(F.filter("ends", lambda end: end < F.col("rank"))))
            .select("doc", "key", "piece", F.get("first_slots", F.col("piece")).alias("first_slot")))
    return sent.select("doc.*", F.expr(f"int(piece div {per_shard})").alias("shard"),
                       (F.col("first_slot") + F.row_number().over(in_piece) - 1).alias("slot"))
