"""Interleaving sources at target weights, with every prefix less than one block off target.

Each source is cut into equal blocks. By the Pfair rule, block ``i`` (from 0)
of a source with weight ``w`` may start no earlier than slot ``floor(i/w)`` and
must be placed before slot ``ceil((i+1)/w)``. Filling each slot with the
released block of earliest deadline meets all deadlines. The weights are used as
given, so no source drifts from its target. Blocks grow with the data, so the
schedule of the whole mix stays small enough to be made in one task and
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.llm.common import row_hash, settle

MOST_SLOTS = 100_000
"""A mix has about so many blocks at most; with more rows, blocks grow instead."""
STRETCH = 500
"""Slots planned at a time, which keeps the lists short that each step copies."""
BROADCAST_SOURCES = 10_000
"""Up to so many sources, their weights are broadcast; with more they are joined by a shuffle."""


def source_key(column: str = "source") -> Column:
    """The source as a non-null join key that keeps null apart from every name."""
    return F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit(""))


def smoothed_weights(docs: DataFrame, power: float) -> DataFrame:
    """Target weight by ``source``: the row count to a power below 1, so that small sources gain."""
    return docs.groupBy("source").agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def block_schedule(sources: DataFrame) -> DataFrame:
    """The slot of every block: ``key``, ``block`` (its number in the source, from 0) and ``slot``.

    ``sources`` has one row per source: ``key``, ``weight`` and ``blocks``, how
    many it has. The earliest deadline goes first, among blocks already
    released. Sources that have run out are passed over.
    """
    listed = sources.agg(F.sort_array(F.collect_list(F.struct("key", "weight", "blocks"))).alias("sources"),
                         F.sum("weight").alias("total"), F.sum("blocks").alias("slots"))
    none = "array(named_struct('pick', 0, 'block', -1L))"  # gives empty plans their type, and is cut off again
    schedule = F.expr(f"""
        aggregate(
          sequence(0L, (slots - 1) div {STRETCH}),
          named_struct('turns', transform(sources, s -> 0L), 'plans', array({none})),
          (done, stretch) -> aggregate(
            sequence(stretch * {STRETCH}, least(slots, (stretch + 1) * {STRETCH}) - 1),
            named_struct('turns', done.turns, 'plan', {none}),
            (state, slot) -> transform(array(array_min(transform(sources, (s, i) -> named_struct(
                'over', state.turns[i] >= s.blocks,
                'waits', floor(state.turns[i] * total / s.weight) > slot,
                'deadline', ceil((state.turns[i] + 1) * total / s.weight), 'pick', i)))), c -> named_struct(
                'turns', transform(state.turns, (t, i) -> if(i = c.pick, t + 1, t)),
                'plan', concat(state.plan, array(named_struct('pick', c.pick, 'block', state.turns[c.pick])))))[0],
            state -> named_struct('turns', state.turns, 'plans', concat(done.plans, array(state.plan)))),
          done -> filter(flatten(done.plans), c -> c.block >= 0))""")
    return (listed.where("slots > 0").select("sources", F.posexplode(schedule).alias("slot", "placed"))
            .select(F.expr("sources[placed.pick].key").alias("key"), "placed.block", F.col("slot").cast("long").alias("slot")))


def mix_sources(docs: DataFrame, weights: DataFrame, block_rows: int = 16, bucket_rows: int = 10_000,
                position: str = "position", epoch: str = "epoch") -> DataFrame:
    """``docs`` repeated and ordered so that each source holds its target weight.

    ``weights`` has ``source`` and ``weight``, relative to each other. Sources
    without a positive weight are left out. Every other row appears at least
    once: the mix ends when the source that lasts longest at its weight has been
    read through, and shorter ones start over until then. Blocks have
    ``block_rows`` rows, or as many more as a mix of ``MOST_SLOTS`` blocks
    needs. Adds ``position`` (reading order; unique, with gaps where the last
    block of a source is not full) and ``epoch`` (from 0), under the names
    given, replacing columns of those names. A null source counts as a source of
    its own. Null texts and ids are kept. An empty table gives an empty result.
    """
    in_bucket = Window.partitionBy("key", "bucket").orderBy("row_hash")
    before = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    replaced = (position.lower(), epoch.lower())
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in replaced]).alias("doc"),
        source_key().alias("key"), row_hash(docs, "mix").alias("row_hash"))

    sizes = rows.groupBy("key").agg(F.count("*").alias("rows"))
    wanted = (weights.where("weight > 0").groupBy(source_key().alias("key"))
              .agg(F.sum("weight").cast("double").alias("weight")).join(sizes, "key"))
    # One row per source: its weight, how many rows it emits in all, and the size of every block.
    shares = settle(
        wanted.withColumn("emitted", F.greatest("rows", F.round(
            F.col("weight") * F.max(F.col("rows") / F.col("weight")).over(everything)).cast("long")))
        .withColumn("block_rows", F.greatest(F.lit(block_rows), F.ceil(F.sum("emitted").over(everything) / MOST_SLOTS)))
        .withColumn("blocks", F.ceil(F.col("emitted") / F.col("block_rows")))
        .withColumn("buckets", F.ceil(F.col("rows") / bucket_rows)))
    few = F.broadcast if shares.count() <= BROADCAST_SOURCES else (lambda df: df)

    # A row's number within its source: the rows of earlier buckets plus its rank in its own bucket.
    dealt = rows.join(few(shares), "key").withColumn("bucket", F.expr("pmod(row_hash, buckets)"))
    earlier = (dealt.groupBy("key", "bucket").count()
               .select("key", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")))
    numbered = (dealt.withColumn("rank", F.row_number().over(in_bucket) - 1)
                .join(earlier, ["key", "bucket"])
                .withColumn("number", F.col("earlier") + F.col("rank")))

    copies = numbered.select("doc", "key", "rows", "block_rows", F.explode(
        F.expr("sequence(number, emitted - 1, rows)")).alias("n")).withColumn("block", F.expr("n div block_rows"))
    placed = copies.join(few(settle(block_schedule(shares.select("key", "weight", "blocks")))), ["key", "block"])
    return placed.select("doc.*", F.expr("slot * block_rows + n % block_rows").alias(position),
                         F.expr("n div rows").alias(epoch))
