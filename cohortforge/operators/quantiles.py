"""Exact quantiles of many values, computed without gathering a column in one task.

Spark's ``percentile`` merges every distinct value of a group into one buffer
in one task. Over a label table of billions of rows that task holds the whole
column. This operator finds the same order statistics by rank:

1. Equal values are counted first (a partial aggregate before its shuffle), so
   a value repeated a billion times is one row.
2. A bounded sketch (``percentile_approx``) of the distinct values gives, per
   key, up to ``buckets - 1`` split points. They are fetched once and written
   into the plan as literals, so every re-run of a task buckets alike.
3. Running counts are taken within each (key, bucket), a group of about
   ``distinct values / buckets`` rows. Bucket offsets come from the small
   (key, bucket) total table, which is broadcast: its size is at most
   ``keys * buckets`` rows.
4. The rows holding the wanted ranks are picked with a broadcast join against
   the few target ranks, and the two order statistics around each quantile
   are interpolated linearly: ``lo * (1 - d) + hi * d`` with
   ``h = p * (n - 1)`` and ``d = h - floor(h)``, the first product fused
   with the sum (see :func:`cohortforge.functions.numeric.interpolate`).

The keys are few (one per reported column), since their split points are
fetched to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.functions.numeric import interpolate

DEFAULT_BUCKETS = 256
SKETCH_ACCURACY = 10_000


def _bucket_of(value: Column, splits: Sequence[float]) -> Column:
    """How many split points lie below ``value``: its bucket, 0 to ``len(splits)``."""
    if not splits:
        return F.lit(0)
    points = F.array(*[F.lit(float(s)) for s in splits])
    return F.size(F.filter(points, lambda s: s < value))


def exact_quantiles(counts: DataFrame, key: str, value: str, count: str, probabilities: Sequence[float],
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per key: ``n`` (number of values) and one column ``q<i>`` per probability.

    ``counts`` holds one row per distinct non-NULL (key, value) with its
    multiplicity in ``count``. Read it from stored or cached rows: it is read
    once for the split points and once for the ranks.
    """
    fractions = [i / buckets for i in range(1, buckets)]
    sketch = counts.groupBy(key).agg(F.percentile_approx(value, fractions, SKETCH_ACCURACY).alias("_splits"))
    splits = {r[key]: sorted({float(s) for s in (r["_splits"] or []) if s is not None and not math.isnan(s)})
              for r in sketch.collect()}

    k, v = F.col(key), F.col(value)
    bucket = F.lit(0)
    if splits:
        choice = None
        for name, points in splits.items():
            branch = F.when(k == F.lit(name), _bucket_of(v, points))
            choice = branch if choice is None else choice.when(k == F.lit(name), _bucket_of(v, points))
        bucket = choice.otherwise(F.lit(0))
    tagged = counts.select(key, value, F.col(count).cast("long").alias("_cnt"), bucket.alias("_bucket"))

    totals = tagged.groupBy(key, "_bucket").agg(F.sum("_cnt").alias("_bucket_n"))
    by_bucket = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = totals.select(key, "_bucket",
                            (F.sum("_bucket_n").over(by_bucket) - F.col("_bucket_n")).alias("_offset"),
                            F.sum("_bucket_n").over(Window.partitionBy(key)).alias("_n"))

    within = (Window.partitionBy(key, "_bucket").orderBy(value)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (tagged.withColumn("_run", F.sum("_cnt").over(within))
              .join(F.broadcast(offsets), [key, "_bucket"], "inner")
              .select(key, value, (F.col("_offset") + F.col("_run") - F.col("_cnt")).alias("_first"),
                      (F.col("_offset") + F.col("_run")).alias("_after")))

    n = F.col("_n")
    wanted = []
    for i, p in enumerate(probabilities):
        h = F.lit(float(p)) * (n - F.lit(1)).cast("double")
        wanted.append(F.struct(F.lit(i).alias("_qi"), h.alias("_h"), F.floor(h).alias("_lo"), F.ceil(h).alias("_hi")))
    targets = (offsets.select(key, "_n").distinct()
               .select(key, "_n", F.explode(F.array(*wanted)).alias("_t")).select(key, "_n", "_t.*"))
    ranks = targets.select(F.col(key).alias("_tkey"), "_qi", "_h", "_lo",
                           F.explode(F.array(F.col("_lo"), F.col("_hi"))).alias("_rank"))

    # The target table has at most keys * 2 * len(probabilities) rows.
    rank = F.col("_rank")
    hits = ranked.join(F.broadcast(ranks), (F.col(key) == F.col("_tkey")) & (rank >= F.col("_first"))
                       & (rank < F.col("_after")))
    picked = (hits.groupBy(key, "_qi", "_h", "_lo")
              .agg(F.max(F.when(rank == F.col("_lo"), v)).alias("_vlo"),
                   F.max(F.when(rank != F.col("_lo"), v)).alias("_vhi")))
    vhi = F.coalesce(F.col("_vhi"), F.col("_vlo"))
    interpolated = interpolate(F.col("_vlo"), vhi, F.col("_h") - F.col("_lo"))
    quantiles = picked.select(key, "_qi", interpolated.alias("_q"))

    out = (quantiles.groupBy(key)
           .agg(*[F.max(F.when(F.col("_qi") == F.lit(i), F.col("_q"))).alias(f"q{i}")
                  for i in range(len(probabilities))]))
    sizes = offsets.select(key, F.col("_n").alias("n")).distinct()
    return sizes.join(out, key, "left").select(key, "n", *[f"q{i}" for i in range(len(probabilities))])
