"""Merging time intervals per key, and finding each interval's successor.

Intervals taken in start order join the current group unless their start is
later than every earlier end; so overlapping, nested, repeated and touching
intervals merge and any positive gap splits.

Both operators are split by key and start day (the *part*) so that no task
ever has to hold all intervals of one key, even a key holding a large share of
all rows:

1. Of intervals with the same start only the longest matters. Taking the latest
   end per (key, start) drops repeats in each task, before anything is shuffled.
   Intervals are then merged within each (key, part), which collapses the
   overlaps of one stay.
2. A summary with one row per (key, part) carries the latest end reached in
   the parts before each part. Its windows run over at most one row per day of
   the data's time span for any key.
3. A part's merged interval starts a new group only if it begins after that
   carried end; the ones that do not join the group still open at the part's
   start. Because intervals within a part are already disjoint and sorted,
   that is the whole rule.
4. Group numbers are a running count of openings: within the part, plus the
   openings of earlier parts (another prefix sum over the summary). The final
   ``groupBy`` on (key, group) is combined partially before its shuffle, so a
   long stay made of many rows is reduced where it lies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_UNITS = ("day", "month")


def _part(start: Column, unit: str) -> Column:
    """The part of an interval: the day (or month) its start falls in. It only has to rise with the start."""
    if unit not in PART_UNITS:
        raise ValueError(f"unit must be one of {PART_UNITS}, not {unit!r}")
    day = F.to_date(start)
    return day if unit == "day" else F.trunc(day, "month")


def _merge_pass(df: DataFrame, parts: Sequence[str], start: str, end: str) -> DataFrame:
    order = Window.partitionBy(*parts).orderBy(F.col(start), F.col(end))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens = F.max(end).over(before)
    flagged = df.withColumn("_opens", (opens.isNull() | (F.col(start) > opens)).cast("int"))
    grouped = flagged.withColumn("_group", F.sum("_opens").over(upto))
    return grouped.groupBy(*parts, "_group").agg(F.min(start).alias(start), F.max(end).alias(end))


def merge_intervals(df: DataFrame, keys: Sequence[str] | str, start: str, end: str,
                    unit: str = "day") -> DataFrame:
    """Maximal disjoint intervals per key, as ``keys + [start, end]``.

    Rows with a NULL bound should be removed first; they carry no interval.
    ``unit`` is the size of a part, ``"day"`` or ``"month"``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    longest = df.groupBy(*keys, start).agg(F.max(end).alias(end))
    parted = longest.withColumn("_part", _part(F.col(start), unit))
    local = _merge_pass(parted, [*keys, "_part"], start, end)

    by_part = Window.partitionBy(*keys).orderBy("_part")
    earlier = by_part.rowsBetween(Window.unboundedPreceding, -1)
    carried = (local.groupBy(*keys, "_part").agg(F.max(end).alias("_part_end"))
               .select(*keys, "_part", F.max("_part_end").over(earlier).alias("_carried")))
    flagged = local.join(carried, [*keys, "_part"]).withColumn(
        "_opens", (F.col("_carried").isNull() | (F.col(start) > F.col("_carried"))).cast("long"))

    in_part = Window.partitionBy(*keys, "_part").orderBy(F.col(start))
    numbered = flagged.select(
        *keys, "_part", start, end,
        F.sum("_opens").over(in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_local"),
        F.sum("_opens").over(Window.partitionBy(*keys, "_part")).alias("_part_opens"))
    offsets = (numbered.groupBy(*keys, "_part").agg(F.max("_part_opens").alias("_part_opens"))
               .select(*keys, "_part",
                       F.coalesce(F.sum("_part_opens").over(earlier), F.lit(0)).alias("_offset")))
    grouped = numbered.join(offsets, [*keys, "_part"]).withColumn("_group", F.col("_offset") + F.col("_local"))
    return grouped.groupBy(*keys, "_group").agg(F.min(start).alias(start), F.max(end).alias(end)).select(
        *keys, start, end)


def next_start(df: DataFrame, keys: Sequence[str] | str, start: str, end: str, name: str = "next_start",
               unit: str = "day") -> DataFrame:
    """``df`` with ``name``: the ``start`` of the key's next row in (start, end) order, NULL for the last.

    Rows must be unique on ``keys + [start, end]`` with ``start`` present. The
    next row is found within the (key, part) first; the last row of a part
    takes the first start of the key's next non-empty part, from a summary of
    one row per (key, part).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    parted = df.withColumn("_part", _part(F.col(start), unit))
    local = Window.partitionBy(*keys, "_part").orderBy(F.col(start), F.col(end))
    with_local = parted.withColumn("_local_next", F.lead(F.col(start)).over(local))
    firsts = (parted.groupBy(*keys, "_part").agg(F.min(start).alias("_first"))
              .select(*keys, "_part",
                      F.lead("_first").over(Window.partitionBy(*keys).orderBy("_part")).alias("_next_part_first")))
    joined = with_local.join(firsts, [*keys, "_part"], "left")
    return joined.select(*df.columns, F.coalesce(F.col("_local_next"), F.col("_next_part_first")).alias(name))
