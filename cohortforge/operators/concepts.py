"""Concept sets: seeds expanded through the vocabulary hierarchy.

A concept set is the seeds present in ``concept`` (valid or retired) plus
their descendants in ``concept_ancestor`` that are valid (``invalid_reason``
NULL). The hierarchy is taken as stored; it is already closed.

Expanded sets are small, but their size is still checked: a set of at most
``max_ids`` concepts is fetched once and applied as an ``IN`` filter, which
reaches the Parquet scan of the fact table. A larger set is applied as a
shuffle semi-join instead, so nothing unbounded is ever broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_MAX_IDS = 50_000
# Lookups of concept names are broadcast up to this size; a row takes some bytes besides its name.
MAX_LOOKUP_BYTES = 128 << 20
BYTES_PER_ROW = 40


def expand_concepts(concept: DataFrame, ancestor: DataFrame, seeds: Iterable[int],
                    descendants: bool = True) -> DataFrame:
    """Distinct ``concept_id`` of the seeds present plus their valid descendants."""
    seeds = [int(s) for s in seeds]
    present = concept.where(F.col("concept_id").isin(seeds)).select("concept_id")
    if not descendants:
        return present.distinct()
    valid = concept.where(F.col("invalid_reason").isNull()).select("concept_id")
    below = (ancestor.where(F.col("ancestor_concept_id").isin(seeds))
             .select(F.col("descendant_concept_id").alias("concept_id"))
             .join(valid, "concept_id", "left_semi"))
    return present.unionByName(below).distinct()


def tag_concepts(concept: DataFrame, ancestor: DataFrame,
                 sets: Mapping[str, tuple[Sequence[int], bool]]) -> DataFrame:
    """``(concept_id, tag)`` for several named sets; a concept in two sets gets two rows.

    ``sets`` maps a tag to ``(seeds, descendants)``. All sets are expanded by
    one plan: the seed list is a small local table joined once to
    ``concept`` and once to ``concept_ancestor``.
    """
    spark = concept.sparkSession
    rows = [(tag, int(s), bool(desc)) for tag, (seeds, desc) in sets.items() for s in seeds]
    seeds = spark.createDataFrame(rows, "tag string, seed bigint, descendants boolean")
    all_seeds = sorted({r[1] for r in rows})
    present = (seeds.join(concept.where(F.col("concept_id").isin(all_seeds)).select("concept_id"),
                          F.col("seed") == F.col("concept_id")).select("concept_id", "tag"))
    valid = concept.where(F.col("invalid_reason").isNull()).select(F.col("concept_id").alias("_valid"))
    below = (seeds.where(F.col("descendants"))
             .join(ancestor.where(F.col("ancestor_concept_id").isin(all_seeds)),
                   F.col("seed") == F.col("ancestor_concept_id"))
             .join(valid, F.col("descendant_concept_id") == F.col("_valid"), "left_semi")
             .select(F.col("descendant_concept_id").alias("concept_id"), "tag"))
    return present.unionByName(below).distinct()


def bounded_rows(df: DataFrame, max_rows: int) -> list | None:
    """All rows of ``df`` if there are at most ``max_rows``, else ``None``.

    At most ``max_rows + 1`` rows ever reach the driver.
    """
    rows = df.limit(max_rows + 1).collect()
    return None if len(rows) > max_rows else rows


def filter_by_tags(spark: SparkSession, events: DataFrame, column: str, tags: DataFrame,
                   max_ids: int = DEFAULT_MAX_IDS) -> DataFrame:
    """Keep events whose ``column`` is in ``tags.concept_id`` and add their ``tag``.

    A bounded tag table becomes an ``IN`` filter at the scan plus a broadcast of
    the fetched pairs; a larger one is joined with a shuffle.
    """
    rows = bounded_rows(tags.select("concept_id", "tag"), max_ids)
    if rows is None:
        return events.join(tags.withColumnRenamed("concept_id", column), column, "inner")
    return tagged_by_rows(spark, events, column, rows)


def tagged_by_rows(spark: SparkSession, events: DataFrame, column: str, rows: Sequence) -> DataFrame:
    """Events tagged from already fetched ``(concept_id, tag)`` rows: an ``IN`` filter and a broadcast."""
    if not rows:
        return events.where(F.lit(False)).withColumn("tag", F.lit(None).cast("string"))
    ids = sorted({r.concept_id for r in rows})
    pairs = spark.createDataFrame([(r.concept_id, r.tag) for r in rows], f"{column} bigint, tag string")
    return events.where(F.col(column).isin(ids)).join(F.broadcast(pairs), column, "inner")


def in_concept_set(spark: SparkSession, events: DataFrame, column: str, concepts: DataFrame,
                   max_ids: int = DEFAULT_MAX_IDS) -> DataFrame:
    """Keep events whose ``column`` is in the concept set ``concepts``."""
    rows = bounded_rows(concepts.select("concept_id"), max_ids)
    if rows is None:
        return events.join(concepts.select(F.col("concept_id").alias(column)), column, "left_semi")
    return events.where(isin_ids(F.col(column), [r.concept_id for r in rows]))


def isin_ids(col: Column, ids: Sequence[int]) -> Column:
    """``col IN ids``, false for an empty list."""
    ids = sorted(set(int(i) for i in ids))
    return col.isin(ids) if ids else F.lit(False)


def is_small(names: DataFrame) -> bool:
    """Whether a lookup of ``concept_name`` may be broadcast: its names and a fixed part per row fit the limit."""
    size = names.agg(F.sum(F.coalesce(F.octet_length("concept_name"), F.lit(0)) + BYTES_PER_ROW)).first()[0]
    return (size or 0) <= MAX_LOOKUP_BYTES


def small_lookup(names: DataFrame, copies: int = 0) -> DataFrame:
    """Hint ``names`` for broadcast when it is small, else leave it to a shuffle join.

    With ``copies``, a lookup that is too large is repeated so many times,
    numbered in the column ``_copy``. Rows that also join on a copy of their
    choice then spread a common concept over as many tasks.
    """
    if is_small(names):
        return F.broadcast(names)
    return names.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))) if copies else names


def concept_name_lookup(concept: DataFrame, used_ids: DataFrame, key: str, copies: int = 0) -> DataFrame:
    """``(key, concept_name)`` for the concepts a fact column uses.

    A small vocabulary is broadcast whole, so the facts are read only once; a
    larger one is first reduced to the distinct ``used_ids`` (one
    ``concept_id`` column), and the result treated as :func:`small_lookup` does.
    """
    names = concept.select(F.col("concept_id").alias(key), "concept_name")
    if is_small(names):
        return F.broadcast(names)
    used = used_ids.where(F.col("concept_id").isNotNull()).distinct().withColumnRenamed("concept_id", key)
    return small_lookup(used.join(names, key), copies)
