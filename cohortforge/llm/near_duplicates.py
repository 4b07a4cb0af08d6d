"""Near-duplicate texts: weighted MinHash over TF-IDF shingles, banded, and verified.

A text is a weighted set of five-word shingles. A shingle weighs its count
times the mean inverse document frequency of its words; the frequency is that
of words, since a copied shingle is frequent in its own group. Improved
consistent weighted sampling draws samples from each set such that two sets
share a sample with a probability equal to their weighted Jaccard similarity.
Texts that agree on a band of samples are candidates. Within a band's bucket
each text is compared with two leaders, which joins most of the bucket into one
class. Every text that is still outside of it is then compared with the whole
bucket, block by block. If very many are, they first meet again by rare
shingles, which similar texts always share. Verified links join texts into
classes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.common import in_parts, map_texts, settle

WORD = re.compile(r"\w+")
SHINGLE_WORDS = 5
BANDS, BAND_SAMPLES = 12, 3
COMMON_SHARE = 0.01
"""Words in fewer texts than this share weigh the same, so only commoner words need a table: at most a hundred
times the distinct words of a mean text, whatever the number of texts."""
VARIATES = 65_521
"""Rows of random numbers; shingles whose hash falls on one row share its numbers but stay distinct samples."""
CACHED_WORDS = 400_000
BLOCK = 256
"""About so many texts of a bucket are compared at once with as many others."""
MANY_APART = 2048
"""With more texts than this outside of its largest class, a bucket is first split by rare shingles."""
COUNTERS = 1 << 20
"""Counters of shingles; those that share one only seem more frequent than they are."""


def common_words(docs: DataFrame) -> dict[str, float]:
    """Inverse document frequency of the words in at least ``COMMON_SHARE`` of the texts.

    Every word is counted in full, so the weights do not depend on how the rows are partitioned.
    """
    def sent(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": list(seen), "texts": list(seen.values())},
                                          pa.schema([("word", pa.string()), ("texts", pa.int64())]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in in_parts(batches):
            for text in batch.column(0).to_pylist():
                seen.update(set(WORD.findall((text or "").lower())))
                if len(seen) >= CACHED_WORDS:
                    yield sent(seen)
                    seen.clear()
        yield sent(seen)

    total = docs.count()
    table = (docs.select("text").mapInArrow(count, "word string, texts long").groupBy("word")
             .agg(F.sum("texts").alias("texts")).where(F.col("texts") >= COMMON_SHARE * total))
    return {r["word"]: log(total / r["texts"]) for r in table.collect()}


class Shingler:
    """Turns texts into weighted shingle sets."""

    def __init__(self, common: dict[str, float]) -> None:
        rare = -log(COMMON_SHARE)

        class Words(dict):
            """A word's hash with its weight, in 255 steps, above 32 bits."""

            def __missing__(self, word: str) -> int:
                if len(self) >= CACHED_WORDS:
                    self.clear()
                step = 1 + round(254 * min(1.0, common.get(word, rare) / rare))
                self[word] = found = crc32(word.encode("utf-8", "replace")) | step << 32
                return found
        self.words = Words()

    def shingles(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingle hashes in order, and their weights. Texts under five words are one shingle."""
        found = WORD.findall(text.lower())
        if not found:
            return np.empty(0, np.uint64), np.empty(0)
        words = np.fromiter(map(self.words.__getitem__, found), np.uint64, len(found))
        hashes, weights = words & np.uint64(0xFFFFFFFF), (words >> np.uint64(32)).astype(np.float64)
        width = min(SHINGLE_WORDS, len(found))
        mixed, total = np.zeros(len(found) - width + 1, np.uint64), np.zeros(len(found) - width + 1)
        for i in range(width):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(found) - width + 1 + i] + np.uint64(1)
            mixed ^= mixed >> np.uint64(29)
            total += weights[i:len(found) - width + 1 + i]
        kept, place = np.unique(mixed, return_inverse=True)
        return kept, np.bincount(place, total / width)

    def similarity(self, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
        """Weighted Jaccard similarity of two shingle sets."""
        _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
        shared = np.minimum(a[1][in_a], b[1][in_b]).sum()
        return float(shared / max(1e-9, a[1].sum() + b[1].sum() - shared))


class ShingleSampler(Shingler):
    """Draws consistent weighted samples from the shingle sets of texts."""

    def __init__(self, common: dict[str, float], seed: int = 11) -> None:
        super().__init__(common)
        rng, shape = np.random.default_rng(seed), (VARIATES, BANDS * BAND_SAMPLES)
        self.rate = rng.gamma(2.0, 1.0, shape).astype(np.float32)
        self.shift = rng.random(shape, dtype=np.float32)
        self.height = np.log(rng.gamma(2.0, 1.0, shape)).astype(np.float32)

    def bands(self, text: str) -> list[int]:
        """One hash per band of samples; none for a text without words."""
        shingles, weights = self.shingles(text)
        if not len(shingles):
            return []
        best = np.full(BANDS * BAND_SAMPLES, np.inf, np.float32)
        sample = np.zeros(len(best), np.uint64)
        every = np.arange(len(best))
        for start in range(0, len(shingles), 8192):
            part = shingles[start:start + 8192]
            rows = (part % np.uint64(VARIATES)).astype(np.int64)
            rate, shift = self.rate[rows], self.shift[rows]
            level = np.floor(np.log(weights[start:start + 8192]).astype(np.float32)[:, None] / rate + shift)
            value = self.height[rows] - rate * (level - shift + 1)
            lowest = value.argmin(axis=0)
            better = value[lowest, every] < best
            best = np.where(better, value[lowest, every], best)
            drawn = part[lowest] ^ (level[lowest, every].astype(np.int64).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
            sample = np.where(better, drawn, sample)
        band = np.arange(BANDS, dtype=np.uint64)
        for i in range(BAND_SAMPLES):
            band = (band ^ sample[i::BAND_SAMPLES]) * np.uint64(0x9E3779B97F4A7C15)
            band ^= band >> np.uint64(31)
        return band.astype(np.int64).tolist()


def verified_pairs(pairs: DataFrame, texts: DataFrame, common: dict[str, float], least: float) -> DataFrame:
    """The pairs whose ``texts`` (``key``, ``text``) have a weighted Jaccard similarity of at least ``least``."""
    sides = (pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
             .join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
             .select("a", "b", "text_a", "text_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(common)
        shingles = lru_cache(32)(shingler.shingles)
        for batch in in_parts(batches):
            near = [shingler.similarity(shingles(a), shingles(b)) >= least
                    for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    return sides.mapInArrow(compare, "a string, b string")


def with_leaders(entries: DataFrame) -> DataFrame:
    """The ``entries`` (``key``, ``band``, ``value``) of buckets of several ``texts``, with a ``leader`` for each bucket."""
    by_chance = F.min_by("key", F.xxhash64("key", F.col("band") % 4))
    # Written out first, so that the join can split a bucket that very many texts share over several tasks.
    leaders = settle(entries.groupBy("band", "value").agg(by_chance.alias("leader"), F.count("*").alias("texts"))
                     .where("texts > 1"))
    return settle(entries.join(leaders, ["band", "value"]))


def distinct_pairs(rows: DataFrame, one: str, other: str) -> DataFrame:
    return rows.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def mixed_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The ``members`` of buckets that hold several classes, with their ``label``.

    ``outside`` tells who is not in the bucket's largest class, and ``apart`` how many are not.
    """
    placed = members.join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    classes = settle(placed.groupBy("band", "value", "label").count().groupBy("band", "value")
                     .agg(F.max_by("label", "count").alias("main"), (F.sum("count") - F.max("count")).alias("apart"))
                     .where("apart > 0"))
    return settle(placed.join(classes, ["band", "value"]).withColumn("outside", F.col("label") != F.col("main"))
                  .select("band", "value", "key", "label", "texts", "apart", "outside"))


def links_among(labels: list[str], outside: list[bool], sets: list[tuple[np.ndarray, np.ndarray]],
                least: float) -> Iterator[tuple[int, int]]:
    """Pairs of positions that link all similar texts of different classes, if one of the two is ``outside``."""
    every, total = len(sets), np.array([weights.sum() for _, weights in sets])
    owner = np.repeat(np.arange(every), [len(hashes) for hashes, _ in sets])
    weight = np.concatenate([weights for _, weights in sets])
    _, place, holders = np.unique(np.concatenate([hashes for hashes, _ in sets]), return_inverse=True, return_counts=True)
    shared = holders[place] > 1
    owner, weight, place = owner[shared], weight[shared], place[shared]
    starts = np.searchsorted(owner, np.arange(every + 1))
    label, mine = np.unique(labels, return_inverse=True)[1], np.zeros(len(holders))
    for i in np.flatnonzero(outside):
        own = slice(starts[i], starts[i + 1])
        mine[place[own]] = weight[own]
        common = np.bincount(owner, np.minimum(mine[place], weight), every)
        mine[place[own]] = 0
        near = common / np.maximum(1e-9, total[i] + total - common) >= least
        for j in np.flatnonzero(near & (label != label[i])):
            if label[j] != label[i]:
                yield i, j
                label[label == label[j]] = label[i]


def links_within(mixed: DataFrame, texts: DataFrame, common: dict[str, float], least: float) -> DataFrame:
    """Pairs ``a``, ``b`` that link all similar texts of different classes in each of the ``mixed`` buckets.

    Each text outside of a bucket's largest class is compared with the whole
    bucket. Both sides are cut into blocks, and every two blocks meet on their
    own, so that a bucket of any size is spread over the tasks.
    """
    rows, columns = F.ceil(F.col("apart") / BLOCK), F.ceil(F.col("texts") / BLOCK)
    placed = mixed.select("*", F.pmod(F.xxhash64("key"), rows).alias("row"),
                          F.pmod(F.xxhash64("value", "key"), columns).alias("column"))
    first, last_row, last_column = F.lit(0).cast("long"), rows - 1, columns - 1
    whole = placed.select("*", F.explode(F.sequence(first, last_row)).alias("at_row"), F.col("column").alias("at_column"))
    others = placed.where("outside").select("*", F.col("row").alias("at_row"),
                                            F.explode(F.sequence(first, last_column)).alias("at_column"))
    cells = whole.union(others.where("at_column != column")).select(
        F.xxhash64("band", "value", "at_row", "at_column").alias("cell"), "key", "label",
        (F.col("outside") & (F.col("at_row") == F.col("row"))).alias("outside"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, cell, held = Shingler(common), None, []

        def found() -> Iterator[pa.RecordBatch]:
            if len(held) > 1:
                keys, labels, outside, sets = zip(*held)
                links = [(keys[i], keys[j]) for i, j in links_among(labels, outside, sets, least)]
                if links:
                    a, b = zip(*links)
                    yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.string()), "b": pa.array(b, pa.string())})

        for batch in in_parts(batches):
            for at, key, label, outside, text in zip(*(column.to_pylist() for column in batch.columns)):
                if at != cell:
                    yield from found()
                    cell, held = at, []
                held.append((key, label, outside, shingler.shingles(text)))
        yield from found()

    return (cells.join(texts, "key").select("cell", "key", "label", "outside", "text")
            .repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a string, b string"))


def shingle_counts(texts: DataFrame, common: dict[str, float]) -> np.ndarray:
    """How many of the texts hold the shingles of each counter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, counts = Shingler(common), np.zeros(COUNTERS, np.int64)
        for batch in in_parts(batches):
            for text in batch.column(0).to_pylist():
                np.add.at(counts, shingler.shingles(text)[0] % np.uint64(COUNTERS), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"counter": used, "texts": counts[used]})

    table = (texts.select("text").mapInArrow(count, "counter long, texts long").groupBy("counter")
             .agg(F.sum("texts").alias("texts")).toArrow())
    counts = np.zeros(COUNTERS, np.int64)
    counts[table["counter"].to_numpy()] = table["texts"].to_numpy()
    return counts


def rare_shingles(texts: DataFrame, common: dict[str, float], least: float) -> DataFrame:
    """``key``, ``band`` (0) and ``value``: for each text its rarest shingles, if other texts may hold them too.

    They are taken up to a weight of ``1 - least`` of the text. Two texts that
    are similar enough have one of these in common: if the rarest shingle that
    they share came later, what they share would weigh less than ``least``.
    This holds for any order that is the same for all texts, so rough counts do.
    """
    counts = shingle_counts(texts, common)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(common)
        for batch in in_parts(batches):
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                hashes, weights = shingler.shingles(text)
                held = counts[hashes % np.uint64(COUNTERS)]
                rarest = np.lexsort((hashes, held))
                before = np.cumsum(weights[rarest]) - weights[rarest]
                early = rarest[before <= (1 - least) * weights.sum() + 1e-6]
                early = early[held[early] > 1]
                yield pa.RecordBatch.from_pydict({"key": pa.array([key] * len(early), pa.string()),
                                                  "value": hashes[early].astype(np.int64)})

    return (texts.select("key", "text").mapInArrow(pick, "key string, value long")
            .select("key", F.lit(0).alias("band"), "value"))


def find_links(docs: DataFrame, texts: DataFrame, common: dict[str, float], least: float) -> DataFrame:
    """Pairs ``a``, ``b`` of similar texts that connect all near duplicates; ``texts`` has key, head and bands.

    Copies of one text are often less like each other than like their original.
    So after its leader, each bucket is compared with the member that most
    links lead to, and then with all texts that are still in other classes.
    Texts that share a long passage without being near duplicates fill buckets
    with many classes. Where these are very many, the texts meet again by their
    rarest shingles, which lie outside of such a passage.
    """
    members = with_leaders(texts.select("key", F.posexplode("bands").alias("band", "value")))
    # Only texts that share a bucket are fetched, each from the row with the smallest id.
    used = members.select("key").distinct().join(texts.select("key", "head"), "key")
    fetched = settle(docs.select("doc_id", "text", text_key().alias("key")).join(used, "key")
                     .where(F.col("doc_id").eqNullSafe(F.col("head"))).dropDuplicates(["key"]).select("key", "text"))
    links = settle(verified_pairs(distinct_pairs(members.where("key != leader"), "key", "leader"), fetched, common, least))

    larger = members.where("texts > 2")
    degrees = links.select(F.explode(F.array("a", "b")).alias("key")).groupBy("key").agg(F.count("*").alias("links"))
    hubs = settle(larger.join(degrees, "key").groupBy("band", "value")
                  .agg(F.max_by("key", F.struct("links", "key")).alias("hub")))
    with_hub = larger.join(hubs, ["band", "value"]).where("hub != leader and key != hub and key != leader")
    links = settle(links.union(verified_pairs(distinct_pairs(with_hub, "key", "hub"), fetched, common, least)))

    labels = connect(links)
    mixed = mixed_buckets(larger, labels)
    links = links.union(settle(links_within(mixed.where(F.col("apart") <= MANY_APART), fetched, common, least)))
    crowded = settle(mixed.where(F.col("apart") > MANY_APART).select("key").distinct())
    if crowded.isEmpty():
        return links
    again = with_leaders(rare_shingles(fetched.join(crowded, "key"), common, least))
    return links.union(links_within(mixed_buckets(again, labels), fetched, common, least))


def connect(links: DataFrame) -> DataFrame:
    """``key`` and ``label`` for every key in ``links`` (``a``, ``b``): linked keys share a label.

    Every round moves each key to its smallest neighbour and goes on with the
    links between those. Keys are hashes, so their order along a chain of links
    is random and a round leaves a fixed share of it on average.
    """
    moves = []
    links = settle(links)
    while not links.isEmpty():
        both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
        moves.append(settle(both.groupBy("a").agg(F.min("b").alias("b"))
                            .select(F.col("a").alias("key"), F.least("a", "b").alias("label"))))
        ends = [moves[-1].select(F.col("key").alias(side), F.col("label").alias(f"to_{side}")) for side in "ab"]
        links = settle(links.join(ends[0], "a").join(ends[1], "b").where("to_a != to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
    if not moves:
        return links.select(F.col("a").alias("key"), F.col("b").alias("label"))
    found = moves.pop()
    while moves:
        onward = found.select(F.col("key").alias("label"), F.col("label").alias("last"))
        found = (moves.pop().join(onward, "label", "left").select("key", F.coalesce("last", "label").alias("label")))
    return found


def text_key() -> Column:
    """Equal texts share a key; a null text is like no other."""
    return F.coalesce(F.md5(F.col("text").cast("binary")), F.concat(F.lit("null "), F.coalesce(
        F.col("doc_id").cast("string"), F.lit(""))))


def duplicate_classes(docs: DataFrame, least: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Rows (``doc_id``, ``key``), and for each ``key`` of a text its ``head`` and its class's ``class_id``."""
    common = common_words(docs)

    def start():
        sampler = ShingleSampler(common)
        return lambda texts: [(sampler.bands(text),) for text in texts]

    # The key goes along as the id, so that the bands need no join with the rows.
    keyed = docs.select(F.struct("doc_id", text_key().alias("key")).alias("doc_id"), "text")
    rows = settle(map_texts(keyed, start, "bands array<long>").select("doc_id.*", "bands"))
    texts = settle(rows.groupBy("key").agg(F.min("doc_id").alias("head"), F.first("bands").alias("bands")))
    heads = texts.select("key", "head")
    labels = connect(find_links(docs, texts, common, least))
    labelled = settle(heads.join(labels, "key", "left").withColumn("label", F.coalesce("label", "key")))
    firsts = labelled.groupBy("label").agg(F.min("head").alias("class_id"), F.min_by("key", "head").alias("first_key"))
    return rows.select("doc_id", "key"), labelled.join(firsts, "label").select("key", "head", "class_id", "first_key")


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among its near duplicates, for every row of ``docs``.

    Texts are linked when the weighted Jaccard similarity of their shingles is
    at least ``least``, and a class holds all that links connect. Equal texts
    share a class, empty ones too. A row with a null text is only like rows of
    the same id. Texts without words are compared as a whole. Other columns are dropped.
    """
    rows, classes = duplicate_classes(docs, least)
    return rows.join(classes, "key").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row of ``docs`` for each class of near duplicates: the one with the smallest id. All columns are kept."""
    _, classes = duplicate_classes(docs, least)
    first = classes.where(F.coalesce(F.col("key") == F.col("first_key"), F.lit(True))).select("key", "head")
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), text_key().alias("key"))
    return (keyed.join(first, "key").where(F.col("doc.doc_id").eqNullSafe(F.col("head")))
            .dropDuplicates(["key"]).select("doc.*"))
