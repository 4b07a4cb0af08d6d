"""Finding stretches of text that repeat with a fixed period, and removing the repeats.

A run of period q is a stretch in which every word equals the word q places
on. Short periods are found directly, by comparing the text with itself at each
lag. Longer periods are found by minimizers, at one scale per power of two. At
each scale, the smallest hashed word group of every window is an anchor. Inside
a run, windows one period apart hold the same words, so their anchors are equal
and lie one period apart. Each pair of equal anchors at a fitting distance is
the seed of a run, and comparing hashes of ever shorter stretches extends it to
both sides. Many texts are searched at once, laid end to end with a unique
number between them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.common import map_texts

FIRST_SCALE = 32
"""Periods below this are found by direct comparison at each lag."""
GROUP_WORDS = 500_000
"""Texts are searched together until they hold this many words; a longer text is searched alone."""
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_103_515_245, 1_664_525_013)
"""Two moduli and bases, so that two different stretches share a hash once in about 10**18 comparisons."""
BLANK = re.compile(rb"[ \t-\r]")


class StretchHashes:
    """Compares stretches of a row of numbers by prefix hashes."""

    def __init__(self, numbers: np.ndarray):
        self.size = len(numbers)
        self.powers, self.sums = [], []
        for prime, base in zip(PRIMES, BASES):
            powers = np.ones(self.size + 1, dtype=np.int64)
            done = 1
            while done <= self.size:  # the powers known so far, times the next one, give as many again
                step = int(powers[done - 1]) * base % prime
                more = powers[done:2 * done]
                more[:] = powers[:len(more)] * step % prime
                done *= 2
            sums = np.zeros(self.size + 1, dtype=np.int64)
            np.cumsum(numbers * powers[:-1] % prime, out=sums[1:])
            self.powers.append(powers)
            self.sums.append(sums)

    def equal(self, left: np.ndarray, right: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the stretches of this length from ``left`` and from ``right`` (further on) are the same."""
        same = np.ones(len(left), dtype=bool)
        for prime, powers, sums in zip(PRIMES, self.powers, self.sums):
            own = (sums[left + length] - sums[left]) % prime
            same &= own * powers[right - left] % prime == (sums[right + length] - sums[right]) % prime
        return same

    def extend(self, left: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest stretch around each ``left`` whose words equal those ``lag`` places on, as start and end."""
        start, end = left.copy(), left.copy()
        step = 1 << max(0, self.size.bit_length() - 1)
        while step:
            open_right = np.flatnonzero(end + lag + step <= self.size)
            more = open_right[self.equal(end[open_right], (end + lag)[open_right], step)]
            end[more] += step
            open_left = np.flatnonzero(start >= step)
            more = open_left[self.equal(start[open_left] - step, (start + lag)[open_left] - step, step)]
            start[more] -= step
            step //= 2
        return start, end


def lag_runs(numbers: np.ndarray, lag: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all stretches of at least ``least`` numbers that repeat at this lag."""
    same = np.zeros(len(numbers) - lag + 2, dtype=np.int8)
    np.equal(numbers[lag:], numbers[:-lag], out=same[1:-1].view(bool))
    edges = np.flatnonzero(same[1:] != same[:-1])
    start, end = edges[::2], edges[1::2] + lag
    long = end - start >= least
    return start[long], end[long]


def anchor_pairs(groups: np.ndarray, window: int, reach: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Left positions and distances of equal anchors between ``least`` and ``most`` (exclusive) apart.

    ``groups`` holds a hash for the word group at each position, and ``reach``
    is a group's length. Anchors whose predecessors lie equally far back, within
    reach, repeat what those already show, and are left out.
    """
    # The hash comes first and the position second, so the least of a window is its first smallest group.
    lowest = (groups >> np.uint64(33)).astype(np.int64) << 32 | np.arange(len(groups))
    width = 1
    while width < window:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = lowest[np.flatnonzero(np.diff(lowest, prepend=-1))]
    place = lowest & 0xFFFFFFFF
    value = groups[place]
    order = np.lexsort((place, value))
    place, value = place[order], value[order]

    new = np.diff(value, prepend=~value[:1]) != 0
    gap = np.where(new, 0, np.diff(place, prepend=0))
    gap[gap > reach] = 0
    family = np.cumsum(new) - 1
    usual = np.full(family[-1] + 1 if len(family) else 0, most, dtype=np.int64)
    np.minimum.at(usual, family[gap > 0], gap[gap > 0])
    breaks = np.flatnonzero(gap != usual[family])  # of two anchors with the usual gap, nothing new is learned

    spread = 4 * most + (int(place.max(initial=0)) + 1)
    line = family * spread + place  # families far apart on one sorted line
    lefts, rights = [], []
    for sign in (1, -1):
        near, far = line[breaks] + sign * least, line[breaks] + sign * (most - 1)
        first = np.searchsorted(line, np.minimum(near, far), "left")
        number = np.searchsorted(line, np.maximum(near, far), "right") - first
        one = np.repeat(breaks, number)
        other = np.arange(len(one)) - np.repeat(np.cumsum(number) - number, number) + np.repeat(first, number)
        lefts.append(place[one if sign > 0 else other])
        rights.append(place[other if sign > 0 else one])
    left, right = np.concatenate(lefts), np.concatenate(rights)
    return left, right - left


def all_runs(numbers: np.ndarray, longest: int, min_length: int) -> np.ndarray:
    """Every run in a row of numbers, as rows of start, length and smallest period, in order.

    No run holds a number that occurs once, so unique numbers keep texts apart.
    ``longest`` bounds the length of a text.
    """
    found = []
    for lag in range(1, min(FIRST_SCALE, longest // 2 + 1)):
        start, end = lag_runs(numbers, lag, max(min_length, 2 * lag))
        found.append(np.stack([start, end, np.full(len(start), lag)], axis=1))

    if longest >= 2 * FIRST_SCALE:
        hashes = StretchHashes(numbers)
        factor = np.uint64(0x9E3779B97F4A7C15)
        mixed = (numbers.astype(np.uint64) + np.uint64(1)) * factor
        groups, reach, power = mixed ^ mixed >> np.uint64(29), 1, factor
        scale = FIRST_SCALE
        while 2 * scale <= longest:
            while 2 * reach <= scale // 2:  # the hash of a group from those of its halves
                groups = groups[:-reach] * power + groups[reach:]
                power, reach = np.uint64(int(power) ** 2 % 2**64), 2 * reach
            own = groups * factor
            left, lag = anchor_pairs(own ^ own >> np.uint64(32), scale // 2, reach, scale, 2 * scale)
            start, end = hashes.extend(left, lag)
            end += lag
            long = end - start >= np.maximum(min_length, 2 * lag)
            found.append(np.unique(np.stack([start, end, lag], axis=1)[long], axis=0))
            scale *= 2
    runs = np.concatenate(found) if found else np.empty((0, 3), dtype=np.int64)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch also repeats at multiples of its period; the smallest comes first.
    runs = runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)]
    runs = np.stack([runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def word_slices(text: bytes, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of a text, a few megabytes at a time."""
    at = 0
    while at < len(text):
        blank = BLANK.search(text, at + size)
        end = blank.start() if blank else len(text)
        yield text[at:end].split()
        at = end


def search_texts(texts: list[str], min_length: int) -> list[tuple[list[dict], str]]:
    """The runs of each text, and the text without the repeats."""
    known: defaultdict[bytes, int] = defaultdict(count().__next__)
    rows = []
    for text in texts:
        parts = [np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))
                 for words in word_slices(text.encode())]
        rows.append(np.concatenate(parts) if parts else np.empty(0, dtype=np.int64))
    sizes = np.array([len(row) for row in rows])
    starts = np.cumsum(sizes + 1) - sizes - 1
    line = np.concatenate([piece for number, row in enumerate(rows) for piece in (row, [len(known) + number])])
    runs = all_runs(line.astype(np.int64), int(sizes.max()), min_length)

    change = np.zeros(len(line) + 1, dtype=np.int64)  # +1 where a run's repeats begin, -1 where they end
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change) == 0
    words = list(known)
    cuts = np.searchsorted(runs[:, 0], np.append(starts, len(line)))
    made = []
    for number, (row, start) in enumerate(zip(rows, starts)):
        own = runs[cuts[number]:cuts[number + 1]]
        rest = row[kept[start:start + len(row)]]
        made.append(([{"start": s - int(start), "length": n, "period": q} for s, n, q in own.tolist()],
                     b" ".join(map(words.__getitem__, rest.tolist())).decode()))
    return made


def find_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row of ``docs`` (``doc_id``, ``text``).

    Words are separated by ASCII white space and numbered from 0. A run is a
    longest stretch of words with smallest period q that holds at least two
    periods and ``min_length`` words; each has ``start``, ``length`` and
    ``period``. Runs are listed by start, then period, and may overlap.
    ``collapsed`` is the text with one period left of each run and one blank
    between words. Null and empty texts have no runs and collapse to an empty
    text. Repeated rows each give a row. Other columns are dropped.
    """
    def start():
        def search(texts: list[str]) -> list[tuple]:
            made, group, size = [], [], 0
            for text in texts:
                words = len(text) // 6
                if group and size + words > GROUP_WORDS:
                    made += search_texts(group, min_length)
                    group, size = [], 0
                group.append(text)
                size += words
            return made + (search_texts(group, min_length) if group else [])
        return search

    return map_texts(docs, start, "runs array<struct<start:long,length:long,period:long>>, collapsed string")


def longest_run(runs: str = "runs") -> Column:
    """The run of greatest length; of equal ones that with the smallest start, then period. Null if there is none."""
    best = F.array_min(F.transform(runs, lambda r: F.struct((-r["length"]).alias("minus"), r["start"], r["period"])))
    return F.when(best.isNotNull(), F.struct(best["start"].alias("start"), (-best["minus"]).alias("length"),
                                             best["period"].alias("period")))


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the longest one, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is the number of periods in the longest run, in
    thousandths. The digest of the runs is over one line ``start,length,period``
    each. Texts without a run have nulls for the longest one.
    """
    found = find_runs(docs).withColumn("longest", longest_run())
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
