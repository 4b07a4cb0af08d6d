"""Finding passages of a benchmark in documents, also where words were changed.

Documents are read as overlapping passages. Passages and benchmark items are
TF-IDF vectors over the benchmark's words, reduced by latent semantic analysis:
a randomised decomposition of all passages whose products are summed over Spark
tasks. An item's rarest words carry its answer: only items whose answer is
mostly in a text are looked for there, in passages whose cosine shows a
likeness. The longest common subsequence of words must then cover most of the
item, with its answer close by.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.common import keep_texts, map_texts, whole_text

WORD = re.compile(r"\w+")
PUNCTUATION = ".,;:!?\"'()-"
PASSAGE_WORDS, STEP_WORDS = 32, 16
FITTED_PASSAGES = 128
"""Passages multiplied at a time; few enough that they share most of their words."""
SENT_WORDS = 64
"""Words whose sums travel in one row."""
TOPICS = 8
"""Topics for one item; their number grows with the square root of that of the items."""
COMMON_WEIGHT = 0.15
"""Words below this share of the highest weight are left out of passage vectors."""
MIN_COSINE = 0.2
"""Low enough for short items with changed words, which fill only part of a passage."""
MIN_ITEM_WORDS = 8
"""Shorter items, such as a bare name, stand in many texts by chance, so finding them there shows nothing."""
MIN_COVERED = 0.6
MIN_ANSWER = 0.5
ANSWER_SHARE = 0.2
"""The rarest fifth of an item's distinct words stands for its answer."""


class WordNumbers:
    """Numbers the words of texts: 0 for those that are not in ``words``."""

    def __init__(self, words: dict[str, int]):
        self.words = words

    def read(self, texts: list[str]) -> list[np.ndarray]:
        """The number of each word of each text.

        Most blank-separated tokens are one word between punctuation marks and
        are looked up by Arrow; only the others are taken apart one by one.
        """
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        tokens = pc.ascii_trim(split.flatten(), characters=PUNCTUATION)
        found = pc.index_in(pc.utf8_lower(tokens), pa.array(list(self.words), pa.large_string()))
        numbers = np.array([0, *self.words.values()])[found.fill_null(-1).to_numpy() + 1]
        other = ~pc.utf8_is_alnum(tokens).to_numpy(zero_copy_only=False)
        lengths = np.ones(len(numbers), dtype=np.int64)
        known = self.words.get
        parts = [[known(word, 0) for word in WORD.findall(token.lower())]
                 for token in tokens.filter(pa.array(other)).to_pylist()]
        lengths[other] = [len(part) for part in parts]
        spread = np.repeat(numbers, lengths)
        spread[np.repeat(other, lengths)] = [number for part in parts for number in part]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        bounds = ends[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        return [spread[start:end] for start, end in zip(bounds, bounds[1:])]


@dataclass
class Benchmark:
    """Items as word numbers, with the weight of each word and its place in the topic space."""

    items: list[tuple[int, np.ndarray]]
    words: WordNumbers
    weights: np.ndarray
    topics: np.ndarray

    def passages(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts of all passages, and their words (passage number, word number) as a sparse 0/1 matrix."""
        starts = np.arange(0, max(1, len(numbers) - PASSAGE_WORDS + STEP_WORDS), STEP_WORDS)
        places = np.flatnonzero(self.weights[numbers] > COMMON_WEIGHT * self.weights.max())
        last = np.minimum(places // STEP_WORDS, len(starts) - 1)
        earlier = (last > 0) & (places < (last - 1) * STEP_WORDS + PASSAGE_WORDS)
        codes = last * len(self.weights) + numbers[places]
        codes = np.unique(np.concatenate([codes, codes[earlier] - len(self.weights)]))
        return starts, codes // len(self.weights), codes % len(self.weights)

    def project(self, count: int, rows: np.ndarray, words: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Weighted passages times ``matrix`` (a row per word)."""
        out = np.zeros((count, matrix.shape[1]), dtype=matrix.dtype)
        if len(rows):
            first = np.flatnonzero(np.diff(rows, prepend=-1))
            out[rows[first]] = np.add.reduceat(self.weights[words][:, None] * matrix[words], first, axis=0)
        return out


def add_products(bench: Benchmark, texts: list[np.ndarray], start: np.ndarray, total: np.ndarray) -> None:
    """Add A'(A ``start``) to ``total``, where A holds the weighted passages of ``texts``, given as word numbers."""
    made = [bench.passages(numbers) for numbers in texts]
    before = np.cumsum([0, *(len(starts) for starts, _, _ in made)])
    rows = np.concatenate([rows + first for (_, rows, _), first in zip(made, before)])
    words = np.concatenate([words for _, _, words in made])
    cuts = np.searchsorted(rows, np.arange(0, before[-1] + FITTED_PASSAGES, FITTED_PASSAGES))
    for begin, end in zip(cuts, cuts[1:]):
        used, column = np.unique(words[begin:end], return_inverse=True)
        part = np.zeros((FITTED_PASSAGES, len(used)), dtype=start.dtype)
        part[rows[begin:end] % FITTED_PASSAGES, column] = bench.weights[words[begin:end]]
        total[used] += part.T @ (part @ start[used])


def sum_products(texts: DataFrame, bench: Benchmark, start: np.ndarray) -> np.ndarray:
    """A'(A ``start``) for the weighted passages A of all texts: summed in each task, then by groups of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(start.shape)
        for batch in batches:
            if batch.num_rows:
                add_products(bench, bench.words.read([text or "" for text in batch.column(0).to_pylist()]), start, total)
        yield from sent({at: total[at:at + SENT_WORDS] for at in range(0, len(total), SENT_WORDS)})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[at] = sums.get(at, 0.0) + np.frombuffer(part, np.float32).astype(float)
        yield from sent(sums)

    def sent(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for at, part in sums.items():
            if part.any():
                yield pa.RecordBatch.from_pydict({"word": pa.array([at], pa.int64()),
                                                  "part": [part.astype(np.float32).tobytes()]})

    schema, total = "word long, part binary", np.zeros(start.shape)
    for r in texts.select("text").mapInArrow(run, schema).repartition("word").mapInArrow(merge, schema).collect():
        part = np.frombuffer(bytes(r["part"]), np.float32).reshape(-1, start.shape[1])
        total[r["word"]:r["word"] + len(part)] = part
    return total


def document_frequencies(docs: DataFrame, words: dict[str, int]) -> np.ndarray:
    """In how many documents each benchmark word occurs, counted over all of them."""
    reader = WordNumbers(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(words) + 1, dtype=np.int64)
        for batch in batches:
            for numbers in reader.read([text or "" for text in batch.column(0).to_pylist()]):
                seen[np.unique(numbers)] += 1
        seen[0] = 0
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"word": used, "texts": seen[used]})

    counts = np.zeros(len(words) + 1)
    for r in (docs.select("text").mapInArrow(count, "word long, texts long")
              .groupBy("word").agg(F.sum("texts").alias("texts")).collect()):
        counts[r["word"]] = r["texts"]
    return counts


def too_short() -> Column:
    """Whether an item has too few words to be searched for; a missing text has none."""
    return F.size(F.regexp_extract_all(whole_text(), F.lit(r"(?U)\w+"), F.lit(0))) < MIN_ITEM_WORDS


def read_benchmark(docs: DataFrame, items: DataFrame, seed: int = 5) -> Benchmark:
    """Word weights from all documents, and topics from a randomised decomposition.

    The items are a fixed test set that fits in memory; those under
    ``MIN_ITEM_WORDS`` words are passed over.
    """
    listed = [(r["item_id"], WORD.findall(r["text"].lower()))
              for r in items.where(~too_short()).select("item_id", "text").collect()]
    words = {w: n for n, w in enumerate(sorted({w for _, found in listed for w in found}), start=1)}
    frequency = document_frequencies(docs, words)
    weights = np.log((frequency.max() + 2) / (frequency + 1))
    weights[0] = 0.0
    bench = Benchmark([(i, np.array([words[w] for w in found])) for i, found in listed if found],
                      WordNumbers(words), weights, np.zeros((len(words) + 1, 1)))

    # For passages A, the columns of A'(A R) with a random R span the leading topics. Cosines are the same in every
    # orthonormal basis of that span, so the topics need not be told apart.
    size = min(len(bench.items), ceil(TOPICS * sqrt(len(bench.items))), len(words) + 1)
    if size:
        start = np.random.default_rng(seed).standard_normal((len(words) + 1, size), dtype=np.float32)
        light = replace(bench, weights=weights.astype(np.float32))
        bench.topics = np.linalg.qr(sum_products(docs.select("text").union(items.select("text")), light, start))[0]
    return bench


def word_masks(item: np.ndarray) -> dict[int, int]:
    """For each word of an item, the places it stands at, one bit each."""
    masks: dict[int, int] = {}
    for at, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << at
    return masks


def common_subsequence(masks: dict[int, int], length: int, passage: list[int]) -> int:
    """Length of the longest common subsequence of a passage and the item that ``masks`` describes."""
    full = (1 << length) - 1
    open_ = full
    for word in passage:
        if word in masks:
            step = open_ & masks[word]
            open_ = ((open_ + step) | (open_ - step)) & full
    return length - open_.bit_count()


def find_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For every row: ``doc_id`` and ``leaks``, the items found in its text with the share of the item covered.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. Null and empty texts have no leaks, nor has anything when there
    are no items. Items for which :func:`too_short` holds are not searched for. Repeated rows each give a row. Other columns are dropped.
    """
    bench = read_benchmark(docs, items)
    return map_texts(docs, lambda: leak_finder(bench), "leaks array<struct<item_id:long,covered:double>>")


def leak_finder(bench: Benchmark) -> Callable[[list[str]], list[tuple]]:
    """The search over a batch of texts."""
    if not bench.items:
        return lambda texts: [([],) for _ in texts]
    bench = replace(bench, weights=bench.weights.astype(np.float32), topics=bench.topics.astype(np.float32))
    unit = lambda rows: rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
    parts, owners, answers = [], [], []
    for number, (_, item) in enumerate(bench.items):  # a long item is looked for by each of its passages
        starts, rows, words = bench.passages(item)
        parts.append(bench.project(len(starts), rows, words, bench.topics))
        owners += [number] * len(starts)
        distinct = np.unique(item)
        rarest = distinct[np.argsort(-bench.weights[distinct], kind="stable")]
        answers.append(set(rarest[:max(1, round(ANSWER_SHARE * len(rarest)))].tolist()))
    wanted, owners = unit(np.concatenate(parts)).T, np.array(owners)
    masks, longest = [word_masks(item) for _, item in bench.items], max(len(item) for _, item in bench.items)
    sizes = np.array([len(answer) for answer in answers])
    listed, firsts = np.array([word for answer in answers for word in answer]), np.cumsum(sizes) - sizes

    def leaks(numbers: np.ndarray) -> list[dict]:
        present = np.zeros(len(bench.weights), dtype=np.int64)
        present[numbers] = 1
        # An item whose answer the whole text lacks is in none of its passages.
        possible = np.add.reduceat(present[listed], firsts) >= MIN_ANSWER * sizes
        if not possible.any():
            return []
        compared = np.flatnonzero(possible[owners])
        starts, rows, words = bench.passages(numbers)
        cosine = unit(bench.project(len(starts), rows, words, bench.topics)) @ wanted[:, compared]
        found: dict[int, float] = {}
        begins, seen, around = starts.tolist(), -1, set()
        for passage, part in np.argwhere(cosine >= MIN_COSINE).tolist():
            number, at = int(owners[compared[part]]), begins[passage]
            if passage != seen:
                seen = passage
                around = set(numbers[max(0, at - longest):at + PASSAGE_WORDS + longest].tolist())
            if len(answers[number] & around) < MIN_ANSWER * len(answers[number]):
                continue
            length = len(bench.items[number][1])
            region = numbers[max(0, at - length):at + PASSAGE_WORDS + length].tolist()
            covered = common_subsequence(masks[number], length, region) / length
            if covered >= MIN_COVERED and len(answers[number].intersection(region)) >= MIN_ANSWER * len(answers[number]):
                found[number] = max(covered, found.get(number, 0.0))
        return [{"item_id": bench.items[n][0], "covered": c} for n, c in sorted(found.items())]

    return lambda texts: [(leaks(numbers),) for numbers in bench.words.read(texts)]


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item; null and empty texts stay."""
    bench = read_benchmark(docs, items)

    def start():
        find = leak_finder(bench)
        return lambda texts: [not found for found, in find(texts)]
    return keep_texts(docs, start)
