"""Exact token counts of texts and of all their prefixes.

A byte-pair encoding of a text is the only row of tokens in which every two
neighbours stay apart when encoded together. So the last token of each prefix
follows from the last token of a shorter prefix: one pass of dynamic
programming over a piece of text gives the exact token count at every prefix.
The counts answer how long a text is, and where to cut it for a budget. Stored
once for every prefix, they answer any later budget without the tokenizer.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import accumulate, zip_longest

import regex
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortforge.llm.common import map_texts

PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
"""How byte-level encodings of this family split a text before they merge bytes."""
BLANKS = regex.compile(r"\s\s")
CACHED_PIECES = 600_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class PrefixCounter:
    """Token counts under one byte-level tokenizer file."""

    def __init__(self, tokenizer_path: str) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_path)
        added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.tokens = Automaton()
        for token in tokenizer.get_vocab(with_added_tokens=False):
            self.tokens.add_word(token, token)
        self.tokens.make_automaton()
        self.symbols = byte_symbols()
        merge = tokenizer.model.tokenize
        self.apart = lru_cache(1 << 19)(lambda a, b: [t.value for t in merge(a + b)] == [a, b])
        self.whole = lru_cache(1 << 17)(lambda a: len(merge(a)) == 1)
        self.short_counts = lru_cache(1 << 17)(self.character_counts)
        self.totals: dict[str, int] = {}

    def prefix_counts(self, piece: str) -> list[int]:
        """Tokens of each byte prefix of ``piece``, from the empty one on."""
        text = "".join([self.symbols[b] for b in piece.encode("utf-8", "replace")])
        last, counts = [""], [0]
        for at, token in self.tokens.iter(text):  # every token that ends here, the longest first
            begin = at + 1 - len(token)
            if len(counts) == at + 1 and (self.apart(last[begin], token) if begin else self.whole(token)):
                last.append(token)
                counts.append(counts[begin] + 1)
        return counts

    def character_counts(self, piece: str) -> list[int]:
        """Tokens of each prefix of ``piece`` in characters, from the first character on."""
        counts = self.prefix_counts(piece)
        return [counts[end] for end in accumulate(len(c.encode("utf-8", "replace")) for c in piece)]

    def running_counts(self, text: str) -> list[int]:
        """Tokens of ``text[:n]`` for every n from 0 to the text's length.

        A prefix splits into the same pieces as the text, but for three cases:
        the last blank of a run still belongs to the run while nothing follows
        it, a contraction is none before its last letter, and part of a special
        token's string is plain text.
        """
        counts, total = [0], 0
        parts = self.special.split(text) if self.special else [text]
        for part, special in zip_longest(parts, self.special.findall(text) if self.special else []):
            start, before, earlier = total, total, ""
            for piece in PIECE.findall(part):
                inside = (self.short_counts if len(piece) <= 64 else self.character_counts)(piece)
                at, total = total, total + inside[-1]
                counts += [at + n for n in inside]
                if piece[0].isspace() and BLANKS.fullmatch(earlier[-1:] + piece[0]):
                    counts[-len(piece)] = before + self.piece_total(earlier + piece[0])
                elif len(piece) == 3 and piece[0] == "'" and piece[1].isalpha():
                    counts[-2] = counts[-3] + self.piece_total(piece[1])
                before, earlier = at, piece
            if special:
                counts += [start + self.count_plain(part + special[:n]) for n in range(1, len(special))]
                total += 1
                counts.append(total)
        return counts

    def piece_total(self, piece: str) -> int:
        found = self.totals.get(piece)
        if found is None:
            if len(self.totals) >= CACHED_PIECES:
                self.totals.clear()
            found = self.prefix_counts(piece)[-1]
            if len(piece) <= 64:
                self.totals[piece] = found
        return found

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token's string counts as that one token."""
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self.count_plain, parts))
        return self.count_plain(text)

    def count_plain(self, text: str) -> int:
        pieces, known = PIECE.findall(text), self.totals
        try:
            return sum([known[p] for p in pieces])
        except KeyError:
            return sum(map(self.piece_total, pieces))

    def cut(self, text: str, budget: int) -> int:
        """Characters of a longest prefix that ends between pieces or inside one, within ``budget`` tokens.

        Only the piece in which the running count passes the budget is looked
        at by character.
        """
        used, at = 0, 0
        for part in (self.special.splititer(text) if self.special else [text]):
            for piece in PIECE.findall(part):
                total = self.piece_total(piece)
                if used + total > budget:
                    return at + max((n for n, tokens in enumerate(self.character_counts(piece), start=1)
                                     if used + tokens <= budget), default=0)
                used, at = used + total, at + len(piece)
            special = self.special.match(text, at) if self.special else None
            if special:
                if used + 1 > budget:
                    return at
                used, at = used + 1, special.end()
        return at


def count_tokens(docs: DataFrame, tokenizer_path: str, budget: int) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``cut``, where to end the text for a budget.

    ``cut`` is in characters: the whole length if the text has at most
    ``budget`` tokens. Null and empty texts have no bytes and no tokens.
    ``tokenizer_path`` must be readable on every executor. Repeated rows each
    give a row. Other columns are dropped.
    """
    def start():
        counter = PrefixCounter(tokenizer_path)

        def measure(text: str) -> tuple[int, int, int]:
            tokens = counter.count(text)
            return (len(text.encode("utf-8", "replace")), tokens,
                    counter.cut(text, budget) if tokens > budget else len(text))
        return lambda texts: [measure(text) for text in texts]

    return map_texts(docs, start, "n_bytes long, n_tokens long, cut long")


def count_prefixes(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document: ``doc_id`` and ``counts``, the exact number of tokens in every prefix of its text.

    ``counts[n]`` belongs to the first n characters, so there is one number more
    than the text has characters. Write the result once as a table:
    :func:`longest_prefix` then answers any budget from it. Null and empty texts
    have the single count 0. Repeated rows each give a row. Other columns are
    dropped.
    """
    def start():
        counter = PrefixCounter(tokenizer_path)
        return lambda texts: [(counter.running_counts(text),) for text in texts]

    return map_texts(docs, start, "counts array<int>")


def longest_prefix(counts: Column | str, budget: int) -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens, from its document's ``counts``."""
    return F.array_max(F.transform(counts, lambda tokens, at: F.when(tokens <= budget, at)))
