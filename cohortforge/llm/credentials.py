"""Finding secrets in texts: known credential forms, and strings that are too random to be words.

Strings of 20 or more key characters that hold a letter are candidates. A
window of 20 characters slides over each one; the counts of its characters are
updated by the one that enters and the one that leaves, and give the window's
Shannon entropy. Hexadecimal strings have few symbols, so they are held to a
lower limit than mixed ones. Strings without digits may be names or compound
words, so they are held to a higher one. Known harmless forms are let through.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.common import span_text, whole_text

ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "entropy"]

WINDOW = 20
ENTROPY_LIMITS = {"letters": 3.9, "hex": 2.9, "mixed": 3.6}
"""Bits per character a window needs, by the characters its string is made of. Plain numbers are no candidates:
random ones look like any other identifier."""
ALLOWED = (r"^(?:[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
           r"|[0-9]{4}-[0-9]{2}-[0-9]{2}.*|(?i:.*(?:example|placeholder|dummy|changeme|xxxx).*))$")
"""Allow-list: UUIDs, strings that begin with a date, and placeholders."""
SPANS = "array<struct<rank:int,kind:string,start:int,end:int,value:string>>"
BLOCK = 100
"""Matches whose spans are gathered at a time."""
HEX_DIGIT = r"(?:\G(?!^)|(?=[0-9a-f]{24}))[0-9a-f]"
"""Each digit of the long hexadecimal runs."""
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"


def located(text: Column, pattern: str, kind: str) -> Column:
    """All matches, leftmost first and not overlapping, as kind, order of kind, start, end and text.

    The pieces between matches give the offsets: a match begins after all
    earlier pieces and matches. Offsets count code points. Matches are walked in
    blocks, which are joined at the end, so that a text with very many matches
    does not copy the whole list for each one.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(found.alias("found"), F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"))
    empty = F.array().cast(SPANS)

    def walk(block: Column) -> Column:
        """Length of a block of pieces, and its spans from the block's start."""
        return F.reduce(
            block, F.struct(F.lit(0).alias("at"), empty.alias("spans")),
            lambda state, piece: F.struct(
                (state["at"] + F.length(piece["gap"]) + F.length(piece["found"])).alias("at"),
                F.concat(state["spans"], F.array(span(state["at"] + F.length(piece["gap"]), piece["found"])))
                .alias("spans")))

    def span(start: Column, value: Column) -> Column:
        return F.struct(F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), start.alias("start"),
                        (start + F.length(value)).alias("end"), value.alias("value"))

    def join(blocks: Column) -> Column:
        return F.flatten(F.reduce(
            blocks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("parts")),
            lambda state, block: F.struct(
                (state["at"] + block["at"]).alias("at"),
                F.concat(state["parts"], F.array(F.transform(
                    block["spans"], lambda s: span(state["at"] + s["start"], s["value"])))).alias("parts")),
            lambda state: state["parts"]))

    # A list of one element stands for a variable: the pieces are made once, not once a block.
    blocks = F.flatten(F.transform(F.array(pieces), lambda all_: F.transform(
        F.sequence(F.lit(1), F.size(all_), F.lit(BLOCK)), lambda first: walk(F.slice(all_, first, BLOCK)))))
    return F.when(text.rlike(pattern), join(blocks)).otherwise(empty)


def random_stretch(value: Column) -> Column:
    """First start and last end of the windows in ``value`` whose entropy passes the limit, else -1 and -1."""
    limit = (F.when(value.rlike("^[A-Za-z+/_=-]+$"), ENTROPY_LIMITS["letters"])
             .when(value.rlike("^[0-9a-f]+$|^[0-9A-F]+$"), ENTROPY_LIMITS["hex"]).otherwise(ENTROPY_LIMITS["mixed"]))
    term = lambda n: F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)
    # One letter of a string is the count of one symbol, so that a new count is set without touching the others.
    count = lambda counts, symbol: F.ascii(F.substring(counts, symbol + 1, F.lit(1))) - ord("A")
    put = lambda counts, symbol, n: F.overlay(counts, F.char(n + ord("A")), symbol + 1, F.lit(1))

    def slide(state: Column, end: Column) -> Column:
        """Let the character at ``end`` (from 1) in and the one a window earlier out."""
        enters, leaves = F.get(state["symbols"], end - 1), F.get(state["symbols"], end - 1 - WINDOW)
        out = F.coalesce(count(state["counts"], leaves), F.lit(0))
        into = count(state["counts"], enters) - F.coalesce((enters == leaves).cast("int"), F.lit(0))
        total = state["total"] - term(out) + term(out - 1) - term(into) + term(into + 1)
        hot = (end >= WINDOW) & (F.lit(log2(WINDOW)) - total / WINDOW >= state["limit"])
        return F.struct(
            state["symbols"].alias("symbols"), state["limit"].alias("limit"),
            put(F.coalesce(put(state["counts"], leaves, out - 1), state["counts"]), enters, into + 1).alias("counts"),
            total.alias("total"),
            F.when(hot & (state["start"] < 0), end - WINDOW).otherwise(state["start"]).alias("start"),
            F.when(hot, end).otherwise(state["end"]).alias("end"))

    # What stays the same for all windows is worked out once and carried along.
    begin = F.struct(F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1).alias("symbols"),
                     limit.alias("limit"), F.lit("A" * len(ALPHABET)).alias("counts"),
                     F.lit(0.0).alias("total"), F.lit(-1).alias("start"), F.lit(-1).alias("end"))
    return F.reduce(F.sequence(F.lit(1), F.length(value)), begin, slide,
                    lambda state: F.struct(state["start"], state["end"]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``known`` and ``spans``.

    ``known`` holds credentials of known form, each with rank, kind, start, end
    (exclusive, in code points) and value: assignments to a password-like name
    with at least 6 characters, cloud access keys, and long hexadecimal runs.
    ``spans`` adds strings of high entropy that no known span overlaps. Both are
    ordered by start, then kind. Null and empty texts have no spans. Repeated
    rows each give a row. Other columns are dropped.
    """
    text = F.col("text")
    # An assignment to a shorter value is no secret, yet it uses up the text it spans.
    long_enough = lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 6
    known = F.array_sort(F.concat(F.filter(located(text, ASSIGN, "assign"), long_enough),
                                  located(text, ACCESS, "access"), located(text, HEX, "hex")),
                         span_order)
    stretch = lambda s: F.struct(s["rank"], s["kind"], s["start"], s["end"], s["value"],
                                 random_stretch(s["value"]).alias("hot"))
    narrowed = lambda s: F.struct(
        s["rank"], s["kind"], (s["start"] + s["hot"]["start"]).alias("start"),
        (s["start"] + s["hot"]["end"]).alias("end"),
        F.substring(s["value"], s["hot"]["start"] + 1, s["hot"]["end"] - s["hot"]["start"]).alias("value"))
    new = lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    # Long hexadecimal runs are known already, so they are blanked out before the search for random strings.
    rest = F.regexp_replace(text, HEX_DIGIT, " ")
    candidates = F.filter(located(rest, CANDIDATE, "entropy"), lambda s: ~s["value"].rlike(ALLOWED))
    return (docs.select("doc_id", whole_text().alias("text"))
            .select("doc_id", known.alias("known"), candidates.alias("candidates"))
            .select("doc_id", "known", F.filter(F.transform("candidates", stretch), lambda s: s["hot"]["end"] > 0)
                    .alias("random"))
            .select("doc_id", "known", F.filter(F.transform("random", narrowed), new).alias("random"))
            .select("doc_id", "known", F.array_sort(F.concat("known", "random"), span_order).alias("spans")))


def span_order(a: Column, b: Column) -> Column:
    """Earlier start first, then the order of kinds."""
    return F.when(a["start"] != b["start"], F.signum((a["start"] - b["start"]).cast("double")).cast("int")) \
        .otherwise(a["rank"] - b["rank"])


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of known secrets by kind per document, a digest of where they are, and all spans as text."""
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(docs).select(
        "doc_id", *[count(kind) for kind in KINDS[:3]],
        F.sha2(span_text(F.col("known")), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
