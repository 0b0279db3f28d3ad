"""Secrets in texts: known shapes, then entropy, all in DataFrame expressions.

Passwords and tokens assigned to a name, cloud access keys and long
hexadecimal strings are found by their shape.  Any other long string of
letters and digits, or of small and capital letters, is a candidate: a window of ``WINDOW`` characters slides
over it, and the Shannon entropy of the window is kept up to date from the
counts of the one character that leaves and the one that enters.  A candidate
whose most random window passes the limit of its character class is a secret,
unless the allow-list knows its shape.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
#: The least length of an assigned value.
MIN_ASSIGNED = 6
WINDOW = 20
#: Stands for characters that belong to a secret already.
TAKEN = "\x01"
#: Numbers that are added up in one fold.
BLOCK = 64
#: A whole run of at least WINDOW key characters that has letters and digits, or small and capital letters.
CANDIDATE = (r"(?<![A-Za-z0-9+/_=\x01-])(?:(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])"
             r"|(?=[a-z0-9+/_=-]*+[A-Z])(?=[A-Z0-9+/_=-]*+[a-z]))"
             rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}+(?!\x01)")
#: Bits that a window must exceed, by the first class of characters that fits the candidate.  Of random
#: windows of a class, about one in a thousand has fewer; words followed by a number need more than keys.
MIN_BITS = ((r"^(?:[0-9a-f]+|[0-9A-F]+)$", 2.7),
            (r"^[A-Za-z]?[a-z]+[0-9]+$", 3.75),
            (r"^(?:[a-z0-9+/_=-]+|[A-Z0-9+/_=-]+)$", 3.2),
            (r"^[A-Za-z+/_=-]+$", 3.4),
            (r"", 3.45))
#: A number, or a word that may go on with capitalised ones.
NAMED = r"(?:[A-Z]?[a-z]++(?:(?=[A-Z][a-z]*?[aeiouy])[A-Z][a-z]++)*+|[A-Z]++|[0-9]++)"
#: Random-looking strings that are no secrets: UUIDs, dates, paths or names made of words and numbers,
#: and words joined by their capitals.
ALLOWED = (r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
           r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T_/-][A-Za-z0-9_-]*)?$",
           rf"^[+/_=-]*+(?:{NAMED}[+/_=-]++)++(?:{NAMED})?$",
           r"^[a-z]*+(?:[+/_=-]++[a-z]*+|(?=[A-Z][a-z]*?[aeiouy]|[AEIOUY])[A-Z][a-z]++)*+$",
           r"(?i)example|placeholder|changeme|x{6}|0{8}|12345678")
MASK = "[SECRET]"
#: What every secret holds.
MAY_REPEAT = rf"[A-Za-z0-9+/_=-]{{{WINDOW}}}|{ASSIGN}"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _blocks(values: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of an array in blocks of at most ``BLOCK`` values; an empty array has one empty block."""
    return _with(values, lambda held: _with(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(held), F.lit(1)), F.lit(BLOCK)),
                    lambda at: F.slice(held, at, F.lit(BLOCK))), use))


def _before(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number, those before it combined (their sum, say), from 0.

    Spark copies the state of a fold at every step, so the results are gathered
    in blocks: the time grows with the numbers, not with their square.
    """

    def scan(block: Column, start: Column) -> Column:
        return F.slice(F.aggregate(block, F.array(start), lambda results, x: F.concat(
            results, F.array(combine(F.element_at(results, -1), x)))), 1, F.size(block))

    def join(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine))
        return F.flatten(F.zip_with(blocks, scan(totals, F.lit(0)), scan))

    return _blocks(numbers, join)


def _pieces(text: Column, pattern: str, group: int = 0) -> Column:
    """A text as matches and what lies before each: gap, matched (null after the last match), value (the group)."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("matched"), value.alias("value"))


def _matches(text: Column, pattern: str, kind: int, group: int = 0) -> Column:
    """Matches of a pattern, from left to right: start, kind, end, matched (the text), value (the group)."""

    def place(pieces: Column) -> Column:
        def span(x: Column, before: Column) -> Column:
            start = before + F.char_length(x["gap"])
            return F.struct(start.alias("start"), F.lit(kind).alias("kind"),
                            (start + F.char_length(x["matched"])).alias("end"),
                            x["matched"].alias("matched"), x["value"].alias("value"))

        lengths = F.transform(pieces, lambda x: F.char_length(x["gap"]) + F.char_length(x["matched"]))
        return F.zip_with(pieces, _before(lengths, lambda total, x: total + x), span)

    found = _with(F.filter(_pieces(text, pattern, group), lambda x: x["matched"].isNotNull()), place)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def _without_assigned(text: Column) -> Column:
    """The text with ``TAKEN`` in place of every character of an assigned secret."""
    def keep(x: Column) -> Column:
        taken = F.when(F.char_length(x["value"]) >= MIN_ASSIGNED, F.repeat(F.lit(TAKEN), F.char_length(x["matched"])))
        return F.concat(F.translate(x["gap"], TAKEN, " "), F.coalesce(taken, x["matched"], F.lit("")))

    return F.when(text.rlike(ASSIGN), F.array_join(F.transform(_pieces(text, ASSIGN, 2), keep), "")).otherwise(
        F.translate(text, TAKEN, " "))


SPANS = "array<struct<start:int,kind:int,end:int,matched:string,value:string>>"


def most_bits(value: Column) -> Column:
    """The largest Shannon entropy, in bits per character, of any window of ``WINDOW`` characters."""
    # the entropy of a window is log2(WINDOW) - sum(c * log2(c)) / WINDOW over its characters' counts c
    weight = F.array(*[F.lit(c * log2(c) if c else 0.0) for c in range(WINDOW + 1)])

    def count(window: Column, char: Column) -> Column:
        return F.char_length(window) - F.char_length(F.replace(window, char, F.lit("")))

    def slide(state: Column, char: Column) -> Column:
        window, total = state["window"], state["total"]
        full = F.char_length(window) == WINDOW
        leaving = F.substring(window, 1, 1)
        rest = F.when(full, F.substring(window, 2, WINDOW)).otherwise(window)
        left = count(window, leaving)
        without = F.when(full, total - F.get(weight, left) + F.get(weight, left - 1)).otherwise(total)
        entering = count(rest, char)
        now = without - F.get(weight, entering) + F.get(weight, entering + 1)
        bits = F.when(F.char_length(rest) == WINDOW - 1, F.lit(log2(WINDOW)) - now / WINDOW).otherwise(0.0)
        return F.struct(F.concat(rest, char).alias("window"), now.alias("total"),
                        F.greatest(state["most"], bits).alias("most"))

    start = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("total"), F.lit(0.0).alias("most"))
    return F.aggregate(F.split(value, ""), start, slide, lambda s: s["most"])


def _is_random(value: Column) -> Column:
    allowed = F.lit(False)
    for shape in ALLOWED:
        allowed = allowed | value.rlike(shape)
    least = F.coalesce(*[F.when(value.rlike(shape), bits) for shape, bits in MIN_BITS])
    return F.when(allowed, False).otherwise(most_bits(value) > least)


def with_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add the array ``into`` with the secrets of each text, by start, then kind.

    Elements: start, kind (place in ``KINDS``), end (exclusive; code points),
    matched, value.  Entropy adds only what touches no known shape.  A null or
    empty text has none.  A column named ``into`` is replaced.
    """
    source = F.coalesce(docs[text], F.lit(""))
    known = F.concat(F.filter(_matches(source, ASSIGN, 0, 2), lambda x: F.char_length(x["value"]) >= MIN_ASSIGNED),
                     _matches(source, ACCESS, 1), _matches(source, HEX, 2))
    # access keys and hexadecimal strings consist of key characters: what touches one holds it whole
    new = F.filter(_with(_without_assigned(source), lambda rest: _matches(rest, CANDIDATE, 3)),
                   lambda x: ~x["value"].rlike(f"{ACCESS}|{HEX}") & _is_random(x["value"]))
    return docs.withColumn(into, F.array_sort(F.concat(known, new)))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every text (doc_id, text).

    Returns per row: doc_id; n_assign, n_access and n_hex; base_sha256, the
    digest of the list of these three kinds; spans, the list of all.
    """
    found = with_secrets(docs.select("doc_id", "text")).select("doc_id", "secrets")

    def number(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select("doc_id", *map(number, range(3)),
                        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each secret by ``MASK``, wherever the text repeats it; everything else stays as it is."""
    found = with_secrets(docs, text, "__secrets")

    source = F.col(text)
    ends = F.transform("__secrets", lambda s: s["end"])
    # what stands before each secret and after the last one; overlapping secrets share one mask
    gaps = F.concat(F.zip_with("__secrets", _before(ends, lambda a, b: F.greatest(a, b)), lambda s, done: F.struct(
        done.alias("from"), s["start"].alias("to"))),
        F.array(F.struct(F.array_max(ends).alias("from"), F.char_length(source).alias("to"))))

    def cut(block: Column) -> Column:
        # a place is found by counting from the start of a text, so each block gets its own part of it
        first = F.get(block, 0)["from"]
        part = F.substring(source, first + 1, F.element_at(block, -1)["to"] - first)
        return _with(part, lambda near: F.transform(block, lambda g: F.substring(
            near, g["from"] - first + 1, g["to"] - g["from"])))

    between = _blocks(F.filter(gaps, lambda g: g["from"] <= g["to"]), lambda blocks: F.flatten(F.transform(blocks, cut)))
    # repeats that are no secrets by their place, the longest first: one may be the start of another
    strings = F.array_sort(F.array_distinct(F.transform("__secrets", lambda s: s["matched"])),
                           lambda a, b: F.char_length(b) - F.char_length(a))
    masked = F.array_join(_with(strings, lambda known: F.transform(between, lambda part: F.when(
        part.rlike(MAY_REPEAT), F.aggregate(known, part, lambda t, s: F.replace(t, s, F.lit(MASK)))).otherwise(part))), MASK)
    return found.withColumn(text, F.when(F.size("__secrets") > 0, masked).otherwise(F.col(text))).select(docs.columns)
