"""Document fingerprints by winnowing, all in DataFrame expressions.

A rolling hash runs over every ``GRAM`` consecutive words of a text: the word
that enters is added, the one that leaves is taken off.  Of every ``WINDOW``
hashes in a row the smallest is kept, of equal ones the rightmost, with the
place of its first word.  Two texts that share ``GRAM + WINDOW - 1`` words in
a row therefore share a mark, and each shared run of ``GRAM`` words that is
marked can be found again by its place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.keys import default_buckets, quantile_bounds

GRAM, WINDOW = 5, 8
#: Hashes are polynomials in BASE modulo PRIME; a mark is hash * PLACES + (PLACES - 1 - place).
PRIME, BASE, PLACES = (1 << 31) - 1, 1_000_003, 1 << 31
BLOCK = 28
BLANKS = r"[\x20\x09-\x0D]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _rolled(codes: Column) -> Column:
    """The rolling hash of every ``GRAM`` codes in a row; of fewer codes, one hash of them all.

    The hash starts anew for each block of results, because a long array would
    be copied for every result that is added to it.
    """
    leaving = pow(BASE, GRAM, PRIME)
    start = F.struct(F.lit(0).cast("bigint").alias("hash"), F.array().cast("array<bigint>").alias("done"))

    def roll(state: Column, change: Column) -> Column:
        return F.struct(((state["hash"] * BASE + change) % PRIME).alias("hash"),
                        F.array_append(state["done"], state["hash"]).alias("done"))

    def block(part: Column) -> Column:
        changes = F.transform(part, lambda c, i: c + F.coalesce(PRIME - F.get(part, i - GRAM) * leaving % PRIME, F.lit(0)))
        hashes = F.aggregate(changes, start, roll, lambda s: F.array_append(s["done"], s["hash"]))  # after 0, 1, 2... codes
        return F.slice(hashes, F.least(F.size(part), F.lit(GRAM)) + 1, BLOCK)

    starts = F.sequence(F.lit(1), F.greatest(F.size(codes) - GRAM + 1, F.lit(1)), F.lit(BLOCK))
    return F.flatten(F.transform(starts, lambda i: _let(F.slice(codes, i, BLOCK + GRAM - 1), block)))


def _smallest(grams: Column) -> Column:
    """The smallest mark of every window, each once; a short text is one window."""
    windows = F.slice(grams, 1, F.greatest(F.size(grams) - (WINDOW - 1), F.lit(1)))
    return F.array_distinct(F.transform(
        windows, lambda gram, i: F.least(gram, *[F.get(grams, i + j) for j in range(1, WINDOW)])))


def marks(text: Column) -> Column:
    """The fingerprint of a text as an array of marks, by place.

    A text with fewer than ``GRAM`` words has one mark, of all its words; one
    without words, or null, has none.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda w: w != "")
    codes = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(PRIME)))

    def placed(hashes: Column) -> Column:
        return F.transform(hashes, lambda h, i: h * PLACES + (PLACES - 1 - i))

    found = _let(codes, lambda c: F.when(F.size(c) > 0, _let(placed(_rolled(c)), _smallest)))
    return F.coalesce(found, F.array().cast("array<bigint>"))


def written(found: Column) -> Column:
    """Marks as text: hash:place, comma-joined; places count words from 0."""
    return F.array_join(F.transform(found, lambda m: F.concat_ws(
        ":", F.shiftright(m, 31), F.lit(PLACES - 1) - m.bitwiseAND(F.lit(PLACES - 1)))), ",")


def likeness(first: Column, second: Column) -> Column:
    """Share of common hashes among all hashes of two fingerprints; 1 if both are empty."""
    a, b = [F.transform(m, lambda x: F.shiftright(x, 31)) for m in (first, second)]
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / every)


def with_next(docs: DataFrame, key: str, added: Callable[[DataFrame], DataFrame], columns: dict[str, str]) -> DataFrame:
    """Add to each row columns of the row with the next larger key; after the last comes the first.

    ``columns`` maps new names to existing ones, among them those that
    ``added`` computes once the rows lie in order.  Rows are cut into ranges of
    the key, which are ordered side by side; each range also gets a copy of
    the first row of the next one.  Null keys come first, and no row's next one
    has a null key unless both are in the lowest range.
    """
    bounds = quantile_bounds(docs, key, 4 * default_buckets(docs))  # several ranges a task even out their sizes
    place = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda b: b <= F.col(key).cast("double")))
    ranged = docs.withColumns({"__range": F.greatest(place, F.lit(0)), "__copy": F.lit(False)})
    in_order = Window.orderBy("__range")  # over one row per range
    firsts = ranged.groupBy("__range").agg(F.min(key).alias("__first")).where(F.col("__first").isNotNull())
    following = firsts.select("__range", F.coalesce(F.lead("__first").over(in_order), F.first("__first").over(in_order))
                              .alias("__next"))
    copies = (docs.join(F.broadcast(following), F.col(key) == F.col("__next")).drop("__next")
              .withColumn("__copy", F.lit(True)))
    rows = added(ranged.unionByName(copies).repartition("__range"))
    after = Window.partitionBy("__range").orderBy("__copy", key)
    return (rows.withColumns({new: F.lead(old).over(after) for new, old in columns.items()})
            .where(~F.col("__copy")).drop("__range", "__copy"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text (doc_id, text) and an edited form of it, and compare them.

    In the edited text the last half of the characters gives way to as many
    from the start of the next document, by doc_id.  Returns per row: doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint (see
    :func:`written`), near_edited and near_next, the likeness to the edited
    text and to the next document.  A null text counts as an empty one, and so
    does a missing next document (if all doc_ids are null).  Rows that
    share a doc_id follow each other in any order.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = with_next(texts, "doc_id", lambda rows: rows.withColumn("marks", marks(F.col("text"))),
                      {"next_text": "text", "next_marks": "marks"})
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    found = found.select("doc_id", "marks", "next_marks", length.cast("bigint").alias("n_chars"), edited.alias("edited"))
    found = found.withColumn("edited_marks", marks(F.col("edited")))
    nothing = F.array().cast("array<bigint>")
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        written(F.col("marks")).alias("fingerprint"), written(F.col("edited_marks")).alias("edited_fingerprint"),
                        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
                        likeness(F.col("marks"), F.coalesce("next_marks", nothing)).alias("near_next"))
