"""Pairs of names one letter apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without(name: str, place: str) -> Column:
    """A name with the letter at a place (from 1) left out."""
    n, p = F.col(name), F.col(place)
    return F.concat(F.substring(n, F.lit(1), p - 1), F.substring(n, p + 1, F.length(n)))


def one_letter_pairs(names: DataFrame, name: str, value: str) -> DataFrame:
    """All pairs of distinct names that one added, removed or replaced letter turns into each other.

    ``names`` holds each name once, with a value to carry along.  Every name is
    indexed by what is left of it without each of its letters.  Two names with
    the same rest at the same place differ by a replaced letter; a name equal
    to another's rest lacks one letter.  Either way a pair meets exactly once,
    and only true pairs meet (but for equal hashes, which the comparison of the
    texts sorts out), so no name has more partners than results.  The index
    has a row per letter, which Spark doesn't foresee from the names' size, so
    merge joins are asked for: it is never broadcast.  Null names have none.
    Returns name_a < name_b (by code points) with value_a, value_b.
    """
    whole = names.select(F.col(name).alias("name"), F.col(value).alias("value"), F.xxhash64(name).alias("hash"))
    rests = (whole.where(F.length("name") > 0)
             .select("name", "value", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("place"))
             .withColumn("hash", F.xxhash64(_without("name", "place"))))
    a, b = (rests.select(*[F.col(c).alias(f"{c}_{side}") for c in rests.columns]) for side in "ab")
    replaced = a.join(b.hint("merge"), (F.col("hash_a") == F.col("hash_b")) & (F.col("place_a") == F.col("place_b"))
                      & (F.col("name_a") < F.col("name_b"))
                      & (_without("name_a", "place_a") == _without("name_b", "place_b")))
    # Leaving out any letter of a run such as "nn" gives the same rest: take the first.
    letter, before = F.substring("name_b", F.col("place_b"), F.lit(1)), F.substring("name_b", F.col("place_b") - 1, F.lit(1))
    shorter = whole.select(*[F.col(c).alias(f"{c}_a") for c in whole.columns])
    lacking = shorter.join(b.where((F.col("place_b") == 1) | (letter != before)).hint("merge"),
                           (F.col("hash_a") == F.col("hash_b")) & (F.col("name_a") == _without("name_b", "place_b")))
    swap = F.col("name_a") > F.col("name_b")
    ordered = [F.when(swap, F.col(f"{c}_{y}")).otherwise(F.col(f"{c}_{x}")).alias(f"{c}_{x}")
               for c in ("name", "value") for x, y in ("ab", "ba")]
    return replaced.select("name_a", "name_b", "value_a", "value_b").unionByName(lacking.select(*ordered))
