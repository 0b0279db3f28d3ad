"""What differs between two versions of the warehouse's facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.schema import DIMENSION_TABLES
from marquee.plans.star import Star, with_member_names

_TEXTS = ("movie_name", "genre_name", "rating_code", "country_name", "company_name", "director", "writer", "star",
          "release_label")
_NUMBERS = ("score", "votes", "budget", "gross", "runtime")


def changed_facts(old: Star, new: Star) -> DataFrame:
    """Facts that two versions of one warehouse don't have in common, as the structs ``old`` and ``new``.

    The missing side of an added or removed fact is null.  Ids keep their
    members for good, so comparing ids compares members.
    """
    sides = [star["fact_movies"].select("movie_id", F.struct(*star["fact_movies"].columns).alias(name))
             for star, name in ((old, "old"), (new, "new"))]
    return sides[0].join(sides[1], "movie_id", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))


def version_diff(old: Star, new: Star) -> DataFrame:
    """One row per fact and column whose value differs between two versions of a warehouse.

    Members are shown by name.  ``change`` is 'changed', or 'added' or 'removed'
    for a fact that only one version has, which gives a row for every column.
    Texts fill old_text and new_text, measures old_number and new_number.
    Only facts that differ look up their members.
    """
    found = changed_facts(old, new)

    def named(star: Star, side: str) -> DataFrame:
        facts = found.where(F.col(side).isNotNull()).select(f"{side}.*")
        wide = with_member_names(Star({**{t: star[t] for t in DIMENSION_TABLES}, "fact_movies": facts}))
        return wide.select("movie_id", F.struct(*_TEXTS, *_NUMBERS).alias(side))

    both = named(old, "old").join(named(new, "new"), "movie_id", "full_outer")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    cells = []
    for name in (*_TEXTS, *_NUMBERS):
        a, b = F.col("old")[name], F.col("new")[name]
        text, number = (lambda c: c, lambda c: F.lit(None)) if name in _TEXTS else (lambda c: F.lit(None), lambda c: c)
        cells.append(F.struct(F.lit(name).alias("column_name"), a.eqNullSafe(b).alias("same"),
                              text(a).cast("string").alias("old_text"), text(b).cast("string").alias("new_text"),
                              number(a).cast("double").alias("old_number"), number(b).cast("double").alias("new_number")))
    return (both.select("movie_id", change.alias("change"), F.explode(F.array(*cells)).alias("c"))
            .where((F.col("change") != "changed") | ~F.col("c.same"))
            .select("movie_id", "c.column_name", "change", "c.old_text", "c.new_text", "c.old_number", "c.new_number"))
