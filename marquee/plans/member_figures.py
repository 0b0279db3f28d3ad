"""Dashboard figures per genre, company, director and star, brought up to date from changed facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.plans.schema import NOT_MENTIONED
from marquee.plans.star import Star
from marquee.plans.versions import changed_facts

#: Dashboard: key of the fact, and the dimension with its key and name.
MEMBERS = {"genre": ("genre_id", "dim_genre", "genre_id", "genre_name"),
           "company": ("company_id", "dim_company", "company_id", "company_name"),
           "director": ("director_id", "dim_person", "person_id", "person_name"),
           "star": ("star_id", "dim_person", "person_id", "person_name")}
#: Sums that can be added and taken off: facts; known gross and score, and how many facts have them.
SUMS = ("movies", "gross", "grossed", "score", "scored")


def member_figures(facts: DataFrame, sign: Column | None = None) -> DataFrame:
    """The sums of every dashboard's members over facts; ``sign`` -1 takes a fact off.

    A null or zero gross or score is unknown.  Facts without a member are left out.
    """
    one = F.lit(1) if sign is None else sign
    gross, score = [F.when(F.col(c) != 0, F.col(c)) for c in ("gross", "score")]
    values = (one, F.coalesce(gross, F.lit(0)) * one, F.when(gross.isNotNull(), one).otherwise(0),
              F.coalesce(score, F.lit(0.0)) * one, F.when(score.isNotNull(), one).otherwise(0))
    members = F.array(*[F.struct(F.lit(name).alias("dashboard"), F.col(key).alias("id")) for name, (key, *_) in MEMBERS.items()])
    rows = facts.select(F.explode(members).alias("m"), *[v.alias(c) for v, c in zip(values, SUMS)])
    return rows.where(F.col("m.id").isNotNull()).groupBy("m.dashboard", "m.id").agg(*[F.sum(c).alias(c) for c in SUMS])


def refreshed_figures(figures: DataFrame, old: Star, new: Star) -> DataFrame:
    """The figures that change between two versions of the facts, before and after.

    ``figures`` are those of the old version (:func:`member_figures`).  Only the
    facts that differ are read into sums: what they were comes off, what they are is added.
    """
    changed = changed_facts(old, new)
    sides = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("f")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("f")))
    moved = changed.select(F.explode(sides).alias("s")).where(F.col("s.f").isNotNull()).select("s.sign", "s.f.*")
    delta = member_figures(moved, F.col("sign"))
    before = delta.select("dashboard", "id", *[F.col(c).alias(f"d_{c}") for c in SUMS]).join(figures, ["dashboard", "id"], "left")
    was = {c: F.coalesce(c, F.lit(0)) for c in SUMS}
    return before.select("dashboard", "id", *[was[c].alias(f"old_{c}") for c in SUMS],
                         *[(was[c] + F.col(f"d_{c}")).alias(f"new_{c}") for c in SUMS])


def dashboard_changes(figures: DataFrame, old: Star, new: Star) -> DataFrame:
    """One row per dashboard and member whose figures differ between two versions of the facts.

    movies counts facts; gross is the sum and score the mean of the known ones,
    null without any.  Means within a billionth are equal.  Companies and
    persons 'not mentioned' are left out.
    """
    def shown(side: str) -> list[Column]:
        gross = F.when(F.col(f"{side}_grossed") > 0, F.col(f"{side}_gross"))
        score = F.when(F.col(f"{side}_scored") > 0, F.col(f"{side}_score") / F.col(f"{side}_scored"))
        return [F.col(f"{side}_movies"), gross.cast("bigint").alias(f"{side}_gross"), score.alias(f"{side}_score")]

    names = None
    for dashboard, (_, table, key, name) in MEMBERS.items():
        part = new[table].select(F.lit(dashboard).alias("dashboard"), F.col(key).alias("id"), F.col(name).alias("member"))
        part = part if dashboard == "genre" else part.where(F.col("member") != NOT_MENTIONED)
        names = part if names is None else names.unionByName(part)
    found = refreshed_figures(figures, old, new).join(names, ["dashboard", "id"]).select(
        "dashboard", "member", *shown("old"), *shown("new"))
    same_score = (F.col("old_score").eqNullSafe(F.col("new_score"))
                  | F.coalesce(F.abs(F.col("old_score") - F.col("new_score")) <= 1e-9, F.lit(False)))
    same = (F.col("old_movies") == F.col("new_movies")) & F.col("old_gross").eqNullSafe(F.col("new_gross")) & same_score
    return found.where(~same).select("dashboard", "member", "old_movies", "new_movies", "old_gross", "new_gross",
                                     "old_score", "new_score")
