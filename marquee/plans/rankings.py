"""How the list of top-grossing movies changed from day to day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.shaping import top_k_per_group

_KEY = ("movie_name", "director", "release_label")


def top_grossing_by_day(history: DataFrame, days: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-grossing movies at the end of each day, with their rank on the day before it in the list.

    ``history`` holds each movie's values by period (see
    :func:`marquee.plans.history.fact_history`), ``days`` the column ``day``.
    Movies without a gross, or with 0, are left out.  No days give no rows.

    Most periods cover most days, so a row per movie and day would be far too
    many.  Instead the days are halved again and again into blocks; a period
    is a handful of whole blocks, each block keeps its ``k`` best, and a day
    chooses among the blocks that it lies in.
    """
    first, last = days.agg(F.min("day"), F.max("day")).first()
    count = (last - first).days + 1 if first else 0
    levels = range(count.bit_length())
    order = [F.col("gross").desc(), *[F.col(c).asc_nulls_first() for c in _KEY]]

    def number(day: Column) -> Column:
        return F.datediff(day.cast("date"), F.lit(first).cast("date"))

    def block(level: int, place: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), place.alias("place"))

    # a value counts at the end of a day: from the day of its start to the one before that of its end
    begin = F.greatest(F.coalesce(number(F.col("valid_from")), F.lit(0)), F.lit(0))
    end = F.least(F.coalesce(number(F.col("valid_to")), F.lit(count)), F.lit(count))
    whole = []
    for level in levels:
        low, high = F.shiftright(F.col("begin") + (1 << level) - 1, level), F.shiftright("end", level)
        whole += [F.when((low < high) & (low % 2 == 1), block(level, low)),
                  F.when((low < high) & (high % 2 == 1), block(level, high - 1))]
    periods = history.where("gross <> 0").select(*_KEY, "gross", begin.alias("begin"), end.alias("end"))
    covered = periods.select(*_KEY, "gross", F.explode(F.array_compact(_blocks(whole))).alias("block"))
    best = top_k_per_group(covered, ["block"], order, k).drop("rank")

    # one row per calendar day, so a single task can put them in order
    dated = days.select("day").distinct().withColumn("day_before", F.lag("day").over(Window.orderBy("day")))
    within = [block(level, F.shiftright(number(F.col("day")), level)) for level in levels]
    ranked = top_k_per_group(dated.withColumn("block", F.explode(_blocks(within))).join(best, "block"), ["day"], order, k)
    earlier = Window.partitionBy(*_KEY).orderBy("day")
    return ranked.withColumn("previous_rank", F.when(F.lag("day").over(earlier) == F.col("day_before"),
                                                     F.lag("rank").over(earlier))).select(
        "day", "rank", *_KEY, "gross", "previous_rank")


def _blocks(found: list[Column]) -> Column:
    return F.array(*found).cast("array<struct<level:int,place:int>>")
