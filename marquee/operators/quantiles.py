"""Exact quantiles per group without gathering a group into one task.

``percentile`` keeps every value of a group in one hash map, which a group
holding a third of the data would not survive.  Here the values are ranked
with the bucketed ranking of ``keys.rank_by_order`` (each bucket about
n / buckets rows, wherever the groups fall), and only the rows at the wanted
positions are picked out and interpolated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.keys import rank_by_order


def exact_quantiles(df: DataFrame, group_col: str, value_col: str,
                    quantiles: Mapping[str, float]) -> DataFrame:
    """Per group: ``n`` and each quantile by linear interpolation.

    The p-quantile of sorted x1..xn sits at position 1 + p(n - 1), between
    its two neighbours.
    """
    values = df.select(group_col, value_col).where(F.col(value_col).isNotNull())
    ranked = rank_by_order(values, value_col, "__pos", group_cols=[group_col])
    sizes = values.groupBy(group_col).agg(F.count(F.lit(1)).alias("n"))
    wanted = sizes.select(group_col, "n", F.explode(F.array(*[
        F.struct(F.lit(name).alias("q"), (F.lit(1.0) + F.lit(p) * (F.col("n") - 1)).alias("at"))
        for name, p in quantiles.items()])).alias("w")).select(group_col, "n", "w.*")
    ends = wanted.select(group_col, "n", "q", "at",
                         F.explode(F.array_distinct(F.array(F.floor("at"), F.ceil("at")))).alias("__pos"))
    picked = ends.join(ranked, [group_col, "__pos"]).groupBy(group_col, "n", "q", "at").agg(
        F.min(value_col).alias("lo"), F.max(value_col).alias("hi"))
    interpolated = picked.select(group_col, "n", "q",
                                 (F.col("lo") + (F.col("at") - F.floor("at")) * (F.col("hi") - F.col("lo")))
                                 .alias("value"))
    return (interpolated.groupBy(group_col, "n").pivot("q", list(quantiles)).agg(F.first("value")))
