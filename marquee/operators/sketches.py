"""Approximate statistics with bounded memory per group.

HyperLogLog++ for distinct counts and Greenwald-Khanna sketches for
quantiles; both merge partial results, so no task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col, rsd: float = 0.004) -> Column:
    """Estimated number of distinct non-null values (relative std. deviation ``rsd``)."""
    return F.approx_count_distinct(col, rsd)


def approx_quantiles(col, probabilities: Sequence[float], accuracy: int = 1000) -> Column:
    """Approximate quantiles; rank error at most n / ``accuracy``."""
    return F.percentile_approx(col, list(probabilities), accuracy)


def heavy_hitters(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with their row counts.

    Counts are aggregated map-side, so a value holding a third of the rows
    costs one partial count per task.  The total row count is one scalar.
    """
    total = df.count()
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= F.lit(min_share * total))
