"""Neighbours in ordered groups, however large one group is."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.keys import default_buckets, quantile_bounds

_PART, _NEAR, _EDGE = "__part", "__near", "__edge"


def with_neighbour(df: DataFrame, keys: Sequence[str], order_col: str, columns: Mapping[str, str], *,
                   after: bool = False) -> DataFrame:
    """Add columns of the row before (or ``after``) each row in its group; null at the group's end.

    ``columns`` maps new names to existing ones.  ``keys`` must not be null and
    ``order_col`` is a number that no two rows of a group share.

    A window over the whole group would bring all its rows into one task.  The
    order is therefore cut into ranges, the same for all groups; rows look for
    their neighbour within their range, and the rows at its ends take it from
    a table with one row per group and range.
    """
    bounds = quantile_bounds(df, order_col, default_buckets(df))
    place = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda b: b <= F.col(order_col)))
    placed = df.withColumn(_PART, place)
    shift, outermost = (F.lead, F.min_by) if after else (F.lag, F.max_by)
    found = F.struct(*[F.col(old).alias(new) for new, old in columns.items()])
    edges = placed.groupBy(*keys, _PART).agg(outermost(found, order_col).alias(_EDGE)).select(
        *keys, _PART, shift(_EDGE).over(Window.partitionBy(*keys).orderBy(_PART)).alias(_EDGE))
    near = placed.withColumn(_NEAR, shift(found).over(Window.partitionBy(*keys, _PART).orderBy(order_col)))
    chosen = F.coalesce(_NEAR, _EDGE)
    return near.join(edges, [*keys, _PART]).select(*df.columns, *[chosen[new].alias(new) for new in columns])
