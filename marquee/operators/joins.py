"""Join helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_key(df: DataFrame, dim: DataFrame, value_col: str, name_col: str,
               key_col: str, out_col: str) -> DataFrame:
    """Swap ``value_col`` for the dimension key; a miss gives null, the row stays."""
    right = dim.select(F.col(name_col).alias("__lk_name"), F.col(key_col).alias(out_col))
    return df.join(right, df[value_col] == right["__lk_name"], "left").drop("__lk_name")


def lookup_many(df: DataFrame, row_key: str, columns: Sequence[tuple[str, str, str]],
                tables: Mapping[str, DataFrame]) -> DataFrame:
    """Look several columns up in large tables at once; returns ``row_key`` and what was found.

    ``columns`` lists (column, table, output column); each table has the columns
    ``match``, without repeats, and ``take``.  However wide the rows are, only their
    key and one value at a time are shuffled.  ``row_key`` must be unique; rows
    without any match are missing, so the result suits a left join.
    """
    codes = {name: n for n, name in enumerate(tables)}
    asked = df.select(row_key, F.explode(F.array(*[
        F.struct(F.lit(codes[table]).alias("of"), F.lit(n).alias("slot"), F.col(column).alias("match"))
        for n, (column, table, _) in enumerate(columns)])).alias("a")).select(row_key, "a.*")
    known = None
    for name, table in tables.items():
        part = table.select(F.lit(codes[name]).alias("of"), "match", "take")
        known = part if known is None else known.unionByName(part)
    found = asked.where(F.col("match").isNotNull()).join(known, ["of", "match"]).select(row_key, "slot", "take")
    # Dealt before grouping: partial groups would hardly be fewer, and wider.
    return (found.repartition(row_key).groupBy(row_key)
            .agg(*[F.max(F.when(F.col("slot") == n, F.col("take"))).alias(out) for n, (_, _, out) in enumerate(columns)]))
