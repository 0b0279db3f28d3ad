"""Column profiling: value frequencies, missing-value spellings, shapes, duplicates.

Per-column statistics over many columns are computed from one scan: the
columns are turned into (column, value) pairs and aggregated together, with
map-side partial aggregation so that a hot value costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import to_float, trim_whitespace
from marquee.functions.numbers import PLAIN_NUMERAL


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-null value of one column, highest first."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.col(col)))


def _unpivot(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    return df.select(F.explode(pairs).alias("p")).select("p.*")


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (null, plus NaN for floating-point columns)."""
    exprs = []
    for f in df.schema.fields:
        missing = F.col(f.name).isNull()
        if f.dataType.typeName() in ("double", "float"):
            missing = missing | F.isnan(f.name)
        exprs.append(F.count_if(missing).alias(f.name))
    counts = df.agg(*exprs)
    stacked = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls"))
                        for c in df.columns])
    return counts.select(F.explode(stacked).alias("s")).select("s.*")


def column_value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows holding each distinct exact non-null value, for every column listed."""
    return (_unpivot(df, cols).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def column_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: non-null and distinct values, min/max length, padded values.

    Built on the value frequencies, so distinct counts need no per-column
    pass and the final aggregation sees one row per distinct value.
    """
    counts = column_value_counts(df, cols)
    v = F.col("value")
    profile = counts.groupBy("column_name").agg(
        F.sum("rows").alias("non_null"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min(F.length(v)).cast("int").alias("min_length"),
        F.max(F.length(v)).cast("int").alias("max_length"),
        F.sum(F.when(trim_whitespace(v) != v, F.col("rows")).otherwise(0)).alias("padded"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(profile, "column_name", "left").select(
        "column_name",
        F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        "min_length", "max_length",
        F.coalesce("padded", F.lit(0)).cast("bigint").alias("padded"),
    )


def missing_value_profile(df: DataFrame, cols: Sequence[str], numeric_cols: Sequence[str],
                          fill_text: str = "not mentioned") -> DataFrame:
    """Per column, how often each spelling of "missing" occurs, in one scan."""
    exprs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        t = trim_whitespace(c)
        exprs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.count_if(t == "").alias(f"{c}__blanks"),
            F.count_if(F.lower(t) == "nan").alias(f"{c}__nan"),
            F.count_if(t == fill_text).alias(f"{c}__nm"),
            (F.count_if(to_float(t) == 0) if c in numeric_cols else F.lit(0)).alias(f"{c}__zero"),
        ]
    agg = df.agg(*exprs)
    stacked = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col("__rows").alias("rows"),
        F.col(f"{c}__nulls").alias("nulls"), F.col(f"{c}__blanks").alias("blanks"),
        F.col(f"{c}__nan").alias("nan_tokens"), F.col(f"{c}__nm").alias("not_mentioned"),
        F.col(f"{c}__zero").cast("bigint").alias("zero_fills")) for c in cols])
    return agg.select(F.explode(stacked).alias("s")).select("s.*")


def duplicate_rows(df: DataFrame, cols: Sequence[str], order_col: str) -> DataFrame:
    """Groups of rows identical in ``cols`` (null equals null) with two or more rows.

    Returns the grouping columns plus ``first_row`` (smallest ``order_col``)
    and ``copies``.
    """
    return (df.groupBy(*cols)
            .agg(F.min(order_col).alias("first_row"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


#: Spellings that readers of data files take for a missing value, besides the empty one.
MISSING_VALUES = ("NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None", "NaN", "nan", "-NaN",
                  "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")


def infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The type of each text column, from all of its values.

    Returns column_name, inferred_type and the number of missing values,
    integers, decimals and texts.  One text makes a column STRING, else one
    decimal DOUBLE, else it is BIGINT; a column without values is STRING.
    """
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), trim_whitespace(c).alias("value")) for c in columns])).alias("cell"))
    value = F.col("cell.value")
    kind = (F.when(value.isNull() | value.isin("", *MISSING_VALUES), "missing")
            .when(value.rlike(r"^[+-]?[0-9]+$") & value.try_cast("bigint").isNotNull(), "integers")
            .when(value.rlike(PLAIN_NUMERAL) | value.rlike("^[+-]?(?i:inf|infinity)$"), "decimals").otherwise("texts"))
    kinds = ("missing", "integers", "decimals", "texts")
    counts = (cells.select("cell.column_name", kind.alias("kind")).groupBy("column_name")
              .agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds]))
    listed = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    whole = listed.join(counts, "column_name", "left").fillna(0, list(kinds))
    inferred = (F.when((F.col("texts") > 0) | (F.col("integers") + F.col("decimals") == 0), "STRING")
                .when(F.col("decimals") > 0, "DOUBLE").otherwise("BIGINT"))
    return whole.select("column_name", inferred.alias("inferred_type"), *kinds)


def with_types(df: DataFrame, types: DataFrame) -> DataFrame:
    """Give text columns the types that :func:`infer_types` found; missing values become null."""
    known = {r.column_name: r.inferred_type for r in types.select("column_name", "inferred_type").collect()}
    trimmed = {c: trim_whitespace(c) for c in known}
    return df.withColumns({c: F.when(~trimmed[c].isin("", *MISSING_VALUES),
                                     F.col(c) if t == "STRING" else trimmed[c].try_cast(t)) for c, t in known.items()})
