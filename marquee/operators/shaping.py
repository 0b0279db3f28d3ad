"""Projection, renaming, filtering and ordering operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def split_to_columns(df: DataFrame, col, sep: str, names: Sequence[str]) -> DataFrame:
    """Split text at every ``sep`` (quotes ignored) into named columns.

    Missing pieces are null; pieces beyond ``names`` are ignored.
    """
    src = F.col(col) if isinstance(col, str) else col
    parts = F.split(src, _literal_regex(sep), -1)
    return df.select("*", *[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def _literal_regex(sep: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in sep)


def drop_columns(df: DataFrame, cols: Sequence) -> DataFrame:
    """Drop columns by name or by position."""
    names = [df.columns[c] if isinstance(c, int) else c for c in cols]
    return df.drop(*names)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names and turn each space into '_'."""
    return df.toDF(*[c.strip().lower().replace(" ", "_") for c in df.columns])


def rename_if_absent(df: DataFrame, mapping: Mapping[str, str | None]) -> DataFrame:
    """Rename source -> target only when the source exists and the target does not."""
    present = set(df.columns)
    chosen = {s: t for s, t in mapping.items() if t and s in present and t not in present}
    return df.withColumnsRenamed(chosen) if chosen else df


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add every column of ``schema`` that ``df`` lacks, as a typed null."""
    missing = [f for f in schema.fields if f.name not in df.columns]
    if not missing:
        return df
    return df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing})


def select_columns(df: DataFrame, aliases: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Project and alias columns (``{source: alias}`` or a list of names)."""
    if isinstance(aliases, Mapping):
        return df.select(*[F.col(s).alias(a) for s, a in aliases.items()])
    return df.select(*aliases)


def filter_present(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose value is neither null nor empty."""
    c = F.col(col)
    return df.where(c.isNotNull() & (c != ""))


def top_k(df: DataFrame, by: str, k: int, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Largest ``k`` rows by ``by`` (nulls last), ties broken by ``tiebreak``.

    Spark plans this as a per-partition top-k followed by a final merge
    (TakeOrderedAndProject), never a full sort.
    """
    order: list[Column] = [F.col(by).desc_nulls_last(), *[F.col(t).asc() for t in tiebreak]]
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows, in ``order_by`` order when given, else any ``n`` rows."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows of every group, numbered 1..k in ``order``.

    The filter on ``row_number`` lets Spark cut each group to ``k`` rows
    before the shuffle (WindowGroupLimit), so a hot group costs no more
    than any other.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
