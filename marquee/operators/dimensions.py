"""Dimension members, lookups and insert-only dimension loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import clean_text, date_parts, parse_date
from marquee.operators.keys import dense_ids, max_key, rank_by_order
from marquee.session import written_copy


def distinct_members(df: DataFrame, col: str, name: str = "member") -> DataFrame:
    """Distinct cleaned, non-null values of one column (case-sensitive)."""
    v = clean_text(col)
    return df.select(v.alias(name)).where(F.col(name).isNotNull()).distinct()


def union_role_members(df: DataFrame, cols: Sequence[str], name: str = "member") -> DataFrame:
    """Distinct cleaned values of several role columns taken together, in one scan."""
    both = F.explode(F.array(*[clean_text(c) for c in cols]))
    return df.select(both.alias(name)).where(F.col(name).isNotNull()).distinct()


def new_members(members: DataFrame, dim: DataFrame, name_col: str) -> DataFrame:
    """Members the dimension lacks (insert-if-absent)."""
    return members.join(dim.select(name_col), name_col, "left_anti")


def extend_dimension(existing: DataFrame, members: DataFrame, key_col: str,
                     name_col: str) -> DataFrame:
    """New dimension rows for members that ``existing`` lacks.

    Existing ids never change; new ids start above the current maximum.
    ``members`` holds one column named ``name_col``.
    """
    fresh = new_members(members, existing, name_col)
    start = max_key(existing, key_col)
    return dense_ids(fresh, name_col, key_col, start=start).select(key_col, name_col)


def extend_dimensions(existing: dict[str, DataFrame], rows: DataFrame,
                      specs: Sequence[tuple[str, str, str, Sequence[str]]]) -> DataFrame:
    """New rows of several text dimensions from one scan of cleaned ``rows``, as (dim, name, id).

    ``specs`` lists (table, key column, name column, source columns).  All
    members are gathered as (table, name) pairs in a single pass, compared
    with every existing dimension at once, and numbered per table above
    that table's current maximum id; existing ids never change.
    """
    members = dimension_member_pairs(rows, specs).distinct()
    return number_new_members(existing, members, specs)


def dimension_member_pairs(rows: DataFrame, specs, extra=()) -> DataFrame:
    """(dim, name, *extra) for every non-null member value of every row, whose texts are cleaned already."""
    pairs = [F.struct(F.lit(t).alias("dim"), F.col(c).alias("name"), *[F.col(e) for e in extra])
             for t, _, _, cols in specs for c in cols]
    return (rows.select(F.explode(F.array(*pairs)).alias("m")).select("m.*")
            .where(F.col("name").isNotNull()))


def number_new_members(existing: dict[str, DataFrame], members: DataFrame, specs) -> DataFrame:
    """Number the (dim, name, ...) members the dimensions lack, per dim above its max id."""
    known = None
    for t, key, name, _ in specs:
        part = existing[t].select(F.lit(t).alias("dim"), F.col(name).alias("name"),
                                  F.col(key).alias("id"))
        known = part if known is None else known.unionByName(part)
    starts = F.broadcast(known.groupBy("dim").agg(F.max("id").alias("__start")))
    fresh = (members.join(known.select("dim", "name"), ["dim", "name"], "left_anti")
             .join(starts, "dim", "left")
             .withColumn("__start", F.coalesce("__start", F.lit(0))))
    numbered = dense_ids(written_copy(fresh, "new-members"), "name", "id", start="__start", group_cols=["dim"])
    return numbered.drop("__start")


def split_dimensions(members: DataFrame, specs) -> dict[str, DataFrame]:
    """Split (dim, name, id) rows into one DataFrame per dimension table."""
    return {t: members.where(F.col("dim") == t).select(F.col("id").alias(key), F.col("name").alias(name))
            for t, key, name, _ in specs}


def load_dimension(existing: DataFrame, members: DataFrame, key_col: str,
                   name_col: str) -> DataFrame:
    """The whole dimension after inserting the members it lacks."""
    added = extend_dimension(existing, members, key_col, name_col)
    return existing.select(key_col, name_col).unionByName(added)


def date_members(df: DataFrame, label_col: str, order_col: str) -> DataFrame:
    """Distinct cleaned release labels with the position where each first appears."""
    label = clean_text(label_col)
    return (
        df.select(label.alias("release_label"), F.col(order_col).alias("first_seen"))
        .where(F.col("release_label").isNotNull())
        .groupBy("release_label")
        .agg(F.min("first_seen").alias("first_seen"))
    )


DATE_COLUMNS = ("date_id", "full_date", "release_year", "release_month", "release_day",
                "quarter", "release_label")


def parsed_date_columns(label_col: str = "release_label") -> dict:
    full = parse_date(label_col)
    return {"full_date": full, **date_parts(full)}


def extend_date_dimension(existing: DataFrame, labels: DataFrame, start: int | None = None) -> DataFrame:
    """New date rows for labels the table lacks, ids in order of first appearance.

    One row per label, so two spellings of one day are two rows; a label
    that no layout parses is kept with null date parts.
    """
    fresh = written_copy(labels.join(existing.select("release_label"), "release_label", "left_anti"), "new-dates")
    if start is None:
        start = max_key(existing, "date_id")
    ranked = rank_by_order(fresh, "first_seen", "date_id", start=start)
    return ranked.withColumns(parsed_date_columns()).select(*DATE_COLUMNS)


def load_date_dimension(existing: DataFrame, df: DataFrame, label_col: str,
                        order_col: str) -> DataFrame:
    """The whole date dimension after adding the labels of ``df`` it lacks."""
    added = extend_date_dimension(existing, date_members(df, label_col, order_col))
    return existing.select(*DATE_COLUMNS).unionByName(added)
