"""Cleaning and profiling jobs over the cleaned movie rows (all text).

These are the star loader's per-value helpers re-aimed as whole-column Spark
jobs: text normalisation, numeric parsing, release-date parsing and repair,
name-variant detection, and the profiles behind the cleaning decisions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marquee.functions import (
    clean_text, date_parts, parse_date, repair_release_label, to_float, to_int, to_int32,
)
from marquee.operators.dimensions import union_role_members
from marquee.operators.profiling import (
    column_profile as profile_columns, column_value_counts as value_counts_by_column,
    duplicate_rows, infer_types, missing_value_profile as missing_profile,
)
from marquee.operators.spelling import one_letter_pairs
from marquee.plans.schema import MOVIE_COLUMNS, NOT_MENTIONED

NUMERIC_COLUMNS = ("score", "votes", "budget", "gross", "runtime")
PERSON_COLUMNS = ("director", "writer", "star")


def clean_text_fields(rows: DataFrame) -> DataFrame:
    """Every text column trimmed, with empty and any-case 'nan' values as null."""
    return rows.select("src_row", *[clean_text(c).alias(c) for c in MOVIE_COLUMNS])


def parse_numeric_measures(rows: DataFrame) -> DataFrame:
    """The numeric columns parsed leniently; bad values become null."""
    return rows.select(
        "src_row",
        to_int32("release_year").alias("release_year"),
        to_float("score").alias("score"),
        to_int("votes").alias("votes"),
        to_int("budget").alias("budget"),
        to_int("gross").alias("gross"),
        to_int32("runtime").alias("runtime"),
    )


def release_label_counts(rows: DataFrame) -> DataFrame:
    """Distinct cleaned release labels with the number of rows carrying each."""
    label = clean_text("release_date")
    return (rows.select(label.alias("release_label")).where(F.col("release_label").isNotNull())
            .groupBy("release_label").agg(F.count(F.lit(1)).alias("rows")))


def parse_release_dates(rows: DataFrame) -> DataFrame:
    """Each distinct label parsed once (after de-duplication) into a date and its parts."""
    labels = release_label_counts(rows).withColumn("full_date", parse_date("release_label"))
    return labels.select("release_label", "full_date",
                         *[c.alias(n) for n, c in date_parts("full_date").items()], "rows")


def unparsed_release_labels(rows: DataFrame) -> DataFrame:
    """Labels no layout parses, with their row counts."""
    labels = release_label_counts(rows)
    return labels.where(parse_date("release_label").isNull()).select("release_label", "rows")


def repair_release_dates(rows: DataFrame) -> DataFrame:
    """Labels recovered by dropping a country suffix or appending the release year."""
    label = clean_text("release_date")
    fixed = repair_release_label(F.col("release_label"), F.col("release_year"))
    return (rows.select("src_row", label.alias("release_label"), "release_year")
            .where(F.col("release_label").isNotNull())
            .select("src_row", "release_label", fixed.alias("r"))
            .select("src_row", "release_label", "r.repaired_label", "r.full_date"))


def with_repaired_dates(rows: DataFrame) -> DataFrame:
    """The rows with each release label repaired, where one is given; for loading them with full dates."""
    label = clean_text("release_date")
    fixed = repair_release_label(label, F.col("release_year"))["repaired_label"]
    return rows.withColumn("release_date", F.when(label.isNotNull(), fixed))


def _normal_form_udf():
    """The normal form as a vectorised function, self-contained so that Python
    workers can run it without this package installed."""

    def normal_forms(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(name):
            if name is None:
                return None
            bare = "".join(ch for ch in ud.normalize("NFKD", name) if not ud.combining(ch))
            return " ".join(bare.casefold().split())

        return names.map(one)

    return F.pandas_udf(normal_forms, StringType())


def normal_form(name: str) -> Column:
    """A name without letter case, accents and repeated spaces, so that its spellings are equal."""
    return _normal_form_udf()(name)


def person_name_variants(rows: DataFrame) -> DataFrame:
    """Distinct person names sharing their normal form with another distinct name.

    The normal form needs Unicode decomposition, which Spark lacks, so it is
    computed by a vectorised pandas function over the distinct names only.
    """
    names = union_role_members(rows, PERSON_COLUMNS, "person_name").where(
        F.col("person_name") != NOT_MENTIONED)
    normal = names.withColumn("normal_form", normal_form("person_name"))
    shared = (normal.groupBy("normal_form").agg(F.count(F.lit(1)).alias("variants"))
              .where(F.col("variants") >= 2))
    return normal.join(shared, "normal_form").select("person_name", "normal_form", "variants")


def person_name_rows(rows: DataFrame) -> DataFrame:
    """Each person name in its normal form, with the rows that carry it in any role (a row counts once)."""
    people = {c: clean_text(c) for c in PERSON_COLUMNS}
    teams = rows.groupBy(*[F.when(p != NOT_MENTIONED, p).alias(c) for c, p in people.items()]).agg(
        F.count(F.lit(1)).alias("rows"))
    forms = teams.select("rows", *[normal_form(c).alias(c) for c in PERSON_COLUMNS])
    names = F.array_distinct(F.array_compact(F.array(*PERSON_COLUMNS)))
    return forms.select(F.explode(names).alias("name"), "rows").groupBy("name").agg(F.sum("rows").alias("rows"))


def misspelt_person_names(names: DataFrame) -> DataFrame:
    """Pairs of the names from :func:`person_name_rows` that differ by a single letter."""
    pairs = one_letter_pairs(names, "name", "rows")
    return pairs.withColumnsRenamed({"value_a": "rows_a", "value_b": "rows_b"})


def duplicate_movie_rows(rows: DataFrame) -> DataFrame:
    """Groups of records identical in all 16 text columns, with two or more copies."""
    groups = duplicate_rows(rows, MOVIE_COLUMNS, "src_row")
    return groups.select(F.col("first_row").alias("first_src_row"), "copies", "movie_name")


def column_value_counts(rows: DataFrame) -> DataFrame:
    """Frequency of every exact non-null value of every text column."""
    return value_counts_by_column(rows, MOVIE_COLUMNS)


def missing_value_profile(rows: DataFrame) -> DataFrame:
    """Per text column, nulls, blanks, 'nan' tokens, fill text and zero fills."""
    return missing_profile(rows, MOVIE_COLUMNS, NUMERIC_COLUMNS, NOT_MENTIONED)


def infer_column_types(rows: DataFrame) -> DataFrame:
    """Per text column, the type that its values allow and the counts behind it."""
    return infer_types(rows, MOVIE_COLUMNS)


def column_profile(rows: DataFrame) -> DataFrame:
    """Per text column, value counts, distinct values, lengths and padding."""
    return profile_columns(rows, MOVIE_COLUMNS)
