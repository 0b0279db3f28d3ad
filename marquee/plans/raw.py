"""Repair the raw, mis-delimited movie export into the cleaned movie file.

The export separates its 15 fields with ';' but was read with ',' as the
separator, so each line falls into comma fragments, broken inside the
release date.  The cleaning job splits the first two fragments at ';' into
16 text fields, strips the quote characters by position, fills missing
values and converts the numeric columns, exactly as the preparation
notebook did, including its losses (a date without a comma loses every
later field; a comma in a company name truncates it).  All of it is one
narrow stage: scan, project, write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import (
    fill_missing, is_decimal_literal, is_integer_literal, strict_bigint, strict_double,
    strip_enclosing_chars, strip_first_char, strip_last_char, trim_whitespace,
)
from marquee.plans.schema import MOVIE_COLUMNS, NOT_MENTIONED, RAW_FIRST_PIECES, RAW_SECOND_PIECES

# Columns whose first and last characters (the quotes) are dropped.
ENCLOSED_COLUMNS = ("rating_target_audience", "genre", "director", "writer", "star", "country",
                    "company", "gross")
# Missing text filled with 'not mentioned'.
TEXT_FILL_COLUMNS = ("release_year_and_country", "director", "writer", "star", "country", "company")
# Missing numbers filled with '0' while still text.
NUMBER_FILL_COLUMNS = ("score", "votes", "budget", "gross", "runtime")
MAX_FRAGMENTS = 3


def body_lines(lines: DataFrame) -> DataFrame:
    """Lines other than each file's header (line 1) and blank lines."""
    return lines.where((F.col("line_no") != 1) & (trim_whitespace("line") != ""))


def _present(c: Column) -> Column:
    return F.when(c != "", c)


def split_raw_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Comma fragments and semicolon pieces of each body line, after the columns in ``keep``.

    A trailing carriage return is dropped; quotes are not honoured.  An
    empty fragment is missing, and so are all of its pieces; absent pieces
    are null and pieces beyond the expected count are ignored.
    """
    # Each split is computed once and referenced by name, so the optimiser
    # does not copy the split expression into every piece.
    text = F.regexp_replace("line", "\r$", "")
    frags = body_lines(lines).select("line_id", *keep, F.split(text, ",", -1).alias("frags"))
    halves = frags.select(
        "line_id", *keep, F.size("frags").cast("int").alias("fragments"),
        F.split(_present(F.get("frags", 0)), ";", -1).alias("first"),
        F.split(_present(F.get("frags", 1)), ";", -1).alias("second"))
    return halves.select(
        "line_id", *keep, "fragments",
        *[F.get("first", i).alias(n) for i, n in enumerate(RAW_FIRST_PIECES)],
        *[F.get("second", i).alias(n) for i, n in enumerate(RAW_SECOND_PIECES)],
    )


def _stripped_and_filled(pieces: DataFrame) -> DataFrame:
    fixed = {c: strip_enclosing_chars(c) for c in ENCLOSED_COLUMNS}
    fixed["release_date"] = strip_first_char("release_date")
    fixed["release_year_and_country"] = strip_last_char("release_year_and_country")
    df = pieces.withColumns(fixed)
    fills = {c: fill_missing(c, NOT_MENTIONED) for c in TEXT_FILL_COLUMNS}
    fills.update({c: fill_missing(c, "0") for c in NUMBER_FILL_COLUMNS})
    fills["gross"] = F.when(F.col("gross").isNull() | (F.col("gross") == ""), F.lit("0")).otherwise(F.col("gross"))
    return df.withColumns(fills)


def classify_raw_lines(lines: DataFrame) -> DataFrame:
    """Split, stripped and filled body lines with ``reason`` (null for usable lines).

    Rejected lines carry their exact text in ``line``.  Jobs that need both
    the cleaned rows and the quarantine write this once and take both from
    the written copy.
    """
    df = _stripped_and_filled(split_raw_lines(lines, keep=("file_name", "line_no", "line")))
    bad_number = (
        (F.col("release_year").isNotNull() & ~is_integer_literal("release_year"))
        | ~is_integer_literal("budget")
        | ~is_decimal_literal("score") | ~is_decimal_literal("votes") | ~is_decimal_literal("gross")
    )
    reason = (F.when(F.col("fragments") > MAX_FRAGMENTS, F.lit("too_many_fields"))
              .when(bad_number, F.lit("bad_number")))
    return df.withColumn("reason", reason).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def clean_raw_movies(lines: DataFrame) -> DataFrame:
    """The 16-column cleaned movie file, one row per usable body line (by line_id)."""
    return usable_rows(classify_raw_lines(lines))


def usable_rows(classified: DataFrame) -> DataFrame:
    """Typed cleaned rows from classified lines."""
    return classified.where(F.col("reason").isNull()).select(
        "line_id", "movie_name", "rating_target_audience", "genre",
        strict_bigint("release_year").alias("release_year"),
        "release_date", "release_year_and_country",
        strict_double("score").alias("score"),
        strict_double("votes").alias("votes"),
        "director", "writer", "star", "country",
        strict_bigint("budget").alias("budget"),
        strict_double("gross").alias("gross"),
        "company", "runtime",
    )


def quarantine_raw_lines(lines: DataFrame) -> DataFrame:
    """Body lines the cleaning job rejects, with the reason and the exact line."""
    return rejected_lines(classify_raw_lines(lines))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The original lines that classification rejected, with the reason."""
    return (classified.where(F.col("reason").isNotNull())
            .select("line_id", "file_name", "line_no", "line", "reason"))


def cleaned_as_text(cleaned: DataFrame) -> DataFrame:
    """The cleaned rows as the text a CSV holds, keyed by line_id as src_row."""
    return cleaned.select(F.col("line_id").alias("src_row"),
                          *[F.col(c).cast("string").alias(c) for c in MOVIE_COLUMNS])


def raw_fragment_counts(lines: DataFrame) -> DataFrame:
    """Frequency of each non-empty third comma fragment of the body lines."""
    third = F.get(F.split(F.regexp_replace("line", "\r$", ""), ",", -1), 2)
    return (body_lines(lines).select(third.alias("fragment"))
            .where(F.col("fragment").isNotNull() & (F.col("fragment") != ""))
            .groupBy("fragment").agg(F.count(F.lit(1)).alias("rows")))


def field_count(line) -> Column:
    """Number of comma-separated fields of a line (quotes not honoured)."""
    col = F.col(line) if isinstance(line, str) else line
    return F.length(col) - F.length(F.regexp_replace(col, ",", "")) + F.lit(1)


def skip_malformed_lines(lines: DataFrame) -> DataFrame:
    """Non-blank body lines with no more fields than their file's header.

    Short lines stay.  The header field counts (one row per file) are the
    small side of the join.
    """
    headers = (lines.where(F.col("line_no") == 1)
               .groupBy("file_name").agg(F.max(field_count("line")).alias("__header_fields")))
    return (body_lines(lines).join(headers, "file_name")
            .where(field_count("line") <= F.col("__header_fields"))
            .select("line_id", "file_name", "line_no", "line"))
