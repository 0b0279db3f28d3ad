"""CSV files: headed reads, bad-line skipping, and a faithful writer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marquee.operators.profiling import MISSING_VALUES, infer_types, with_types

# Writer options that keep text exactly: no trimming, '"' escaping, and
# empty strings written as empty fields.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Text a pandas-style reader treats as missing.
DEFAULT_NA_VALUES = ("", "NA", "N/A", "NULL", "null", "None", "nan", "NaN", "n/a", "-NaN", "-nan")


_MALFORMED = "_corrupt_record"  # where Spark puts the text of records with too few or too many fields


def _header(spark: SparkSession, path: str, sep: str) -> list[str]:
    return spark.read.options(**CSV_READ_OPTIONS).option("sep", sep).csv(path).columns


def _without_missing(df: DataFrame, na_values) -> DataFrame:
    return df.withColumns({f.name: F.when(~F.col(f.name).isin(list(na_values)), F.col(f.name))
                           for f in df.schema if isinstance(f.dataType, StringType)})


def scan_csv(spark: SparkSession, path: str, sep: str = ",", schema: StructType | None = None,
             na_values=DEFAULT_NA_VALUES, infer: bool = False) -> DataFrame:
    """Read a headed CSV; missing-value tokens become null.

    Without a schema every column is read as text.  With ``infer`` each column
    then gets the type that all of its values allow, which reads the file once more.
    """
    if schema is None:
        schema = StructType([StructField(c, StringType()) for c in _header(spark, path, sep)])
    df = _without_missing(spark.read.options(**CSV_READ_OPTIONS).option("sep", sep).schema(schema).csv(path), na_values)
    return with_types(df, infer_types(df, df.columns)) if infer else df


def _records(spark: SparkSession, path: str, sep: str, **options) -> tuple[DataFrame, list[str], Column]:
    """A CSV as text, its columns, and whether a record has no more fields than the header."""
    names = _header(spark, path, sep)
    schema = StructType([StructField(c, StringType()) for c in (*names, _MALFORMED)])
    df = (spark.read.options(**CSV_READ_OPTIONS, **options).option("sep", sep).option("columnNameOfCorruptRecord", _MALFORMED)
          .schema(schema).csv(path))
    bare = F.regexp_replace(_MALFORMED, '"[^"]*"', "")  # separators inside quotes separate nothing
    separators = F.length(bare) - F.length(F.replace(bare, F.lit(sep), F.lit("")))
    return df, names, F.col(_MALFORMED).isNull() | (separators < len(names) * len(sep))


def scan_csv_skip_bad_lines(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a headed CSV, dropping lines with more fields than the header.

    Short lines are kept with nulls for the absent fields, which a
    DROPMALFORMED read would drop too.  Only the first line of a file is its
    header; a later line that equals it is data.
    """
    df, names, fits = _records(spark, path, sep)
    return df.where(fits).select(*names)


def scan_csv_in_order(spark: SparkSession, path: str, staging: str, row_col: str, sep: str = ",",
                      na_values=("", *MISSING_VALUES)) -> DataFrame:
    """Read headed CSV files with their records numbered from 1, by file path and then by position.

    Values may hold line breaks, so each file is read by one task; records with
    more fields than the header are dropped.  A task reads its blocks one after
    another, so a record's position is its distance from the first of its block,
    however the files are dealt out.  The records are written to ``staging``
    first: the numbers then hold even if a later stage is computed again.
    """
    df, names, fits = _records(spark, path, sep, multiLine="true", lineSep="\n")
    placed = df.select(*names, _MALFORMED, F.col("_metadata.file_path").alias("__file"),
                       F.col("_metadata.file_block_start").alias("__block")).where(fits).drop(_MALFORMED)
    placed.withColumn("__at", F.monotonically_increasing_id()).write.parquet(staging)
    records = spark.read.parquet(staging)
    blocks = records.groupBy("__file", "__block").agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy("__file", "__block").rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    starts = blocks.select("__file", "__block", "__first", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    numbered = records.join(starts, ["__file", "__block"]).select(
        (F.col("__before") + F.col("__at") - F.col("__first") + 1).alias(row_col), *names)
    return numbered.select(row_col, *[F.when(~F.col(c).isin(list(na_values)), F.col(c)).alias(c) for c in names])


def write_csv_in_order(df: DataFrame, path: str, order_col: str, files: int | None = None) -> None:
    """Write headed CSV files whose names and lines follow ``order_col``, which is left out."""
    ranges = df.repartitionByRange(*([files] if files else []), order_col)
    write_csv(ranges.sortWithinPartitions(order_col).drop(order_col), path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder, replacing any old one."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_text_csv(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read a CSV written by ``write_csv`` with every column as text.

    Its lines end with a line feed only, so carriage returns are part of the values.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    return spark.read.options(**CSV_READ_OPTIONS).option("lineSep", "\n").schema(schema).csv(path)
