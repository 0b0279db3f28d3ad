"""Edge values of the cleaning, numeric and date expressions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.functions import (
    clean_text, flat_float, flat_integer, parse_date, repair_release_label, strict_bigint,
    strict_double, strip_enclosing_chars, strip_first_char, strip_last_char, to_float, to_int,
    to_int32,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text(spark):
    values = [" Drama ", "\ta ", "\x1ca　", "", " NaN ", None, "not mentioned", "N/A", "0", "Nan"]
    assert one_column(spark, values, clean_text) == [
        "Drama", "a", "a", None, None, None, "not mentioned", "N/A", "0", None]


def test_to_int(spark):
    values = ["1,234", "12.9", "-12.9", "1e3", "1_000", "1d", "nan", "", "inf", " 7 ", "1e400",
              "9223372036854775807", "-9.3e18", None, "0x10", "1__0"]
    assert one_column(spark, values, to_int) == [
        1234, 12, -12, 1000, 1000, None, None, None, None, 7, None, None, None, None, None, None]


def test_to_int32_range(spark):
    assert one_column(spark, ["2147483647", "2147483648", "-2147483648", "95.5"], to_int32) == [
        2147483647, None, -2147483648, 95]


def test_to_float(spark):
    values = [" 7.5 ", "1,234.5", "abc", "nan", "inf", ".5", "5.", "-1E-2", "1_0.5", "1e400", "+3"]
    assert one_column(spark, values, to_float) == [
        7.5, None, None, None, None, 0.5, 5.0, -0.01, 10.5, None, 3.0]


def test_parse_date_layouts(spark):
    good = ["June 5, 1995", "june 05, 1995", "Jun 5, 1995", "1995-6-5", "05-JUN-1995", "6/5/1995",
            "June  5,\t1995"]
    assert one_column(spark, good, parse_date) == [dt.date(1995, 6, 5)] * len(good)
    bad = ["June 13", "1995", "6/5/95", "Sept 5, 1995", "February 30, 1995",
           "June 13, 1980 (United States)", "0000-01-01", "1995-13-01", "June 5 , 1995", None]
    assert one_column(spark, bad, parse_date) == [None] * len(bad)


def test_repair_release_label(spark):
    df = spark.createDataFrame([("June 13", "1980"), ("June 13, 1980 (France)", "1980"),
                                ("August 2021 (United States)", "2021"), ("June 13", "80")],
                               "label string, year string")
    got = [tuple(r[0]) for r in df.select(repair_release_label(F.col("label"), F.col("year"))).collect()]
    assert got == [("June 13, 1980", dt.date(1980, 6, 13)), ("June 13, 1980", dt.date(1980, 6, 13)),
                   ("August 2021 (United States)", None), ("June 13", None)]


def test_strip_characters(spark):
    values = ['"Drama"', '"', "", None, "ab"]
    assert one_column(spark, values, strip_enclosing_chars) == ["Drama", "", "", None, ""]
    assert one_column(spark, values, strip_first_char) == ['Drama"', "", "", None, "b"]
    assert one_column(spark, values, strip_last_char) == ['"Drama', "", "", None, "a"]


def test_strict_conversions(spark):
    assert one_column(spark, ["1980", " 12 ", "1980.0", "1_000", "x", "99999999999999999999"],
                      strict_bigint) == [1980, 12, None, 1000, None, None]
    got = one_column(spark, ["8.4", "inf", "-Infinity", "1e400", "abc"], strict_double)
    assert got[0] == 8.4 and got[1] == float("inf") and got[2] == float("-inf")
    assert got[3] == float("inf") and got[4] is None
    assert one_column(spark, ["nan"], strict_double)[0] != one_column(spark, ["nan"], strict_double)[0]


@pytest.mark.parametrize("text,expected", [("2.5", 2), ("3.5", 4), ("-2.5", -2), ("1e3", 1000),
                                            ("1,000", None), ("nan", None), ("", None), ("inf", None)])
def test_flat_integer_rounds_half_even(spark, text, expected):
    assert one_column(spark, [text], flat_integer) == [expected]


def test_flat_float(spark):
    assert one_column(spark, [" 6.5 ", "1_0", "1e400"], flat_float) == [6.5, None, None]


def test_a_label_is_taken_apart_by_its_own_layout_only(spark):
    rows = spark.createDataFrame([("May 5, 2001",), ("5-May-2001",), ("May\t31, 2001",), ("February 29, 1900",), ("1/1/0000",)],
                                 "label string").select(parse_date("label").alias("d"))
    assert [str(r.d) for r in rows.collect()] == ["2001-05-05", "2001-05-05", "2001-05-31", "None", "None"]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract") <= 12


def test_a_numeral_is_parsed_once(spark):
    rows = spark.createDataFrame([("2,147,483,647.9",), ("2147483648",), ("1e400",), ("x",)], "v string").select(to_int32("v").alias("n"))
    assert [r.n for r in rows.collect()] == [2147483647, None, None, None]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
