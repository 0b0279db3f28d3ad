"""Sources and sinks: CSV round trip, over-long line skipping, JDBC partitioned reads."""

import uuid

from marquee.sources.csv import read_text_csv, scan_csv, scan_csv_skip_bad_lines, write_csv

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    rows = [("1", " 1980 (United States)", 'say "hi"', "a,b"), ("2", "x ", "\tTab", "Żółw"),
            ("3", None, "nan", "not mentioned")]
    df = spark.createDataFrame(rows, "k string, a string, b string, c string")
    path = str(tmp_path / "out")
    write_csv(df, path)
    back = sorted(tuple(r) for r in read_text_csv(spark, path, ["k", "a", "b", "c"]).collect())
    assert back == sorted(rows)
    write_csv(df.limit(1), path)  # replacing the old folder
    assert read_text_csv(spark, path, ["k", "a", "b", "c"]).count() == 1


def test_scan_csv_turns_missing_tokens_into_null(spark, tmp_path):
    f = tmp_path / "m.csv"
    f.write_text("a,b\n1,N/A\n2,nan\n3,x\n")
    got = sorted((r.a, r.b) for r in scan_csv(spark, str(f)).collect())
    assert got == [("1", None), ("2", None), ("3", "x")]


def test_skip_lines_with_too_many_fields(spark, tmp_path):
    f = tmp_path / "bad.csv"
    f.write_text("a,b,c\n1,x,2\n2,y\n3,z,4,5\n4,z,4,\n")
    got = sorted(tuple(r) for r in scan_csv_skip_bad_lines(spark, str(f)).collect())
    assert got == [("1", "x", "2"), ("2", "y", None)]


def test_quoted_separators_and_carriage_returns(spark, tmp_path):
    source = tmp_path / "in.csv"
    source.write_text('name,company\nAlpha,"East, Inc."\nBeta,West,surplus\nGamma\n')
    found = scan_csv_skip_bad_lines(spark, str(source)).collect()
    assert {tuple(r) for r in found} == {("Alpha", "East, Inc."), ("Gamma", None)}
    rows = [("a", "ends with a return\r"), ("b", "one\rwithin")]
    write_csv(spark.createDataFrame(rows, "k string, v string"), str(tmp_path / "out"))
    assert {tuple(r) for r in read_text_csv(spark, str(tmp_path / "out"), ["k", "v"]).collect()} == set(rows)
