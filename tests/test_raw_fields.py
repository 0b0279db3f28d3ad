"""The raw export read without loss, and the dashboards filled from it."""

import pytest

from marquee import jobs

HEADER = "name;rating;genre;year;released;score;votes;director;writer;star;country;budget;gross;company;runtime,,"
# Lines made up for the test.
LINES = [
    '"One; ""A""";"R";"Drama";1980;"June 13, 1980 (Chile)";5.8;927000.0;"Ann";"Bo";"Cy";"Chile";19000000.0;46998772.0;"East, Inc.";146.0,,\r',
    'Two;PG;Drama;1981;June 13;7;10;Ann;Bo;Cy;Chile;;5;"";90',
    ";;;1981;June 14,,",
    '"unclosed;R;Drama',
    '"closed" and more;R',
    ";" * 15 + "x",
    " ,,",
]


@pytest.fixture
def export(spark, tmp_path):
    rows = [(i, "a.csv", i, line) for i, line in enumerate([HEADER, *LINES], 1)]
    spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string").write.parquet(
        str(tmp_path / "movie_lines.parquet"))
    return str(tmp_path)


def test_records_keep_commas_and_separators(spark, export):
    one, two, three = sorted(map(tuple, jobs.read_raw_export(spark, export).collect()))
    assert one == (2, 'One; "A"', "R", "Drama", 1980, "June 13, 1980 (Chile)", 5.8, 927000, "Ann", "Bo", "Cy", "Chile",
                   19000000, 46998772, "East, Inc.", 146)
    assert two == (3, "Two", "PG", "Drama", 1981, "June 13", 7.0, 10, "Ann", "Bo", "Cy", "Chile", None, 5, None, 90)
    assert three == (4, None, None, None, 1981, "June 14") + (None,) * 10


def test_dashboards_from_repaired_dates(spark, export):
    found = jobs.raw_export_to_dashboards(spark, export).collect()
    assert sorted(map(tuple, found)) == [(1980, 2, 1, 1, 'One; "A"', 46998772), (1981, 2, 1, 2, "Two", 5)]


def test_inferred_types(spark, tmp_path):
    from marquee.operators.profiling import infer_types, with_types
    df = spark.createDataFrame([("1", " 2.5", "1,234", None), ("-7 ", "9223372036854775808", "3", "NA")],
                               "a string, b string, c string, d string")
    types = infer_types(df, df.columns)
    assert {r.column_name: tuple(r)[1:] for r in types.collect()} == {
        "a": ("BIGINT", 0, 2, 0, 0), "b": ("DOUBLE", 0, 0, 2, 0), "c": ("STRING", 0, 1, 0, 1), "d": ("STRING", 2, 0, 0, 0)}
    assert with_types(df, types).orderBy("a").first() == (-7, 2.0**63, "3", None)


def test_failing_rows_number_the_violations(spark, small_dir):
    failures = jobs.quality_rule_failures(spark, small_dir).groupBy("rule_id").count().collect()
    report = jobs.quality_report(spark, small_dir).where("violations > 0").select("rule_id", "violations").collect()
    assert sorted(map(tuple, failures)) == sorted(map(tuple, report))
