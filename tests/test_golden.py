"""Hand-derived rows: raw export -> cleaned file -> star -> report."""

from pyspark.sql import functions as F

from marquee.plans import raw
from marquee.plans.star import check_star_constraints, top_grossing_movies
from marquee.sources.warehouse import Warehouse, load_star

# A made-up raw export: header, a normal line, one without a comma in its
# date, one with a comma in its company, one with an empty rating and gross.
RAW = [
    'name;"rating";"genre";"year";"released";"score";"votes";"director";"writer";"star";"country";"budget";"gross";"company";"runtime",,',
    'Alpha;"R";"Drama";1980;"June 13, 1980 (United States)";8.4;927000;"Ann Lee";"Bo Kim";"Cy Roe";"United Kingdom";19000000;"46998772";"North Films";146,',
    'Beta;"PG";"Comedy";1981;"1981 (France)";6.1;1200;"Ann Lee";"Ann Lee";"Di Fox";"France";500;"700";"Sud";95,,',
    'Gamma;"R";"Action";1982;"May 7, 1982 (Japan)";7.0;500;"Ed Orr";"Bo Kim";"Cy Roe";"Japan";100;"300";"East, Inc.";101',
    'Delta;"";"Family";1983;"July 1, 1983 (Italy)";5.0;10;"Ed Orr";"Ed Orr";"Di Fox";"Italy";0;"";"Sud";88,',
]

NM = "not mentioned"
CLEANED = [
    (2, "Alpha", "R", "Drama", 1980, "June 13", " 1980 (United States)", 8.4, 927000.0, "Ann Lee",
     "Bo Kim", "Cy Roe", "United Kingdom", 19000000, 46998772.0, "North Films", "146"),
    (3, "Beta", "PG", "Comedy", 1981, '1981 (France)"', NM, 0.0, 0.0, NM, NM, NM, NM, 0, 0.0, NM, "0"),
    (4, "Gamma", "R", "Action", 1982, "May 7", " 1982 (Japan)", 7.0, 500.0, "Ed Orr", "Bo Kim",
     "Cy Roe", "Japan", 100, 300.0, "Eas", "0"),
    (5, "Delta", "", "Family", 1983, "July 1", " 1983 (Italy)", 5.0, 10.0, "Ed Orr", "Ed Orr",
     "Di Fox", "Italy", 0, 0.0, "Sud", "88"),
]


def raw_lines(spark, extra=()):
    rows = [(i + 1, "movies.csv", i + 1, line) for i, line in enumerate([*RAW, *extra])]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def test_clean_raw_movies_golden(spark):
    got = sorted(tuple(r) for r in raw.clean_raw_movies(raw_lines(spark)).collect())
    assert got == CLEANED


def test_quarantine_and_blank_lines(spark):
    # Made-up dirty lines: blank, spaces only, a comma inside a title and an unparsable year.
    extra = ["", "   \r", 'Big, Bad, Film;"R";"Drama";1990;"May 1, 1990";5;5;"A";"B";"C";"D";1;"2";"E";90,',
             'Odd;"R";"Drama";19x0;"May 1, 1990";5;5;"A";"B";"C";"D";1;"2";"E";90,']
    lines = raw_lines(spark, extra)
    q = {r.line_id: r.reason for r in raw.quarantine_raw_lines(lines).collect()}
    assert q == {8: "too_many_fields", 9: "bad_number"}
    kept = {r.line_id for r in raw.clean_raw_movies(lines).collect()}
    assert kept == {2, 3, 4, 5}
    assert {r.line_id for r in raw.split_raw_lines(lines).collect()} == {2, 3, 4, 5, 8, 9}


def test_star_and_report_golden(spark, tmp_path):
    rows = raw.cleaned_as_text(raw.clean_raw_movies(raw_lines(spark)))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = load_star(wh, rows, "first")
    summary = {r.item: r["count"] for r in first.summary.collect()}
    assert summary == {"input_rows": 4, "genres": 4, "ratings": 2, "countries": 4, "companies": 4,
                       "persons": 6, "dates": 4, "facts_inserted": 4}
    star = first.star
    assert star["dim_date"].where(F.col("full_date").isNotNull()).count() == 0
    delta = star["fact_movies"].where(F.col("movie_name") == "Delta").first()
    assert delta.rating_id is None and delta.gross == 0
    report = top_grossing_movies(star).collect()
    assert [r.movie_name for r in report] == ["Alpha", "Gamma", "Beta"]
    assert all(r.release_year is None and r.quarter is None for r in report)

    ids_before = {t: sorted(map(tuple, star[t].collect())) for t in
                  ("dim_genre", "dim_rating", "dim_country", "dim_company", "dim_person", "dim_date")}
    second = load_star(wh, rows, "second").star
    for t, before in ids_before.items():
        assert sorted(map(tuple, second[t].collect())) == before
    assert sorted(r.movie_id for r in second["fact_movies"].collect()) == list(range(1, 9))
    assert {r.violations for r in check_star_constraints(second).collect()} == {0}
