"""Each job against reference SQL run by DuckDB over the same tables."""

import pytest

from marquee import jobs
from marquee.plans import cleaning_sql, incremental_sql, raw_sql, reports_sql, star_sql
from oracle import diff, duck, rows_of_duck, rows_of_spark

CASES = {
    "split_raw_lines": raw_sql.SPLIT_RAW_LINES_SQL,
    "skip_malformed_lines": raw_sql.SKIP_MALFORMED_LINES_SQL,
    "quarantine_raw_lines": raw_sql.QUARANTINE_RAW_LINES_SQL,
    "clean_raw_movie_file": raw_sql.CLEAN_RAW_MOVIE_FILE_SQL,
    "raw_fragment_counts": raw_sql.RAW_FRAGMENT_COUNTS_SQL,
    "clean_text_fields": cleaning_sql.CLEAN_TEXT_FIELDS_SQL,
    "parse_numeric_measures": cleaning_sql.PARSE_NUMERIC_MEASURES_SQL,
    "parse_release_dates": cleaning_sql.PARSE_RELEASE_DATES_SQL,
    "unparsed_release_labels": cleaning_sql.UNPARSED_RELEASE_LABELS_SQL,
    "repair_release_dates": cleaning_sql.REPAIR_RELEASE_DATES_SQL,
    "duplicate_movie_rows": cleaning_sql.DUPLICATE_MOVIE_ROWS_SQL,
    "column_value_counts": cleaning_sql.COLUMN_VALUE_COUNTS_SQL,
    "missing_value_profile": cleaning_sql.MISSING_VALUE_PROFILE_SQL,
    "column_profile": cleaning_sql.COLUMN_PROFILE_SQL,
    "approx_heavy_companies": cleaning_sql.APPROX_HEAVY_COMPANIES_SQL,
    "top_grossing_movies": star_sql.TOP_GROSSING_MOVIES_SQL,
    "star_join_movies": star_sql.STAR_JOIN_MOVIES_SQL,
    "star_denormalized": star_sql.STAR_DENORMALIZED_SQL,
    "date_dimension": star_sql.DATE_DIMENSION_SQL,
    "load_summary": star_sql.LOAD_SUMMARY_SQL,
    "load_flat_movies": star_sql.LOAD_FLAT_MOVIES_SQL,
    "top_grossing_by_year": reports_sql.TOP_GROSSING_BY_YEAR_SQL,
    "top_grossing_by_quarter": reports_sql.TOP_GROSSING_BY_QUARTER_SQL,
    "genre_average_score": reports_sql.GENRE_AVERAGE_SCORE_SQL,
    "budget_vs_gross": reports_sql.BUDGET_VS_GROSS_SQL,
    "company_performance": reports_sql.COMPANY_PERFORMANCE_SQL,
    "director_trends": reports_sql.DIRECTOR_TRENDS_SQL,
    "star_trends": reports_sql.STAR_TRENDS_SQL,
    "genre_year_trend": reports_sql.GENRE_YEAR_TREND_SQL,
    "rating_mix_by_year": reports_sql.RATING_MIX_BY_YEAR_SQL,
    "release_month_seasonality": reports_sql.RELEASE_MONTH_SEASONALITY_SQL,
    "top_directors_by_gross": reports_sql.TOP_DIRECTORS_BY_GROSS_SQL,
    "frequent_director_star_pairs": reports_sql.FREQUENT_DIRECTOR_STAR_PAIRS_SQL,
    "company_share_by_year": reports_sql.COMPANY_SHARE_BY_YEAR_SQL,
    "writer_directors": reports_sql.WRITER_DIRECTORS_SQL,
    "country_genre_cube": reports_sql.COUNTRY_GENRE_CUBE_SQL,
    "median_return_by_genre": reports_sql.MEDIAN_RETURN_BY_GENRE_SQL,
    "new_dimension_members": incremental_sql.NEW_DIMENSION_MEMBERS_SQL,
}

_CONNECTIONS = {}


def connection(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(folder)
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    path = str(data_root / folder)
    got = rows_of_spark(getattr(jobs, name)(spark, path))
    expected = rows_of_duck(connection(path), CASES[name])
    assert not diff(got, expected)


def test_approximations_within_bounds(spark, small_dir):
    con = connection(small_dir)
    est = jobs.approx_distinct_titles(spark, small_dir).first()
    exact = con.execute(cleaning_sql.APPROX_DISTINCT_TITLES_SQL).fetchone()
    assert est.rows == exact[0] and abs(est.titles - exact[1]) <= 0.02 * exact[1]
    people = {r.country: (r.rows, r.people) for r in jobs.approx_people_per_country(spark, small_dir).collect()}
    for country, rows, count in con.execute(cleaning_sql.APPROX_PEOPLE_PER_COUNTRY_SQL).fetchall():
        got_rows, got = people[country]
        assert got_rows == rows
        assert abs(got - count) <= (1 if count < 20 else 0.05 * count)


def test_approx_gross_quantiles_rank_error(spark, small_dir):
    con = connection(small_dir)
    values = {}
    sql = ("WITH " + star_sql._STAR + " SELECT genre_name, gross FROM facts "
           "WHERE genre_name IS NOT NULL AND nullif(gross, 0) IS NOT NULL")
    for genre, gross in con.execute(sql).fetchall():
        values.setdefault(genre, []).append(gross)
    for r in jobs.approx_gross_quantiles(spark, small_dir).collect():
        xs = sorted(values[r.genre_name])
        n = len(xs)
        assert r.movies == n
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = -(-p * n // 1)
            positions = [i + 1 for i, x in enumerate(xs) if x == got]
            assert positions and min(abs(pos - target) for pos in positions) <= max(1, 0.01 * n)
