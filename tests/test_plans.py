"""Physical plans: pruning, partial top-k, no Python in the star and report paths."""

from marquee import jobs
from marquee.plans import reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm(spark, small_dir):
    star = jobs.movie_star(spark, small_dir)
    for df in (jobs.top_grossing_movies(spark, small_dir), reports.genre_average_score(star),
               reports.country_genre_cube(star), jobs.clean_text_fields(spark, small_dir)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_is_partial(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_text(jobs.top_grossing_movies(spark, small_dir))
    assert "WindowGroupLimit" in plan_text(jobs.top_grossing_by_year(spark, small_dir))


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan_text(jobs.release_month_seasonality(spark, small_dir))
    assert "movie_name" not in text.split("ReadSchema")[1].split("\n")[0]
    raw = plan_text(jobs.raw_fragment_counts(spark, small_dir))
    assert "file_name" not in raw.split("ReadSchema")[1].split("\n")[0]
