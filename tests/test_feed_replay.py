"""Replaying the feed day by day, and taking one delivery out of it again."""

from datetime import date, datetime

import pytest

from marquee import jobs
from marquee.plans import history_sql, rankings
from marquee.plans.star import star_denormalized
from marquee.sources.warehouse import load_star
from oracle import diff, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_top_ten_matches_reference_sql(spark, data_root, folder):
    path = str(data_root / folder)
    assert not diff(rows_of_spark(jobs.top_grossing_over_time(spark, path)),
                    rows_of_duck(duck(path), history_sql.TOP_GROSSING_OVER_TIME_SQL))


def test_daily_ranks_equal_looking_at_every_day(spark):
    # made up for the test: a movie's value ends when its next one begins; days 4 and 6 are not asked for
    periods = [("a", None, datetime(2026, 1, 3, 5), 50), ("a", datetime(2026, 1, 3, 5), None, 10), ("b", None, None, 30),
               ("c", datetime(2026, 1, 2), datetime(2026, 1, 7, 1), 40), ("d", datetime(2026, 1, 5), datetime(2026, 1, 5, 9), 99),
               (None, datetime(2026, 1, 7, 23), None, 30), ("e", None, None, 0), ("f", None, None, None)]
    history = spark.createDataFrame([(n, "x", None, a, b, g) for n, a, b, g in periods],
                                    "movie_name string, director string, release_label string, "
                                    "valid_from timestamp_ntz, valid_to timestamp_ntz, gross bigint")
    asked = [date(2026, 1, d) for d in (1, 2, 3, 5, 7)]
    days = spark.createDataFrame([(d,) for d in asked], "day date")
    found = {(r.day.day, r["rank"]): (r.movie_name, r.previous_rank) for r in rankings.top_grossing_by_day(history, days, 2).collect()}
    assert found == {(1, 1): ("a", None), (1, 2): ("b", None), (2, 1): ("a", 1), (2, 2): ("c", None), (3, 1): ("c", 2),
                     (3, 2): ("b", None), (5, 1): ("c", 1), (5, 2): ("b", 2), (7, 1): (None, None), (7, 2): ("b", 2)}
    assert rankings.top_grossing_by_day(history, days.limit(0)).count() == 0
