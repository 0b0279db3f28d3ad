"""Warehouse loads: validation stops a bad load; a restart gives the same tables."""

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans.schema import DIMENSION_TABLES, STAR_TABLES
from marquee.plans.star import StarValidationError, check_star_constraints, star_increment
from marquee.sources.warehouse import Warehouse, load_star


def snapshot(star):
    return {t: sorted(map(tuple, star[t].collect())) for t in STAR_TABLES}


def test_constraints_hold_and_restart_is_clean(spark, small_dir, tmp_path):
    rows = jobs.movie_rows(spark, small_dir)
    clean = load_star(Warehouse(spark, str(tmp_path / "clean")), rows, "initial")
    assert {r.violations for r in check_star_constraints(clean.star).collect()} == {0}
    assert len(check_star_constraints(clean.star).collect()) == 25

    # A load that stopped after writing its dimensions, before facts and commit.
    wh = Warehouse(spark, str(tmp_path / "restarted"))
    wh.create_tables()
    added = star_increment(rows, wh.star(), "src_row")
    for t in DIMENSION_TABLES:
        wh.append(t, added[t], "initial")
    assert wh.star()["dim_genre"].count() == 0
    again = load_star(wh, rows, "initial")
    assert snapshot(again.star) == snapshot(clean.star)
    repeat = load_star(wh, rows, "initial")
    assert snapshot(repeat.star) == snapshot(clean.star)


def test_violation_stops_the_load(spark, small_dir, tmp_path):
    rows = jobs.movie_rows(spark, small_dir)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load_star(wh, rows, "initial")
    genre = wh.read("dim_genre")
    # Made-up corruption: a second genre row reusing an existing id.
    wh.append("dim_genre", genre.limit(1).withColumn("genre_name", F.lit("Duplicate id")), "bad")
    wh.commit("bad")
    with pytest.raises(StarValidationError):
        load_star(wh, rows, "next")
    assert not wh.is_committed("next")


def test_a_stopped_load_restarts_after_another_one(spark, small_dir, tmp_path):
    rows = jobs.movie_rows(spark, small_dir)
    first, second = rows.where("src_row % 2 = 0"), rows.where("src_row % 2 = 1")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create_tables()
    added = star_increment(first, wh.star(), "src_row")
    for t in STAR_TABLES:  # load A stops before its commit
        wh.append(t, added[t], "a")
    load_star(wh, second, "b")
    star = load_star(wh, first, "a").star
    assert {r.violations for r in check_star_constraints(star).collect()} == {0}
    assert star["fact_movies"].count() == rows.count()
