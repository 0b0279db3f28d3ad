"""Loads and merges shuffle wide rows once, whatever the size of the dimensions."""

import re

import pytest

from marquee import jobs
from marquee.plans.impute import impute_missing_gross
from marquee.plans.star import Star, build_star, check_star_constraints, named_facts, star_denormalized
from marquee.session import written_copy


@pytest.fixture
def large_dimensions(spark):
    """No table counts as small enough to be broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_persons_and_dates_are_looked_up_apart_from_the_facts(spark, small_dir, large_dimensions):
    facts = plan(build_star(jobs.movie_rows(spark, small_dir))["fact_movies"])
    assert not re.search(r"SortMergeJoin \[(director|writer|star|released)#", facts)


def test_names_are_looked_up_apart_from_the_facts(spark, small_dir, large_dimensions):
    wide = plan(star_denormalized(jobs.movie_star(spark, small_dir)))
    assert not re.search(r"SortMergeJoin \[(director_id|writer_id|star_id|date_id)#", wide)


def test_foreign_keys_need_no_join_without_gaps(spark, small_dir):
    assert "Join" not in plan(check_star_constraints(jobs.movie_star(spark, small_dir)))


def test_foreign_keys_into_gaps_are_found(spark, small_dir):
    star = jobs.movie_star(spark, small_dir)
    gap = Star({**star.tables, "dim_genre": star["dim_genre"].where("genre_id != 2")})
    broken = {r.constraint_name: r.violations for r in check_star_constraints(gap).where("violations > 0").collect()}
    assert broken == {"fact_movies.genre_id.fk": star["fact_movies"].where("genre_id = 2").count()}


def test_fitted_features_are_computed_once(spark, small_dir):
    assert "Join" not in plan(impute_missing_gross(jobs.movie_star(spark, small_dir)))


def test_names_are_looked_up_without_dates(spark, small_dir):
    star = jobs.movie_star(spark, small_dir)
    assert "full_date" in plan(star_denormalized(star))
    assert "full_date" not in plan(named_facts(star))


def test_copies_are_stored_compactly(spark):
    assert all(".zstd." in f for f in written_copy(spark.range(10), "numbers").inputFiles())
