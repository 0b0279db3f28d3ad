"""Dashboards over the star: top lists, per-genre, per-company and per-person trends.

Conventions shared by all reports: a zero budget, gross or score is read as
unknown (the cleaning job wrote 0 for missing numbers); the fill value
'not mentioned' is left out when grouping by company or person; and each
report joins only the dimensions it needs.  Aggregations run on dimension
ids, and names are joined to the (much smaller) aggregated result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.quantiles import exact_quantiles
from marquee.operators.shaping import top_k_per_group
from marquee.operators.sketches import approx_quantiles
from marquee.plans.schema import NOT_MENTIONED
from marquee.plans.star import Star


def known(col: str) -> Column:
    """A measure with 0 read as unknown."""
    return F.when(F.col(col) != 0, F.col(col))


def _dates(star: Star, *cols: str) -> DataFrame:
    return star["dim_date"].select("date_id", *cols)


def _names(star: Star, table: str, key: str, name: str, alias: str | None = None) -> DataFrame:
    df = star[table].select(F.col(key), F.col(name).alias(alias or name))
    return df


def top_grossing_by_period(star: Star, grain: str = "year", k: int = 10) -> DataFrame:
    """The ``k`` highest-grossing movies of each release year (or year and quarter).

    Undated facts and unknown gross are left out; ties go to the lower
    movie_id.  Each group is cut to ``k`` rows before the shuffle.
    """
    period = ["release_year"] if grain == "year" else ["release_year", "quarter"]
    facts = (star["fact_movies"].where(known("gross").isNotNull())
             .join(_dates(star, *period), "date_id"))
    for p in period:
        facts = facts.where(F.col(p).isNotNull())
    ranked = top_k_per_group(facts, period, [F.desc("gross"), F.asc("movie_id")], k)
    return ranked.select(*period, F.col("rank").cast("int"), "movie_id", "movie_name", "gross")


def genre_average_score(star: Star) -> DataFrame:
    """Movies, scored movies and mean known score per genre."""
    per = (star["fact_movies"].where(F.col("genre_id").isNotNull()).groupBy("genre_id")
           .agg(F.count(F.lit(1)).alias("movies"), F.count(known("score")).alias("scored"),
                F.avg(known("score")).alias("avg_score")))
    return per.join(_names(star, "dim_genre", "genre_id", "genre_name"), "genre_id").select(
        "genre_name", "movies", "scored", "avg_score")


def budget_vs_gross(star: Star) -> DataFrame:
    """Per movie: known budget and gross, profit and gross-to-budget multiple."""
    f = star["fact_movies"]
    budget, gross = known("budget"), known("gross")
    return f.select(
        "movie_id", "movie_name", budget.alias("budget"), gross.alias("gross"),
        F.try_subtract(gross, budget).alias("profit"),
        F.try_divide(gross.cast("double"), budget.cast("double")).alias("gross_to_budget"),
    )


def _without_fill(df: DataFrame, name_col: str) -> DataFrame:
    return df.where(F.col(name_col) != NOT_MENTIONED)


def company_performance(star: Star) -> DataFrame:
    """Movies, total known budget and gross, and mean known score per company."""
    per = (star["fact_movies"].where(F.col("company_id").isNotNull()).groupBy("company_id")
           .agg(F.count(F.lit(1)).alias("movies"), F.sum(known("budget")).alias("total_budget"),
                F.sum(known("gross")).alias("total_gross"), F.avg(known("score")).alias("avg_score")))
    named = per.join(_names(star, "dim_company", "company_id", "company_name"), "company_id")
    return _without_fill(named, "company_name").select(
        "company_name", "movies", "total_budget", "total_gross", "avg_score")


def person_trends(star: Star, role: str) -> DataFrame:
    """Per person in ``role`` ('director' or 'star') and release year: output,
    known gross and score, and the change in gross from their previous active year."""
    key = f"{role}_id"
    facts = (star["fact_movies"].where(F.col(key).isNotNull())
             .join(_dates(star, "release_year"), "date_id").where(F.col("release_year").isNotNull()))
    per = facts.groupBy(key, "release_year").agg(
        F.count(F.lit(1)).alias("movies"), F.sum(known("gross")).alias("total_gross"),
        F.avg(known("score")).alias("avg_score"))
    named = _without_fill(
        per.join(_names(star, "dim_person", "person_id", "person_name").withColumnRenamed("person_id", key), key),
        "person_name")
    previous = Window.partitionBy(key).orderBy("release_year")
    return named.select(
        "person_name", "release_year", "movies", "total_gross", "avg_score",
        (F.col("total_gross") - F.lag("total_gross").over(previous)).alias("gross_change"))


def genre_year_trend(star: Star) -> DataFrame:
    """Movies, mean known score and total known gross per genre and release year."""
    facts = (star["fact_movies"].where(F.col("genre_id").isNotNull())
             .join(_dates(star, "release_year"), "date_id").where(F.col("release_year").isNotNull()))
    per = facts.groupBy("genre_id", "release_year").agg(
        F.count(F.lit(1)).alias("movies"), F.avg(known("score")).alias("avg_score"),
        F.sum(known("gross")).alias("total_gross"))
    return per.join(_names(star, "dim_genre", "genre_id", "genre_name"), "genre_id").select(
        "genre_name", "release_year", "movies", "avg_score", "total_gross")


def rating_mix_by_year(star: Star) -> DataFrame:
    """Share of each audience rating among a year's rated, dated releases."""
    facts = (star["fact_movies"].where(F.col("rating_id").isNotNull())
             .join(_dates(star, "release_year"), "date_id").where(F.col("release_year").isNotNull()))
    per = facts.groupBy("release_year", "rating_id").agg(F.count(F.lit(1)).alias("movies"))
    year = Window.partitionBy("release_year")
    shares = per.withColumn("share", F.col("movies") / F.sum("movies").over(year))
    return shares.join(_names(star, "dim_rating", "rating_id", "rating_code"), "rating_id").select(
        "release_year", "rating_code", "movies", "share")


def release_month_seasonality(star: Star) -> DataFrame:
    """Movies, total and mean known gross per calendar month of release."""
    facts = star["fact_movies"].join(_dates(star, "release_month"), "date_id").where(
        F.col("release_month").isNotNull())
    return facts.groupBy("release_month").agg(
        F.count(F.lit(1)).alias("movies"), F.sum(known("gross")).alias("total_gross"),
        F.avg(known("gross")).alias("avg_gross"))


def top_directors_by_gross(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` directors with the highest total known gross."""
    per = (star["fact_movies"].where(F.col("director_id").isNotNull() & known("gross").isNotNull())
           .groupBy("director_id").agg(F.count(F.lit(1)).alias("movies"),
                                       F.sum("gross").alias("total_gross")))
    named = _without_fill(per.join(
        _names(star, "dim_person", "person_id", "person_name").withColumnRenamed("person_id", "director_id"),
        "director_id"), "person_name")
    top = named.orderBy(F.desc("total_gross"), F.asc("person_name")).limit(k)
    ordered = Window.orderBy(F.desc("total_gross"), F.asc("person_name"))  # at most k rows
    return top.select(F.row_number().over(ordered).cast("int").alias("rank"), "person_name",
                      "movies", "total_gross")


def frequent_director_star_pairs(star: Star, min_movies: int = 3) -> DataFrame:
    """Director and lead-star pairs with at least ``min_movies`` facts together."""
    per = (star["fact_movies"].where(F.col("director_id").isNotNull() & F.col("star_id").isNotNull())
           .groupBy("director_id", "star_id")
           .agg(F.count(F.lit(1)).alias("movies"), F.sum(known("gross")).alias("total_gross"))
           .where(F.col("movies") >= min_movies))
    people = star["dim_person"]
    named = (per.join(people.select(F.col("person_id").alias("director_id"), F.col("person_name").alias("director")), "director_id")
             .join(people.select(F.col("person_id").alias("star_id"), F.col("person_name").alias("star")), "star_id"))
    return named.where((F.col("director") != NOT_MENTIONED) & (F.col("star") != NOT_MENTIONED)).select(
        "director", "star", "movies", "total_gross")


def company_share_by_year(star: Star) -> DataFrame:
    """Each company's share of the year's total known gross."""
    facts = (star["fact_movies"].where(known("gross").isNotNull())
             .join(_dates(star, "release_year"), "date_id").where(F.col("release_year").isNotNull()))
    per = facts.groupBy("release_year", "company_id").agg(F.sum("gross").alias("gross"))
    years = per.groupBy("release_year").agg(F.sum("gross").alias("year_gross"))
    with_total = per.join(F.broadcast(years), "release_year")  # a row per year
    named = with_total.join(_names(star, "dim_company", "company_id", "company_name"), "company_id")
    return _without_fill(named, "company_name").select(
        "release_year", "company_name", "gross", (F.col("gross") / F.col("year_gross")).alias("share"))


def writer_directors(star: Star) -> DataFrame:
    """People who direct their own scripts: own scripts, all directed, and the share."""
    f = star["fact_movies"].where(F.col("director_id").isNotNull())
    per = f.groupBy("director_id").agg(
        F.count_if(F.col("writer_id") == F.col("director_id")).alias("own_scripts"),
        F.count(F.lit(1)).alias("directed"))
    named = _without_fill(per.where(F.col("own_scripts") > 0).join(
        _names(star, "dim_person", "person_id", "person_name").withColumnRenamed("person_id", "director_id"),
        "director_id"), "person_name")
    return named.select("person_name", "own_scripts", "directed",
                        (F.col("own_scripts") / F.col("directed")).alias("own_share"))


def country_genre_cube(star: Star) -> DataFrame:
    """Movie counts and known gross by country and genre, with all subtotals.

    Cubed on the ids, then named; a null id is its own group, told apart
    from a subtotal by the ``all_*`` flags.
    """
    cube = star["fact_movies"].cube("country_id", "genre_id").agg(
        F.grouping("country_id").alias("gc"), F.grouping("genre_id").alias("gg"),
        F.count(F.lit(1)).alias("movies"), F.sum(known("gross")).alias("total_gross"))
    named = (cube.join(_names(star, "dim_country", "country_id", "country_name"), "country_id", "left")
             .join(_names(star, "dim_genre", "genre_id", "genre_name"), "genre_id", "left"))
    return named.select(
        F.when(F.col("gc") == 0, F.col("country_name")).alias("country_name"),
        F.when(F.col("gg") == 0, F.col("genre_name")).alias("genre_name"),
        (F.col("gc") == 1).alias("all_countries"), (F.col("gg") == 1).alias("all_genres"),
        "movies", "total_gross")


def _genre_facts(star: Star) -> DataFrame:
    return star["fact_movies"].where(F.col("genre_id").isNotNull())


def median_return_by_genre(star: Star) -> DataFrame:
    """Exact quartiles of the gross-to-budget multiple per genre."""
    facts = _genre_facts(star).where(known("budget").isNotNull() & known("gross").isNotNull())
    ratios = facts.select("genre_id", (F.col("gross") / F.col("budget")).alias("r"))
    q = exact_quantiles(ratios, "genre_id", "r", {"p25": 0.25, "median": 0.5, "p75": 0.75})
    return q.join(_names(star, "dim_genre", "genre_id", "genre_name"), "genre_id").select(
        "genre_name", F.col("n").alias("movies"), "p25", "median", "p75")


def approx_gross_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of known gross per genre."""
    facts = _genre_facts(star).where(known("gross").isNotNull())
    per = facts.groupBy("genre_id").agg(
        F.count(F.lit(1)).alias("movies"),
        approx_quantiles("gross", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return per.join(_names(star, "dim_genre", "genre_id", "genre_name"), "genre_id").select(
        "genre_name", "movies", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


#: The dashboards that are published after a load, by table name.
DASHBOARDS = {
    "top_grossing_by_year": lambda star: top_grossing_by_period(star, "year"),
    "top_grossing_by_quarter": lambda star: top_grossing_by_period(star, "quarter"),
    "genre_average_score": genre_average_score,
    "budget_vs_gross": budget_vs_gross,
    "company_performance": company_performance,
    "director_trends": lambda star: person_trends(star, "director"),
    "star_trends": lambda star: person_trends(star, "star"),
}


def write_dashboards(star: Star, folder: str) -> None:
    """Write every dashboard as a table of its own below ``folder``."""
    for name, report in DASHBOARDS.items():
        report(star).write.mode("overwrite").parquet(f"{folder}/{name}")
