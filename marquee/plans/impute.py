"""Fill unknown gross takings with a model learned from the known ones.

A linear model of log(1 + gross) on log budget, runtime, release year and
one-hot genre and rating, fitted with the normal-equation solver: one
distributed pass to gather the Gram matrix, whatever the number of rows.
Facts whose gross is missing or zero get the prediction; others keep
their value.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.star import Star
from marquee.session import written_copy


def gross_features(star: Star) -> DataFrame:
    """One row per fact with the model's inputs and its known gross (if any)."""
    f = star["fact_movies"]
    genres = star["dim_genre"].select("genre_id", "genre_name")
    ratings = star["dim_rating"].select("rating_id", "rating_code")
    dates = star["dim_date"].select("date_id", "release_year")
    joined = (f.join(genres, "genre_id", "left").join(ratings, "rating_id", "left")
              .join(dates, "date_id", "left"))
    budget = F.when(F.col("budget") > 0, F.col("budget"))
    return joined.select(
        "movie_id", "movie_name", "gross",
        F.coalesce("genre_name", F.lit("(none)")).alias("genre"),
        F.coalesce("rating_code", F.lit("(none)")).alias("rating"),
        F.coalesce(F.log1p(budget), F.lit(0.0)).alias("log_budget"),
        budget.isNull().cast("double").alias("no_budget"),
        F.coalesce(F.col("runtime").cast("double"), F.lit(0.0)).alias("runtime_min"),
        F.col("runtime").isNull().cast("double").alias("no_runtime"),
        F.coalesce(F.col("release_year").cast("double"), F.lit(0.0)).alias("year"),
        F.col("release_year").isNull().cast("double").alias("no_year"),
        F.when(F.col("gross") > 0, F.log1p("gross")).alias("label"),
    )


def gross_model() -> Pipeline:
    stages = [
        StringIndexer(inputCols=["genre", "rating"], outputCols=["genre_ix", "rating_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["genre_ix", "rating_ix"], outputCols=["genre_vec", "rating_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["log_budget", "no_budget", "runtime_min", "no_runtime", "year",
                                   "no_year", "genre_vec", "rating_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=1e-3),
    ]
    return Pipeline(stages=stages)


def impute_missing_gross(star: Star) -> DataFrame:
    """Every fact with its gross, the model's estimate, and the filled value."""
    feats = written_copy(gross_features(star), "gross-features")  # fitting reads them several times
    model = gross_model().fit(feats.where(F.col("label").isNotNull()))
    scored = model.transform(feats)
    estimate = F.round(F.expm1("prediction")).cast("bigint")
    known = F.col("gross") > 0
    return scored.select(
        "movie_id", "movie_name", "gross", estimate.alias("estimated_gross"),
        F.when(known, F.col("gross")).otherwise(estimate).alias("filled_gross"),
        (~F.coalesce(known, F.lit(False))).alias("imputed"))
