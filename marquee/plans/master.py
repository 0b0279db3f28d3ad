"""One best record per movie from records that spell it differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import clean_text, repair_release_label, to_int32
from marquee.plans.cleaning import normal_form
from marquee.plans.schema import NOT_MENTIONED
from marquee.plans.star import clean_loader_rows, parse_measures

MASTER_KEY = ("title_key", "director_key", "release_year")
_TEXTS = ("movie_name", "director", "writer", "star", "genre", "rating", "country", "company")
_MEASURES = ("score", "votes", "budget", "gross", "runtime")


def master_candidates(rows: DataFrame, feed: DataFrame) -> DataFrame:
    """Every record of the catalogue and the feed with its key, its values and its ``age``, newest highest.

    A feed record that was delivered repeatedly counts once.
    """
    def records(source: DataFrame, order_col: str, age: list[Column]) -> DataFrame:
        year = to_int32("release_year")
        dated = source.select("*", year.alias("__year"),
                              repair_release_label(clean_text("release_date"), F.col("release_year"))["full_date"].alias("full_date"))
        cleaned = clean_loader_rows(dated, order_col, keep=("__year", "full_date", *[
            c for c in ("batch_no", "updated_at") if c in source.columns]))
        return parse_measures(cleaned).withColumnsRenamed({"name": "movie_name", "__year": "release_year"}).select(
            F.struct(*age).alias("age"), "release_year", "full_date", *_TEXTS, *_MEASURES)

    none = F.lit(None)
    catalogue = records(rows, "src_row", [F.lit(0).alias("source"), none.cast("timestamp_ntz").alias("updated_at"),
                                          none.cast("int").alias("batch_no"), F.col("src_row").alias("row")])
    revisions = records(feed.dropDuplicates(["feed_row"]), "feed_row", [
        F.lit(1).alias("source"), "updated_at", "batch_no", F.col("feed_row").alias("row")])
    return catalogue.unionByName(revisions).withColumns(
        {"title_key": normal_form("movie_name"), "director_key": normal_form("director")})


def has_key(records: DataFrame) -> Column:
    """Whether a record says which movie it is about."""
    known = [F.col(c).isNotNull() for c in MASTER_KEY]
    return known[0] & known[1] & known[2] & (F.col("director_key") != NOT_MENTIONED)


def master_records(candidates: DataFrame) -> DataFrame:
    """Merge all records of a movie: each column has the newest value that is one.

    Null, the fill text and zero measures are no values.  Records without a
    whole key take no part (see :func:`has_key`).
    """
    def newest(name: str) -> Column:
        value = F.col(name)
        given = value != (NOT_MENTIONED if name in _TEXTS else 0) if name != "full_date" else value.isNotNull()
        return F.max_by(value, F.when(given, F.col("age"))).alias(name)  # rows with a null order don't count

    return (candidates.where(has_key(candidates)).groupBy(*MASTER_KEY)
            .agg(F.count(F.lit(1)).alias("records"), *map(newest, (*_TEXTS, "full_date", *_MEASURES))))
