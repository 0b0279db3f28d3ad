"""Names and schemas of the movie files and warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

# The cleaned movie file, in file order (every value is text in movie_rows).
MOVIE_COLUMNS = (
    "movie_name", "rating_target_audience", "genre", "release_year", "release_date",
    "release_year_and_country", "score", "votes", "director", "writer", "star",
    "country", "budget", "gross", "company", "runtime",
)

# Fields of a raw export line, before the cleaning job renames them.
RAW_FIRST_PIECES = ("movie_name", "rating_target_audience", "genre", "release_year", "release_date")
RAW_SECOND_PIECES = (
    "release_year_and_country", "score", "votes", "director", "writer", "star",
    "country", "budget", "gross", "company", "runtime",
)

# Names the star and flat loaders use; a cleaned file is renamed to these
# (None: the column is informational and not loaded).
LOADER_RENAMES = {
    "movie_name": "name",
    "rating_target_audience": "rating",
    "release_year": "year",
    "release_date": "released",
    "release_year_and_country": None,
}

LOADER_SCHEMA = StructType([
    StructField(c, StringType()) for c in (
        "name", "rating", "genre", "year", "released", "score", "votes", "director",
        "writer", "star", "country", "budget", "gross", "company", "runtime",
    )
])


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


L, I, D, S = LongType(), IntegerType(), DoubleType(), StringType()

# (table, key column, name column, loader columns feeding it)
TEXT_DIMENSIONS = (
    ("dim_genre", "genre_id", "genre_name", ("genre",)),
    ("dim_rating", "rating_id", "rating_code", ("rating",)),
    ("dim_country", "country_id", "country_name", ("country",)),
    ("dim_company", "company_id", "company_name", ("company",)),
    ("dim_person", "person_id", "person_name", ("director", "writer", "star")),
)

# (fact key, loader column, dimension table)
FACT_KEYS = (
    ("genre_id", "genre", "dim_genre"),
    ("rating_id", "rating", "dim_rating"),
    ("country_id", "country", "dim_country"),
    ("company_id", "company", "dim_company"),
    ("director_id", "director", "dim_person"),
    ("writer_id", "writer", "dim_person"),
    ("star_id", "star", "dim_person"),
    ("date_id", "released", "dim_date"),
)

STAR_SCHEMAS = {
    "dim_genre": _schema(("genre_id", L), ("genre_name", S)),
    "dim_rating": _schema(("rating_id", L), ("rating_code", S)),
    "dim_country": _schema(("country_id", L), ("country_name", S)),
    "dim_company": _schema(("company_id", L), ("company_name", S)),
    "dim_person": _schema(("person_id", L), ("person_name", S)),
    "dim_date": _schema(
        ("date_id", L), ("full_date", DateType()), ("release_year", I), ("release_month", I),
        ("release_day", I), ("quarter", I), ("release_label", S)),
    "fact_movies": _schema(
        ("movie_id", L), ("movie_name", S), ("genre_id", L), ("rating_id", L), ("country_id", L),
        ("company_id", L), ("director_id", L), ("writer_id", L), ("star_id", L), ("date_id", L),
        ("score", D), ("votes", L), ("budget", L), ("gross", L), ("runtime", I)),
}

# Dimensions are written before the fact that references them.
STAR_TABLES = tuple(STAR_SCHEMAS)
DIMENSION_TABLES = STAR_TABLES[:-1]

FLAT_SCHEMA = _schema(
    ("id", L), ("name", S), ("rating", S), ("genre", S), ("year", I), ("released", S),
    ("score", D), ("votes", L), ("director", S), ("writer", S), ("star", S), ("country", S),
    ("budget", L), ("gross", L), ("company", S), ("runtime", I))

REPORT_COLUMNS = (
    "movie_name", "genre_name", "rating_code", "director", "star", "release_year", "quarter",
    "score", "votes", "budget", "gross", "runtime",
)

# Value the cleaning job writes for missing text; reports leave it out.
NOT_MENTIONED = "not mentioned"
