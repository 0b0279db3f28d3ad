"""Reference SQL (DuckDB) for the star loads and star queries over movie_rows.

Text-dimension ids are free, so these statements work with member names;
``movie_id`` (rank by src_row) and ``date_id`` (rank of first appearance)
are fixed and computed directly.
"""

from marquee.plans.sql_expressions import (
    clean, flat_float, flat_int, parse_date, star_ctes,
)

_STAR = star_ctes()

TOP_GROSSING_MOVIES_SQL = f"""
WITH {_STAR}
SELECT movie_name, genre_name, rating_code, director, star, release_year, quarter,
       score, votes, budget, gross, runtime
FROM dated
WHERE genre_name IS NOT NULL AND rating_code IS NOT NULL AND director IS NOT NULL
  AND star IS NOT NULL AND release_label IS NOT NULL
ORDER BY gross DESC NULLS LAST, movie_id
LIMIT 10"""

STAR_JOIN_MOVIES_SQL = f"""
WITH {_STAR}
SELECT movie_id, movie_name, genre_name, rating_code, director, star, release_year, quarter,
       score, votes, budget, gross, runtime
FROM dated
WHERE genre_name IS NOT NULL AND rating_code IS NOT NULL AND director IS NOT NULL
  AND star IS NOT NULL AND release_label IS NOT NULL"""

STAR_DENORMALIZED_SQL = f"""
WITH {_STAR}
SELECT movie_id, movie_name, genre_name, rating_code, country_name, company_name, director,
       writer, star, release_label, full_date, score, votes, budget, gross, runtime
FROM dated"""

DATE_DIMENSION_SQL = f"""
WITH first AS (SELECT {clean('release_date')} AS release_label, min(src_row) AS first_seen
               FROM movie_rows WHERE {clean('release_date')} IS NOT NULL GROUP BY 1),
d AS (SELECT row_number() OVER (ORDER BY first_seen) AS date_id, release_label,
             {parse_date('release_label')} AS full_date FROM first)
SELECT date_id, full_date, CAST(year(full_date) AS INTEGER) AS release_year,
       CAST(month(full_date) AS INTEGER) AS release_month, CAST(day(full_date) AS INTEGER) AS release_day,
       CAST(quarter(full_date) AS INTEGER) AS quarter, release_label
FROM d"""


def _members(cols):
    return " UNION ".join(f"SELECT {clean(c)} AS m FROM movie_rows" for c in cols)


MEMBERS_SQL = {
    "genre": _members(["genre"]),
    "rating": _members(["rating_target_audience"]),
    "country": _members(["country"]),
    "company": _members(["company"]),
    "person": _members(["director", "writer", "star"]),
}

LOAD_SUMMARY_SQL = f"""
SELECT 'input_rows' AS item, count(*) AS count FROM movie_rows
UNION ALL SELECT 'genres', count(DISTINCT m) FROM ({MEMBERS_SQL['genre']})
UNION ALL SELECT 'ratings', count(DISTINCT m) FROM ({MEMBERS_SQL['rating']})
UNION ALL SELECT 'countries', count(DISTINCT m) FROM ({MEMBERS_SQL['country']})
UNION ALL SELECT 'companies', count(DISTINCT m) FROM ({MEMBERS_SQL['company']})
UNION ALL SELECT 'persons', count(DISTINCT m) FROM ({MEMBERS_SQL['person']})
UNION ALL SELECT 'dates', count(DISTINCT {clean('release_date')}) FROM movie_rows
UNION ALL SELECT 'facts_inserted', count(*) FROM movie_rows"""

_FLAT_INTS = {"year": ("release_year", "INTEGER"), "votes": ("votes", "BIGINT"),
              "budget": ("budget", "BIGINT"), "gross": ("gross", "BIGINT"),
              "runtime": ("runtime", "INTEGER")}

LOAD_FLAT_MOVIES_SQL = f"""
SELECT row_number() OVER (ORDER BY src_row) AS id, movie_name AS name, rating_target_audience AS rating,
       genre, {flat_int('release_year', 'INTEGER')} AS year, release_date AS released,
       {flat_float('score')} AS score, {flat_int('votes', 'BIGINT')} AS votes, director, writer, star,
       country, {flat_int('budget', 'BIGINT')} AS budget, {flat_int('gross', 'BIGINT')} AS gross,
       company, {flat_int('runtime', 'INTEGER')} AS runtime
FROM movie_rows"""
