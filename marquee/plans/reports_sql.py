"""Reference SQL (DuckDB) for the dashboards over the star built from movie_rows."""

from marquee.plans.sql_expressions import star_ctes

_STAR = star_ctes()
_G = "nullif(gross, 0)"
_S = "nullif(score, 0)"
_B = "nullif(budget, 0)"


def _top_by(period: str) -> str:
    cols = "release_year" if period == "year" else "release_year, quarter"
    nulls = " AND ".join(f"{c.strip()} IS NOT NULL" for c in cols.split(","))
    return f"""
WITH {_STAR},
r AS (SELECT {cols}, movie_id, movie_name, gross,
             row_number() OVER (PARTITION BY {cols} ORDER BY gross DESC, movie_id) AS rank
      FROM dated WHERE {nulls} AND {_G} IS NOT NULL)
SELECT {cols}, CAST(rank AS INTEGER) AS rank, movie_id, movie_name, gross FROM r WHERE rank <= 10"""


TOP_GROSSING_BY_YEAR_SQL = _top_by("year")
TOP_GROSSING_BY_QUARTER_SQL = _top_by("quarter")

GENRE_AVERAGE_SCORE_SQL = f"""
WITH {_STAR}
SELECT genre_name, count(*) AS movies, count({_S}) AS scored, avg({_S}) AS avg_score
FROM facts WHERE genre_name IS NOT NULL GROUP BY genre_name"""

BUDGET_VS_GROSS_SQL = f"""
WITH {_STAR}
SELECT movie_id, movie_name, {_B} AS budget, {_G} AS gross, {_G} - {_B} AS profit,
       CAST({_G} AS DOUBLE) / {_B} AS gross_to_budget
FROM facts"""

COMPANY_PERFORMANCE_SQL = f"""
WITH {_STAR}
SELECT company_name, count(*) AS movies, CAST(sum({_B}) AS BIGINT) AS total_budget,
       CAST(sum({_G}) AS BIGINT) AS total_gross, avg({_S}) AS avg_score
FROM facts WHERE company_name IS NOT NULL AND company_name <> 'not mentioned' GROUP BY company_name"""


def _trends(role: str) -> str:
    return f"""
WITH {_STAR},
t AS (SELECT {role} AS person_name, release_year, count(*) AS movies,
             CAST(sum({_G}) AS BIGINT) AS total_gross, avg({_S}) AS avg_score
      FROM dated WHERE {role} IS NOT NULL AND {role} <> 'not mentioned' AND release_year IS NOT NULL
      GROUP BY 1, 2)
SELECT person_name, release_year, movies, total_gross, avg_score,
       total_gross - lag(total_gross) OVER (PARTITION BY person_name ORDER BY release_year) AS gross_change
FROM t"""


DIRECTOR_TRENDS_SQL = _trends("director")
STAR_TRENDS_SQL = _trends("star")

GENRE_YEAR_TREND_SQL = f"""
WITH {_STAR}
SELECT genre_name, release_year, count(*) AS movies, avg({_S}) AS avg_score,
       CAST(sum({_G}) AS BIGINT) AS total_gross
FROM dated WHERE genre_name IS NOT NULL AND release_year IS NOT NULL GROUP BY 1, 2"""

RATING_MIX_BY_YEAR_SQL = f"""
WITH {_STAR},
t AS (SELECT release_year, rating_code, count(*) AS movies FROM dated
      WHERE rating_code IS NOT NULL AND release_year IS NOT NULL GROUP BY 1, 2)
SELECT release_year, rating_code, movies,
       movies / sum(movies) OVER (PARTITION BY release_year) AS share FROM t"""

RELEASE_MONTH_SEASONALITY_SQL = f"""
WITH {_STAR}
SELECT release_month, count(*) AS movies, CAST(sum({_G}) AS BIGINT) AS total_gross,
       avg({_G}) AS avg_gross
FROM dated WHERE release_month IS NOT NULL GROUP BY 1"""

TOP_DIRECTORS_BY_GROSS_SQL = f"""
WITH {_STAR},
t AS (SELECT director AS person_name, count(*) AS movies, CAST(sum(gross) AS BIGINT) AS total_gross
      FROM facts WHERE director IS NOT NULL AND director <> 'not mentioned' AND {_G} IS NOT NULL
      GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_gross DESC, person_name) AS INTEGER) AS rank,
       person_name, movies, total_gross
FROM t ORDER BY rank LIMIT 10"""

FREQUENT_DIRECTOR_STAR_PAIRS_SQL = f"""
WITH {_STAR}
SELECT director, star, count(*) AS movies, CAST(sum({_G}) AS BIGINT) AS total_gross
FROM facts WHERE director IS NOT NULL AND star IS NOT NULL AND director <> 'not mentioned'
  AND star <> 'not mentioned'
GROUP BY 1, 2 HAVING count(*) >= 3"""

COMPANY_SHARE_BY_YEAR_SQL = f"""
WITH {_STAR},
k AS (SELECT * FROM dated WHERE release_year IS NOT NULL AND {_G} IS NOT NULL),
y AS (SELECT release_year, sum(gross) AS year_gross FROM k GROUP BY 1)
SELECT k.release_year, company_name, CAST(sum(gross) AS BIGINT) AS gross,
       CAST(sum(gross) AS DOUBLE) / any_value(y.year_gross) AS share
FROM k JOIN y USING (release_year)
WHERE company_name IS NOT NULL AND company_name <> 'not mentioned' GROUP BY 1, 2"""

WRITER_DIRECTORS_SQL = f"""
WITH {_STAR},
t AS (SELECT director AS person_name, count(*) FILTER (WHERE writer = director) AS own_scripts,
             count(*) AS directed
      FROM facts WHERE director IS NOT NULL AND director <> 'not mentioned' GROUP BY 1)
SELECT person_name, own_scripts, directed, own_scripts / directed AS own_share
FROM t WHERE own_scripts > 0"""

COUNTRY_GENRE_CUBE_SQL = f"""
WITH {_STAR}
SELECT CASE WHEN grouping(country_name) = 0 THEN country_name END AS country_name,
       CASE WHEN grouping(genre_name) = 0 THEN genre_name END AS genre_name,
       grouping(country_name) = 1 AS all_countries, grouping(genre_name) = 1 AS all_genres,
       count(*) AS movies, CAST(sum({_G}) AS BIGINT) AS total_gross
FROM facts GROUP BY CUBE (country_name, genre_name)"""

MEDIAN_RETURN_BY_GENRE_SQL = f"""
WITH {_STAR}
SELECT genre_name, count(*) AS movies,
       quantile_cont(CAST(gross AS DOUBLE) / budget, 0.25) AS p25,
       quantile_cont(CAST(gross AS DOUBLE) / budget, 0.5) AS median,
       quantile_cont(CAST(gross AS DOUBLE) / budget, 0.75) AS p75
FROM facts WHERE genre_name IS NOT NULL AND {_B} IS NOT NULL AND {_G} IS NOT NULL
GROUP BY genre_name"""

APPROX_GROSS_QUANTILES_SQL = f"""
WITH {_STAR}
SELECT genre_name, count(*) AS movies,
       CAST(quantile_disc(gross, 0.5) AS BIGINT) AS p50, CAST(quantile_disc(gross, 0.9) AS BIGINT) AS p90,
       CAST(quantile_disc(gross, 0.99) AS BIGINT) AS p99
FROM facts WHERE genre_name IS NOT NULL AND {_G} IS NOT NULL GROUP BY genre_name"""
