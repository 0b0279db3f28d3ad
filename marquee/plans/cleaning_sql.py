"""Reference SQL (DuckDB) for the cleaning and profiling jobs over movie_rows."""

from marquee.plans.sql_expressions import (
    MOVIE_TEXT, WS_LITERAL, clean, parse_date, to_float, to_int, to_int32, trim,
)

CLEAN_TEXT_FIELDS_SQL = (
    "SELECT src_row, " + ", ".join(f"{clean(c)} AS {c}" for c in MOVIE_TEXT) + " FROM movie_rows"
)

PARSE_NUMERIC_MEASURES_SQL = f"""
SELECT src_row, {to_int32('release_year')} AS release_year, {to_float('score')} AS score,
       {to_int('votes')} AS votes, {to_int('budget')} AS budget, {to_int('gross')} AS gross,
       {to_int32('runtime')} AS runtime
FROM movie_rows"""

_LABELS = f"""
labels AS (SELECT {clean('release_date')} AS release_label, count(*) AS rows
           FROM movie_rows WHERE {clean('release_date')} IS NOT NULL GROUP BY 1),
parsed AS (SELECT release_label, rows, {parse_date('release_label')} AS full_date FROM labels)"""

PARSE_RELEASE_DATES_SQL = f"""
WITH {_LABELS}
SELECT release_label, full_date, CAST(year(full_date) AS INTEGER) AS release_year,
       CAST(month(full_date) AS INTEGER) AS release_month, CAST(day(full_date) AS INTEGER) AS release_day,
       CAST(quarter(full_date) AS INTEGER) AS quarter, rows
FROM parsed"""

UNPARSED_RELEASE_LABELS_SQL = f"""
WITH {_LABELS}
SELECT release_label, rows FROM parsed WHERE full_date IS NULL"""

_suffixless = f"regexp_replace(L, '[{WS_LITERAL[1:-1]}]*\\([^()]*\\)$', '')"
_year = clean("release_year")
_with_year = f"(CASE WHEN regexp_full_match({_year}, '^[0-9]{{4}}$') THEN L || ', ' || {_year} END)"

REPAIR_RELEASE_DATES_SQL = f"""
WITH r AS (SELECT src_row, {clean('release_date')} AS L, release_year FROM movie_rows),
c AS (SELECT src_row, L, {_suffixless} AS c2, {_with_year} AS c3 FROM r WHERE L IS NOT NULL),
p AS (SELECT src_row, L, c2, c3, {parse_date('L')} AS d1, {parse_date('c2')} AS d2,
             {parse_date('c3')} AS d3 FROM c)
SELECT src_row, L AS release_label,
       CASE WHEN d1 IS NOT NULL THEN L WHEN d2 IS NOT NULL THEN c2 WHEN d3 IS NOT NULL THEN c3 ELSE L END
         AS repaired_label,
       coalesce(d1, d2, d3) AS full_date
FROM p"""

DUPLICATE_MOVIE_ROWS_SQL = (
    "SELECT min(src_row) AS first_src_row, count(*) AS copies, movie_name FROM movie_rows GROUP BY "
    + ", ".join(MOVIE_TEXT) + " HAVING count(*) >= 2"
)

_PAIRS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM movie_rows" for c in MOVIE_TEXT)

COLUMN_VALUE_COUNTS_SQL = f"""
SELECT column_name, value, count(*) AS rows FROM ({_PAIRS}) WHERE value IS NOT NULL
GROUP BY column_name, value"""

COLUMN_PROFILE_SQL = f"""
SELECT column_name, count(value) AS non_null, count(DISTINCT value) AS distinct_values,
       CAST(min(length(value)) AS INTEGER) AS min_length, CAST(max(length(value)) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE value IS NOT NULL AND {trim('value')} <> value) AS padded
FROM ({_PAIRS}) GROUP BY column_name"""

_NUMERIC = ("score", "votes", "budget", "gross", "runtime")
MISSING_VALUE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE {trim(c)} = '') AS blanks,
       count(*) FILTER (WHERE lower({trim(c)}) = 'nan') AS nan_tokens,
       count(*) FILTER (WHERE {trim(c)} = 'not mentioned') AS not_mentioned,
       {f"count(*) FILTER (WHERE {to_float(c)} = 0)" if c in _NUMERIC else "CAST(0 AS BIGINT)"} AS zero_fills
    FROM movie_rows""" for c in MOVIE_TEXT)

_PEOPLE = " UNION ".join(
    f"SELECT {clean(c)} AS person_name FROM movie_rows" for c in ("director", "writer", "star"))

APPROX_DISTINCT_TITLES_SQL = f"""
SELECT count(*) AS rows, count(DISTINCT {clean('movie_name')}) AS titles FROM movie_rows"""

APPROX_PEOPLE_PER_COUNTRY_SQL = f"""
WITH r AS (SELECT {clean('country')} AS country, {clean('director')} AS d, {clean('writer')} AS w,
                  {clean('star')} AS s FROM movie_rows WHERE {clean('country')} IS NOT NULL),
p AS (SELECT country, d AS person FROM r UNION ALL SELECT country, w FROM r UNION ALL SELECT country, s FROM r)
SELECT r.country, r.rows, coalesce(p.people, 0) AS people
FROM (SELECT country, count(*) AS rows FROM r GROUP BY country) r
LEFT JOIN (SELECT country, count(DISTINCT person) AS people FROM p
           WHERE person IS NOT NULL AND person <> 'not mentioned' GROUP BY country) p USING (country)"""

APPROX_HEAVY_COMPANIES_SQL = f"""
WITH c AS (SELECT {clean('company')} AS company FROM movie_rows)
SELECT company, count(*) AS est_rows FROM c WHERE company IS NOT NULL GROUP BY company
HAVING count(*) >= 0.01 * (SELECT count(*) FROM c)"""
